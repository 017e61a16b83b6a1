-- The label and the features of each fitted portfolio and, where portfolio_id is null, of the book.
WITH calendars AS (
    SELECT portfolio_id, unnest((SELECT list(month) FROM indicator_panel)) AS month
    FROM (SELECT DISTINCT portfolio_id FROM period_effects WHERE prr IS NOT NULL)
),
panels AS (
    SELECT calendars.portfolio_id, shared.* REPLACE (own.prr AS prr, rates.roll_1 AS roll_1, rates.roll_2 AS roll_2)
    FROM calendars
    JOIN indicator_panel shared ON shared.month = calendars.month
    LEFT JOIN period_effects own
        ON own.portfolio_id IS NOT DISTINCT FROM calendars.portfolio_id AND own.month = calendars.month
    LEFT JOIN all_roll_rates rates
        ON rates.portfolio_id IS NOT DISTINCT FROM calendars.portfolio_id AND rates.month = calendars.month
),
three AS (
    SELECT portfolio_id, month,
           (COLUMNS(* EXCLUDE (portfolio_id, month))
            + lag(COLUMNS(* EXCLUDE (portfolio_id, month)), 1) OVER history
            + lag(COLUMNS(* EXCLUDE (portfolio_id, month)), 2) OVER history) / 3
    FROM panels
    WINDOW history AS (PARTITION BY portfolio_id ORDER BY month)
),
six AS (
    SELECT *,
           (COLUMNS(* EXCLUDE (portfolio_id, month))
            + lag(COLUMNS(* EXCLUDE (portfolio_id, month)), 3) OVER history) / 2 AS "six_\0",
           (card_dq + lag(card_dq, 1) OVER history + lag(card_dq, 2) OVER history) / 3 AS twice_card_dq
    FROM three
    WINDOW history AS (PARTITION BY portfolio_id ORDER BY month)
)
SELECT portfolio_id, month, prr AS prr3,
       2 * six_housing_index / nullif(six_housing_index + lag(six_housing_index, 6) OVER history, 0) AS xii28,
       2 * six_inflation_exp / nullif(six_inflation_exp + lag(six_inflation_exp, 6) OVER history, 0) AS xii31,
       roll_1 / nullif(six_roll_1, 0) AS vi7,
       roll_2 / nullif(six_roll_2, 0) AS vi8,
       leading_index / nullif(six_leading_index, 0) AS vi14,
       2 * twice_card_dq / nullif(twice_card_dq + lag(twice_card_dq, 3) OVER history, 0) AS vi19,
       multi_debt_share / nullif(six_multi_debt_share, 0) AS via4,
       leading_index AS ma3_2, card_dq AS ma3_4, six_card_dq AS ma6_4, six_roll_1 AS ma6_5
FROM six
WINDOW history AS (PARTITION BY portfolio_id ORDER BY month)
