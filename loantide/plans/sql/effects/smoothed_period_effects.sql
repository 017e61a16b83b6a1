-- Three-month means of the period effects, where all three months have an estimate, with their alert levels.
SELECT portfolio_id, month,
       avg(prr) OVER quarter AS prr3,
       round_even(100 * prr3, 1) AS val,
       (val >= 114)::INT + (val >= 173)::INT + (val >= 225)::INT AS level
FROM period_effects
WINDOW quarter AS (PARTITION BY portfolio_id ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
QUALIFY count(prr) OVER quarter = 3
