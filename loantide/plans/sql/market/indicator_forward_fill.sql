-- Every series on a gapless calendar up to the as-of month.
WITH calendar AS (
    SELECT item_code1, unnest(generate_series(min(month), DATE '2020-02-01', INTERVAL 1 MONTH))::DATE AS month
    FROM indicator_observations
    GROUP BY item_code1
)
SELECT calendar.item_code1, calendar.month, value, observed.month AS observed_month
FROM calendar
ASOF JOIN indicator_observations observed
    ON observed.item_code1 = calendar.item_code1 AND calendar.month >= observed.month
