-- How stale, gappy and revised each series is.
WITH steps AS (
    SELECT *, date_diff('month', lag(month) OVER (PARTITION BY item_code1 ORDER BY month), month) AS step
    FROM indicator_observations
)
SELECT item_code1, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS n_months,
       date_diff('month', max(month), DATE '2020-02-01')::INT AS months_stale,
       coalesce(max(step) - 1, 0)::INT AS longest_gap,
       (count(*) FILTER (versions > 1))::INT AS conflict_months
FROM steps
GROUP BY item_code1
