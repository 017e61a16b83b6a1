-- Seasoned cube cells, numbered before any is dropped.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY month) AS period_no, dense_rank() OVER (ORDER BY cohort) AS cohort_no
    FROM vintage_cube
)
SELECT month, cohort, mob, period_no::INT AS period_no, cohort_no::INT AS cohort_no,
       dq2_n AS events, active_n AS exposure
FROM numbered
WHERE mob >= 3 AND active_n > 0
