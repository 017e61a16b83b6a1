-- The cumulative incidence of a first delinquency, from one row per loan and month at risk.
WITH spells AS (
    SELECT loan_id, min(cohort) AS made, min(month) AS first_seen, max(month) AS last_seen,
           min(month) FILTER (ppd >= 2 OR writeoff > 0) AS first_bad
    FROM (SELECT *, date_trunc('month', orig_date)::DATE AS cohort FROM dated_snapshots)
    WHERE month BETWEEN cohort AND DATE '2020-02-01'
      AND cohort >= DATE '2006-01-01'
      AND product_subclass IN ('11', '12')
      AND (balance > 0 OR writeoff > 0)
    GROUP BY loan_id
), followed AS (
    SELECT *, unnest(generate_series(first_seen, coalesce(first_bad, last_seen), INTERVAL 1 MONTH))::DATE AS month
    FROM spells
), ages AS (
    SELECT year(made)::INT AS orig_year, date_diff('month', made, month)::INT AS mob,
           count(*) AS at_risk,
           count(*) FILTER (month = first_bad) AS delinquent_n,
           count(*) FILTER (first_bad IS NULL AND month = last_seen AND month < DATE '2020-02-01') AS closed_n,
           delinquent_n / at_risk AS hazard
    FROM followed
    GROUP BY orig_year, mob
), surviving AS (
    SELECT *,
           product((at_risk - delinquent_n - closed_n) / at_risk) OVER (
               PARTITION BY orig_year ORDER BY mob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS remaining
    FROM ages
)
SELECT * EXCLUDE (remaining),
       sum(coalesce(remaining, 1) * hazard) OVER (PARTITION BY orig_year ORDER BY mob) AS ever_rate
FROM surviving
