-- The rows of the vintage cube.
SELECT *, date_trunc('month', orig_date)::DATE AS cohort, date_diff('month', orig_date, month)::INT AS mob
FROM dated_snapshots
WHERE month >= DATE '2007-01-01'
  AND orig_date >= DATE '2006-01-01'
  AND product_subclass IN ('11', '12')
  AND (balance > 0 OR writeoff > 0)
