-- What a merge does with each month.
WITH fresh AS (SELECT month, count(*) AS n FROM unsecured_loans WHERE month >= DATE '2017-03-01' GROUP BY month),
     old AS (SELECT month, count(*) AS n FROM dated_history GROUP BY month)
SELECT month,
       CASE WHEN old.n IS NULL THEN 'add'
            WHEN fresh.n IS NULL THEN 'keep'
            WHEN month = (SELECT min(month) FROM fresh) THEN 'replace'
            ELSE 'skip' END AS action,
       coalesce(fresh.n, 0) AS loan_rows,
       coalesce(old.n, 0) AS history_rows
FROM fresh
FULL JOIN old USING (month)
