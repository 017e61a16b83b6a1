-- Counts and balances per closing month and cohort.
WITH marked AS (
    SELECT *,
           balance + writeoff AS gross,
           ppd >= 1 OR writeoff > 0 AS gross_dq1,
           ppd >= 2 OR writeoff > 0 AS gross_dq2
    FROM cube_loans
)
SELECT month, cohort, mob,
       count(*) FILTER (balance > 0) AS active_n,
       count(*) FILTER (balance > 0 AND ppd >= 1) AS dq1_n,
       count(*) FILTER (balance > 0 AND ppd >= 2) AS dq2_n,
       count(*) AS gross_n,
       count(*) FILTER (gross_dq1) AS gross_dq1_n,
       count(*) FILTER (gross_dq2) AS gross_dq2_n,
       sum(balance) / 1e8 AS active_bal,
       sum(if(ppd >= 1, balance, 0)) / 1e8 AS dq1_bal,
       sum(if(ppd >= 2, balance, 0)) / 1e8 AS dq2_bal,
       sum(gross) / 1e8 AS gross_bal,
       sum(if(gross_dq1, gross, 0)) / 1e8 AS gross_dq1_bal,
       sum(if(gross_dq2, gross, 0)) / 1e8 AS gross_dq2_bal
FROM marked
GROUP BY ALL
