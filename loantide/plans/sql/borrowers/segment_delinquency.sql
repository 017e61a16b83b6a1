-- Per segment, the current loans that were bad six months later.
WITH followed AS (
    SELECT *,
           EXISTS (
               SELECT 1
               FROM dated_snapshots later
               WHERE later.loan_id = loan.loan_id
                 AND later.month = loan.month + INTERVAL 6 MONTH
                 AND (later.writeoff > 0 OR (later.ppd >= 2 AND later.balance > 0))
           ) AS turned_bad
    FROM loan_risk_profile loan
    WHERE ppd = 0 AND month <= DATE '2019-08-01'
)
SELECT month, grade, multi_debt, latent_default, subprime,
       count(*) AS n, count(*) FILTER (turned_bad) AS bad_n, bad_n / n AS bad_rate
FROM followed
GROUP BY month, grade, multi_debt, latent_default, subprime
