-- The loan-months that are scored, with their split and whether they were bad six months later.
SELECT DISTINCT loan_id, month,
       CASE WHEN month <= DATE '2018-02-01' THEN 'train'
            WHEN month <= DATE '2018-08-01' THEN 'gap'
            WHEN month <= DATE '2019-08-01' THEN 'holdout'
            ELSE 'unlabelled' END AS split,
       CASE WHEN month <= DATE '2019-08-01' THEN EXISTS (
           SELECT 1
           FROM dated_snapshots later
           WHERE later.loan_id = loan.loan_id
             AND later.month = loan.month + INTERVAL 6 MONTH
             AND (later.writeoff > 0 OR (later.ppd >= 2 AND later.balance > 0))
       )::INT END AS bad
FROM loan_risk_profile loan
WHERE ppd = 0
