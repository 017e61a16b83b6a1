-- Balance and loans per month, grade and flags.
SELECT month, grade, multi_debt, latent_default, subprime, sum(balance) / 1e8 AS balance, count(*) AS n
FROM loan_risk_profile
GROUP BY ALL
