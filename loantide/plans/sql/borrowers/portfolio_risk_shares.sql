-- The risk shares of each portfolio, from fresh months only.
SELECT portfolio_id, month,
       sum(balance) / 1e8 AS total_bal,
       coalesce(sum(balance) FILTER (grade IN (0, 8, 9, 10)), 0) / 1e8 AS low_grade_bal,
       sum(balance * multi_debt) / 1e8 AS multi_debt_bal,
       sum(balance * latent_default) / 1e8 AS latent_default_bal,
       sum(balance * subprime) / 1e8 AS subprime_bal,
       low_grade_bal / total_bal AS low_grade_share,
       multi_debt_bal / total_bal AS multi_debt_share,
       latent_default_bal / total_bal AS latent_default_share,
       subprime_bal / total_bal AS subprime_share
FROM loan_risk_profile
WHERE grade IS NOT NULL
GROUP BY portfolio_id, month
