-- Each month's share of graded balance that is owed by low-grade and flagged borrowers.
SELECT month,
       sum(balance) AS total_bal,
       coalesce(sum(balance) FILTER (grade IN (0, 8, 9, 10)), 0) AS low_grade_bal,
       coalesce(sum(balance) FILTER (multi_debt = 1), 0) AS multi_debt_bal,
       coalesce(sum(balance) FILTER (latent_default = 1), 0) AS latent_default_bal,
       coalesce(sum(balance) FILTER (subprime = 1), 0) AS subprime_bal,
       low_grade_bal / nullif(total_bal, 0) AS low_grade_share,
       multi_debt_bal / nullif(total_bal, 0) AS multi_debt_share,
       latent_default_bal / nullif(total_bal, 0) AS latent_default_share,
       subprime_bal / nullif(total_bal, 0) AS subprime_share
FROM segment_history_merge
WHERE grade IS NOT NULL
GROUP BY month
