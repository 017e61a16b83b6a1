-- Rows and balance before and after the grade joins, and where the grades came from.
WITH loans AS (
    SELECT month, count(*) AS loan_rows, sum(balance)::BIGINT AS loan_balance FROM unsecured_loans GROUP BY month
)
SELECT month, loan_rows, loan_balance,
       count(*) AS joined_rows,
       sum(balance)::BIGINT AS joined_balance,
       count(bureau_grade) AS bureau_rows,
       count(application_grade) FILTER (bureau_grade IS NULL) AS application_rows,
       count(*) - count(grade) AS ungraded_rows,
       coalesce(sum(balance) FILTER (grade IS NULL), 0)::BIGINT AS ungraded_balance
FROM loan_risk_profile
JOIN loans USING (month)
GROUP BY month, loan_rows, loan_balance
