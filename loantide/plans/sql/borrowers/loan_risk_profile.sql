-- Every unsecured loan-month with its grades and flags, once per match.
SELECT loan_id, month, portfolio_id, customer_id, ppd, balance,
       state.grade AS bureau_grade,
       checks.grade AS application_grade,
       coalesce(state.grade, checks.grade) AS grade,
       ((open_loans >= 3) IS TRUE)::INT AS multi_debt,
       ((overdue_days >= 30) IS TRUE)::INT AS latent_default,
       ((subprime_amt > 0) IS TRUE)::INT AS subprime
FROM unsecured_loans
LEFT JOIN latest_bureau state USING (customer_id, month)
LEFT JOIN new_loan_checks checks USING (receipt_no)
WHERE month >= DATE '2017-03-01'
