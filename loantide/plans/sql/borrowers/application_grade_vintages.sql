-- Gross delinquency by grade at application, year of origination and months on book.
SELECT grade, year(orig_date)::INT AS orig_year, mob,
       count(*) AS gross_n,
       count(*) FILTER (ppd >= 2 OR writeoff > 0) AS gross_dq2_n,
       gross_dq2_n / gross_n AS gross_dq2_rate
FROM cube_loans
LEFT JOIN new_loan_checks USING (receipt_no)
GROUP BY 1, 2, 3
