-- Loans per delinquency bucket for each portfolio and, where portfolio_id is null, for the book.
SELECT portfolio_id, month,
       count(*) FILTER (ppd = 0) AS bucket_0,
       count(*) FILTER (ppd = 1) AS bucket_1,
       count(*) FILTER (ppd = 2) AS bucket_2,
       count(*) FILTER (ppd = 3) AS bucket_3,
       count(*) FILTER (ppd = 4) AS bucket_4
FROM unsecured_loans
WHERE month >= DATE '2006-01-01' AND orig_date >= DATE '2006-01-01'
GROUP BY GROUPING SETS ((portfolio_id, month), (month))
