-- Borrowers and balance by bureau grade a year ago and now.
SELECT loan.month, earlier.grade AS from_grade, present.grade AS to_grade,
       count(DISTINCT loan.customer_id) AS customers, sum(balance) / 1e8 AS balance
FROM unsecured_loans loan
LEFT JOIN latest_bureau present
    ON present.customer_id = loan.customer_id AND present.month = loan.month
LEFT JOIN latest_bureau earlier
    ON earlier.customer_id = loan.customer_id AND earlier.month = loan.month - INTERVAL 1 YEAR
WHERE loan.month >= DATE '2018-03-01' AND loan.customer_id IS NOT NULL
GROUP BY 1, 2, 3
