-- Each customer's bureau state per month.
WITH latest AS (
    SELECT *, date_trunc('month', record_date)::DATE AS month
    FROM bureau_records
    WHERE record_date BETWEEN DATE '2017-03-01' AND DATE '2020-02-29'
    QUALIFY record_date = max(record_date) OVER (PARTITION BY customer_id, month)
)
SELECT customer_id, month, record_date,
       max(grade) AS grade, max(open_loans) AS open_loans,
       max(overdue_days) AS overdue_days, max(subprime_amt) AS subprime_amt
FROM latest
GROUP BY customer_id, month, record_date
