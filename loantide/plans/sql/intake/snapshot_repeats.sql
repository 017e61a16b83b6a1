-- Repeated, corrected and late loans per month, and the balance with and without the extra rows.
WITH deliveries AS (
    SELECT loan_id, month, count(*) AS versions, count(DISTINCT (ppd, balance, writeoff)) AS variants,
           bool_and(date_diff('month', month, loaded_at) > 1) AS late, sum(balance) AS owed
    FROM dated_snapshots
    WHERE month <= DATE '2020-02-01'
    GROUP BY loan_id, month
)
SELECT month, sum(versions)::BIGINT AS n, count(*) AS loans,
       count(*) FILTER (versions > 1) AS repeated_loans,
       count(*) FILTER (variants > 1) AS corrected_loans,
       count(*) FILTER (late) AS late_loans,
       coalesce(sum(owed), 0) / 1e8 AS balance,
       coalesce(sum(latest.balance), 0) / 1e8 AS latest_balance
FROM deliveries
JOIN clean_snapshots latest USING (loan_id, month)
GROUP BY month
