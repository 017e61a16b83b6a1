-- The book's monthly delinquency rates.
SELECT month,
       sum(active_n)::BIGINT AS active_n,
       sum(dq2_n)::BIGINT AS dq2_n,
       sum(active_bal) AS active_bal,
       sum(dq2_bal) AS dq2_bal,
       sum(dq2_n) / nullif(sum(active_n), 0) AS dq_rate_n,
       sum(dq2_bal) / nullif(sum(active_bal), 0) AS dq_rate_bal
FROM vintage_cube
GROUP BY month
