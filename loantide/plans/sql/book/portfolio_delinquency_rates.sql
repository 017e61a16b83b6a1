-- Monthly delinquency rates by portfolio and product, with subtotals.
SELECT month, portfolio_id, product_subclass,
       count(*) AS active_n,
       count(*) FILTER (ppd >= 2) AS dq2_n,
       sum(balance) / 1e8 AS active_bal,
       coalesce(sum(balance) FILTER (ppd >= 2), 0) / 1e8 AS dq2_bal,
       dq2_n / active_n AS dq_rate_n,
       dq2_bal / active_bal AS dq_rate_bal
FROM cube_loans
WHERE balance > 0
GROUP BY month, CUBE (portfolio_id, product_subclass)
