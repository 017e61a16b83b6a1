-- Delinquency by portfolio, origination quarter and months on book.
SELECT portfolio_id, date_trunc('quarter', orig_date)::DATE AS vintage, mob,
       count(*) FILTER (balance > 0) AS active_n,
       count(*) FILTER (balance > 0 AND ppd >= 2) AS dq2_n,
       count(*) AS gross_n,
       count(*) FILTER (ppd >= 2 OR writeoff > 0) AS gross_dq2_n,
       dq2_n / nullif(active_n, 0) AS dq2_rate,
       gross_dq2_n / gross_n AS gross_dq2_rate
FROM cube_loans
GROUP BY 1, 2, 3
