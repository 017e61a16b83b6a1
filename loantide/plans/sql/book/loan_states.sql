-- The latest version of each unsecured loan-month, with its state.
SELECT loan_id, month, portfolio_id, ppd, balance,
       CASE WHEN balance > 0 AND ppd IS NULL THEN 'unknown'
            WHEN balance > 0 AND ppd <= 0 THEN '0'
            WHEN balance > 0 AND ppd <= 4 THEN ppd::VARCHAR
            WHEN balance > 0 THEN '5+'
            WHEN writeoff > 0 THEN 'written_off'
            ELSE 'closed' END AS state
FROM dated_snapshots
WHERE product_class = '신용' AND month <= DATE '2020-02-01'
QUALIFY row_number() OVER (
    PARTITION BY loan_id, month
    ORDER BY loaded_at DESC, balance DESC NULLS LAST, ppd DESC NULLS LAST, writeoff DESC NULLS LAST, portfolio_id
) = 1
