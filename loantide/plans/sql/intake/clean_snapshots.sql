-- The version of each loan-month that was loaded last.
SELECT loan_id, month, ppd, balance, writeoff, loaded_at
FROM dated_snapshots
QUALIFY row_number() OVER (
    PARTITION BY loan_id, month
    ORDER BY loaded_at DESC, balance DESC NULLS LAST, ppd DESC NULLS LAST, writeoff DESC NULLS LAST
) = 1
