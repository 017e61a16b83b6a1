-- Snapshot rows with a valid closing month, and that month as a date.
SELECT *, try_strptime(close_month || '01', '%Y%m%d')::DATE AS month
FROM loan_snapshot
WHERE regexp_full_match(close_month, '(19|20)[0-9]{2}(0[1-9]|1[0-2])')
