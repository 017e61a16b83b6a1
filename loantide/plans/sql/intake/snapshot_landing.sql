-- Every snapshot row, counted under the first status that applies.
WITH checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(close_month, '(19|20)[0-9]{2}(0[1-9]|1[0-2])')
                THEN try_strptime(close_month || '01', '%Y%m%d')::DATE END AS month
    FROM loan_snapshot
)
SELECT month,
       CASE WHEN month IS NULL THEN 'bad_month'
            WHEN orig_date IS NULL THEN 'no_orig_date'
            WHEN orig_date > last_day(month) THEN 'orig_after_close'
            ELSE 'ok' END AS status,
       count(*) AS n,
       coalesce(sum(balance), 0)::BIGINT AS balance
FROM checked
GROUP BY ALL
