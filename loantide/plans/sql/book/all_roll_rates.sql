-- Roll rates for each portfolio and, where portfolio_id is null, for the book.
WITH bases AS (SELECT portfolio_id, month, nullif(bucket_0, 0) AS base, unnest([1, 2, 3, 4]) AS k FROM bucket_counts)
SELECT later.*,
       100 * bucket_1 / max(base) FILTER (k = 1) AS roll_1,
       100 * bucket_2 / max(base) FILTER (k = 2) AS roll_2,
       100 * bucket_3 / max(base) FILTER (k = 3) AS roll_3,
       100 * bucket_4 / max(base) FILTER (k = 4) AS roll_4
FROM bucket_counts later
LEFT JOIN bases
    ON bases.portfolio_id IS NOT DISTINCT FROM later.portfolio_id AND bases.month + to_months(k) = later.month
GROUP BY later.portfolio_id, later.month, bucket_0, bucket_1, bucket_2, bucket_3, bucket_4
