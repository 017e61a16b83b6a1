-- The overlaps of the three populations.
SELECT month,
       (month >= DATE '2007-01-01' AND orig_date >= DATE '2006-01-01' AND product_subclass IN ('11', '12')
        AND (balance > 0 OR writeoff > 0)) IS TRUE AS in_cube,
       (month BETWEEN DATE '2006-01-01' AND DATE '2020-02-01' AND orig_date >= DATE '2006-01-01'
        AND product_class = '신용' AND balance > 0) IS TRUE AS in_roll_rates,
       (month BETWEEN DATE '2017-03-01' AND DATE '2020-02-01'
        AND product_class = '신용' AND balance > 0) IS TRUE AS in_segments,
       count(*) AS n,
       coalesce(sum(balance), 0)::BIGINT AS balance,
       coalesce(sum(writeoff), 0)::BIGINT AS writeoff
FROM dated_snapshots
GROUP BY 1, 2, 3, 4
