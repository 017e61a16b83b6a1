-- Every feature, unlagged and at each lag, from 2008 onward.
WITH stacked AS (
    SELECT *, unnest([0, 6, 7, 8, 9]) AS months_back
    FROM all_smoothed_features
    UNPIVOT INCLUDE NULLS (value FOR family IN (xii28, xii31, vi7, vi8, vi14, vi19, via4, ma3_2, ma3_4, ma6_4, ma6_5))
)
SELECT portfolio_id, month, prr3,
       if(months_back = 0, family, family || '_lag' || months_back) AS feature,
       months_back > 0 AND family NOT IN ('ma3_2', 'vi14') AS eligible,
       lag(value, months_back) OVER (PARTITION BY portfolio_id, family, months_back ORDER BY month) AS value
FROM stacked
QUALIFY month >= DATE '2008-01-01'
