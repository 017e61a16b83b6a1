-- Four smoothed features of every series, at lags of six to nine months.
WITH means AS (
    SELECT item_code1, month,
           if(count(*) OVER last_3 = 3, avg(value) OVER last_3, NULL) AS mean_3,
           if(count(*) OVER last_6 = 6, avg(value) OVER last_6, NULL) AS mean_6,
           if(count(*) OVER last_12 = 12, avg(value) OVER last_12, NULL) AS mean_12
    FROM indicator_forward_fill
    WINDOW last_3 AS (PARTITION BY item_code1 ORDER BY month ROWS 2 PRECEDING),
           last_6 AS (PARTITION BY item_code1 ORDER BY month ROWS 5 PRECEDING),
           last_12 AS (PARTITION BY item_code1 ORDER BY month ROWS 11 PRECEDING)
),
wide AS (
    SELECT item_code1, month,
           if(abs(mean_3) <= 1e-9, 0, mean_3) AS ma3,
           if(abs(mean_6) <= 1e-9, 0, mean_6) AS ma6,
           ma3 / nullif(ma6, 0) AS vi,
           if(abs(mean_12) <= 1e-9, NULL, ma6 / mean_12) AS xi
    FROM means
),
features AS (UNPIVOT wide ON ma3, ma6, vi, xi INTO NAME feature VALUE value),
calendar AS (
    SELECT item_code1,
           greatest(min(month), DATE '2008-01-01') AS first_month,
           unnest(generate_series(first_month, DATE '2020-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM indicator_forward_fill
    GROUP BY item_code1
),
wanted AS (
    SELECT *, unnest([6, 7, 8, 9]) AS months_back
    FROM (SELECT *, unnest(['ma3', 'ma6', 'vi', 'xi']) AS feature FROM calendar)
)
SELECT wanted.item_code1, wanted.feature, wanted.month,
       max(value) FILTER (months_back = 6) AS lag6, max(value) FILTER (months_back = 7) AS lag7,
       max(value) FILTER (months_back = 8) AS lag8, max(value) FILTER (months_back = 9) AS lag9
FROM wanted
LEFT JOIN features
    ON features.item_code1 = wanted.item_code1 AND features.feature = wanted.feature
   AND features.month = wanted.month - to_months(months_back)
GROUP BY 1, 2, 3
