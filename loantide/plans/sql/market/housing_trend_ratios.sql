-- Trailing means of every housing index, and their ratios.
SELECT series_name, month,
       if(count(housing_index) OVER last_3 = 3, avg(housing_index) OVER last_3, NULL) AS ma3,
       if(count(housing_index) OVER last_6 = 6, avg(housing_index) OVER last_6, NULL) AS ma6,
       if(count(housing_index) OVER last_12 = 12, avg(housing_index) OVER last_12, NULL) AS ma12,
       ma3 / nullif(ma6, 0) AS ratio_3_6,
       ma6 / nullif(ma12, 0) AS ratio_6_12
FROM housing_index_load
WINDOW last_3 AS (PARTITION BY series_name ORDER BY month ROWS 2 PRECEDING),
       last_6 AS (PARTITION BY series_name ORDER BY month ROWS 5 PRECEDING),
       last_12 AS (PARTITION BY series_name ORDER BY month ROWS 11 PRECEDING)
