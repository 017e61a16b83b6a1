-- The six-point trend of every housing index.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY month) AS place
    FROM housing_index_load
    WHERE housing_index IS NOT NULL
),
points AS (
    SELECT series_name, place + ahead AS place, 6 - ahead AS x, housing_index AS y
    FROM (SELECT *, unnest(range(6)) AS ahead FROM numbered)
),
residuals AS (
    SELECT *, regr_slope(y, x) OVER six AS b, y - regr_intercept(y, x) OVER six - b * x AS residual
    FROM points
    WINDOW six AS (PARTITION BY series_name, place)
),
lines AS (
    SELECT series_name, place, max(b) AS b, 2.131846786326649 * sqrt(sum(residual * residual) / 4 / 17.5) AS margin
    FROM residuals
    GROUP BY series_name, place
    HAVING count(*) = 6
)
SELECT numbered.series_name, month,
       if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(b - margin) <= 1e-9, 0, b - margin) AS slw,
       if(abs(b + margin) <= 1e-9, 0, b + margin) AS sup,
       if(slw * sup < 0, 0, sign(slope))::INT AS deter,
       ['dn', 'flat', 'up'][deter + 2] AS updn,
       (sign(slope) * if(deter = 0, 0.5, 1))::DOUBLE AS updn1,
       2 * (deter = 1)::INT - 1 AS target
FROM numbered
LEFT JOIN lines ON lines.series_name IS NOT DISTINCT FROM numbered.series_name AND lines.place = numbered.place
