-- The six-point trend of the smoothed period effect of each portfolio and, where portfolio_id is null, of the book.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY month) AS place
    FROM smoothed_period_effects
    WHERE prr3 IS NOT NULL
),
points AS (
    SELECT portfolio_id, place + ahead AS place, 6 - ahead AS x, prr3 AS y
    FROM (SELECT *, unnest(range(6)) AS ahead FROM numbered)
),
residuals AS (
    SELECT *, regr_slope(y, x) OVER six AS b, y - regr_intercept(y, x) OVER six - b * x AS residual
    FROM points
    WINDOW six AS (PARTITION BY portfolio_id, place)
),
lines AS (
    SELECT portfolio_id, place, max(b) AS b, 2.131846786326649 * sqrt(sum(residual * residual) / 4 / 17.5) AS margin
    FROM residuals
    GROUP BY portfolio_id, place
    HAVING count(*) = 6
)
SELECT numbered.portfolio_id, month, prr3,
       if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(b - margin) <= 1e-9, 0, b - margin) AS slw,
       if(abs(b + margin) <= 1e-9, 0, b + margin) AS sup,
       if(slw * sup < 0, 0, sign(slope))::INT AS deter,
       ['dn', 'flat', 'up'][deter + 2] AS updn,
       (sign(slope) * if(deter = 0, 0.5, 1))::DOUBLE AS updn1,
       2 * (deter = 1)::INT - 1 AS target
FROM numbered
LEFT JOIN lines ON lines.portfolio_id IS NOT DISTINCT FROM numbered.portfolio_id AND lines.place = numbered.place
