-- The book's alert level, and since when it has held.
WITH runs AS (
    SELECT *, month - to_months((row_number() OVER (PARTITION BY level ORDER BY month))::INT) AS run
    FROM smoothed_period_effects
    WHERE portfolio_id IS NULL AND month >= DATE '2008-01-01'
)
SELECT present.month, present.val, present.level, previous.level AS previous_level,
       min(present.month) OVER (PARTITION BY present.level, present.run) AS level_since
FROM runs present
LEFT JOIN runs previous ON previous.month = present.month - INTERVAL 1 MONTH
