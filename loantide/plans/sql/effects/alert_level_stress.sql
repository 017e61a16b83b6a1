-- Delinquent loans in today's vintages with the market at each alert threshold.
WITH scenarios AS (SELECT *, unnest([1, 2, 3]) AS level FROM cell_effects WHERE month = DATE '2020-02-01')
SELECT level, cohort, exposure, events,
       exposure * rate / 100 * crr * [1.14, 1.73, 2.25][level] AS stressed_events,
       stressed_events / exposure AS stressed_rate
FROM scenarios
