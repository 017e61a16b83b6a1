-- Each portfolio's index, alert level and direction in the as-of month.
SELECT portfolio_id, val, level, slope, updn
FROM (SELECT DISTINCT portfolio_id, DATE '2020-02-01' AS month FROM portfolio_apc_effects)
LEFT JOIN smoothed_period_effects USING (portfolio_id, month)
LEFT JOIN period_trends USING (portfolio_id, month)
