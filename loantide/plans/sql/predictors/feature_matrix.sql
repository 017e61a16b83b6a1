-- The book's forecaster input, one row per month and predictor.
SELECT month, feature, value, matrix.prr3, target
FROM complete_predictors matrix
LEFT JOIN period_trend_labels USING (month)
WHERE portfolio_id IS NULL
