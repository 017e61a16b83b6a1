-- Each portfolio's forecaster input, one row per month and predictor.
SELECT * FROM complete_predictors WHERE portfolio_id IS NOT NULL
