-- The book's label and features.
SELECT * EXCLUDE (portfolio_id) FROM all_smoothed_features WHERE portfolio_id IS NULL
