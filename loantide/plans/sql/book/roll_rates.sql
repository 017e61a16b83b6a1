-- The book's roll rates.
SELECT * EXCLUDE (portfolio_id) FROM all_roll_rates WHERE portfolio_id IS NULL
