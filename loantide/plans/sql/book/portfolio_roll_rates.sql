-- Each portfolio's roll rates.
SELECT * FROM all_roll_rates WHERE portfolio_id IS NOT NULL
