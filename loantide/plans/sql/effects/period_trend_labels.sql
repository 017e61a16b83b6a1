-- The trend of the book's smoothed period effect.
SELECT * EXCLUDE (portfolio_id) FROM period_trends WHERE portfolio_id IS NULL AND month >= DATE '2008-01-01'
