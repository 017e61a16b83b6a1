-- The period effect of each portfolio and, where portfolio_id is null, of the book.
SELECT portfolio_id, try_strptime(level || '01', '%Y%m%d')::DATE AS month, estimate AS prr
FROM (SELECT * FROM portfolio_apc_effects UNION ALL BY NAME SELECT * FROM apc_effects)
WHERE effect = 'period'
