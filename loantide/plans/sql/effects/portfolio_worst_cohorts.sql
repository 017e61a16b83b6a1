-- Each portfolio's five weakest cohorts among those clearly above 1.
SELECT portfolio_id, try_strptime(level || '01', '%Y%m%d')::DATE AS cohort,
       (row_number() OVER (PARTITION BY portfolio_id ORDER BY estimate DESC, level))::INT AS position,
       estimate AS crr, lo, up
FROM portfolio_apc_effects
WHERE effect = 'cohort' AND lo > 1
QUALIFY position <= 5
