-- Stored risk segments with a valid month.
SELECT try_strptime(close_month || '01', '%Y%m%d')::DATE AS month,
       grade, multi_debt, latent_default, subprime, balance, n
FROM segment_history
WHERE close_month BETWEEN 190001 AND 209912 AND close_month % 100 BETWEEN 1 AND 12
