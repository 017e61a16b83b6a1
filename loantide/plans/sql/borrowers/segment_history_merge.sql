-- The history after the fresh batch has been merged in.
WITH refreshed AS (SELECT month FROM refresh_month_plan WHERE action IN ('add', 'replace'))
SELECT *, 'batch' AS origin FROM risk_segment_exposure SEMI JOIN refreshed USING (month)
UNION ALL
SELECT *, 'history' AS origin FROM dated_history ANTI JOIN refreshed USING (month)
