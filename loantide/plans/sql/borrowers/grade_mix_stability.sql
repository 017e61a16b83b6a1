-- Each portfolio's population stability index of loans by grade, against twelve months earlier.
WITH mix AS (
    SELECT portfolio_id, month, coalesce(grade::VARCHAR, 'none') AS band, count(*) AS loans
    FROM loan_risk_profile
    GROUP BY ALL
), paired AS (
    SELECT portfolio_id, month, loans, earlier_loans,
           sum(loans) OVER whole AS n, sum(earlier_loans) OVER whole AS earlier_n
    FROM mix
    FULL JOIN (
        SELECT portfolio_id, (month + INTERVAL 12 MONTH)::DATE AS month, band, loans AS earlier_loans FROM mix
    ) USING (portfolio_id, month, band)
    WINDOW whole AS (PARTITION BY portfolio_id, month)
), shares AS (
    SELECT *, coalesce(loans, 0.5) / n AS recent, coalesce(earlier_loans, 0.5) / earlier_n AS earlier
    FROM paired
    WHERE n > 0 AND earlier_n > 0
)
SELECT portfolio_id, month, n::BIGINT AS n, earlier_n::BIGINT AS earlier_n,
       sum((recent - earlier) * ln(recent / earlier)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'shifted' END AS verdict
FROM shares
GROUP BY portfolio_id, month, n, earlier_n
