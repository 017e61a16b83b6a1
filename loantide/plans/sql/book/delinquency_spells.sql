-- Runs of delinquent months, each numbered by the starts so far.
WITH delinquent AS (
    SELECT *, lag(month) OVER (PARTITION BY loan_id ORDER BY month) AS last_time
    FROM loan_states
    WHERE balance > 0 AND ppd >= 2
), numbered AS (
    SELECT *, count(*) FILTER (last_time IS DISTINCT FROM month - INTERVAL 1 MONTH)
                  OVER (PARTITION BY loan_id ORDER BY month)::INT AS spell_no
    FROM delinquent
), spells AS (
    SELECT loan_id, spell_no, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS n_months,
           max(ppd) AS peak_ppd, first(balance ORDER BY month) AS start_balance,
           (date_diff('month', first(last_time ORDER BY month), min(month)) - 1)::INT AS gap_months
    FROM numbered
    GROUP BY loan_id, spell_no
)
SELECT spells.*,
       CASE WHEN end_month = DATE '2020-02-01' THEN 'open'
            WHEN later.state IN ('0', '1') THEN 'cured'
            ELSE coalesce(later.state, 'missing') END AS outcome
FROM spells
LEFT JOIN loan_states later ON later.loan_id = spells.loan_id AND later.month = end_month + INTERVAL 1 MONTH
