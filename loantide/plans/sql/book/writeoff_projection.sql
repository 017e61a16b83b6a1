-- Today's book, spread forward over the states one move at a time.
WITH RECURSIVE moves AS (
    SELECT from_state, to_state, sum(n) / sum(sum(n)) OVER (PARTITION BY from_state) AS chance
    FROM loan_bucket_transitions
    WHERE month >= DATE '2019-02-01' AND to_state <> 'missing'
    GROUP BY from_state, to_state
), today AS (
    SELECT portfolio_id, state, count(*) AS n, sum(balance) / 1e8 AS balance
    FROM loan_states
    WHERE month = DATE '2020-02-01' AND balance > 0
    GROUP BY portfolio_id, state
), spread AS (
    SELECT DISTINCT state, 0 AS horizon, state AS reached, 1::DOUBLE AS share FROM today
    UNION ALL
    SELECT state, horizon + 1, coalesce(to_state, reached), sum(share * coalesce(chance, 1))
    FROM spread
    LEFT JOIN moves ON from_state = reached
    WHERE horizon < 12
    GROUP BY 1, 2, 3
)
SELECT portfolio_id, state, horizon, n, balance, sum(if(reached = 'written_off', share, 0)) AS p_writeoff,
       n * p_writeoff AS expected_n, balance * p_writeoff AS expected_bal
FROM today
JOIN spread USING (state)
WHERE horizon > 0
GROUP BY portfolio_id, state, horizon, n, balance
