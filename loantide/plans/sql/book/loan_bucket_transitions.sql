-- Moves of individual loans between states from one close to the next.
SELECT here.month, here.state AS from_state, coalesce(there.state, 'missing') AS to_state,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY here.month, here.state) AS share
FROM loan_states here
LEFT JOIN loan_states there ON there.loan_id = here.loan_id AND there.month = here.month + INTERVAL 1 MONTH
WHERE here.balance > 0 AND here.month <= DATE '2020-01-01'
GROUP BY 1, 2, 3
