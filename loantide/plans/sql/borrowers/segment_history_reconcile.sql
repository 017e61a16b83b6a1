-- Stored beside fresh segments, for the months that both have.
WITH old AS (SELECT * FROM dated_history SEMI JOIN risk_segment_exposure USING (month)),
     fresh AS (SELECT * FROM risk_segment_exposure SEMI JOIN dated_history USING (month))
SELECT coalesce(old.month, fresh.month) AS month,
       coalesce(old.grade, fresh.grade) AS grade,
       coalesce(old.multi_debt, fresh.multi_debt) AS multi_debt,
       coalesce(old.latent_default, fresh.latent_default) AS latent_default,
       coalesce(old.subprime, fresh.subprime) AS subprime,
       old.balance AS stored_balance, fresh.balance AS fresh_balance, old.n AS stored_n, fresh.n AS fresh_n,
       CASE WHEN fresh.month IS NULL THEN 'stored_only'
            WHEN old.month IS NULL THEN 'fresh_only'
            WHEN old.n = fresh.n AND abs(old.balance - fresh.balance) < 5e-9 THEN 'same'
            ELSE 'changed' END AS status
FROM old
FULL JOIN fresh
    ON old.month = fresh.month AND old.grade IS NOT DISTINCT FROM fresh.grade AND old.multi_debt = fresh.multi_debt
   AND old.latent_default = fresh.latent_default AND old.subprime = fresh.subprime
