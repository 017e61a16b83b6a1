-- What loan age, vintage quality and the market contribute to each month's rate.
SELECT month,
       sum(events) / sum(exposure) AS actual_rate,
       sum(exposure * coalesce(rate, 0) / 100) / sum(exposure) AS age_rate,
       sum(exposure * coalesce(rate, 0) / 100 * coalesce(crr, 0)) / sum(exposure) AS structural_rate,
       prr
FROM cell_effects
GROUP BY month, prr
