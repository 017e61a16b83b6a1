-- Observed beside expected events.
SELECT month, cohort, mob, events, exposure,
       exposure * rate / 100 * prr * crr AS fitted, events / fitted AS actual_to_expected
FROM cell_effects
