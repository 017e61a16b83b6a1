-- The predictors in the model, for the months in which all of them exist.
SELECT portfolio_id, month, feature, value, prr3
FROM candidate_features
JOIN feature_availability USING (feature)
WHERE in_model
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY portfolio_id, month)
