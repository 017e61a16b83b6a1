-- Which candidates have a value in the last month to forecast.
SELECT feature,
       count(value) FILTER (month = DATE '2020-08-01') = 1 AS available,
       available AND eligible AS in_model,
       count(value)::INT AS n_months,
       max(month) FILTER (value IS NOT NULL) AS last_month
FROM candidate_features
WHERE portfolio_id IS NULL
GROUP BY feature, eligible
