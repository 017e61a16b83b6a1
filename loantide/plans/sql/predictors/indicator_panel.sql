-- The six source series on one calendar.
WITH calendar AS (
    SELECT unnest(generate_series(min(month), DATE '2020-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM macro_indicator_table
)
SELECT month, inflation_exp, card_dq, leading_index, housing_index, prr,
       low_grade_share, multi_debt_share, latent_default_share, subprime_share,
       roll_1, roll_2, roll_3, roll_4, dq_rate_n, dq_rate_bal
FROM calendar
LEFT JOIN macro_indicator_table USING (month)
LEFT JOIN (SELECT * FROM housing_index_load WHERE series_name = 'national') USING (month)
LEFT JOIN (SELECT * FROM period_effects WHERE portfolio_id IS NULL) USING (month)
LEFT JOIN risk_shares USING (month)
LEFT JOIN roll_rates USING (month)
LEFT JOIN delinquency_rates USING (month)
