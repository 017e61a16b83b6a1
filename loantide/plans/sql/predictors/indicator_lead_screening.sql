-- Correlation of every series with the smoothed period effect six to nine months later.
WITH wanted AS (SELECT item_code1, unnest([6, 7, 8, 9]) AS lead_months FROM indicator_forward_fill GROUP BY item_code1),
     pairs AS (
         SELECT item_code1, lead_months, value, prr3
         FROM wanted
         JOIN indicator_forward_fill earlier USING (item_code1)
         JOIN period_trend_labels later ON later.month = earlier.month + to_months(lead_months)
     )
SELECT item_code1, lead_months, count(value)::INT AS n_pairs,
       if(n_pairs >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT prr3) > 1,
          corr(value, prr3), NULL) AS correlation
FROM wanted
LEFT JOIN pairs USING (item_code1, lead_months)
GROUP BY item_code1, lead_months
