-- The three macro series side by side, filled forward.
SELECT month,
       last_value(max(value) FILTER (item_code1 = 'FMB') IGNORE NULLS) OVER so_far AS inflation_exp,
       last_value(max(value) FILTER (item_code1 = 'MO3AC') IGNORE NULLS) OVER so_far AS card_dq,
       last_value(max(value) FILTER (item_code1 = 'I16E') IGNORE NULLS) OVER so_far AS leading_index
FROM indicator_numbers
WHERE item_code1 IN ('FMB', 'MO3AC', 'I16E')
GROUP BY month
WINDOW so_far AS (ORDER BY month)
