-- Each series' largest value per month, up to the as-of month.
SELECT item_code1, month, max(value) AS value, count(DISTINCT value) AS versions
FROM indicator_numbers
WHERE item_code1 IS NOT NULL AND value IS NOT NULL AND month <= DATE '2020-02-01'
GROUP BY item_code1, month
