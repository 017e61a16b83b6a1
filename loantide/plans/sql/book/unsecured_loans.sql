-- Unsecured loans that owe money, up to the as-of month.
SELECT *
FROM dated_snapshots
WHERE month <= DATE '2020-02-01' AND product_class = '신용' AND balance > 0
