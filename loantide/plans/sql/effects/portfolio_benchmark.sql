-- Each seasoned loan is expected to be delinquent at the fitted rate of the whole book's cell.
WITH monthly AS (
    SELECT portfolio_id, month, count(*) AS exposure, count(*) FILTER (ppd >= 2) AS events,
           sum(coalesce(book.fitted / book.exposure, 0)) AS expected
    FROM cube_loans
    JOIN apc_fitted_cells book USING (month, cohort)
    WHERE balance > 0
    GROUP BY portfolio_id, month
)
SELECT *, events / nullif(expected, 0) AS actual_to_expected,
       sum(events) OVER last_year / nullif(sum(expected) OVER last_year, 0) AS actual_to_expected_12m
FROM monthly
WINDOW last_year AS (PARTITION BY portfolio_id ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
