-- How well grades 1 to 10 rank the loans that turned bad, by comparing every grade with every other.
WITH graded AS (
    SELECT month, grade, sum(bad_n) AS bad, sum(n - bad_n) AS good
    FROM segment_delinquency
    WHERE grade BETWEEN 1 AND 10
    GROUP BY month, grade
), compared AS (
    SELECT month,
           sum(other.bad) AS all_bad,
           sum(other.good) AS all_good,
           sum(own.bad * other.good * sign(own.grade - other.grade)) AS net_pairs,
           sum(other.good) FILTER (other.grade <= own.grade) / nullif(all_good, 0)
               - sum(other.bad) FILTER (other.grade <= own.grade) / nullif(all_bad, 0) AS gap
    FROM graded own JOIN graded other USING (month)
    GROUP BY month, own.grade
)
SELECT month, (all_bad + all_good)::BIGINT AS n, all_bad::BIGINT AS bad_n,
       sum(net_pairs) / nullif(all_bad * all_good, 0) AS gini, max(abs(gap)) AS ks
FROM compared
GROUP BY month, all_bad, all_good
