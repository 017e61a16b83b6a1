"""Credit grade monitoring: discriminatory power (Gini, KS) and population stability (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ordinal grade range, from best to worst. It excludes unrated borrowers and unrecognised codes.
BEST_GRADE, WORST_GRADE = 1, 10

# The conventional PSI thresholds for the "watch" and "shifted" verdicts.
_WATCH_FROM, _SHIFTED_FROM = 0.1, 0.25


def compute_grade_discrimination(outcomes: DataFrame) -> DataFrame:
    """Compute the monthly Gini coefficient and KS statistic, measuring how well grades separate good and bad loans.

    ``outcomes`` holds the loan count ``n`` and bad-loan count ``bad_n`` by month, grade and any other dimensions.

    ``gini`` is 1 if every bad loan had a worse grade than every good one, and 0 if grades have no predictive power.
    ``ks`` is the maximum distance between the cumulative grade distributions of good and bad loans. Both are null
    for a month with no good loans or no bad loans.
    """
    month_window = Window.partitionBy("month")
    cumulative_shares = {
        f"{label}_accepted": F.try_divide(
            F.sum(label).over(month_window.orderBy("grade")),
            F.sum(label).over(month_window),
        )
        for label in ("good", "bad")
    }
    # Over all pairs of a good and a bad loan: the share concordant or tied, minus the share discordant or tied.
    gini_sql = "try_divide(sum(bad * good_accepted), sum(bad)) - try_divide(sum(good * bad_accepted), sum(good))"
    return (
        outcomes.filter(F.col("grade").between(BEST_GRADE, WORST_GRADE))
        .groupBy("month", "grade")
        .agg(F.sum("bad_n").alias("bad"), F.expr("sum(n - bad_n) AS good"))
        .withColumns(cumulative_shares)
        .groupBy("month")
        .agg(
            F.expr("sum(good + bad) AS n"),
            F.expr("sum(bad) AS bad_n"),
            F.expr(gini_sql).alias("gini"),
            F.expr("max(abs(good_accepted - bad_accepted)) AS ks"),
        )
    )


def compute_grade_psi(
    segments: DataFrame, months: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the population stability index ``psi`` of loans by grade, against the distribution ``months`` earlier.

    Ungraded loans form their own bin. A grade present in only one of the two months gets a count of 0.5
    in the other, which keeps the index finite. A month without a baseline month produces no row.
    """
    current = segments.selectExpr(*keys, "month", "grade", "n", "0L AS earlier_n")
    baseline = segments.selectExpr(
        *keys,
        f"add_months(month, {months}) AS month",
        "grade",
        "0L AS n",
        "n AS earlier_n",
    )
    month_window = Window.partitionBy(*keys, "month")
    share, baseline_share = (
        F.try_divide(F.greatest(n, F.lit(0.5)), F.sum(n).over(month_window))
        for n in ("n", "earlier_n")
    )
    psi = F.col("psi")
    verdict = (
        F.when(psi >= _SHIFTED_FROM, "shifted")
        .when(psi >= _WATCH_FROM, "watch")
        .otherwise("stable")
    )
    counts = [F.sum("n").alias("n"), F.sum("earlier_n").alias("earlier_n")]
    return (
        current.unionByName(baseline)
        .groupBy(*keys, "month", "grade")
        .agg(*counts)
        .withColumn("term", (share - baseline_share) * F.log(share / baseline_share))
        .groupBy(*keys, "month")
        .agg(*counts, F.sum("term").alias("psi"))
        .filter("n > 0 AND earlier_n > 0")
        .withColumn("verdict", verdict)
    )
