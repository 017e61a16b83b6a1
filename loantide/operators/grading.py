"""Attach grades and risk flags to loans.

A loan uses its customer's bureau grade for the same month and falls back to the grade at application time.
A receipt can match several credit checks, in which case the loan counts once per check. To avoid join
fan-out, the match count is stored in the weight column ``matches``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.operators.bureau import latest_bureau
from loantide.operators.skew import Lookup, left_join_lookups

NEW_LOAN_TASK = "01"

# Inclusive thresholds: open loans for the multi-debt flag, and days overdue for the latent-default flag.
MULTI_DEBT_LOANS = 3
LATENT_DEFAULT_DAYS = 30

FLAGS = ("multi_debt", "latent_default", "subprime")


def count_application_grades(
    applications: DataFrame, credit_info: DataFrame, task_type: str = NEW_LOAN_TASK
) -> DataFrame:
    """Count credit checks per receipt and grade, returning ``(receipt_no, application_grade, matches)``.

    A task with no matching credit check counts once, with a null grade.
    """
    check_counts = credit_info.groupBy("request_id", "grade").agg(
        F.count("*").alias("checks")
    )
    tasks = applications.filter(F.col("task_type") == task_type).select(
        "receipt_no", "request_id"
    )
    return (
        left_join_lookups(tasks, Lookup(check_counts, ["request_id"]))
        .groupBy("receipt_no", F.col("grade").alias("application_grade"))
        .agg(F.expr("sum(coalesce(checks, 1)) AS matches"))
    )


def join_application_grade(
    loans: DataFrame, application_grades: DataFrame, *lookups: Lookup
) -> DataFrame:
    """Left join ``application_grade`` and ``matches`` from :func:`count_application_grades`, plus any extra lookups.

    Unmatched loans are kept with ``matches`` set to 1.
    """
    return left_join_lookups(
        loans, Lookup(application_grades, ["receipt_no"]), *lookups
    ).fillna({"matches": 1})


def add_risk_flags(
    reports: DataFrame,
    min_loans: int = MULTI_DEBT_LOANS,
    min_days: int = LATENT_DEFAULT_DAYS,
) -> DataFrame:
    """Add 0/1 flags for debt at multiple lenders, unresolved arrears at other lenders and debt at subprime lenders."""
    conditions = (
        f"open_loans >= {min_loans}",
        f"overdue_days >= {min_days}",
        "subprime_amt > 0",
    )
    return reports.withColumns(
        {
            flag: F.expr(f"if({condition}, 1, 0)")
            for flag, condition in zip(FLAGS, conditions)
        }
    )


def get_monthly_bureau_grades(flagged_reports: DataFrame) -> DataFrame:
    """Return the latest bureau grade and risk flags (see :func:`add_risk_flags`) per customer and month.

    A daily maximum triggers a flag if and only if some value that day does, so reports can be flagged before
    aggregation. This keeps the amount columns out of the shuffle.
    """
    return latest_bureau(flagged_reports, ("grade", *FLAGS)).drop("record_date")


def grade_loans(
    loans: DataFrame,
    bureau_grades: DataFrame,
    application_grades: DataFrame,
    *lookups: Lookup,
) -> DataFrame:
    """Add ``bureau_grade``, ``application_grade``, the effective ``grade``, the risk flags and ``matches``.

    Args:
        loans: Snapshot rows with a ``month`` column.
        bureau_grades: Output of :func:`get_monthly_bureau_grades`. Values are never carried over to another month.
        application_grades: Output of :func:`count_application_grades`.
        lookups: Additional lookup tables to join in the same pass.
    """
    bureau_lookup = Lookup(
        bureau_grades.withColumnRenamed("grade", "bureau_grade"),
        ["customer_id", "month"],
    )
    joined = join_application_grade(
        loans, application_grades, bureau_lookup, *lookups
    ).fillna(0, FLAGS)
    return joined.withColumn("grade", F.coalesce("bureau_grade", "application_grade"))


def explode_matches(graded_loans: DataFrame, block: int = 10_000) -> DataFrame:
    """Repeat each row ``matches`` times, exploding in chunks of size ``block`` to avoid building large arrays."""
    return (
        graded_loans.withColumn(
            "done", F.expr(f"explode(sequence(0L, matches - 1, {block}L))")
        )
        .withColumn(
            "repeat", F.expr(f"explode(sequence(1L, least(matches - done, {block}L)))")
        )
        .drop("matches", "done", "repeat")
    )


def compute_grade_source_coverage(
    loans: DataFrame, graded_loans: DataFrame
) -> DataFrame:
    """Compute monthly row counts and balances before and after grading, with a breakdown by grade source."""

    def sum_where(value_expr: str, condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, {value_expr}, 0)) AS {alias}")

    loan_totals = loans.groupBy("month").agg(
        F.count("*").alias("loan_rows"), F.sum("balance").alias("loan_balance")
    )
    graded_totals = graded_loans.groupBy("month").agg(
        sum_where("matches", "true", "joined_rows"),
        sum_where("matches * balance", "true", "joined_balance"),
        sum_where("matches", "bureau_grade IS NOT NULL", "bureau_rows"),
        sum_where(
            "matches", "bureau_grade IS NULL AND grade IS NOT NULL", "application_rows"
        ),
        sum_where("matches", "grade IS NULL", "ungraded_rows"),
        sum_where("matches * balance", "grade IS NULL", "ungraded_balance"),
    )
    return loan_totals.join(graded_totals, "month")
