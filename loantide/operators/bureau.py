"""Credit-bureau reports: monthly customer state and grade migration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import shift_month
from loantide.functions.numbers import money_sum, sum_subtotals

STATE_COLUMNS = ("grade", "open_loans", "overdue_days", "subprime_amt")

# For each integer type, a SQL literal that is out of range whether positive or negated.
_OUT_OF_RANGE = {"int": "5000000000L", "bigint": "10000000000000000000BD"}


def filter_reports_between(
    reports: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Filter to reports dated from ``first_month`` to ``last_month`` inclusive, and add a ``month`` column."""
    day = F.col("record_date")
    return reports.filter(
        (day >= first_month) & (day < shift_month(last_month, 1))
    ).withColumn("month", F.trunc(day, "MM"))


def latest_bureau(
    reports: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Deduplicate reports to one row per customer and month, using the month's latest report date.

    If several reports share that date, each column takes its maximum among them, so a row may combine
    reports. A column is null if it is null in all of them; it is never filled from an earlier report. The result
    can be unioned with new reports and passed back in for incremental processing.
    """
    dtypes = dict(reports.dtypes)
    aggregates = [
        _max_on_latest_date(column, dtypes[column]).alias(column) for column in columns
    ]
    return reports.groupBy("customer_id", "month").agg(
        F.max("record_date").alias("record_date"), *aggregates
    )


def _max_on_latest_date(column: str, sql_type: str) -> Column:
    """Return an aggregate equivalent to ``max(struct(record_date, column)).column`` within a month.

    Packing the day and the value into one number allows hash aggregation, which halves the
    runtime; a struct would force a sort on both sides of the shuffle.
    """
    bound = _OUT_OF_RANGE[sql_type]
    packed_max = f"max(day(record_date) * 2 * {bound} + coalesce({column}, -{bound}))"
    return F.expr(
        f"CAST(nullif({packed_max} - day(max(record_date)) * 2 * {bound}, -{bound}) AS {sql_type})"
    )


def compute_grade_migration(
    loans: DataFrame, bureau_states: DataFrame, lag_months: int
) -> DataFrame:
    """Aggregate borrower counts and balances by month, bureau grade ``lag_months`` earlier, and current grade.

    Loans are pre-aggregated to one row per borrower and month to avoid skewed join keys.
    """
    current_grades = bureau_states.select(
        "customer_id", "month", F.col("grade").alias("to_grade")
    )
    prior_grades = bureau_states.select(
        "customer_id",
        F.add_months("month", lag_months).alias("month"),
        F.col("grade").alias("from_grade"),
    )
    return (
        loans.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(money_sum("balance", unit=None).alias("owed"))
        .join(current_grades, ["customer_id", "month"], "left")
        .join(prior_grades, ["customer_id", "month"], "left")
        .groupBy("month", "from_grade", "to_grade")
        .agg(F.count("*").alias("customers"), sum_subtotals("owed").alias("balance"))
    )
