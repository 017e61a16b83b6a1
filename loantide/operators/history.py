"""Merge new batches into the stored risk segment history.

Bureau data covers only the last few years, so older months exist only in the history. A merge overwrites
the batch's first month and inserts months missing from the history. All other overlapping months keep their
stored rows, so published figures don't change.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import (
    month_range,
    collect_distinct_months,
    filter_month_range,
)
from loantide.functions.numbers import REPORTING_UNIT, count_where
from loantide.operators.populations import filter_by_close_months
from loantide.operators.segments import SEGMENT
from loantide.session import run_concurrently


def normalize_history(segment_history: DataFrame) -> DataFrame:
    """Convert a legacy system's history to this library's schema, dropping rows without a valid month."""
    return filter_month_range(segment_history, "close_month").select(
        *SEGMENT, "balance", "n", F.lit("history").alias("origin")
    )


def compute_fingerprint(history: DataFrame) -> str:
    """Return a fingerprint of the history's contents that is independent of row order and file layout."""
    row_count, checksum = history.selectExpr(
        "count(*)", "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20)))"
    ).first()
    return f"{row_count}:{checksum}"


def build_refresh_plan(history: DataFrame, loans: DataFrame) -> DataFrame:
    """Determine the merge action for each month: ``add``, ``replace``, ``skip`` or ``keep``.

    Grading never drops loans, so ``loans`` covers the same months as the batch and the plan needs no join.
    """
    first_batch_month = F.min(F.when(F.col("loan_rows") > 0, F.col("month"))).over(
        Window.orderBy("month")
    )
    action = (
        F.when(F.col("history_rows") == 0, "add")
        .when(F.col("loan_rows") == 0, "keep")
        .when(F.col("month") == first_batch_month, "replace")
        .otherwise("skip")
    )
    return (
        loans.selectExpr("month", "true AS fresh")
        .unionByName(history.selectExpr("month", "false AS fresh"))
        .groupBy("month")
        .agg(
            count_where("fresh").alias("loan_rows"),
            count_where("NOT fresh").alias("history_rows"),
        )
        .select("month", action.alias("action"), "loan_rows", "history_rows")
    )


def get_refresh_months(
    history: DataFrame, loans: DataFrame, first_month: date, last_month: date
) -> list[date]:
    """Return the months from ``first_month`` to ``last_month`` to merge from the batch, provided they have ``loans``.

    ``loans`` is only used to find the start of the batch. That is almost always ``first_month``, which can be
    confirmed by finding a single row.
    """
    batch_start, stored_months = run_concurrently(
        history.sparkSession,
        lambda: (
            collect_distinct_months(loans)[:1]
            if filter_by_close_months(loans, [first_month]).isEmpty()
            else [first_month]
        ),
        lambda: collect_distinct_months(history),
    )
    return sorted(
        set(month_range(first_month, last_month))
        .difference(stored_months)
        .union(batch_start)
    )


def merge_history(
    history: DataFrame, batch: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Overwrite ``months`` in the history with the batch's rows. Each month comes entirely from one source."""
    is_refreshed = F.col("month").isin(list(months))
    return history.filter(~is_refreshed).unionByName(batch.filter(is_refreshed))


def reconcile_segments(
    stored: DataFrame, fresh: DataFrame, tolerance: float = 0.5 / REPORTING_UNIT
) -> DataFrame:
    """Compare stored and fresh segments for the months present in both.

    ``status`` is ``stored_only``, ``fresh_only``, ``changed``, or ``same`` if the counts are equal and the
    balances are within ``tolerance``, by default half a currency unit.
    """
    measures = ["stored_balance", "fresh_balance", "stored_n", "fresh_n"]
    status_expr = f"""
        CASE
            WHEN fresh_n IS NULL THEN 'stored_only'
            WHEN stored_n IS NULL THEN 'fresh_only'
            WHEN stored_n = fresh_n AND abs(stored_balance - fresh_balance) < {tolerance!r}D THEN 'same'
            ELSE 'changed'
        END
    """
    month_window = Window.partitionBy("month")
    # Union and group so that null grades match each other, which they would not in an equi-join.
    return (
        stored.selectExpr(*SEGMENT, "balance AS stored_balance", "n AS stored_n")
        .unionByName(
            fresh.selectExpr(*SEGMENT, "balance AS fresh_balance", "n AS fresh_n"),
            allowMissingColumns=True,
        )
        .groupBy(*SEGMENT)
        .agg(*(F.max(measure).alias(measure) for measure in measures))
        .withColumn(
            "in_both",
            (F.count("stored_n").over(month_window) > 0)
            & (F.count("fresh_n").over(month_window) > 0),
        )
        .filter("in_both")
        .selectExpr(*SEGMENT, *measures, f"{status_expr} AS status")
    )
