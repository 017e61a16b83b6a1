"""Delinquency buckets: loan counts by payments past due, roll rates and transitions between buckets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.numbers import count_where
from loantide.operators.series import lag_by_months

MAX_BUCKET = 4


def count_loans_by_bucket(
    loans: DataFrame, keys: Sequence[str] = (), max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Count loans per month in each bucket from 0 to ``max_bucket`` payments past due. Other loans aren't counted."""
    return loans.groupBy(*keys, "month").agg(*bucket_measures(max_bucket))


def bucket_measures(max_bucket: int = MAX_BUCKET) -> list[Column]:
    """Return the aggregate expressions ``bucket_0``, ``bucket_1`` and so on, which count snapshot rows per bucket."""
    return [
        count_where(f"ppd = {bucket}").alias(f"bucket_{bucket}")
        for bucket in range(max_bucket + 1)
    ]


def roll_rates(
    counts: DataFrame, keys: Sequence[str] = (), max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add ``roll_k``: bucket ``k`` as a percentage of the loans that were current ``k`` calendar months before.

    These are ratios of aggregate counts; :func:`count_bucket_transitions` tracks individual loans. A rate is null
    if the earlier month is missing or had no current loans.
    """
    rates = {
        f"roll_{k}": F.try_divide(
            F.expr(f"100D * bucket_{k}"), lag_by_months("bucket_0", k, keys)
        )
        for k in range(1, max_bucket + 1)
    }
    return counts.withColumns(rates)


def loan_state(max_bucket: int = MAX_BUCKET) -> Column:
    """Return a snapshot row's bucket, grouping those above ``max_bucket``, or its status if it has no bucket."""
    return F.expr(f"""
        CASE
            WHEN balance <= 0 OR balance IS NULL THEN if(writeoff > 0, 'written_off', 'closed')
            WHEN ppd IS NULL THEN 'unknown'
            WHEN ppd > {max_bucket} THEN '{max_bucket + 1}+'
            ELSE string(greatest(ppd, 0))
        END
        """)


def with_state_transitions(
    snapshots: DataFrame, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Add each loan-month's ``from_state`` and next month's ``to_state``, which is ``missing`` if there is no row."""
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    has_next_month = F.lead("month").over(loan_window) == F.add_months("month", 1)
    to_state = F.when(has_next_month, F.lead("from_state").over(loan_window)).otherwise(
        "missing"
    )
    return snapshots.withColumn("from_state", loan_state(max_bucket)).withColumn(
        "to_state", to_state
    )


def count_bucket_transitions(
    snapshots: DataFrame, last_close: date, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Count loans by state transition between consecutive month-end closes.

    Args:
        snapshots: One row per loan and month, so each loan's window partition is bounded by the number of months.
        last_close: The last complete month. Only transitions that start before it are counted.
        max_bucket: The highest bucket reported separately; higher ones are grouped into one state.

    Only loans with a positive starting balance count. A loan with no row in the next month moves to ``missing``.
    ``share`` sums to 1 for each month and starting state.
    """
    return (
        with_state_transitions(snapshots, max_bucket)
        .filter((F.col("balance") > 0) & (F.col("month") < last_close))
        .groupBy("month", "from_state", "to_state")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "share",
            F.col("n") / F.sum("n").over(Window.partitionBy("month", "from_state")),
        )
    )
