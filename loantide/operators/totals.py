"""Single-pass pre-aggregation of the snapshots, shared by several reports.

The cube and the roll rates cover different loans. Grouping by population membership flags produces a small table
from which both can be derived, for little more than the cost of the cube.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import FIRST_MONTH, filter_month_range
from loantide.functions.numbers import REPORTING_UNIT, sum_subtotals
from loantide.operators import buckets, vintage
from loantide.operators.populations import Population, membership_flags


def compute_book_totals(
    snapshots: DataFrame,
    populations: Mapping[str, Population],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate cube measures and bucket counts by month, cohort and a boolean flag for each named population.

    Balances stay in whole currency units, so further aggregation remains exact.
    """
    first_month = min(
        population.first_month or FIRST_MONTH for population in populations.values()
    )
    return (
        filter_month_range(snapshots, "close_month", first_month)
        .filter(
            reduce(
                operator.or_,
                (population.loan_condition() for population in populations.values()),
            )
        )
        .groupBy(*keys, "month", vintage.cohort(), *membership_flags(populations))
        .agg(*vintage.cube_measures(unit=None), *buckets.bucket_measures())
    )


def cube_from_totals(
    totals: DataFrame, keys: Sequence[str] = (), unit: float = REPORTING_UNIT
) -> DataFrame:
    """Roll up rows from :func:`compute_book_totals` into a vintage cube."""
    count_aggs = [F.sum(name).alias(name) for name in vintage.COUNTS]
    balance_aggs = [sum_subtotals(name, unit).alias(name) for name in vintage.BALANCES]
    return vintage.select_cube_columns(
        totals.groupBy(*keys, "month", "cohort").agg(*count_aggs, *balance_aggs), keys
    )


def bucket_counts_from_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up rows from :func:`compute_book_totals` into monthly bucket counts."""
    count_aggs = [
        F.sum(name).alias(name) for name in totals.columns if name.startswith("bucket_")
    ]
    return totals.groupBy(*keys, "month").agg(*count_aggs)
