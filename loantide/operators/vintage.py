"""The vintage cube and the delinquency rates and curves derived from it.

A vintage, or cohort, is the set of loans originated in one month. The cube describes every vintage at every
month-end close. It is the only pass over loan-level data that the model needs: its size depends on the
number of months, not on the number of loans.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import months_on_book
from loantide.functions.numbers import REPORTING_UNIT, count_where, money_sum

# "Active" measures exclude written-off loans. "Gross" measures include them and count them as delinquent.
# "dq1" and "dq2" are at least one and at least two payments past due.
COUNTS = {
    "active_n": "balance > 0",
    "dq1_n": "balance > 0 AND ppd >= 1",
    "dq2_n": "balance > 0 AND ppd >= 2",
    "gross_n": "true",
    "gross_dq1_n": "ppd >= 1 OR writeoff > 0",
    "gross_dq2_n": "ppd >= 2 OR writeoff > 0",
}
BALANCES = {
    "active_bal": (["balance"], "true"),
    "dq1_bal": (["balance"], "ppd >= 1"),
    "dq2_bal": (["balance"], "ppd >= 2"),
    "gross_bal": (["balance", "writeoff"], COUNTS["gross_n"]),
    "gross_dq1_bal": (["balance", "writeoff"], COUNTS["gross_dq1_n"]),
    "gross_dq2_bal": (["balance", "writeoff"], COUNTS["gross_dq2_n"]),
}

_RATE_TOTALS = ("active_n", "dq2_n", "active_bal", "dq2_bal")
_CURVE_COUNTS = ("active_n", "dq2_n", "gross_n", "gross_dq2_n")


def vintage_cube(
    loans: DataFrame, keys: Sequence[str] = (), unit: float = REPORTING_UNIT
) -> DataFrame:
    """Aggregate six counts and six balances per closing ``month`` and origination ``cohort``; ``mob`` is months on book.

    Every row is counted, including duplicates and corrections. Supports both batch and streaming DataFrames.
    """
    return select_cube_columns(
        loans.groupBy(*keys, "month", cohort()).agg(*cube_measures(unit)), keys
    )


def cohort() -> Column:
    """Return a snapshot row's origination month."""
    return F.trunc("orig_date", "MM").alias("cohort")


def compute_monthly_totals(loans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the cube's measures by month across all cohorts, for reports that don't need the much larger cube."""
    return loans.groupBy(*keys, "month").agg(*cube_measures())


def cube_measures(unit: float | None = REPORTING_UNIT) -> list[Column]:
    """Return the cube's twelve aggregate expressions over snapshot rows."""
    count_aggs = [
        count_where(condition).alias(name) for name, condition in COUNTS.items()
    ]
    return count_aggs + [
        money_sum(*columns, where=condition, unit=unit).alias(name)
        for name, (columns, condition) in BALANCES.items()
    ]


def select_cube_columns(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project measures aggregated by month and cohort onto the cube's schema."""
    return aggregated.select(
        *keys,
        "month",
        "cohort",
        months_on_book("month", "cohort").alias("mob"),
        *COUNTS,
        *BALANCES,
    )


def delinquency_rates(
    cube: DataFrame, keys: Sequence[str] = (), subtotals: bool = False
) -> DataFrame:
    """Compute the monthly share of loans two or more payments past due, by count and by balance.

    Rates are ratios of sums over all vintages, so the input can also come from :func:`compute_monthly_totals`. With
    ``subtotals`` there is also a row for every subset of ``keys``, in which the other keys are null.
    """
    subset_sizes = range(len(keys) + 1) if subtotals else [len(keys)]
    grouping_sets = [
        ["month", *subset]
        for size in subset_sizes
        for subset in combinations(keys, size)
    ]
    return (
        cube.groupingSets(grouping_sets, "month", *keys)
        .agg(*(F.sum(measure).alias(measure) for measure in _RATE_TOTALS))
        .withColumn("dq_rate_n", F.try_divide("dq2_n", "active_n"))
        .withColumn("dq_rate_bal", F.try_divide("dq2_bal", "active_bal"))
    )


def compute_vintage_curves(loans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute delinquency by origination quarter and months on book, excluding and including written-off loans."""
    orig_quarter = F.trunc("orig_date", "quarter")
    mob = months_on_book("month", "orig_date")
    return (
        loans.groupBy(*keys, orig_quarter.alias("vintage"), mob.alias("mob"))
        .agg(*(count_where(COUNTS[name]).alias(name) for name in _CURVE_COUNTS))
        .withColumn("dq2_rate", F.try_divide("dq2_n", "active_n"))
        .withColumn("gross_dq2_rate", F.try_divide("gross_dq2_n", "gross_n"))
    )


def compute_grade_vintage_curves(loans: DataFrame) -> DataFrame:
    """Compute gross delinquency by application grade, origination year and months on book.

    ``loans`` must have the columns ``application_grade`` and ``matches``, which is each row's weight.
    """
    return (
        loans.groupBy(
            F.col("application_grade").alias("grade"),
            F.year("orig_date").alias("orig_year"),
            months_on_book("month", "orig_date").alias("mob"),
        )
        .agg(
            F.sum("matches").alias("gross_n"),
            F.expr(f"sum(if({COUNTS['gross_dq2_n']}, matches, 0)) AS gross_dq2_n"),
        )
        .withColumn("gross_dq2_rate", F.try_divide("gross_dq2_n", "gross_n"))
    )
