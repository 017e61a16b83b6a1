"""Population filters that define which snapshot rows a report includes."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import (
    FIRST_MONTH,
    LAST_MONTH,
    to_month_key,
    filter_month_range,
)


@dataclass(frozen=True)
class Population:
    """Snapshot rows with a valid closing month and a positive balance, restricted by optional filters.

    Product codes match exactly and ranges are inclusive. All predicates reference stored columns, so
    they can be pushed down to the scan.

    Attributes:
        first_month, last_month: The range of closing months.
        first_cohort: The earliest origination month.
        classes, subclasses: The product codes to include.
        with_written_off: Also include written-off loans with no outstanding balance.
    """

    first_month: date | None = None
    last_month: date | None = None
    first_cohort: date | None = None
    classes: Collection[str] | None = None
    subclasses: Collection[str] | None = None
    with_written_off: bool = False

    def select(self, snapshots: DataFrame) -> DataFrame:
        """Filter snapshots to this population and add the closing ``month``. Duplicates are kept."""
        return filter_month_range(
            snapshots, "close_month", self.first_month, self.last_month
        ).filter(self.loan_condition())

    def contains(self) -> Column:
        """Return a membership predicate that is never null. Requires a ``month`` column."""
        in_range = F.col("month").between(
            self.first_month or FIRST_MONTH, self.last_month or LAST_MONTH
        )
        return (in_range & self.loan_condition()).eqNullSafe(True)

    def loan_condition(self) -> Column:
        """Return the combined predicate for all filters except the closing month."""
        condition = F.expr(
            "balance > 0 OR writeoff > 0" if self.with_written_off else "balance > 0"
        )
        if self.first_cohort is not None:
            condition &= F.col("orig_date") >= self.first_cohort
        if self.classes is not None:
            condition &= F.col("product_class").isin(list(self.classes))
        if self.subclasses is not None:
            condition &= F.col("product_subclass").isin(list(self.subclasses))
        return condition


def filter_by_close_months(snapshots: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter snapshots to the given closing months."""
    return snapshots.filter(
        F.col("close_month").isin([to_month_key(month) for month in months])
    )


def is_loaded_since(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded at or after ``cutoff``, independent of the session and system time zones."""
    return F.expr(f"loaded_at >= TIMESTAMP_NTZ '{cutoff.isoformat()}'")


def membership_flags(populations: Mapping[str, Population]) -> list[Column]:
    """Return one boolean membership column per population, aliased to the population's name."""
    return [
        population.contains().alias(name) for name, population in populations.items()
    ]


def compute_population_overlaps(
    snapshots: DataFrame, populations: Mapping[str, Population]
) -> DataFrame:
    """Aggregate monthly row counts, balances and write-offs for each observed combination of populations."""
    return (
        filter_month_range(snapshots, "close_month")
        .groupBy("month", *membership_flags(populations))
        .agg(
            F.count("*").alias("n"),
            F.zeroifnull(F.sum("balance")).alias("balance"),
            F.zeroifnull(F.sum("writeoff")).alias("writeoff"),
        )
    )
