"""Loan book reporting jobs that read only the snapshots: vintages, delinquency and roll rates."""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.months import (
    collect_distinct_months,
    shift_month,
    filter_month_range,
)
from loantide.operators import buckets, incidence, outcomes, sketches, totals, vintage
from loantide.operators.populations import filter_by_close_months, is_loaded_since
from loantide.operators.snapshots import (
    latest_versions_with_portfolio,
    build_loan_histories,
)
from loantide.plans.run import Run, digest
from loantide.plans.totals import get_population_totals
from loantide.settings import DEFAULTS, Settings
from loantide.sources.inputs import read_input
from loantide.sources.tables import PartitionProfile, Table

log = logging.getLogger(__name__)

PORTFOLIO = ("portfolio_id",)

# Input tables for stages that depend only on the snapshots.
SNAPSHOTS = ("loan_snapshot",)


def read_vintage_loans(run: Run) -> DataFrame:
    """Read the snapshot rows in the vintage cube's population."""
    return run.settings.vintage_population.select(run.read("loan_snapshot"))


def build_segment_cube(run: Run, keys: tuple[str, ...]) -> DataFrame:
    """Build the cube per segment, reusing the run's shared totals if available."""
    if run.totals_by is None:
        return vintage.vintage_cube(read_vintage_loans(run), keys)
    return totals.cube_from_totals(get_population_totals(run, "in_cube"), keys)


def saved_cube(run: Run) -> DataFrame:
    """Return the saved vintage cube for the whole book."""
    return run.stage(
        "vintage_cube", lambda: build_segment_cube(run, keys=()), SNAPSHOTS
    )


def saved_delinquency_rates(run: Run) -> DataFrame:
    """Return the saved delinquency rates for the whole book, derived from the saved cube."""
    return run.stage(
        "delinquency_rates",
        lambda: vintage.delinquency_rates(saved_cube(run)),
        SNAPSHOTS,
    )


def saved_roll_rates(run: Run) -> DataFrame:
    """Return the saved bucket counts and roll rates for the whole book."""
    return run.stage("roll_rates", lambda: _compute_roll_rates(run, keys=()), SNAPSHOTS)


def saved_portfolio_roll_rates(run: Run) -> DataFrame:
    """Return the saved bucket counts and roll rates for each portfolio."""
    return run.stage(
        "portfolio_roll_rates", lambda: _compute_roll_rates(run, PORTFOLIO), SNAPSHOTS
    )


def vintage_cube(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the vintage cube: six counts and six balances per closing month and origination month."""
    return saved_cube(Run(spark, input_dir, settings))


def vintage_cube_refresh(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally refresh a cube partitioned by month, overwriting only the partitions that have new rows.

    New rows are those loaded at or after ``settings.refresh_since``. If no cube is stored yet for the same products and
    months, it is first built from the remaining rows. ``refreshed`` flags the months that were overwritten.
    """
    run = Run(spark, input_dir, settings)
    since = settings.refresh_since
    cube_table = Table(
        run.output / "vintage_cube_by_month", "month", PartitionProfile.SMALL
    )
    loans = read_vintage_loans(run)
    population_digest = digest(settings.vintage_population)
    if cube_table.stamp() != population_digest:
        cube_table.replace(
            vintage.vintage_cube(loans.filter(~is_loaded_since(since))),
            population_digest,
        )
    refreshed_months = refresh_cube(cube_table, loans, since)
    return cube_table.read().withColumn(
        "refreshed", F.col("month").isin(refreshed_months)
    )


def refresh_cube(cube_table: Table, loans: DataFrame, since: datetime) -> list[date]:
    """Overwrite the month partitions that have rows in ``loans`` loaded at or after ``since``, and return those months.

    Each affected month is recomputed from all its rows rather than appended to, so the refresh is idempotent.
    """
    months = collect_distinct_months(loans.filter(is_loaded_since(since)))
    cube_table.replace_partitions(
        vintage.vintage_cube(filter_by_close_months(loans, months)),
        cube_table.stamp() or "",
    )
    log.info("refreshed %d months of %s", len(months), cube_table.location.path)
    return months


def delinquency_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the book's monthly rate of loans two or more payments past due, by count and by balance."""
    return saved_delinquency_rates(Run(spark, input_dir, settings))


def roll_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the unsecured book's bucket counts and the rates at which current loans roll into buckets 1 to 4."""
    return saved_roll_rates(Run(spark, input_dir, settings)).orderBy("month")


def loan_bucket_transitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the loan-level monthly bucket transition matrix that underlies the unsecured roll rates."""
    snapshots = _read_unsecured_snapshots(Run(spark, input_dir, settings))
    return buckets.count_bucket_transitions(
        build_loan_histories(snapshots), settings.as_of
    )


def delinquency_spells(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each unsecured loan's delinquency spells, distinguishing cures from write-offs and first from repeat arrears."""
    return outcomes.build_delinquency_spells(
        build_loan_histories(
            _read_unsecured_snapshots(Run(spark, input_dir, settings))
        ),
        settings.as_of,
    )


def writeoff_projection(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    observed: int = 12,
    horizon: int = 12,
) -> DataFrame:
    """Project expected write-offs for each portfolio's unsecured loans from recent bucket transitions.

    Transitions from the last ``observed`` months are applied for up to ``horizon`` months.
    """
    recent_snapshots = _read_unsecured_snapshots(
        Run(spark, input_dir, settings), first=shift_month(settings.as_of, -observed)
    )
    transitions = buckets.count_bucket_transitions(
        build_loan_histories(recent_snapshots), settings.as_of
    )
    as_of_loans = latest_versions_with_portfolio(
        filter_by_close_months(recent_snapshots, [settings.as_of])
    )
    return outcomes.project_writeoffs(as_of_loans, transitions, horizon, PORTFOLIO)


def first_delinquency_curves(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each year's loans ever two payments past due, which the cube understates because of cures."""
    # Unlike the cube, these curves need each loan's full history from its first month-end close.
    loans = read_vintage_loans(
        Run(spark, input_dir, replace(settings, cube_from=settings.first_cohort))
    )
    return incidence.compute_first_delinquency_curves(
        incidence.build_loan_spells(loans, settings.as_of)
    )


def portfolio_vintage_curves(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's delinquency by origination quarter and months on book, before and after write-offs."""
    return vintage.compute_vintage_curves(
        read_vintage_loans(Run(spark, input_dir, settings)), PORTFOLIO
    )


def portfolio_delinquency_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly delinquency rates by portfolio and product, with subtotals in which rolled-up keys are null."""
    keys = [*PORTFOLIO, "product_subclass"]
    loans = read_vintage_loans(Run(spark, input_dir, settings)).filter("balance > 0")
    return vintage.delinquency_rates(
        vintage.compute_monthly_totals(loans, keys), keys, subtotals=True
    )


def portfolio_roll_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bucket counts and roll rates for each portfolio."""
    return _compute_roll_rates(Run(spark, input_dir, settings), PORTFOLIO)


def approx_borrower_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct unsecured borrowers, overall and delinquent, per portfolio and year, with deduplicated totals."""
    loans = settings.unsecured_population.select(
        read_input(spark, input_dir, "loan_snapshot")
    )
    return sketches.estimate_borrower_counts(
        loans.withColumn("close_year", F.year("month")), [*PORTFOLIO, "close_year"]
    )


def approx_balance_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate loan-size percentiles per month and bucket, which explain gaps between count and balance rates."""
    loans = settings.unsecured_population.select(
        read_input(spark, input_dir, "loan_snapshot")
    )
    return sketches.estimate_balance_percentiles(
        loans.filter(F.col("ppd").between(0, buckets.MAX_BUCKET)), ["month", "ppd"]
    )


def _read_unsecured_snapshots(run: Run, first: date | None = None) -> DataFrame:
    """Read all unsecured loan snapshots with a valid month up to the as-of month, regardless of balance."""
    snapshots = filter_month_range(
        run.read("loan_snapshot"), "close_month", first, run.settings.as_of
    )
    return snapshots.filter(
        F.col("product_class").isin(list(run.settings.unsecured_classes))
    )


def _compute_roll_rates(run: Run, keys: tuple[str, ...]) -> DataFrame:
    if run.totals_by is None:
        bucket_counts = buckets.count_loans_by_bucket(
            run.settings.roll_rate_population.select(run.read("loan_snapshot")), keys
        )
    else:
        bucket_counts = totals.bucket_counts_from_totals(
            get_population_totals(run, "in_roll_rates"), keys
        )
    return buckets.roll_rates(bucket_counts, keys)
