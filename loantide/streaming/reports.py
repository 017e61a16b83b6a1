"""Streaming reports. They apply the same operators as their batch counterparts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantide.functions.months import month_start, filter_month_range
from loantide.functions.numbers import sum_subtotals
from loantide.operators import buckets, bureau, grading, indicators, segments, vintage
from loantide.operators.snapshots import latest_versions
from loantide.session import (
    cached,
    bind_to_session,
    run_concurrently,
    clone_session_with_small_partitions,
    scale_shuffle_partitions,
)
from loantide.settings import DEFAULTS, Settings
from loantide.sources.filesystem import WATCH_OPTIONS, Location
from loantide.sources.indicator_csv import (
    accepted_records,
    split_and_validate_lines,
    rejected_lines,
)
from loantide.sources.raw_files import RawFiles
from loantide.sources.schemas import SCHEMAS
from loantide.sources.tables import Table
from loantide.streaming.keyed import KeyedTable
from loantide.streaming.sinks import LiveReport, fold, get_latest_per_key, quarantine

log = logging.getLogger(__name__)

# For batches of up to this many loans, broadcast the join keys to filter the lookup tables without a shuffle.
_SMALL_BATCH = 1_000_000

# Snapshot rows take about ten times as much memory in a sort as they do on disk.
_SORTED_READ_BYTES = 2**24

_EXPOSURE_COLUMNS = "month date, grade int, multi_debt int, latent_default int, subprime int, balance double, n bigint"
_INDICATOR_COLUMNS = "item_code1 string, month date, value double, n_records bigint"


def read_arrivals(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream an input table's Parquet files from ``path`` and its subdirectories, using the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, **WATCH_OPTIONS
    )
    return reader.parquet(path)


def live_vintage_cube(
    snapshots: DataFrame, location: Location, settings: Settings = DEFAULTS
) -> LiveReport:
    """Build a streaming vintage cube. Each batch upserts the cells that it changed."""
    table = Table(location)

    def write_batch(cells: DataFrame, _batch_id: int) -> None:
        fold(table, cells, lambda df: get_latest_per_key(df, ["month", "cohort"]))

    cube = vintage.vintage_cube(settings.vintage_population.select(snapshots))
    return LiveReport(cube, write_batch, table, cube.schema, settings.state_partitions)


def live_roll_rates(
    snapshots: DataFrame, location: Location, settings: Settings = DEFAULTS
) -> LiveReport:
    """Build streaming roll rates per portfolio. Late rows change later months' base, so rates are recomputed."""
    table, keys = Table(location), ["portfolio_id"]

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        fold(
            table,
            counts,
            lambda df: buckets.roll_rates(
                get_latest_per_key(df, [*keys, "month"]), keys
            ),
        )

    counts = buckets.count_loans_by_bucket(
        settings.roll_rate_population.select(snapshots), keys
    )
    return LiveReport(
        counts,
        write_batch,
        table,
        buckets.roll_rates(counts, keys).schema,
        settings.state_partitions,
    )


def live_segment_exposure(
    snapshots: DataFrame,
    location: Location,
    bureau_states: DataFrame,
    grades: DataFrame,
    settings: Settings = DEFAULTS,
) -> LiveReport:
    """Build streaming exposure per risk segment, grading batches against ``bureau_states`` and application ``grades``.

    A loan is graded once, on arrival, so both lookup tables must be complete for its month by then. The table also
    stores ``amount``, the balance in whole currency units, to keep totals exact.
    """
    table = Table(location)

    def aggregate_exposure(df: DataFrame) -> DataFrame:
        return df.groupBy(*segments.SEGMENT).agg(
            sum_subtotals("amount").alias("balance"),
            F.sum("n").alias("n"),
            sum_subtotals("amount", unit=None).alias("amount"),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = clone_session_with_small_partitions(batch.sparkSession)
        with cached(bind_to_session(batch, session)) as loans:
            counts = dict(loans.groupBy("month").count().collect())
            scale_shuffle_partitions(session, sum(counts.values()))
            lookups = {
                "customer_id": bureau_states.filter(F.col("month").isin(list(counts))),
                "receipt_no": grades,
            }
            if sum(counts.values()) <= _SMALL_BATCH:
                lookups = {
                    key: df.join(F.broadcast(loans.select(key)), key, "semi")
                    for key, df in lookups.items()
                }
            exposure = segments.risk_segment_exposure(
                grading.grade_loans(loans, *lookups.values()), unit=None
            )
            amounts = exposure.withColumnRenamed("balance", "amount")
            # The stored totals are read in the caller's session; rebind so the joins don't run there too.
            fold(
                table,
                amounts,
                lambda df: aggregate_exposure(bind_to_session(df, session)),
                batch_id,
            )

    loans = settings.segment_population.select(snapshots).select(
        "month", "customer_id", "receipt_no", "balance"
    )
    return LiveReport(loans, write_batch, table, StructType.fromDDL(_EXPOSURE_COLUMNS))


def live_bureau_states(
    records: DataFrame, location: Location, settings: Settings = DEFAULTS
) -> LiveReport:
    """Build a streaming report of each customer's monthly bureau state. Records may arrive out of order."""
    table = KeyedTable(location, ["customer_id", "month"], "month")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, bureau.latest_bureau, batch_id)

    reports = bureau.filter_reports_between(
        records, settings.bureau_from, settings.as_of
    )
    reports = reports.select(
        "customer_id", "month", "record_date", *bureau.STATE_COLUMNS
    )
    return LiveReport(reports, write_batch, table, reports.schema)


def live_clean_snapshots(snapshots: DataFrame, location: Location) -> LiveReport:
    """Deduplicate snapshots by loan and month, partitioned by month. Rows without a valid month are quarantined."""
    table = KeyedTable(location, ["loan_id", "month"], "month")

    def select_valid(df: DataFrame) -> DataFrame:
        return filter_month_range(df, "close_month").select(
            "loan_id", "month", "ppd", "balance", "writeoff", "loaded_at"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: table.merge(select_valid(batch), latest_versions, batch_id),
            lambda: quarantine(
                table, batch.filter(month_start("close_month").isNull()), batch_id
            ),
        )

    return LiveReport(
        snapshots,
        write_batch,
        table,
        select_valid(snapshots).schema,
        read_bytes=_SORTED_READ_BYTES,
    )


def live_indicator_values(
    downloads: RawFiles, location: Location, settings: Settings = DEFAULTS
) -> LiveReport:
    """Build a streaming report of the maximum value and record count per series and month, across all downloads.

    Malformed lines are quarantined. A ``_`` or ``.`` file name prefix marks an upload in progress, and a stream can't
    retract a partially read file. Such files are therefore skipped, logged and listed in ``<location>.unread``.
    """
    # A download covers all months of a few series, so partition by series.
    table = KeyedTable(location, [indicators.SERIES, "month"], "series_group")
    series_group = F.pmod(F.hash(indicators.SERIES), F.lit(settings.series_groups))

    def aggregate_values(df: DataFrame) -> DataFrame:
        return df.groupBy(indicators.SERIES, "month", "series_group").agg(
            F.max("value").alias("value"), F.sum("n_records").alias("n_records")
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(split_and_validate_lines(downloads.line_blocks(batch))) as lines:
            values = indicators.aggregate_observations(accepted_records(lines)).drop(
                "lowest"
            )
            run_concurrently(
                batch.sparkSession,
                lambda: table.merge(
                    values.withColumn("series_group", series_group),
                    aggregate_values,
                    batch_id,
                ),
                lambda: quarantine(table, rejected_lines(lines), batch_id),
            )

    def log_skipped() -> None:
        unread = Table(location.sibling(".unread"))
        skipped_files = downloads.passed_over()
        if example := skipped_files.first():
            log.warning(
                "%s is not read until it is renamed; %s lists all such",
                example.path,
                unread.location.path,
            )
        if example or unread.exists():
            unread.replace(skipped_files)

    return LiveReport(
        downloads.arrivals(),
        write_batch,
        table,
        StructType.fromDDL(_INDICATOR_COLUMNS),
        reconcile=log_skipped,
    )
