"""Jobs that build a live report by replaying the existing input in load-time order.

Rows loaded before ``settings.refresh_since`` form the backlog and are streamed directly from the source. Later rows
are delivered to an inbox directory in batches: those loaded before the as-of month, then the rest. For each batch
the stream resumes from its checkpoint, processes the available data and stops, as in a scheduled run.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.operators.populations import is_loaded_since
from loantide.plans.live import LIVE_REPORTS
from loantide.plans.run import Run
from loantide.session import run_concurrently
from loantide.settings import DEFAULTS, Settings
from loantide.sources.filesystem import Location
from loantide.sources.inputs import stream_input
from loantide.sources.raw_files import RawFiles, unpack_files
from loantide.streaming.reports import live_indicator_values, read_arrivals
from loantide.streaming.sinks import LiveReport


def stream_vintage_cube(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the vintage cube from snapshot rows, including arbitrarily late ones."""
    return _replay(Run(spark, input_dir, settings), "vintage_cube")


def stream_roll_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update portfolio roll rates, correcting later months when a late row changes their denominator."""
    return _replay(Run(spark, input_dir, settings), "roll_rates")


def stream_snapshot_upsert(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert snapshots into a table keyed by loan and month, handling duplicates, corrections and late rows."""
    return _replay(Run(spark, input_dir, settings), "clean_snapshots")


def stream_latest_bureau(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each customer's monthly bureau state from out-of-order reports."""
    return _replay(Run(spark, input_dir, settings), "bureau_states")


def stream_segment_exposure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade and flag incoming loans, and incrementally update the exposure per risk segment."""
    return _replay(Run(spark, input_dir, settings), "segment_exposure")


def stream_indicator_files(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Watch a directory for indicator downloads and merge each new file into a table of monthly values.

    Downloads have no load timestamp, so they are split into ``deliveries`` batches by file name hash.
    """
    run = Run(spark, input_dir, settings)
    staging_dir, inbox_dir, location = _new_stream_folders(run)
    partition_dir = F.format_string(
        "delivery=%d", F.pmod(F.xxhash64("file_name"), F.lit(deliveries))
    )
    unpack_files(
        run.read("indicator_files"), "file_name", staging_dir, subfolder=partition_dir
    )
    downloads = RawFiles(inbox_dir, run.read("indicator_files").select("file_name"))
    return _stream_deliveries(
        staging_dir, inbox_dir, live_indicator_values(downloads, location, settings)
    )


def _replay(run: Run, report_name: str) -> DataFrame:
    table, build_report = LIVE_REPORTS[report_name]
    staging_dir, inbox_dir, location = _new_stream_folders(run)
    is_recent = is_loaded_since(run.settings.refresh_since)
    is_latest = is_loaded_since(datetime.combine(run.settings.as_of, time()))
    deliveries = [
        run.read(table).filter(is_recent & batch_filter)
        for batch_filter in (~is_latest, is_latest)
    ]
    backlog_df = stream_input(run.spark, run.input_dir, table).filter(
        ~is_recent.eqNullSafe(True)
    )

    report = build_report(
        run,
        backlog_df.unionByName(read_arrivals(run.spark, inbox_dir.path, table)),
        location,
    )
    run_concurrently(
        run.spark, report.catch_up, lambda: _stage_deliveries(deliveries, staging_dir)
    )
    return _stream_deliveries(staging_dir, inbox_dir, report)


def _stage_deliveries(deliveries: Sequence[DataFrame], staging_dir: Location) -> None:
    """Write each non-empty batch separately. A single partitioned write would make every task buffer and sort rows."""
    for batch_id, batch_df in enumerate(deliveries):
        if not batch_df.isEmpty():
            batch_df.write.parquet((staging_dir / f"delivery={batch_id}").path)


def _stream_deliveries(
    staging_dir: Location, inbox_dir: Location, report: LiveReport
) -> DataFrame:
    for batch_id, batch_dir in sorted(staging_dir.partitions("delivery").items()):
        batch_dir.move_to(inbox_dir / batch_id)
        report.catch_up()
    return report.read()


def _new_stream_folders(run: Run) -> tuple[Location, Location, Location]:
    """Return new staging, inbox and table locations. Reusing an existing stream would ingest every row twice."""
    stream_dir = run.output / "streams" / uuid.uuid4().hex
    (stream_dir / "waiting").make_folder()
    (stream_dir / "inbox").make_folder()
    return stream_dir / "waiting", stream_dir / "inbox", stream_dir / "table"
