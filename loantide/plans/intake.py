"""Raw data ingestion and data quality reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.months import filter_month_range
from loantide.operators import indicators, snapshots
from loantide.operators.populations import compute_population_overlaps
from loantide.plans.run import Run, digest
from loantide.session import run_concurrently
from loantide.settings import DEFAULTS, Settings
from loantide.sources import indicator_csv
from loantide.sources.filesystem import Location
from loantide.sources.inputs import input_location, read_input
from loantide.sources.raw_files import RawFiles
from loantide.sources.tables import Table


def saved_indicator_lines(run: Run) -> DataFrame:
    """Materialize accepted and quarantined lines in a single pass, as one table partitioned by ``outcome``."""

    def ingest() -> DataFrame:
        return _parse_downloads(run.files("indicator_files"))

    return run.stage(
        "indicator_lines", ingest, ["indicator_files"], partition_by="outcome"
    )


def saved_downloads(run: Run) -> DataFrame:
    """Return the accepted records from the raw indicator downloads."""
    accepted = saved_indicator_lines(run).filter("outcome = 'accepted'")
    return accepted.select("file_name", *indicator_csv.RECORD_SCHEMA.names)


def catalog_download(
    spark: SparkSession, download: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest an indicator file of any name and size, or a directory of such files, and build a series catalog.

    Accepted records, quarantined lines and the catalog are saved under ``downloads`` in the month's directory.
    ``rejected_lines`` is the total number of quarantined lines across the whole download.
    """
    run = Run(spark, download, settings)
    files = RawFiles(Location(spark, download))
    stage_prefix = f"downloads/{digest(files.location.uri())}"
    version = files.version()
    lines = run.stage(
        f"{stage_prefix}/lines",
        lambda: _parse_downloads(files),
        (),
        version,
        partition_by="outcome",
    )

    def build_catalog() -> DataFrame:
        rejected_count = F.lit(lines.filter("outcome = 'quarantined'").count()).cast(
            "long"
        )
        return indicators.build_series_catalog(
            lines.filter("outcome = 'accepted'")
        ).withColumn("rejected_lines", rejected_count)

    return run.stage(f"{stage_prefix}/catalog", build_catalog, (), version)


def snapshot_landing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write valid snapshot rows partitioned by close month, quarantine the rest, and count both from storage.

    Other jobs can use the landing table as their ``loan_snapshot`` input to get partition pruning on month
    range filters. A rerun overwrites both tables.
    """
    run = Run(spark, input_dir, settings)
    landing_table = Table(
        input_location(spark, (run.output / "landed").path, "loan_snapshot"),
        "close_month",
    )
    quarantine_table = Table(run.output / "quarantine" / "loan_snapshot")
    validated = snapshots.with_status(run.read("loan_snapshot"))
    is_valid = F.col("status") == snapshots.USABLE
    run_concurrently(
        spark,
        lambda: landing_table.replace(validated.filter(is_valid).drop("status")),
        lambda: quarantine_table.replace(validated.filter(~is_valid)),
    )
    written_rows = (
        landing_table.read()
        .withColumn("status", F.lit(snapshots.USABLE))
        .unionByName(quarantine_table.read())
    )
    return snapshots.compute_status_totals(written_rows)


def snapshot_repeats(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate and corrected rows inflate each closed month, since reports don't deduplicate them."""
    loans = filter_month_range(
        read_input(spark, input_dir, "loan_snapshot"),
        "close_month",
        last=settings.as_of,
    )
    return snapshots.summarize_duplicates(loans)


def population_reconcile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the cube, roll rate and risk segment loan populations by counting their overlaps."""
    return compute_population_overlaps(
        read_input(spark, input_dir, "loan_snapshot"), settings.populations
    )


def indicator_csv_ingest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode the raw indicator downloads, save their records as strings and quarantine malformed lines."""
    return saved_downloads(Run(spark, input_dir, settings))


def indicator_rejected_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List quarantined lines with their source file and rejection reason, so the data can be requested again."""
    quarantined = saved_indicator_lines(Run(spark, input_dir, settings)).filter(
        "outcome = 'quarantined'"
    )
    return quarantined.select("file_name", *indicator_csv.REJECTION_COLUMNS)


def _parse_downloads(files: RawFiles) -> DataFrame:
    return indicator_csv.classify_lines(
        indicator_csv.split_and_validate_lines(files.line_blocks())
    )
