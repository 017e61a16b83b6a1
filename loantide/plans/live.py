"""Streaming reports that incrementally ingest new files from the input directory.

Source tables must be append-only. A file rewritten under a new name is ingested as new rows.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loantide.errors import LoantideError, SchemaError
from loantide.functions.months import LAST_MONTH
from loantide.plans.borrowers import application_grades, bureau_standings
from loantide.plans.run import Run, digest
from loantide.session import (
    clone_session_with_small_partitions,
    scale_shuffle_partitions,
)
from loantide.settings import DEFAULTS, Settings
from loantide.sources.filesystem import Location
from loantide.sources.inputs import find_raw_folder, stream_input
from loantide.sources.raw_files import RawFiles
from loantide.sources.tables import Table
from loantide.streaming import reports
from loantide.streaming.sinks import LiveReport


class LiveReportSpec(NamedTuple):
    """A report's source table and the factory that builds the report from a stream and an output location."""

    table: str
    set_up: Callable[[Run, DataFrame | RawFiles, Location], LiveReport]


def _build_segment_exposure_report(
    run: Run, snapshots: DataFrame, location: Location
) -> LiveReport:
    """Build the report with precomputed bureau and application lookups, so each micro-batch only joins to them."""
    bureau_table = Table(location.sibling(".bureau"), "month")
    grades_table = Table(location.sibling(".grades"))
    lookup_run = Run(
        clone_session_with_small_partitions(run.spark), run.input_dir, run.settings
    )
    row_counts = [
        lookup_run.read(table).count()
        for table in ("bureau_records", "applications", "credit_info")
    ]
    scale_shuffle_partitions(lookup_run.spark, max(row_counts))
    lookup_run.together(
        lambda run: bureau_table.replace(bureau_standings(run)),
        lambda run: grades_table.replace(application_grades(run)),
    )
    return reports.live_segment_exposure(
        snapshots, location, bureau_table.read(), grades_table.read(), run.settings
    )


LIVE_REPORTS = {
    "vintage_cube": LiveReportSpec(
        "loan_snapshot",
        lambda run, df, location: reports.live_vintage_cube(df, location, run.settings),
    ),
    "roll_rates": LiveReportSpec(
        "loan_snapshot",
        lambda run, df, location: reports.live_roll_rates(df, location, run.settings),
    ),
    "clean_snapshots": LiveReportSpec(
        "loan_snapshot",
        lambda run, df, location: reports.live_clean_snapshots(df, location),
    ),
    "segment_exposure": LiveReportSpec("loan_snapshot", _build_segment_exposure_report),
    "bureau_states": LiveReportSpec(
        "bureau_records",
        lambda run, df, location: reports.live_bureau_states(
            df, location, run.settings
        ),
    ),
    "indicator_values": LiveReportSpec(
        "indicator_files",
        lambda run, files, location: reports.live_indicator_values(
            files, location, run.settings
        ),
    ),
}


def build_live_report(
    spark: SparkSession, report: str, input_dir: str, settings: Settings = DEFAULTS
) -> LiveReport:
    """Build one of ``LIVE_REPORTS`` under ``live/<report>`` in the output directory, to resume from its checkpoint.

    The as-of month is ignored: each file is read only once, so rows filtered out as future-dated would be lost.
    """
    run, (table, build_report) = (
        Run(spark, input_dir, replace(settings, as_of=LAST_MONTH)),
        LIVE_REPORTS[report],
    )
    if table != "indicator_files":
        source = stream_input(spark, input_dir, table)
    elif raw_dir := find_raw_folder(spark, input_dir, table):
        source = RawFiles(raw_dir)
    else:
        raise SchemaError(f"{table} must be a plain folder of downloads to be followed")
    location = run.output / "live" / report
    _require_same_rules(location, run.settings)
    return build_report(run, source, location)


def _require_same_rules(location: Location, settings: Settings) -> None:
    """Record a hash of the filter, flag and grouping settings on first use, and raise if they later change."""
    grading_settings = (
        settings.new_loan_task,
        settings.multi_debt_loans,
        settings.latent_default_days,
    )
    rules_hash = digest(settings.populations, grading_settings, settings.series_groups)
    rules_file = location.sibling(".rules.json")
    stored_hash = rules_file.read_json().get("rules")
    if stored_hash is None:
        rules_file.write_json({"rules": rules_hash})
    elif stored_hash != rules_hash:
        raise LoantideError(
            f"{location.path} was begun with other products, months, flags or groups; use a new folder"
        )
