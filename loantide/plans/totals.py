"""Single-pass snapshot aggregation shared by the loan reports of a :meth:`~loantide.plans.run.Run.one_pass` run.

If the snapshots are partitioned by closing month, as written by the warehouse extract and the landing job, the totals
are maintained incrementally across month ends. A run then reads only the partitions whose files have changed.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import LAST_MONTH, month_key
from loantide.operators.populations import Population
from loantide.operators.totals import compute_book_totals
from loantide.plans.run import Run, digest
from loantide.sources.inputs import input_location
from loantide.sources.tables import PartitionProfile, Table

log = logging.getLogger(__name__)

_SHARED_POPULATIONS = ("in_cube", "in_roll_rates")


def get_population_totals(run: Run, population: str) -> DataFrame:
    """Return the shared totals for the ``in_cube`` or ``in_roll_rates`` population."""
    last_month = run.settings.populations[population].last_month or LAST_MONTH
    return _saved_totals(run).filter(F.col(population) & (F.col("month") <= last_month))


def _saved_totals(run: Run) -> DataFrame:
    name = "_by_".join(["book_totals", *run.totals_by])
    # Remove the as-of cutoff so that a partition's totals are valid for every as-of month.
    populations = {
        flag: replace(run.settings, as_of=LAST_MONTH).populations[flag]
        for flag in _SHARED_POPULATIONS
    }

    def build() -> DataFrame:
        if partitions := input_location(
            run.spark, run.input_dir, "loan_snapshot"
        ).partitions("close_month"):
            versions = {
                key: digest(key, partition_dir.version(), populations)
                for key, partition_dir in partitions.items()
            }
            return _refresh_totals_incrementally(
                run,
                Table(run.output / name, "month", PartitionProfile.SMALL),
                populations,
                versions,
            )
        return compute_book_totals(
            run.read("loan_snapshot"), populations, run.totals_by
        )

    return run.stage(name, build, ["loan_snapshot"])


def _refresh_totals_incrementally(
    run: Run,
    table: Table,
    populations: Mapping[str, Population],
    versions: Mapping[str, str],
) -> DataFrame:
    """Recompute the partitions whose ``versions`` differ from those stored with the table, and return all totals."""
    stored_versions = json.loads(table.stamp() or "{}")
    changed_versions = {
        key: version
        for key, version in versions.items()
        if stored_versions.get(key) != version
    }
    log.info("totalling %d of %d closes", len(changed_versions), len(versions))
    if changed_versions:
        snapshots_df = run.read("loan_snapshot").filter(
            F.col("close_month").isin(list(changed_versions))
        )
        version_col = F.from_json(
            F.lit(json.dumps(changed_versions)), "map<string, string>"
        )[month_key("month")]
        updates_df = compute_book_totals(
            snapshots_df, populations, run.totals_by
        ).withColumn("version", version_col)
        table.replace_partitions(updates_df, json.dumps(versions))
    # A deleted or emptied source partition leaves stale rows in the table, so keep only current versions.
    return (
        table.read()
        .filter(F.col("version").isin(list(versions.values())))
        .drop("version")
    )
