"""Merge micro-batches into a stored table with exactly-once semantics across restarts.

Spark replays a batch if the query stopped before committing it. Most merges here are idempotent.
Those that add to stored totals pass the batch id, and are skipped if that batch was already applied.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loantide.session import bind_to_session, clone_session
from loantide.sources.tables import Table
from loantide.streaming.keyed import KeyedTable

_QUARANTINE = ".quarantine"


@dataclass(frozen=True)
class LiveReport:
    """A stored table kept up to date by a streaming query.

    Attributes:
        stream: The streaming DataFrame of updates to the report.
        store: Callback that merges one micro-batch into the table, given the batch and its id.
        table: The target table. The streaming checkpoint is stored next to it.
        schema: The report's schema. The table may have additional internal columns.
        state_partitions: The number of state store partitions, if ``stream`` is an aggregation. By default Spark opens
            one per shuffle partition, which can mean thousands on a cluster.
        reconcile: Callback that reports input skipped by the stream. Runs on each start and after each batch.
        read_bytes: The maximum input bytes per task, for when ``store`` sorts its input.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    table: Table | KeyedTable
    schema: StructType
    state_partitions: int | None = None
    reconcile: Callable[[], None] = lambda: None
    read_bytes: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger such as ``processingTime="1 hour"``."""
        stream = self.stream
        checkpoint_path = self.table.location.sibling(".progress").path
        sql_conf = {
            "shuffle.partitions": self.state_partitions,
            "files.maxPartitionBytes": self.read_bytes,
        }
        if overrides := {
            f"spark.sql.{name}": str(value) for name, value in sql_conf.items() if value
        }:
            stream = bind_to_session(
                stream, clone_session(stream.sparkSession, overrides)
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.store(batch, batch_id)
            self.reconcile()

        self.reconcile()
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_path
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Return the report as of the last batch, or an empty DataFrame before the first."""
        if not self.table.location.is_claimed():
            return self.stream.sparkSession.createDataFrame([], self.schema)
        return self.table.read().select(self.schema.names)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their batch ids."""
        return self.stream.sparkSession.read.parquet(
            self.table.location.sibling(_QUARANTINE).path
        )


def fold(
    table: Table,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Overwrite a small table with the result of applying ``combine`` to its existing and new rows.

    ``combine`` receives their union, with the columns of ``updates`` and an ``is_new`` flag to distinguish them.
    """
    table.recover()
    stamp = None if batch_id is None else f"batch {batch_id}"
    if stamp is not None and table.stamp() == stamp:
        return
    df = updates.withColumn("is_new", F.lit(True))
    if table.exists():
        df = (
            table.read().selectExpr(*updates.columns, "false AS is_new").unionByName(df)
        )
    table.revise(combine(df), stamp)


def get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, preferring the new row to the existing one. Use with :func:`fold` to upsert."""
    value_columns = [column for column in df.columns if column not in (*keys, "is_new")]
    return df.groupBy(*keys).agg(
        *(F.expr(f"max_by({column}, is_new) AS {column}") for column in value_columns)
    )


def quarantine(table: Table | KeyedTable, rejected: DataFrame, batch_id: int) -> None:
    """Write rejected rows next to ``table``. Each batch has its own directory, which a replay overwrites."""
    Table(table.location.sibling(_QUARANTINE) / f"batch_id={batch_id}").replace(
        rejected
    )
