"""A large table with one row per key, supporting upserts that rewrite only the affected partitions.

Each partition is double-buffered across ``slot=0`` and ``slot=1``. A merge writes each affected partition once, to its
inactive slot, and then commits them all atomically by writing one small state file. An interrupted merge
therefore leaves the table unchanged.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantide.errors import LoantideError
from loantide.session import cached
from loantide.sources.filesystem import Location

Combine = Callable[[DataFrame], DataFrame]

# Maximum number of key hashes broadcast per merge. Partitions whose new rows don't fit are recomputed in full.
_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on ``keys`` and partitioned by ``partition_by``, which the keys must determine."""

    location: Location
    keys: Sequence[str]
    partition_by: str

    def exists(self) -> bool:
        return bool(self._state())

    def read(self) -> DataFrame:
        if not (state := self._state()):
            raise LoantideError(f"{self.location.path} holds no finished table")
        return self._read(self.location.spark, state, state["slots"])

    def merge(self, updates: DataFrame, combine: Combine, batch_id: int) -> None:
        """Upsert ``updates``, reducing each key's rows with ``combine``. A replay of the last batch is skipped."""
        state = self._state()
        if state and state["batch_id"] == batch_id:
            return
        self.location.claim()
        if state:
            slots = state["slots"] | self._merge_into(state, updates, combine)
        else:
            self._write(
                self._spread(combine(updates)),
                in_second_slot=[],
                overwrite_mode="static",
            )
            first_slot = self.location / "slot=0"
            slots = dict.fromkeys(
                first_slot.partitions(self.partition_by) if first_slot.exists() else (),
                0,
            )
        number = state.get("number", 0) + 1
        schema = combine(updates).schema.toNullable().jsonValue()
        self._state_file(number).write_json(
            {"number": number, "batch_id": batch_id, "schema": schema, "slots": slots}
        )

    def _merge_into(
        self, state: dict, updates: DataFrame, combine: Combine
    ) -> dict[str, int]:
        """Rewrite the affected partitions and return the new slot of each."""
        with cached(updates):
            counts = updates.groupBy(self.partition_by).count().collect()
            counts = dict(sorted(counts, key=lambda row: row["count"]))
            small = [
                value
                for value, total in zip(counts, accumulate(counts.values()))
                if total <= _BROADCAST_KEYS
            ]
            # Existing rows are sorted along with the batch, so read them with the same session settings.
            read_partitions = partial(self._read, updates.sparkSession, state)
            to_merge, unchanged = read_partitions(
                counts.keys() - small
            ), read_partitions(small)

            key_hash = F.xxhash64(*self.keys)
            new_keys = F.broadcast(
                updates.filter(F.col(self.partition_by).isin(small)).select(
                    key_hash.alias("hash")
                )
            )
            to_merge = to_merge.union(
                unchanged.join(new_keys, key_hash == F.col("hash"), "left_semi")
            )
            unchanged = unchanged.join(new_keys, key_hash == F.col("hash"), "left_anti")

            slots = {
                str(value): 1 - state["slots"].get(str(value), 1) for value in counts
            }
            merged = self._spread(combine(to_merge.unionByName(updates))).unionByName(
                unchanged
            )
            self._write(
                merged,
                [value for value in counts if slots[str(value)]],
                overwrite_mode="dynamic",
            )
            return slots

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_by)

    def _write(self, df: DataFrame, in_second_slot: list, overwrite_mode: str) -> None:
        with_slot = df.withColumn(
            "slot", F.col(self.partition_by).isin(in_second_slot).cast("int")
        )
        writer = with_slot.write.partitionBy("slot", self.partition_by).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.location.path, mode="overwrite")

    def _read(
        self, spark: SparkSession, state: dict, partitions: Collection
    ) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        slots = state["slots"]
        existing = [name for name in map(str, partitions) if name in slots]
        paths = [
            (self.location / f"slot={slots[name]}/{self.partition_by}={name}").path
            for name in existing
        ]
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).select(schema.names)

    def _state(self) -> dict:
        """Read the newer of the two state files. Writes alternate between them, so a torn write leaves one intact."""
        states = [self._state_file(number).read_json() for number in (0, 1)]
        return max(states, key=lambda state: state.get("number", 0))

    def _state_file(self, number: int) -> Location:
        return self.location / f"_STATE_{number % 2}.json"
