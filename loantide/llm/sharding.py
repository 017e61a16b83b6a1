"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Hashing the record's key with each shard id gives an exponentially distributed score whose rate is the shard's weight.
The record goes to the shard with the lowest score, so each shard receives keys in proportion to its weight. Adding a
shard moves records only into it, removing one moves only its own records, and changing a weight moves records only
to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.columns import columns_except, quoted
from loantide.llm.groups import assign_offsets

# Either a count of equally weighted shards numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

# Rows with more duplicates than this are exploded across several tasks. This does not affect the result.
_COPIES_PER_TASK = 1000

# These options ensure that distinct rows serialize to distinct JSON.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard for a key, which may be null. Keys are hashed as strings, so type widening keeps the shard."""
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be above zero"
        )
    shard_ids, rates = zip(
        *((shard_id, float(weight)) for shard_id, weight in weights.items() if weight)
    )

    def score_shard(shard: Column, rate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2**52
        return F.struct((-F.log(uniform) / rate).alias("wait"), shard.alias("shard"))

    return F.array_min(
        F.zip_with(F.lit(list(shard_ids)), F.lit(list(rates)), score_shard)
    )["shard"]


def assign_shards(df: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, replacing any columns with those names.

    Slots are contiguous from 0, in a pseudorandom order determined only by row contents. Rows with equal keys,
    including null keys, share a shard and get separate slots. Identical rows are shuffled as a single row and get
    consecutive slots. Empty input gives empty output. ``df`` is read twice, and a row must fit into one task.
    """
    row_struct = F.struct(*columns_except(df, ["shard", "slot"]))
    # Neither is ever null. Marking them non-nullable stops the joins from adding null filters that recompute both.
    shard = F.coalesce(shard_for_key(F.col(quoted(key)), shards), F.lit(0))
    digest = F.coalesce(
        F.unhex(F.md5(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS))), F.lit(b"")
    )
    hashed_rows = df.select(row_struct.alias("row"), shard.alias("shard")).withColumn(
        "digest", digest
    )
    duplicate_counts = hashed_rows.groupBy("shard", "digest").agg(
        F.count("*").alias("copies")
    )
    slot_ranges = assign_offsets(
        duplicate_counts, ["shard"], "digest", "copies", "slot"
    )
    assigned = (
        hashed_rows.drop("shard")
        .dropDuplicates(["digest"])
        .join(slot_ranges.hint("merge"), "digest")
    )

    # Split each slot range into chunks of sqrt(copies) to keep both the chunk count and the chunk size small.
    assigned = assigned.selectExpr(
        "*", "slot + copies - 1 AS last", "ceil(sqrt(copies)) AS step"
    )
    chunks = assigned.withColumn("slot", F.explode(F.sequence("slot", "last", "step")))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = F.col("copies") > _COPIES_PER_TASK
    chunks = chunks.filter(~is_skewed).union(
        chunks.filter(is_skewed).repartition(n_partitions, "shard", "slot")
    )
    return chunks.selectExpr(
        "row.*",
        "shard",
        "explode(sequence(slot, least(last, slot + step - 1))) AS slot",
    )


def find_moved_records(
    df: DataFrame, key: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the key, ``from_shard`` and ``to_shard`` of each row that resharding would move."""
    key_column = F.col(quoted(key))
    assignments = df.select(
        key_column,
        shard_for_key(key_column, old_shards).alias("from_shard"),
        shard_for_key(key_column, new_shards).alias("to_shard"),
    )
    return assignments.filter("from_shard != to_shard")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory, sorted by slot, one file per ``shard`` and ``slot_group``.

    Any existing ``slot_group`` column is replaced.
    """
    partition_columns = ["shard", "slot_group"]
    grouped = assigned.withColumn("slot_group", F.floor(F.col("slot") / rows_per_file))
    grouped.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "slot"
    ).write.partitionBy(partition_columns).parquet(path)
