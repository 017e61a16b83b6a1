"""Lookup joins that handle data skew by salting hot keys.

A pooled account can own a third of the book, and a third of the loans can lack a receipt. A plain shuffle
join would send all rows for such a key to one task, and Spark's adaptive skew handling doesn't apply when
the other side is an aggregate on the same key. Here the rows of each hot key are salted across all tasks,
and that key's few lookup rows are replicated for each salt bucket. The result equals that of a plain left join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 10_000

# Caps the number of hot keys. A key beyond the cap has under a thousandth of the rows, and is joined
# without salting.
_MAX_HOT_KEYS = 1000

# Keys are counted in a sample, sized so that the smallest hot key is expected to appear this many times.
_MIN_SAMPLED = 20

# Salt buckets are hashed to arbitrary tasks, so several per task are needed to balance the load.
_PIECES_PER_TASK = 16


class Lookup(NamedTuple):
    """A lookup table with few rows per value of the join ``keys``."""

    rows: DataFrame
    keys: Sequence[str]


def left_join_lookups(
    facts: DataFrame, *lookups: Lookup, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Left-join each lookup to ``facts``, salting the hot keys.

    A key is hot if it has at least ``min_hot_rows`` fact rows, and more than half the rows of an average shuffle
    partition. Unless ``facts`` is small, this eagerly runs one job over its key columns to find the hot keys for all
    lookups. The detected keys affect only partitioning, never the join result.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(facts, [lookup.keys for lookup in lookups], min_hot_rows)
    joined = facts.withColumn("row_place", stable_row_id(facts)) if hot_keys else facts
    for index, lookup in enumerate(lookups):
        if index in hot_keys:
            joined = _salted_join(
                joined,
                lookup,
                hot_keys[index],
                pieces=num_partitions * _PIECES_PER_TASK,
            )
        else:
            joined = joined.join(lookup.rows, list(lookup.keys), "left")
    return joined.drop("row_place")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    facts: DataFrame, key_sets: Sequence[Sequence[str]], min_hot_rows: int
) -> dict[int, list[int]]:
    """Map the index of each key set to the ``xxhash64`` hashes of its hot keys, omitting sets that have none."""
    if _is_broadcastable(facts):
        return {}
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _MIN_SAMPLED / min_hot_rows)
    hashes = F.array([F.xxhash64(*keys) for keys in key_sets])
    # Collect to the driver, because both sides of a join must agree on the hot keys even after a retry.
    top_counts = (
        facts.sample(fraction, seed=0)
        .select(F.posexplode(hashes).alias("lookup", "key_hash"))
        .groupingSets([["lookup", "key_hash"], ["lookup"]], "lookup", "key_hash")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= fraction * min_hot_rows)
        .orderBy(F.desc("sampled"))
        .take((_MAX_HOT_KEYS + 1) * len(key_sets))
    )
    hot_keys = {}
    for index, key_hash, sample_count in top_counts:
        # The largest count is the total for the whole sample, which has a null key hash.
        if (
            key_hash is not None
            and num_partitions * sample_count / top_counts[0].sampled > 0.5
        ):
            hot_keys.setdefault(index, []).append(key_hash)
    return hot_keys


def stable_row_id(df: DataFrame) -> Column:
    """Return an id that can separate identical rows: the Parquet row index if available, otherwise the partition id.

    Unlike a random number it is deterministic across task retries, so no row is lost or duplicated.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.spark_partition_id()
    has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    return metadata["row_index"] if has_row_index else F.spark_partition_id()


def _salted_join(
    facts: DataFrame, lookup: Lookup, hot_hashes: list[int], pieces: int
) -> DataFrame:
    # Equal values of different types hash differently, so cast both sides to the fact table's key types first.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in lookup.keys)
    )
    num_buckets = F.when(key_hash.isin(hot_hashes), pieces).otherwise(1)

    def add_salt(df: DataFrame, bucket: Column) -> DataFrame:
        return df.withColumn("salt", bucket).withColumn(
            "salt", key_hash.bitwiseXOR(F.col("salt"))
        )

    salted_facts = add_salt(facts, F.pmod(F.hash("row_place"), num_buckets))
    replicated_lookup = add_salt(
        lookup.rows, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # The salt includes the key hash and is the first join key, so the join's sort rarely needs to compare the others.
    return salted_facts.join(replicated_lookup, ["salt", *lookup.keys], "left").drop(
        "salt"
    )
