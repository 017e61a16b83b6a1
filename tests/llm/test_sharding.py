"""Rendezvous hashing respects shard weights and minimizes record movement when resharding."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from loantide.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.test_retries import fail_first_attempt

ROWS = 60_000


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_counts = (
        spark.range(ROWS)
        .groupBy(shard_for_key(F.col("id"), {0: 1, 4: 2, 9: 3, 10: 0}).alias("shard"))
        .count()
    )
    assert dict(shard_counts.collect()) == pytest.approx(
        {0: ROWS / 6, 4: ROWS / 3, 9: ROWS / 2}, rel=0.04
    )


@pytest.mark.parametrize(
    "after, side, shard, share",
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    move_counts = (
        find_moved_records(spark.range(ROWS), "id", 4, after).groupBy(side).count()
    )
    assert dict(move_counts.collect()) == pytest.approx({shard: ROWS * share}, rel=0.04)


def test_assigns_each_key_to_shard_with_lowest_rendezvous_score(spark):
    def compute_score(key, shard):
        hash_value = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(str(key), 42)
        )
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    weights = {0: 1, 4: 2.5, 9: 0.5}
    expected = [
        (key, min(weights, key=lambda shard: compute_score(key, shard)))
        for key in range(500)
    ]
    assert (
        collect_tuples(assign_shards(spark.range(500), "id", weights), "id", "shard")
        == expected
    )


def test_slots_are_independent_of_partitioning_config_and_task_retries(
    spark, session_setting, tmp_path
):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "if(id < 3000, 7, id) AS key", "if(id < 1500, 0, id) AS value"
    )
    expected = collect_tuples(assign_shards(df, "key", 3))
    assert Counter(row[:2] for row in expected) == Counter(collect_tuples(df))
    assert collect_tuples(assign_shards(fail_first_attempt(df), "key", 3)) == expected
    df.repartition(5).write.parquet(f"{tmp_path}/in")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.shuffle.partitions", "3")
    assert (
        collect_tuples(assign_shards(spark.read.parquet(f"{tmp_path}/in"), "key", 3))
        == expected
    )


def test_nearly_identical_rows_are_not_treated_as_duplicates(spark):
    df = spark.range(8).selectExpr(
        "1 AS key",
        "if(id % 2 = 0, array(1, NULL), array(NULL, 1)) AS list",
        "timestamp_micros(id div 2 % 2) AS moment",
        "if(id < 4, '', NULL) AS text",
    )
    assert collect_tuples(assign_shards(df, "key", 2), *df.columns) == collect_tuples(
        df
    )


def test_shard_is_independent_of_key_type(spark):
    assert (
        spark.range(1000)
        .filter(
            shard_for_key(F.col("id"), 8) != shard_for_key(F.col("id").cast("int"), 8)
        )
        .isEmpty()
    )


def test_edge_case_rows_round_trip_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS * 10), *[(None, "no id"), (3, "same id")] * 15]
    docs = with_clashing_columns(
        documents(spark, rows), "slot", "order", "row", "stretch", "count"
    )
    write_shards(
        assign_shards(docs, "doc_id", 3), str(tmp_path / "shards"), rows_per_file=20
    )
    actual = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        shard_rows = [
            row
            for file in sorted(shard_dir.glob("*/*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(row["doc_id"] is None for row in shard_rows) in (0, 15)
        actual += [
            (row["doc_id"], row["text"])
            for row in shard_rows
            if row["order"] == row["odd.name"] == "theirs"
        ]
    assert Counter(actual) == Counter(rows)


def test_duplicate_row_numbering_is_distributed_across_tasks(
    spark, session_setting, tmp_path
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")
    spark.range(8000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key", "map(1, 2) AS tags"
    ).write.parquet(f"{tmp_path}/in")
    assigned_df = assign_shards(spark.read.parquet(f"{tmp_path}/in"), "key", 1)
    rows = assigned_df.select("slot", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.slot for row in rows) == list(range(8000))
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_input_is_scanned_twice_and_hashed_once_per_scan(spark, tmp_path):
    spark.range(3000).selectExpr("least(id, 500) AS key").write.parquet(
        f"{tmp_path}/in"
    )
    assigned_df = assign_shards(spark.read.parquet(f"{tmp_path}/in"), "key", 2)
    assigned_df.collect()
    final_plan = physical_plan(assigned_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("md5(") == 2


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_tuples(assign_shards(documents(spark, []), "doc_id", 8)) == []
    with pytest.raises(ValueError):
        shard_for_key(F.col("doc_id"), 0)
