"""Tests that salted joins distribute hot keys across tasks and match unsalted join results."""

import pytest
from pyspark.sql import functions as F

from loantide.operators.skew import Lookup, left_join_lookups
from tests.helpers import assert_same_rows, physical_plan

ROWS = 24_000


@pytest.fixture(autouse=True)
def shuffle_joins(session_setting):
    """Disable auto-broadcast and AQE to simulate large-table joins with no post-shuffle rebalancing."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.adaptive.enabled", "false")


def make_lookup_df(spark, key_col, value_col):
    """Build a lookup with two rows per key from 0 to 1999, using a narrower key type than the fact table."""
    return Lookup(
        spark.range(4000).selectExpr(
            f"int(id div 2) AS {key_col}", f"id AS {value_col}"
        ),
        [key_col],
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_salting_distributes_identical_hot_key_rows_evenly(spark, hot_key):
    facts_df = spark.range(ROWS, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 3000) AS customer"
    )
    grade_lookup = make_lookup_df(spark, "customer", "grade")
    unsalted_df = facts_df.join(grade_lookup.rows, "customer", "left")
    salted_df = left_join_lookups(facts_df, grade_lookup, min_hot_rows=500)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.3 < 0.4 < largest_task_share(unsalted_df)


def test_salting_distributes_hot_key_from_single_file(spark, tmp_path):
    spark.range(ROWS, numPartitions=1).selectExpr("7L AS customer").write.parquet(
        str(tmp_path / "facts")
    )
    facts_df = spark.read.parquet(str(tmp_path / "facts")).select("customer")
    grade_lookup = make_lookup_df(spark, "customer", "grade")
    salted_df = left_join_lookups(facts_df, grade_lookup, min_hot_rows=500)
    assert_same_rows(salted_df, facts_df.join(grade_lookup.rows, "customer", "left"))
    assert largest_task_share(salted_df) < 0.4


def test_partition_assignment_is_deterministic_when_retry_reorders_rows(spark):
    facts_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS customer"
    )
    attempts = [
        left_join_lookups(
            df, make_lookup_df(spark, "customer", "grade"), min_hot_rows=500
        )
        for df in (facts_df, facts_df.sortWithinPartitions(F.desc("id")).checkpoint())
    ]
    assert_same_rows(
        *(df.withColumn("task", F.spark_partition_id()) for df in attempts)
    )


def test_joins_multiple_lookups_with_different_hot_keys(spark):
    facts_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 7, id % 2500) AS customer",
        "if(id % 3 = 1, 9, id % 2100) AS receipt",
    )
    grade_lookup = make_lookup_df(spark, "customer", "grade")
    request_lookup = make_lookup_df(spark, "receipt", "request")
    unsalted_df = facts_df.join(grade_lookup.rows, "customer", "left").join(
        request_lookup.rows, "receipt", "left"
    )
    assert_same_rows(
        left_join_lookups(facts_df, grade_lookup, request_lookup, min_hot_rows=500),
        unsalted_df,
    )


def test_skips_salting_without_hot_keys(spark):
    facts_df = spark.range(ROWS).selectExpr("id AS customer")
    assert "salt" not in physical_plan(
        left_join_lookups(
            facts_df, make_lookup_df(spark, "customer", "grade"), min_hot_rows=500
        )
    )


def test_skips_salting_for_frequent_keys_far_below_partition_size(spark):
    facts_df = spark.range(ROWS).selectExpr("id % 100 AS customer")
    assert "salt" not in physical_plan(
        left_join_lookups(
            facts_df, make_lookup_df(spark, "customer", "grade"), min_hot_rows=20
        )
    )
