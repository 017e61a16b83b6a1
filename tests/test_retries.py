"""Tests that retrying a partially completed task does not drop or duplicate rows."""

import pytest
from pyspark import TaskContext

from loantide.operators.skew import Lookup, left_join_lookups
from loantide.sources.filesystem import Location
from loantide.sources.tables import PartitionProfile, Table
from tests.helpers import assert_same_rows


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after yielding one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def facts(spark):
    return spark.range(6000, numPartitions=2).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 5) AS customer"
    )


@pytest.mark.parametrize("partitions", PartitionProfile)
def test_partition_overwrite_writes_each_row_once_after_retry(
    spark, facts, tmp_path, partitions
):
    table = Table(Location(spark, tmp_path / "table"), "customer", partitions)
    table.replace_partitions(fail_first_attempt(facts))
    assert_same_rows(table.read(), facts)


def test_salted_join_matches_each_row_once_after_retry(spark, facts, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    grades_df = spark.range(8, numPartitions=1).selectExpr(
        "id AS customer", "id + 1 AS grade"
    )
    joined_df = left_join_lookups(
        fail_first_attempt(facts),
        Lookup(fail_first_attempt(grades_df), ["customer"]),
        min_hot_rows=500,
    )
    assert_same_rows(joined_df, facts.join(grades_df, "customer", "left"))
