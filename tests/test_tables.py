"""Tests for table write safety, crash recovery and stage cache invalidation."""

from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loantide import Settings
from loantide.errors import LoantideError
from loantide.operators.forest import ForestSettings
from loantide.plans.book import saved_cube
from loantide.plans.run import Run
from loantide.sources.filesystem import Location, new_checkpoint_location
from loantide.sources.tables import PartitionProfile, Table
from tests.helpers import (
    list_parquet_files,
    make_df,
    make_input_table,
    month,
    collect_tuples,
    write_inputs,
)


def rows(spark, *values):
    return make_df(spark, "part string, value int", values)


def make_stub_session(master, checkpoint_dir=None):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(Location(spark, tmp_path / "table"), "part")


def test_round_trip_preserves_column_order_and_types(spark, table):
    table.replace(rows(spark, ("007", 1), (None, 2)))
    assert collect_tuples(table.read()) == [(None, 2), ("007", 1)]


def test_replace_removes_all_existing_rows(spark, table):
    table.replace(rows(spark, ("a", 1)))
    table.replace(rows(spark))
    assert table.read().columns == ["part", "value"]
    assert table.read().isEmpty()


@pytest.mark.parametrize("partitions", PartitionProfile)
def test_replace_partitions_preserves_files_in_other_partitions(
    spark, table, tmp_path, partitions
):
    table = replace(table, partitions=partitions)
    table.replace(rows(spark, ("a", 1), ("b", 2)))
    files_before = list_parquet_files(tmp_path / "table" / "part=a")
    table.replace_partitions(rows(spark, ("b", 3), ("c", 4)))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert list_parquet_files(tmp_path / "table" / "part=a") == files_before != set()


def test_failed_write_leaves_no_committed_table(spark, table):
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "string(id) AS part", "int(1 / (id - 2)) AS value"
            )
        )
    assert not table.exists()
    with pytest.raises(LoantideError, match="no finished table"):
        table.read()


def test_refuses_to_overwrite_unmanaged_directory(spark, table, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep me")
    for write in (table.replace, table.replace_partitions, table.revise):
        with pytest.raises(LoantideError, match="will not be overwritten"):
            write(rows(spark, ("a", 1)))
    assert [path.name for path in (tmp_path / "table").iterdir()] == ["notes.txt"]


def test_truncated_completion_marker_is_treated_as_missing(spark, table, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "_COMPLETE.json").write_text('{"stamp": "ab')
    assert not table.exists()


def test_recover_completes_interrupted_partition_overwrite(spark, table, monkeypatch):
    table.replace(rows(spark, ("a", 1), ("a", 2), ("b", 3)))

    def failing_replace_partitions(self, revised_df, stamp):
        partial_writer = (
            revised_df.limit(1)
            .write.partitionBy("part")
            .option("partitionOverwriteMode", "dynamic")
        )
        partial_writer.parquet(self.location.path, mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Table, "replace_partitions", failing_replace_partitions)
        table.revise(
            table.read().filter("part = 'a'").withColumn("value", F.col("value") * 10)
        )
    assert table.read().count() == 2

    table.recover()
    table.recover()
    assert collect_tuples(table.read()) == [("a", 10), ("a", 20), ("b", 3)]


def test_stage_is_reused_only_with_same_settings_and_inputs(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    settings = Settings(output_dir=str(tmp_path / "out"))

    def run_and_check_reuse(settings, **kwargs):
        run = Run(spark, input_dir, settings)
        run.stage("grades", lambda: run.read("credit_info"), **kwargs)
        return run.reused["grades"]

    assert [run_and_check_reuse(settings), run_and_check_reuse(settings)] == [
        False,
        True,
    ]
    assert not run_and_check_reuse(replace(settings, as_of=month(202001)))
    assert run_and_check_reuse(settings)
    write_inputs(tmp_path / "in", credit_info=[{}])
    assert not run_and_check_reuse(settings)
    assert not run_and_check_reuse(settings, depends_on="another model")
    assert not run_and_check_reuse(
        replace(settings, cube_subclasses=("13",)), depends_on="another model"
    )


def test_stage_is_reused_after_unrelated_changes(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    settings = Settings(output_dir=str(tmp_path / "out"))
    saved_cube(Run(spark, input_dir, settings))
    pq.write_table(
        make_input_table("macro_indicators", [{}]),
        tmp_path / "in" / "macro_indicators.parquet",
    )
    run = Run(
        spark,
        input_dir,
        replace(settings, alert_thresholds=(150,), forest=ForestSettings(trees=1)),
    )
    saved_cube(run)
    assert run.reused == {"vintage_cube": True}


def test_shared_stage_dependency_is_built_once(spark, tmp_path):
    build_calls = []

    def build_shared_stage(run):
        return run.stage(
            "shared", lambda: build_calls.append(1) or rows(spark, ("a", 1))
        )

    Run(spark, write_inputs(tmp_path)).together(
        build_shared_stage, build_shared_stage, build_shared_stage
    )
    assert build_calls == [1]


def test_default_output_is_unique_path_under_shared_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs://cluster/checkpoints")
    first_path = new_checkpoint_location(session).path
    second_path = new_checkpoint_location(session).path
    assert (
        first_path.startswith("hdfs://cluster/checkpoints/")
        and first_path != second_path
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "local[4]"]
)
def test_missing_checkpoint_dir_raises_without_local_fallback(master):
    with pytest.raises(LoantideError, match="spark.checkpoint.dir"):
        new_checkpoint_location(make_stub_session(master))
