"""Cutting lineage with tables below ``spark.checkpoint.dir``, which outlast any executor."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loantide.sources.filesystem import Location, new_checkpoint_location
from loantide.sources.tables import Table


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use for tables that a returned result still depends on."""
    return _write_and_reload(
        df, new_checkpoint_location(df.sparkSession).path, **parquet_options
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of a very large shuffle and delete the shuffle files immediately.

    By default, Spark waits for garbage collection, by which time the next large shuffle may also be on disk.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_checkpoint_location(df.sparkSession).path)
    result = df.checkpoint()
    df.rdd.cleanShuffleDependencies()
    return result


class Scratch:
    """Context manager that stores intermediate tables in a temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_checkpoint_location(spark)
        self._numbers = itertools.count()

    def save(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, (self._folder / str(next(self._numbers))).path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        _delete_folder(self._folder)


def run_in_stages(
    df: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    folder: Location,
    run_stamp: str,
) -> DataFrame:
    """Run named stages in order, checkpointing each under ``folder`` and resuming after the last completed one.

    A checkpoint is reused only if ``run_stamp`` and the upstream stage names match. Checkpoints created by this call
    are deleted once the next stage completes.
    """
    names = [name for name, _ in stages]
    tables = [
        (Table(folder / name), f"{run_stamp} {names[: i + 1]}")
        for i, name in enumerate(names)
    ]
    num_completed = max(
        (
            i + 1
            for i, (table, stage_stamp) in enumerate(tables)
            if table.stamp() == stage_stamp
        ),
        default=0,
    )
    df = tables[num_completed - 1][0].read() if num_completed else df
    cleanup_location = None
    for (_, stage), (table, stage_stamp) in zip(
        stages[num_completed:], tables[num_completed:]
    ):
        is_new = not table.location.exists()
        table.replace(stage(df), stage_stamp)
        if cleanup_location:
            _delete_folder(cleanup_location)
        df = table.read()
        cleanup_location = table.location if is_new else None
    return df


def _delete_folder(folder: Location) -> None:
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    path.getFileSystem(folder.spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(df: DataFrame, path: str, **parquet_options: str) -> DataFrame:
    df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
