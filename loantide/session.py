"""Spark session setup and helpers for sharing a session between independent jobs."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 16

# Target task size for narrow rows, which expand to 10-40x their compressed size in a sort or hash table.
_ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = 2**23

# None of these affect results; the library works with any session.
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("loantide").config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``. ``spark`` may be shared, so it is not modified."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-level configs, which all sessions already share.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def clone_session_with_small_partitions(spark: SparkSession) -> SparkSession:
    """Clone the session with small file splits and a matching AQE target size for coalescing shuffle partitions."""
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return clone_session(spark, dict.fromkeys(size_keys, str(_BYTES_PER_TASK)))


def scale_shuffle_partitions(session: SparkSession, rows: int) -> None:
    """Scale up an unshared session's shuffle partition count with ``rows`` to keep task size bounded."""
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(
        conf_key, max(int(session.conf.get(conf_key)), math.ceil(rows / _ROWS_PER_TASK))
    )


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to ``session`` so downstream operations use that session's config."""
    view_name = f"loantide_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], heap_mb_each: int = 1
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    This lets short jobs use executors that long ones leave idle. Each job inherits the caller's job group
    and scheduler pool. If any fail, the first failure is raised after all jobs finish.

    Concurrency is capped so that each running job has ``heap_mb_each`` MB of driver JVM heap; the rest are queued.
    """
    heap_mb = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory() // 2**20
    with ThreadPoolExecutor(
        max(1, min(_MAX_CONCURRENT_JOBS, heap_mb // heap_mb_each))
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
