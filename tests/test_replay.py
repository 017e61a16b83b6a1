"""Tests that replay streams recent rows in micro-batches without buffering them in any task."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from loantide.plans import replay
from loantide.sources.tables import Table
from loantide.streaming.sinks import LiveReport
from tests.helpers import collect_tuples, write_inputs

LOAD_TIMESTAMPS = [datetime(2018, 2, 3), datetime(2019, 8, 3), datetime(2020, 3, 3)]


@pytest.fixture
def replayed(spark, tmp_path, monkeypatch):
    """Provide a runner that replays one loan per load timestamp.

    The runner fails if a write is partitioned by delivery, which forces a sort, or if a batch is missing.
    """
    original_partition_by = DataFrameWriter.partitionBy
    original_catch_up = LiveReport.catch_up

    def run(job, load_timestamps=LOAD_TIMESTAMPS):
        partition_args, catch_up_calls = [], []
        monkeypatch.setattr(
            DataFrameWriter,
            "partitionBy",
            lambda *args: partition_args.extend(args) or original_partition_by(*args),
        )
        monkeypatch.setattr(
            LiveReport,
            "catch_up",
            lambda report: catch_up_calls.append(report) or original_catch_up(report),
        )
        loans = [
            {"loan_id": loan_id, "loaded_at": timestamp}
            for loan_id, timestamp in enumerate(load_timestamps)
        ]
        result_df = job(spark, write_inputs(tmp_path, loan_snapshot=loans))
        assert "delivery" not in partition_args and len(catch_up_calls) == len(
            load_timestamps
        )
        return result_df

    return run


@pytest.mark.parametrize("batches", [1, 3])
def test_vintage_cube_replays_batches_without_sorting(replayed, batches):
    assert collect_tuples(
        replayed(replay.stream_vintage_cube, LOAD_TIMESTAMPS[:batches]), "gross_n"
    ) == [(batches,)]


def test_segment_exposure_replays_batches_without_sorting(replayed):
    assert collect_tuples(replayed(replay.stream_segment_exposure), "grade", "n") == [
        (None, 3)
    ]


def test_segment_exposure_scales_shuffle_partitions_with_row_count(
    spark, tmp_path, session_setting, monkeypatch
):
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    original_write, write_confs = Table._write, set()

    def record_write(table, df, *args):
        write_confs.add(
            (
                table.location.path.rpartition("/")[2],
                *(int(df.sparkSession.conf.get(key)) for key in conf_keys),
            )
        )
        original_write(table, df, *args)

    for conf_key, value in zip(conf_keys, (2, 2**30)):
        session_setting(conf_key, str(value))
    monkeypatch.setattr("loantide.session._ROWS_PER_TASK", 2, raising=False)
    monkeypatch.setattr(Table, "_write", record_write)
    loans = [
        {"customer_id": customer_id, "loaded_at": LOAD_TIMESTAMPS[customer_id >= 10]}
        for customer_id in range(16)
    ]
    records = [{"customer_id": customer_id, "grade": 4} for customer_id in range(12)]
    input_dir = write_inputs(tmp_path, loan_snapshot=loans, bureau_records=records)
    assert collect_tuples(
        replay.stream_segment_exposure(spark, input_dir), "grade", "n"
    ) == [(None, 4), (4, 12)]
    assert write_confs >= {
        ("table.bureau", 6, 2**23),
        ("table", 5, 2**23),
        ("table.revision", 3, 2**23),
    }
    assert [int(spark.conf.get(conf_key)) for conf_key in conf_keys] == [2, 2**30]


def test_roll_rates_replay_batches_without_sorting(replayed):
    assert collect_tuples(replayed(replay.stream_roll_rates), "bucket_0") == [(3,)]
