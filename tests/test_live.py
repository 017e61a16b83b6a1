"""Tests that live reports process each new input file exactly once, regardless of modification time."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from loantide import Settings
from loantide.errors import LoantideError, SchemaError
from loantide.plans import replay
from loantide.plans.live import build_live_report
from loantide.sources.filesystem import WATCH_OPTIONS
from tests.helpers import make_input_table, month, collect_tuples, write_inputs


class IncrementalInput:
    """Test helper that appends files to input tables and runs live reports into an output directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "in"
        self.output = folder / "out"

    def add(self, *rows, table="loan_snapshot"):
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_input_table(table, rows), path)
        return path

    def catch_up(self, name, **settings):
        report = build_live_report(
            self.spark,
            name,
            str(self.folder),
            Settings(output_dir=str(self.output), **settings),
        )
        report.catch_up()
        return report.read()


@pytest.fixture
def growing(spark, tmp_path):
    return IncrementalInput(spark, tmp_path)


def count_committed_batches(output_dir):
    return len(list(output_dir.rglob("*.progress/commits/[0-9]*")))


def test_restart_processes_only_new_files_including_months_after_as_of(growing):
    growing.add({})
    growing.catch_up("roll_rates")
    growing.add({}, {"close_month": "202401"})
    assert collect_tuples(growing.catch_up("roll_rates"), "month", "bucket_0") == [
        (month(201801), 2),
        (month(202401), 1),
    ]


def test_restart_rejects_changed_products_but_allows_unrelated_settings(growing):
    growing.add({})
    growing.catch_up("vintage_cube")
    with pytest.raises(LoantideError, match="begun with other products"):
        growing.catch_up("vintage_cube", cube_subclasses=("13",))
    assert collect_tuples(
        growing.catch_up("vintage_cube", as_of=month(202101), lags=(3,)), "gross_n"
    ) == [(1,)]


def test_processes_late_arriving_file_with_old_modification_time(growing):
    growing.add({"grade": 3}, table="bureau_records")
    growing.catch_up("bureau_states")
    mtime = datetime(2018, 2, 3).timestamp()
    os.utime(
        growing.add(
            {"grade": 5, "record_date": date(2018, 1, 31)}, table="bureau_records"
        ),
        (mtime, mtime),
    )
    assert collect_tuples(growing.catch_up("bureau_states"), "grade") == [(5,)]


def test_large_backlog_is_split_into_micro_batches(growing, monkeypatch):
    monkeypatch.setitem(WATCH_OPTIONS, "maxBytesPerTrigger", "1")
    for loan_id in range(3):
        growing.add({"loan_id": loan_id})
    assert collect_tuples(growing.catch_up("vintage_cube"), "gross_n") == [(3,)]
    assert count_committed_batches(growing.output) == 3


def test_streams_month_partitioned_table_with_uppercase_columns(growing):
    arrow_table = make_input_table("loan_snapshot", [{}]).drop_columns("close_month")
    for key in ("201801", "201802"):
        partition_dir = growing.folder / "loan_snapshot.parquet" / f"CLOSE_MONTH={key}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            arrow_table.rename_columns(
                [name.upper() for name in arrow_table.column_names]
            ),
            partition_dir / "0.parquet",
        )
        clean_df = growing.catch_up("clean_snapshots")
    assert collect_tuples(clean_df, "month", "balance") == [
        (month(201801), 100),
        (month(201802), 100),
    ]


def test_streaming_downloads_requires_plain_directory(growing):
    write_inputs(growing.folder)
    with pytest.raises(SchemaError, match="plain folder"):
        growing.catch_up("indicator_values")
    (growing.folder / "indicator_files").mkdir()
    (growing.folder / "indicator_files" / "a.csv").write_bytes(
        b"header\n201801,,A,,,,2\n"
    )
    assert collect_tuples(growing.catch_up("indicator_values")) == [
        ("A", month(201801), 2, 1)
    ]


def test_replay_copies_only_recent_rows_without_loss_at_batch_boundaries(
    spark, tmp_path
):
    timestamps = [
        None,
        datetime(2019, 6, 30, 23, 59),
        datetime(2019, 7, 1),
        datetime(2020, 2, 1),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        loan_snapshot=[{"loaded_at": timestamp} for timestamp in timestamps],
    )
    output_dir = tmp_path / "out"
    assert collect_tuples(
        replay.stream_vintage_cube(
            spark, input_dir, Settings(output_dir=str(output_dir))
        ),
        "gross_n",
    ) == [(4,)]
    assert [
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("streams/*/inbox/*/part-*")
    ] == [1, 1]
    assert count_committed_batches(output_dir) == 3
