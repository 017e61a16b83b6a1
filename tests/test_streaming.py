"""Tests that streaming reports produce the same results regardless of arrival order or restarts."""

from datetime import date, datetime
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loantide.operators import bureau, grading
from loantide.session import run_concurrently
from loantide.sources.filesystem import Location
from loantide.sources.raw_files import RawFiles
from loantide.sources.tables import Table
from loantide.streaming import keyed, reports
from loantide.streaming.keyed import KeyedTable
from tests.helpers import (
    list_parquet_files,
    make_df,
    make_input_df,
    make_input_table,
    month,
    collect_tuples,
)


class StreamDirectories:
    """Source directory and sink table location for a streaming test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "inbox"
        self.location = Location(spark, folder / "table")
        self.folder.mkdir()

    def stream(self, table="loan_snapshot"):
        return reports.read_arrivals(self.spark, str(self.folder), table)

    def deliver(self, *rows, table="loan_snapshot"):
        pq.write_table(
            make_input_table(table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamDirectories(spark, tmp_path)


@pytest.fixture(params=["before the swap", "after the swap"])
def crash_and_restart(request, monkeypatch):
    """Fail the next micro-batch before or after its table write, before Spark commits the batch, then restart."""

    def run(report):
        table_cls, method_name = (
            (KeyedTable, "merge")
            if isinstance(report.table, KeyedTable)
            else (Table, "replace_partitions")
        )
        original_write = getattr(table_cls, method_name)

        def failing_write(table, *args):
            if table is not report.table or request.param == "after the swap":
                original_write(table, *args)
            if table is report.table:
                raise InterruptedError

        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(table_cls, method_name, failing_write)
            report.catch_up()
        report.catch_up()

    return run


def test_cube_counts_replayed_batch_once(inbox, crash_and_restart):
    report = reports.live_vintage_cube(inbox.stream(), inbox.location)
    inbox.deliver({"close_month": "201801"}, {"close_month": "202001"})
    report.catch_up()
    inbox.deliver({"close_month": "201801"})
    crash_and_restart(report)
    inbox.deliver({"close_month": "201801", "loaded_at": datetime(2030, 1, 1)})
    report.catch_up()
    assert collect_tuples(report.read(), "month", "gross_n") == [
        (month(201801), 3),
        (month(202001), 1),
    ]


def test_limits_state_partitions_without_changing_session_config(
    spark, inbox, session_setting
):
    session_setting("spark.sql.shuffle.partitions", "500")
    inbox.deliver({})
    query = reports.live_vintage_cube(inbox.stream(), inbox.location).start(
        availableNow=True
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_concurrent_report_starts_do_not_change_session_config(
    spark, inbox, session_setting, monkeypatch
):
    session_setting("spark.sql.shuffle.partitions", "200")
    original_start = DataStreamWriter.start
    start_barrier = Barrier(2, timeout=120)
    partition_settings = []

    def synchronized_start(writer):
        start_barrier.wait()
        partition_settings.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", synchronized_start)
    inbox.deliver({})
    cube_report = reports.live_vintage_cube(inbox.stream(), inbox.location)
    rates_report = reports.live_roll_rates(
        inbox.stream(), inbox.location.sibling("_of_rates")
    )
    run_concurrently(spark, cube_report.catch_up, rates_report.catch_up)
    assert [*partition_settings, spark.conf.get("spark.sql.shuffle.partitions")] == [
        "200"
    ] * 3
    assert cube_report.read().count() == rates_report.read().count() == 1


def test_exposure_counts_replayed_batch_once(spark, inbox, crash_and_restart):
    bureau_df = make_input_df(spark, "bureau_records", {"grade": 4})
    flagged_df = grading.add_risk_flags(
        bureau.filter_reports_between(bureau_df, month(201801), month(201801))
    )
    application_grades_df = grading.count_application_grades(
        make_input_df(spark, "applications"), make_input_df(spark, "credit_info")
    )
    report = reports.live_segment_exposure(
        inbox.stream(),
        inbox.location,
        grading.get_monthly_bureau_grades(flagged_df),
        application_grades_df,
    )
    inbox.deliver({}, {"customer_id": None})
    crash_and_restart(report)
    inbox.deliver({"customer_id": 2})
    crash_and_restart(report)
    assert collect_tuples(report.read(), "grade", "balance", "n") == [
        (None, 200 / 1e8, 2),
        (4, 100 / 1e8, 1),
    ]


def test_ingests_downloads_and_quarantines_malformed_lines_exactly_once(
    spark, inbox, crash_and_restart
):
    report = reports.live_indicator_values(
        RawFiles(Location(spark, inbox.folder)), inbox.location
    )
    (inbox.folder / "first.csv").write_bytes(b"header\n201801,,A,,,,10.2\n")
    report.catch_up()
    # The last line is synthetic and deliberately malformed.
    (inbox.folder / "second.csv").write_bytes(b"header\n201801,,A,,,,9.5\n201802,,A\n")
    crash_and_restart(report)
    assert collect_tuples(report.read()) == [("A", month(201801), 10.2, 2)]
    assert collect_tuples(report.quarantined(), "file_name", "line") == [
        ("second.csv", "201802,,A")
    ]


def test_late_arriving_current_loan_updates_subsequent_roll_rates(inbox):
    report = reports.live_roll_rates(inbox.stream(), inbox.location)
    inbox.deliver({"close_month": "201801"}, {"close_month": "201802", "ppd": 1})
    report.catch_up()
    assert collect_tuples(report.read(), "roll_1") == [(None,), (100,)]
    inbox.deliver({"close_month": "201801"})
    report.catch_up()
    assert collect_tuples(report.read(), "roll_1") == [(None,), (50,)]


def test_bureau_state_uses_event_time_not_arrival_order(inbox):
    report = reports.live_bureau_states(inbox.stream("bureau_records"), inbox.location)
    expected_states = {
        (9, 3, 5): (3, 5),
        (8, 9, 9): (3, 5),
        (9, 4, 1): (4, 5),
        (10, None, 0): (None, 0),
    }
    for (day, grade, open_loans), expected in expected_states.items():
        record = {
            "record_date": date(2018, 1, day),
            "grade": grade,
            "open_loans": open_loans,
        }
        inbox.deliver(record, table="bureau_records")
        report.catch_up()
        assert collect_tuples(report.read(), "grade", "open_loans") == [expected]


def test_upsert_ignores_stale_versions_and_preserves_other_partitions(inbox, tmp_path):
    report = reports.live_clean_snapshots(inbox.stream(), inbox.location)
    inbox.deliver(
        {"balance": None, "loaded_at": datetime(2018, 6, 1)}, {"close_month": "201802"}
    )
    report.catch_up()
    february_files = list_parquet_files(
        tmp_path / "table" / "slot=0" / "month=2018-02-01"
    )
    inbox.deliver({"balance": 999}, {"close_month": "201813"})
    report.catch_up()
    assert collect_tuples(report.read(), "month", "balance") == [
        (month(201801), None),
        (month(201802), 100),
    ]
    assert (
        list_parquet_files(tmp_path / "table" / "slot=0" / "month=2018-02-01")
        == february_files
        != set()
    )
    assert collect_tuples(report.quarantined(), "close_month") == [("201813",)]


def test_snapshot_sort_uses_small_input_partitions_regardless_of_session_config(
    spark, inbox, session_setting, monkeypatch
):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_write = KeyedTable._write
    partition_byte_limits = []

    def spy_write(table, df, *args, **kwargs):
        partition_byte_limits.append(int(df.sparkSession.conf.get(config_key)))
        original_write(table, df, *args, **kwargs)

    session_setting(config_key, str(2**30))
    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    report = reports.live_clean_snapshots(inbox.stream(), inbox.location)
    for balance in (1, 2):
        inbox.deliver({"balance": balance})
        report.catch_up()
    assert collect_tuples(report.read(), "balance") == [(2,)]
    assert [*partition_byte_limits, int(spark.conf.get(config_key))] == [
        2**24,
        2**24,
        2**30,
    ]


class TestKeyedTable:
    """Tests for merging into a table with two partitions of 100 counters each."""

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(Location(spark, tmp_path / "table"), ["id"], "part")
        table.merge(
            spark.range(200).selectExpr("id", "int(id % 2) AS part", "1L AS n"),
            self.add_up,
            batch_id=0,
        )
        return table

    @pytest.fixture
    def late(self, spark):
        return make_df(
            spark,
            "id long, part int, n long",
            [(7, 1, 5), (7, 1, 5), (None, 1, 1), (300, 2, 1)],
        )

    @staticmethod
    def add_up(df):
        return df.groupBy("id", "part").agg(F.sum("n").alias("n"))

    @staticmethod
    def totals(table):
        return collect_tuples(
            table.read()
            .groupBy("part")
            .agg(F.count("*").alias("ids"), F.sum("n").alias("n"))
        )

    @pytest.mark.parametrize("broadcast_keys, combined", [(4, 5), (1, 104)])
    def test_small_batch_merge_aggregates_only_affected_keys(
        self, table, late, monkeypatch, broadcast_keys, combined
    ):
        monkeypatch.setattr(keyed, "_BROADCAST_KEYS", broadcast_keys)
        row_counts = []
        table.merge(
            late,
            lambda df: row_counts.append(df.count()) or self.add_up(df),
            batch_id=1,
        )
        assert max(row_counts) == combined
        assert self.totals(table) == [(0, 100, 100), (1, 101, 111), (2, 1, 1)]

    def test_merge_writes_affected_partitions_once_and_skips_others(
        self, table, late, tmp_path
    ):
        for batch_id in (1, 2, 3):
            files_before = list_parquet_files(tmp_path)
            table.merge(late, self.add_up, batch_id)
            assert (
                sum(
                    pq.read_metadata(tmp_path / file).num_rows
                    for file in list_parquet_files(tmp_path) - files_before
                )
                == 102
            )
        assert self.totals(table) == [(0, 100, 100), (1, 101, 133), (2, 1, 3)]

    def test_merge_is_atomic_when_state_file_write_is_interrupted(
        self, table, late, monkeypatch
    ):
        original_write_json = Location.write_json

        def failing_write_json(location, _):
            original_write_json(location, {})
            raise InterruptedError

        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(Location, "write_json", failing_write_json)
            table.merge(late, self.add_up, batch_id=1)
        assert self.totals(table) == [(0, 100, 100), (1, 100, 100)]
        table.merge(late, self.add_up, batch_id=1)
        assert self.totals(table) == [(0, 100, 100), (1, 101, 111), (2, 1, 1)]
