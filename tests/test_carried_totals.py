"""Tests that month-end runs on month-partitioned snapshots detect every change and read only changed partitions."""

import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from loantide import Settings
from loantide.plans import book, intake
from loantide.plans.run import Run
from tests.helpers import assert_same_rows, make_input_table, month


@pytest.fixture
def deliver(tmp_path):
    def write_partition(month_key, *rows):
        partition_dir = (
            tmp_path / "in" / "loan_snapshot.parquet" / f"close_month={month_key}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_input_table("loan_snapshot", rows).drop_columns("close_month"),
            partition_dir / "rows.parquet",
        )

    return write_partition


@pytest.fixture
def closes_read(spark, tmp_path, caplog):
    """Return a function that runs the loan reports, checks them against a full scan and counts months aggregated."""
    caplog.set_level(logging.INFO, "loantide.plans.totals")

    def run_reports(as_of, input_dir=str(tmp_path / "in"), **overrides):
        caplog.clear()
        settings = Settings(as_of=month(as_of), **overrides)
        incremental_run = Run.one_pass(
            spark, input_dir, replace(settings, output_dir=str(tmp_path / "out"))
        )
        for stage in (book.saved_cube, book.saved_roll_rates):
            assert_same_rows(
                stage(incremental_run),
                stage(Run(spark, input_dir, settings)),
                tolerance=0,
            )
        return sum(
            record.args[0]
            for record in caplog.records
            if record.name == "loantide.plans.totals"
        )

    return run_reports


def test_reads_only_new_and_modified_partitions(deliver, closes_read):
    for month_key in (201801, 201802, 201803):
        deliver(month_key, {}, {"ppd": 1})
    assert closes_read(as_of=201802) == 3
    assert closes_read(as_of=201803) == 0
    deliver(201804, {"ppd": 2})
    deliver(201801)
    assert closes_read(as_of=201804) == 2
    assert closes_read(as_of=201804, cube_subclasses=("12",)) == 4


@pytest.mark.parametrize("corrected", [201801, 201802])
def test_detects_correction_with_unchanged_file_size(deliver, closes_read, corrected):
    deliver(201801, {"ppd": 1})
    deliver(201802, {"ppd": 1})
    closes_read(as_of=201802)
    deliver(corrected, {"ppd": 2})
    assert closes_read(as_of=201802) == 1


def test_incremental_totals_match_full_scan_on_landed_messy_book(
    messy_book, closes_read
):
    messy_book.run(intake.snapshot_landing)
    assert (
        closes_read(as_of=202002, input_dir=str(messy_book.output_dir / "landed")) == 20
    )
