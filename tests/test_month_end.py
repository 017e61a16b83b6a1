"""Tests that the month-end run resumes after its last completed stage and matches an uninterrupted run."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from loantide import Settings
from loantide.errors import SchemaError
from loantide.operators.forest import ForestSettings
from loantide.plans import forecast
from loantide.plans.month_end import STAGES, month_end_run_resume, run_month_end
from tests.helpers import (
    assert_same_rows,
    list_parquet_files,
    make_input_table,
    month,
    collect_tuples,
    write_inputs,
)

FAST_SETTINGS = Settings(forest=ForestSettings(trees=5))


@pytest.fixture
def start(spark, small_book, tmp_path):
    """Provide a runner that uses a fixed output directory and returns the names of stages it had to compute."""

    def run(as_of=202002, **options):
        report_df = run_month_end(
            spark,
            str(small_book.folder),
            str(tmp_path / "out"),
            month(as_of),
            FAST_SETTINGS,
            **options,
        )
        return [
            stage
            for _, stage, reused in collect_tuples(
                report_df, "position", "stage", "reused"
            )
            if not reused
        ]

    return run


def test_resumed_run_matches_uninterrupted_run(spark, small_book, start, tmp_path):
    report_df = month_end_run_resume(
        spark,
        str(small_book.folder),
        replace(FAST_SETTINGS, output_dir=str(tmp_path / "resumed")),
    )
    rows = collect_tuples(report_df)
    assert [row[:3] for row in rows] == [
        (position, name, position <= 4) for position, name in enumerate(STAGES, 1)
    ]
    assert rows[1][3:] == (len(small_book.dense_effects), month(200701), month(202002))
    for row in (rows[0], *rows[2:8]):
        assert [row[3:]] == small_book.stated(row[1]).aggregate(
            "count(*), min(month), max(month)"
        ).fetchall()

    assert start() == list(STAGES)
    for stage in STAGES:
        assert_same_rows(
            *(
                spark.read.parquet(f"{tmp_path}/{run}/runs/2020-02/{stage}")
                for run in ("resumed", "out")
            )
        )


def test_completed_run_recomputes_only_forecast_after_model_refit(
    spark, small_book, start, tmp_path
):
    start()
    files_before = list_parquet_files(tmp_path / "out" / "runs")
    assert start() == []
    assert list_parquet_files(tmp_path / "out" / "runs") == files_before
    forecast.forecaster_refit(
        spark,
        str(small_book.folder),
        replace(FAST_SETTINGS, output_dir=str(tmp_path / "out")),
    )
    assert start() == ["monthly_forecast"]


def test_partially_written_stage_is_recomputed(spark, start, tmp_path):
    start(stop_after="delinquency_rates")
    rates_path = str(tmp_path / "out" / "runs" / "2020-02" / "delinquency_rates")
    complete_table = spark.read.parquet(rates_path).toArrow()
    spark.createDataFrame(complete_table.slice(0, 5)).write.parquet(
        rates_path, mode="overwrite"
    )
    assert start(stop_after="delinquency_rates") == ["delinquency_rates"]
    assert_same_rows(spark.read.parquet(rates_path), complete_table)


def test_results_are_not_reused_across_as_of_months(start):
    assert (
        start(stop_after="vintage_cube")
        == start(as_of=202001, stop_after="vintage_cube")
        == ["vintage_cube"]
    )


def test_all_schemas_are_validated_before_first_stage(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", loan_snapshot=[{}])
    pq.write_table(
        make_input_table("housing_files", []).drop_columns("content"),
        tmp_path / "in" / "housing_files.parquet",
    )
    with pytest.raises(SchemaError, match="housing_files lacks columns: content"):
        run_month_end(
            spark,
            input_dir,
            str(tmp_path / "out"),
            month(202002),
            stop_after="vintage_cube",
        )
    assert not (tmp_path / "out").exists()
