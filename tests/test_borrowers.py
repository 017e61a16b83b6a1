"""Tests for credit bureau states, loan grading, risk shares and the segment history merge."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from loantide import Settings
from loantide.errors import LoantideError
from loantide.operators import bureau, grading, history, segments
from loantide.plans import borrowers
from loantide.sources.tables import Table
from tests.helpers import (
    list_parquet_files,
    make_df,
    make_input_df,
    make_input_table,
    month,
    collect_tuples,
    write_inputs,
)

SEGMENT_SCHEMA = "month date, grade int, multi_debt int, latent_default int, subprime int, balance double, n long"


@pytest.mark.parametrize("column", ["grade", "subprime_amt"])
@pytest.mark.parametrize(
    ("reports", "expected"),
    [
        ([(1, 9), (2, 7), (2, 3)], 7),
        ([(1, 5), (2, None)], None),
        ([(2, 4), (2, None)], 4),
        ([(30, 9), (31, -2)], -2),
    ],
)
def test_bureau_state_takes_max_on_latest_record_date(spark, column, reports, expected):
    rows = (
        {"record_date": date(2018, 1, day), column: value} for day, value in reports
    )
    january_df = bureau.filter_reports_between(
        make_input_df(spark, "bureau_records", *rows), month(201801), month(201801)
    )
    assert collect_tuples(bureau.latest_bureau(january_df), column) == [(expected,)]


@pytest.mark.parametrize(
    ("tables", "expected"),
    [
        (
            {
                "bureau_records": [
                    {"grade": 2, "open_loans": 3, "overdue_days": 30, "subprime_amt": 1}
                ]
            },
            [(2, 1, 1, 1)],
        ),
        (
            {
                "bureau_records": [
                    {
                        "grade": None,
                        "open_loans": 2,
                        "overdue_days": 29,
                        "subprime_amt": 0,
                    }
                ]
            },
            [(6, 0, 0, 0)],
        ),
        (
            {
                "bureau_records": [
                    {"grade": 2, "open_loans": 3, "record_date": date(2017, 12, 31)}
                ]
            },
            [(6, 0, 0, 0)],
        ),
        ({"applications": [{"task_type": "02"}]}, [(None, 0, 0, 0)]),
        (
            {"applications": [{}, {}, {"request_id": None}]},
            [(None, 0, 0, 0), (6, 0, 0, 0), (6, 0, 0, 0)],
        ),
    ],
)
def test_grade_falls_back_from_monthly_bureau_state_to_application(
    spark, tmp_path, tables, expected
):
    base_tables = {
        "loan_snapshot": [{}],
        "applications": [{}],
        "credit_info": [{"grade": 6}],
    }
    inputs = write_inputs(tmp_path, **base_tables | tables)
    assert (
        collect_tuples(
            borrowers.loan_risk_profile(spark, inputs), "grade", *grading.FLAGS
        )
        == expected
    )


def test_flags_use_all_latest_date_reports_and_configured_thresholds(spark, tmp_path):
    reports = [
        {"open_loans": 2},
        {"overdue_days": 45},
        {"subprime_amt": 9, "record_date": date(2018, 1, 19)},
    ]
    inputs = write_inputs(tmp_path, loan_snapshot=[{}], bureau_records=reports)
    custom_settings = Settings(multi_debt_loans=2, latent_default_days=60)
    assert collect_tuples(
        borrowers.loan_risk_profile(spark, inputs), *grading.FLAGS
    ) == [(0, 1, 0)]
    assert collect_tuples(
        borrowers.loan_risk_profile(spark, inputs, custom_settings), *grading.FLAGS
    ) == [(1, 0, 0)]


def test_duplicate_join_matches_are_counted_without_materializing_rows(spark, tmp_path):
    duplicates = [{}] * 5000
    inputs = write_inputs(
        tmp_path,
        loan_snapshot=duplicates,
        applications=duplicates,
        credit_info=duplicates,
    )
    assert collect_tuples(borrowers.risk_segment_exposure(spark, inputs), "n") == [
        (5000**3,)
    ]


def test_explode_matches_replicates_rows_across_blocks(spark):
    graded_df = make_df(
        spark, "loan_id long, matches long", [(count, count) for count in (1, 3, 4, 9)]
    )
    exploded_df = grading.explode_matches(graded_df, block=3)
    assert collect_tuples(exploded_df.groupBy("loan_id").count()) == [
        (1, 1),
        (3, 3),
        (4, 4),
        (9, 9),
    ]


def test_risk_shares_exclude_null_grades_and_treat_unrated_as_low_grade(spark):
    rows = [
        (month(201801), grade, 0, 0, 0, balance, 1)
        for grade, balance in [(0, 10), (7, 20), (8, 30), (None, 40)]
    ]
    shares = segments.compute_risk_shares(make_df(spark, SEGMENT_SCHEMA, rows)).first()
    assert (shares.total_bal, shares.low_grade_share, shares.subprime_share) == (
        60,
        pytest.approx(2 / 3),
        0,
    )


def test_reconciliation_is_null_safe_with_half_unit_tolerance(spark):
    def make_segments_df(*rows):
        return make_df(
            spark,
            SEGMENT_SCHEMA,
            [(month(key), grade, 0, 0, 0, balance, 1) for key, grade, balance in rows],
        )

    stored_df = make_segments_df(
        (201801, None, 1.0), (201801, 1, 1.0), (201801, 2, 1.0), (201712, 1, 1.0)
    )
    fresh_df = make_segments_df(
        (201801, None, 1 + 4e-9),
        (201801, 1, 1 + 1e-8),
        (201801, 3, 1.0),
        (201802, 1, 1.0),
    )
    statuses = collect_tuples(
        history.reconcile_segments(stored_df, fresh_df), "grade", "status"
    )
    assert statuses == [
        (None, "same"),
        (1, "changed"),
        (2, "stored_only"),
        (3, "fresh_only"),
    ]


class TestHistoryMerge:
    """Tests for merging a February-April batch (null grade) into a January-March history (grade 1)."""

    MERGED = [
        (month(201801), 1, "history"),
        (month(201802), None, "batch"),
        (month(201803), 1, "history"),
        (month(201804), None, "batch"),
    ]

    @pytest.fixture
    def merge(self, spark, tmp_path):
        inputs = write_inputs(
            tmp_path / "in",
            segment_history=[{"close_month": key} for key in (201801, 201802, 201803)],
            loan_snapshot=[
                {"close_month": key} for key in ("201802", "201803", "201804", "201805")
            ],
        )
        settings = Settings(as_of=month(201804), output_dir=str(tmp_path / "out"))

        def run_merge(**overrides):
            merged_df = borrowers.segment_history_merge(
                spark, inputs, replace(settings, **overrides)
            )
            return collect_tuples(merged_df, "month", "grade", "origin")

        return run_merge

    def test_upserts_first_and_new_batch_months_idempotently(self, merge):
        assert merge() == merge() == self.MERGED

    def test_batch_starting_at_first_graded_month_overwrites_that_month(self, merge):
        assert merge(bureau_from=month(201802)) == self.MERGED

    def test_merge_with_custom_grading_rules_does_not_affect_default_history(
        self, merge
    ):
        merge(as_of=month(201805), multi_debt_loans=1)
        assert merge() == self.MERGED

    def test_next_month_merges_incrementally(self, merge, tmp_path):
        merge()
        files_before = list_parquet_files(tmp_path / "out" / "segment_history")
        assert merge(as_of=month(201805)) == [
            *self.MERGED,
            (month(201805), None, "batch"),
        ]
        rewritten_files = files_before - list_parquet_files(
            tmp_path / "out" / "segment_history"
        )
        assert {name.partition("/")[0] for name in rewritten_files} == {
            "month=2018-02-01"
        }

    def test_rerun_recovers_from_interrupted_partition_overwrite(
        self, merge, monkeypatch
    ):
        original_replace = Table.replace_partitions

        def fail_after_partial_write(table, rows, stamp):
            original_replace(
                table,
                rows.filter("month = DATE '2018-04-01'").fillna({"grade": -1}),
                stamp,
            )
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_partitions", fail_after_partial_write)
            merge()
        assert merge() == self.MERGED

    def test_redelivered_history_is_rejected_only_if_rows_changed(
        self, merge, tmp_path
    ):
        def overwrite_history_input(balance):
            rows = [
                {"close_month": key, "balance": balance}
                for key in (201803, 201802, 201801)
            ]
            pq.write_table(
                make_input_table("segment_history", rows),
                tmp_path / "in" / "segment_history.parquet",
            )

        merge()
        overwrite_history_input(balance=1.0)
        assert merge() == self.MERGED
        overwrite_history_input(balance=2.0)
        with pytest.raises(LoantideError, match="segment_history has changed"):
            merge()
