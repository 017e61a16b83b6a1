"""Tests for the vintage cube, delinquency buckets, and raw snapshot deduplication and ingestion."""

from datetime import date, datetime

import pytest

from loantide import Settings
from loantide.functions.months import filter_month_range
from loantide.operators import buckets, snapshots, vintage
from loantide.plans import book, intake
from loantide.plans.borrowers import merged_history
from loantide.plans.run import Run
from loantide.settings import DEFAULTS
from tests.helpers import (
    assert_same_rows,
    list_parquet_files,
    make_df,
    collect_by_month,
    make_input_df,
    month,
    physical_plan,
    collect_tuples,
    write_inputs,
)


def make_loans_df(spark, *rows):
    return filter_month_range(
        make_input_df(spark, "loan_snapshot", *rows), "close_month"
    )


def aggregate_single_cell(spark, *amounts):
    df = make_input_df(
        spark,
        "loan_snapshot",
        *(dict(zip(("ppd", "balance", "writeoff"), row)) for row in amounts)
    )
    (cell,) = collect_tuples(
        vintage.vintage_cube(DEFAULTS.vintage_population.select(df), unit=1)
    )
    return cell[3:9], cell[9:]


def test_cube_measures(spark):
    counts, balances = aggregate_single_cell(
        spark, (0, 100, 0), (1, 200, 0), (2, 300, 0), (0, 0, 400), (3, 0, 0)
    )
    assert counts == (3, 2, 1, 4, 3, 2)
    assert balances == (600, 500, 300, 1000, 900, 700)


def test_loan_with_null_writeoff_is_counted_but_excluded_from_gross_balance(spark):
    assert aggregate_single_cell(spark, (1, 100, None)) == (
        (1, 1, 0, 1, 1, 0),
        (100, 100, 0, None, None, 0),
    )


def test_cube_uses_configured_products_and_start_months(spark, tmp_path):
    old_loan = {
        "close_month": "200501",
        "orig_date": date(2004, 5, 9),
        "product_subclass": "21",
    }
    inputs = write_inputs(tmp_path / "in", loan_snapshot=[{}, old_loan])
    secured_settings = Settings(
        cube_subclasses=("21",), cube_from=month(200501), first_cohort=month(200405)
    )
    assert collect_tuples(book.vintage_cube(spark, inputs), "month", "mob") == [
        (month(201801), 7)
    ]
    assert collect_tuples(
        book.vintage_cube(spark, inputs, secured_settings), "month", "mob"
    ) == [(month(200501), 8)]


@pytest.mark.parametrize("totals_by", [(), book.PORTFOLIO])
def test_single_pass_reports_match_separate_scans(spark, messy_book, totals_by):
    single_pass_run = Run.one_pass(spark, str(messy_book.folder), DEFAULTS, totals_by)
    multi_pass_run = Run(spark, str(messy_book.folder))
    for stage in (
        book.saved_cube,
        book.saved_roll_rates,
        merged_history,
        lambda run: book.build_segment_cube(run, totals_by),
    ):
        assert_same_rows(stage(single_pass_run), stage(multi_pass_run), tolerance=0)


def test_refresh_is_idempotent_and_rewrites_only_partitions_with_new_rows(
    spark, tmp_path
):
    settings = Settings(output_dir=str(tmp_path / "out"))
    late_load_time = datetime(2019, 7, 1)
    initial_rows = [{"close_month": "201801"}, {"close_month": "201802"}]
    book.vintage_cube_refresh(
        spark, write_inputs(tmp_path / "in", loan_snapshot=initial_rows), settings
    )
    january_files = list_parquet_files(
        tmp_path / "out" / "vintage_cube_by_month" / "month=2018-01-01"
    )

    late_rows = [
        initial_rows[0] | {"loaded_at": late_load_time, "balance": 0},
        initial_rows[1] | {"loaded_at": late_load_time},
    ]
    inputs = write_inputs(tmp_path / "in", loan_snapshot=initial_rows + late_rows)
    for _ in range(2):
        cube = book.vintage_cube_refresh(spark, inputs, settings)
        assert collect_tuples(cube, "month", "gross_n", "refreshed") == [
            (month(201801), 1, False),
            (month(201802), 2, True),
        ]
    assert (
        list_parquet_files(
            tmp_path / "out" / "vintage_cube_by_month" / "month=2018-01-01"
        )
        == january_files
        != set()
    )


def test_roll_rates_lag_by_calendar_month(spark):
    rows = [
        (month(201801), 100, 1, 0),
        (month(201802), 0, 5, 0),
        (month(201803), 50, 2, 4),
        (month(201805), 9, 3, 1),
    ]
    counts = make_df(
        spark, "month date, bucket_0 long, bucket_1 long, bucket_2 long", rows
    )
    rates = buckets.roll_rates(counts, max_bucket=2)
    assert collect_by_month(rates, "roll_1") == [None, 5, None, None]
    assert collect_by_month(rates, "roll_2") == [None, None, 4, 2]


def test_roll_rates_are_sorted_by_month(small_book):
    months = [row.month for row in small_book.run(book.roll_rates).collect()]
    assert months == sorted(months)


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        ({"balance": 900}, {"balance": None, "loaded_at": datetime(2019, 1, 1)}),
        ({"balance": None, "ppd": 9}, {"balance": -5}),
        ({"ppd": 1, "writeoff": 9}, {"ppd": 2}),
        ({"writeoff": None}, {"writeoff": -1}),
    ],
)
def test_deduplication_keeps_entire_latest_row(spark, loser, winner):
    expected = snapshots.latest_versions(make_loans_df(spark, winner))
    assert collect_tuples(
        snapshots.latest_versions(make_loans_df(spark, loser, winner, loser))
    ) == collect_tuples(expected)
    assert collect_tuples(
        snapshots.build_loan_histories(make_loans_df(spark, loser, winner, loser))
    ) == collect_tuples(expected)


def test_skewed_loan_key_is_preaggregated_before_shuffle(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_loans_df(
        spark,
        *({"balance": balance} for balance in range(300)),
        *({"loan_id": loan_id} for loan_id in range(2, 99))
    )
    histories = snapshots.build_loan_histories(df, min_hot_rows=20)
    assert "partial_max" in physical_plan(histories)
    assert_same_rows(histories, snapshots.latest_versions(df))


def test_loan_absent_from_next_snapshot_transitions_to_missing(spark):
    history = make_loans_df(
        spark,
        {"close_month": "201801", "ppd": -1},
        {"close_month": "201802", "ppd": 7},
        {"close_month": "201804", "ppd": None},
        {"close_month": "201805", "balance": 0, "writeoff": 5},
    )
    transitions = buckets.count_bucket_transitions(history, last_close=month(201812))
    assert collect_tuples(transitions, "from_state", "to_state") == [
        ("0", "5+"),
        ("5+", "missing"),
        ("unknown", "written_off"),
    ]


def test_landing_is_idempotent_and_quarantines_invalid_rows_unchanged(spark, tmp_path):
    invalid_rows = [
        {"close_month": "2018-1", "orig_date": None},
        {"orig_date": None},
        {"orig_date": date(2018, 2, 1)},
    ]
    inputs = write_inputs(
        tmp_path / "in", loan_snapshot=[{"orig_date": date(2018, 1, 31)}, *invalid_rows]
    )
    for _ in range(2):
        totals = intake.snapshot_landing(
            spark, inputs, Settings(output_dir=str(tmp_path / "out"))
        )
    assert collect_tuples(totals, "status", "n") == [
        ("bad_month", 1),
        ("no_orig_date", 1),
        ("ok", 1),
        ("orig_after_close", 1),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "loan_snapshot")
    ).drop("status")
    assert_same_rows(
        quarantined_df, make_input_df(spark, "loan_snapshot", *invalid_rows)
    )
    assert collect_tuples(
        book.vintage_cube(spark, str(tmp_path / "out" / "landed")), "mob", "gross_n"
    ) == [(0, 1)]


def test_refresh_rebuilds_cube_when_product_filter_changes(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        loan_snapshot=[{}, {"product_subclass": "13", "close_month": "201802"}],
    )
    for subclass, month_key in (("11", 201801), ("13", 201802)):
        settings = Settings(
            output_dir=str(tmp_path / "out"), cube_subclasses=(subclass,)
        )
        assert collect_tuples(
            book.vintage_cube_refresh(spark, inputs, settings), "month"
        ) == [(month(month_key),)]
