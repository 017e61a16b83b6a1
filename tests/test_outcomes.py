"""Tests for delinquency spells, write-off projections and portfolio benchmarks against hand-calculated values."""

import pytest

from loantide import Settings
from loantide.operators.apc.diagnostics import benchmark_segments
from loantide.plans import book
from tests.helpers import make_df, month, collect_tuples, write_inputs

TERMINAL_STATES = {"W": {"balance": 0, "writeoff": 100}, "C": {"balance": 0}}


def make_loan_snapshots(*histories):
    """Build snapshot rows from one history string per loan.

    Each character is a month, starting in January 2018: a digit for the delinquency bucket,
    W for written off, C for closed, or a space for a missing snapshot.
    """
    return [
        {"loan_id": loan_id, "close_month": str(201801 + offset)}
        | (TERMINAL_STATES.get(state) or {"ppd": int(state)})
        for loan_id, history in enumerate(histories)
        for offset, state in enumerate(history)
        if state != " "
    ]


def test_delinquency_spells_are_classified_by_outcome(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        loan_snapshot=make_loan_snapshots("0231024W", "2 2C", "00000123", "0110"),
    )
    assert collect_tuples(
        book.delinquency_spells(spark, input_dir, Settings(as_of=month(201808)))
    ) == [
        (0, 1, month(201802), month(201803), 2, 3, 100, None, "cured"),
        (0, 2, month(201806), month(201807), 2, 4, 100, 2, "written_off"),
        (1, 1, month(201801), month(201801), 1, 2, 100, None, "missing"),
        (1, 2, month(201803), month(201803), 1, 2, 100, 1, "closed"),
        (2, 1, month(201807), month(201808), 2, 3, 100, None, "open"),
    ]


def test_writeoff_projection_uses_observed_transition_probabilities(spark, tmp_path):
    # Two of four transitions from bucket 0 go to bucket 1. Of the two from bucket 1, one is a write-off and one a cure.
    input_dir = write_inputs(
        tmp_path, loan_snapshot=make_loan_snapshots("000", "01W", "010", "0")
    )
    projection_df = book.writeoff_projection(
        spark, input_dir, Settings(as_of=month(201803)), horizon=3
    )
    assert collect_tuples(
        projection_df, "state", "horizon", "n", "p_writeoff", "expected_n"
    ) == [
        ("0", 1, 2, 0, 0),
        ("0", 2, 2, 0.25, 0.5),
        ("0", 3, 2, 0.375, 0.75),
    ]


def test_portfolio_benchmark_adjusts_for_age_and_vintage_mix(spark):
    levels = {
        "age": {3: 2, 4: 4, 15: 1},
        "period": {201801: 1, 201802: 1.5, 201901: 1},
        "cohort": {201710: 0.5},
    }
    estimates = [
        (effect, level, value, None, None)
        for effect, by_level in levels.items()
        for level, value in by_level.items()
    ]
    effects_df = make_df(
        spark,
        "effect string, level int, estimate double, lo double, up double",
        estimates,
    )
    monthly_counts = (201801, 3, 200, 3), (201802, 4, 100, 1), (201901, 15, 400, 9)
    rows = [(7, month(key), month(201710), *counts) for key, *counts in monthly_counts]
    cells_df = make_df(
        spark,
        "portfolio_id long, month date, cohort date, mob int, exposure long, events long",
        rows,
    )
    actual = collect_tuples(benchmark_segments(cells_df, effects_df, ["portfolio_id"]))
    assert [row[4:] for row in actual] == list(
        map(pytest.approx, [(2, 1.5, 1.5), (3, 1 / 3, 0.8), (2, 4.5, 2)])
    )
