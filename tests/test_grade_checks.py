"""Tests for grade discrimination (Gini, KS) and stability (PSI) against hand-calculated values."""

from math import log

import pytest

from loantide.operators.grade_checks import (
    compute_grade_discrimination,
    compute_grade_psi,
)
from tests.helpers import make_df, month, collect_tuples


@pytest.mark.parametrize(
    ("grades", "gini", "ks"),
    [
        ([(1, 5, 0), (10, 2, 2)], 1, 1),
        ([(1, 2, 2), (10, 5, 0)], -1, 1),
        ([(3, 4, 1), (7, 8, 2)], 0, 0),
        (
            [(1, 3, 1), (1, 1, 0), (2, 2, 1), (0, 9, 9), (99, 9, 0), (None, 9, 9)],
            0.25,
            0.25,
        ),
        ([(1, 5, 0), (2, 5, 0)], None, None),
    ],
)
def test_gini_and_ks_use_only_ordinal_grades(spark, grades, gini, ks):
    outcomes_df = make_df(
        spark,
        "month date, grade int, n long, bad_n long",
        [(month(201801), *row) for row in grades],
    )
    assert collect_tuples(compute_grade_discrimination(outcomes_df), "gini", "ks") == [
        pytest.approx((gini, ks))
    ]


@pytest.mark.parametrize(
    ("now", "psi", "verdict"),
    [
        ({1: 50, None: 50}, 0, "stable"),
        ({1: 7, None: 3}, 0.2 * log(7 / 3), "watch"),
        ({1: 10}, 0.5 * log(2) + 0.45 * log(10), "shifted"),
    ],
)
def test_psi_against_uniform_prior_year_baseline(spark, now, psi, verdict):
    counts_by_month = {201701: {1: 5, None: 5}, 201801: now}
    rows = [
        (month(key), grade, n)
        for key, counts in counts_by_month.items()
        for grade, n in counts.items()
    ]
    result_df = compute_grade_psi(
        make_df(spark, "month date, grade int, n long", rows), months=12
    )
    assert collect_tuples(result_df) == [
        (month(201801), sum(now.values()), 10, pytest.approx(psi), verdict)
    ]
