"""Tests that sketch estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from loantide.operators.sketches import estimate_borrower_counts
from loantide.plans import book
from tests.helpers import collect_tuples

EXACT_BORROWER_COUNTS_SQL = """
    SELECT portfolio_id, year(month), count(*),
           count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (ppd >= 2)
    FROM loans WHERE customer_id IS NOT NULL GROUP BY CUBE (portfolio_id, year(month))
"""
ALL_BALANCES_SQL = (
    "SELECT month, ppd, list(balance) FROM loans WHERE ppd BETWEEN 0 AND 4 GROUP BY ALL"
)


@pytest.fixture(params=["messy_book", "small_book", "large_book"])
def sample(request):
    return request.getfixturevalue(request.param)


def test_approx_borrower_counts_are_within_tolerance(sample):
    exact = {
        row[:2]: row[2:]
        for row in sample.stated("unsecured_loans")
        .query("loans", EXACT_BORROWER_COUNTS_SQL)
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:] for row in sample.run(book.approx_borrower_counts).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, (loan_rows, *exact_counts) in exact.items():
        assert estimated[group_key][0] == loan_rows
        for estimate, exact_count in zip(estimated[group_key][1:], exact_counts):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_borrower_estimates_ignore_duplicates_and_row_order(spark):
    loans_df = spark.range(200_000).selectExpr(
        "id AS customer_id", "int(id % 9) AS ppd", "int(log2(id + 1)) AS size"
    )
    shuffled_df = (
        loans_df.union(loans_df.filter("ppd > 3")).orderBy("ppd").repartition(3)
    )
    expected_df, actual_df = (
        estimate_borrower_counts(df, ["size"]).drop("loan_rows")
        for df in (loans_df.coalesce(1), shuffled_df)
    )
    assert collect_tuples(expected_df) == collect_tuples(actual_df)


def test_approx_balance_quantiles_are_within_rank_tolerance(sample):
    exact = {
        row[:2]: row[2]
        for row in sample.stated("unsecured_loans")
        .query("loans", ALL_BALANCES_SQL)
        .fetchall()
    }
    estimated = {
        row[:2]: row for row in sample.run(book.approx_balance_quantiles).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        balances = np.array(exact[group_key])
        assert row.n == len(balances)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in balances
            assert (balances <= value).mean() >= quantile - 0.005
            assert (balances < value).mean() <= quantile + 0.005
