"""Tests for monthly time series, trends, indicators and alert levels."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from loantide.operators import alerts, features, indicators, series, trends
from tests.helpers import (
    make_df,
    collect_by_month,
    make_input_df,
    month,
    make_monthly_df,
    collect_tuples,
)


def get_latest_trend(spark, values):
    labelled_df = trends.add_trend_labels(
        trends.add_rolling_slope(make_monthly_df(spark, x=values), "x")
    )
    return labelled_df.orderBy("month").collect()[-1]


def test_forward_fill_keeps_leading_nulls(spark):
    assert collect_by_month(
        series.forward_fill(make_monthly_df(spark, x=[None, 2, None, 4]), ["x"]), "x"
    ) == [None, 2, 2, 4]


def test_moving_average_requires_complete_window(spark):
    df = make_monthly_df(spark, x=[1, 2, 3, None, 5, 6, 7])
    mean_col = series.moving_average("x", 3)
    assert collect_by_month(df.withColumn("mean", mean_col), "mean") == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]
    assert collect_by_month(df.dropna().withColumn("mean", mean_col), "mean") == [
        None,
        None,
        2,
        None,
        None,
        6,
    ]


def test_trend_ratio_is_null_for_zero_denominator(spark):
    ratios_df = make_monthly_df(spark, x=[-1, 1, 3]).withColumn(
        "ratio", series.trend_ratio("x", 1, 2)
    )
    assert collect_by_month(ratios_df, "ratio") == [None, None, 1.5]


def test_forward_fill_and_lags_do_not_leak_across_series(spark):
    rows = [
        ("a", month(201801), 1.0),
        ("b", month(201802), None),
        ("a", month(201802), None),
    ]
    df = make_df(spark, "area string, month date, x double", rows)
    assert collect_tuples(series.forward_fill(df, ["x"], ["area"]), "area", "x") == [
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
    lagged_df = series.add_lag_features(df, ["x"], [1], ["area"])
    assert collect_tuples(lagged_df, "area", "x_lag1") == [
        ("a", None),
        ("a", 1),
        ("b", None),
    ]


def test_calendar_handles_midnight_dst_transition_at_month_start(
    spark, session_setting
):
    session_setting("spark.sql.session.timeZone", "America/Asuncion")
    calendar_df = series.build_monthly_calendar(
        make_df(spark, "month date", [(month(201710),)]), month(201712)
    )
    assert collect_by_month(calendar_df, "month") == [
        month(201710),
        month(201711),
        month(201712),
    ]


def test_calendar_is_empty_when_start_is_after_end(spark):
    assert series.build_monthly_calendar(
        make_monthly_df(spark, x=[1]), month(201712)
    ).isEmpty()


def test_align_series_matches_calendar_without_filling_nulls(spark):
    calendar_df = make_monthly_df(spark, x=[0, 0, 0]).select("month")
    aligned_df = series.align_series(
        calendar_df,
        {
            "short": make_monthly_df(spark, a=[1]),
            "long": make_monthly_df(spark, b=[2, None, 3, 4]),
        },
    )
    assert collect_tuples(aligned_df) == [
        (month(201801), 1, 2),
        (month(201802), None, None),
        (month(201803), None, 3),
    ]


def test_align_series_error_names_source_with_duplicate_month(spark):
    valid_df = make_monthly_df(spark, a=[1])
    duplicate_df = make_monthly_df(spark, b=[1]).union(make_monthly_df(spark, b=[None]))
    with pytest.raises(
        PySparkException, match="housing has more than one row for 2018-01-01"
    ):
        series.align_series(
            valid_df.select("month"), {"macro": valid_df, "housing": duplicate_df}
        ).select("a").collect()


@pytest.mark.parametrize(
    ("values", "interval", "labels"),
    [
        (
            [1.0, 1.1, 1.3, 1.2, 1.5, 1.6],
            (0.074361, 0.117143, 0.159925),
            (1, "up", 1, 1),
        ),
        (
            [1.3, 1.2, 1.5, 1.6, 1.4, 1.2],
            (-0.087128, 0.005714, 0.098556),
            (0, "flat", 0.5, -1),
        ),
        (
            [1.6, 1.4, None, 1.2, 1.1, 0.9, 0.8],
            (-0.178608, -0.16, -0.141392),
            (-1, "dn", -1, -1),
        ),
        ([98.7] * 6, (0, 0, 0), (0, "flat", 0, -1)),
        ([1.0] * 5, (None, None, None), (None, None, None, None)),
    ],
)
def test_trend_labels(spark, values, interval, labels):
    trend = get_latest_trend(spark, values)
    assert (trend.slw, trend.slope, trend.sup) == pytest.approx(interval, abs=1e-6)
    assert (trend.deter, trend.updn, trend.updn1, trend.target) == labels


def test_linear_series_has_zero_width_confidence_interval(spark):
    trend = get_latest_trend(spark, [1000.1 + 0.7 * step for step in range(6)])
    assert (trend.slw, trend.sup) == pytest.approx((0.7, 0.7), abs=1e-12)


def test_pivot_indicators_keeps_numeric_max_revision_and_forward_fills(spark):
    values = [("201801", "9.5"), ("201801", "10.2"), ("201803", "NaN")]
    records_df = make_input_df(
        spark,
        "macro_indicators",
        *({"obs_month": obs_month, "data_value": value} for obs_month, value in values)
    )
    pivoted_df = indicators.pivot_indicators(
        records_df, {"FMB": "inflation", "other": "absent"}
    )
    assert pivoted_df.columns == ["month", "inflation", "absent"]
    assert collect_tuples(pivoted_df) == [
        (month(201801), 10.2, None),
        (month(201803), 10.2, None),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2], (2, None)), ([0.1] * 4, (4, None)), ([3, 1, 4, 1], (4, 1))],
)
def test_lead_correlation_requires_three_pairs_and_nonzero_variance(
    spark, values, expected
):
    filled_df = make_monthly_df(spark, value=values).selectExpr(
        "*", "'a' AS item_code1"
    )
    labels_df = make_monthly_df(spark, label=[0, 0, 1e6 + 6, 1e6 + 2, 1e6 + 8, 1e6 + 2])
    actual = collect_tuples(
        indicators.compute_lead_correlations(
            filled_df, labels_df, "label", [2, 40]
        ).drop("item_code1")
    )
    assert actual == [pytest.approx((2, *expected)), (40, 0, None)]


def test_candidate_features_match_declared_lookback(spark):
    columns = "prr leading_index card_dq roll_1 roll_2 housing_index inflation_exp multi_debt_share".split()
    smoothed_df = features.compute_smoothed_features(
        make_monthly_df(spark, **dict.fromkeys(columns, np.arange(1.0, 31)))
    )
    lagged_df = series.add_lag_features(
        smoothed_df, features.get_candidate_names([]), [6, 9]
    )
    first_complete_month = collect_by_month(lagged_df.dropna(), "month")[0]
    assert features.get_lookback_start(first_complete_month, [6, 9]) == month(201801)


def test_empty_input_reports_all_candidate_features_unavailable(spark):
    feature_names = features.get_candidate_names([6])
    availability_df = features.compute_feature_availability(
        make_monthly_df(spark, **dict.fromkeys(feature_names, [])), [6], month(202008)
    )
    assert collect_tuples(availability_df) == [
        (name, False, False, 0, None) for name in sorted(feature_names)
    ]


def test_alert_thresholds_are_inclusive_after_rounding(spark):
    levels_df = alerts.with_alert_levels(
        make_monthly_df(spark, x=[1.139, 1.13996, 1.14, 1.73, 2.25, None]), "x"
    )
    assert collect_by_month(levels_df, "level") == [0, 1, 1, 2, 3, None]


def test_missing_month_resets_alert_level_streak(spark):
    levels_df = alerts.with_alert_levels(
        make_monthly_df(spark, x=[1, 3, 3, None, 3]).dropna(), "x", thresholds=[200]
    )
    changes_df = alerts.with_level_changes(levels_df)
    assert collect_by_month(changes_df, "previous_level") == [None, 0, 1, None]
    assert collect_by_month(changes_df, "level_since") == [
        month(201801),
        month(201802),
        month(201802),
        month(201805),
    ]
