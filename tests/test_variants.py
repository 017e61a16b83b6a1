"""Tests that alternative indicator sources, features and model settings apply without affecting baseline results."""

import tomllib
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loantide import Settings
from loantide.operators.features import FEATURES, Feature
from loantide.operators.forest import ForestSettings
from loantide.plans import effects, forecast
from loantide.plans.month_end import run_month_end
from loantide.sources.filesystem import Location
from loantide.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows, month, collect_tuples
from tests.test_apc_jobs import dense_period_effect
from tests.test_forecast_jobs import (
    alert_level,
    index_by_month,
    get_expected_labels,
    rmse,
)
from tests.test_raw_files import reference_parse_csv

FAST_SETTINGS = ForestSettings(trees=10)


def test_month_end_runs_with_raw_files_as_only_indicator_source(
    spark, small_book, tmp_path
):
    records = [
        dict(zip(SCHEMAS["macro_indicators"].names, line[1:]))
        for line in reference_parse_csv(small_book)[0]
    ]
    small_book.database.register("decoded_by_hand", pa.Table.from_pylist(records))
    reference_book = small_book.altered(
        tmp_path, macro_indicators="* FROM decoded_by_hand"
    )
    input_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for table in SCHEMAS.keys() - {"macro_indicators"}:
        (input_dir / f"{table}.parquet").symlink_to(
            small_book.folder / f"{table}.parquet"
        )

    settings = Settings(output_dir=str(output_dir), forest=FAST_SETTINGS)
    result_pdf = index_by_month(
        forecast.forecast_from_downloads(spark, str(input_dir), settings)
    )
    labels_pdf = get_expected_labels(reference_book)
    macro_pdf = reference_book.stated("macro_indicator_table").df().set_index("month")
    train_pdf = result_pdf[result_pdf.split == "train"]
    np.testing.assert_allclose(result_pdf.prr3, labels_pdf.prr3, rtol=1e-6)
    np.testing.assert_allclose(
        result_pdf[macro_pdf.columns], macro_pdf.reindex(labels_pdf.index)
    )
    assert set(result_pdf.n_predictors) == {
        reference_book.stated("feature_matrix").df().feature.nunique()
    }
    assert (
        list(result_pdf.split[len(train_pdf) :])
        == ["holdout"] * 12 + ["unlabelled"] * 6
    )
    assert result_pdf.pred.between(train_pdf.prr3.min(), train_pdf.prr3.max()).all()
    assert rmse(train_pdf.pred - train_pdf.prr3) < train_pdf.prr3.std() and list(
        result_pdf.level
    ) == list(alert_level(result_pdf.pred))

    raw_file_settings = replace(settings, indicator_source="indicator_files")
    stages_df = run_month_end(
        spark, str(input_dir), str(output_dir), month(202002), raw_file_settings
    )
    assert collect_tuples(stages_df.where("NOT reused"), "stage") == [
        ("housing_index_load",)
    ]
    registry = forecast.get_forecaster_registry(Location(spark, output_dir))
    assert registry.in_use(raw_file_settings.definition) and not registry.in_use(
        settings.definition
    )
    for relative_path in (
        "forecasts",
        "runs/2020-02/macro_indicator_table",
        "runs/2020-02/feature_matrix",
    ):
        assert (
            list(output_dir.glob(f"variants/indicator_files-*/{relative_path}"))
            and not (output_dir / relative_path).exists()
        )


def test_screening_selects_leading_indicators_from_training_period(
    spark, small_book, tmp_path
):
    # Synthetic series that lead the label by seven months: throughout training,
    # with a history that starts too late, or only in the holdout period.
    label = (
        small_book.stated("smoothed_period_effects")
        .filter("portfolio_id IS NULL")
        .df()
        .set_index("month")
        .prr3
    )
    months = pd.date_range("2005-01", "2020-02", freq="MS")
    future_label = label.shift(-7, freq="MS").reindex(months).fillna(1)
    leading_series = {
        "A.b `c`": future_label,
        "a.b `c`": -future_label,
        "똠%41+": future_label.where(months < "2018-08", 0),
    }
    synthetic_series = leading_series | {
        "0 late": future_label["2012":],
        "0 holdout": future_label.where(months >= "2018-08", 1),
        "힣 tied": future_label,
    }
    records = [
        dict.fromkeys(SCHEMAS["macro_indicators"].names, code)
        | {"obs_month": f"{obs_month:%Y%m}", "data_value": str(value)}
        for code, values in synthetic_series.items()
        for obs_month, value in values.items()
    ]
    small_book.database.register("planted", pa.Table.from_pylist(records))
    book = small_book.altered(
        tmp_path,
        macro_indicators="* FROM macro_indicators UNION ALL SELECT * FROM planted",
    )

    result_df = forecast.screened_indicator_forecast(
        spark, str(book.folder), replace(book.settings, forest=FAST_SETTINGS)
    )
    baseline_features = book.stated("feature_matrix").select(
        "month, feature, value, prr3"
    )
    assert_same_rows(
        result_df.where("NOT added").select(baseline_features.columns),
        baseline_features,
        tolerance=1e-6,
    )
    added_features = dict(
        list(index_by_month(result_df.where("added")).groupby("feature"))
    )
    assert len(added_features) == 12
    for code, values in leading_series.items():
        for lag in (6, 7, 8, 9):
            feature_pdf = added_features[f"{code}_ma3_lag{lag}"]
            expected_values = values.rolling(3).mean().shift(lag, freq="MS")
            np.testing.assert_allclose(
                feature_pdf.value, expected_values[feature_pdf.index], atol=1e-9
            )
    assert (
        rmse((feature_pdf.pred - feature_pdf.prr3)[feature_pdf.split == "train"])
        < 0.5 * feature_pdf.prr3.std()
    )

    registry = forecast.get_forecaster_registry(Location(spark, book.output_dir))
    assert [
        feature["series"] for feature in registry.version(1).definition["features"][-3:]
    ] == list(leading_series)
    assert (
        not registry.in_use(book.settings.definition)
        and not (book.output_dir / "forecasts").exists()
    )


def test_sensitivity_results_match_standalone_runs_with_same_settings(
    spark, medium_book
):
    result_df = medium_book.run(effects.model_choice_sensitivity)
    params_expr = "(measure, min_mob, window_months, confidence_pct)"
    columns = ["month", "prr3", "slope", "slw", "sup", "updn"]
    baseline_df, variant_df = (
        result_df.where(f"{params_expr} = {params}")
        for params in (("dq2_n", 3, 6, 90), ("gross_dq2_n", 6, 12, 95))
    )
    assert_same_rows(
        baseline_df.select(columns),
        medium_book.stated("period_trend_labels").select(*columns),
        1e-6,
    )
    settings = Settings(
        measure="gross_dq2_n", min_age=6, slope_months=12, slope_confidence=0.95
    )
    standalone_df = effects.period_trend_labels(
        spark, str(medium_book.folder), settings
    )
    assert_same_rows(variant_df.select(columns), standalone_df.select(columns), 1e-6)

    cells = medium_book.stated("vintage_cube").filter("mob >= 6")
    cells = cells.select("*, gross_dq2_n AS events, gross_n AS exposure")
    prr3 = dense_period_effect(cells.df()).prr.rolling(3).mean()[-12:]
    latest_row = index_by_month(variant_df).iloc[-1]
    (slope, _), covariance = np.polyfit(range(12), prr3, 1, cov=True)
    assert (latest_row.slope, latest_row.sup) == pytest.approx(
        (slope, slope + 2.228138851986 * covariance[0, 0] ** 0.5), rel=1e-5
    )

    result_pdf = index_by_month(result_df)
    baseline_pdf = index_by_month(baseline_df)
    assert (
        set(result_pdf.groupby(level=0).size()) == {16} and not result_pdf.agrees.all()
    )
    assert list(result_pdf.agrees) == list(
        (
            result_pdf[["level", "updn"]]
            == baseline_pdf.loc[result_pdf.index, ["level", "updn"]]
        ).all(axis=1)
    )


def test_sensitivity_reports_fit_failures_without_raising(empty_book):
    assert empty_book.run(effects.model_choice_sensitivity).isEmpty()
    failures_pdf = pd.read_parquet(
        empty_book.output_dir / "runs" / "2020-02" / "unfitted_choices"
    )
    assert list(failures_pdf.failure) == ["no cells"] * 4


def test_settings_file_can_override_or_extend_features():
    feature_toml = 'name = "jobs"\nseries = "U7"\nmonths = 3\ndownloaded = true'
    jobs_feature = Feature("jobs", "U7", 3, downloaded=True)
    assert Settings.from_mapping(
        tomllib.loads(f"[[features]]\n{feature_toml}")
    ).features == (jobs_feature,)
    assert Settings.from_mapping(
        tomllib.loads(f"[[more_features]]\n{feature_toml}")
    ).features == (*FEATURES, jobs_feature)


@pytest.mark.parametrize(
    "wrong",
    [
        {"indicator_source": "csv"},
        {"measure": "dq9_n"},
        {"slope_months": 2},
        {"features": FEATURES * 2},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
