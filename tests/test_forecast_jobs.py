"""End-to-end tests for the forecasting jobs, on a sample loan book with leading indicators of the market effect."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from loantide import Settings
from loantide.errors import FitError, LoantideError, MissingPredictorsError
from loantide.plans import forecast, predictors
from loantide.plans.run import Run
from tests import dense_apc
from tests.helpers import assert_same_rows, list_parquet_files, month, collect_tuples


def get_expected_labels(book):
    return (
        book.stated("feature_matrix")
        .df()
        .drop_duplicates("month")
        .set_index("month")
        .sort_index()
    )


def index_by_month(df):
    pandas_df = df.toPandas()
    return pandas_df.set_index(pd.to_datetime(pandas_df.month)).sort_index()


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def alert_level(ratios):
    return sum(np.round(100 * ratios, 1) >= threshold for threshold in (114, 173, 225))


@pytest.fixture(scope="module")
def fit(medium_book):
    return index_by_month(medium_book.run(forecast.forecaster_refit))


@pytest.fixture(scope="module")
def issued(medium_book, fit):
    return index_by_month(medium_book.run(forecast.monthly_forecast))


def test_refit_fits_training_set_and_generalizes_to_holdout(medium_book, fit):
    labels = get_expected_labels(medium_book).prr3.dropna()
    train, holdout = fit[:-12], fit[-12:]
    assert list(fit.index) == list(labels.index)
    assert set(train.split) == {"train"} and set(holdout.split) == {"holdout"}
    assert fit.pred.between(train.prr3.min(), train.prr3.max()).all()
    assert rmse(train.pred - train.prr3) <= 0.5 * train.prr3.std()
    assert holdout.pred.corr(holdout.prr3) > 0.5


def test_refit_from_scratch_reproduces_predictions(spark, medium_book, fit):
    fresh_settings = replace(medium_book.settings, output_dir=None)
    refit = index_by_month(
        forecast.forecaster_refit(spark, str(medium_book.folder), fresh_settings)
    )
    np.testing.assert_allclose(refit.pred, fit.pred, rtol=1e-12)


def test_tuning_selects_lowest_mean_rmse(medium_book, fit):
    tuning = medium_book.run(forecast.forecaster_tuning).toPandas()
    mean_rmse = tuning.groupby("mtry").rmse.mean()
    assert sorted(zip(tuning.mtry, tuning.fold)) == [
        (mtry, fold) for mtry in (2, 18, 35) for fold in range(1, 6)
    ]
    assert (
        set(tuning.n_train)
        == set(tuning.groupby("mtry").n_valid.sum())
        == {len(fit) - 12}
    )
    np.testing.assert_allclose(tuning.mean_rmse, tuning.mtry.map(mean_rmse))
    assert (tuning.chosen == (tuning.mtry == mean_rmse.idxmin())).all()


def test_forecast_includes_actual_and_predicted_series_through_horizon(
    medium_book, fit, issued
):
    labels = get_expected_labels(medium_book)
    actual = issued[issued.series == "prr3"]
    predicted = issued[issued.series == "pred"]
    assert list(actual.index) == list(predicted.index) == list(labels.index)
    assert set(issued.as_of) == {month(202002)} and predicted.month.max() == month(
        202008
    )
    np.testing.assert_allclose(actual.value, labels.prr3, rtol=1e-6)
    assert list(predicted.value[fit.index]) == list(fit.pred)
    non_null = issued.dropna(subset="value")
    np.testing.assert_allclose(non_null.val, np.round(100 * non_null.value, 1))
    assert list(non_null.level) == list(alert_level(non_null.value))
    assert len(issued) - len(non_null) == issued.level.isna().sum() == 6


def test_headline_is_read_from_archive(spark, medium_book, issued, tmp_path):
    predicted = issued[issued.series == "pred"].iloc[-1]
    actual = issued[issued.series == "prr3"].dropna().iloc[-1]
    headline_df = forecast.forecast_headline(spark, str(tmp_path), medium_book.settings)
    assert collect_tuples(headline_df) == [
        (
            month(202002),
            month(202008),
            predicted.val,
            predicted.level,
            month(202002),
            actual.val,
            actual.level,
        )
    ]


def test_outlook_applies_issued_forecast_to_run_off_book(medium_book, issued):
    outlook = index_by_month(medium_book.run(forecast.delinquency_outlook))
    assert dict(outlook.market_ratio) == dict(
        issued[issued.series == "pred"].value[-6:]
    )
    assert (
        outlook.active_n.is_monotonic_decreasing
        and outlook.dq_rate_n.between(0, 1).all()
    )


def test_holdout_errors(medium_book, fit):
    errors = (
        medium_book.run(forecast.forecaster_holdout_errors)
        .where("metric = 'rmse'")
        .first()
    )
    holdout = fit[-12:]
    assert errors.forest == pytest.approx(rmse(holdout.pred - holdout.prr3))
    assert errors.train_mean == pytest.approx(
        rmse(fit[:-12].prr3.mean() - holdout.prr3)
    )
    assert errors.last_known == pytest.approx(
        rmse(fit.prr3.shift(6, freq="MS")[holdout.index] - holdout.prr3)
    )


@pytest.mark.usefixtures("fit")
def test_feature_importance_covers_exactly_the_predictors(medium_book):
    ranking = (
        medium_book.run(forecast.forecaster_feature_importance)
        .toPandas()
        .sort_values("position")
    )
    assert set(ranking.feature) == set(
        medium_book.stated("feature_matrix").df().feature
    )
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        ranking.family_importance, ranking.groupby("family").importance.transform("sum")
    )


@pytest.mark.usefixtures("fit")
def test_forecast_error_lists_missing_predictors(spark, medium_book, tmp_path):
    book_without_housing = medium_book.altered(
        tmp_path, housing_files="* FROM housing_files WHERE false"
    )
    for job in (forecast.monthly_forecast, forecast.forecast_run_archive):
        with pytest.raises(
            MissingPredictorsError, match=": xii28_lag7, xii28_lag8, xii28_lag9$"
        ):
            job(
                spark,
                str(book_without_housing.folder),
                replace(medium_book.settings, as_of=month(201911)),
            )


def test_archive_has_one_run_per_month_with_point_in_time_fit(medium_book, issued):
    archive = medium_book.run(forecast.forecast_run_archive)
    assert collect_tuples(archive.select("as_of").distinct()) == [
        (month(key),) for key in (201912, 202001, 202002)
    ]
    for as_of, run in index_by_month(archive).groupby("as_of"):
        as_of_cells = medium_book.cells[medium_book.cells.month <= str(as_of)]
        periods = dense_apc.estimate_effects(as_of_cells).query("effect == 'period'")
        prr3 = (
            periods.set_index(pd.to_datetime(periods.level, format="%Y%m"))
            .estimate.rolling(3)
            .mean()
        )
        predicted = issued[issued.series == "pred"].value[
            : as_of + pd.DateOffset(months=6)
        ]
        assert list(run[run.series == "pred"].value) == list(predicted)
        np.testing.assert_allclose(
            run[run.series == "prr3"].value, prr3.reindex(predicted.index), rtol=1e-6
        )


@pytest.mark.usefixtures("fit")
def test_backfill_is_idempotent_and_rewrites_only_its_partition(medium_book):
    archive_dir = medium_book.output_dir / "forecasts"
    archive_before = medium_book.run(
        forecast.forecast_run_archive, backfills=[[2, 1, 0]]
    ).toArrow()
    files_before = list_parquet_files(archive_dir)
    assert_same_rows(
        medium_book.run(forecast.forecast_run_archive, backfills=[[1, 1]]),
        archive_before,
        tolerance=0,
    )
    assert {
        name.partition("/")[0]
        for name in files_before ^ list_parquet_files(archive_dir)
    } == {"as_of=2020-01-01"}


@pytest.mark.usefixtures("fit")
def test_run_with_lookahead_cannot_overwrite_backfill(spark, medium_book):
    medium_book.run(forecast.forecast_run_archive, backfills=[[2]])
    files_before = list_parquet_files(medium_book.output_dir / "forecasts")
    with pytest.raises(
        LoantideError,
        match="closes up to 2020-02 may not replace the forecast made as of 2019-12",
    ):
        forecast.monthly_forecast(
            spark,
            str(medium_book.folder),
            replace(medium_book.settings, as_of=month(201912)),
        )
    assert list_parquet_files(medium_book.output_dir / "forecasts") == files_before


@pytest.mark.usefixtures("fit")
def test_backfill_leaves_archive_unchanged_when_fit_fails(medium_book, monkeypatch):
    original_fn = forecast.cells_known_at
    files_before = list_parquet_files(medium_book.output_dir / "forecasts")
    monkeypatch.setattr(
        forecast,
        "cells_known_at",
        lambda *args: original_fn(*args).where("month > DATE '2010-01-01'"),
    )
    with pytest.raises(FitError, match="no events in the base month"):
        medium_book.run(forecast.forecast_run_archive, backfills=[[3]])
    assert list_parquet_files(medium_book.output_dir / "forecasts") == files_before


def test_backfill_predictors_are_point_in_time_correct(spark, medium_book, tmp_path):
    book_2018 = medium_book.altered(
        tmp_path,
        loan_snapshot="* FROM loan_snapshot WHERE close_month <= '201812'",
        bureau_records="* FROM bureau_records WHERE year(record_date) <= 2018",
        segment_history="* FROM segment_history WHERE close_month <= 201812",
        macro_indicators="* FROM macro_indicators WHERE obs_month <= '201812'",
        housing_files=r"series_name, regexp_extract(content, '^(.*\n){0,396}') AS content FROM housing_files",
    )
    historical_df = predictors.saved_candidates(
        Run(spark, str(book_2018.folder), Settings(as_of=month(201812)))
    )
    current_df = predictors.saved_candidates(
        Run(spark, str(medium_book.folder), medium_book.settings)
    )
    columns = [
        "month",
        *predictors.get_predictor_columns(current_df, medium_book.settings),
    ]
    assert_same_rows(
        current_df.where("month <= DATE '2019-06-01'").select(columns),
        historical_df.select(columns),
    )


def test_backtest_outperforms_training_mean_baseline(large_book):
    labels = get_expected_labels(large_book).prr3.dropna()
    results = index_by_month(large_book.run(forecast.forecast_backtest))
    assert sorted(set(results.origin)) == [
        day.date() for day in pd.date_range("2016-06", "2019-06", freq="6MS")
    ]
    for origin, rows in results.groupby("origin"):
        train = labels[: str(origin)]
        assert list(rows.horizon) == [1, 2, 3, 4, 5, 6] and set(rows.n_train) == {
            len(train)
        }
        assert rows.pred.between(train.min(), train.max()).all()
        np.testing.assert_allclose(rows.train_mean, train.mean(), rtol=1e-6)
    assert rmse(results.pred - results.prr3) < rmse(results.train_mean - results.prr3)


def test_direction_classifier_outperforms_majority_class_on_training_set(medium_book):
    rows = index_by_month(medium_book.run(forecast.trend_direction_classifier))
    train = rows[rows.split == "train"]
    assert list(rows.split[-19:]) == ["train"] + ["holdout"] * 12 + ["unlabelled"] * 6
    assert rows.p_up.between(0, 1).all() and list(rows.predicted) == list(
        np.where(rows.p_up >= 0.5, 1, -1)
    )
    assert (train.predicted == train.target).mean() > train.target.value_counts(
        normalize=True
    ).max()


def test_pooled_forecast_covers_every_fitted_portfolio(medium_book):
    result = medium_book.run(forecast.pooled_portfolio_forecast)
    expected = (
        medium_book.stated("portfolio_feature_matrix")
        .select("portfolio_id, month, prr3")
        .distinct()
    )
    assert_same_rows(
        result.select("portfolio_id", "month", "prr3"), expected, tolerance=1e-6
    )
    rows = index_by_month(result)
    train = rows[rows.split == "train"]
    assert train.month.max() == month(201902) and rows[
        rows.split == "holdout"
    ].month.min() == month(201903)
    assert rows.pred.between(train.prr3.min(), train.prr3.max()).all()
    assert rmse(train.pred - train.prr3) < train.prr3.std()
    assert list(rows.level) == list(alert_level(rows.pred))
