"""Tests for the age-period-cohort (APC) jobs on sample loan books, against a dense reference fit and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression

from loantide.operators.apc.cells import EXPOSURE_BY_MEASURE
from loantide.operators.apc.diagnostics import project_delinquency, run_off_cells
from loantide.operators.apc.effects import period_effect
from loantide.plans import effects
from loantide.plans.run import Run
from tests import dense_apc
from tests.helpers import assert_same_rows, month, collect_tuples, write_inputs

TOLERANCE = 1e-6


def dense_period_effect(cells):
    periods = dense_apc.estimate_effects(cells).query("effect == 'period'")
    return pd.DataFrame({"month": periods.level.map(month), "prr": periods.estimate})


def nested_designs(cells):
    age, period, cohort = (
        dense_apc.one_hot_encode(cells[axis]) for axis in ("age", "period", "cohort")
    )
    drift = (cells.period - cells.period.mean()).to_numpy()[:, None]
    return {
        "age": age,
        "age_drift": np.hstack([age, drift]),
        "age_period": np.hstack([age, period]),
        "age_cohort": np.hstack([age, cohort]),
        "age_period_cohort": np.hstack([age, period, cohort]),
    }


def test_effects_with_cohort_drift_match_reference(any_book):
    assert_same_rows(
        any_book.run(effects.apc_effects), any_book.dense_effects, TOLERANCE
    )


def test_effects_with_period_drift_match_reference(any_book):
    expected = dense_apc.estimate_effects(any_book.cells, trend_in="period")
    assert_same_rows(
        any_book.run(effects.apc_effects_period_drift), expected, TOLERANCE
    )


def test_base_month_effect_is_exactly_one(any_book):
    for job in (effects.apc_effects, effects.apc_effects_period_drift):
        base_row = (
            any_book.run(job).where("effect = 'period' AND level = 200801").first()
        )
        assert (base_row.estimate, base_row.lo, base_row.up) == (1, 1, 1)


def test_portfolios_are_fitted_independently(any_book):
    assert_same_rows(
        any_book.run(effects.portfolio_apc_effects),
        any_book.dense_portfolio_effects,
        TOLERANCE,
    )


def test_unfitted_portfolios_are_reported_with_failure_reason(any_book):
    is_fitted = (
        any_book.dense_portfolio_effects.groupby("portfolio_id").estimate.count() > 0
    )
    expected = {
        portfolio: None if ok else "no events in the base month"
        for portfolio, ok in is_fitted.items()
    }
    assert {
        row.portfolio_id: row.failure
        for row in any_book.run(effects.portfolio_fit_status).collect()
    } == expected

    any_book.run(effects.portfolio_apc_effects)
    unfitted = pd.read_parquet(
        any_book.output_dir / "runs" / "2020-02" / "unfitted_portfolios"
    )
    assert dict(zip(unfitted.portfolio_id, unfitted.failure)) == {
        key: reason for key, reason in expected.items() if reason
    }


def test_fit_status_includes_portfolios_without_seasoned_unsecured_loans(
    spark, tmp_path
):
    loans = [
        {"portfolio_id": 1, "product_subclass": "21"},
        {"portfolio_id": 2, "close_month": "201707"},
    ]
    status_df = effects.portfolio_fit_status(
        spark, write_inputs(tmp_path, loan_snapshot=loans)
    )
    assert collect_tuples(status_df) == [
        (portfolio, "no cells", 0, None, None, None) for portfolio in (1, 2)
    ]


def test_portfolio_deviance_and_drift_match_reference(any_book):
    fitted_portfolios = (
        any_book.run(effects.portfolio_fit_status).where("failure IS NULL").collect()
    )
    assert fitted_portfolios
    for status in fitted_portfolios:
        portfolio_cells = any_book.portfolio_cells[
            any_book.portfolio_cells.portfolio_id == status.portfolio_id
        ]
        cells = dense_apc.filter_levels_with_events(
            dense_apc.add_axis_indices(portfolio_cells)
        )
        coefficients, _, fitted = dense_apc.poisson(
            nested_designs(cells)["age_period_cohort"], cells
        )
        events = cells.events.to_numpy()
        deviance = 2 * np.sum(
            events * np.log(np.maximum(events, 1) / fitted) - (events - fitted)
        )
        slopes = [
            dense_apc.line_weights(cells[axis], dense_apc.JANUARY_2008)[1]
            for axis in ("period", "cohort")
        ]
        drift = np.exp(np.concatenate(slopes) @ coefficients[cells.age.nunique() :])
        assert (status.deviance, status.drift) == pytest.approx(
            (deviance, drift), rel=TOLERANCE
        )


def test_nested_model_comparison_matches_reference(any_book):
    cells = dense_apc.filter_levels_with_events(
        dense_apc.add_axis_indices(any_book.cells)
    )
    events, rows = cells.events.to_numpy(), []
    for name, design in nested_designs(cells).items():
        *_, fitted = dense_apc.poisson(design, cells)
        deviance = 2 * np.sum(
            events * np.log(np.maximum(events, 1) / fitted) - (events - fitted)
        )
        rows.append(
            (name, len(cells), len(cells) - np.linalg.matrix_rank(design), deviance)
        )
    expected = pd.DataFrame(rows, columns=["model", "n_cells", "resid_df", "deviance"])
    assert_same_rows(any_book.run(effects.apc_model_comparison), expected, TOLERANCE)


def test_net_drift_matches_reference(any_book):
    cells = dense_apc.filter_levels_with_events(
        dense_apc.add_axis_indices(any_book.cells)
    )
    age_weights = np.zeros(cells.age.nunique())
    slopes = [
        dense_apc.line_weights(cells[axis], dense_apc.JANUARY_2008)[1]
        for axis in ("period", "cohort")
    ]
    contrasts = {
        "age_drift": np.append(age_weights, 1),
        "age_period_cohort": np.concatenate([age_weights, *slopes]),
    }
    rows = []
    for name, contrast in contrasts.items():
        coefficients, covariance, _ = dense_apc.poisson(
            nested_designs(cells)[name], cells
        )
        margin = dense_apc.Z_95 * np.sqrt(contrast @ covariance @ contrast)
        rows.append(
            (name, *np.exp(contrast @ coefficients + np.array([0, -margin, margin])))
        )
    assert_same_rows(
        any_book.run(effects.apc_net_drift),
        pd.DataFrame(rows, columns=["model", "drift", "lo", "up"]),
    )


def test_period_effect_by_measure_matches_reference(any_book):
    cube = any_book.stated("vintage_cube").df().query("mob >= 3")
    fits = {}
    for measure, exposure in EXPOSURE_BY_MEASURE.items():
        cells = cube.assign(events=cube[measure], exposure=cube[exposure])
        fits[measure] = dense_period_effect(cells.query("exposure > 0 and events >= 0"))
    expected = pd.concat(fits, names=["measure"]).reset_index(level=0)
    assert_same_rows(
        any_book.run(effects.period_effect_by_measure), expected, TOLERANCE
    )


def test_revisions_match_refit_as_of_each_month_end(any_book):
    run_months = pd.date_range("2019-03-01", "2020-02-01", freq="MS")
    fits = {
        as_of.date(): dense_period_effect(any_book.cells[any_book.cells.month <= as_of])
        for as_of in run_months
    }
    expected = pd.concat(fits, names=["as_of"]).reset_index(level=0)
    latest_prr = fits[month(202002)].set_index("month").prr
    expected["revision_ratio"] = expected.month.map(latest_prr) / expected.prr
    assert_same_rows(any_book.run(effects.period_effect_revisions), expected, TOLERANCE)


def test_fitted_event_totals_match_observed_per_level(any_book):
    cells = any_book.run(effects.apc_fitted_cells).toPandas()
    for axis in ("mob", "month", "cohort"):
        totals = cells.groupby(axis)[["events", "fitted"]].sum()
        np.testing.assert_allclose(totals.fitted, totals.events, atol=1e-8)


def test_historical_projection_approximates_actuals(spark, large_book):
    run = Run(spark, str(large_book.folder), large_book.settings)
    as_of = month(201806)
    cells = effects.build_book_cells(run)
    estimates = effects.saved_effects(run)
    market_df = period_effect(estimates).withColumnRenamed("prr", "market_ratio")
    projected = (
        project_delinquency(run_off_cells(cells, as_of, 6), estimates, market_df)
        .toPandas()
        .sort_values("month")
    )
    observed_cells = large_book.cells.query(
        "'2018-07-01' <= month <= '2018-12-01' and cohort <= '2018-03-01'"
    )
    actuals = observed_cells.groupby("month")[["exposure", "events"]].sum()
    np.testing.assert_allclose(projected[["active_n", "dq2_n"]], actuals, rtol=0.05)


def test_deviance_matches_mllib(spark, small_book):
    cells = dense_apc.filter_levels_with_events(
        dense_apc.add_axis_indices(small_book.cells)
    )
    age, period, cohort = (
        dense_apc.one_hot_encode(cells[axis]) for axis in ("age", "period", "cohort")
    )
    design = np.hstack([age, period[:, 1:-1], cohort[:, 1:]])
    rows = [
        (
            Vectors.sparse(len(row), {int(i): 1.0 for i in row.nonzero()[0]}),
            float(events),
            float(np.log(exposure)),
        )
        for row, events, exposure in zip(design, cells.events, cells.exposure)
    ]
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", fitIntercept=False, tol=1e-8
    )
    mllib_model = regression.fit(
        spark.createDataFrame(rows, ["features", "label", "offset"]).coalesce(2)
    )
    actual = (
        small_book.run(effects.apc_model_comparison)
        .where("model = 'age_period_cohort'")
        .first()
    )
    assert actual.deviance == pytest.approx(mllib_model.summary.deviance, rel=1e-9)
    assert actual.resid_df == mllib_model.summary.residualDegreeOfFreedom
