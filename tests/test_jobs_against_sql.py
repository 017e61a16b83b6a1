"""Tests that every job expressible in SQL matches its reference query on the sample loan books."""

import pytest

from loantide.plans import book, borrowers, effects, intake, market, predictors, replay
from tests.helpers import assert_same_rows

INPUT_BASED_JOBS = [
    intake.snapshot_landing,
    intake.snapshot_repeats,
    intake.population_reconcile,
    book.vintage_cube,
    book.vintage_cube_refresh,
    book.delinquency_rates,
    book.roll_rates,
    book.loan_bucket_transitions,
    book.delinquency_spells,
    book.writeoff_projection,
    book.first_delinquency_curves,
    book.portfolio_vintage_curves,
    book.portfolio_delinquency_rates,
    book.portfolio_roll_rates,
    borrowers.latest_bureau,
    borrowers.loan_risk_profile,
    borrowers.risk_segment_exposure,
    borrowers.refresh_month_plan,
    borrowers.segment_history_merge,
    borrowers.segment_history_reconcile,
    borrowers.risk_shares,
    borrowers.portfolio_risk_shares,
    borrowers.grade_source_coverage,
    borrowers.segment_delinquency,
    borrowers.grade_discrimination,
    borrowers.grade_mix_stability,
    borrowers.grade_migration,
    borrowers.application_grade_vintages,
    market.housing_index_load,
    market.housing_trend_ratios,
    market.housing_trend_labels,
    market.macro_indicator_table,
    market.indicator_forward_fill,
    market.indicator_staleness,
    market.indicator_lag_features,
    effects.apc_cells,
]

FITTED_EFFECT_JOBS = [
    effects.apc_fitted_cells,
    effects.delinquency_decomposition,
    effects.period_trend_labels,
    effects.period_alert_levels,
    effects.alert_level_stress,
    effects.portfolio_benchmark,
    effects.portfolio_alert_board,
    effects.portfolio_worst_cohorts,
    predictors.indicator_lead_screening,
    predictors.indicator_panel,
    predictors.smoothed_features,
    predictors.feature_availability,
    predictors.feature_matrix,
    predictors.portfolio_feature_matrix,
]

STREAMS = {
    replay.stream_vintage_cube: "vintage_cube",
    replay.stream_roll_rates: "portfolio_roll_rates",
    replay.stream_latest_bureau: "latest_bureau",
    replay.stream_segment_exposure: "risk_segment_exposure",
    replay.stream_snapshot_upsert: "clean_snapshots",
}


@pytest.fixture(scope="module")
def gappy_book(medium_book, tmp_path_factory):
    """Return a loan book with missing, zero-delinquency and post-as-of months, plus truncated macro series."""
    snapshot_sql = """
        * REPLACE (if(close_month = '201203' OR (close_month, portfolio_id) = ('202001', 103), 0, ppd) AS ppd)
        FROM loan_snapshot
        WHERE close_month <> '201506' AND (close_month, portfolio_id) <> ('201909', 102)
        UNION ALL
        SELECT * REPLACE ('202003' AS close_month) FROM loan_snapshot WHERE close_month = '202002'
    """
    return medium_book.altered(
        tmp_path_factory.mktemp("gappy"),
        loan_snapshot=snapshot_sql,
        macro_indicators="* FROM macro_indicators WHERE obs_month BETWEEN '200803' AND '201912'",
    )


@pytest.mark.parametrize("job", INPUT_BASED_JOBS)
def test_job_matches_reference_sql(any_book, job):
    assert_same_rows(any_book.run(job), any_book.stated(job.__name__))


@pytest.mark.parametrize("job", FITTED_EFFECT_JOBS)
def test_job_matches_reference_sql_with_brute_force_fit(any_book, job):
    assert_same_rows(any_book.run(job), any_book.stated(job.__name__), tolerance=1e-6)


@pytest.mark.parametrize("job", FITTED_EFFECT_JOBS)
def test_job_handles_missing_months(gappy_book, job):
    assert_same_rows(
        gappy_book.run(job), gappy_book.stated(job.__name__), tolerance=1e-6
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_result_matches_batch_reference_sql(any_book, job):
    assert_same_rows(any_book.run(job), any_book.stated(STREAMS[job]))


@pytest.mark.parametrize("job", [*INPUT_BASED_JOBS, *STREAMS])
def test_job_handles_dirty_input(messy_book, job):
    assert_same_rows(
        messy_book.run(job), messy_book.stated(STREAMS.get(job, job.__name__))
    )


@pytest.mark.parametrize("job", [*INPUT_BASED_JOBS, *STREAMS])
def test_job_returns_no_rows_for_empty_input(empty_book, job):
    result_df = empty_book.run(job)
    assert (
        result_df.columns == empty_book.stated(STREAMS.get(job, job.__name__)).columns
    )
    assert result_df.isEmpty()
