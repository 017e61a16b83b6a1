"""Test the age-period-cohort model on cells with known effects and on cells that cannot be fitted."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from loantide.errors import FitError
from loantide.functions.months import shift_month
from loantide.operators.apc import diagnostics, effects
from loantide.operators.apc.model import fit_apc, summarize_fit, require_fit
from loantide.plans import effects as jobs
from tests import dense_apc
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_by_month,
    month,
    collect_tuples,
)

BASE_MONTH = month(200801)
PERIOD_EFFECTS = (1, 2, 4, 2, 1)
SCHEMA = "segment int, month date, cohort date, mob int, events double, exposure double"


def make_cell_grid(events_fn, segment=0, ages=(3, 4, 5), periods=range(5)):
    """Build cells of 10,000 loans each, omitting those for which ``events_fn(age, period)`` returns ``None``."""
    return [
        (
            segment,
            shift_month(BASE_MONTH, period),
            shift_month(BASE_MONTH, period - age),
            age,
            count,
            10_000,
        )
        for age, period in product(ages, periods)
        if (count := events_fn(age, period)) is not None
    ]


def planted(age, period):
    """Return an event count that rises with age, scales with the period effect and doubles with each cohort."""
    return (age - 2) * PERIOD_EFFECTS[period] * 2 ** (period - age + 5)


def fit(spark, rows, keys=()):
    return fit_apc(make_df(spark, SCHEMA, rows), keys, BASE_MONTH)


def successive_cohort_ratios(estimates):
    ratios = np.array(
        [
            crr
            for _, crr in collect_tuples(
                effects.cohort_effect(estimates), "cohort", "crr"
            )
        ]
    )
    return ratios[1:] / ratios[:-1]


def test_recovers_known_effects(spark):
    estimates = effects.apc_effects(fit(spark, make_cell_grid(planted)))
    assert collect_by_month(effects.period_effect(estimates), "prr") == pytest.approx(
        PERIOD_EFFECTS
    )
    assert successive_cohort_ratios(estimates) == pytest.approx(2)


def test_saved_model_can_attribute_trend_to_period_without_refitting(spark, tmp_path):
    fit(spark, make_cell_grid(planted)).write.parquet(str(tmp_path / "model"))
    estimates = effects.apc_effects(
        spark.read.parquet(str(tmp_path / "model")), trend_in="period"
    )
    assert collect_by_month(effects.period_effect(estimates), "prr") == pytest.approx(
        [1, 4, 16, 16, 16]
    )
    assert [
        crr for (crr,) in collect_tuples(effects.cohort_effect(estimates), "crr")
    ] == pytest.approx([1] * 7)


def test_period_trend_is_attributed_to_cohorts_and_net_drift(spark):
    model = fit(
        spark, make_cell_grid(lambda age, period: planted(age, period) * 2**period)
    )
    assert collect_by_month(
        effects.period_effect(effects.apc_effects(model)), "prr"
    ) == pytest.approx(PERIOD_EFFECTS)
    assert successive_cohort_ratios(effects.apc_effects(model)) == pytest.approx(4)
    assert effects.net_drift(model).first().drift == pytest.approx(4)


def test_estimates_single_event_level_alongside_very_large_counts(spark):
    large_cells = [
        (*cell[:4], cell[4] * 1e12 / 3, cell[5] * 1e12)
        for cell in make_cell_grid(planted)
    ]
    single_event_cell = (
        0,
        shift_month(BASE_MONTH, 2),
        shift_month(BASE_MONTH, -4),
        6,
        1,
        2,
    )
    estimates = effects.apc_effects(
        require_fit(fit(spark, [*large_cells, single_event_cell]))
    )
    assert collect_by_month(effects.period_effect(estimates), "prr") == pytest.approx(
        PERIOD_EFFECTS, rel=1e-9
    )
    oldest_age_effect = effects.age_effect(estimates).where("mob = 6").first()
    assert oldest_age_effect.up / oldest_age_effect.rate == pytest.approx(
        np.exp(dense_apc.Z_95)
    )


def test_level_without_events_has_null_estimates(spark):
    model = fit(
        spark,
        make_cell_grid(
            lambda age, period: 0 if period == 2 else planted(age, period),
            ages=range(3, 8),
        ),
    )
    periods = effects.period_effect(effects.apc_effects(require_fit(model)))
    assert [row for row in collect_tuples(periods) if None in row] == [
        (month(200803), None, None, None)
    ]


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([], "no cells"),
        (make_cell_grid(lambda age, period: period), "no events in the base month"),
        (make_cell_grid(planted, periods=[0]), "no unique fit"),
        (make_cell_grid(planted, periods=[0, 2, 4], ages=range(3, 9)), "no unique fit"),
        (
            make_cell_grid(
                lambda age, period: 0 if (age, period) == (3, 0) else 5,
                ages=[3, 4],
                periods=[0, 1],
            ),
            "no finite fit",
        ),
    ],
)
def test_failed_fit_raises_with_reason(spark, rows, reason):
    with pytest.raises(FitError, match=reason):
        require_fit(fit(spark, rows))


def test_job_raises_when_fit_fails(empty_book):
    with pytest.raises(FitError):
        empty_book.run(jobs.apc_effects)


def test_run_off_projection_follows_earlier_vintages(spark):
    exposures = {(200801, 3): 100, (200802, 4): 80, (200802, 3): 100, (200803, 3): 10}
    rows = [
        (0, month(key), shift_month(month(key), -age), age, 0, exposure)
        for (key, age), exposure in exposures.items()
    ]
    projected_df = diagnostics.run_off_cells(
        make_df(spark, SCHEMA, rows), month(200803), months=3
    )
    assert collect_tuples(projected_df.drop("cohort")) == [
        (month(200804), 4, 4),
        (month(200805), 5, 0),
        (month(200806), 6, 10),
    ]


def test_failing_segment_does_not_affect_other_segments(spark):
    valid_cells = make_cell_grid(planted, segment=None)
    failing_cells = make_cell_grid(lambda age, period: 0, segment=2)
    model = fit(spark, valid_cells + failing_cells, ["segment"])
    failures = collect_tuples(summarize_fit(model, ["segment"]), "segment", "failure")
    assert failures == [(None, None), (2, "no events in the base month")]
    assert_same_rows(
        model.where("segment IS NULL"),
        fit(spark, valid_cells[::-1], ["segment"]),
        tolerance=0,
    )


@pytest.mark.parametrize("trend_in", ["cohort", "period"])
def test_sparse_random_segments_match_brute_force_fits_and_failures(spark, trend_in):
    rng = np.random.default_rng(0)

    def make_sparse_sampler(mean):
        return lambda *_: rng.poisson(mean) if rng.random() < 0.85 else None

    rows = [
        row
        for key in range(300)
        for row in make_cell_grid(
            make_sparse_sampler(rng.choice([0.5, 1, 3])), key, range(3, 8), range(-2, 4)
        )
    ]
    segments = make_df(spark, SCHEMA, rows).toPandas().groupby("segment")
    expected = pd.concat(
        {key: dense_apc.estimate_effects(cells, trend_in) for key, cells in segments},
        names=["segment"],
    )

    model = fit(spark, rows, ["segment"])
    assert_same_rows(
        effects.apc_effects(model, ["segment"], trend_in),
        expected.reset_index(level=0),
        tolerance=1e-6,
    )
    outcomes = {
        failure
        for (failure,) in collect_tuples(summarize_fit(model, ["segment"]), "failure")
    }
    assert outcomes == {
        None,
        "no events in the base month",
        "no finite fit",
        "no unique fit",
    }
