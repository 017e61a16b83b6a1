"""Jobs that decompose delinquency into age, period and cohort (APC) effects and monitor the period (market) effect."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantide.functions.months import month_range, shift_month
from loantide.operators import alerts, trends
from loantide.operators.apc import cells, diagnostics, effects
from loantide.operators.apc.model import (
    FULL_MODEL,
    NESTED_MODELS,
    fit_apc,
    get_fit_status,
    summarize_fit,
    require_fit,
)
from loantide.operators.features import LABEL, with_label
from loantide.plans.book import PORTFOLIO, SNAPSHOTS, build_segment_cube, saved_cube
from loantide.plans.run import Run
from loantide.settings import DEFAULTS, Settings


def run_model_stage(
    run: Run, name: str, build: Callable[[], DataFrame], **options
) -> DataFrame:
    """Run a snapshot-derived stage, saving it in the variant's directory because it depends on the model settings."""
    return run.stage(name, build, SNAPSHOTS, per_variant=True, **options)


def build_book_cells(run: Run) -> DataFrame:
    """Build the APC input cells for the whole loan book from the saved cube."""
    return _build_apc_cells(saved_cube(run), run.settings)


def portfolio_cells(run: Run) -> DataFrame:
    """Build the APC input cells for each portfolio."""
    return _build_apc_cells(build_segment_cube(run, PORTFOLIO), run.settings, PORTFOLIO)


def saved_model(run: Run) -> DataFrame:
    """Materialize the book-level model. Raises if the base month has no events or there is no unique finite fit."""
    return require_fit(_saved_fit(run, "apc_model", base_month=run.settings.base_month))


def saved_effects(
    run: Run, trend_in: Literal["cohort", "period"] = "cohort"
) -> DataFrame:
    """Materialize the age, period and cohort effects as one table partitioned by ``effect``."""

    def extract_effects() -> DataFrame:
        return effects.apc_effects(saved_model(run), trend_in=trend_in)

    name = "apc_effects" if trend_in == "cohort" else "apc_effects_period_drift"
    return run_model_stage(run, name, extract_effects, partition_by="effect")


def saved_portfolio_models(run: Run) -> DataFrame:
    """Materialize one fitted model per portfolio, recording the reason for any failed fit."""

    def fit() -> DataFrame:
        return fit_apc(portfolio_cells(run), PORTFOLIO, run.settings.base_month)

    return run_model_stage(run, "portfolio_apc_models", fit)


def portfolio_effects(run: Run) -> DataFrame:
    """Return the APC effects per portfolio, with nulls where the fit failed."""
    return effects.apc_effects(saved_portfolio_models(run), PORTFOLIO)


def smoothed_period_effect(
    estimates: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Return the three-month moving average of the period effect as ``(month, prr3)``, dropping nulls."""
    smoothed = with_label(effects.period_effect(estimates, keys), keys)
    return smoothed.select(*keys, "month", LABEL).filter(f"{LABEL} IS NOT NULL")


def saved_period_trends(run: Run) -> DataFrame:
    """Materialize the smoothed period effect's trend. Rolling windows still include months before ``model_from``."""

    def build_labels() -> DataFrame:
        labelled = _compute_trend_labels(saved_effects(run), run.settings)
        return labelled.filter(F.col("month") >= run.settings.model_from)

    return run_model_stage(run, "period_trend_labels", build_labels)


def apc_cells(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the APC model input: seasoned cube cells with events, exposure, and period and cohort indices."""
    indexed_cube = cells.with_calendar_indices(
        saved_cube(Run(spark, input_dir, settings))
    )
    return _build_apc_cells(indexed_cube, settings, keep=["period_no", "cohort_no"])


def apc_effects(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the APC effects with 95% confidence intervals, attributing the long-run trend to the cohort effect."""
    return saved_effects(Run(spark, input_dir, settings))


def apc_effects_period_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save an alternative parameterization of the same fit, attributing the long-run trend to the period effect."""
    return saved_effects(Run(spark, input_dir, settings), trend_in="period")


def apc_fitted_cells(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare observed and fitted delinquent loan counts to identify poorly fitted cells."""
    run = Run(spark, input_dir, settings)
    return diagnostics.with_fitted_events(
        build_book_cells(run), _fit_effects_without_base_month(run)
    )


def apc_model_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare nested models to measure how much drift, period and cohort terms improve on an age-only model."""
    models = _saved_fit(
        Run(spark, input_dir, settings), "apc_nested_models", models=NESTED_MODELS
    )
    return diagnostics.compare_models(require_fit(models, needed="deviance"))


def apc_net_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the long-run, age-adjusted monthly change in delinquency from the full and age-drift models."""
    models = _saved_fit(
        Run(spark, input_dir, settings),
        "apc_drift_models",
        models=[FULL_MODEL, "age_drift"],
    )
    return effects.net_drift(require_fit(models))


def period_effect_by_measure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the period effect for each of the cube's eight delinquency measures as a robustness check."""
    measure_cells = cells.cells_by_measure(
        saved_cube(Run(spark, input_dir, settings)), settings.min_age
    )
    return effects.fit_period_effects(measure_cells, ["measure"], settings.base_month)


def model_choice_sensitivity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    measures: Sequence[str] = ("dq2_n", "gross_dq2_n"),
    min_ages: Sequence[int] = (3, 6),
    windows: Sequence[int] = (6, 12),
    confidences_pct: Sequence[int] = (90, 95),
) -> DataFrame:
    """Identify the months whose alert level or trend label is sensitive to the model parameters.

    Each parameter combination is compared with the baseline in ``settings``. Combinations that fail to fit produce
    no rows and are recorded with the failure reason in the ``unfitted_choices`` table.
    """
    run = Run(spark, input_dir, settings)
    keys = ("measure", "min_mob")
    baseline_fit_params = (settings.measure, settings.min_age)
    baseline_slope_params = (
        settings.slope_months,
        round(100 * settings.slope_confidence),
    )
    fit_grid = sorted({baseline_fit_params, *product(measures, min_ages)})
    slope_grid = sorted({baseline_slope_params, *product(windows, confidences_pct)})
    fit_grid_df = spark.createDataFrame(fit_grid, "measure string, min_mob int")

    def fit() -> DataFrame:
        measure_cells = cells.cells_by_measure(
            saved_cube(run), min(age for _, age in fit_grid)
        ).join(fit_grid_df, "measure")
        return fit_apc(
            measure_cells.filter("mob >= min_mob"), keys, settings.base_month
        )

    models = run_model_stage(run, "model_choices", fit, depends_on=fit_grid)
    failed_fits = (
        get_fit_status(fit_grid_df, models)
        .filter("failure IS NOT NULL")
        .select(*keys, "failure")
    )
    run_model_stage(run, "unfitted_choices", lambda: failed_fits, depends_on=fit_grid)

    smoothed = smoothed_period_effect(effects.apc_effects(models, keys), keys)
    levels = alerts.with_alert_levels(smoothed, LABEL, settings.alert_thresholds)

    def label_trends(window_months: int, confidence_pct: int) -> DataFrame:
        labelled = trends.add_trend_labels(
            trends.add_rolling_slope(
                levels, LABEL, keys, window_months, confidence_pct / 100
            )
        )
        reported = labelled.filter(F.col("month") >= settings.model_from)
        return reported.withColumns(
            {
                "window_months": F.lit(window_months),
                "confidence_pct": F.lit(confidence_pct),
            }
        )

    param_columns = [*keys, "window_months", "confidence_pct"]
    outcome = F.struct("level", "updn")
    is_baseline = F.struct(*param_columns) == F.struct(
        *map(F.lit, (*baseline_fit_params, *baseline_slope_params))
    )
    matches_baseline = outcome.eqNullSafe(
        F.max(F.when(is_baseline, outcome)).over(Window.partitionBy("month"))
    )
    results = reduce(
        DataFrame.unionByName,
        (label_trends(*slope_params) for slope_params in slope_grid),
    )
    return results.select(
        *param_columns,
        "month",
        LABEL,
        "level",
        "slope",
        "slw",
        "sup",
        "updn",
        matches_baseline.alias("agrees"),
    )


def period_effect_revisions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, runs: int = 12
) -> DataFrame:
    """Replay the last ``runs`` month-end fits to measure how the period effect is revised as months are added."""
    run_months = month_range(shift_month(settings.as_of, 1 - runs), settings.as_of)
    point_in_time_cells = cells.cells_known_at(
        build_book_cells(Run(spark, input_dir, settings)), run_months
    )
    latest_prr = F.max(F.when(F.col("as_of") == settings.as_of, F.col("prr"))).over(
        Window.partitionBy("month")
    )
    estimates = effects.fit_period_effects(
        point_in_time_cells, ["as_of"], settings.base_month
    )
    return estimates.withColumn("revision_ratio", F.try_divide(latest_prr, "prr"))


def delinquency_decomposition(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the monthly delinquency rate into loan age, vintage quality and market contributions."""
    run = Run(spark, input_dir, settings)
    return diagnostics.decompose_delinquency(build_book_cells(run), saved_effects(run))


def period_trend_labels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each month's market-driven risk as rising, flat or falling."""
    return saved_period_trends(Run(spark, input_dir, settings))


def period_alert_levels(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign alert levels to the observed market-risk index and report when the level changes."""
    observed = smoothed_period_effect(saved_effects(Run(spark, input_dir, settings)))
    reported = observed.filter(F.col("month") >= settings.model_from)
    return alerts.with_level_changes(
        alerts.with_alert_levels(reported, LABEL, settings.alert_thresholds)
    ).drop(LABEL)


def alert_level_stress(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stress test the as-of month's vintages by estimating delinquent loan counts at each alert threshold."""
    run = Run(spark, input_dir, settings)
    as_of_cells = build_book_cells(run).filter(F.col("month") == settings.as_of)
    stressed = diagnostics.stress_cells(
        as_of_cells, saved_effects(run), sorted(settings.alert_thresholds)
    )
    return stressed.select(
        "level", "cohort", "exposure", "events", "stressed_events", "stressed_rate"
    )


def portfolio_apc_effects(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a separate APC model for each portfolio and save its effects.

    Portfolios that fail to fit keep their rows with null values and are recorded with the failure reason in the
    ``unfitted_portfolios`` table.
    """

    def save_effects(run: Run) -> DataFrame:
        return run_model_stage(
            run, "portfolio_apc_effects", lambda: portfolio_effects(run)
        )

    def save_failures(run: Run) -> DataFrame:
        failed_fits = summarize_fit(saved_portfolio_models(run), PORTFOLIO).filter(
            "failure IS NOT NULL"
        )
        return run_model_stage(
            run,
            "unfitted_portfolios",
            lambda: failed_fits.select(*PORTFOLIO, "failure"),
        )

    estimates, _ = Run(spark, input_dir, settings).together(save_effects, save_failures)
    return estimates


def portfolio_fit_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each portfolio's goodness of fit and delinquency drift, or the reason its fit failed."""
    run = Run(spark, input_dir, settings)
    status = get_fit_status(
        run.read("loan_snapshot").select(*PORTFOLIO).distinct(),
        saved_portfolio_models(run),
    )
    return status.selectExpr(
        *PORTFOLIO,
        "failure",
        "n_cells",
        "resid_df",
        "deviance",
        "exp(log_drift) AS drift",
    )


def portfolio_benchmark(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark every portfolio, regardless of age, against the delinquency expected by the book-level model."""
    run = Run.one_pass(spark, input_dir, settings, PORTFOLIO)
    return diagnostics.benchmark_segments(
        portfolio_cells(run), _fit_effects_without_base_month(run), PORTFOLIO
    )


def portfolio_alert_board(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per portfolio with the as-of month's market-risk index, alert level and trend direction."""
    estimates = portfolio_effects(Run(spark, input_dir, settings))
    as_of_trends = _compute_trend_labels(estimates, settings, PORTFOLIO).filter(
        F.col("month") == settings.as_of
    )
    levels = alerts.with_alert_levels(as_of_trends, LABEL, settings.alert_thresholds)
    portfolios = estimates.select(*PORTFOLIO).distinct()
    return portfolios.join(levels, list(PORTFOLIO), "left").select(
        *PORTFOLIO, "val", "level", "slope", "updn"
    )


def portfolio_worst_cohorts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each portfolio's five worst origination cohorts, adjusted for age and period effects."""
    return effects.get_worst_cohorts(
        portfolio_effects(Run(spark, input_dir, settings)), PORTFOLIO
    )


def _build_apc_cells(
    cube: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    return cells.apc_cells(cube, keep, settings.measure, settings.min_age)


def _compute_trend_labels(
    estimates: DataFrame, settings: Settings, keys: tuple[str, ...] = ()
) -> DataFrame:
    smoothed = smoothed_period_effect(estimates, keys)
    slopes = trends.add_rolling_slope(
        smoothed, LABEL, keys, settings.slope_months, settings.slope_confidence
    )
    return trends.add_trend_labels(slopes)


def _fit_effects_without_base_month(run: Run) -> DataFrame:
    """Fit the APC effects without requiring events in a base month, since fitted values don't depend on one."""
    return effects.apc_effects(require_fit(_saved_fit(run, "apc_model_any_base")))


def _saved_fit(
    run: Run,
    name: str,
    base_month: date | None = None,
    models: Sequence[str] = (FULL_MODEL,),
) -> DataFrame:
    return run_model_stage(
        run,
        name,
        lambda: fit_apc(build_book_cells(run), base_month=base_month, models=models),
    )
