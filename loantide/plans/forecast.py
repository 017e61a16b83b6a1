"""Training, evaluation and scoring jobs for the market-risk index forecaster."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.errors import MissingPredictorsError
from loantide.functions.months import month_range, collect_distinct_months, shift_month
from loantide.operators import accuracy, alerts, features, forest, indicators
from loantide.operators.apc.cells import cells_known_at
from loantide.operators.apc.diagnostics import project_delinquency, run_off_cells
from loantide.operators.apc.effects import apc_effects, period_effect
from loantide.operators.apc.model import fit_apc, require_fit
from loantide.operators.features import LABEL, Feature
from loantide.plans.book import PORTFOLIO, saved_cube
from loantide.plans.effects import (
    build_book_cells,
    run_model_stage,
    saved_effects,
    smoothed_period_effect,
)
from loantide.plans.market import build_filled_indicators, saved_macro_table
from loantide.plans.predictors import (
    get_predictor_columns,
    saved_candidates,
    saved_matrix,
    saved_portfolio_matrix,
)
from loantide.plans.run import Run, digest
from loantide.settings import DEFAULTS, Settings
from loantide.sources.filesystem import Location
from loantide.sources.forecasts import ForecastArchive, read_run_history
from loantide.sources.ledger import Ledger
from loantide.sources.models import ModelRegistry, ModelVersion
from loantide.sources.tables import PartitionProfile, Table

log = logging.getLogger(__name__)

# Settings overrides per run: baseline, a later base month, only the two shortest lags, and baseline again.
_COMPARED_RUNS = ({}, {"base_month": date(2009, 3, 1)}, {"lags": (6, 7)}, {})


class ResolvedForecaster(NamedTuple):
    """The registered model version used for scoring, and whether it was reused rather than trained by this run."""

    version: ModelVersion
    reused: bool


def get_forecaster_registry(output: Location) -> ModelRegistry:
    """Return the registry of all forecasters trained in an output directory, regardless of settings."""
    return ModelRegistry(output / "forecasters")


def read_forecast_history(output: Location) -> DataFrame:
    """Return every forecast run in an output directory, with its model and longest-horizon prediction."""
    return read_run_history(_get_run_log(output), get_forecaster_registry(output))


def get_forecast_archive(run: Run) -> ForecastArchive:
    """Return the archive for this run's model definition, which holds one forecast per run month."""
    return ForecastArchive(
        run.variant_output / "forecasts",
        _get_run_log(run.output),
        run.settings.definition,
    )


def saved_tuning(run: Run) -> DataFrame:
    """Materialize the cross-validation results for this run's training set."""

    def tune() -> DataFrame:
        train = _training_months(run)
        return forest.cross_validate(
            train, get_predictor_columns(train, run.settings), run.settings.forest
        )

    return run.stage("forecaster_tuning", tune, depends_on=run.settings.forest)


def retrain_forecaster(run: Run) -> ResolvedForecaster:
    """Tune a random forest, refit it on the full training set and register it as a new model version."""
    settings = run.settings
    best_result = saved_tuning(run).filter("chosen").first()
    log.info(
        "training the forecaster on %d months, trying %d predictors per split",
        best_result.n_train,
        best_result.mtry,
    )
    train = _training_months(run)
    predictors = get_predictor_columns(train, settings)
    model = forest.train_forecaster(
        train, predictors, settings.forest, best_result.mtry
    )
    metadata = _build_training_metadata(train, settings) | {
        "mtry": best_result.mtry,
        "validation_rmse": best_result.mean_rmse,
    }
    return ResolvedForecaster(
        get_forecaster_registry(run.output).register(
            model, settings.definition, predictors, **metadata
        ),
        False,
    )


def get_or_train_forecaster(run: Run) -> ResolvedForecaster:
    """Return the pinned model version, or else the latest with a matching definition, training one if none exists.

    A pinned version whose definition doesn't match the settings is rejected before any computation.
    """
    registry = get_forecaster_registry(run.output)
    settings = run.settings
    if settings.forecaster_version is None:
        version = registry.in_use(settings.definition)
    else:
        version = registry.version(settings.forecaster_version)
        version.require(settings.definition)
    return ResolvedForecaster(version, True) if version else retrain_forecaster(run)


def issue_forecast(run: Run, forecaster: ResolvedForecaster | None = None) -> DataFrame:
    """Score this month's feature matrix and archive the result. Uses the current forecaster by default.

    The model is fitted on every close month in the input. If any are after the as-of month, the run has look-ahead
    bias and cannot overwrite a forecast made without those months.
    """
    version, reused = forecaster or get_or_train_forecaster(run)
    archive = get_forecast_archive(run)
    as_of = run.settings.as_of
    last_close = collect_distinct_months(saved_cube(run))[-1]
    archive.require_replaceable(as_of, last_close)

    def score() -> DataFrame:
        log.info("scoring with forecaster %d", version.number)
        scored = _score_with_version(
            run, version, saved_matrix(run).withColumn("as_of", F.lit(as_of))
        )
        return alerts.forecast_series(scored, run.settings.alert_thresholds)

    forecast = run.stage(
        "monthly_forecast",
        score,
        depends_on=(version.number, run.settings.alert_thresholds),
    )
    archive.file(forecast, {as_of: last_close}, version, reused)
    if (
        last_prediction := forecast.filter("series = 'pred'")
        .orderBy(F.desc("month"))
        .first()
    ):
        log.info(
            "forecast for %s: index %.1f, alert level %d",
            f"{last_prediction.month:%Y-%m}",
            last_prediction.val,
            last_prediction.level,
        )
    return forecast


def backfill_forecasts(
    run: Run, forecaster: ResolvedForecaster, run_months: Sequence[date]
) -> None:
    """Backfill the archive using ``forecaster`` and the point-in-time data for each run month.

    All months are processed in one pass. Only the period effect is refitted per month: features are
    backward-looking and lagged by at least the horizon, so they can't leak future data.
    """
    run_months = sorted(set(run_months))
    if run_months[-1] > run.settings.as_of:
        raise ValueError("only months up to the as-of month can be backfilled")
    horizon = run.settings.horizon
    predictors = forecaster.version.predictors
    candidates = saved_candidates(run)
    if missing := features.find_incomplete_features(
        candidates, predictors, [shift_month(month, horizon) for month in run_months]
    ):
        raise MissingPredictorsError(
            f"the last month of a run lacks predictors of the model: {', '.join(missing)}"
        )

    def fit() -> DataFrame:
        return fit_apc(
            cells_known_at(build_book_cells(run), run_months),
            ["as_of"],
            run.settings.base_month,
        )

    models = require_fit(
        run_model_stage(run, f"backfill_models_{digest(run_months)}", fit)
    )
    period_effects = period_effect(apc_effects(models, ["as_of"]), ["as_of"])
    scored = (
        _score_with_version(
            run,
            forecaster.version,
            features.select_complete_cases(candidates, predictors, ["month"]),
        )
        .withColumn("as_of", F.explode(F.lit(list(run_months))))
        .filter(F.col("month") <= F.add_months("as_of", horizon))
        .join(
            features.with_label(period_effects, ["as_of"]), ["as_of", "month"], "left"
        )
    )
    forecasts = alerts.forecast_series(scored, run.settings.alert_thresholds)
    get_forecast_archive(run).file(
        forecasts, {month: month for month in run_months}, *forecaster
    )


def forecaster_tuning(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the per-fold cross-validation results used to select the random forest's hyperparameter."""
    return saved_tuning(Run.one_pass(spark, input_dir, settings))


def forecaster_refit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrain and save the forecaster with the last year held out, then score both splits with the reloaded model."""
    run = Run.one_pass(spark, input_dir, settings)
    return _predict_labelled_months(run, retrain_forecaster(run))


def forecaster_holdout_errors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the random forest's errors on the holdout year with those of two naive baselines."""
    run = Run.one_pass(spark, input_dir, settings)
    predictions = _predict_labelled_months(run, get_or_train_forecaster(run))
    return accuracy.holdout_errors(
        predictions, smoothed_period_effect(saved_effects(run)), settings.horizon
    )


def forecaster_feature_importance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the saved forecaster's feature importances by indicator and lag."""
    version = get_or_train_forecaster(Run.one_pass(spark, input_dir, settings)).version
    return forest.compute_feature_importance(version.nodes(), version.predictors)


def monthly_forecast(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate the monthly forecast: actual and predicted market-risk index values with alert levels."""
    return issue_forecast(Run.one_pass(spark, input_dir, settings))


def forecaster_registry(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    runs: Sequence[Mapping[str, Any]] = _COMPARED_RUNS,
) -> DataFrame:
    """Run the forecast with several configurations in one output directory, and list all runs there with their models.

    Each entry in ``runs`` is a mapping of settings overrides. A run reuses a registered model only if the full
    definition matches, and otherwise trains one. Models and forecasts with other definitions are never overwritten.
    """
    output = Run(spark, input_dir, settings).output
    for overrides in runs:
        monthly_forecast(
            spark, input_dir, replace(settings, output_dir=output.path, **overrides)
        )
    latest_per_run = (
        read_forecast_history(output)
        .groupBy("run_no")
        .agg(F.max_by(F.struct("*"), "as_of").alias("run"))
    )
    return latest_per_run.select("run.*").drop("as_of", "last_close").orderBy("run_no")


def forecast_from_downloads(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run end to end: ingest the raw indicator downloads, train a new forecaster and archive its forecast."""
    run = Run.one_pass(
        spark, input_dir, replace(settings, indicator_source="indicator_files")
    )
    scored, predictors = _retrain_and_forecast(run)
    scored = scored.withColumn("n_predictors", F.lit(len(predictors)))
    levels = alerts.with_alert_levels(scored, "pred", settings.alert_thresholds)
    columns = [
        "month",
        "split",
        *settings.macro_series.values(),
        "n_predictors",
        LABEL,
        "pred",
        "val",
        "level",
    ]
    return levels.join(saved_macro_table(run), "month", "left").select(columns)


def screened_indicator_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    count: int = 3,
    months: int = 3,
) -> DataFrame:
    """Add the best leading indicators as features, retrain, and archive the forecast separately from the baseline.

    Screening uses only training months. The top ``count`` indicators are saved as ``screened_indicators``, and each
    is added as a moving average over ``months``. Returns one row per month and predictor.
    """
    baseline_run = Run.one_pass(spark, input_dir, settings)

    def screen_indicators() -> DataFrame:
        used_series = [
            *settings.macro_series,
            *(feature.series for feature in settings.features if feature.downloaded),
        ]
        candidates = build_filled_indicators(baseline_run, settings.as_of).filter(
            ~F.col(indicators.SERIES).isin(used_series)
        )
        correlations = indicators.compute_lead_correlations(
            candidates, _training_months(baseline_run), LABEL, settings.lags
        )
        first_month = min(
            collect_distinct_months(saved_matrix(baseline_run)), default=settings.as_of
        )
        return indicators.select_leading_indicators(
            candidates,
            correlations,
            shift_month(first_month, 1 - months - max(settings.lags)),
            count,
        )

    selected_indicators = baseline_run.stage(
        "screened_indicators",
        screen_indicators,
        depends_on=(settings.forest, count, months),
    )
    scores = dict(sorted(selected_indicators.collect()))
    log.info("indicators chosen, with their scores: %s", scores)
    added_features = tuple(
        Feature(f"{code}_ma{months}", code, months, downloaded=True) for code in scores
    )
    # A distinct forecaster name keeps the output separate from the baseline even if no indicator was selected.
    overrides = {
        "output_dir": baseline_run.output.path,
        "forecaster_name": f"{settings.forecaster_name}, screened",
    }
    extended_settings = replace(
        settings, features=settings.features + added_features, **overrides
    )
    scored, predictors = _retrain_and_forecast(
        Run.one_pass(spark, input_dir, extended_settings)
    )
    is_added = F.regexp_replace("feature", "_lag[0-9]+$", "").isin(
        [feature.name for feature in added_features]
    )
    unpivoted = features.unpivot_features(
        scored, predictors, ["month", "split", LABEL, "pred"]
    )
    return unpivoted.select(
        "month", "feature", "value", is_added.alias("added"), "split", LABEL, "pred"
    )


def forecast_headline(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row management summary of the index and alert level, at the horizon and as last observed."""
    run = Run.one_pass(spark, input_dir, settings)
    archive = get_forecast_archive(run)
    if archive.last_close(settings.as_of) is None:
        issue_forecast(run)
    return alerts.summarise_forecasts(
        archive.read().filter(F.col("as_of") == settings.as_of)
    )


def delinquency_outlook(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project delinquency from the forecast index for currently seasoned vintages as they age and run off."""
    run = Run.one_pass(spark, input_dir, settings)
    market_forecast = (
        issue_forecast(run)
        .filter("series = 'pred'")
        .withColumnRenamed("value", "market_ratio")
    )
    future_cells = run_off_cells(
        build_book_cells(run), settings.as_of, settings.horizon
    )
    return project_delinquency(future_cells, saved_effects(run), market_forecast)


def forecast_run_archive(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    backfills: Sequence[Sequence[int]] = ((2, 1, 0), (1,)),
) -> DataFrame:
    """Backfill the forecast archive, which keeps exactly one forecast per run month.

    Each entry in ``backfills`` lists run months as offsets back from the as-of month. Rerunning a month overwrites
    only that month's output. The default backfills the last three months, then restates the previous month.
    """
    run = Run.one_pass(spark, input_dir, settings)
    forecaster = get_or_train_forecaster(run)
    for month_offsets in backfills:
        backfill_forecasts(
            run,
            forecaster,
            [shift_month(settings.as_of, -offset) for offset in month_offsets],
        )
    return get_forecast_archive(run).read()


def forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    half_years: int = 7,
) -> DataFrame:
    """Run a walk-forward backtest, retraining at each recent June and December and predicting the following months.

    The final forecast origin is the latest one whose full horizon has been observed.
    """
    max_origin = shift_month(settings.as_of, -settings.horizon)
    candidate_months = month_range(
        shift_month(max_origin, 1 - 6 * half_years), max_origin
    )
    origins = [month for month in candidate_months if month.month in (6, 12)]
    matrix = saved_matrix(Run.one_pass(spark, input_dir, settings))
    return forest.backtest(
        matrix,
        get_predictor_columns(matrix, settings),
        origins,
        settings.horizon,
        settings.forest,
    )


def trend_direction_classifier(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict whether market-driven risk will be rising in each month up to the forecast horizon."""
    matrix = saved_matrix(Run.one_pass(spark, input_dir, settings))
    split_matrix = forest.split_holdout(
        matrix, "target", settings.forest.holdout_months
    )
    predictions = forest.classify_direction(
        split_matrix, get_predictor_columns(matrix, settings), settings.forest
    )
    return predictions.select("month", "split", "target", "p_up", "predicted")


def pooled_portfolio_forecast(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and register one pooled random forest, and archive each portfolio's forecast and alert level."""
    run = Run.one_pass(spark, input_dir, settings, PORTFOLIO)
    holdout_start = shift_month(settings.as_of, 1 - settings.forest.holdout_months)
    matrix = forest.split_holdout_at_month(
        saved_portfolio_matrix(run), LABEL, holdout_start
    )
    train = matrix.filter("split = 'train'")
    predictors = get_predictor_columns(matrix, settings)
    model = forest.train_forecaster(train, predictors, settings.forest, keys=PORTFOLIO)
    registry = ModelRegistry(run.output / "portfolio_forecasters")
    version = registry.register(
        model,
        settings.definition,
        predictors,
        **_build_training_metadata(train, settings),
    )

    forecasts = alerts.with_alert_levels(
        _score_with_version(run, version, matrix), "pred", settings.alert_thresholds
    )
    columns = [*PORTFOLIO, "month", "split", LABEL, "pred", "level"]
    archive = Table(
        run.variant_output / "portfolio_forecasts", "as_of", PartitionProfile.FEW
    )
    archive.replace_partitions(
        forecasts.select(*columns, F.lit(settings.as_of).alias("as_of"))
    )
    return archive.read().filter(F.col("as_of") == settings.as_of).select(columns)


def _retrain_and_forecast(run: Run) -> tuple[DataFrame, list[str]]:
    """Retrain and forecast. Returns the split feature matrix scored by the reloaded model, and the predictor names."""
    forecaster = retrain_forecaster(run)
    issue_forecast(run, forecaster)
    matrix = forest.split_holdout(
        saved_matrix(run), LABEL, run.settings.forest.holdout_months
    )
    return (
        _score_with_version(run, forecaster.version, matrix),
        forecaster.version.predictors,
    )


def _get_run_log(output: Location) -> Ledger:
    return Ledger(output / "forecast_runs")


def _score_with_version(
    run: Run, version: ModelVersion, matrix: DataFrame
) -> DataFrame:
    return forest.score_forecast(version.load(run.settings.definition), matrix)


def _build_training_metadata(train: DataFrame, settings: Settings) -> dict[str, Any]:
    stats = train.selectExpr(
        "count(*) AS n_train",
        f"min({LABEL}) AS label_min",
        f"max({LABEL}) AS label_max",
    ).first()
    return stats.asDict() | {
        "as_of": settings.as_of.isoformat(),
        "forest": asdict(settings.forest),
    }


def _labelled_months(run: Run) -> DataFrame:
    labelled = saved_matrix(run).filter(f"{LABEL} IS NOT NULL")
    return forest.split_holdout(labelled, LABEL, run.settings.forest.holdout_months)


def _training_months(run: Run) -> DataFrame:
    return _labelled_months(run).filter("split = 'train'")


def _predict_labelled_months(run: Run, forecaster: ResolvedForecaster) -> DataFrame:
    return _score_with_version(run, forecaster.version, _labelled_months(run)).select(
        "month", "split", LABEL, "pred"
    )
