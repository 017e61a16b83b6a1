"""Jobs that join all monthly series and build the forecaster's feature matrix."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.operators import features, indicators, series
from loantide.operators.apc.effects import period_effect
from loantide.operators.features import LABEL
from loantide.plans.book import (
    PORTFOLIO,
    saved_delinquency_rates,
    saved_portfolio_roll_rates,
    saved_roll_rates,
)
from loantide.plans.borrowers import saved_risk_shares
from loantide.plans.effects import (
    portfolio_effects,
    saved_effects,
    saved_period_trends,
    smoothed_period_effect,
)
from loantide.plans.market import (
    build_filled_indicators,
    saved_housing_series,
    saved_macro_table,
)
from loantide.plans.run import Run
from loantide.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_SHARES = (
    "low_grade_share",
    "multi_debt_share",
    "latent_default_share",
    "subprime_share",
)
_ROLL_RATES = ("roll_1", "roll_2", "roll_3", "roll_4")


def saved_panel(run: Run) -> DataFrame:
    """Return the six source series, built concurrently and aligned from the first macro month to the last forecast month."""
    return run.stage("indicator_panel", lambda: _align_sources(run))


def saved_candidates(run: Run) -> DataFrame:
    """Load or build all lagged candidate features, with the label and its trend, from the first modelled month."""

    def build() -> DataFrame:
        panel_df, trends_df = run.together(saved_panel, saved_period_trends)
        return _build_candidates(panel_df, run.settings).join(
            trends_df.drop(LABEL), "month", "left"
        )

    return run.stage("candidate_features", build)


def saved_modelling_table(run: Run) -> DataFrame:
    """Load or build the modelling table, dropping candidate features that are missing in the last forecast month."""

    def build() -> DataFrame:
        candidates_df = saved_candidates(run)
        last_month = run.settings.last_forecast_month
        candidate_cols = features.get_candidate_names(
            run.settings.lags, run.settings.features
        )
        incomplete_cols = features.find_incomplete_features(
            candidates_df, candidate_cols, [last_month]
        )
        log.info(
            "features dropped as unavailable for %s: %s",
            f"{last_month:%Y-%m}",
            ", ".join(sorted(incomplete_cols)),
        )
        return candidates_df.drop(*incomplete_cols)

    return run.stage("modelling_table", build)


def saved_matrix(run: Run) -> DataFrame:
    """Load or build the wide feature matrix: one row per month with no missing predictors, plus ``prr3`` and ``target``."""

    def build() -> DataFrame:
        df = saved_modelling_table(run)
        return features.select_complete_cases(
            df, get_predictor_columns(df, run.settings), ["month", LABEL, "target"]
        )

    return run.stage("feature_matrix", build)


def long_matrix(run: Run) -> DataFrame:
    """Unpivot the saved matrix to one row per month and predictor, so its schema doesn't depend on the data."""
    matrix_df = saved_matrix(run)
    long_df = features.unpivot_features(
        matrix_df,
        get_predictor_columns(matrix_df, run.settings),
        ["month", LABEL, "target"],
    )
    return long_df.select("month", "feature", "value", LABEL, "target")


def saved_portfolio_matrix(run: Run) -> DataFrame:
    """Load or build the book-level predictor set for each fitted portfolio, using its own period effect and roll rates."""

    def build() -> DataFrame:
        book_df, shared_panel_df, effects_df, roll_rates_df = run.together(
            saved_modelling_table,
            saved_panel,
            portfolio_effects,
            saved_portfolio_roll_rates,
        )
        period_df = (
            period_effect(effects_df, PORTFOLIO)
            .select(*PORTFOLIO, "month", "prr")
            .filter("prr IS NOT NULL")
        )
        portfolio_sources = {
            "period effect": period_df,
            "roll rates": roll_rates_df.select(*PORTFOLIO, "month", *_ROLL_RATES),
        }
        start_month = features.get_lookback_start(
            run.settings.model_from, run.settings.lags, run.settings.features
        )
        start_months_df = period_df.withColumn("month", F.lit(start_month))
        calendar_df = series.build_monthly_calendar(
            start_months_df, run.settings.last_forecast_month, PORTFOLIO
        )
        # The shared panel has one row per month, so the broadcast size is bounded by the number of months.
        market_df = F.broadcast(shared_panel_df.drop("prr", *_ROLL_RATES))
        panel_df = series.align_series(calendar_df, portfolio_sources, PORTFOLIO).join(
            market_df, "month"
        )
        candidates_df = _build_candidates(panel_df, run.settings, PORTFOLIO)
        return features.select_complete_cases(
            candidates_df,
            get_predictor_columns(book_df, run.settings),
            [*PORTFOLIO, "month", LABEL],
        )

    return run.stage("portfolio_feature_matrix", build)


def get_predictor_columns(table: DataFrame, settings: Settings) -> list[str]:
    """Return the predictor columns present in a modelling table or feature matrix."""
    return [
        name
        for name in features.get_predictor_names(settings.lags, settings.features)
        if name in table.columns
    ]


def indicator_panel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align the macro, housing, period-effect, borrower-mix, roll-rate and delinquency series on one calendar."""
    return saved_panel(Run.one_pass(spark, input_dir, settings))


def smoothed_features(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the smoothed period effect and the moving-average and trend-ratio features from the panel."""
    return features.compute_smoothed_features(
        saved_panel(Run.one_pass(spark, input_dir, settings)),
        features=settings.features,
    )


def feature_availability(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each feature's date coverage and whether it is dropped as missing in the last forecast month."""
    candidates_df = saved_candidates(Run.one_pass(spark, input_dir, settings))
    return features.compute_feature_availability(
        candidates_df, settings.lags, settings.last_forecast_month, settings.features
    )


def feature_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and save the feature matrix, and return it with one row per month and predictor."""
    return long_matrix(Run.one_pass(spark, input_dir, settings))


def portfolio_feature_matrix(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each portfolio's feature matrix from its roll rates, its period effect and the shared market features."""
    matrix_df = saved_portfolio_matrix(
        Run.one_pass(spark, input_dir, settings, PORTFOLIO)
    )
    long_df = features.unpivot_features(
        matrix_df,
        get_predictor_columns(matrix_df, settings),
        [*PORTFOLIO, "month", LABEL],
    )
    return long_df.select(*PORTFOLIO, "month", "feature", "value", LABEL)


def indicator_lead_screening(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen for leading indicators by correlating each candidate with the smoothed period effect at each lag."""
    run = Run(spark, input_dir, settings)
    labels_df = smoothed_period_effect(saved_effects(run)).filter(
        F.col("month") >= settings.model_from
    )
    return indicators.compute_lead_correlations(
        build_filled_indicators(run, settings.as_of), labels_df, LABEL, settings.lags
    )


def _align_sources(run: Run) -> DataFrame:
    macro_df, housing_df, effects_df, shares_df, roll_rates_df, delinquency_df = (
        run.together(
            saved_macro_table,
            saved_housing_series,
            saved_effects,
            saved_risk_shares,
            saved_roll_rates,
            saved_delinquency_rates,
        )
    )
    sources = {
        "macro indicators": macro_df,
        "housing index": housing_df.select("month", "housing_index"),
        "period effect": period_effect(effects_df).select("month", "prr"),
        "risk shares": shares_df.select("month", *_SHARES),
        "roll rates": roll_rates_df.select("month", *_ROLL_RATES),
        "delinquency rates": delinquency_df.select("month", "dq_rate_n", "dq_rate_bal"),
    }
    if columns := {
        feature.series: feature.source
        for feature in run.settings.features
        if feature.downloaded
    }:
        sources["further indicators"] = indicators.pivot_series(
            build_filled_indicators(run, run.settings.as_of), columns
        )
    return series.align_series(
        series.build_monthly_calendar(macro_df, run.settings.last_forecast_month),
        sources,
    )


def _build_candidates(
    panel_df: DataFrame, settings: Settings, keys: tuple[str, ...] = ()
) -> DataFrame:
    smoothed_df = features.compute_smoothed_features(panel_df, keys, settings.features)
    lagged_df = series.add_lag_features(
        smoothed_df,
        [feature.column for feature in settings.features],
        settings.lags,
        keys,
    )
    return lagged_df.filter(F.col("month") >= settings.model_from)
