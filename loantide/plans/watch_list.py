"""Loan-level scoring jobs that predict which current loans are likely to become delinquent or be written off."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from loantide.functions.months import shift_month, filter_month_range
from loantide.operators import scorecard
from loantide.plans.borrowers import application_grades, bureau_states
from loantide.plans.run import Run
from loantide.settings import DEFAULTS, Settings, to_json_compatible
from loantide.sources.models import Definition, ModelRegistry, ModelVersion
from loantide.sources.tables import PartitionProfile

log = logging.getLogger(__name__)

_INPUTS = ("loan_snapshot", "bureau_records", "applications", "credit_info")


def saved_loan_predictors(run: Run) -> DataFrame:
    """Load or build the predictors, dataset split and outcome for each current unsecured loan-month."""
    settings = run.settings
    config = run.settings.scorecard

    def build() -> DataFrame:
        snapshots_df = run.read("loan_snapshot")
        current_df = settings.segment_population.select(snapshots_df).filter("ppd = 0")
        history_df = filter_month_range(
            snapshots_df,
            "close_month",
            shift_month(settings.bureau_from, -config.memory_months),
            settings.as_of,
        )
        predictors_df = scorecard.loan_predictors(
            current_df,
            history_df,
            *run.together(bureau_states, application_grades),
            config,
        )
        return scorecard.split_out_of_time(predictors_df, settings.as_of, config)

    window_lengths = config.outcome_months, config.memory_months, config.holdout_months
    return run.stage("loan_predictors", build, _INPUTS, depends_on=window_lengths)


def get_or_train_scorecard(run: Run) -> ModelVersion:
    """Return this month's scorecard from the model registry, training and registering it if there is none."""
    registry = ModelRegistry(run.output / "scorecards")
    definition = _definition(run)
    if active_version := registry.in_use(definition):
        return active_version
    train_df = saved_loan_predictors(run).filter("split = 'train'")
    model, metadata = scorecard.train_scorecard(train_df, run.settings.scorecard)
    log.info(
        "trained a scorecard on %(n_train)d loan-months, of which %(n_bad)d turned bad",
        metadata,
    )
    return registry.register(
        model, definition, list(run.settings.scorecard.bands), **metadata
    )


def saved_scores(run: Run) -> tuple[DataFrame, DataFrame]:
    """Load or build the registered scorecard's scores, partitioned by month, and their validation metrics."""
    version = get_or_train_scorecard(run)

    def score_loans() -> DataFrame:
        predictions_df = version.load(_definition(run)).transform(
            saved_loan_predictors(run)
        )
        return predictions_df.select("loan_id", "month", "split", "bad", "p_bad")

    scores_df = run.stage(
        "loan_scores",
        score_loans,
        _INPUTS,
        version.number,
        "month",
        partitions=PartitionProfile.LARGE,
    )
    metrics_df = run.stage(
        "loan_score_validation",
        lambda: scorecard.evaluate_scores(scores_df),
        _INPUTS,
        version.number,
    )
    if holdout := metrics_df.filter("split = 'holdout'").first():
        log.info(
            "holdout: AUC %(auc)s, bad rate %(bad_rate).4f, predicted %(predicted_rate).4f",
            holdout.asDict(),
        )
    return scores_df, metrics_df


def loan_delinquency_scores(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each current unsecured loan's probability of being delinquent or written off six months later."""
    scores_df, _ = saved_scores(Run(spark, input_dir, settings))
    return scores_df


def loan_score_validation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the scorecard's discrimination and calibration on the training and out-of-time splits."""
    _, metrics_df = saved_scores(Run(spark, input_dir, settings))
    return metrics_df


def _definition(run: Run) -> Definition:
    """Build the scorecard definition. It includes the as-of month and input versions because retraining is monthly."""
    model_settings = {
        name: getattr(run.settings, name)
        for name in ("as_of", "unsecured_classes", "bureau_from", "new_loan_task")
    }
    return to_json_compatible(
        model_settings | asdict(run.settings.scorecard) | {"inputs": run.stamp(_INPUTS)}
    )
