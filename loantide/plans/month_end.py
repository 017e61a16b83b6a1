"""Entry point for the month-end pipeline, which runs every stage from raw snapshots to the forecast."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.months import month_start
from loantide.plans import book, borrowers, effects, forecast, market, predictors
from loantide.plans.run import Run
from loantide.session import run_concurrently
from loantide.settings import DEFAULTS, Settings

# Listed in dependency order: no stage depends on a later one.
_SOURCE_STAGES = {
    "vintage_cube": book.saved_cube,
    "apc_effects": effects.saved_effects,
    "delinquency_rates": book.saved_delinquency_rates,
    "risk_shares": borrowers.saved_risk_shares,
    "roll_rates": book.saved_roll_rates,
    "housing_index_load": market.saved_housing_index,
    "macro_indicator_table": market.saved_macro_table,
}
STAGES = _SOURCE_STAGES | {
    "feature_matrix": predictors.long_matrix,
    "monthly_forecast": forecast.issue_forecast,
}


def run_month_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    settings: Settings = DEFAULTS,
    stop_after: str | None = None,
) -> DataFrame:
    """Run all stages for ``as_of``, or those through ``stop_after``, skipping any completed by a previous run.

    All input schemas are validated before the first stage, and independent stages run concurrently.

    Returns one row per stage with its ``position``, whether it was ``reused``, its row count and its month range.
    """
    run = Run.one_pass(
        spark, input_dir, replace(settings, as_of=as_of, output_dir=output_dir)
    )
    stage_names = list(STAGES)
    if stop_after is not None:
        stage_names = stage_names[: stage_names.index(stop_after) + 1]
    run_concurrently(
        spark, *(partial(run.read, table) for table in settings.forecast_inputs)
    )
    results = run.together(
        *(STAGES[name] for name in stage_names if name in _SOURCE_STAGES)
    )
    results += [STAGES[name](run) for name in stage_names if name not in _SOURCE_STAGES]
    summaries = [
        _summarize_stage(position, name, run.reused[name], result)
        for position, (name, result) in enumerate(zip(stage_names, results), start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def month_end_run_resume(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    pause_after: str = "risk_shares",
) -> DataFrame:
    """Pause and resume the pipeline, as when market data arrives after the book closes; return the second summary."""
    output_dir = Run(spark, input_dir, settings).output.path
    run_month_end(
        spark, input_dir, output_dir, settings.as_of, settings, stop_after=pause_after
    )
    return run_month_end(spark, input_dir, output_dir, settings.as_of, settings)


def _summarize_stage(
    position: int, stage: str, reused: bool, result: DataFrame
) -> DataFrame:
    if "effect" in result.columns:
        result = result.withColumn(
            "month", F.when(F.col("effect") == "period", month_start("level"))
        )
    return result.selectExpr(
        f"{position} AS position",
        f"'{stage}' AS stage",
        f"{reused} AS reused",
        "count(*) AS row_count",
        "min(month) AS first_month",
        "max(month) AS last_month",
    )
