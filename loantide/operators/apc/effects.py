"""Extract age, period and cohort effects, with confidence intervals, from a fitted model."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.critical_values import normal_critical_value
from loantide.functions.months import month_key, month_start, month_from_number
from loantide.operators.apc.model import fit_apc, summarize_fit

# The age effect is a delinquency rate per this many loans.
RATE_SCALE = 100

# Multiple of the drift added to each coefficient to assign the trend to the given effect. The multiples sum to
# zero over any cell's three factor levels, so fitted values are unchanged.
_DRIFT_MULTIPLE = {
    "period": "0",
    "cohort": """
        CASE effect
            WHEN 'period' THEN base_period - position
            WHEN 'cohort' THEN position - base_cohort
            ELSE position + base_cohort - base_period
        END
    """,
}


def apc_effects(
    model: DataFrame,
    keys: Sequence[str] = (),
    trend_in: Literal["cohort", "period"] = "cohort",
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``(effect, level, estimate, lo, up)`` with Wald intervals. ``level`` is months on book or ``yyyymm``.

    The period effect is 1 in the base month. With ``trend_in="cohort"``, it is detrended and shows the market
    cycle, and the cohort trend line passes through 1 at the event-weighted median cohort. With
    ``trend_in="period"``, the cohort trend line is flat at 1. Levels with no events have null values.
    """
    variance = "variance + 2 * multiple * drift_covariance + multiple * multiple * drift_variance"
    level = F.when(F.col("effect") == "age", F.col("position")).otherwise(
        month_key("month").cast("int")
    )
    return (
        model.selectExpr("*", f"double({_DRIFT_MULTIPLE[trend_in]}) AS multiple")
        .withColumn(
            "month", F.when(F.col("effect") != "age", month_from_number("position"))
        )
        .withColumn("level", level)
        .selectExpr(
            *keys,
            "effect",
            "level",
            *_wald_interval(
                "estimate",
                f"coefficient + multiple * log_drift + if(effect = 'age', ln({RATE_SCALE}), 0)",
                variance,
                confidence,
            ),
        )
    )


def net_drift(
    model: DataFrame, keys: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Return each model's drift: the long-run, age-adjusted monthly rate ratio not attributable to period or cohort."""
    interval = _wald_interval("drift", "log_drift", "drift_variance", confidence)
    return summarize_fit(model, keys).selectExpr(*keys, "model", *interval)


def age_effect(effects: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(mob, rate, lo, up)``: delinquent loans per hundred by months on book."""
    return effects.filter("effect = 'age'").selectExpr(
        *keys, "level AS mob", "estimate AS rate", "lo", "up"
    )


def period_effect(effects: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(month, prr, lo, up)``: the market's rate ratio relative to the base month."""
    return _select_effect_by_month(effects, keys, "period", "month", "prr")


def cohort_effect(effects: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(cohort, crr, lo, up)``: each vintage's rate ratio."""
    return _select_effect_by_month(effects, keys, "cohort", "cohort", "crr")


def fit_period_effects(
    cells: DataFrame, keys: Sequence[str], base_month: date
) -> DataFrame:
    """Fit each segment and return ``(month, prr)``. ``prr`` is null for all months of a segment that can't be fitted."""
    return period_effect(
        apc_effects(fit_apc(cells, keys, base_month), keys), keys
    ).drop("lo", "up")


def get_worst_cohorts(
    effects: DataFrame, keys: Sequence[str] = (), top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` cohorts with the highest rate ratio among those whose lower confidence bound exceeds 1."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("crr"), "cohort")
    return (
        cohort_effect(effects, keys)
        .filter("lo > 1")
        .select(
            *keys,
            "cohort",
            F.row_number().over(rank_window).alias("position"),
            "crr",
            "lo",
            "up",
        )
        .filter(F.col("position") <= top_n)
    )


def _select_effect_by_month(
    effects: DataFrame, keys: Sequence[str], effect: str, month_col: str, ratio_col: str
) -> DataFrame:
    return effects.filter(F.col("effect") == effect).select(
        *keys,
        month_start("level").alias(month_col),
        F.col("estimate").alias(ratio_col),
        "lo",
        "up",
    )


def _wald_interval(
    output_col: str, log_value: str, variance: str, confidence: float
) -> list[str]:
    # Use abs() because floating-point error can make a theoretically zero variance slightly negative.
    margin = f"{normal_critical_value(confidence)!r}D * sqrt(abs({variance}))"
    return [
        f"exp({log_value}) AS {output_col}",
        f"exp({log_value} - {margin}) AS lo",
        f"exp({log_value} + {margin}) AS up",
    ]
