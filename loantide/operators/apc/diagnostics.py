"""Apply the fitted effects to the cells: residuals, attribution, stress scenarios and projections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import month_number
from loantide.operators.apc.effects import (
    RATE_SCALE,
    age_effect,
    cohort_effect,
    period_effect,
)
from loantide.operators.apc.model import summarize_fit


def with_fitted_events(
    cells: DataFrame, effects: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the ``fitted`` event count and the ``actual_to_expected`` ratio to each cell."""
    fitted = _with_effects(cells, effects, keys).selectExpr(
        *cells.columns, "structural_events * prr AS fitted"
    )
    return fitted.withColumn("actual_to_expected", F.try_divide("events", "fitted"))


def benchmark_segments(
    cells: DataFrame, book_effects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare each segment's events with those ``expected`` at whole-book rates, monthly and over a rolling 12 months."""
    window_12m = (
        Window.partitionBy(*keys).orderBy(month_number("month")).rangeBetween(-11, 0)
    )
    totals = [F.sum(name).alias(name) for name in ("exposure", "events")]
    return (
        with_fitted_events(cells, book_effects)
        .groupBy(*keys, "month")
        .agg(*totals, F.zeroifnull(F.sum("fitted")).alias("expected"))
        .withColumn("actual_to_expected", F.try_divide("events", "expected"))
        .withColumn(
            "actual_to_expected_12m",
            F.try_divide(*(F.sum(c).over(window_12m) for c in ("events", "expected"))),
        )
    )


def decompose_delinquency(
    cells: DataFrame, effects: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the actual monthly rate and the rates implied by loan age alone and by age and vintage together.

    The latter, ``structural_rate``, is the rate this book would have under base-month market conditions.
    Multiplying it by ``prr`` gives the actual rate. Factor levels with no events contribute zero.
    """
    event_cols = {
        "actual_rate": "events",
        "age_rate": "age_events",
        "structural_rate": "structural_events",
    }
    rates = [
        F.expr(f"coalesce(sum({column}), 0) / sum(exposure) AS {rate}")
        for rate, column in event_cols.items()
    ]
    return (
        _with_effects(cells, effects, keys)
        .groupBy(*keys, "month")
        .agg(*rates, F.max("prr").alias("prr"))
    )


def stress_cells(
    cells: DataFrame,
    effects: DataFrame,
    index_values: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each cell's stressed events at each market index value. ``level`` numbers the scenarios from 1."""
    scenarios = F.posexplode(F.lit([value / 100 for value in index_values])).alias(
        "place", "market"
    )
    return (
        _with_effects(cells, effects, keys)
        .select("*", scenarios)
        .selectExpr(
            "place + 1 AS level",
            *cells.columns,
            "structural_events * market AS stressed_events",
        )
        .withColumn("stressed_rate", F.try_divide("stressed_events", "exposure"))
    )


def run_off_cells(cells: DataFrame, as_of: date, months: int) -> DataFrame:
    """Project the exposure of the vintages active at ``as_of`` over the next ``months``, as cells without events.

    Each vintage runs off at the average survival rate of earlier vintages between the same two ages. If there
    is no history for those ages, its exposure stays constant.
    """
    shifted_cells = cells.withColumn(
        "ahead", F.explode(F.lit(list(range(1, months + 1))))
    ).selectExpr(
        "add_months(month, ahead) AS month",
        "cohort",
        "mob + ahead AS mob",
        "ahead",
        "exposure AS before",
    )
    survival_rates = (
        shifted_cells.filter(F.col("month") <= as_of)
        .join(cells.select("month", "cohort", "exposure"), ["month", "cohort"], "left")
        .groupBy("mob", "ahead")
        .agg(F.expr("coalesce(sum(exposure), 0) / sum(before) AS surviving"))
    )
    return (
        shifted_cells.filter(F.expr("add_months(month, -ahead)") == as_of)
        .join(survival_rates, ["mob", "ahead"], "left")
        .selectExpr(
            "month", "cohort", "mob", "before * coalesce(surviving, 1) AS exposure"
        )
    )


def project_delinquency(
    future_cells: DataFrame, effects: DataFrame, market: DataFrame
) -> DataFrame:
    """Project active loans and delinquency per month of ``future_cells``, given the period effect ``market_ratio``.

    As in :func:`decompose_delinquency`, factor levels with no estimate contribute no events.
    """
    return (
        _with_effects(future_cells, effects, keys=())
        .groupBy("month")
        .agg(
            F.sum("exposure").alias("active_n"),
            F.expr(
                "try_divide(coalesce(sum(structural_events), 0), sum(exposure)) AS structural_rate"
            ),
        )
        .join(market.select("month", "market_ratio"), "month", "left")
        .withColumn("dq_rate_n", F.col("structural_rate") * F.col("market_ratio"))
        .withColumn("dq2_n", F.col("dq_rate_n") * F.col("active_n"))
    )


def compare_models(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the analysis of deviance table: each fitted model's residual degrees of freedom and deviance."""
    return summarize_fit(model, keys).select(
        *keys, "model", "n_cells", "resid_df", "deviance"
    )


def _with_effects(
    cells: DataFrame, effects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for join_key, get_effect in (
        ("mob", age_effect),
        ("cohort", cohort_effect),
        ("month", period_effect),
    ):
        cells = cells.join(
            get_effect(effects, keys).drop("lo", "up"), [*keys, join_key], "left"
        )
    with_age_events = cells.selectExpr(
        "*", f"exposure * rate / {RATE_SCALE} AS age_events"
    )
    return with_age_events.selectExpr("*", "age_events * crr AS structural_events")
