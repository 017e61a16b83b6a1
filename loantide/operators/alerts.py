"""The market-risk index and its alert levels. The index is 100 in the model's base month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import ratio_to_index
from loantide.operators.series import forward_fill, lag_by_months

# Index values at which alert levels 1, 2 and 3 begin.
ALERT_THRESHOLDS = (114, 173, 225)


def with_alert_levels(
    df: DataFrame, ratio_col: str, thresholds: Sequence[float] = ALERT_THRESHOLDS
) -> DataFrame:
    """Add ``val``, the rate ratio as an index value, and ``level``, the number of thresholds it meets or exceeds."""
    level_expr = " + ".join(
        f"int(val >= {float(threshold)!r}D)" for threshold in thresholds
    )
    return df.withColumn("val", ratio_to_index(ratio_col)).withColumn(
        "level", F.expr(level_expr)
    )


def with_level_changes(levels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_level`` and ``level_since``, the first month of the current streak at this level."""
    with_previous = levels.withColumn("previous_level", lag_by_months("level", 1, keys))
    with_change_month = with_previous.selectExpr(
        "*", "if(level <=> previous_level, NULL, month) AS level_since"
    )
    return forward_fill(with_change_month, ["level_since"], keys)


def forecast_series(
    scored: DataFrame, thresholds: Sequence[float] = ALERT_THRESHOLDS
) -> DataFrame:
    """Unpivot actuals and predictions into two series per run month and add alert levels. Null actuals are kept."""
    return with_alert_levels(
        scored.unpivot(["as_of", "month"], ["prr3", "pred"], "series", "value"),
        "value",
        thresholds,
    )


def summarise_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest predicted and actual index values per run month from :func:`forecast_series` output."""
    latest_aggs = [
        F.expr(
            f"max_by({column}, month) FILTER (WHERE series = '{series}' AND value IS NOT NULL) AS {prefix}_{column}"
        )
        for prefix, series in (("forecast", "pred"), ("actual", "prr3"))
        for column in ("month", "val", "level")
    ]
    return forecasts.groupBy("as_of").agg(*latest_aggs)
