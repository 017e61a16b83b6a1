"""Trend detection: classify a series as rising, flat or falling using rolling linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.critical_values import student_critical_value
from loantide.functions.numbers import snap_to_zero

TREND_COLUMNS = ("slope", "slw", "sup", "deter", "updn", "updn1", "target")


def add_rolling_slope(
    series: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    window_size: int = 6,
    confidence: float = 0.90,
) -> DataFrame:
    """Add the least-squares ``slope`` of the trailing values, with lower and upper confidence bounds ``slw`` and ``sup``.

    Months with a null value are dropped, and the rest are treated as evenly spaced. The three columns are null
    until ``window_size`` values are available.
    """
    window = Window.partitionBy(*keys).orderBy("month")
    offsets = {f"back_{lag}": (window_size - 1) / 2 - lag for lag in range(window_size)}
    sum_sq_offsets = sum(offset**2 for offset in offsets.values())
    numerator_sql = " + ".join(
        f"{offset!r}D * {lag_col}" for lag_col, offset in offsets.items()
    )
    # Square each residual directly. The sum-of-squares shortcut would lose half the significant digits and
    # give collinear points a spurious confidence interval from rounding error.
    squared_error_sql = " + ".join(
        f"pow({lag_col} - centre - slope * {offset!r}D, 2)"
        for lag_col, offset in offsets.items()
    )
    t_critical = student_critical_value(confidence, window_size - 2)
    return (
        series.filter(F.col(column).isNotNull())
        .withColumns(
            {
                lag_col: F.lag(column, lag).over(window)
                for lag, lag_col in enumerate(offsets)
            }
        )
        .selectExpr(
            "*",
            f"({' + '.join(offsets)}) / {window_size} AS centre",
            f"({numerator_sql}) / {sum_sq_offsets!r}D AS slope",
        )
        .selectExpr(
            "*",
            f"{t_critical!r}D * sqrt(({squared_error_sql}) / {(window_size - 2) * sum_sq_offsets!r}D) AS margin",
        )
        .withColumns(
            {
                "slope": snap_to_zero(F.col("slope")),
                "slw": snap_to_zero(F.expr("slope - margin")),
                "sup": snap_to_zero(F.expr("slope + margin")),
            }
        )
        .drop(*offsets, "centre", "margin")
    )


def add_trend_labels(slopes: DataFrame) -> DataFrame:
    """Add trend labels derived from the slope and its confidence bounds. All are null where the slope is null.

    * ``deter``: 0 if the bounds lie on opposite sides of zero, otherwise the sign of the slope.
    * ``updn``: ``deter`` as a string: ``up``, ``flat`` or ``dn``.
    * ``updn1``: the same as ``deter``, except that a flat trend scores half the sign of its slope.
    * ``target``: 1 if rising, otherwise -1.
    """
    return slopes.selectExpr(
        "*", "int(if(slw < 0 AND sup > 0, 0, signum(slope))) AS deter"
    ).selectExpr(
        "*",
        "CASE deter WHEN 1 THEN 'up' WHEN 0 THEN 'flat' WHEN -1 THEN 'dn' END AS updn",
        "if(deter = 0, signum(slope) / 2, deter) AS updn1",
        "CASE WHEN deter = 1 THEN 1 WHEN deter < 1 THEN -1 END AS target",
    )
