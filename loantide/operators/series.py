"""Monthly time series: calendars, alignment, gap filling, moving averages and lags.

A series has at most one row per month, so the number of months bounds the size of a window. With
``keys``, multiple series are processed independently and in parallel.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import month_number


def explode_months(start_col: str, end_col: str) -> Column:
    """Generate one row per month between two date columns, or no rows if ``start_col`` is null or after ``end_col``."""
    # Use integer month offsets, because a date sequence is converted through the session time zone and can
    # lose a month at a daylight-saving transition.
    span = month_number(end_col) - month_number(start_col)
    return F.explode(
        F.transform(
            F.when(span >= 0, F.sequence(F.lit(0), span)),
            lambda offset: F.add_months(start_col, offset),
        )
    )


def build_monthly_calendar(
    start_months: DataFrame, end_month: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Return every month from the earliest ``month`` in ``start_months`` to ``end_month``."""
    spans = start_months.groupBy(*keys).agg(
        F.min("month").alias("first"), F.lit(end_month).alias("last")
    )
    return spans.select(*keys, explode_months("first", "last").alias("month"))


def align_series(
    calendar: DataFrame, sources: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Align the columns of several monthly tables to one calendar, with nulls where a table has no row.

    Uses a single shuffle regardless of the number of tables. If a source has more than one row for a month,
    the job fails with an error naming that source.
    """
    grain = [*keys, "month"]
    value_columns = [
        column
        for source in sources.values()
        for column in source.columns
        if column not in grain
    ]
    tagged_sources = [
        source.withColumn("source", F.lit(name)) for name, source in sources.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        tagged_sources,
        calendar,
    )
    source_with_duplicates = F.coalesce(
        *(F.when(F.count_if(F.col("source") == name) > 1, name) for name in sources)
    )
    raise_error_sql = (
        "raise_error(concat(repeating, ' has more than one row for ', month))"
    )
    return (
        combined.groupBy(*grain)
        .agg(
            F.expr("bool_or(source IS NULL) AS on_calendar"),
            source_with_duplicates.alias("repeating"),
            *(F.expr(f"max(`{column}`) AS `{column}`") for column in value_columns),
        )
        .filter(f"if(repeating IS NULL, on_calendar, {raise_error_sql})")
        .drop("on_calendar", "repeating")
    )


def forward_fill(
    series: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Replace each null with the last non-null value, regardless of its age. Leading nulls are left unchanged."""
    expanding_window = _window_sql(keys, "ROWS UNBOUNDED PRECEDING")
    return series.withColumns(
        {
            column: F.expr(f"last(`{column}`) IGNORE NULLS {expanding_window}")
            for column in columns
        }
    )


def lag_by_months(column: str, months: int, keys: Sequence[str] = ()) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if that month has no row."""
    frame_bound = f"INTERVAL '{months}' MONTH PRECEDING"
    return F.expr(
        f"max(`{column}`) {_window_sql(keys, f'RANGE BETWEEN {frame_bound} AND {frame_bound}')}"
    )


def moving_average(column: str, months: int, keys: Sequence[str] = ()) -> Column:
    """Return the mean over the current and previous ``months - 1`` calendar months, or null if any value is missing."""
    return F.expr(_moving_average_sql(column, months, keys))


def trend_ratio(
    column: str, short_months: int, long_months: int, keys: Sequence[str] = ()
) -> Column:
    """Return the ratio of a short to a long moving average, which exceeds 1 while a positive series is rising."""
    return F.expr(
        f"try_divide({_moving_average_sql(column, short_months, keys)}, {_moving_average_sql(column, long_months, keys)})"
    )


def lag_name(column: str, months: int) -> str:
    return f"{column}_lag{months}"


def add_lag_features(
    series: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each column lagged by each of ``lags``, in months. The series must have a row for every month."""
    lag_exprs = [
        f"lag(`{name}`, {lag}) {_window_sql(keys)} AS `{lag_name(name, lag)}`"
        for name in columns
        for lag in lags
    ]
    return series.selectExpr("*", *lag_exprs)


def _moving_average_sql(column: str, months: int, keys: Sequence[str]) -> str:
    trailing_window = _window_sql(
        keys, f"RANGE INTERVAL '{months - 1}' MONTH PRECEDING"
    )
    return f"if(count(`{column}`) {trailing_window} = {months}, avg(`{column}`) {trailing_window}, NULL)"


def _window_sql(keys: Sequence[str], frame: str = "") -> str:
    """Build the OVER clause for one series. Uses SQL because only SQL supports frames in calendar months."""
    partition_clause = (
        f"PARTITION BY {', '.join(f'`{key}`' for key in keys)}" if keys else ""
    )
    return f"OVER ({partition_clause} ORDER BY month {frame})"
