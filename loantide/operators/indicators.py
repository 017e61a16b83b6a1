"""Transform downloaded macroeconomic indicator text records into monthly series and candidate features.

A download can contain several values for the same series and month, with no way to tell which is the latest.
Duplicates are always resolved by taking the numeric maximum.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import (
    month_number,
    month_start,
    to_month_number,
    filter_month_range,
)
from loantide.functions.numbers import parse_number, snap_to_zero
from loantide.operators.series import (
    explode_months,
    forward_fill,
    add_lag_features,
    lag_name,
    moving_average,
)

SERIES = "item_code1"


def pivot_indicators(records: DataFrame, names_by_code: Mapping[str, str]) -> DataFrame:
    """Pivot to one column per series in ``names_by_code`` and one row per month with a record, forward-filling nulls."""
    parsed = filter_month_range(records, "obs_month").withColumn(
        "value", parse_number("data_value")
    )
    return forward_fill(
        pivot_series(parsed, names_by_code), list(names_by_code.values())
    )


def pivot_series(
    observations: DataFrame, names_by_code: Mapping[str, str]
) -> DataFrame:
    """Pivot the monthly maximum ``value`` of each series into the column given by ``names_by_code``."""
    columns = [
        F.max(F.when(F.col(SERIES) == code, F.col("value"))).alias(name)
        for code, name in names_by_code.items()
    ]
    return (
        observations.filter(F.col(SERIES).isin(list(names_by_code)))
        .groupBy("month")
        .agg(*columns)
    )


def aggregate_observations(
    records: DataFrame, last_month: date | None = None
) -> DataFrame:
    """Aggregate numeric records per series and month into ``value`` (max), ``lowest`` (min) and ``n_records``."""
    return (
        filter_month_range(records, "obs_month", last=last_month)
        .filter(f"{SERIES} IS NOT NULL")
        .withColumn("number", parse_number("data_value"))
        .groupBy(SERIES, "month")
        .agg(
            F.max("number").alias("value"),
            F.min("number").alias("lowest"),
            F.count("number").alias("n_records"),
        )
        .filter("n_records > 0")
    )


def fill_calendar(observations: DataFrame, last_month: date) -> DataFrame:
    """Expand each series to one row per month from its first observation to ``last_month``.

    Values are forward-filled, and ``observed_month`` records the source month of each value.
    """
    next_observed_month = F.lead("month").over(
        Window.partitionBy(SERIES).orderBy("month")
    )
    valid_to = F.coalesce(F.add_months(next_observed_month, -1), F.lit(last_month))
    intervals = observations.select(
        SERIES, "value", F.col("month").alias("observed_month"), valid_to.alias("until")
    )
    return intervals.select(
        SERIES,
        explode_months("observed_month", "until").alias("month"),
        "value",
        "observed_month",
    )


def compute_staleness(observations: DataFrame, as_of: date) -> DataFrame:
    """Compute each series' date range, lag behind ``as_of``, longest gap and count of months with conflicting values."""
    month_index = month_number("month")
    return (
        observations.withColumn(
            "gap",
            month_index
            - F.lag(month_index).over(Window.partitionBy(SERIES).orderBy("month"))
            - 1,
        )
        .groupBy(SERIES)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.expr("int(count(*)) AS n_months"),
            (to_month_number(as_of) - F.max(month_index)).alias("months_stale"),
            F.expr("coalesce(max(gap), 0) AS longest_gap"),
            F.expr("int(count_if(lowest < value)) AS conflict_months"),
        )
    )


def build_series_catalog(records: DataFrame) -> DataFrame:
    """Summarize each series code, including null: its most frequent name, record counts and months with numeric data.

    Ties between names go to the smallest by code point. Records are counted by name and by month in one pass, which
    spreads a skewed series code across many tasks.
    """
    usable_month = F.when(
        parse_number("data_value").isNotNull(), month_start("obs_month")
    )
    most_frequent_name = F.min(
        F.when(F.isnotnull("item_name1"), F.struct(F.negative("n"), "item_name1"))
    )["item_name1"]
    return (
        records.withColumn("month", usable_month)
        .groupingSets(
            [[SERIES, "item_name1"], [SERIES, "month"]], SERIES, "item_name1", "month"
        )
        .agg(F.count("*").alias("n"), F.grouping("month").alias("by_name"))
        .groupBy(SERIES)
        .agg(
            most_frequent_name.alias("item_name1"),
            F.count("item_name1").alias("n_names"),
            F.expr("sum(n * by_name) AS n_records"),
            F.expr("sum(if(month IS NULL, 0, n)) AS n_usable"),
            F.expr("int(count(month)) AS n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )


def build_candidate_features(
    filled_series: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Build the forecaster's four smoothed features, with one row per series, feature and month and a column per lag.

    ``ma3`` and ``ma6`` are moving averages; ``vi`` and ``xi`` are the trend ratios ``ma3 / ma6`` and ``ma6 / ma12``.
    """
    features = ["ma3", "ma6", "vi", "xi"]
    smoothed = (
        filled_series.withColumns(
            {
                f"ma{months}": moving_average("value", months, [SERIES])
                for months in (3, 6, 12)
            }
        )
        .withColumns(
            {ma_col: snap_to_zero(F.col(ma_col)) for ma_col in ("ma3", "ma6", "ma12")}
        )
        .withColumns(
            {"vi": F.try_divide("ma3", "ma6"), "xi": F.try_divide("ma6", "ma12")}
        )
    )
    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            *(F.col(lag_name(feature, lag)).alias(f"lag{lag}") for lag in lags),
        )
        for feature in features
    ]
    unpivoted = add_lag_features(smoothed, features, lags, [SERIES]).select(
        SERIES, "month", F.inline(F.array(feature_structs))
    )
    return unpivoted.select(SERIES, "feature", "month", *(f"lag{lag}" for lag in lags))


def compute_lead_correlations(
    filled_series: DataFrame, labels: DataFrame, label: str, leads: Sequence[int]
) -> DataFrame:
    """Compute the Pearson correlation of each series with the label ``leads`` months later.

    ``labels`` has only one row per month, so it is small enough to broadcast. The correlation is
    null if there are fewer than three pairs or either side is constant.
    """
    is_defined = f"count(paired) >= 3 AND min(paired) < max(paired) AND min({label}) < max({label})"
    # Spark's built-in corr raises on constant input before any enclosing guard is evaluated.
    pearson_expr = f"try_divide(covar_pop(paired, {label}), stddev_pop(paired) * stddev_pop({label}))"
    return (
        filled_series.withColumn("lead_months", F.explode(F.lit(list(leads))))
        .withColumn("month", F.add_months("month", "lead_months"))
        .join(F.broadcast(labels.select("month", label)), "month", "left")
        .withColumn("paired", F.when(F.col(label).isNotNull(), F.col("value")))
        .groupBy(SERIES, "lead_months")
        .agg(
            F.expr("int(count(paired)) AS n_pairs"),
            F.expr(f"if({is_defined}, nanvl({pearson_expr}, NULL), NULL) AS r"),
        )
        .selectExpr(
            SERIES,
            "lead_months",
            "n_pairs",
            "if(abs(r) > 1, signum(r), r) AS correlation",
        )
    )


def select_leading_indicators(
    filled_series: DataFrame, correlations: DataFrame, required_start: date, top_n: int
) -> DataFrame:
    """Return the ``top_n`` series with data back to ``required_start``, by maximum absolute correlation (``score``).

    Scores are compared to nine decimal places, and ties are broken by ascending series code.
    """
    return (
        correlations.join(
            filled_series.filter(F.col("month") == required_start), SERIES, "left_semi"
        )
        .filter("correlation IS NOT NULL")
        .groupBy(SERIES)
        .agg(F.max(F.abs("correlation")).alias("score"))
        .orderBy(F.round("score", 9).desc(), SERIES)
        .limit(top_n)
    )
