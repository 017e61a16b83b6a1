"""Forecast features: smoothed market and portfolio series, lagged by six to nine months."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.months import shift_month
from loantide.functions.numbers import snap_to_zero
from loantide.operators.series import lag_name, moving_average, trend_ratio

# The forecast target: the three-month moving average of the period effect.
LABEL = "prr3"
_LABEL_MONTHS = 3


@dataclass(frozen=True)
class Feature:
    """A moving average of a monthly series over ``months``, optionally divided by a longer one over ``over_months``.

    Attributes:
        series: A panel column or the name of a moving-average feature; an indicator code if ``downloaded`` is set.
        in_model: False for a feature that is only monitored.
    """

    name: str
    series: str
    months: int
    over_months: int | None = None
    downloaded: bool = False
    in_model: bool = True

    @property
    def column(self) -> str:
        return encode_column_name(self.name)

    @property
    def source(self) -> str:
        """The input column of the moving average."""
        return encode_column_name(
            f"indicator_{self.series}" if self.downloaded else self.series
        )


# The default features. vi19 is smoothed twice.
FEATURES = (
    Feature("xii28", "housing_index", 6, 12),
    Feature("xii31", "inflation_exp", 6, 12),
    Feature("vi7", "roll_1", 3, 6),
    Feature("vi8", "roll_2", 3, 6),
    Feature("vi14", "leading_index", 3, 6, in_model=False),
    Feature("vi19", "ma3_4", 3, 6),
    Feature("via4", "multi_debt_share", 3, 6),
    Feature("ma3_2", "leading_index", 3, in_model=False),
    Feature("ma3_4", "card_dq", 3),
    Feature("ma6_4", "card_dq", 6),
    Feature("ma6_5", "roll_1", 6),
)


def encode_column_name(name: str) -> str:
    """Percent-encode a column name to avoid parsing problems and case-insensitive collisions in Spark."""
    return re.sub("[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), name)


def with_label(period_effect: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the label to a monthly series of ``prr``."""
    return period_effect.withColumn(LABEL, moving_average("prr", _LABEL_MONTHS, keys))


def compute_smoothed_features(
    panel: DataFrame, keys: Sequence[str] = (), features: Sequence[Feature] = FEATURES
) -> DataFrame:
    """Compute the label and the features for every month of an aligned panel."""
    averages, ratios = {}, {}
    for feature in features:
        if feature.over_months is None:
            averages[feature.column] = snap_to_zero(
                moving_average(feature.source, feature.months, keys)
            )
        else:
            ratios[feature.column] = trend_ratio(
                feature.source, feature.months, feature.over_months, keys
            )
    smoothed = with_label(panel, keys).withColumns(averages).withColumns(ratios)
    return smoothed.select(
        *keys, "month", LABEL, *(feature.column for feature in features)
    )


def get_lookback_start(
    month: date, lags: Sequence[int], features: Sequence[Feature] = FEATURES
) -> date:
    """Return the earliest panel month needed to compute the candidate features for ``month``."""
    lookbacks = {
        feature.column: max(feature.months, feature.over_months or 0) - 1
        for feature in features
    }
    max_lookback = max(
        lookbacks[feature.column] + lookbacks.get(feature.source, 0)
        for feature in features
    )
    return shift_month(month, -max(lags) - max_lookback)


def get_candidate_names(
    lags: Sequence[int], features: Sequence[Feature] = FEATURES
) -> list[str]:
    """Return the column names of all features, unlagged and at each lag."""
    columns = [feature.column for feature in features]
    return [*columns, *(lag_name(column, lag) for column in columns for lag in lags)]


def get_predictor_names(
    lags: Sequence[int], features: Sequence[Feature] = FEATURES
) -> list[str]:
    """Return the candidate columns eligible as predictors. Only lagged values are known for future months."""
    return [
        lag_name(feature.column, lag)
        for feature in features
        if feature.in_model
        for lag in lags
    ]


def compute_feature_availability(
    candidates: DataFrame,
    lags: Sequence[int],
    last_month: date,
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Report whether each candidate feature has a value in the last forecast month, and how many months it covers.

    A candidate without that value can't be used for the forecast, so it is not ``in_model``.
    """
    observed_month = F.when(F.col("value").isNotNull(), F.col("month"))
    is_available = F.max(observed_month).eqNullSafe(last_month)
    # A row of nulls keeps every candidate in the report even if the input is empty.
    null_row = candidates.sparkSession.sql("SELECT date(NULL) AS month")
    padded = candidates.unionByName(null_row, allowMissingColumns=True)
    predictors = list(map(unquote, get_predictor_names(lags, features)))
    return (
        unpivot_features(padded, get_candidate_names(lags, features), ["month"])
        .groupBy("feature")
        .agg(
            is_available.alias("available"),
            (is_available & F.col("feature").isin(predictors)).alias("in_model"),
            F.count(observed_month).cast("int").alias("n_months"),
            F.max(observed_month).alias("last_month"),
        )
    )


def find_incomplete_features(
    candidates: DataFrame, names: Sequence[str], months: Sequence[date]
) -> list[str]:
    """Return the ``names`` that are not columns of ``candidates`` or that lack a value in any of ``months``.

    ``candidates`` has one row per month, and only the rows for ``months`` are collected to the driver.
    """
    rows = {
        row.month: row.asDict()
        for row in candidates.filter(F.col("month").isin(list(months))).collect()
    }
    return [
        name
        for name in names
        if any(rows.get(month, {}).get(name) is None for month in months)
    ]


def select_complete_cases(
    candidates: DataFrame, predictors: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    """Select ``extra_columns`` and ``predictors``, dropping rows in which any predictor is missing."""
    return candidates.select(*extra_columns, *predictors).dropna(
        subset=list(predictors)
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` to long format: ``id_columns``, the decoded ``feature`` name and its ``value``."""
    if not features:
        return df.selectExpr(
            *id_columns, "string(NULL) AS feature", "double(NULL) AS value"
        ).filter("false")
    return df.unpivot(list(id_columns), list(features), "feature", "value").withColumn(
        "feature", F.url_decode("feature")
    )
