"""Forecast accuracy metrics, compared against naive baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.operators.features import LABEL

_METRICS = {
    "rmse": "sqrt(avg(pow({error}, 2)))",
    "mae": "avg(abs({error}))",
    "bias": "avg({error})",
}


def holdout_errors(
    predictions: DataFrame, labels: DataFrame, horizon: int
) -> DataFrame:
    """Compute errors over the holdout months, with one row per metric and one column per forecast method.

    Args:
        predictions: One row per month with its ``split``, label and ``pred``.
        labels: The full monthly label series.
        horizon: Number of months between the latest known label and the forecast month.

    ``forest`` scores ``pred``. The baselines are ``train_mean``, the mean of the training labels, and
    ``last_known``, the latest label available at forecast time.
    """
    methods = ("forest", "train_mean", "last_known")
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.expr("int(count(*)) AS n_months"),
            *(
                F.expr(formula.format(error=f"{method} - {LABEL}")).alias(method)
                for method in methods
            ),
        )
        for metric, formula in _METRICS.items()
    ]
    lagged_labels = labels.select(
        F.add_months("month", horizon).alias("month"), F.col(LABEL).alias("last_known")
    )
    return (
        predictions.selectExpr(
            "*",
            "pred AS forest",
            f"avg(if(split = 'train', {LABEL}, NULL)) OVER () AS train_mean",
        )
        .filter("split = 'holdout'")
        .join(lagged_labels, "month", "left")
        .agg(F.array(metric_structs).alias("metrics"))
        .select(F.inline("metrics"))
    )
