"""Fit age-period-cohort models, one per segment and all segments in parallel.

The fitted model is a plain DataFrame with one row per segment, ``model``, ``effect`` and level, so it is saved
and reloaded like any table. ``position`` is the level: months on book, or a month number. The log
``coefficient`` is constrained to be 0 in the base period and to have no trend across cohorts. Its ``variance``
and its covariance with the drift are sufficient to reallocate the trend without refitting.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loantide.errors import FitError
from loantide.functions.months import month_number, to_month_number
from loantide.operators.apc import likelihood
from loantide.operators.apc.likelihood import FIT_SCHEMA, LEVEL_SCHEMA, fit_segment

# Serialise the fitting code with each task, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(likelihood)

FULL_MODEL = "age_period_cohort"

# A model is named after its terms. "drift" is a linear time trend; the other terms have one parameter per level.
NESTED_MODELS = ("age", "age_drift", "age_period", "age_cohort", FULL_MODEL)


def fit_apc(
    cells: DataFrame,
    keys: Sequence[str] = (),
    base_month: date | None = None,
    models: Sequence[str] = (FULL_MODEL,),
) -> DataFrame:
    """Fit ``log E[events] = log(exposure) + terms`` by unpenalised Poisson maximum likelihood.

    Args:
        cells: One row per segment, month and cohort. Events may be fractional.
        keys: The columns that identify a segment.
        base_month: The month whose period effect is 1. It must have events. Defaults to the first month with events.
        models: Which of ``NESTED_MODELS`` to fit. Only the full model reports coefficients.

    A segment that can't be fitted doesn't fail the job; see :func:`summarize_fit` and :func:`require_fit`.
    """
    if unknown := set(models) - set(NESTED_MODELS):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    base_period = None if base_month is None else to_month_number(base_month)
    group_keys = [*keys, "model"]
    inputs = cells.select(
        *keys,
        F.explode(F.lit(list(models))).alias("model"),
        F.col("mob").alias("age"),
        month_number("month").alias("period"),
        month_number("cohort").alias("cohort"),
        F.expr("double(events) AS events"),
        F.expr("double(exposure) AS exposure"),
    )

    def fit_group(group: pa.Table) -> pa.Table:
        levels = fit_segment(group, group["model"][0].as_py().split("_"), base_period)
        for column in group_keys:
            levels = levels.append_column(
                column, pa.repeat(group[column][0], len(levels))
            )
        return levels

    result_fields = from_arrow_schema(pa.unify_schemas([LEVEL_SCHEMA, FIT_SCHEMA]))
    schema = StructType(
        [*(inputs.schema[column] for column in group_keys), *result_fields]
    )
    # Groups are small but slow to fit, so set the partition count explicitly to prevent AQE from coalescing them.
    n_partitions = (
        cells.sparkSession.sparkContext.defaultParallelism if keys else len(models)
    )
    return (
        inputs.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(fit_group, schema)
    )


def summarize_fit(model: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per segment and model, with its size, deviance and drift, or the ``failure`` reason."""
    return model.select(*keys, "model", *FIT_SCHEMA.names).distinct()


def get_fit_status(segments: DataFrame, model: DataFrame) -> DataFrame:
    """Left-join ``segments`` to the output of :func:`summarize_fit`, flagging segments that had no cells to fit."""
    summaries = segments.join(
        summarize_fit(model, segments.columns), segments.columns, "left"
    )
    is_missing = F.isnull("model")
    defaults = (("failure", "no cells"), ("n_cells", 0))
    return summaries.withColumns(
        {
            name: F.when(is_missing, value).otherwise(F.col(name))
            for name, value in defaults
        }
    )


def require_fit(model: DataFrame, needed: str = "log_drift") -> DataFrame:
    """Return ``model``, or raise :class:`FitError` with the reason if it is empty or column ``needed`` has nulls."""
    failure_sql = (
        f"if({needed} IS NULL, coalesce(failure, '{likelihood.NOT_UNIQUE}'), NULL)"
    )
    status = model.selectExpr(
        "count(*) AS levels", f"min({failure_sql}) AS failure"
    ).first()
    if status.failure or not status.levels:
        raise FitError(
            f"the age-period-cohort model has {status.failure or 'no cells'}"
        )
    return model
