"""The model's input: events and exposure per closing month and cohort."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum months on book. Newer loans have had little time to become two payments past due.
MIN_AGE = 3

# Maps each delinquency measure in the cube to its exposure (denominator) column.
EXPOSURE_BY_MEASURE = {
    "dq1_n": "active_n",
    "dq2_n": "active_n",
    "gross_dq1_n": "gross_n",
    "gross_dq2_n": "gross_n",
    "dq1_bal": "active_bal",
    "dq2_bal": "active_bal",
    "gross_dq1_bal": "gross_bal",
    "gross_dq2_bal": "gross_bal",
}


def apc_cells(
    cube: DataFrame,
    extra_cols: Sequence[str] = (),
    measure: str = "dq2_n",
    min_age: int = MIN_AGE,
) -> DataFrame:
    """Return the seasoned cube cells with positive exposure as ``month, cohort, mob, *extra_cols, events, exposure``."""
    measure_exprs = [
        f"{measure} AS events",
        f"{EXPOSURE_BY_MEASURE[measure]} AS exposure",
    ]
    return _filter_valid_cells(
        cube.selectExpr("month", "cohort", "mob", *extra_cols, *measure_exprs), min_age
    )


def cells_by_measure(cube: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Unpivot the cube into cells keyed by delinquency ``measure``, so all measures can be fitted at once."""
    stack_args = ", ".join(
        f"'{events}', double({events}), double({exposure})"
        for events, exposure in EXPOSURE_BY_MEASURE.items()
    )
    stack_expr = f"stack({len(EXPOSURE_BY_MEASURE)}, {stack_args}) AS (measure, events, exposure)"
    return _filter_valid_cells(
        cube.selectExpr("month", "cohort", "mob", stack_expr), min_age
    )


def cells_known_at(cells: DataFrame, run_months: Sequence[date]) -> DataFrame:
    """Return a point-in-time snapshot of the cells that had closed by each run month ``as_of``."""
    return cells.withColumn("as_of", F.explode(F.lit(list(run_months)))).filter(
        "month <= as_of"
    )


def with_calendar_indices(cube: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``period_no`` and ``cohort_no``, the 1-based dense ranks of the month and cohort."""
    for axis, index_col in (("month", "period_no"), ("cohort", "cohort_no")):
        window = Window.partitionBy(*keys).orderBy(axis)
        indices = (
            cube.select(*keys, axis)
            .distinct()
            .withColumn(index_col, F.dense_rank().over(window))
        )
        cube = cube.join(indices, [*keys, axis])
    return cube


def _filter_valid_cells(cells: DataFrame, min_age: int) -> DataFrame:
    return cells.filter(f"mob >= {min_age} AND exposure > 0 AND events >= 0")
