"""Numeric parsing, aggregation and rounding helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports show amounts in hundreds of millions of currency units.
REPORTING_UNIT = 1e8

# Floating-point results within this tolerance of zero are treated as zero.
ZERO_TOLERANCE = 1e-9

# The high and low bits of each amount are summed separately. This keeps 64-bit sums exact for totals up to 1e26 and
# groups of up to 5e11 rows, at a fraction of the cost of decimal arithmetic.
_LOW_BITS = 24

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_number(text_col: str) -> Column:
    """Parse decimal strings as finite doubles, ignoring surrounding spaces. Invalid values become null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1.5d`` and hexadecimal notation.
    """
    # Check the regex first, because each failed cast throws an expensive exception inside Spark.
    value = F.when(F.col(text_col).rlike(_DECIMAL_PATTERN), F.col(text_col)).try_cast(
        "double"
    )
    return F.when(F.abs(value) < float("inf"), value)


def count_where(condition: str) -> Column:
    """Count rows that match a SQL condition.

    Equivalent to ``count_if``, which generates more code and takes twice as long to warm up.
    """
    return F.expr(f"count(if({condition}, 1, NULL))")


def money_sum(
    *amounts: str,
    where: str = "true",
    times: str = "1",
    unit: float | None = REPORTING_UNIT,
) -> Column:
    """Sum the integer SQL expressions ``amounts`` exactly, then divide by ``unit``.

    Each row is weighted by ``times``. Rows that fail ``where`` contribute 0, and rows with a null amount are skipped.
    If ``unit`` is None, return a decimal in currency units that :func:`sum_subtotals` can aggregate further.
    """

    def build_sum_sql(bit_op: str) -> str:
        row_sum = " + ".join(f"(bigint({amount}) {bit_op})" for amount in amounts)
        return f"CAST(sum(if({where}, ({row_sum}) * {times}, 0)) AS DECIMAL(19))"

    return _scale_total(
        f"{build_sum_sql(f'>> {_LOW_BITS}')} * {2**_LOW_BITS}BD + {build_sum_sql(f'& {2**_LOW_BITS - 1}')}",
        unit,
    )


def sum_subtotals(subtotal: str, unit: float | None = REPORTING_UNIT) -> Column:
    """Sum the subtotals produced by :func:`money_sum` with ``unit=None``."""
    return _scale_total(f"sum({subtotal})", unit)


def _scale_total(total_sql: str, unit: float | None) -> Column:
    return F.expr(
        f"CAST({total_sql} AS DECIMAL(28))"
        if unit is None
        else f"double({total_sql}) / {float(unit)!r}D"
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with zero, so that rounding error cannot determine a sign or become a divisor."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def ratio_to_index(ratio_col: str, scale: float = 100, digits: int = 1) -> Column:
    """Convert a rate ratio to an index value, rounding half to even."""
    return F.bround(F.col(ratio_col) * scale, digits)
