"""Approximate aggregates that are expensive to compute exactly: distinct borrowers and loan-size percentiles.

Both use fixed-size sketches that each task builds from its own rows, so only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_borrower_counts(
    loans: DataFrame, keys: Sequence[str], precision: int = 14
) -> DataFrame:
    """Count rows and estimate distinct borrowers and distinct delinquent borrowers for every subset of ``keys``.

    Totals come from the union of HyperLogLog sketches, so a borrower in several groups is counted once. The default
    ``precision`` of 2 ** 14 registers has a standard error of 0.8%.
    """
    borrower_id_exprs = {
        "borrowers": "customer_id",
        "dq2_borrowers": "if(ppd >= 2, customer_id, NULL)",
    }
    sketches = [
        F.expr(f"hll_sketch_agg({id_expr}, {precision}) AS {name}")
        for name, id_expr in borrower_id_exprs.items()
    ]
    merged_sketches = {name: F.hll_union_agg(name) for name in borrower_id_exprs}
    # Union each sketch with itself to make the estimate independent of row order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return (
        loans.filter("customer_id IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("loan_rows"), *sketches)
        .cube(*keys)
        .agg(F.sum("loan_rows").alias("loan_rows"), *estimates)
    )


def estimate_balance_percentiles(
    loans: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Count rows and estimate balance percentiles per group. Each is an actual balance, with rank error <= ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "balance", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        loans.groupBy(*keys)
        .agg(F.count("*").alias("n"), estimates.alias("found"))
        .selectExpr(
            *keys,
            "n",
            *(
                f"found[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
