"""Risk segments: the loan book grouped by grade and the three risk flags."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import REPORTING_UNIT, money_sum
from loantide.operators.grading import FLAGS
from loantide.operators.skew import Lookup

SEGMENT = ("month", "grade", *FLAGS)

# Unrated borrowers and the three worst of the ten grades.
LOW_GRADES = (0, 8, 9, 10)

IS_BAD = "writeoff > 0 OR (ppd >= 2 AND balance > 0)"


def risk_segment_exposure(
    graded_loans: DataFrame,
    keys: Sequence[str] = (),
    unit: float | None = REPORTING_UNIT,
) -> DataFrame:
    """Compute the balance and loan count per month, grade and flags. Ungraded loans form their own segments."""
    return graded_loans.groupBy(*keys, *SEGMENT).agg(
        money_sum("balance", times="matches", unit=unit).alias("balance"),
        F.sum("matches").alias("n"),
    )


def compute_risk_shares(
    segments: DataFrame,
    keys: Sequence[str] = (),
    low_grades: Collection[int] = LOW_GRADES,
) -> DataFrame:
    """Compute the monthly balances of low-grade and flagged borrowers, and their shares of the total.

    Ungraded loans are excluded, including from the total. The groups overlap, so the shares need not sum to 1.
    """
    group_conditions = {
        "low_grade": f"grade IN ({', '.join(map(str, low_grades))})",
        **{flag: f"{flag} = 1" for flag in FLAGS},
    }
    balance_aggs = [
        F.expr(f"sum(if({condition}, balance, 0)) AS {group}_bal")
        for group, condition in group_conditions.items()
    ]
    return (
        segments.filter("grade IS NOT NULL")
        .groupBy(*keys, "month")
        .agg(F.sum("balance").alias("total_bal"), *balance_aggs)
        .withColumns(
            {
                f"{group}_share": F.try_divide(f"{group}_bal", "total_bal")
                for group in group_conditions
            }
        )
    )


def build_bad_outcome_lookup(snapshots: DataFrame, months: int) -> Lookup:
    """Flag a loan-month as ``turned_bad`` if ``months`` later the loan is written off or at least two payments past due."""
    outcomes = (
        snapshots.filter(IS_BAD)
        .select("loan_id", F.add_months("month", -months).alias("month"))
        .distinct()
        .withColumn("turned_bad", F.lit(True))
    )
    return Lookup(outcomes, ["loan_id", "month"])


def compute_segment_bad_rates(graded_loans: DataFrame) -> DataFrame:
    """Compute the share of loans in each segment flagged by :func:`build_bad_outcome_lookup`."""
    return (
        graded_loans.groupBy(*SEGMENT)
        .agg(
            F.sum("matches").alias("n"),
            F.expr("sum(if(turned_bad, matches, 0)) AS bad_n"),
        )
        .withColumn("bad_rate", F.try_divide("bad_n", "n"))
    )
