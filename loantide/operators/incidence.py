"""Cumulative incidence of first delinquency by vintage and months on book.

The cube counts loans that are delinquent at each close, so cured or removed loans drop out of it. This module
tracks each loan until its first delinquency and counts it once, even if its rows are duplicated.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import months_on_book
from loantide.operators.vintage import COUNTS


def build_loan_spells(loans: DataFrame, last_close: date) -> DataFrame:
    """Return one row per loan with its ``cohort``, the first and last month of its spell, and its ``outcome``.

    A spell ends as ``delinquent`` at the first close with two payments past due or a write-off. Otherwise it ends at
    the loan's last snapshot: ``open`` if that is ``last_close``, else ``closed``. If a loan has conflicting
    origination dates, the earliest is used. Rows dated before their own origination month are ignored.
    """
    ends_early = F.col("last_seen") < last_close
    outcome = (
        F.when(F.isnotnull("first_bad"), "delinquent")
        .when(ends_early, "closed")
        .otherwise("open")
    )
    return (
        loans.withColumn("cohort", F.trunc("orig_date", "MM"))
        .filter(F.col("month").between(F.col("cohort"), last_close))
        .groupBy("loan_id")
        .agg(
            F.min("cohort").alias("cohort"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_seen"),
            F.expr(f"min(if({COUNTS['gross_dq2_n']}, month, NULL)) AS first_bad"),
        )
        .withColumns(
            {"last_month": F.coalesce("first_bad", "last_seen"), "outcome": outcome}
        )
        .drop("last_seen", "first_bad")
    )


def compute_first_delinquency_curves(spells: DataFrame) -> DataFrame:
    """Compute at-risk loan counts and the ever-delinquent rate by origination year and months on book.

    ``ever_rate`` is the Aalen-Johansen cumulative incidence (Scandinavian Journal of Statistics 5, 1978). Closure
    is a competing risk, while open loans are right-censored and assumed to behave like loans observed for longer.
    """
    vintage_window = Window.partitionBy("orig_year").orderBy("mob")
    survival_factor = F.expr("1 - (delinquent_n + closed_n) / at_risk")
    prior_survival = F.coalesce(
        F.product(survival_factor).over(
            vintage_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(1.0),
    )
    event_counts = [
        F.expr(
            f"sum(if(mob = last_mob AND outcome = '{outcome}', loans, 0)) AS {outcome}_n"
        )
        for outcome in ("delinquent", "closed")
    ]
    return (
        # Pre-aggregate identical spells so the exploded row count is bounded by the date range, not the loan count.
        spells.groupBy(
            F.year("cohort").alias("orig_year"),
            months_on_book("first_month", "cohort").alias("first_mob"),
            months_on_book("last_month", "cohort").alias("last_mob"),
            "outcome",
        )
        .agg(F.count("*").alias("loans"))
        .withColumn("mob", F.explode(F.sequence("first_mob", "last_mob")))
        .groupBy("orig_year", "mob")
        .agg(F.sum("loans").alias("at_risk"), *event_counts)
        .withColumn("hazard", F.col("delinquent_n") / F.col("at_risk"))
        .withColumn("incidence", prior_survival * F.col("hazard"))
        .withColumn("ever_rate", F.sum("incidence").over(vintage_window))
        .drop("incidence")
    )
