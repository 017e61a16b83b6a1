"""Validation and deduplication of raw month-end snapshot rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import month_start
from loantide.functions.numbers import count_where, money_sum, sum_subtotals
from loantide.operators.skew import MIN_HOT_ROWS, find_hot_keys

USABLE = "ok"

# Deduplication keeps the version of a loan-month that sorts last by these columns. Nulls sort first.
_VERSION_ORDER_COLUMNS = ("loaded_at", "balance", "ppd", "writeoff")
_LATEST_VERSION_SQL = f"max(struct({', '.join(_VERSION_ORDER_COLUMNS)}))"


def with_status(snapshots: DataFrame) -> DataFrame:
    """Add ``status``: the first reason a row can't be assigned to a vintage, or ``ok`` if the row is valid."""
    status = (
        F.when(F.isnull("month"), "bad_month")
        .when(F.isnull("orig_date"), "no_orig_date")
        .when(F.trunc("orig_date", "MM") > F.col("month"), "orig_after_close")
        .otherwise(USABLE)
    )
    return (
        snapshots.withColumn("month", month_start("close_month"))
        .withColumn("status", status)
        .drop("month")
    )


def compute_status_totals(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and balance per month and status. Rows without a valid month form their own group."""
    return snapshots.groupBy(month_start("close_month").alias("month"), "status").agg(
        F.count("*").alias("n"), F.zeroifnull(F.sum("balance")).alias("balance")
    )


def latest_versions(loans: DataFrame) -> DataFrame:
    """Deduplicate to one row per loan and month, keeping the most recently loaded version.

    Ties are broken by the highest balance, then arrears, then write-off, with nulls lowest, so the result is
    independent of row order. Partial aggregation keeps one row per loan-month in each task before the shuffle,
    regardless of the number of duplicates. The result can be unioned with newer rows and deduplicated again.
    """
    return (
        loans.groupBy("loan_id", "month")
        .agg(F.expr(_LATEST_VERSION_SQL).alias("winner"))
        .select(
            "loan_id",
            "month",
            "winner.ppd",
            "winner.balance",
            "winner.writeoff",
            "winner.loaded_at",
        )
    )


def latest_versions_with_portfolio(loans: DataFrame) -> DataFrame:
    """Deduplicate like :func:`latest_versions`, keeping ``portfolio_id``. The lowest id breaks any remaining ties."""
    latest_version = F.max_by(
        F.struct("portfolio_id", *_VERSION_ORDER_COLUMNS),
        F.struct(*_VERSION_ORDER_COLUMNS, F.bitwise_not("portfolio_id")),
    )
    return (
        loans.groupBy("loan_id", "month")
        .agg(latest_version.alias("winner"))
        .select("loan_id", "month", "winner.*")
    )


def build_loan_histories(
    loans: DataFrame, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return the same rows as :func:`latest_versions`, partitioned by loan and sorted by month within each loan.

    Downstream windows over a loan's months reuse this shuffle and sort. Only loans with enough duplicates to
    overload a task are pre-aggregated; a job runs eagerly over the loan ids to find these hot keys.
    """
    versions = loans.select(
        "loan_id", "month", "ppd", "balance", "writeoff", "loaded_at"
    )
    if hot_keys := find_hot_keys(versions, [["loan_id"]], min_hot_rows):
        is_hot = F.xxhash64("loan_id").isin(hot_keys[0])
        versions = versions.filter(~is_hot).unionByName(
            latest_versions(versions.filter(is_hot))
        )
    next_row_month = F.lead("month").over(
        Window.partitionBy("loan_id").orderBy("month", *_VERSION_ORDER_COLUMNS)
    )
    return (
        versions.withColumn("following", next_row_month)
        .filter("following IS DISTINCT FROM month")
        .drop("following")
    )


def summarize_duplicates(loans: DataFrame) -> DataFrame:
    """Count duplicated and late-arriving loans per month, and report the balance before and after deduplication.

    A loan is *corrected* if its versions differ, and *late* if none had arrived by the end of the next month.
    ``balance`` sums all rows, as the reports do, and ``latest_balance`` sums only those from :func:`latest_versions`.
    """
    amounts_sql = "struct(ppd, balance, writeoff)"
    return (
        loans.groupBy("loan_id", "month")
        .agg(
            F.count("*").alias("versions"),
            F.expr(f"min({amounts_sql}) < max({amounts_sql}) AS corrected"),
            F.min("loaded_at").alias("first_loaded"),
            money_sum("coalesce(balance, 0)", unit=None).alias("owed"),
            F.expr(f"coalesce({_LATEST_VERSION_SQL}.balance, 0) AS latest_owed"),
        )
        .groupBy("month")
        .agg(
            F.sum("versions").alias("n"),
            F.count("*").alias("loans"),
            count_where("versions > 1").alias("repeated_loans"),
            count_where("corrected").alias("corrected_loans"),
            count_where("date(first_loaded) >= add_months(month, 2)").alias(
                "late_loans"
            ),
            sum_subtotals("owed").alias("balance"),
            money_sum("latest_owed").alias("latest_balance"),
        )
    )
