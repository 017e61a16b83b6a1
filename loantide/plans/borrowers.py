"""Borrower risk jobs: grades, risk flags and risk segment history."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.errors import LoantideError
from loantide.functions.months import (
    collect_distinct_months,
    shift_month,
    filter_month_range,
)
from loantide.operators import bureau, grade_checks, grading, history, segments, vintage
from loantide.operators.populations import filter_by_close_months
from loantide.plans.book import PORTFOLIO, read_vintage_loans
from loantide.plans.run import Run, digest
from loantide.session import run_concurrently
from loantide.settings import DEFAULTS, Settings
from loantide.sources.tables import PartitionProfile, Table

_SEGMENT_INPUTS = (
    "loan_snapshot",
    "bureau_records",
    "applications",
    "credit_info",
    "segment_history",
)

# Settings that determine which loans are graded and how they are flagged.
_GRADING_RULES = (
    "unsecured_classes",
    "bureau_from",
    "new_loan_task",
    "multi_debt_loans",
    "latent_default_days",
)


def bureau_states(run: Run) -> DataFrame:
    """Return the latest bureau report per customer for each month in the grading period."""
    return bureau.latest_bureau(_read_bureau_reports(run))


def bureau_standings(run: Run) -> DataFrame:
    """Return the bureau grade and risk flags per customer for each month in the grading period."""
    flagged = grading.add_risk_flags(
        _read_bureau_reports(run),
        run.settings.multi_debt_loans,
        run.settings.latent_default_days,
    )
    return grading.get_monthly_bureau_grades(flagged)


def application_grades(run: Run) -> DataFrame:
    """Count the grades recorded at application time for each receipt."""
    return grading.count_application_grades(
        run.read("applications"), run.read("credit_info"), run.settings.new_loan_task
    )


def get_history_table(run: Run) -> Table:
    """Return the library's segment history table, which is seeded once from the input and persists across months.

    Merged months are permanent, so each set of grading rules gets a separate table.
    """
    rules, default_rules = (
        [config.definition[name] for name in _GRADING_RULES]
        for config in (run.settings, DEFAULTS)
    )
    name = (
        "segment_history"
        if rules == default_rules
        else f"segment_history-{digest(rules)}"
    )
    return Table(run.output / name, "month", PartitionProfile.SMALL)


def merged_history(run: Run) -> DataFrame:
    """Merge the current month's batch into the history table and return the merged rows.

    Only the months being refreshed are graded. The batch is staged before the partition overwrite, so a rerun
    after an interruption writes identical rows. Raises if the input history has changed since the table was
    seeded, because reseeding would discard the months merged since then.
    """
    table = get_history_table(run)
    is_seeded = table.exists()
    existing_history = table.read() if is_seeded else _read_input_history(run)

    def get_months_to_refresh(run: Run) -> list[date]:
        return history.get_refresh_months(
            existing_history,
            _read_segment_loans(run),
            run.settings.bureau_from,
            run.settings.as_of,
        )

    def build_batch() -> DataFrame:
        months, bureau_grades, app_grades = run.together(
            get_months_to_refresh, bureau_standings, application_grades
        )
        loans = run.settings.segment_population.select(
            filter_by_close_months(run.read("loan_snapshot"), months)
        )
        graded = grading.grade_loans(
            loans, bureau_grades.filter(F.col("month").isin(months)), app_grades
        )
        return segments.risk_segment_exposure(graded).withColumn(
            "origin", F.lit("batch")
        )

    def ensure_seeded() -> str:
        input_fingerprint = history.compute_fingerprint(_read_input_history(run))
        if not is_seeded:
            table.replace(existing_history, input_fingerprint)
        elif table.stamp() != input_fingerprint:
            raise LoantideError(
                f"segment_history has changed since it seeded {table.location.path}; use a new folder"
            )
        return input_fingerprint

    stage_batch = partial(run.stage, "segment_batch", build_batch, _SEGMENT_INPUTS)
    batch, fingerprint = run_concurrently(run.spark, stage_batch, ensure_seeded)
    batch_months, _ = run_concurrently(
        run.spark,
        lambda: collect_distinct_months(batch),
        lambda: table.replace_partitions(batch, fingerprint),
    )
    return history.merge_history(existing_history, batch, batch_months)


def saved_risk_shares(run: Run) -> DataFrame:
    """Materialize the risk shares computed from the merged history."""

    def build() -> DataFrame:
        return segments.compute_risk_shares(
            merged_history(run), low_grades=run.settings.low_grades
        )

    return run.stage("risk_shares", build, _SEGMENT_INPUTS)


def latest_bureau(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate credit bureau reports to one row per customer and month, using the latest report date."""
    return bureau_states(Run(spark, input_dir, settings))


def loan_risk_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return grades and flags for segment drill-down, with one row per unsecured loan-month and credit check."""
    loan_columns = ["loan_id", "month", "portfolio_id", "customer_id", "ppd", "balance"]
    grade_columns = ["bureau_grade", "application_grade", "grade"]
    graded = _build_graded_loans(Run(spark, input_dir, settings))
    return grading.explode_matches(
        graded.select(*loan_columns, *grade_columns, *grading.FLAGS, "matches")
    )


def risk_segment_exposure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate unsecured balances and loan counts by month, grade and risk flags."""
    return segments.risk_segment_exposure(
        _build_graded_loans(Run(spark, input_dir, settings))
    )


def refresh_month_plan(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview which months a merge into the input history would refresh, without running any joins."""
    run = Run(spark, input_dir, settings)
    return history.build_refresh_plan(
        _read_input_history(run), _read_segment_loans(run)
    )


def segment_history_merge(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert recomputed risk segments into the history table, overwriting their first month and adding new months."""
    run = Run(spark, input_dir, settings)
    merged_history(run)
    return get_history_table(run).read()


def segment_history_reconcile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the input history with recomputed segments for overlapping months, which a merge leaves stale."""
    run = Run(spark, input_dir, settings)
    return history.reconcile_segments(
        _read_input_history(run),
        segments.risk_segment_exposure(_build_graded_loans(run)),
    )


def risk_shares(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the monthly balance share of low-grade and flagged borrowers, for both historical and refreshed months."""
    return saved_risk_shares(Run(spark, input_dir, settings))


def portfolio_risk_shares(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute risk shares by portfolio. Covers only recomputed months, as the history has no portfolio column."""
    graded = _build_graded_loans(Run(spark, input_dir, settings))
    return segments.compute_risk_shares(
        segments.risk_segment_exposure(graded, PORTFOLIO),
        PORTFOLIO,
        settings.low_grades,
    )


def grade_source_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the grade joins for grade source, missing grades and exposure inflated by join fan-out."""
    run = Run(spark, input_dir, settings)
    return grading.compute_grade_source_coverage(
        _read_segment_loans(run), _build_graded_loans(run)
    )


def segment_delinquency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 6
) -> DataFrame:
    """Compute the bad rate of current loans ``months`` later, to evaluate grades and flags as early warning signals."""
    run = Run(
        spark, input_dir, replace(settings, as_of=shift_month(settings.as_of, -months))
    )
    outcome_snapshots = filter_month_range(
        run.read("loan_snapshot"),
        "close_month",
        shift_month(settings.bureau_from, months),
        settings.as_of,
    )
    current_loans = _read_segment_loans(run).filter("ppd = 0")
    lookups = run.together(bureau_standings, application_grades)
    return segments.compute_segment_bad_rates(
        grading.grade_loans(
            current_loans,
            *lookups,
            segments.build_bad_outcome_lookup(outcome_snapshots, months),
        )
    )


def grade_discrimination(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 6
) -> DataFrame:
    """Measure, per month, how well grades discriminate the current loans that go bad ``months`` later."""
    return grade_checks.compute_grade_discrimination(
        segment_delinquency(spark, input_dir, settings, months)
    )


def grade_mix_stability(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 12
) -> DataFrame:
    """Flag portfolios with grade drift (PSI) over ``months``, which the model could misattribute to the market."""
    exposure = segments.risk_segment_exposure(
        _build_graded_loans(Run(spark, input_dir, settings)), PORTFOLIO
    )
    return grade_checks.compute_grade_psi(exposure, months, PORTFOLIO)


def grade_migration(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS, months: int = 12
) -> DataFrame:
    """Compute bureau grade migration over ``months`` to explain changes in the low-grade share."""
    run = Run(spark, input_dir, settings)
    population = replace(
        settings.segment_population,
        first_month=shift_month(settings.bureau_from, months),
    )
    return bureau.compute_grade_migration(
        population.select(run.read("loan_snapshot")), bureau_standings(run), months
    )


def application_grade_vintages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute vintage curves by application grade, to separate looser approvals from within-grade deterioration."""
    run = Run(spark, input_dir, settings)
    return vintage.compute_grade_vintage_curves(
        grading.join_application_grade(read_vintage_loans(run), application_grades(run))
    )


def _read_bureau_reports(run: Run) -> DataFrame:
    return bureau.filter_reports_between(
        run.read("bureau_records"), run.settings.bureau_from, run.settings.as_of
    )


def _read_segment_loans(run: Run) -> DataFrame:
    return run.settings.segment_population.select(run.read("loan_snapshot"))


def _build_graded_loans(run: Run) -> DataFrame:
    return grading.grade_loans(
        *run.together(_read_segment_loans, bureau_standings, application_grades)
    )


def _read_input_history(run: Run) -> DataFrame:
    return history.normalize_history(run.read("segment_history"))
