"""Delinquency spell outcomes and write-off projections."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.months import month_number
from loantide.functions.numbers import money_sum
from loantide.operators.buckets import loan_state, with_state_transitions
from loantide.operators.vintage import COUNTS


def build_delinquency_spells(snapshots: DataFrame, last_close: date) -> DataFrame:
    """Return one row per loan and run of consecutive months with a positive balance and two or more payments past due.

    ``snapshots`` must have one row per loan and month. ``outcome`` is the state in the month after the spell, with
    buckets 0 and 1 mapped to ``cured``, or ``open`` if the spell lasts until ``last_close``. ``gap_months`` is the
    number of months between the loan's previous spell and this one.
    """
    month_window = Window.partitionBy("loan_id").orderBy("month")
    spell_window = Window.partitionBy("loan_id").orderBy("start_month")
    # Gaps and islands: month number minus row number is constant across consecutive delinquent months.
    spell_key = month_number("month") - F.row_number().over(month_window)
    exit_state = F.max_by("to_state", "month")
    outcome = (
        F.when(F.max("month") == last_close, "open")
        .when(exit_state.isin("0", "1"), "cured")
        .otherwise(exit_state)
    )
    gap = (
        month_number("start_month")
        - F.lag(month_number("end_month")).over(spell_window)
        - 1
    )
    measures = {
        "start_month": F.min("month"),
        "end_month": F.max("month"),
        "n_months": F.count("*").cast("int"),
        "peak_ppd": F.max("ppd"),
        "start_balance": F.min_by("balance", "month"),
    }
    return (
        with_state_transitions(snapshots)
        .filter(COUNTS["dq2_n"])
        .withColumn("spell", spell_key)
        .groupBy("loan_id", "spell")
        .agg(
            *(measure.alias(name) for name, measure in measures.items()),
            outcome.alias("outcome")
        )
        .select(
            "loan_id",
            F.row_number().over(spell_window).alias("spell_no"),
            *measures,
            gap.alias("gap_months"),
            "outcome"
        )
    )


def compute_writeoff_probabilities(
    transitions: DataFrame, horizon: int
) -> dict[str, list[float]]:
    """Return cumulative write-off probabilities after 1 to ``horizon`` steps for each observed ``from_state``.

    The given months of :func:`~loantide.operators.buckets.count_bucket_transitions` are pooled into one Markov chain,
    excluding transitions to ``missing``. Only a few dozen aggregated counts are collected to the driver.
    """
    transition_counts = (
        transitions.filter("to_state <> 'missing'")
        .groupBy("from_state", "to_state")
        .sum("n")
        .collect()
    )
    state_totals = Counter()
    for state, _, loan_count in transition_counts:
        state_totals[state] += loan_count
    current_probs = {"written_off": 1.0}
    probs_by_state = {state: [] for state in state_totals}
    for _ in range(horizon):
        expected_writeoffs = Counter()
        for state, to_state, loan_count in sorted(transition_counts):
            expected_writeoffs[state] += loan_count * current_probs.get(to_state, 0.0)
        for state, loan_count in state_totals.items():
            current_probs[state] = expected_writeoffs[state] / loan_count
            probs_by_state[state].append(current_probs[state])
    return probs_by_state


def project_writeoffs(
    loans: DataFrame, transitions: DataFrame, horizon: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Project expected cumulative write-off counts and balances for the current ``loans``, by state and horizon.

    Repayments are ignored. States with no observed outgoing transitions are treated as absorbing.
    """
    writeoff_probs = F.lit([0.0] * horizon)
    for state, state_probs in compute_writeoff_probabilities(
        transitions, horizon
    ).items():
        writeoff_probs = F.when(F.col("state") == state, F.lit(state_probs)).otherwise(
            writeoff_probs
        )
    return (
        loans.filter("balance > 0")
        .groupBy(*keys, loan_state().alias("state"))
        .agg(F.count("*").alias("n"), money_sum("balance").alias("balance"))
        .select("*", F.posexplode(writeoff_probs).alias("step", "p_writeoff"))
        .selectExpr(*keys, "state", "step + 1 AS horizon", "n", "balance", "p_writeoff")
        .selectExpr(
            "*", "n * p_writeoff AS expected_n", "balance * p_writeoff AS expected_bal"
        )
    )
