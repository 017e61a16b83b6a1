"""A behavioural scorecard: the probability that a currently performing loan is bad a given number of months later.

Each predictor is binned into bands, and a logistic regression assigns points to each band. Loans with the same bands
are aggregated into weighted rows before fitting, so the model uses every loan while fit time stays independent of the
size of the book. The fitted scorecard is a single SQL expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.errors import FitError
from loantide.functions.months import month_number, months_on_book, shift_month
from loantide.operators.segments import IS_BAD
from loantide.operators.skew import Lookup, left_join_lookups
from loantide.session import cached

# Lower edges of each predictor's bands. Values below the first edge get their own band, as do nulls.
BANDS = {
    "bureau_grade": tuple(range(1, 12)),
    "application_grade": tuple(range(1, 12)),
    "open_loans": (1, 2, 3, 5),
    "overdue_days": (1, 30, 90),
    "subprime_amt": (1,),
    "mob": (3, 6, 12, 24, 36, 60),
    "balance": tuple(step * 10**power for power in range(2, 10) for step in (1, 3)),
    "worst_ppd": (2, 3),
    "months_since_arrears": (2, 4, 7),
}

_CELLS_PER_TASK = 200_000

# Scores are rounded to this many decimals and ranked as ties if equal, which bounds the size of the rank table.
_RANKED_DECIMALS = 6


@dataclass(frozen=True)
class ScorecardSettings:
    """Configuration for building the scorecard.

    Attributes:
        outcome_months: Months between the observation month and the outcome.
        memory_months: Lookback window for a loan's own arrears history.
        holdout_months: Number of most recent labelled months held out from training.
        penalty: L2 regularisation strength, which shrinks the points of sparse bands towards zero.
        bands: A subset of the predictors in ``BANDS``, each mapped to its lower band edges in ascending order.
    """

    outcome_months: int = 6
    memory_months: int = 12
    holdout_months: int = 12
    penalty: float = 20.0
    bands: Mapping[str, Sequence[float]] = field(default_factory=BANDS.copy)

    def __post_init__(self) -> None:
        if not self.bands or not self.bands.keys() <= BANDS.keys():
            raise ValueError(
                f"a scorecard needs some of these predictors: {', '.join(BANDS)}"
            )
        if any(list(edges) != sorted(set(edges)) for edges in self.bands.values()):
            raise ValueError("the bands of a predictor must rise")
        if (
            min(self.outcome_months, self.memory_months) < 1
            or self.holdout_months < 0
            or self.penalty <= 0
        ):
            raise ValueError(
                "outcome_months, memory_months and penalty must be above zero"
            )


def loan_predictors(
    current_loans: DataFrame,
    snapshots: DataFrame,
    bureau_states: DataFrame,
    grades: DataFrame,
    settings: ScorecardSettings,
) -> DataFrame:
    """Return one row per ``loan_id`` and ``month`` in ``current_loans``, with all predictors and a ``turned_bad`` label.

    Only the label uses data from a later month. Where duplicate rows or multiple credit checks conflict, each predictor
    takes its maximum value.

    Args:
        current_loans: The snapshot rows to score, with their ``month``.
        snapshots: All rows, for every product, in the lookback and outcome months.
        bureau_states: The result of :func:`~loantide.operators.bureau.latest_bureau`.
        grades: The result of :func:`~loantide.operators.grading.count_application_grades`.
    """
    worst_grades = grades.groupBy("receipt_no").agg(
        F.max("application_grade").alias("application_grade")
    )
    bureau_lookup = Lookup(
        bureau_states.withColumnRenamed("grade", "bureau_grade"),
        ["customer_id", "month"],
    )
    graded = left_join_lookups(
        current_loans, Lookup(worst_grades, ["receipt_no"]), bureau_lookup
    )
    graded = graded.withColumns(
        {"mob": months_on_book("month", "orig_date"), "is_current": F.lit(True)}
    )
    graded = graded.select(
        "loan_id",
        "month",
        "is_current",
        *(name for name in BANDS if name in graded.columns),
    )
    delinquent = snapshots.filter("ppd > 0 OR writeoff > 0").selectExpr(
        "loan_id", "month", "ppd", f"{IS_BAD} AS is_bad"
    )
    combined = graded.unionByName(delinquent, allowMissingColumns=True)

    # Aggregate to one row per loan-month first, so the number of months bounds a loan's window regardless of duplicates.
    loan_window = Window.partitionBy("loan_id").orderBy(month_number("month"))
    lookback_window = loan_window.rangeBetween(-settings.memory_months, -1)
    outcome_window = loan_window.rangeBetween(*[settings.outcome_months] * 2)
    in_arrears = F.col("ppd") > 0
    window_columns = {
        "worst_ppd": F.max(F.when(in_arrears, F.col("ppd"))).over(lookback_window),
        "months_since_arrears": month_number("month")
        - F.max(F.when(in_arrears, month_number("month"))).over(lookback_window),
        "turned_bad": F.max("is_bad").over(outcome_window).eqNullSafe(True),
    }
    loan_months = combined.groupBy("loan_id", "month").agg(
        *(F.max(name).alias(name) for name in combined.columns[2:])
    )
    return (
        loan_months.withColumns(window_columns)
        .filter("is_current")
        .select("loan_id", "month", *BANDS, "turned_bad")
    )


def split_out_of_time(
    loans: DataFrame, as_of: date, settings: ScorecardSettings
) -> DataFrame:
    """Add ``split`` and replace ``turned_bad`` with the 0/1 label ``bad``, which is null until the outcome is known.

    A ``gap`` separates ``train`` from ``holdout``, so that every training outcome is known when the holdout begins.
    """
    last_labelled_month = shift_month(as_of, -settings.outcome_months)
    last_gap_month = shift_month(last_labelled_month, -settings.holdout_months)
    month = F.col("month")
    split = F.when(
        month <= shift_month(last_gap_month, -settings.outcome_months), "train"
    ).when(month <= last_gap_month, "gap")
    split = split.when(month <= last_labelled_month, "holdout").otherwise("unlabelled")
    label = F.when(month <= last_labelled_month, F.col("turned_bad").cast("int"))
    return loans.withColumns({"split": split, "bad": label}).drop("turned_bad")


def train_scorecard(
    train_df: DataFrame, settings: ScorecardSettings
) -> tuple[PipelineModel, dict]:
    """Fit a model that adds ``p_bad``. Return it with a summary: ``n_train``, ``n_bad``, ``intercept`` and ``points``.

    Each predictor's points are log odds, listed for a null first and then for each band. Raises :class:`FitError` unless
    ``train_df`` contains both classes.
    """
    band_counts = {name: len(edges) + 2 for name, edges in settings.bands.items()}
    band_columns = (
        F.expr(_band_lookup_sql(name, settings.bands[name], range(size))).alias(name)
        for name, size in band_counts.items()
    )
    with cached(train_df.groupBy(*band_columns, "bad").count()) as cells:
        n_cells, n_train, n_bad = cells.selectExpr(
            "count(*)", "sum(count)", "sum(count * bad)"
        ).first()
        if not n_bad or n_bad == n_train:
            raise FitError(
                f"training needs both outcomes, but {n_bad or 0} of {n_train or 0} loans turned bad"
            )
        one_hot = F.array(
            *(
                F.expr(f"double({name} = {band})")
                for name, size in band_counts.items()
                for band in range(size)
            )
        )
        # Use a deterministic row order, so the fit's floating-point sums don't depend on the input partitioning.
        sorted_cells = cells.repartition(
            math.ceil(n_cells / _CELLS_PER_TASK), *band_counts
        ).sortWithinPartitions(*band_counts, "bad")
        options = {
            "regParam": settings.penalty / n_train,
            "standardization": False,
            "tol": 1e-7,
        }
        regression = LogisticRegression(labelCol="bad", weightCol="count", **options)
        model = regression.fit(
            sorted_cells.select(
                "bad", "count", array_to_vector(one_hot).alias("features")
            )
        )

    coefficients = iter(model.coefficients.toArray().round(6).tolist())
    intercept = round(model.intercept, 6)
    points = {
        name: list(islice(coefficients, size)) for name, size in band_counts.items()
    }
    terms = (
        _band_lookup_sql(
            name, settings.bands[name], [f"{point}D" for point in band_points]
        )
        for name, band_points in points.items()
    )
    statement = f"SELECT *, 1 / (1 + exp(-({intercept}D + {' + '.join(terms)}))) AS p_bad FROM __THIS__"
    summary = {
        "n_train": n_train,
        "n_bad": n_bad,
        "intercept": intercept,
        "points": points,
    }
    return PipelineModel([SQLTransformer(statement=statement)]), summary


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute the actual and predicted bad rates and the ranking metrics of ``p_bad`` for each labelled ``split``.

    ``auc`` is the probability that a bad loan scores above a good one, with ties counting half. ``ks`` is the maximum
    distance between the cumulative score distributions of good and bad loans. Both are null if a split lacks a class.
    """
    split_window = Window.partitionBy("split")
    cumulative_shares = {
        f"{label}_accepted": F.try_divide(
            F.sum(label).over(split_window.orderBy("score")),
            F.sum(label).over(split_window),
        )
        for label in ("good", "bad")
    }
    auc_sql = "try_divide(sum(bad * good_accepted) - try_divide(sum(double(bad) * good), 2 * sum(good)), sum(bad))"
    return (
        scores.filter("bad IS NOT NULL")
        .groupBy("split", F.round("p_bad", _RANKED_DECIMALS).alias("score"))
        .agg(
            F.expr("sum(1 - bad) AS good"),
            F.sum("bad").alias("bad"),
            F.sum("p_bad").alias("expected"),
        )
        .withColumns(cumulative_shares)
        .groupBy("split")
        .agg(
            F.expr("sum(good + bad) AS n"),
            F.expr("sum(bad) AS bad_n"),
            F.expr("sum(bad) / sum(good + bad) AS bad_rate"),
            F.expr("sum(expected) / sum(good + bad) AS predicted_rate"),
            F.expr(auc_sql).alias("auc"),
            F.expr("max(abs(good_accepted - bad_accepted)) AS ks"),
        )
    )


def _band_lookup_sql(
    predictor: str, edges: Sequence[float], values: Sequence[object]
) -> str:
    """Build a CASE expression that maps a null predictor to ``values[0]`` and its bands to the remaining values in order."""
    when_clauses = " ".join(
        f"WHEN {predictor} < {edge} THEN {value}"
        for edge, value in zip(edges, values[1:])
    )
    return f"CASE WHEN {predictor} IS NULL THEN {values[0]} {when_clauses} ELSE {values[-1]} END"
