"""Random-forest forecasts of the period effect, trained with MLlib unless they pool many segments.

The same rows and seed give the same forest on any cluster. Training rows are put in a fixed order, because MLlib
draws its bootstrap samples by position. They are also cut to single precision: equally good splits are common, and
otherwise the last digit of a label, which differs between processors, would decide between them.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import product

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantide.errors import FitError, MissingPredictorsError
from loantide.functions.months import month_number, shift_month
from loantide.operators.features import LABEL
from loantide.operators.pooled_forest import ForestGrower, PooledForest
from loantide.session import cached, run_concurrently
from loantide.sources.filesystem import Location

Model = PipelineModel | PooledForest

_ROWS_PER_TASK = 10_000

# Split statistics per task and pass. The folds of a cross-validation share the executors' memory.
_STATISTICS_MB = 64

# Heap set aside for each growing forest: its trees, their serialised copies and, on a local master, its statistics.
_GROWING_MB = 320


@dataclass(frozen=True)
class ForestSettings:
    """How forests are grown and validated.

    Attributes:
        trees: Trees in every forest, those of the cross-validation included.
        min_leaf_rows: The fewest rows on either side of a split.
        max_depth: By default the most that MLlib allows.
        folds: Folds of the cross-validation.
        holdout_months: The latest labelled months, which neither tuning nor training sees.
    """

    trees: int = 500
    min_leaf_rows: int = 2
    max_depth: int = 30
    folds: int = 5
    holdout_months: int = 12
    seed: int = 1


class _RegressionModel(RandomForestRegressionModel):
    """MLlib's model, without a Python wrapper for each tree.

    PySpark builds those by accident while listing a model's parameters, at a cost close to that of the fit.
    """

    @property
    def trees(self) -> list:
        return super().trees


class _Regressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _RegressionModel:
        return _RegressionModel(java_model)


def split_holdout(
    matrix: DataFrame, label: str, months: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``split``: ``holdout`` for the latest labelled ``months``, else ``train`` or ``unlabelled``."""
    labelled_since = F.count(label).over(
        Window.partitionBy(*keys).orderBy(F.desc("month"))
    )
    return _with_split(matrix, label, labelled_since <= months)


def split_holdout_at_month(
    matrix: DataFrame, label: str, first_holdout: date
) -> DataFrame:
    """Add ``split`` as :func:`split_holdout` does, but cutting every segment at the same month."""
    return _with_split(matrix, label, F.col("month") >= first_holdout)


def cross_validate(
    train: DataFrame, predictors: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Compare three values of ``mtry``, the number of predictors tried per split, on the same random folds.

    ``train`` has one row per month. Returns one row per setting and fold; ``chosen`` marks the setting with
    the lowest mean error, ties going to the smaller.
    """
    shuffled = Window.orderBy(F.xxhash64("month", F.lit(settings.seed)), "month")
    folded = train.withColumn("fold", F.ntile(settings.folds).over(shuffled))
    with _cached_feature_vectors(folded, predictors) as (examples, n_train):
        if n_train < settings.folds:
            raise FitError(
                f"{n_train} training months can't fill {settings.folds} folds"
            )

        def trial(mtry: int, fold: int) -> dict:
            n_valid = len(range(fold - 1, n_train, settings.folds))
            forest, mean = _grow(examples.filter(f"fold <> {fold}"), settings, mtry)
            validated = forest.transform(examples.filter(f"fold = {fold}"))
            rmse = validated.selectExpr(f"sqrt(avg(pow({mean} - {LABEL}, 2)))").first()[
                0
            ]
            return {
                "mtry": mtry,
                "fold": fold,
                "n_train": n_train,
                "n_valid": n_valid,
                "rmse": rmse,
            }

        count = len(predictors)
        grid = product(
            sorted({min(2, count), (2 + count) // 2, count}),
            range(1, settings.folds + 1),
        )
        fits = (partial(trial, mtry, fold) for mtry, fold in grid)
        trials = run_concurrently(train.sparkSession, *fits, heap_mb_each=_GROWING_MB)

    schema = "mtry int, fold int, n_train int, n_valid int, rmse double"
    return (
        train.sparkSession.createDataFrame(pa.Table.from_pylist(trials), schema)
        .selectExpr("*", "avg(rmse) OVER (PARTITION BY mtry) AS mean_rmse")
        .selectExpr("*", "rank() OVER (ORDER BY mean_rmse, mtry) = 1 AS chosen")
    )


def train_forecaster(
    train: DataFrame,
    predictors: Sequence[str],
    settings: ForestSettings,
    mtry: int | None = None,
    keys: Sequence[str] = (),
) -> Model:
    """A regression forest of the label on the predictors alone, trying a third of them per split by default.

    With ``keys`` the rows are the months of many segments. The calendar then no longer bounds the size of the trees, so
    they stay on the executors, as a :class:`PooledForest`.
    """
    if keys:
        tried = min(mtry or math.ceil(len(predictors) / 3), len(predictors))
        shape = settings.trees, settings.min_leaf_rows, settings.max_depth
        return ForestGrower(predictors, tried, *shape, settings.seed).fit(
            train, LABEL, [*keys, "month"]
        )
    with _cached_feature_vectors(train, predictors) as (examples, _):
        forest, mean = _grow(examples, settings, mtry)
    # Rounding could otherwise carry a mean of labels a hair beyond them.
    lowest, highest = train.agg(F.min(LABEL), F.max(LABEL)).first()
    finish = SQLTransformer(
        statement=f"SELECT *, least(greatest({mean}, {lowest}D), {highest}D) AS pred FROM __THIS__"
    )
    return PipelineModel([_build_assembler(predictors), forest, finish])


def load_pipeline(spark: SparkSession, path: str) -> Model:
    """A saved model of either kind. Unlike ``PipelineModel.load``, this fetches no tree of a forest into Python."""
    if pooled := PooledForest.load(Location(spark, path)):
        return pooled

    def wrapped(stage) -> JavaParams:
        is_forest = (
            stage.getClass().getSimpleName() == RandomForestRegressionModel.__name__
        )
        return _RegressionModel(stage) if is_forest else JavaParams._from_java(stage)

    stages = (
        getattr(spark._jvm, "org.apache.spark.ml.PipelineModel").load(path).stages()
    )
    return PipelineModel([wrapped(stage) for stage in stages])


def get_model_predictors(model: Model) -> list[str]:
    """The columns that the model was trained on, in order."""
    return list(
        model.thresholds
        if isinstance(model, PooledForest)
        else model.stages[0].getInputCols()
    )


def score_forecast(model: Model, matrix: DataFrame) -> DataFrame:
    """Add the prediction ``pred``. Raises :class:`MissingPredictorsError` if the matrix lacks any predictor."""
    if missing := [
        predictor
        for predictor in get_model_predictors(model)
        if predictor not in matrix.columns
    ]:
        raise MissingPredictorsError(
            f"the saved model needs predictors that are unavailable: {', '.join(missing)}"
        )
    return model.transform(matrix).drop("features", "prediction")


def classify_direction(
    matrix: DataFrame, predictors: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Learn ``target`` from the rows whose ``split`` is ``train``; add ``p_up`` and ``predicted`` to all rows."""
    # Declaring both classes keeps the probability two long even if training shows only one of them.
    rising = F.expr("int(target = 1)").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    with _cached_feature_vectors(
        matrix.filter("split = 'train'").select("*", rising), predictors
    ) as (examples, _):
        forest = RandomForestClassifier(
            **_forest_options(matrix.sparkSession, settings)
        ).fit(examples)
    return (
        forest.transform(_build_assembler(predictors).transform(matrix))
        .withColumn("p_up", vector_to_array(F.col("probability"))[1])
        .selectExpr(*matrix.columns, "p_up", "if(p_up >= 0.5, 1, -1) AS predicted")
    )


def backtest(
    matrix: DataFrame,
    predictors: Sequence[str],
    origins: Sequence[date],
    horizon: int,
    settings: ForestSettings,
) -> DataFrame:
    """Train on the labelled months up to each origin and predict the ``horizon`` labelled months after it.

    ``train_mean`` is the naive forecast to beat. An origin without training months gives no rows.
    """
    labelled = matrix.filter(f"{LABEL} IS NOT NULL")
    # A running mean adds the labels in month order, so it doesn't vary with how the rows are laid out.
    so_far = F.avg(LABEL).over(Window.orderBy("month"))
    by_origin = labelled.withColumn("so_far", so_far).withColumn(
        "origin", F.explode(F.lit(list(origins)))
    )
    training_sets = (
        by_origin.filter("month <= origin")
        .groupBy("origin")
        .agg(
            F.expr("int(count(*)) AS n_train"),
            F.max_by("so_far", "month").alias("train_mean"),
        )
    )

    def predict_after(origin: date) -> DataFrame:
        model = train_forecaster(
            labelled.filter(F.col("month") <= origin), predictors, settings
        )
        ahead = labelled.filter(
            F.col("month").between(shift_month(origin, 1), shift_month(origin, horizon))
        )
        return score_forecast(model, ahead).select(
            F.lit(origin).alias("origin"), "month", LABEL, "pred"
        )

    trainable = [row.origin for row in training_sets.select("origin").collect()]
    fits = (partial(predict_after, origin) for origin in trainable)
    predictions = run_concurrently(matrix.sparkSession, *fits, heap_mb_each=_GROWING_MB)
    nothing = by_origin.selectExpr(
        "origin", "month", LABEL, "double(NULL) AS pred"
    ).filter("false")
    return (
        reduce(DataFrame.unionByName, predictions, nothing)
        .join(training_sets, "origin")
        .withColumn("horizon", month_number("month") - month_number("origin"))
        .select("origin", "month", "horizon", "n_train", "train_mean", LABEL, "pred")
    )


def compute_feature_importance(
    nodes: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Each predictor's share in the whole forest's reduction of squared error, and each family's total.

    ``nodes`` is the table in which MLlib saves a forest. Its own figure would weigh all trees alike, however little
    error one of them removes.
    """
    reductions = (
        nodes.filter("nodeData.leftChild >= 0")
        .groupBy(F.col("nodeData.split.featureIndex").alias("number"))
        .agg(
            F.expr(
                "sum(CAST(nodeData.gain * nodeData.impurityStats[0] AS DECIMAL(38, 22))) AS reduction"
            )
        )
    )
    shares = (
        nodes.sparkSession.createDataFrame(
            pa.table({"number": range(len(predictors)), "feature": predictors})
        )
        .join(reductions, "number", "left")
        .withColumn("feature", F.url_decode("feature"))
        .selectExpr(
            "feature",
            "regexp_replace(feature, '_lag[0-9]+$', '') AS family",
            "coalesce(try_divide(double(reduction), sum(reduction) OVER ()), 0) AS importance",
        )
    )
    return shares.selectExpr(
        "feature",
        "family",
        "int(substring_index(feature, '_lag', -1)) AS lag_months",
        "importance",
        "sum(importance) OVER (PARTITION BY family) AS family_importance",
        "row_number() OVER (ORDER BY importance DESC, feature) AS position",
    )


def _with_split(matrix: DataFrame, label: str, held_out: Column) -> DataFrame:
    split = (
        F.when(F.isnull(label), "unlabelled")
        .when(held_out, "holdout")
        .otherwise("train")
    )
    return matrix.withColumn("split", split)


def _build_assembler(predictors: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(predictors), outputCol="features")


@contextmanager
def _cached_feature_vectors(
    rows: DataFrame, predictors: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """The rows as cached feature vectors, in an order that doesn't depend on the cluster, and their number."""
    count = rows.count()
    if not count or not predictors:
        raise FitError(
            f"a forest can't be trained on {count} rows and {len(predictors)} predictors"
        )
    columns = [
        f"float(`{name}`) AS `{name}`" if kind == "double" else f"`{name}`"
        for name, kind in rows.dtypes
    ]
    examples = (
        _build_assembler(predictors)
        .transform(rows.selectExpr(*columns))
        .drop(*predictors)
        .repartition(math.ceil(count / _ROWS_PER_TASK), "month")
        .sortWithinPartitions("month")
    )
    with cached(examples):
        yield examples, count


def _grow(
    examples: DataFrame, settings: ForestSettings, mtry: int | None
) -> tuple[RandomForestRegressionModel, str]:
    """A forest, and the SQL that turns its ``prediction`` into the mean over the trees that saw any row."""
    forest = _Regressor(
        labelCol=LABEL, **_forest_options(examples.sparkSession, settings, mtry)
    ).fit(examples)
    grown = settings.trees - _count_empty_trees(forest)
    if not grown:
        raise FitError(f"none of {settings.trees} trees drew a row")
    return forest, f"prediction * {settings.trees / grown}D"


def _count_empty_trees(forest: RandomForestRegressionModel) -> int:
    """How many trees drew an empty bootstrap sample, and so are a lone leaf of zero. The trees stay in the JVM."""
    # Infinite predictors end in a tree's last leaf, so one call finds the few trees whose roots are worth asking.
    last_leaves = forest.predictLeaf(Vectors.dense([math.inf] * forest.numFeatures))
    trees = forest._java_obj.trees()
    unsplit = (
        trees[number].rootNode() for number, leaf in enumerate(last_leaves) if leaf == 0
    )
    return sum(root.impurityStats().count() == 0 for root in unsplit)


def _forest_options(
    spark: SparkSession, settings: ForestSettings, mtry: int | None = None
) -> dict:
    return {
        "numTrees": settings.trees,
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "featureSubsetStrategy": "auto" if mtry is None else str(mtry),
        "maxMemoryInMB": _STATISTICS_MB,
        # Otherwise every pass sends all trees to its tasks. The cached ids need checkpoints to cut their lineage.
        "cacheNodeIds": spark.sparkContext.getCheckpointDir() is not None,
        "seed": settings.seed,
    }
