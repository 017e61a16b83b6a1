"""Tests that a forest pooled across segments stays on executors and matches MLlib's accuracy and reproducibility."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loantide.errors import FitError
from loantide.operators import forest, pooled_forest
from loantide.sources.filesystem import Location
from loantide.sources.models import ModelRegistry
from tests.helpers import collect_tuples

SMALL = forest.ForestSettings(trees=6)
PREDICTORS = ["signal", "noise", "step"]


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a feature matrix for 60 segments over 12 months, with a label that depends on two of three predictors."""
    signal, noise, step, error = np.random.default_rng(0).normal(size=(4, 720))
    keys = {
        "segment": np.arange(720) // 12,
        "month": [date(2018, i % 12 + 1, 1) for i in range(720)],
    }
    values = {
        "signal": signal,
        "noise": noise,
        "step": np.sign(step),
        "prr3": 6 + signal + np.sign(step) + error / 4,
    }
    return spark.createDataFrame(pa.table(keys | values))


def train_pooled_model(df, settings=SMALL, mtry=2):
    return forest.train_forecaster(df, PREDICTORS, settings, mtry, keys=["segment"])


def collect_predictions(model, df):
    return collect_tuples(forest.score_forecast(model, df), "segment", "month", "pred")


def test_pooled_forest_trains_on_executors_and_matches_mllib_rmse(matrix, monkeypatch):
    def compute_rmse(model):
        scored_df = forest.score_forecast(model, matrix.filter("segment >= 40"))
        return scored_df.selectExpr("sqrt(avg(pow(pred - prr3, 2)))").first()[0]

    train_df = matrix.filter("segment < 40")
    settings = replace(SMALL, trees=60)
    mllib_rmse = compute_rmse(
        forest.train_forecaster(train_df, PREDICTORS, settings, 2)
    )
    monkeypatch.setattr(
        forest._Regressor,
        "fit",
        lambda *_: pytest.fail("the trees were gathered on the driver"),
    )
    assert compute_rmse(train_pooled_model(train_df, settings)) == pytest.approx(
        mllib_rmse, rel=0.1
    )


def test_predictions_are_invariant_to_partitioning_task_size_and_model_reload(
    spark, matrix, monkeypatch, tmp_path
):
    expected = collect_predictions(train_pooled_model(matrix), matrix)
    assert (
        collect_predictions(train_pooled_model(matrix, replace(SMALL, seed=2)), matrix)
        != expected
    )
    monkeypatch.setattr(pooled_forest, "_BRANCH_ROWS", 250)
    monkeypatch.setattr(pooled_forest, "_BLOCK_ROWS", 300)
    registry = ModelRegistry(Location(spark, tmp_path / "models"))
    reloaded_model = registry.register(
        train_pooled_model(matrix.repartition(5)), {}, PREDICTORS
    ).load({})
    assert reloaded_model.parts.filter("root > 1").count() >= 3 * SMALL.trees
    assert forest.get_model_predictors(reloaded_model) == PREDICTORS
    assert collect_predictions(reloaded_model, matrix) == expected


def test_oversized_unsplittable_node_becomes_leaf(matrix, monkeypatch):
    monkeypatch.setattr(pooled_forest, "_BRANCH_ROWS", 250)
    model = train_pooled_model(matrix.withColumn("prr3", F.col("step") + 2), mtry=3)
    assert set(
        collect_tuples(forest.score_forecast(model, matrix), "step", "pred")
    ) == {(-1, 1), (1, 3)}


def test_ignores_trees_with_empty_bootstrap_samples_and_rejects_empty_input(matrix):
    train_df = matrix.filter("segment = 0 AND month(month) <= 2").withColumn(
        "prr3", F.expr("1000D + month(month)")
    )
    model = train_pooled_model(train_df, replace(SMALL, trees=200, max_depth=0))
    assert [row[-1] for row in collect_predictions(model, train_df)] == pytest.approx(
        [1001.5] * 2, abs=0.1
    )
    with pytest.raises(FitError, match="on 0 rows"):
        train_pooled_model(matrix.filter("false"))
