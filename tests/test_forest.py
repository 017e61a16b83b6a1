"""Tests for random forests on a synthetic signal, including data leakage and reproducibility checks."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loantide.errors import FitError, MissingPredictorsError
from loantide.operators import accuracy, forest
from loantide.sources.filesystem import Location
from loantide.sources.models import ModelRegistry
from tests.helpers import (
    make_df,
    collect_by_month,
    month,
    make_monthly_df,
    collect_tuples,
)

SMALL = forest.ForestSettings(trees=10)
PREDICTORS = ["signal_lag6", "ma3_4_lag7"]


@pytest.fixture(scope="module")
def matrix(spark):
    """Return 60 labelled and 2 unlabelled months from January 2018, with the label linear in one predictor."""
    signal, noise = np.random.default_rng(0).normal(size=(2, 62))
    return make_monthly_df(
        spark,
        signal_lag6=signal,
        ma3_4_lag7=noise,
        prr3=[*(2 + signal[:60] / 2), None, None],
    )


@pytest.fixture(scope="module")
def model(matrix):
    train = forest.split_holdout(matrix, "prr3", 12).where("split = 'train'")
    return forest.train_forecaster(train, PREDICTORS, SMALL, mtry=2)


def importance(spark, model, output_dir):
    saved_model = ModelRegistry(Location(spark, output_dir / "models")).register(
        model, {}, PREDICTORS
    )
    return forest.compute_feature_importance(
        saved_model.nodes(), saved_model.predictors
    )


def test_holdout_contains_latest_labelled_months(spark):
    split_df = forest.split_holdout(
        make_monthly_df(spark, y=[1, None, 1, 1, None, 1, None]), "y", 2
    )
    assert (
        collect_by_month(split_df, "split")
        == "train unlabelled train holdout unlabelled holdout unlabelled".split()
    )


def test_forest_learns_synthetic_signal(spark, matrix, model, tmp_path):
    scored_df = forest.score_forecast(model, forest.split_holdout(matrix, "prr3", 12))
    holdout = scored_df.where("split = 'holdout'").toPandas()
    assert (
        np.sqrt(np.mean((holdout.pred - holdout.prr3) ** 2)) < 0.4 * holdout.prr3.std()
    )
    ranking = collect_tuples(
        importance(spark, model, tmp_path), "position", "family", "lag_months"
    )
    assert ranking == [(1, "signal", 6), (2, "ma3_4", 7)]


def test_importance_sums_gain_across_trees_before_normalizing(spark, matrix, tmp_path):
    for seed in range(20):
        stump_settings = replace(SMALL, trees=2, max_depth=1, seed=seed)
        model = forest.train_forecaster(
            matrix.dropna(), PREDICTORS, stump_settings, mtry=1
        )
        if list(model.stages[1].featureImportances) == [0.5, 0.5]:
            break
    importances = dict(
        collect_tuples(importance(spark, model, tmp_path), "feature", "importance")
    )
    roots = [tree._java_obj.rootNode() for tree in model.stages[1].trees]
    gains = {
        PREDICTORS[root.split().featureIndex()]: root.gain()
        * root.impurityStats().count()
        for root in roots
    }
    assert importances == pytest.approx(
        {name: gain / sum(gains.values()) for name, gain in gains.items()}
    )
    assert importances["signal_lag6"] > 2 * importances["ma3_4_lag7"] > 0


def test_importance_weights_gain_by_node_row_count(spark):
    fields = "gain: double, impurityStats: array<double>, leftChild: int, split: struct<featureIndex: int>"
    splits = [
        (3.0, [10.0], 1, (0,)),
        (1.0, [4.0], 2, (1,)),
        (0.6, [10.0], 1, (1,)),
        (-1.0, [6.0], -1, (-1,)),
    ]
    nodes = spark.createDataFrame(
        [(split,) for split in splits], f"nodeData struct<{fields}>"
    )
    importances = forest.compute_feature_importance(
        nodes, ["a_lag6", "b_lag6", "b_lag7"]
    )
    ranking = collect_tuples(importances, "position", "importance", "family_importance")
    assert ranking == [(1, 0.75, 0.75), (2, 0.25, 0.25), (3, 0, 0.25)]


def test_predictions_depend_on_seed_but_not_row_order_or_partitioning(matrix):
    def fit_predict(df, settings):
        return collect_tuples(
            forest.score_forecast(
                forest.train_forecaster(df.dropna(), PREDICTORS, settings), matrix
            )
        )

    assert fit_predict(matrix, SMALL) == fit_predict(
        matrix.orderBy("ma3_4_lag7").repartition(5), SMALL
    )
    assert fit_predict(matrix, SMALL) != fit_predict(matrix, replace(SMALL, seed=2))


def test_floating_point_noise_does_not_change_predictions(matrix):
    noisy_df = matrix.withColumns(
        {name: F.col(name) * (1 + 1e-14) for name in [*PREDICTORS, "prr3"]}
    )
    settings = replace(SMALL, trees=60)
    models = [
        forest.train_forecaster(df.dropna(), PREDICTORS, settings, mtry=2)
        for df in (matrix, noisy_df)
    ]
    assert collect_tuples(forest.score_forecast(models[0], matrix)) == collect_tuples(
        forest.score_forecast(models[1], matrix)
    )


def test_reloaded_model_reproduces_predictions(spark, matrix, model, tmp_path):
    reloaded = (
        ModelRegistry(Location(spark, tmp_path / "models"))
        .register(model, {}, PREDICTORS)
        .load({})
    )
    assert forest.get_model_predictors(reloaded) == PREDICTORS
    assert collect_tuples(forest.score_forecast(reloaded, matrix)) == collect_tuples(
        forest.score_forecast(model, matrix)
    )


def test_distinguishes_empty_from_unsplit_trees_without_debug_string(
    spark, monkeypatch
):
    monkeypatch.setattr(forest._RegressionModel, "toDebugString", property(pytest.fail))
    train = make_monthly_df(spark, x=range(4), prr3=[0, 0, 0, 1])
    forest_model = forest.train_forecaster(
        train, ["x"], forest.ForestSettings(trees=200)
    ).stages[1]
    roots = [tree.rootNode() for tree in forest_model._java_obj.trees()]
    empty_count = sum(root.impurityStats().count() == 0 for root in roots)
    assert (
        0
        < forest._count_empty_trees(forest_model)
        == empty_count
        < sum(root.prediction() == 0 for root in roots)
    )


@pytest.mark.parametrize("months", [1, 3, 5])
def test_predictions_stay_in_label_range_on_tiny_training_sets(spark, months):
    train = make_monthly_df(spark, x=range(months), prr3=[1.5] * months)
    model = forest.train_forecaster(train, ["x"], forest.ForestSettings(trees=300))
    assert set(collect_tuples(forest.score_forecast(model, train), "pred")) == {(1.5,)}


@pytest.mark.parametrize("months", [2, 4, 5])
def test_empty_bootstrap_samples_do_not_bias_predictions(spark, months):
    labels = [1000 + step for step in range(months)]
    train = make_monthly_df(spark, x=[0] * months, prr3=labels)
    model = forest.train_forecaster(train, ["x"], forest.ForestSettings())
    assert forest.score_forecast(model, train).first().pred == pytest.approx(
        np.mean(labels), abs=0.2
    )


@pytest.mark.parametrize("months", [19, 21])
def test_default_forest_uses_bootstrap_regardless_of_training_size(matrix, months):
    train = matrix.orderBy("month").limit(months)
    forest_model = forest.train_forecaster(
        train, PREDICTORS, forest.ForestSettings()
    ).stages[1]
    assert forest_model.getBootstrap()
    assert (
        forest_model.getNumTrees,
        forest_model.getMaxDepth(),
        forest_model.getMinInstancesPerNode(),
    ) == (500, 30, 2)


def test_checkpoint_dir_enables_node_id_cache_without_changing_trees(
    spark, matrix, monkeypatch
):
    cached_model = forest.train_forecaster(matrix.dropna(), PREDICTORS, SMALL).stages[1]
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    uncached_model = forest.train_forecaster(matrix.dropna(), PREDICTORS, SMALL).stages[
        1
    ]
    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


def test_cross_validation_and_final_fit_use_same_params(matrix, monkeypatch):
    original_fit = forest._Regressor.fit
    param_maps = []

    def fit_spy(regressor, df):
        param_maps.append(
            {
                parameter.name: value
                for parameter, value in regressor.extractParamMap().items()
            }
        )
        return original_fit(regressor, df)

    monkeypatch.setattr(forest._Regressor, "fit", fit_spy)
    forest.cross_validate(matrix.dropna(), PREDICTORS, SMALL)
    forest.train_forecaster(matrix.dropna(), PREDICTORS, SMALL, mtry=2)
    assert param_maps == param_maps[-1:] * 6


def test_cross_validation_runs_sequentially_on_small_heap_with_same_results(
    matrix, monkeypatch
):
    parallel_results = collect_tuples(
        forest.cross_validate(matrix.dropna(), PREDICTORS, SMALL)
    )
    original_grow, threads = forest._grow, set()

    def grow_spy(*args):
        threads.add(threading.current_thread())
        return original_grow(*args)

    monkeypatch.setattr(forest, "_grow", grow_spy)
    monkeypatch.setattr(forest, "_GROWING_MB", 2**30)
    assert (
        collect_tuples(forest.cross_validate(matrix.dropna(), PREDICTORS, SMALL))
        == parallel_results
    )
    assert len(threads) == 1


def test_scoring_error_lists_missing_predictors(matrix, model):
    with pytest.raises(MissingPredictorsError, match="unavailable: signal_lag6$"):
        forest.score_forecast(model, matrix.drop("signal_lag6"))


def test_cross_validation_rejects_fewer_months_than_folds(matrix):
    with pytest.raises(FitError, match="4 training months can't fill 5 folds"):
        forest.cross_validate(
            matrix.where("month < DATE '2018-05-01'"), PREDICTORS, SMALL
        )


def test_tuning_breaks_ties_by_smallest_mtry(spark):
    constant_label_df = make_monthly_df(
        spark, a=range(7), b=range(7), c=range(7), d=range(7), prr3=[1] * 7
    )
    tuning = forest.cross_validate(constant_label_df, ["a", "b", "c", "d"], SMALL)
    assert set(collect_tuples(tuning, "mtry", "rmse", "chosen")) == {
        (2, 0, True),
        (3, 0, False),
        (4, 0, False),
    }
    assert collect_tuples(tuning.where("chosen"), "fold", "n_valid") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_backtest_does_not_leak_future_labels(matrix):
    origins = [month(201712), month(202012)]
    corrupted_df = matrix.withColumn(
        "prr3", F.expr("if(month > DATE '2020-12-01', 99, prr3)")
    )
    results = [
        forest.backtest(df, PREDICTORS, origins, 6, SMALL).drop("prr3")
        for df in (matrix, corrupted_df)
    ]
    assert collect_tuples(results[0]) == collect_tuples(results[1])
    assert collect_tuples(results[0], "origin", "horizon", "n_train") == [
        (month(202012), horizon, 36) for horizon in range(1, 7)
    ]


@pytest.mark.parametrize("target", [1, -1])
def test_classifier_trained_on_single_class_always_predicts_it(matrix, target):
    split_df = forest.split_holdout(matrix, "prr3", 12)
    labelled_df = split_df.withColumn(
        "target", F.when(F.col("split") == "train", target).otherwise(-target)
    )
    classified_df = forest.classify_direction(labelled_df, PREDICTORS, SMALL)
    assert set(collect_tuples(classified_df, "p_up", "predicted")) == {
        (max(target, 0), target)
    }


def test_holdout_errors_match_hand_computed_values(spark):
    rows = [
        (month(201801), "train", 1, 9),
        (month(201802), "holdout", 2, 5),
        (month(201804), "holdout", 4, 0),
    ]
    predictions = make_df(
        spark, "month date, split string, prr3 double, pred double", rows
    )
    assert collect_tuples(
        accuracy.holdout_errors(predictions, predictions, horizon=1)
    ) == [
        ("bias", 2, -0.5, -2, -1),
        ("mae", 2, 3.5, 2, 1),
        ("rmse", 2, pytest.approx(12.5**0.5), pytest.approx(5**0.5), 1),
    ]
