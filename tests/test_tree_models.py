"""Tests for tree models against a brute-force reference, Spark MLlib and held-out data."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from fillcurve.errors import ModelError
from fillcurve.ml import training_set, trees
from fillcurve.ml.fitting import (
    fit,
    fit_adaboost,
    fit_gradient_boosting,
    fit_and_save,
    fit_random_forest,
)
from fillcurve.ml.mllib import fit_with_mllib
from fillcurve.ml.model import LEAF
from fillcurve.ml.routing import predict_from_table
from fillcurve.ml.scoring import predict
from fillcurve.ml.training_set import TrainingSet
from fillcurve.schema import FEATURES, PRICE_LABEL
from fillcurve.sources import models
from fillcurve.sources.models import (
    StoredModel,
    validate_models,
    load_model,
    read_model_rows,
    save_model,
)
from tests.support import assert_same_rows, make_features_df, make_feature_rows, r2

NUM_FEATURES = len(FEATURES)


def make_synthetic_data(num_rows, seed, levels=None):
    """Generate data where only features 3 and 20 are informative. ``levels``, if given, sets feature cardinality."""
    rng = np.random.default_rng(seed)
    x = (
        rng.integers(levels, size=(num_rows, NUM_FEATURES)).astype(float)
        if levels
        else rng.uniform(0, 6, (num_rows, NUM_FEATURES))
    )
    return x, 50 + 4 * x[:, 3] + 6 * (x[:, 20] > 2.5) + rng.normal(0, 0.3, num_rows)


def fit_model(spark, x, labels, kind, **settings):
    return fit(
        make_features_df(spark, make_feature_rows(x, labels)), kind, **settings
    ).load()


def patch_tree_size_limits(monkeypatch, branch_rows):
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 90)
    monkeypatch.setattr(trees, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(trees, "MAX_TASK_ROWS", 130)
    monkeypatch.setattr(trees, "BUDS_PER_PASS", 7)


def fit_brute_force_tree(x, target, weights, depth):
    """Fit a reference tree by exhaustive split search and return its in-sample predictions."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (target[mask] - np.average(target[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(x), np.average(target, weights=weights))
    split_masks = (
        [column <= threshold for column in x.T for threshold in np.unique(column)[:-1]]
        if depth
        else []
    )
    if split_masks:
        left_mask = min(
            split_masks, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_brute_force_tree(
                x[mask], target[mask], weights[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("branch_rows", [0, 70, 10_000])
def test_tree_matches_brute_force_regardless_of_branch_size(
    spark, monkeypatch, branch_rows
):
    patch_tree_size_limits(monkeypatch, branch_rows)
    x, labels = make_synthetic_data(300, 0, levels=5)
    model = fit_model(spark, x, labels, "GB", n_trees=1, max_depth=4, learning_rate=1.0)
    np.testing.assert_allclose(
        model.predict(x), fit_brute_force_tree(x, labels, np.ones(300), 4)
    )


def test_tree_splits_on_order_size_within_interval(spark):
    x, labels = (
        np.repeat(values, 5, axis=0) for values in make_synthetic_data(60, 12, levels=5)
    )
    x[:, 0] = np.arange(300) % 5
    labels += x[:, 0] ** 2 * (x[:, 3] > 1)
    model = fit_model(spark, x, labels, "GB", n_trees=1, max_depth=4, learning_rate=1.0)
    np.testing.assert_allclose(
        model.predict(x), fit_brute_force_tree(x, labels, np.ones(300), 4)
    )


def test_gradient_boosting_starts_from_mean_and_fits_residuals(spark):
    x, labels = make_synthetic_data(200, 1, levels=5)
    expected = np.full(200, labels.mean())
    for _ in range(5):
        expected += 0.1 * fit_brute_force_tree(x, labels - expected, np.ones(200), 2)
    model = fit_gradient_boosting(
        make_features_df(spark, make_feature_rows(x, labels)), n_trees=5, max_depth=2
    ).load()
    np.testing.assert_allclose(model.predict(x), expected)


@pytest.mark.parametrize(
    ("loss", "power", "rate"), [("linear", 1, 1.0), ("square", 2, 0.1)]
)
def test_adaboost_matches_reference_algorithm(spark, loss, power, rate):
    x, labels = make_synthetic_data(200, 2, levels=5)
    sample_weights = np.full(200, 1 / 200)
    predictions = []
    tree_weights = []
    for _ in range(8):
        predictions.append(fit_brute_force_tree(x, labels, sample_weights, 3))
        losses = (
            np.abs(labels - predictions[-1]) / np.abs(labels - predictions[-1]).max()
        ) ** power
        beta = sample_weights @ losses / (1 - sample_weights @ losses)
        tree_weights.append(-rate * np.log(beta))
        sample_weights *= beta ** ((1 - losses) * rate)
        sample_weights /= sample_weights.sum()
    medians = [
        min(v for v in row if np.dot(tree_weights, row <= v) >= sum(tree_weights) / 2)
        for row in np.transpose(predictions)
    ]

    model = fit_adaboost(
        make_features_df(spark, make_feature_rows(x, labels)),
        n_trees=8,
        loss=loss,
        learning_rate=rate,
    ).load()
    np.testing.assert_allclose(model.weights, tree_weights)
    np.testing.assert_allclose(model.predict(x), medians)


def test_adaboost_stops_early_on_perfect_or_uninformative_tree(spark):
    x, _ = make_synthetic_data(100, 3, levels=4)
    assert len(fit_model(spark, x, x[:, 0] * 0.1, "AB").trees) == 1
    assert (
        len(fit_model(spark, np.zeros_like(x), np.arange(100.0) % 2, "AB").trees) == 1
    )


def test_random_forest_r2_matches_mllib(spark):
    train_df, (test_x, test_labels) = make_features_df(
        spark, make_feature_rows(*make_synthetic_data(1_500, 4))
    ), make_synthetic_data(500, 5)
    regressor = RandomForestRegressor(
        labelCol=PRICE_LABEL,
        numTrees=30,
        maxDepth=6,
        featureSubsetStrategy="20",
        seed=1,
    )
    model = fit_random_forest(train_df, n_trees=30, max_depth=6, max_features=20).load()
    mllib_model = fit_with_mllib(train_df, regressor)
    assert r2(test_labels, model.predict(test_x)) == pytest.approx(
        r2(test_labels, mllib_model.predict(test_x)), abs=0.02
    )


@pytest.mark.parametrize(
    ("kind", "size"), [(RandomForestRegressor, "numTrees"), (GBTRegressor, "maxIter")]
)
def test_mllib_model_conversion_preserves_predictions(spark, kind, size):
    x, labels = make_synthetic_data(300, 13)
    train_df = make_features_df(spark, make_feature_rows(x, labels))
    regressor = kind(labelCol=PRICE_LABEL, seed=1, **{size: 3})
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    expected = (
        regressor.fit(assembled_df)
        .transform(assembled_df)
        .select("prediction")
        .toPandas()
        .prediction
    )
    np.testing.assert_allclose(fit_with_mllib(train_df, regressor).predict(x), expected)


@pytest.fixture(scope="module")
def planted_rows(spark):
    return TrainingSet(
        make_features_df(spark, make_feature_rows(*make_synthetic_data(1_500, 7))),
        folds=3,
    )


@pytest.mark.parametrize("count", [1, 50])
def test_constant_labels_produce_single_leaf_trees(spark, count):
    x, _ = make_synthetic_data(count, 10)
    training = TrainingSet(
        make_features_df(spark, make_feature_rows(x, np.full(count, 0.1)))
    )
    for kind in ("RF", "GB", "AB"):
        model = fit_and_save(training, kind, {"n_trees": 4}).load()
        assert {len(tree.value) for tree in model.trees} == {1}
        np.testing.assert_allclose(model.predict(x), 0.1)


def test_trees_split_on_rare_feature_value(spark):
    x = np.ones((1_000, NUM_FEATURES))
    x[::50, 9], x[:, :3] = 0, make_synthetic_data(1_000, 14)[0][:, :3]
    training = TrainingSet(
        make_features_df(spark, make_feature_rows(x[:700], x[:700, 9]))
    )
    for kind, settings in {
        "RF": {},
        "GB": {"n_trees": 3, "learning_rate": 0.5},
        "AB": {},
    }.items():
        assert (
            r2(
                x[700:, 9],
                fit_and_save(training, kind, settings).load().predict(x[700:]),
            )
            > 0.9
        )


def test_random_forest_learns_from_single_non_constant_feature(spark):
    x = np.zeros((400, NUM_FEATURES))
    x[:, 0] = np.arange(400) % 20
    assert r2(x[:, 0] ** 2, fit_model(spark, x, x[:, 0] ** 2, "RF").predict(x)) > 0.99


def test_large_tree_saved_as_subtrees_matches_in_memory_predictions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "BRANCH_ROWS", 5_000)
    random_features = [
        f"double(xxhash64(id, {index}) % 1000) AS {name}"
        for index, name in enumerate(FEATURES)
    ]
    train_df = spark.range(15_000).selectExpr(
        "id AS row_id", *random_features, f"sin(id) + vol AS {PRICE_LABEL}"
    )
    save_model(spark, fit_random_forest(train_df, n_trees=2), str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    model_df = read_model_rows(spark, str(tmp_path))
    assert all((tree.feature == LEAF).sum() > 8_192 for tree in loaded_model.trees)
    assert model_df.selectExpr("max(nodes)").first()[0] < 2 * 5_000

    monkeypatch.setattr(models, "MAX_LOADED_NODES", 1_000)
    assert isinstance(load_model(spark, str(tmp_path)), StoredModel)
    scored_df = predict_from_table(
        train_df, model_df, nodes_per_task=1_000, rows_per_task=3_000
    ).drop("model_kind")
    assert_same_rows(scored_df, predict(train_df, loaded_model), tolerance=1e-12)
    with pytest.raises(ModelError, match="lacks its top or some of its branches"):
        validate_models(model_df.where("leaf IS NULL OR tree = 0"))
