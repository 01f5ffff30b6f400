"""Tests for the cost of tree training: shuffle volume and number of passes over the data."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from fillcurve.ml import adaboost, ensembles, trees
from fillcurve.ml.blocks import serialize_block, deserialize_blocks
from fillcurve.ml.fitting import fit_and_save, resolve_settings
from fillcurve.ml.splitting import BinMatrix
from fillcurve.ml.training_set import FitSpec, TrainingSet
from fillcurve.schema import FEATURES
from tests.support import make_features_df, make_feature_rows

X = np.repeat(np.random.default_rng(0).normal(size=(60, len(FEATURES))), 10, axis=0)
X[:, 0] = np.arange(600) % 10


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(
        make_features_df(spark, make_feature_rows(X, X[:, 0] / 5 + X[:, 3] + X[:, 7])),
        folds=2,
    )


@pytest.fixture
def passes(monkeypatch):
    monkeypatch.setattr(trees, "_sum_cells", mock.Mock(wraps=trees._sum_cells))
    return trees._sum_cells


def test_binned_rows_are_stored_in_compact_blocks(training):
    num_blocks, total_bytes = (
        training.binned().rows.selectExpr("count(*)", "sum(length(block))").first()
    )
    assert num_blocks <= 2
    assert total_bytes < 30 * len(X)


def test_distributed_histogram_aggregation_produces_same_trees(training, monkeypatch):
    settings = {"n_trees": 20, "max_depth": 2}
    baseline = fit_and_save(training, "RF", settings).load()
    monkeypatch.setattr(trees, "BRANCH_ROWS", 0)
    monkeypatch.setattr(trees, "COLLECTED_HISTOGRAMS", 0)
    np.testing.assert_array_equal(
        fit_and_save(training, "RF", settings).load().predict(X), baseline.predict(X)
    )


def test_boosting_stage_takes_one_pass_when_top_splits_repeat(
    training, monkeypatch, passes
):
    baseline = fit_and_save(training, "GB", {"n_trees": 3}).load()
    monkeypatch.setattr(trees, "BRANCH_ROWS", 150)
    fit_and_save(training, "GB", {"n_trees": 1})
    num_levels = passes.call_count
    np.testing.assert_array_equal(
        fit_and_save(training, "GB", {"n_trees": 3}).load().predict(X),
        baseline.predict(X),
    )
    assert num_levels > 1
    assert passes.call_count == 2 * num_levels + 2


def test_low_learning_rate_adaboost_takes_one_pass_per_repeated_tree(
    training, monkeypatch, passes
):
    settings = {"n_trees": 3, "learning_rate": 1e-6, "max_depth": 2}
    baseline = fit_and_save(training, "AB", settings).load()
    monkeypatch.setattr(trees, "BRANCH_ROWS", 150)
    np.testing.assert_array_equal(
        fit_and_save(training, "AB", settings).load().predict(X), baseline.predict(X)
    )
    assert passes.call_count == 2 + 1 + 1


def test_frontier_nodes_are_batched_by_tree(training, monkeypatch, passes):
    monkeypatch.setattr(trees, "BRANCH_ROWS", 0)
    monkeypatch.setattr(trees, "BUDS_PER_PASS", 4)
    fit_and_save(
        training, "RF", {"n_trees": 4, "max_depth": 2, "max_features": len(FEATURES)}
    )
    assert [len(call.args[3]) for call in passes.call_args_list] == [4, 2, 2]


def test_boosting_stages_store_label_only_once(training):
    stages = ensembles._GradientBoostingTrainer(
        training, [FitSpec(resolve_settings("GB", {}))]
    ).stages(keep_trees=False)
    stage_rows = deserialize_blocks(next(stages).toArrow()["block"])
    assert stage_rows.column_names == [
        "group",
        "seen",
        "row_id",
        "label",
        "first",
        "shared",
        "predicted",
    ]
    assert len(stage_rows) == len(X)


def test_poisson_inverse_cdf_handles_boundary_and_tail_values():
    cdf = ensembles._POISSON_CDF
    probabilities = np.concatenate([[0, 1], cdf, np.nextafter(cdf, 1)])
    assert (
        ensembles._poisson_inverse_cdf(probabilities).tolist()
        == (probabilities[:, None] > cdf).sum(axis=1).tolist()
    )


def test_adaboost_sampler_excludes_held_out_fold(training):
    specs = [
        FitSpec(resolve_settings("AB", {"loss": loss}), fold=fold)
        for fold in (0, 1)
        for loss in ("linear", "square")
    ]
    rows = deserialize_blocks(training.binned().rows.toArrow()["block"])
    sampler = adaboost._SampleWeighter(specs, training.scale, ()).sampler(
        rows, BinMatrix(rows)
    )
    for index, spec in enumerate(specs):
        assert (
            sampler(np.array([index])).row.tolist()
            == np.flatnonzero(rows["fold"].to_numpy() != spec.fold).tolist()
        )


def test_interval_bins_are_deduplicated_regardless_of_block_boundaries(training):
    rows = deserialize_blocks(training.binned().rows.toArrow()["block"])
    assert rows.nbytes < 40 * len(X)
    blocks = pa.array([serialize_block(rows[:15]), serialize_block(rows[15:])])
    assert deserialize_blocks(blocks[:1]).nbytes < 40 * 15
    original = BinMatrix(rows)
    round_tripped = BinMatrix(deserialize_blocks(blocks))
    assert len(original.shared) == 60
    for name in ("first", "runs", "shared"):
        np.testing.assert_array_equal(
            getattr(round_tripped, name), getattr(original, name)
        )
