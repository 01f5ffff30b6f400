"""Tests that batched tree traversal over runs of order sizes matches row-by-row traversal."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.functions.segments import find_run_offsets
from fillcurve.ml.model import LEAF, Model, Tree, find_order_size_runs
from fillcurve.schema import FEATURES


def random_tree(rng, num_splits):
    feature = np.full(2 * num_splits + 1, LEAF, np.int16)
    children = np.zeros((2 * num_splits + 1, 2), np.int32)
    leaves = [0]
    for split in range(num_splits):
        node = leaves.pop(rng.integers(len(leaves)))
        feature[node], children[node] = rng.integers(3), (2 * split + 1, 2 * split + 2)
        leaves += children[node].tolist()
    value = np.where(
        feature == LEAF, rng.random(len(feature)), rng.integers(9, size=len(feature))
    )
    return Tree(feature, value, children)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(0, 60), st.integers(0, 12))
def test_batched_predictions_match_single_row_predictions(
    seed, num_splits, num_intervals
):
    rng = np.random.default_rng(seed)
    x = np.repeat(
        rng.integers(9, size=(num_intervals, len(FEATURES))), 20, axis=0
    ).astype(float)
    x[:, 0] = np.sort(rng.integers(9, size=(num_intervals, 20))).ravel()
    non_finite_mask = rng.random((len(x), 3)) < 0.01
    x[:, :3][non_finite_mask] = rng.choice(
        [np.nan, np.inf, -np.inf], non_finite_mask.sum()
    )
    trees = [random_tree(rng, num_splits) for _ in range(3)]
    for kind in ("RF", "AB"):
        model = Model(kind, trees=trees, weights=[0.2, 0.4, 0.4])
        assert model.predict(x).tolist() == [model.predict(row[None])[0] for row in x]


def test_run_ends_when_order_size_decreases_or_another_feature_changes():
    x = np.array([[1, 7], [2, 7], [2, 7], [1, 7], [2, 8], [np.nan, 8], [3, 8]])
    assert find_order_size_runs(x).tolist() == [0, 3, 4, 5, 6, 7]


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(0, 60), st.integers(0, 12))
def test_run_is_split_only_at_leaf_boundaries(seed, num_splits, num_intervals):
    rng = np.random.default_rng(seed)
    x = np.repeat(
        rng.integers(9, size=(num_intervals, len(FEATURES)), dtype=np.int8), 20, axis=0
    )
    x[:, 0] = np.sort(rng.integers(9, size=(num_intervals, 20))).ravel()
    tree = random_tree(rng, num_splits)
    row_indices = np.arange(len(x))
    offsets, leaves = tree.stretches_of_runs(
        x,
        row_indices[::20],
        x[:, 0],
        20 * np.arange(num_intervals + 1),
        np.zeros(num_intervals, int),
    )
    assert np.repeat(leaves, np.diff(offsets)).tolist() == tree.leaves(x).tolist()
    assert (
        offsets.tolist() == find_run_offsets(row_indices // 20, tree.leaves(x)).tolist()
    )
