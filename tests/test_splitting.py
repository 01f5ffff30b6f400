"""Test optimized histogram aggregation and leaf splitting against naive implementations."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from fillcurve.ml import splitting
from fillcurve.ml.splitting import (
    NUM_FEATURES,
    BinMatrix,
    SplittableLeaves,
    LeafRows,
    RunBinTotals,
    grow_subtrees,
    joined,
)
from fillcurve.ml.training_set import BINS, build_bin_columns

UNIT = 2**30


def make_intervals(seed, num_leaves, num_bins=BINS):
    """Generate 120 intervals of four orders each, assigned round-robin to `num_leaves` leaves."""
    rng = np.random.default_rng(seed)
    bins = np.repeat(
        rng.integers(num_bins, size=(120, NUM_FEATURES), dtype=np.int8), 4, axis=0
    )
    bins[:, 0] = np.sort(rng.integers(9, size=(120, 4))).ravel()
    counts = rng.integers(1, 4, 480)
    targets = np.repeat(rng.integers(UNIT, size=120), 4) + bins[:, 0] * np.int64(10**6)
    matrix = BinMatrix(pa.table(build_bin_columns(bins)))
    return matrix, LeafRows(
        np.arange(480),
        np.arange(480) // 4 % num_leaves,
        counts * UNIT,
        counts * targets,
    )


@pytest.mark.parametrize("share", [0.1, 0.8, 1.0])
def test_histograms_contain_exactly_the_selected_features(share):
    (matrix, leaf_rows), feature_mask = (
        make_intervals(0, 7),
        np.random.default_rng(1).random((7, NUM_FEATURES)) < share,
    )
    expected = np.zeros((2, 7, NUM_FEATURES, BINS), np.int64)
    for row, leaf, *sums in zip(*leaf_rows):
        bins = [matrix.first[row], *matrix.shared[matrix.runs[row], 1:NUM_FEATURES]]
        expected[:, leaf, np.arange(NUM_FEATURES), bins] += np.outer(
            sums, feature_mask[leaf]
        )
    bin_totals = RunBinTotals(matrix, leaf_rows)
    cell_indices, *sums = joined(
        list(bin_totals.histograms(bin_totals.spans, feature_mask))
    )
    np.testing.assert_array_equal(cell_indices, np.flatnonzero(expected[0]))
    np.testing.assert_array_equal(sums, expected.reshape(2, -1)[:, cell_indices])


@pytest.mark.parametrize("levels", [2, 4, BINS])
@pytest.mark.parametrize("features", [25, NUM_FEATURES])
def test_small_leaves_evaluate_fewer_candidates_without_changing_splits(
    monkeypatch, levels, features
):
    leaves = SplittableLeaves(
        np.arange(2),
        np.arange(2, dtype=np.uint64),
        *(np.full(2, value) for value in (30, features, 1.0 * UNIT))
    )

    def grow_and_count_candidates():
        with mock.patch.object(
            splitting, "best_splits", wraps=splitting.best_splits
        ) as best_splits_spy:
            subtrees = grow_subtrees(*make_intervals(2, 2, levels), leaves)
        return subtrees, sum(
            len(call.args[0].cell) for call in best_splits_spy.call_args_list
        )

    optimized_trees, optimized_count = grow_and_count_candidates()
    monkeypatch.setattr(
        RunBinTotals, "without_repeats", lambda self, spans, feature_mask: feature_mask
    )
    baseline_trees, baseline_count = grow_and_count_candidates()
    assert optimized_count < 0.9 * baseline_count
    for attr in ("feature", "value", "children", "gain"):
        np.testing.assert_array_equal(
            getattr(optimized_trees, attr), getattr(baseline_trees, attr)
        )
