"""Common model representation used to store, serialize and score every regressor type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from fillcurve.functions.segments import lengths_to_offsets, concat_ranges, segment_sums
from fillcurve.schema import FEATURES

LEAF = -1

_SMALL_TREE_NODES = 15
_LONG_RUN_ROWS = 5


class Tree(NamedTuple):
    """A regression tree stored as parallel node arrays, with the root at index 0.

    A row goes to the left child if its ``feature`` is at most ``value``, otherwise to the right child.
    At a leaf, ``value`` is the prediction. ``gains`` holds each feature's squared-error reduction, if available.
    """

    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray
    gains: np.ndarray | None = None

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``x``."""
        if len(self.value) <= _SMALL_TREE_NODES:
            return np.broadcast_to(self._leaves_below(x, 0), len(x)).astype(np.intp)
        return self.leaves_from(x, np.arange(len(x)), np.zeros(len(x), np.intp))

    def leaves_from(
        self, x: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for the given rows of ``x``, starting each at its entry in ``nodes``."""
        x = np.ascontiguousarray(x)
        leaves = nodes.astype(np.intp)
        active, offsets = np.arange(len(rows)), rows * x.shape[1]
        while len(active):
            features = self.feature.take(nodes)
            if LEAF in features:
                leaves[active] = nodes
                internal = np.flatnonzero(features != LEAF)
                active, offsets, nodes, features = (
                    array.take(internal) for array in (active, offsets, nodes, features)
                )
            go_right = x.take(offsets + features) > self.value.take(nodes)
            nodes = self.children.take(2 * nodes + go_right).astype(np.intp)
        return leaves

    def leaves_of_runs(
        self, x: np.ndarray, rows: np.ndarray, bounds: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Like ``leaves_from``, with one start node per run of rows that differ only in an ascending first feature.

        Each run is traversed as a unit until a split separates its rows.
        """
        x = np.ascontiguousarray(x)
        stop_nodes = nodes.astype(np.intp)
        lengths = np.diff(bounds)
        active = np.arange(len(nodes))
        offsets = rows.take(bounds[:-1]) * x.shape[1]
        run_max = x.take(rows.take(bounds[1:] - 1) * x.shape[1])
        while len(active):
            features = self.feature.take(nodes)
            thresholds = self.value.take(nodes)
            go_right = x.take(offsets + features) > thresholds
            same_child = (features > 0) | (
                (features == 0) & (go_right == (run_max > thresholds))
            )
            if not same_child.all():
                stop_nodes[active] = nodes
                remaining, state = np.flatnonzero(same_child), (
                    active,
                    offsets,
                    run_max,
                    nodes,
                    go_right,
                )
                active, offsets, run_max, nodes, go_right = (
                    array.take(remaining) for array in state
                )
            nodes = self.children.take(2 * nodes + go_right).astype(np.intp)
        leaves = np.repeat(stop_nodes, lengths)
        split_runs = np.flatnonzero(self.feature.take(stop_nodes) != LEAF)
        pending = concat_ranges(bounds.take(split_runs), lengths.take(split_runs))
        leaves[pending] = self.leaves_from(x, rows.take(pending), leaves.take(pending))
        return leaves

    def stretches_of_runs(
        self,
        x: np.ndarray,
        rows: np.ndarray,
        first_feature: np.ndarray,
        bounds: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs into segments by leaf, and return the segment bounds and each segment's leaf index.

        Each run shares one of the ``rows`` of ``x``, except for ``first_feature``, which ascends within its ``bounds``.
        A run starts at its entry in ``nodes`` and is traversed as a unit until a split separates its rows.
        """
        starts, ends, offsets, finished = bounds[:-1], bounds[1:], rows * x.shape[1], []
        while not (is_leaf := (features := self.feature.take(nodes)) == LEAF).all():
            if is_leaf.any():
                finished.append((starts[is_leaf], nodes[is_leaf]))
                internal, state = np.flatnonzero(~is_leaf), (
                    starts,
                    ends,
                    offsets,
                    nodes,
                    features,
                )
                starts, ends, offsets, nodes, features = (
                    array.take(internal) for array in state
                )
            thresholds = self.value.take(nodes)
            go_right = x.take(offsets + features) > thresholds
            if not features.all():
                on_first = np.flatnonzero(features == 0)
                min_above, max_above = (
                    first_feature.take(idx) > thresholds.take(on_first)
                    for idx in (starts.take(on_first), ends.take(on_first) - 1)
                )
                go_right[on_first], to_split = (
                    min_above,
                    on_first[min_above != max_above],
                )
                lengths = ends.take(to_split) - starts.take(to_split)
                go_left = first_feature.take(
                    concat_ranges(starts.take(to_split), lengths)
                ) <= np.repeat(thresholds.take(to_split), lengths)
                split_points = starts.take(to_split) + segment_sums(
                    go_left, lengths_to_offsets(lengths)
                )
                starts, go_right = np.append(starts, split_points), np.append(
                    go_right, np.ones(len(to_split), bool)
                )
                ends, offsets, nodes = (
                    np.append(array, array.take(to_split))
                    for array in (ends, offsets, nodes)
                )
                ends[to_split] = split_points
            nodes = self.children.take(2 * nodes + go_right).astype(np.intp)
        if not finished and len(starts) == len(rows):
            return bounds, nodes
        starts, leaves = map(np.concatenate, zip(*finished, (starts, nodes)))
        order = np.argsort(starts, kind="stable")
        return np.append(starts.take(order), bounds[-1]), leaves.take(order)

    def _leaves_below(self, x: np.ndarray, node: int) -> np.ndarray:
        """Find leaves under ``node`` by testing every row at every node, which beats traversal for small trees."""
        if self.feature[node] == LEAF:
            return np.int8(node)
        left, right = (self._leaves_below(x, child) for child in self.children[node])
        return left + (x[:, self.feature[node]] > self.value[node]) * (right - left)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of ``x``."""
        return self.value.take(self.leaves(x))

    def predict_runs(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Like ``predict``, but traverse each run from ``find_order_size_runs`` as a unit until it is split."""
        starts = bounds[:-1]
        ends = bounds[1:]
        nodes = np.zeros(len(bounds) - 1, np.intp)
        predictions = np.empty(len(x))
        segment_lengths = np.zeros(len(x), np.intp)
        while len(nodes):
            is_leaf = self.feature.take(nodes) == LEAF
            predictions[starts[is_leaf]], segment_lengths[starts[is_leaf]] = (
                self.value.take(nodes[is_leaf]),
                (ends - starts)[is_leaf],
            )
            starts = starts[~is_leaf]
            ends = ends[~is_leaf]
            nodes = nodes[~is_leaf]
            features = self.feature.take(nodes)
            thresholds = self.value.take(nodes)
            go_right = x[starts, features] > thresholds
            to_split = np.flatnonzero(go_right != (x[ends - 1, features] > thresholds))
            if len(to_split):
                lengths = (ends - starts)[to_split]
                go_left = x[concat_ranges(starts[to_split], lengths), 0] <= np.repeat(
                    thresholds[to_split], lengths
                )
                split_points = starts[to_split] + segment_sums(
                    go_left, lengths_to_offsets(lengths)
                )
                starts = np.append(starts, split_points)
                ends = np.append(ends, ends[to_split])
                nodes = np.append(nodes, nodes[to_split])
                go_right = np.append(go_right, ~go_right[to_split])
                ends[to_split] = split_points
            nodes = self.children.take(2 * nodes + go_right)
        segment_starts = np.flatnonzero(segment_lengths)
        return np.repeat(predictions[segment_starts], segment_lengths[segment_starts])


def find_order_size_runs(x: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of rows differing only in an ascending first feature (an interval's order sizes)."""
    continues_run = (x[1:, 0] >= x[:-1, 0]) & (x[1:, 1:] == x[:-1, 1:]).all(axis=1)
    return np.concatenate([[0], np.flatnonzero(~continues_run) + 1, [len(x)]])


def concat_trees(trees: Sequence[Tree]) -> tuple[Tree, np.ndarray]:
    """Concatenate the node arrays into one ``Tree``, and return it with each input tree's root index."""
    sizes = np.array([len(tree.value) for tree in trees])
    roots = np.cumsum(sizes) - sizes
    feature, value, children = (
        np.concatenate(field) for field in list(zip(*trees))[:3]
    )
    return (
        Tree(
            feature, value, children + np.repeat(roots, sizes).astype(np.int32)[:, None]
        ),
        roots,
    )


def attach_subtrees(top_tree: Tree, subtrees: Mapping[int, Tree]) -> Tree:
    """Return ``top_tree`` with leaves replaced by ``subtrees``, which are keyed by leaf index."""
    parts = [top_tree, *subtrees.values()]
    combined, roots = concat_trees(parts)
    source_indices = np.delete(np.arange(len(combined.value)), roots[1:])
    new_indices = np.zeros(len(combined.value), np.int32)
    new_indices[source_indices] = np.arange(len(source_indices))
    source_indices[list(subtrees)] = roots[1:]
    gains = None if top_tree.gains is None else sum(part.gains for part in parts)
    return Tree(
        combined.feature[source_indices],
        combined.value[source_indices],
        new_indices.take(combined.children[source_indices], mode="clip"),
        gains,
    )


@dataclass(frozen=True, eq=False)
class Model:
    """A sum of an intercept, linear terms and weighted trees. Kind 'AB' uses the trees' weighted median instead."""

    kind: str
    intercept: float = 0.0
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES)))
    trees: Sequence[Tree] = ()
    weights: Sequence[float] = ()

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of ``x``, whose columns must be in ``FEATURES`` order."""
        run_bounds = find_order_size_runs(x)
        has_long_runs = len(x) >= _LONG_RUN_ROWS * len(run_bounds)
        tree_preds = (
            tree.predict_runs(x, run_bounds) if has_long_runs else tree.predict(x)
            for tree in self.trees
        )
        if self.kind == "AB":
            return weighted_median(
                np.column_stack(list(tree_preds)), np.asarray(self.weights, float)[None]
            )
        # Unlike a matrix product, row-wise sums give identical rows identical results regardless of batch position.
        linear = (
            (x * self.coefficients).sum(axis=1)
            if self.coefficients.any()
            else np.zeros(len(x))
        )
        return (
            self.intercept
            + linear
            + sum(weight * pred for weight, pred in zip(self.weights, tree_preds))
        )


def weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the smallest value in each row at which the cumulative weight reaches half of the total."""
    order = np.argsort(values, axis=1)
    cum_weights = np.cumsum(np.take_along_axis(weights, order, axis=1), axis=1)
    rows = np.arange(len(values))
    return values[
        rows,
        order[
            rows, np.argmax(cum_weights >= cum_weights[:, -1:] * (0.5 - 1e-14), axis=1)
        ],
    ]
