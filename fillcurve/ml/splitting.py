"""Histogram-based split finding, vectorised across many squared-error regression trees.

Weights and weighted targets are summed as fixed-point integers, and each leaf's features are sampled with a random key
derived from its path. Splits are therefore deterministic regardless of partitioning or summation order.

Throughout this module, ``bud`` is an index into ``SplittableLeaves`` and ``spans`` are ``RunSegments``.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from fillcurve.functions.segments import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    lengths_to_segment_ids,
)
from fillcurve.ml.blocks import Rows
from fillcurve.ml.matrices import to_contiguous_array
from fillcurve.ml.model import LEAF, Tree
from fillcurve.ml.training_set import BINS, PADDED_WIDTH
from fillcurve.schema import FEATURES

NUM_FEATURES = len(FEATURES)

# A difference in means of at most this many fixed-point steps is rounding error and does not justify a split.
_ROUNDING_STEPS = 4
_ITEMS_PER_BATCH = 2**16
# With this many segments, every subset maps to its own bit in a 64-bit mask.
_SMALL_SEGMENT_COUNT = 6
_BIN_BITS = BINS.bit_length() - 1


def splitmix64_hash(bits: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each element."""
    bits = bits.astype(np.uint64)
    bits += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    return bits ^ (bits >> 31)


def get_fixed_point_unit(rows: np.ndarray) -> np.ndarray:
    """Return the largest fixed-point scale factor that is safe for sums over the given number of rows."""
    return 2.0 ** np.minimum(58 - np.ceil(np.log2(rows)), 48)


def to_fixed_point(values: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Convert values to fixed-point integers with scale factor ``unit``."""
    return np.rint(values * unit).astype(np.int64)


def joined(parts: Sequence[tuple]) -> tuple:
    """Concatenate named tuples of parallel arrays field by field."""
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


class SplittableLeaves(NamedTuple):
    """Leaves eligible for splitting, with their random key, remaining depth, features per split and scale factor."""

    node: np.ndarray
    key: np.ndarray
    depth_left: np.ndarray
    max_features: np.ndarray
    unit: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        """Select the leaves at ``indices``."""
        return type(self)(*(field[indices] for field in self))

    def draw(self, varying: np.ndarray) -> np.ndarray:
        """Return a mask of each leaf's candidate split features, sampled from its non-constant features."""
        to_sample = np.flatnonzero(varying.sum(axis=1) > self.max_features)
        hashes = splitmix64_hash(
            splitmix64_hash(self.key[to_sample])[:, None]
            + np.arange(NUM_FEATURES, dtype=np.uint64)
        )
        hashes[~varying[to_sample]] = np.iinfo(np.uint64).max
        sampled = varying.copy()
        sampled[to_sample] = hashes <= np.take_along_axis(
            np.sort(hashes), self.max_features[to_sample, None] - 1, axis=1
        )
        return sampled


class Histogram(NamedTuple):
    """Sparse weight and weighted target sums, sorted by cell index ``(bud * NUM_FEATURES + feature) * BINS + bin``."""

    cell: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class Splits(NamedTuple):
    """Best splits for a subset of leaves: the feature, the left child's last bin, the gain and both children's sums."""

    bud: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def best_splits(histogram: Histogram, buds: SplittableLeaves) -> Splits:
    """Find the split that most reduces squared error for each leaf that has one. Ties go to the first candidate."""
    cell = histogram.cell
    bounds = find_run_offsets(cell >> _BIN_BITS)
    lengths = np.diff(bounds)
    leaf_ids = cell.take(bounds[:-1]) // (BINS * NUM_FEATURES)
    leaf_offsets = find_run_offsets(leaf_ids)
    starts, sizes, leaf_offsets = (
        bounds.take(leaf_offsets[:-1]),
        np.diff(bounds.take(leaf_offsets)),
        leaf_offsets[:-1],
    )

    def compute_child_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The prefix sums may overflow and wrap around, but their differences remain exact.
        prefix_sums = lengths_to_offsets(sums)
        boundary_sums = prefix_sums.take(bounds)
        left = prefix_sums[1:] - np.repeat(boundary_sums[:-1], lengths)
        return (
            left,
            np.repeat(
                boundary_sums.take(leaf_offsets + 1) - boundary_sums.take(leaf_offsets),
                sizes,
            )
            - left,
        )

    weights = compute_child_sums(histogram.weight)
    totals = compute_child_sums(histogram.total)
    left_weight, right_weight = (side.astype(float) for side in weights)
    mean_diff = totals[0] / left_weight - totals[1] / np.maximum(right_weight, 1)
    gain = (
        left_weight
        / np.repeat(
            (weights[0].take(starts) + weights[1].take(starts)).astype(float), sizes
        )
        * right_weight
    )
    gain *= mean_diff * mean_diff
    gain[
        np.abs(mean_diff)
        <= np.repeat(
            _ROUNDING_STEPS / buds.unit.take(leaf_ids.take(leaf_offsets)), sizes
        )
    ] = 0
    max_gain = np.maximum.reduceat(gain, starts)
    best = np.flatnonzero(
        gain == np.repeat(np.where(max_gain > 0, max_gain, -1), sizes)
    )
    best = best.take(np.searchsorted(best, starts[max_gain > 0]))
    midpoint = (cell.take(best) + cell.take(best + 1) - 1) // 2
    sums = (
        np.array([left.take(best), right.take(best)]).T
        for left, right in (weights, totals)
    )
    return Splits(
        midpoint // (BINS * NUM_FEATURES),
        midpoint // BINS % NUM_FEATURES,
        midpoint % BINS,
        gain.take(best),
        *sums,
    )


class TreeEnsemble:
    """Trees grown together in shared node arrays, with the roots stored first. Thresholds are bin indices."""

    def __init__(self, count: int) -> None:
        self.feature = np.empty(0, np.int16)
        self.children = np.empty((0, 2), np.int32)
        self.owner = np.empty(0, np.int64)
        self.value = self.gain = self.rows = np.empty(0)
        self._room = (
            self.feature,
            self.children,
            self.owner,
            self.value,
            self.gain,
            self.rows,
        )
        # A tree with no training rows predicts the midpoint of the label range.
        self._add_leaves(np.arange(count), np.full(count, 0.5), np.zeros(count))

    @property
    def nodes(self) -> Tree:
        """All nodes as a single ``Tree`` with multiple roots."""
        return Tree(self.feature, self.value, self.children)

    def split(self, buds: SplittableLeaves, splits: Splits) -> SplittableLeaves:
        """Apply the splits and return the new leaves: all left children, then all right children."""
        parents = buds.node[splits.bud]
        new_leaves = buds.take(np.tile(splits.bud, 2))
        weights = splits.weights.T.ravel()
        children = len(self.value) + np.arange(2 * len(parents))
        self._add_leaves(
            self.owner[new_leaves.node],
            splits.totals.T.ravel() / weights,
            weights / new_leaves.unit,
        )
        self.feature[parents], self.value[parents] = splits.feature, splits.cut
        self.children[parents], self.gain[parents] = (
            children.reshape(2, -1).T,
            splits.gain / buds.unit[splits.bud],
        )
        keys = splitmix64_hash(
            new_leaves.key + np.repeat(np.array([1, 2], np.uint64), len(parents))
        )
        return new_leaves._replace(
            node=children, key=keys, depth_left=new_leaves.depth_left - 1
        )

    def places(self) -> np.ndarray:
        """Return each node's index within its own tree."""
        local_indices = np.empty(len(self.owner), np.int32)
        local_indices[np.argsort(self.owner, kind="stable")] = concat_ranges(
            0, np.bincount(self.owner)
        )
        return local_indices

    def trees(self) -> list[Tree]:
        """Return each tree as a standalone ``Tree``."""
        order = np.argsort(self.owner, kind="stable")
        bounds = lengths_to_offsets(np.bincount(self.owner)).tolist()
        arrays = (
            self.feature[order],
            self.value[order],
            self.places()[self.children[order]],
        )
        cells = self.owner * NUM_FEATURES + np.maximum(self.feature, 0)
        gains = np.bincount(cells, self.gain, (len(bounds) - 1) * NUM_FEATURES).reshape(
            -1, NUM_FEATURES
        )
        slices = map(slice, bounds, bounds[1:])
        return [
            Tree(*(array[tree_slice] for array in arrays), tree_gains)
            for tree_slice, tree_gains in zip(slices, gains)
        ]

    def _add_leaves(
        self, tree_ids: np.ndarray, values: np.ndarray, rows: np.ndarray
    ) -> None:
        start = len(self.value)
        end = len(self.value) + len(tree_ids)
        if end > len(self._room[0]):
            resized = [
                np.zeros((end + 2 * start, *old.shape[1:]), old.dtype)
                for old in self._room
            ]
            for old, new in zip(self._room, resized):
                new[:start] = old[:start]
            self._room = resized
        self.feature, self.children, self.owner, self.value, self.gain, self.rows = (
            buf[:end] for buf in self._room
        )
        (
            self.feature[start:],
            self.owner[start:],
            self.value[start:],
            self.rows[start:],
        ) = (LEAF, tree_ids, values, rows)


class BinMatrix:
    """Binned rows, grouped into runs that differ only in an ascending first feature, as an interval's rows do.

    ``runs`` holds each row's run ID, and ``shared`` holds the remaining features of each run.
    """

    def __init__(self, rows: Rows) -> None:
        self.first = rows["first"].to_numpy()
        shared = to_contiguous_array(rows["shared"])
        dict_indices = shared.indices.to_numpy()
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (dict_indices[1:] != dict_indices[:-1]) | (
            self.first[1:] < self.first[:-1]
        )
        bounds = np.flatnonzero(is_boundary)
        self.runs = lengths_to_segment_ids(np.diff(bounds))
        values = shared.dictionary.take(dict_indices.take(bounds[:-1]))
        self.shared = np.frombuffer(
            values.buffers()[1], np.int8, len(values) * PADDED_WIDTH
        ).reshape(-1, PADDED_WIDTH)

    def walk(
        self, nodes: Tree, row: np.ndarray, bounds: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse each run delimited by ``bounds`` from its root, and return the segment bounds and leaf indices."""
        run_ids = self.runs.take(row.take(bounds[:-1]))
        return nodes.stretches_of_runs(
            self.shared, run_ids, self.first.take(row), bounds, roots
        )


class LeafRows(NamedTuple):
    """Rows assigned to splittable leaves, in row order within a leaf, with fixed-point weights and weighted targets."""

    row: np.ndarray
    bud: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at ``indices``."""
        return type(self)(*(field.take(indices) for field in self))


def accumulate_histogram(
    cells: np.ndarray,
    matrix: BinMatrix,
    row: np.ndarray,
    bounds: np.ndarray,
    bud: np.ndarray,
    sums: Sequence,
) -> None:
    """Add both ``sums`` to ``cells`` in place. Each segment is in one leaf and is added once per shared feature."""
    starts = bounds[:-1]
    offsets = bud * (NUM_FEATURES * BINS)
    shared_cells = np.add.outer(offsets, np.arange(1, NUM_FEATURES) * BINS)
    shared_cells += matrix.shared.take(matrix.runs.take(row.take(starts)), axis=0)[
        :, 1:NUM_FEATURES
    ]
    first_cells = np.repeat(offsets, np.diff(bounds))
    first_cells += matrix.first.take(row)
    for acc, values in zip(cells, sums):
        np.add.at(acc, first_cells, values)
        np.add.at(
            acc,
            shared_cells.ravel(),
            np.repeat(np.add.reduceat(values, starts), NUM_FEATURES - 1),
        )


class RunSegments(NamedTuple):
    """Run segments assigned to splittable leaves, sorted by leaf. Each is a range of ``RunBinTotals`` entries."""

    bud: np.ndarray
    run: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Self:
        """Select the segments at ``indices``."""
        return type(self)(*(field[indices] for field in self))


class RunBinTotals:
    """Pre-aggregated sums of positive-weight rows, with one entry per run and first-feature bin.

    Entries are never reordered. A split assigns whole segments to its children; only a first-feature split divides one.
    """

    def __init__(self, matrix: BinMatrix, leaf_rows: LeafRows) -> None:
        run_ids = matrix.runs.take(leaf_rows.row)
        bounds = find_run_offsets(leaf_rows.bud, run_ids)
        self._shared = matrix.shared.take(run_ids.take(bounds[:-1]), axis=0)
        keys = lengths_to_segment_ids(np.diff(bounds)) * BINS + matrix.first.take(
            leaf_rows.row
        )
        entry_bounds = find_run_offsets(keys)
        self._keys = keys.take(entry_bounds[:-1])
        self._first = matrix.first.take(leaf_rows.row.take(entry_bounds[:-1]))
        self._before = [
            lengths_to_offsets(values).take(entry_bounds)
            for values in (leaf_rows.weight, leaf_rows.total)
        ]
        self._sums = [np.diff(prefix_sums) for prefix_sums in self._before]
        leaf_ids = leaf_rows.bud.take(bounds[:-1])
        segment_bounds = find_run_offsets(self._keys // BINS)
        self.spans = RunSegments(
            leaf_ids, np.arange(len(leaf_ids)), segment_bounds[:-1], segment_bounds[1:]
        ).take(np.argsort(leaf_ids, kind="stable"))

    def sums(self, spans: RunSegments) -> list[np.ndarray]:
        """Return the weight sum and weighted target sum of each segment."""
        return [
            prefix_sums.take(spans.end) - prefix_sums.take(spans.start)
            for prefix_sums in self._before
        ]

    def varying(self, spans: RunSegments) -> np.ndarray:
        """Return a mask of the features that occupy more than one bin in each leaf. Every leaf must have segments."""
        starts = find_run_offsets(spans.bud)[:-1]
        shared = self._shared.view(np.uint64).take(spans.run, axis=0)
        changes = shared ^ np.roll(shared, 1, axis=0)
        changes[starts] = 0
        varying = (
            np.bitwise_or.reduceat(changes, starts).view(np.int8)[:, :NUM_FEATURES] != 0
        )
        min_bins = self._first.take(spans.start)
        max_bins = self._first.take(spans.end - 1)
        varying[:, 0] = np.minimum.reduceat(min_bins, starts) < np.maximum.reduceat(
            max_bins, starts
        )
        return varying

    def without_repeats(
        self, spans: RunSegments, feature_mask: np.ndarray
    ) -> np.ndarray:
        """For leaves with few segments, drop features whose splits all duplicate those of earlier features.

        Such a feature could at best tie with an earlier one, and would lose the tie-break.
        """
        bounds = find_run_offsets(spans.bud)
        pruned_mask = feature_mask.copy()
        for count in range(2, _SMALL_SEGMENT_COUNT + 1):
            leaf_ids = np.flatnonzero(np.diff(bounds) == count)
            bins = self._shared.take(
                spans.run.take(bounds.take(leaf_ids) + np.arange(count)[:, None]),
                axis=0,
            )
            left_subsets = sum(
                (segment_bins <= bins).view(np.uint8) << bit
                for bit, segment_bins in enumerate(bins)
            )
            split_bitsets = (
                np.bitwise_or.reduce(np.uint64(1) << left_subsets)[:, 1:NUM_FEATURES]
                * feature_mask[leaf_ids, 1:]
            )
            seen = np.bitwise_or.accumulate(split_bitsets, axis=1)
            pruned_mask[leaf_ids, 2:] = seen[:, 1:] != seen[:, :-1]
        return pruned_mask

    def histograms(
        self, spans: RunSegments, feature_mask: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield histograms of the selected features in batches of whole leaves. Every leaf must have segments."""
        bounds = find_run_offsets(spans.bud)
        counts = feature_mask.sum(axis=1)
        entry_counts = (
            np.add.reduceat(spans.end - spans.start, bounds[:-1]) * feature_mask[:, 0]
        )
        # Gathering individual features from a segment costs several times as much as reading them contiguously.
        sum_mask = (
            np.ones_like(feature_mask)
            if counts.mean() > NUM_FEATURES / 2
            else feature_mask
        )
        cum_cost = lengths_to_offsets(
            sum_mask.sum(axis=1) * (np.diff(bounds) + BINS // 4) + entry_counts
        )[:-1]
        for start, end in itertools.pairwise(
            find_run_offsets(cum_cost // _ITEMS_PER_BATCH)
        ):
            batch = spans.take(slice(bounds[start], bounds[end]))
            candidates = np.flatnonzero(sum_mask[start:end])
            dense = self._cells(
                batch._replace(bud=batch.bud - start), sum_mask[start:end]
            )
            is_nonempty = (dense[0] > 0).reshape(-1, BINS)
            is_nonempty[~feature_mask[start:end].take(candidates)] = False
            cells = np.flatnonzero(is_nonempty)
            cell_offsets = (
                candidates + start * NUM_FEATURES - np.arange(len(candidates))
            ) * BINS
            yield Histogram(
                cells + cell_offsets.take(cells >> _BIN_BITS),
                *dense.take(cells, axis=1),
            )

    def _cells(self, spans: RunSegments, feature_mask: np.ndarray) -> np.ndarray:
        """Return dense weight and weighted target sums for all bins of the selected features, ordered by leaf."""
        counts = feature_mask.sum(axis=1)
        uses_first = feature_mask[:, 0].take(spans.bud)
        offsets = lengths_to_offsets(counts).take(spans.bud)
        if feature_mask.all():
            lengths = NUM_FEATURES
            cells = np.add.outer(offsets * BINS, np.arange(NUM_FEATURES) * BINS)
            cells += self._shared.take(spans.run, axis=0)[:, :NUM_FEATURES]
        else:
            lengths = counts.take(spans.bud)
            slots = concat_ranges(offsets, lengths)
            features = np.nonzero(feature_mask)[1]
            bins = self._shared.take(
                np.repeat(spans.run * PADDED_WIDTH, lengths) + features.take(slots)
            )
            cells = slots * BINS + bins
        sizes = (spans.end - spans.start)[uses_first]
        first_slots = offsets[uses_first]
        entries = concat_ranges(spans.start[uses_first], sizes)
        first_cells = np.repeat(first_slots * BINS, sizes) + self._first.take(entries)
        dense = np.zeros((2, counts.sum() * BINS), np.int64)
        for acc, segment_sums, entry_sums in zip(dense, self.sums(spans), self._sums):
            np.add.at(acc, cells.ravel(), np.repeat(segment_sums, lengths))
            # In the shared features, the first feature is only a placeholder in bin 0, so clear it.
            acc[first_slots * BINS] = 0
            np.add.at(acc, first_cells, entry_sums.take(entries))
        return dense

    def lone_histograms(self, spans: RunSegments) -> Iterator[Histogram]:
        """Yield histograms for single-segment leaves. Only the first feature varies, so each entry is one cell."""
        lengths = spans.end - spans.start
        for start, end in itertools.pairwise(
            find_run_offsets(
                lengths_to_offsets(lengths)[:-1] // (_ITEMS_PER_BATCH // 4)
            )
        ):
            entries = concat_ranges(spans.start[start:end], lengths[start:end])
            cells = np.repeat(
                spans.bud[start:end] * (NUM_FEATURES * BINS), lengths[start:end]
            ) + self._first.take(entries)
            yield Histogram(cells, *(sums.take(entries) for sums in self._sums))

    def divide(self, spans: RunSegments, splits: Splits) -> RunSegments:
        """Return the segments of all left children, then all right children. ``spans.bud`` must index ``splits``."""
        feature = splits.feature.take(spans.bud)
        threshold = splits.cut.take(spans.bud)
        split_points = np.where(
            self._shared.take(spans.run * PADDED_WIDTH + feature) > threshold,
            spans.start,
            spans.end,
        )
        on_first = np.flatnonzero(feature == 0)
        positions = np.searchsorted(
            self._keys,
            spans.run.take(on_first) * BINS + threshold.take(on_first),
            "right",
        )
        split_points[on_first] = positions.clip(
            spans.start.take(on_first), spans.end.take(on_first)
        )
        child_segments = joined(
            [
                spans._replace(end=split_points),
                spans._replace(bud=spans.bud + len(splits.bud), start=split_points),
            ]
        )
        return child_segments.take(
            np.flatnonzero(child_segments.start < child_segments.end)
        )


def grow_subtrees(
    matrix: BinMatrix, leaf_rows: LeafRows, buds: SplittableLeaves
) -> TreeEnsemble:
    """Grow a subtree from all the rows of each leaf, until no split reduces the error or the depth limit is reached."""
    ensemble = TreeEnsemble(len(buds.node))
    bin_totals = RunBinTotals(matrix, leaf_rows)
    buds, spans = buds._replace(node=np.arange(len(buds.node))), bin_totals.spans
    starts = find_run_offsets(spans.bud)[:-1]
    weight, total = (np.add.reduceat(sums, starts) for sums in bin_totals.sums(spans))
    ensemble.value[spans.bud[starts]] = total / weight

    def filter_segments(
        buds: SplittableLeaves, spans: RunSegments, mask: np.ndarray
    ) -> tuple[SplittableLeaves, RunSegments]:
        spans = spans.take(np.flatnonzero(mask))
        bounds = find_run_offsets(spans.bud)
        return buds.take(spans.bud.take(bounds[:-1])), spans._replace(
            bud=lengths_to_segment_ids(np.diff(bounds))
        )

    def split_leaves(
        buds: SplittableLeaves, spans: RunSegments, histograms: Iterator[Histogram]
    ) -> tuple[SplittableLeaves, RunSegments]:
        splits = joined([best_splits(histogram, buds) for histogram in histograms])
        leaf_to_split = np.full(len(buds.node), -1)
        leaf_to_split[splits.bud] = np.where(
            buds.depth_left[splits.bud] > 1, np.arange(len(splits.bud)), -1
        )
        spans = spans._replace(bud=leaf_to_split.take(spans.bud))
        return ensemble.split(buds, splits), bin_totals.divide(
            spans.take(np.flatnonzero(spans.bud >= 0)), splits
        )

    def split_large_leaves(
        max_segments: int,
        buds: SplittableLeaves,
        spans: RunSegments,
        prune_features: bool = False,
    ) -> tuple[SplittableLeaves, RunSegments]:
        """Split until no leaf has more than ``max_segments`` segments, and return the remaining splittable leaves."""
        remaining, num_leaves = [], 0
        while True:
            counts = np.diff(find_run_offsets(spans.bud))
            is_small = np.repeat(counts <= max_segments, counts)
            small_leaves, small_leaf_segments = filter_segments(buds, spans, is_small)
            remaining.append(
                (
                    small_leaves,
                    small_leaf_segments._replace(
                        bud=small_leaf_segments.bud + num_leaves
                    ),
                )
            )
            num_leaves += len(small_leaves.node)
            if is_small.all():
                return tuple(map(joined, zip(*remaining)))
            buds, spans = filter_segments(buds, spans, ~is_small)
            feature_mask = buds.draw(bin_totals.varying(spans))
            feature_mask = (
                bin_totals.without_repeats(spans, feature_mask)
                if prune_features
                else feature_mask
            )
            buds, spans = split_leaves(
                buds, spans, bin_totals.histograms(spans, feature_mask)
            )

    # A leaf with few segments has few distinct splits, so most of a large feature sample can be skipped for it.
    if has_many_features := (buds.max_features > NUM_FEATURES / 2).any():
        buds, spans = split_large_leaves(_SMALL_SEGMENT_COUNT, buds, spans)
    buds, spans = split_large_leaves(1, buds, spans, prune_features=has_many_features)
    # Most leaves hold a single segment. These need no feature sampling or aggregation, so finish them together.
    buds, spans = filter_segments(buds, spans, spans.end - spans.start > 1)
    order = np.argsort(spans.start)
    buds, spans = buds.take(order), spans.take(order)._replace(
        bud=np.arange(len(order))
    )
    while len(spans.bud):
        buds, spans = split_leaves(buds, spans, bin_totals.lone_histograms(spans))
        buds, spans = filter_segments(buds, spans, spans.end - spans.start > 1)
    return ensemble
