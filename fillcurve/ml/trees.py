"""Distributed training of many regression trees at once, based on PLANET (Panda et al., VLDB 2009).

The top of each tree is split level by level using histograms that Spark aggregates over all rows. Once a leaf is small
enough, its rows are shuffled to one task, which grows the subtree locally. The switchover point does not affect the
splits. Subtrees stay in a table, so trees can have one leaf per row at any scale. By contrast, MLlib runs jobs for
every level and keeps whole trees in one process.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillcurve.functions.segments import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    lengths_to_segment_ids,
)
from fillcurve.ml.blocks import (
    BLOCK_ROWS,
    coalesce_tables,
    serialize_blocks_by_key,
    deserialize_blocks,
    iter_block_tables,
)
from fillcurve.ml.model import LEAF, Tree, concat_trees
from fillcurve.ml.splitting import (
    NUM_FEATURES,
    BinMatrix,
    SplittableLeaves,
    TreeEnsemble,
    Histogram,
    LeafRows,
    accumulate_histogram,
    best_splits,
    to_fixed_point,
    get_fixed_point_unit,
    grow_subtrees,
    joined,
    splitmix64_hash,
)
from fillcurve.ml.training_set import BINS

MAX_DEPTH = 30
BRANCH_ROWS = 100_000
MIN_TASK_ROWS, MAX_TASK_ROWS = 40_000, 400_000
BUDS_PER_PASS = 1_024
COLLECTED_HISTOGRAMS = 2_048

_LEAVES_PER_SLICE = 16
_DISTRIBUTED_ROWS = 2**17


class TreeSample(NamedTuple):
    """Training rows sampled for a set of trees, ordered by tree. Rows with weight 0 are for prediction only."""

    row: np.ndarray
    tree: np.ndarray
    target: np.ndarray
    weight: np.ndarray


# Takes rows and their bin matrix, and returns a function that samples those rows for the given tree IDs.
Sampler = Callable[[pa.Table, BinMatrix], Callable[[np.ndarray], TreeSample]]


class TreeSpecs(NamedTuple):
    """The trees to grow, sorted by ``group``; ``rows`` is the group's row count. Weights must average about 1 or less.

    A leaf's total weight determines whether it fits in one task. If ``weights_count_rows`` is false, only roots qualify.
    """

    group: np.ndarray
    rows: np.ndarray
    key: np.ndarray
    max_depth: np.ndarray
    max_features: np.ndarray
    weights_count_rows: bool = True


class Subtree(NamedTuple):
    """Either a tree's top levels, with ``buds`` subtrees still to attach, or the subtree that attaches at ``leaf``."""

    tree: int
    leaf: int | None
    buds: int
    nodes: Tree


class TaskResult(NamedTuple):
    """Output of one task: its rows, their sample, and callables for the sample's predictions and the subtrees."""

    rows: pa.Table
    sample: TreeSample
    results: Callable[[np.ndarray | slice], np.ndarray]
    branches: Callable[[], list[Subtree]]


def grow_top_levels(
    rows: DataFrame, specs: TreeSpecs, sampler: Sampler, hints: Sequence[Tree] = ()
) -> "Tops":
    """Split all trees using cluster-wide histograms until every splittable leaf fits in one task.

    ``hints`` optionally gives the expected top levels of each tree for speculative splitting. Each correct level saves
    a data pass, and hints never affect the chosen splits.
    """
    num_trees = len(specs.group)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    task_rows = int(
        np.clip(specs.rows.sum() // cores + 1, MIN_TASK_ROWS, MAX_TASK_ROWS)
    )
    reader = _SampleReader(
        specs.group,
        lengths_to_offsets(specs.rows)[:-1] // task_rows,
        np.arange(num_trees),
        sampler,
    )
    ensemble = TreeEnsemble(num_trees)
    ensemble.rows[:] = specs.rows
    root_params = specs.max_depth, specs.max_features, get_fixed_point_unit(specs.rows)
    local_leaves = []

    def defer_small_leaves(buds: SplittableLeaves) -> SplittableLeaves:
        buds = buds.take(buds.depth_left > 0)
        fits_in_task = (ensemble.rows[buds.node] <= BRANCH_ROWS) & (
            specs.weights_count_rows | (buds.node < num_trees)
        )
        local_leaves.append(buds.take(fits_in_task))
        return buds.take(~fits_in_task)

    pending = defer_small_leaves(
        SplittableLeaves(np.arange(num_trees), specs.key, *root_params)
    )
    if (
        hints
        and 0 < sum(len(hints[tree].value) for tree in pending.node) <= BUDS_PER_PASS
    ):
        pending = _apply_speculative_splits(
            rows,
            reader,
            ensemble,
            pending,
            [hints[tree] for tree in pending.node],
            defer_small_leaves,
        )
    while len(pending.node):
        # A pass routes all rows through every tree involved, so batch the leaves by tree to touch as few as possible.
        pending = pending.take(np.argsort(ensemble.owner[pending.node], kind="stable"))
        batch, pending = pending.take(slice(BUDS_PER_PASS)), pending.take(
            slice(BUDS_PER_PASS, None)
        )
        cells = _sum_cells(
            rows,
            reader,
            ensemble.nodes,
            np.unique(ensemble.owner[batch.node]),
            batch.node,
            batch.unit,
        )
        pending = joined([defer_small_leaves(_split(ensemble, batch, cells)), pending])
    if len(ensemble.value) > num_trees:
        # Leaf sizes count only training rows and are skewed; two tasks per core keeps idle time low.
        task_rows = min(
            task_rows,
            max(
                int(ensemble.rows[ensemble.feature == LEAF].sum()) // (2 * cores),
                MIN_TASK_ROWS,
            ),
        )
    return Tops(reader, ensemble, joined(local_leaves), task_rows)


@dataclass(frozen=True)
class _SampleReader:
    """Draws per-tree samples from rows. Trees are batched into bundles whose samples fit in memory together."""

    group: np.ndarray
    bundle: np.ndarray
    root: np.ndarray
    sampler: Sampler

    def parts(
        self,
        batches: Iterator[pa.RecordBatch],
        trees: np.ndarray,
        rows: int = BLOCK_ROWS // 2,
    ) -> Iterator[tuple[pa.Table, BinMatrix]]:
        """Yield chunks of about ``rows`` rows, with their bin matrices, from the blocks of the given trees' groups."""
        filtered_batches = (
            batch.filter(np.isin(batch["group"].to_numpy(), self.group[trees]))
            for batch in batches
        )
        return (
            (chunk, BinMatrix(chunk))
            for chunk in coalesce_tables(iter_block_tables(filtered_batches), rows)
        )

    def stretches(
        self, rows: pa.Table, matrix: BinMatrix, nodes: Tree, trees: np.ndarray
    ) -> Iterator[tuple[TreeSample, np.ndarray, np.ndarray]]:
        """Yield each bundle's sample, run offsets and leaf per run, for the ``trees`` whose group is in ``rows``."""
        trees = trees[np.isin(self.group[trees], rows["group"].unique())]
        draw_sample = self.sampler(rows, matrix)
        for start, end in itertools.pairwise(find_run_offsets(self.bundle[trees])):
            sample = draw_sample(trees[start:end])
            runs = find_run_offsets(sample.tree, matrix.runs.take(sample.row))
            yield sample, *matrix.walk(
                nodes, sample.row, runs, self.root[sample.tree[runs[:-1]]]
            )

    def samples(
        self, rows: pa.Table, matrix: BinMatrix, nodes: Tree, trees: np.ndarray
    ) -> Iterator[tuple[TreeSample, np.ndarray]]:
        """Like ``stretches``, but expand the runs to one leaf per sampled row."""
        for sample, offsets, leaves in self.stretches(rows, matrix, nodes, trees):
            yield sample, np.repeat(leaves, np.diff(offsets))


def _select_leaf_rows(
    sample: TreeSample,
    leaves: np.ndarray,
    buds: np.ndarray,
    units: np.ndarray,
    nodes: int,
) -> tuple[LeafRows, np.ndarray]:
    """Return the positive-weight rows in the leaves ``buds``, and each sampled row's index into ``buds`` (or -1)."""
    leaf_index_by_node = np.full(nodes, -1)
    leaf_index_by_node[buds] = np.arange(len(buds))
    leaf_indices = leaf_index_by_node.take(leaves)
    unit = np.append(units, 0).take(leaf_indices)
    sums = to_fixed_point(sample.weight, unit), to_fixed_point(
        sample.weight * sample.target, unit
    )
    leaf_rows = LeafRows(sample.row, leaf_indices, *sums)
    has_weight = sums[0] > 0
    return (
        leaf_rows if has_weight.all() else leaf_rows.take(np.flatnonzero(has_weight))
    ), leaf_indices


def _sum_cells(
    rows: DataFrame,
    reader: _SampleReader,
    nodes: Tree,
    trees: np.ndarray,
    buds: np.ndarray,
    units: np.ndarray,
) -> np.ndarray:
    """Aggregate histograms of weights and weighted targets over all rows, by leaf in ``buds``, feature and bin.

    If there are many per-task histograms, Spark merges them before they are collected to the driver.
    """
    shape = (2, len(buds), NUM_FEATURES, BINS)
    step = _LEAVES_PER_SLICE
    schema = "start int, cells binary"
    leaf_index_by_node = np.full(len(nodes.value), -1)
    leaf_index_by_node[buds] = np.arange(len(buds))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(shape, np.int64)
        for chunk, matrix in reader.parts(batches, trees):
            for (row, _, target, weight), offsets, leaves in reader.stretches(
                chunk, matrix, nodes, trees
            ):
                leaf_indices = leaf_index_by_node.take(leaves)
                lengths = np.diff(offsets)
                if not (is_selected := leaf_indices >= 0).all():
                    leaf_indices = leaf_indices[is_selected]
                    lengths = lengths[is_selected]
                    indices = concat_ranges(offsets[:-1][is_selected], lengths)
                    row = row.take(indices)
                    target = target.take(indices)
                    weight = weight.take(indices)
                unit = (
                    np.repeat(units.take(leaf_indices), lengths)
                    if np.ptp(units)
                    else units[0]
                )
                sums = to_fixed_point(weight, unit), to_fixed_point(
                    weight * target, unit
                )
                accumulate_histogram(
                    cells.reshape(2, -1),
                    matrix,
                    row,
                    lengths_to_offsets(lengths),
                    leaf_indices,
                    sums,
                )
        for start in range(0, len(buds), step):
            if (slice_cells := cells[:, start : start + step]).any():
                yield pa.record_batch(
                    {
                        "start": pa.array([start], pa.int32()),
                        "cells": [slice_cells.tobytes()],
                    }
                )

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slice_cells = sum(
            np.frombuffer(cells.as_py(), np.int64)
            for batch in batches
            for cells in batch["cells"]
        )
        yield pa.record_batch(
            {"start": pa.repeat(key[0], 1), "cells": [slice_cells.tobytes()]}
        )

    slices = rows.mapInArrow(sum_partition, schema)
    total = np.zeros(shape, np.int64)
    if rows.rdd.getNumPartitions() * len(buds) > COLLECTED_HISTOGRAMS:
        slices = slices.groupBy("start").applyInArrow(sum_slice, schema)
    for start, cells in slices.collect():
        total[:, start : start + step] += np.frombuffer(cells, np.int64).reshape(
            2, -1, NUM_FEATURES, BINS
        )
    return total


def _split(
    ensemble: TreeEnsemble, buds: SplittableLeaves, cells: np.ndarray
) -> SplittableLeaves:
    """Split the leaves in ``buds`` using their histograms, and return the new leaves."""
    (weight, total), is_nonempty = cells[:, :, 0].sum(axis=2), cells[0] > 0
    ensemble.value[buds.node[weight > 0]] = total[weight > 0] / weight[weight > 0]
    candidates = np.flatnonzero(
        is_nonempty & buds.draw(is_nonempty.sum(axis=2) > 1)[:, :, None]
    )
    return ensemble.split(
        buds,
        best_splits(
            Histogram(candidates, *(sums.take(candidates) for sums in cells)), buds
        ),
    )


def _apply_speculative_splits(
    rows: DataFrame,
    reader: _SampleReader,
    ensemble: TreeEnsemble,
    roots: SplittableLeaves,
    hints: list[Tree],
    defer_small_leaves: Callable[[SplittableLeaves], SplittableLeaves],
) -> SplittableLeaves:
    """Aggregate histograms for all hint nodes in one pass, then split for as long as the trees match the hints.

    Return the leaves that still need distributed splitting.
    """
    (hint_nodes, hint_ids), root = concat_trees(hints), reader.root.copy()
    root[roots.node] = hint_ids
    units = np.repeat(roots.unit, [len(hint.value) for hint in hints])
    cells = _sum_cells(
        rows,
        replace(reader, root=root),
        hint_nodes,
        roots.node,
        np.arange(len(units)),
        units,
    )
    for node in np.flatnonzero(hint_nodes.feature != LEAF)[::-1]:
        cells[:, node] = cells[:, hint_nodes.children[node]].sum(axis=1)

    leaves, unmatched = roots, []
    while len(leaves.node):
        children = defer_small_leaves(_split(ensemble, leaves, cells[:, hint_ids]))
        feature = hint_nodes.feature[hint_ids]
        matches_hint = (feature != LEAF) & (ensemble.feature[leaves.node] == feature)
        matches_hint &= ensemble.value[leaves.node] == hint_nodes.value[hint_ids]
        hint_id_by_node = np.full(len(ensemble.value), -1)
        hint_id_by_node[ensemble.children[leaves.node[matches_hint]]] = (
            hint_nodes.children[hint_ids[matches_hint]]
        )
        hint_ids = hint_id_by_node[children.node]
        unmatched.append(children.take(hint_ids < 0))
        leaves = children.take(hint_ids >= 0)
        hint_ids = hint_ids[hint_ids >= 0]
    return joined(unmatched)


class Tops:
    """The top levels of the trees, and the partitioning of their leaves' rows across the tasks that grow the subtrees.

    Leaves are assigned consecutive slots, one per row, and each task covers ``task_rows`` slots. All rows of a
    splittable leaf go to the task of its first slot. A terminal leaf can be arbitrarily large, so its rows are
    hash-distributed over all its slots.
    """

    def __init__(
        self,
        reader: _SampleReader,
        ensemble: TreeEnsemble,
        buds: SplittableLeaves,
        task_rows: int,
    ) -> None:
        self._reader = reader
        self._grove = ensemble
        self.buds = buds
        self._task_rows = task_rows
        ensemble.value[buds.node] = 0
        leaves = np.flatnonzero(ensemble.feature == LEAF)
        leaves = leaves[np.argsort(ensemble.owner[leaves], kind="stable")]
        # A tree that is just a splittable root needs only one slot, since its bundle already fits in one task.
        is_splittable_root = np.isin(leaves, buds.node) & (leaves < len(reader.group))
        slot_counts = np.where(
            is_splittable_root, 1, np.maximum(np.ceil(ensemble.rows[leaves]), 1)
        ).astype(np.int64)
        self._all_whole = is_splittable_root.all()
        offsets = lengths_to_offsets(slot_counts)
        bounds = find_run_offsets(reader.bundle[ensemble.owner[leaves]])
        task_counts = -(-np.diff(offsets[bounds]) // task_rows)
        bundle = lengths_to_segment_ids(np.diff(bounds))
        self._place, self._spread = np.zeros((2, len(ensemble.value)), np.int64)
        self._place[leaves] = (
            offsets[:-1]
            - offsets[bounds][bundle]
            + lengths_to_offsets(task_counts)[bundle] * task_rows
        )
        self._spread[leaves] = np.where(np.isin(leaves, buds.node), 1, slot_counts)
        self._bundle_of_task = np.repeat(
            reader.bundle[ensemble.owner[leaves[bounds[:-1]]]], task_counts
        )

    def branches(self) -> list[Subtree]:
        """Return the top levels of every tree. Leaves where a subtree will attach have value 0."""
        trees = self._grove.trees()
        subtree_counts = np.bincount(
            self._grove.owner[self.buds.node], minlength=len(trees)
        ).tolist()
        return [
            Subtree(tree_id, None, subtree_counts[tree_id], tree)
            for tree_id, tree in enumerate(trees)
        ]

    def results(
        self, batches: Iterator[pa.RecordBatch], trees: np.ndarray
    ) -> Iterator[tuple[TreeSample, np.ndarray]]:
        """Yield samples from a task's blocks with their predictions, for ``trees`` that have no splittable leaves."""
        for chunk, matrix in self._reader.parts(batches, trees):
            for sample, offsets, leaves in self._reader.stretches(
                chunk, matrix, self._grove.nodes, trees
            ):
                yield sample, np.repeat(
                    self._grove.value.take(leaves), np.diff(offsets)
                )

    def finish(
        self,
        rows: DataFrame,
        build_output: Callable[[TaskResult], pa.Table],
        schema: str,
        all_rows: bool = False,
    ) -> DataFrame:
        """Grow the subtrees, and return the tables that ``build_output`` produces from each task's result.

        With ``all_rows``, rows in terminal leaves of the top levels are also shuffled to tasks for prediction.
        """

        def run_task(blocks: pa.Table) -> pa.Table:
            return build_output(
                self._grow(
                    blocks["task"][0].as_py(), deserialize_blocks(blocks["block"])
                )
            )

        blocks = (
            self._dealt_by_group(rows)
            if self._all_whole
            else self._dealt_by_leaf(rows, all_rows)
        )
        return (
            blocks.repartitionById(len(self._bundle_of_task), "task")
            .groupBy("task")
            .applyInArrow(run_task, schema)
        )

    def _dealt_by_group(self, rows: DataFrame) -> DataFrame:
        """Assign rows to tasks by group alone, which is valid only while no tree has been split."""
        groups = self._reader.group
        tasks = self._place // self._task_rows
        spans = itertools.pairwise(find_run_offsets(groups))
        map_entries = ", ".join(
            f"{groups[start]}L, sequence({tasks[start]}, {tasks[end - 1]})"
            for start, end in spans
        )
        return rows.selectExpr(
            "*", f"explode(try_element_at(map({map_entries}), group)) AS task"
        )

    def _dealt_by_leaf(self, rows: DataFrame, all_rows: bool) -> DataFrame:
        nodes = self._grove.nodes
        trees = np.arange(len(self._reader.group))
        is_selected = np.isin(np.arange(len(nodes.value)), self.buds.node) | all_rows

        def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, matrix in self._reader.parts(batches, trees, _DISTRIBUTED_ROWS):
                for sample, leaves in self._reader.samples(chunk, matrix, nodes, trees):
                    keys = np.sort(
                        (self._tasks(chunk, sample, leaves) * len(chunk) + sample.row)[
                            is_selected[leaves]
                        ]
                    )
                    task, row = np.divmod(keys[find_run_offsets(keys)[:-1]], len(chunk))
                    yield serialize_blocks_by_key(
                        chunk.take(row), "task", task.astype(np.int32)
                    )

        return rows.mapInArrow(assign_tasks, "task int, block binary")

    def _tasks(
        self, rows: pa.Table, sample: TreeSample, leaves: np.ndarray
    ) -> np.ndarray:
        slots = self._place.take(leaves)
        salted_rows = np.flatnonzero((self._spread > 1).take(leaves))
        hashes = (
            splitmix64_hash(
                rows["row_id"].to_numpy().take(sample.row.take(salted_rows))
            )
            >> 1
        ).view(np.int64)
        slots[salted_rows] += hashes % self._spread.take(leaves.take(salted_rows))
        return slots // self._task_rows

    def _grow(self, task: int, rows: pa.Table) -> TaskResult:
        top_levels, matrix = self._grove, BinMatrix(rows)
        trees = np.flatnonzero(self._reader.bundle == self._bundle_of_task[task])
        ((sample, leaves),) = self._reader.samples(
            rows, matrix, top_levels.nodes, trees
        )
        if not (in_task := self._tasks(rows, sample, leaves) == task).all():
            sample, leaves = (
                TreeSample(*(field[in_task] for field in sample)),
                leaves[in_task],
            )
        roots = self.buds.take(self._place[self.buds.node] // self._task_rows == task)
        leaf_rows, subtree_ids = _select_leaf_rows(
            sample, leaves, roots.node, roots.unit, len(top_levels.value)
        )
        subtrees = grow_subtrees(matrix, leaf_rows, roots)

        def predict(selection: np.ndarray | slice) -> np.ndarray:
            predictions = top_levels.value[leaves[selection]]
            in_subtree = subtree_ids[selection] >= 0
            row = sample.row[selection][in_subtree]
            root = subtree_ids[selection][in_subtree]
            runs = find_run_offsets(root, matrix.runs.take(row))
            offsets, subtree_leaves = matrix.walk(
                subtrees.nodes, row, runs, root[runs[:-1]]
            )
            predictions[in_subtree] = np.repeat(
                subtrees.value.take(subtree_leaves), np.diff(offsets)
            )
            return predictions

        def get_subtrees() -> list[Subtree]:
            positions = zip(
                top_levels.owner[roots.node].tolist(),
                top_levels.places()[roots.node].tolist(),
            )
            return [
                Subtree(tree, leaf, 0, nodes)
                for (tree, leaf), nodes in zip(positions, subtrees.trees())
            ]

        return TaskResult(rows, sample, predict, get_subtrees)
