"""AdaBoost.R2 (Drucker, 1997). Trees are shallow, so they are collected to the driver; rows store one weight per fit.

A fit stops early when a tree fits perfectly or its weighted loss reaches 0.5.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.errors import ModelError
from fillcurve.functions.segments import find_run_offsets
from fillcurve.ml.blocks import (
    GROUP_BLOCK_SCHEMA,
    to_fixed_size_column,
    serialize_blocks_by_key,
    iter_block_tables,
)
from fillcurve.ml.ensembles import unscale_tree
from fillcurve.ml.matrices import flat_values
from fillcurve.ml.model import LEAF, Model, Tree, concat_trees, weighted_median
from fillcurve.ml.splitting import (
    NUM_FEATURES,
    BinMatrix,
    to_fixed_point,
    get_fixed_point_unit,
)
from fillcurve.ml.training_set import (
    OUT_OF_FOLD_SCHEMA,
    FitSpec,
    LabelScale,
    TrainingSet,
    get_fit_folds,
    get_fit_groups,
    get_group_rows,
    get_fit_param_values,
)
from fillcurve.ml.trees import TaskResult, TreeSample, TreeSpecs, grow_top_levels
from fillcurve.session import materialize
from fillcurve.sources.model_rows import MAX_LOADED_NODES, models_to_df

LOSS_POWERS = {"linear": 1, "square": 2}

# Errors up to this fraction of the label range are treated as rounding error.
_PERFECT_FIT_TOLERANCE = 1e-9
_STAGES_PER_CHECKPOINT = 5
_VALIDATION_BATCH_SIZE = 2_000
_ERROR_SCHEMA = "tree long, worst double, loss long, weight long"
_NODE_SCHEMA = "feature array<smallint>, value array<double>, children array<int>, gains array<double>"


class _BoostingStage(NamedTuple):
    """One stage's concatenated trees, with each fit's root, estimator weight (``vote``) and reweighting parameters.

    Each sample weight is multiplied by ``scale * exp(vote * (loss(error / worst) - 1))``, where ``worst`` is the
    maximum error. Fits with no tree in this stage have a ``vote`` of 0.
    """

    nodes: Tree
    root: np.ndarray
    vote: np.ndarray
    worst: np.ndarray
    scale: np.ndarray

    def results(
        self,
        matrix: BinMatrix,
        row_ids: np.ndarray,
        run_offsets: np.ndarray,
        run_fit_ids: np.ndarray,
    ) -> np.ndarray:
        """Predict the given rows, scoring each run with the tree of its fit in ``run_fit_ids``."""
        offsets, leaves = matrix.walk(
            self.nodes, row_ids, run_offsets, self.root.take(run_fit_ids)
        )
        return np.repeat(self.nodes.value.take(leaves), np.diff(offsets))


class _SampleWeighter:
    """Computes sample weights by applying ``pending_stages`` to each row's stored weights, one per fit in its group."""

    def __init__(
        self,
        fits: Sequence[FitSpec],
        scale: LabelScale,
        pending_stages: Sequence[_BoostingStage],
    ) -> None:
        self.group = get_fit_groups(fits)
        self._fold = get_fit_folds(fits)
        self._scale = scale
        self._later = pending_stages
        self.power = np.array(
            [LOSS_POWERS[loss] for loss in get_fit_param_values(fits, "loss")]
        )
        self._place_in_group = np.arange(len(fits)) - np.searchsorted(
            self.group, self.group
        )
        self._places = int(self._place_in_group.max()) + 1

    def sampler(
        self, table: pa.Table, matrix: BinMatrix
    ) -> Callable[[np.ndarray], TreeSample]:
        """Return a function that builds the weighted training sample for the given fit indices."""
        targets = self._scale.targets(table)
        folds = table["fold"].to_numpy()
        stored_weights = (
            flat_values(table["weights"]) if "weights" in table.column_names else None
        )

        # Fits that differ only in hyperparameters are consecutive and share the same training rows.
        @functools.lru_cache(maxsize=1)
        def get_training_rows(
            groups: tuple[int, ...], holdout_folds: tuple[int, ...]
        ) -> tuple[np.ndarray, ...]:
            row_ids, fit_positions = get_group_rows(table, np.array(groups))
            if not (
                train_mask := folds.take(row_ids)
                != np.take(holdout_folds, fit_positions)
            ).all():
                row_ids = row_ids[train_mask]
                fit_positions = fit_positions[train_mask]
            return (
                row_ids,
                fit_positions,
                targets.take(row_ids),
                find_run_offsets(fit_positions, matrix.runs.take(row_ids)),
            )

        def build_sample(fits: np.ndarray) -> TreeSample:
            row_ids, fit_positions, target, run_offsets = get_training_rows(
                *(tuple(arr[fits].tolist()) for arr in (self.group, self._fold))
            )
            # For a single fit, NumPy broadcasting avoids copying its parameters for every row.
            row_fit_ids = fits if len(fits) == 1 else fits.take(fit_positions)
            if stored_weights is None:
                sample_weight = np.ones(len(row_ids))
            else:
                sample_weight = stored_weights.take(
                    row_ids * self._places + self._place_in_group.take(row_fit_ids)
                )
            run_fit_ids = fits.take(fit_positions.take(run_offsets[:-1]))
            for stage in self._later:
                error = np.abs(
                    target - stage.results(matrix, row_ids, run_offsets, run_fit_ids)
                )
                loss = self.loss(
                    np.minimum(error / stage.worst.take(row_fit_ids), 1), row_fit_ids
                )
                sample_weight *= stage.scale.take(row_fit_ids) * np.exp(
                    stage.vote.take(row_fit_ids) * (loss - 1)
                )
            return TreeSample(
                row_ids,
                np.broadcast_to(row_fit_ids, len(row_ids)),
                target,
                sample_weight,
            )

        return build_sample

    def loss(self, error: np.ndarray, fit_ids: np.ndarray) -> np.ndarray:
        """Apply each fit's loss function (linear or square) to its errors."""
        is_squared = self.power.take(fit_ids) == 2
        if not is_squared.any():
            return error
        return (
            error * error
            if is_squared.all()
            else np.where(is_squared, error * error, error)
        )

    def stored(self, blocks_df: DataFrame) -> DataFrame:
        """Materialize the blocks with the current sample weights in their ``weights`` column."""

        def update_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_block_tables(batches):
                build_sample = self.sampler(table, BinMatrix(table))
                groups = table["group"].to_numpy()
                weights = np.zeros((len(table), self._places))
                for fit_id in np.flatnonzero(self.group == groups[0]):
                    sample = build_sample(np.array([fit_id]))
                    weights[sample.row, self._place_in_group[fit_id]] = sample.weight
                base_table = table.select(
                    [name for name in table.column_names if name != "weights"]
                )
                yield serialize_blocks_by_key(
                    base_table.append_column("weights", to_fixed_size_column(weights)),
                    "group",
                    groups,
                )

        return materialize(blocks_df.mapInArrow(update_weights, GROUP_BLOCK_SCHEMA))


def _grow(
    blocks_df: DataFrame,
    weighter: _SampleWeighter,
    tree_specs: TreeSpecs,
    active_fits: np.ndarray,
    previous_trees: Sequence[Tree],
) -> tuple[list[Tree], np.ndarray]:
    """Grow one tree per active fit. Return the trees and each one's max training error, weighted loss and total weight.

    A tree grown within a single task is evaluated there. Trees grown from distributed histograms need an extra pass.
    """
    unit = get_fixed_point_unit(tree_specs.rows)

    def make_sampler(
        table: pa.Table, matrix: BinMatrix
    ) -> Callable[[np.ndarray], TreeSample]:
        fit_sampler = weighter.sampler(table, matrix)
        fit_to_tree = np.searchsorted(active_fits, np.arange(active_fits[-1] + 1))

        def build_sample(tree_ids: np.ndarray) -> TreeSample:
            sample = fit_sampler(active_fits[tree_ids])
            row_tree_ids = (
                tree_ids if len(tree_ids) == 1 else fit_to_tree.take(sample.tree)
            )
            return sample._replace(tree=np.broadcast_to(row_tree_ids, len(sample.row)))

        return build_sample

    def compute_error_stats(
        sample: TreeSample, predictions: np.ndarray
    ) -> dict[str, np.ndarray]:
        _, row_tree_ids, target, weight = sample
        error = np.abs(target - predictions.clip(0, 1)) * (weight > 0)
        starts = find_run_offsets(row_tree_ids)[:-1]
        tree_ids = row_tree_ids[:1] if len(starts) == 1 else row_tree_ids
        fixed_point_stats = to_fixed_point(
            np.array(
                [weight * weighter.loss(error, active_fits.take(tree_ids)), weight]
            ),
            unit.take(tree_ids),
        )
        loss, weight = np.add.reduceat(fixed_point_stats, starts, axis=1)
        return {
            "tree": row_tree_ids[starts],
            "worst": np.maximum.reduceat(error, starts),
            "loss": loss,
            "weight": weight,
        }

    def serialize_trees(task_result: TaskResult) -> pa.Table:
        fields = zip(*(subtree.nodes for subtree in task_result.branches()))
        node_columns = {
            name: [array.ravel() for array in arrays]
            for name, arrays in zip(Tree._fields, fields)
        }
        return pa.table(
            compute_error_stats(task_result.sample, task_result.results(slice(None)))
            | node_columns
        )

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(compute_error_stats(*scored))
            for scored in top_levels.results(batches, histogram_tree_ids)
        )

    top_levels = grow_top_levels(blocks_df, tree_specs, make_sampler, previous_trees)
    error_stats = np.empty((len(active_fits), 3))
    trees = [subtree.nodes for subtree in top_levels.branches()]
    histogram_tree_ids = np.delete(np.arange(len(trees)), top_levels.buds.node)
    if len(top_levels.buds.node):
        trees_table = top_levels.finish(
            blocks_df, serialize_trees, f"{_ERROR_SCHEMA}, {_NODE_SCHEMA}"
        ).toArrow()
        for tree_id, *stats, feature, value, children, gains in zip(
            *map(np.asarray, trees_table.columns)
        ):
            trees[tree_id], error_stats[tree_id] = (
                Tree(feature, value, children.reshape(-1, 2), gains),
                stats,
            )
    if len(histogram_tree_ids):
        stats_df = (
            blocks_df.mapInArrow(evaluate_partition, _ERROR_SCHEMA)
            .groupBy("tree")
            .agg(F.max("worst"), F.sum("loss"), F.sum("weight"))
        )
        error_stats[histogram_tree_ids] = [
            stats for _, *stats in sorted(stats_df.collect())
        ]
    # Rounding very small weights can push a leaf mean slightly outside the label range.
    trees = [
        tree._replace(
            value=np.where(tree.feature == LEAF, tree.value.clip(0, 1), tree.value)
        )
        for tree in trees
    ]
    return trees, error_stats.T / [np.ones_like(unit), unit, unit]


def _select_blocks(training: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    return training.binned().rows.filter(
        F.col("group").between(fits[0].group, fits[-1].group)
    )


def _iter_fit_batches(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> Iterator[tuple[int, Sequence[FitSpec]]]:
    """Yield ``(start index, fits)`` batches, sized so that one process can hold their worst-case node count."""
    max_leaves = np.minimum(
        2 ** get_fit_param_values(fits, "max_depth"), training.sizes(fits)
    )
    start, batch_nodes = 0, 0
    for fit_id, max_nodes in enumerate(
        get_fit_param_values(fits, "n_trees") * (2 * max_leaves - 1)
    ):
        if batch_nodes and batch_nodes + max_nodes > MAX_LOADED_NODES:
            yield start, fits[start:fit_id]
            start, batch_nodes = fit_id, 0
        batch_nodes += max_nodes
    yield start, fits[start:]


def _run_boosting(
    training: TrainingSet, fits: Sequence[FitSpec]
) -> Iterator[tuple[_BoostingStage, dict[int, Tree]]]:
    """Run the boosting loop, yielding each stage and the trees it adds, keyed by fit index."""
    blocks_df = _select_blocks(training, fits)
    sizes = training.sizes(fits)
    pending_stages = []
    num_nodes = 0
    max_depths, learning_rates, n_trees = (
        get_fit_param_values(fits, name)
        for name in ("max_depth", "learning_rate", "n_trees")
    )
    active_fits = np.arange(len(fits))
    previous_trees = []
    for iteration in itertools.count(1):
        weighter = _SampleWeighter(fits, training.scale, tuple(pending_stages))
        keys = np.zeros(len(active_fits), np.uint64)
        feature_counts = np.full(len(active_fits), NUM_FEATURES)
        tree_specs = TreeSpecs(
            weighter.group[active_fits],
            sizes[active_fits],
            keys,
            max_depths[active_fits],
            feature_counts,
            weights_count_rows=False,
        )
        trees, (max_error, loss, weight_sums) = _grow(
            blocks_df, weighter, tree_specs, active_fits, previous_trees
        )
        stage_nodes, roots = concat_trees(trees)
        if (num_nodes := num_nodes + len(stage_nodes.value)) > MAX_LOADED_NODES:
            raise ModelError(
                f"AdaBoost has grown over {MAX_LOADED_NODES} nodes; it needs shallower or fewer trees"
            )
        stage = _BoostingStage(
            stage_nodes,
            np.zeros(len(fits), np.int64),
            np.zeros(len(fits)),
            *np.ones((2, len(fits))),
        )
        stage.root[active_fits] = roots

        stage.worst[active_fits] = np.maximum(max_error, _PERFECT_FIT_TOLERANCE)
        loss *= (max_error > _PERFECT_FIT_TOLERANCE) / (
            weight_sums * stage.worst[active_fits] ** weighter.power[active_fits]
        )
        can_boost = (loss > 0) & (loss < 0.5)
        keep_tree = (loss < 0.5) | (iteration == 1)
        stage.vote[active_fits] = keep_tree
        stage.vote[active_fits[can_boost]] = learning_rates[
            active_fits[can_boost]
        ] * np.log(1 / loss[can_boost] - 1)
        # By convexity, the total weight shrinks to at most this fraction, so the rescaled mean weight stays <= 1.
        shrinkage = loss + (1 - loss) * np.exp(-stage.vote[active_fits])
        stage.scale[active_fits] = sizes[active_fits] / (weight_sums * shrinkage)
        accepted = itertools.compress(
            zip(active_fits.tolist(), trees, weight_sums), keep_tree
        )
        yield stage, {
            fit_id: tree._replace(gains=tree.gains / weight_sum)
            for fit_id, tree, weight_sum in accepted
        }

        still_active = can_boost & (n_trees[active_fits] > iteration)
        active_fits = active_fits[still_active]
        previous_trees = list(itertools.compress(trees, still_active))
        pending_stages = [*pending_stages, stage]
        if not len(active_fits):
            return
        if len(pending_stages) == _STAGES_PER_CHECKPOINT:
            blocks_df = _SampleWeighter(fits, training.scale, pending_stages).stored(
                blocks_df
            )
            pending_stages = []


def fit_adaboosters(training: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    """Train an AdaBoost model for each fit and return the model rows."""
    return functools.reduce(
        DataFrame.union,
        [_fit_batch(training, *batch) for batch in _iter_fit_batches(training, fits)],
    )


def _fit_batch(
    training: TrainingSet, fit_offset: int, fits: Sequence[FitSpec]
) -> DataFrame:
    bin_edges, (label_min, label_range) = training.binned().edges, training.scale
    models = {fit_id: Model("AB", trees=[], weights=[]) for fit_id in range(len(fits))}
    for stage, trees in _run_boosting(training, fits):
        for fit_id, tree in trees.items():
            group = fits[fit_id].group
            models[fit_id].trees.append(
                unscale_tree(
                    tree, bin_edges[group], label_min[group], label_range[group]
                )
            )
            models[fit_id].weights.append(stage.vote[fit_id])
    return models_to_df(
        training.spark, {fit_offset + fit_id: model for fit_id, model in models.items()}
    )


def validate_adaboosters(
    training: TrainingSet, fits: Sequence[FitSpec], sizes: Sequence[int]
) -> DataFrame:
    """Return out-of-fold predictions from each fit's first ``n`` trees, for every ``n`` in ``sizes``."""
    prediction_dfs = [
        _validate_batch(training, *batch, sizes)
        for batch in _iter_fit_batches(training, fits)
    ]
    return functools.reduce(DataFrame.union, prediction_dfs)


def _validate_batch(
    training: TrainingSet,
    fit_offset: int,
    fits: Sequence[FitSpec],
    sizes: Sequence[int],
) -> DataFrame:
    stages = [stage for stage, _ in _run_boosting(training, fits)]
    groups, folds, (label_min, label_range) = (
        get_fit_groups(fits),
        get_fit_folds(fits),
        training.scale,
    )
    estimator_weights = np.column_stack([stage.vote for stage in stages])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for table in iter_block_tables(batches)
            for chunk in table.to_batches(_VALIDATION_BATCH_SIZE)
        ):
            row_ids, fit_ids = get_group_rows(batch, groups)
            holdout_mask, matrix = batch["fold"].to_numpy()[row_ids] == folds[
                fit_ids
            ], BinMatrix(batch)
            row_ids, fit_ids = row_ids[holdout_mask], fit_ids[holdout_mask]
            run_offsets = find_run_offsets(fit_ids, matrix.runs.take(row_ids))
            stage_predictions = [
                stage.results(
                    matrix, row_ids, run_offsets, fit_ids.take(run_offsets[:-1])
                )
                for stage in stages
            ]
            for n_trees in sizes:
                median = weighted_median(
                    np.column_stack(stage_predictions[:n_trees]),
                    estimator_weights[fit_ids, :n_trees],
                )
                predictions = (
                    label_min[groups[fit_ids]] + label_range[groups[fit_ids]] * median
                )
                columns = [
                    fit_offset + fit_ids,
                    np.full(len(fit_ids), n_trees),
                    batch["label"].take(row_ids),
                    predictions,
                ]
                yield pa.record_batch(columns, ["fit", "n_trees", "label", "y_pred"])

    return _select_blocks(training, fits).mapInArrow(
        predict_partition, OUT_OF_FOLD_SCHEMA
    )
