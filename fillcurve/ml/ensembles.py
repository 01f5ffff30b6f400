"""Random forests and gradient boosting. Tree size grows with the row count, so no single process holds the trees.

Fitting writes the subtrees to a table. Validation stores no trees: held-out rows are sent to the tasks that grow
the subtrees, and only their predictions are returned.
"""

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.segments import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
)
from fillcurve.ml.blocks import (
    GROUP_BLOCK_SCHEMA,
    serialize_blocks_by_key,
    deserialize_blocks,
    iter_block_tables,
)
from fillcurve.ml.model import LEAF, Model, Tree
from fillcurve.ml.splitting import BinMatrix, splitmix64_hash
from fillcurve.ml.training_set import (
    OUT_OF_FOLD_SCHEMA,
    FitSpec,
    TrainingSet,
    get_fit_folds,
    get_fit_groups,
    get_group_rows,
    get_fit_param_values,
)
from fillcurve.ml.trees import (
    Subtree,
    TaskResult,
    TreeSample,
    TreeSpecs,
    grow_top_levels,
)
from fillcurve.session import materialize, create_small_df
from fillcurve.sources.model_rows import (
    PART_SCHEMA,
    encode_parts,
    models_to_df,
    append_tree_parts,
)

RESULTS_PER_TASK = 1_000_000

_MAX_RETAINED_STAGES = 10
# Sentinel group ID for the blocks of a boosting stage that hold tree parts.
_TREE_PARTS_MARKER = -1
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_FAST_PATH_STEPS = 4


def unscale_tree(
    tree: Tree, bin_edges: np.ndarray, label_min: float, label_range: float
) -> Tree:
    """Convert a tree trained on bins and scaled labels back to the original feature and label units."""
    value = np.where(
        tree.feature == LEAF,
        label_min + label_range * tree.value,
        bin_edges[tree.feature, tree.value.astype(int)],
    )
    return Tree(tree.feature, value, tree.children, tree.gains * label_range**2)


def _init_tree_specs(
    training: TrainingSet,
    fits: Sequence[FitSpec],
    fit_ids: np.ndarray,
    position: np.ndarray | int,
) -> TreeSpecs:
    """Build one tree spec per entry in ``fit_ids``, with a random key derived from the seed and ensemble position."""
    seed, max_depth, max_features = (
        get_fit_param_values(fits, name)[fit_ids]
        for name in ("seed", "max_depth", "max_features")
    )
    random_keys = splitmix64_hash((seed << 20) + position)
    return TreeSpecs(
        get_fit_groups(fits)[fit_ids],
        training.sizes(fits)[fit_ids],
        random_keys,
        max_depth,
        max_features,
    )


def _poisson_inverse_cdf(uniforms: np.ndarray) -> np.ndarray:
    """Map uniform values in [0, 1] to Poisson(1) counts. Only the rare tail values need a search of the full CDF."""
    counts = sum(
        (uniforms > threshold).view(np.int8)
        for threshold in _POISSON_CDF[:_POISSON_FAST_PATH_STEPS]
    )
    tail_idx = np.flatnonzero(counts == _POISSON_FAST_PATH_STEPS)
    counts[tail_idx] = np.searchsorted(_POISSON_CDF, uniforms.take(tail_idx))
    return counts


class _RandomForestTrainer:
    """Tree specs and sampling for all fits, ordered by fit. Each tree trains on its own bootstrap sample."""

    def __init__(self, training: TrainingSet, fits: Sequence[FitSpec]) -> None:
        self.sizes = get_fit_param_values(fits, "n_trees")
        self.fit, self.position = lengths_to_segment_ids(self.sizes), concat_ranges(
            0, self.sizes
        )
        self.seedlings, self._fold = (
            _init_tree_specs(training, fits, self.fit, self.position),
            get_fit_folds(fits)[self.fit],
        )
        self._scale = training.scale

    def resample(
        self, rows: pa.Table, _: BinMatrix
    ) -> Callable[[np.ndarray], TreeSample]:
        """Return a Poisson bootstrap sampler. Counts come from a hash of the row ID, so they match across tasks."""
        hashes = splitmix64_hash(rows["row_id"].to_numpy())
        folds = rows["fold"].to_numpy()
        targets = self._scale.targets(rows)

        def sample_rows(tree_ids: np.ndarray) -> TreeSample:
            row_idx, tree_idx = get_group_rows(rows, self.seedlings.group[tree_ids])
            row_tree_ids = tree_ids if len(tree_ids) == 1 else tree_ids.take(tree_idx)
            row_selector = (
                slice(None)
                if len(tree_ids) == 1 and len(row_idx) == len(rows)
                else row_idx
            )
            uniforms = (
                splitmix64_hash(
                    hashes[row_selector] ^ self.seedlings.key.take(row_tree_ids)
                )
                * 2.0**-64
            )
            is_held_out = folds[row_selector] == self._fold.take(row_tree_ids)
            selected = np.flatnonzero((uniforms > _POISSON_CDF[0]) | is_held_out)
            row_idx = row_idx.take(selected)
            counts = _poisson_inverse_cdf(uniforms.take(selected)) * ~is_held_out.take(
                selected
            )
            tree_idx = (
                np.repeat(tree_ids, len(row_idx))
                if len(tree_ids) == 1
                else row_tree_ids.take(selected)
            )
            return TreeSample(
                row_idx, tree_idx, targets.take(row_idx), counts.astype(float)
            )

        return sample_rows


def fit_forests(training: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    """Train a random forest (an average of fully grown trees) for each fit and return the model rows."""
    (binned_df, bin_edges), (label_min, label_range), trainer = (
        training.binned(),
        training.scale,
        _RandomForestTrainer(training, fits),
    )

    def encode_subtrees(subtrees: list[Subtree]) -> pa.Table:
        parts = []
        for tree_id, leaf, open_leaves, nodes in subtrees:
            fit_id = trainer.fit[tree_id]
            group = trainer.seedlings.group[tree_id]
            nodes = unscale_tree(
                nodes, bin_edges[group], label_min[group], label_range[group]
            )
            parts.append(
                (
                    fit_id,
                    trainer.position[tree_id],
                    leaf,
                    open_leaves,
                    1 / trainer.sizes[fit_id],
                    nodes,
                )
            )
        return encode_parts(parts)

    top_levels = grow_top_levels(binned_df, trainer.seedlings, trainer.resample)
    subtrees_df = top_levels.finish(
        binned_df,
        lambda task_result: encode_subtrees(task_result.branches()),
        PART_SCHEMA,
    )
    parts_df = training.spark.createDataFrame(
        encode_subtrees(top_levels.branches()), PART_SCHEMA
    ).union(subtrees_df)
    return append_tree_parts(
        models_to_df(training.spark, dict.fromkeys(range(len(fits)), Model("RF"))),
        parts_df,
        "RF",
    )


def validate_forests(
    training: TrainingSet, fits: Sequence[FitSpec], sizes: Sequence[int]
) -> DataFrame:
    """Return out-of-fold predictions from the first n trees of each fit, for each n in ``sizes``."""
    binned_df, (label_min, label_range), trainer = (
        training.binned().rows,
        training.scale,
        _RandomForestTrainer(training, fits),
    )
    size_tiers = np.array(sizes)[np.searchsorted(sizes, trainer.position, side="right")]
    # Each fit gets a contiguous range with one slot per expected prediction. Each task aggregates a range of slots.
    slot_counts = np.maximum(
        training.counts[get_fit_groups(fits), get_fit_folds(fits)] * trainer.sizes, 1
    )
    slot_offsets = lengths_to_offsets(slot_counts)
    slots_per_task = RESULTS_PER_TASK

    def sum_by_key(results: pa.Table) -> pa.Table:
        keys = results.column_names[:-2]
        aggregations = [(name, "sum") for name in results.column_names[-2:]]
        return (
            results.group_by(keys, use_threads=False)
            .aggregate(aggregations)
            .rename_columns(results.column_names)
        )

    def pre_aggregate_predictions(task_result: TaskResult) -> pa.Table:
        held_out_idx = np.flatnonzero(task_result.sample.weight == 0)
        tree_ids = task_result.sample.tree[held_out_idx]
        groups = trainer.seedlings.group[tree_ids]
        scored_rows = task_result.rows.select(["row_id", "label"])
        scored_rows = scored_rows.take(task_result.sample.row[held_out_idx])
        keys = {
            "fit": trainer.fit[tree_ids],
            "row_id": scored_rows["row_id"],
            "label": scored_rows["label"],
            "tier": size_tiers[tree_ids],
        }
        predictions = label_min[groups] + label_range[groups] * task_result.results(
            held_out_idx
        )
        results = pa.table(
            {**keys, "result_sum": predictions, "result_count": np.ones_like(tree_ids)}
        )
        if len(tree_ids) and tree_ids[0] != tree_ids[-1]:
            results = sum_by_key(results)
        fit_ids = results["fit"].to_numpy()
        hashes = (splitmix64_hash(results["row_id"].to_numpy()) >> 1).view(np.int64)
        task_ids = (
            (slot_offsets.take(fit_ids) + hashes % slot_counts.take(fit_ids))
            // slots_per_task
        ).astype(np.int32)
        order = np.argsort(
            task_ids.astype(np.min_scalar_type(task_ids.max(initial=0))), kind="stable"
        )
        return pa.table(
            serialize_blocks_by_key(results.take(order), "task", task_ids.take(order))
        )

    def mean_prediction_sql(n_trees: int) -> str:
        return " / ".join(
            f"sum(result_{stat}) FILTER (WHERE tier <= {n_trees})"
            for stat in ("sum", "count")
        )

    schema = "fit long, row_id long, label double, tier long, result_sum double, result_count long"
    means_sql = ", ".join(
        f"({n_trees}L AS n_trees, label, {mean_prediction_sql(n_trees)} AS y_pred)"
        for n_trees in sizes
    )
    return (
        grow_top_levels(binned_df, trainer.seedlings, trainer.resample)
        .finish(
            binned_df,
            pre_aggregate_predictions,
            "task int, block binary",
            all_rows=True,
        )
        .repartitionById(math.ceil(slot_offsets[-1] / slots_per_task), "task")
        .groupBy("task")
        .applyInArrow(
            lambda blocks: sum_by_key(deserialize_blocks(blocks["block"])), schema
        )
        .groupBy("fit", "row_id", "label")
        .agg(F.expr(f"array({means_sql}) AS outputs"))
        .select("fit", F.inline("outputs"))
    )


class _GradientBoostingTrainer:
    """Squared-loss gradient boosting, initialised at the mean. Each fit gets a copy of its rows as a separate group."""

    def __init__(self, training: TrainingSet, fits: Sequence[FitSpec]) -> None:
        self._training, self._fits = training, fits
        self.tops: list[pa.RecordBatch] = []
        self._last_tops: dict[int, Tree] = {}
        fit_records = [(fit_id, fit.group, fit.fold) for fit_id, fit in enumerate(fits)]
        fits_df = F.broadcast(
            create_small_df(
                training.spark, fit_records, "fit long, group long, left_out long"
            )
        )
        scale = training.scale
        blocks_df = training.binned().rows.join(fits_df, "group")

        def iter_fit_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in batches:
                for fit_id, held_out_fold, rows in zip(
                    batch["fit"], batch["left_out"], iter_block_tables([batch])
                ):
                    is_train, passthrough_columns = rows[
                        "fold"
                    ].to_numpy() != held_out_fold.as_py(), (
                        "row_id",
                        "label",
                        "first",
                        "shared",
                    )
                    new_columns = {
                        "group": pa.repeat(fit_id, len(rows)),
                        "seen": is_train,
                        "target": scale.targets(rows),
                    }
                    yield pa.table(
                        new_columns | {name: rows[name] for name in passthrough_columns}
                    )

        def select_train_targets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_fit_tables(batches):
                yield from rows.select(["group", "target"]).filter(
                    rows["seen"]
                ).to_batches()

        def init_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_fit_tables(batches):
                fit_ids = rows["group"].to_numpy()
                yield serialize_blocks_by_key(
                    rows.drop_columns("target").append_column(
                        "predicted", [base_predictions.take(fit_ids)]
                    ),
                    "group",
                    fit_ids,
                )

        # Cast to decimal so that the mean does not depend on summation order.
        mean_target = F.avg(F.col("target").cast("decimal(20, 18)"))
        means_by_fit = dict(
            blocks_df.mapInArrow(select_train_targets, "group long, target double")
            .groupBy("group")
            .agg(mean_target)
            .collect()
        )
        self.starts = base_predictions = np.array(
            [means_by_fit[fit_id] for fit_id in range(len(fits))], float
        )
        self._rows = materialize(
            blocks_df.mapInArrow(init_predictions, GROUP_BLOCK_SCHEMA)
        )

    def stages(self, keep_trees: bool) -> Iterator[DataFrame]:
        """Yield the active fits' blocks with ``predicted`` updated after each stage, plus subtrees if ``keep_trees``."""
        blocks_df = self._rows
        n_trees = get_fit_param_values(self._fits, "n_trees")
        for stage in range(n_trees.max()):
            active_fit_ids = np.flatnonzero(n_trees > stage)
            blocks_df = self._grow(
                blocks_df.filter(F.col("group").isin(active_fit_ids.tolist())),
                active_fit_ids,
                stage,
                keep_trees,
            )
            yield blocks_df

    def _grow(
        self,
        blocks_df: DataFrame,
        active_fit_ids: np.ndarray,
        stage: int,
        keep_trees: bool,
    ) -> DataFrame:
        training = self._training
        learning_rates = get_fit_param_values(self._fits, "learning_rate")[
            active_fit_ids
        ]
        tree_specs = _init_tree_specs(training, self._fits, active_fit_ids, stage)
        bin_edges = training.binned().edges[tree_specs.group]
        label_ranges = training.scale.span[tree_specs.group]
        scale = training.scale._make(
            values[get_fit_groups(self._fits)] for values in training.scale
        )

        def make_residual_sampler(
            rows: pa.Table, _: BinMatrix
        ) -> Callable[[np.ndarray], TreeSample]:
            residuals = scale.targets(rows) - rows["predicted"].to_numpy()
            sample_weights = np.asarray(rows["seen"], float)

            def sample_rows(tree_ids: np.ndarray) -> TreeSample:
                row_idx, tree_idx = get_group_rows(rows, active_fit_ids[tree_ids])
                return TreeSample(
                    row_idx,
                    tree_ids.take(tree_idx),
                    residuals.take(row_idx),
                    sample_weights.take(row_idx),
                )

            return sample_rows

        def encode_subtrees(subtrees: list[Subtree]) -> pa.RecordBatch:
            parts = encode_parts(
                (
                    active_fit_ids[tree_id],
                    stage,
                    leaf,
                    open_leaves,
                    learning_rates[tree_id],
                    unscale_tree(nodes, bin_edges[tree_id], 0, label_ranges[tree_id]),
                )
                for tree_id, leaf, open_leaves, nodes in subtrees
            )
            return serialize_blocks_by_key(
                parts, "group", np.full(len(parts), _TREE_PARTS_MARKER)
            )

        def update_predictions(task_result: TaskResult) -> pa.Table:
            rows = task_result.rows.take(task_result.sample.row)
            predictions = rows["predicted"].to_numpy() + learning_rates[
                task_result.sample.tree
            ] * task_result.results(slice(None))
            rows = rows.drop_columns("predicted").append_column(
                "predicted", [predictions]
            )
            parts = [encode_subtrees(task_result.branches())] if keep_trees else []
            return pa.Table.from_batches(
                [
                    serialize_blocks_by_key(rows, "group", rows["group"].to_numpy()),
                    *parts,
                ]
            )

        # Warm-start from the previous stage: residuals shrink more than they change shape, so top splits tend to repeat.
        warm_start_trees = (
            [self._last_tops[fit_id] for fit_id in active_fit_ids] if stage else []
        )
        top_levels = grow_top_levels(
            blocks_df,
            tree_specs._replace(group=active_fit_ids),
            make_residual_sampler,
            warm_start_trees,
        )
        self._last_tops = {
            fit_id: subtree.nodes
            for fit_id, subtree in zip(active_fit_ids, top_levels.branches())
        }
        if keep_trees:
            self.tops.append(encode_subtrees(top_levels.branches()))
        return materialize(
            top_levels.finish(
                blocks_df, update_predictions, GROUP_BLOCK_SCHEMA, all_rows=True
            )
        )


def fit_gradient_boosters(training: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    """Train gradient-boosted trees for each fit and return the model rows."""

    def deserialize_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for parts in iter_block_tables(batches)
            for batch in parts.to_batches()
        )

    trainer = _GradientBoostingTrainer(training, fits)
    materialized_dfs = []
    pending_dfs = []
    for stage_df in trainer.stages(keep_trees=True):
        pending_dfs.append(stage_df.filter(F.col("group") == _TREE_PARTS_MARKER))
        # Materializing the subtrees separately from the rows lets Spark remove the checkpoints of those stages.
        if len(pending_dfs) == _MAX_RETAINED_STAGES:
            combined_df = functools.reduce(DataFrame.union, pending_dfs).coalesce(
                stage_df.rdd.getNumPartitions()
            )
            materialized_dfs = [*materialized_dfs, materialize(combined_df)]
            pending_dfs = []
    top_levels_df = training.spark.createDataFrame(
        pa.Table.from_batches(trainer.tops), GROUP_BLOCK_SCHEMA
    )
    parts_df = functools.reduce(
        DataFrame.union, materialized_dfs + pending_dfs, top_levels_df
    ).mapInArrow(deserialize_parts, PART_SCHEMA)
    label_min, label_range = (values[get_fit_groups(fits)] for values in training.scale)
    models = {
        fit_id: Model("GB", float(base_prediction))
        for fit_id, base_prediction in enumerate(
            label_min + label_range * trainer.starts
        )
    }
    return append_tree_parts(models_to_df(training.spark, models), parts_df, "GB")


def validate_gradient_boosters(
    training: TrainingSet, fits: Sequence[FitSpec], sizes: Sequence[int]
) -> DataFrame:
    """Return each fit's out-of-fold predictions after n boosting stages, for each n in ``sizes``."""
    label_min, label_range = (values[get_fit_groups(fits)] for values in training.scale)

    def predict_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_trees, rows in zip(
                batch["n_trees"].to_pylist(), iter_block_tables([batch])
            ):
                is_held_out = ~rows["seen"].to_numpy()
                fit_ids, labels, predictions = (
                    rows[name].to_numpy()[is_held_out]
                    for name in ("group", "label", "predicted")
                )
                columns = [
                    fit_ids,
                    np.full(len(fit_ids), n_trees),
                    labels.astype(float),
                    label_min[fit_ids] + label_range[fit_ids] * predictions,
                ]
                yield pa.record_batch(columns, ["fit", "n_trees", "label", "y_pred"])

    stages = enumerate(
        _GradientBoostingTrainer(training, fits).stages(keep_trees=False), 1
    )
    selected_dfs = [
        stage_df.withColumn("n_trees", F.lit(stage))
        for stage, stage_df in stages
        if stage in sizes
    ]
    return functools.reduce(DataFrame.union, selected_dfs).mapInArrow(
        predict_out_of_fold, OUT_OF_FOLD_SCHEMA
    )
