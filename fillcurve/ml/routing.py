"""Distributed scoring from a model table, for models that are too large or too numerous to broadcast.

Rows are salted into task-sized buckets and cogrouped with the model for their key. For a large model, only the top
levels of its trees are scored at that stage. Its branches are grouped into task-sized packs, each row is shuffled to
the packs it needs, and the partial predictions are merged back into its source bucket. A row is shuffled once per tree,
so rows from the same interval are sent together in compressed blocks, with each feature encoded as its rank among the
model's thresholds. Trees trained on binned features have few distinct thresholds.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from fillcurve.functions.segments import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    lengths_to_segment_ids,
)
from fillcurve.ml.blocks import (
    to_fixed_size_column,
    serialize_block,
    serialize_blocks_by_key,
    deserialize_blocks,
    iter_block_tables,
)
from fillcurve.ml.matrices import feature_array, to_feature_matrix, flat_values
from fillcurve.ml.model import LEAF, Tree, concat_trees, find_order_size_runs
from fillcurve.operators.lookups import broadcast_if_small, join_lookup
from fillcurve.schema import FEATURES, TRAILING_FEATURE_NAMES, quoted
from fillcurve.session import materialize
from fillcurve.sources.model_rows import decode_model, decode_trees

NODES_PER_TASK = 2_000_000
ROWS_PER_TASK = 50_000
VISITING_BYTES_PER_TASK = 64 * 2**20

_PART_KEY = ("_owner", "tree", "leaf")
# Identifies a block's source bucket. A block with a null tree holds that bucket's original rows.
_ORIGIN_KEY = ("_home_owner", "_home_piece")
_BLOCK_SCHEMA = "_home_owner long, _home_piece long, tree int, block binary"


def predict_from_table(
    features: DataFrame,
    saved: DataFrame,
    keys: Sequence[str] = (),
    nodes_per_task: int = NODES_PER_TASK,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Append model_kind and y_pred from the single model in ``saved`` matching a row's keys, or nulls if unmatched."""
    model_key = F.struct(F.lit(0).alias("all"), *keys).alias("_owner")
    saved = saved.select(model_key, *saved.drop(*keys, "gains").columns)
    packs = materialize(_assign_branch_packs(saved, nodes_per_task))
    saved = join_lookup(saved, packs, _PART_KEY, ["tree"], "left")
    top_parts = saved.withColumn("trees", F.expr("if(_pack IS NULL, trees, array())"))
    rows, bucket_counts = _with_salt(features.select("*", model_key), rows_per_task)
    schema = f"{features.schema.toDDL()}, model_kind string, y_pred double"
    if packs.isEmpty():
        return _cogroup_with_model_parts(
            rows, top_parts, ["_owner"], bucket_counts
        ).applyInArrow(_predict_unsplit_model, schema)

    branch_parts = saved.where("_pack IS NOT NULL")
    thresholds = materialize(_cuts(branch_parts))
    top_parts = top_parts.unionByName(thresholds, allowMissingColumns=True)
    routed = materialize(
        _cogroup_with_model_parts(
            rows, top_parts, ["_owner"], bucket_counts
        ).applyInArrow(_predict_and_route, f"{_BLOCK_SCHEMA}, _pack long")
    )

    branch_parts = join_lookup(
        branch_parts, thresholds.join(bucket_counts, "_owner"), ["_owner"], ["tree"]
    )
    pack_key = ["_home_owner", "_pack"]
    branches = branch_parts.select(*pack_key, "_branch", "trees", "_cuts").mapInArrow(
        _encode_branches, "_home_owner long, _pack long, _branch long, block binary"
    )
    branch_inputs = routed.where("tree IS NOT NULL").withColumn(
        "_lot", F.xxhash64("_home_piece", "tree")
    )
    num_buckets = F.ceil(F.sum(F.length("block")) / VISITING_BYTES_PER_TASK).alias(
        "_pieces"
    )
    cogrouped = _cogroup_with_model_parts(
        branch_inputs,
        branches,
        pack_key,
        broadcast_if_small(branch_inputs.groupBy(*pack_key).agg(num_buckets)),
    )
    partial_preds = (
        routed.where("tree IS NULL")
        .drop("_pack")
        .union(cogrouped.applyInArrow(_predict_branch_pack, _BLOCK_SCHEMA))
    )
    return (
        partial_preds.repartition(_tasks(bucket_counts), *_ORIGIN_KEY)
        .groupBy(*_ORIGIN_KEY)
        .applyInArrow(_merge_partial_predictions, schema)
    )


def _assign_branch_packs(saved: DataFrame, nodes_per_task: int) -> DataFrame:
    """Assign a ``_pack`` and a ``_branch`` ID to every branch of a model that is too large for one task."""
    model_window = Window.partitionBy("_owner")
    return (
        saved.selectExpr(*_PART_KEY, "nodes")
        .withColumn("total", F.sum("nodes").over(model_window))
        .withColumn(
            "_branch", F.sum("nodes").over(model_window.orderBy("tree", "leaf"))
        )
        .where(f"total > {nodes_per_task} AND leaf IS NOT NULL")
        .selectExpr(*_PART_KEY, "_branch", f"_branch DIV {nodes_per_task} AS _pack")
    )


def _cuts(branches: DataFrame) -> DataFrame:
    """Collect the distinct (feature, threshold) pairs in each model's branches."""
    nodes = branches.selectExpr("_owner", "inline(get(trees, 0).nodes)").select(
        "_owner", "feature", "threshold"
    )
    return (
        nodes.distinct()
        .groupBy("_owner")
        .agg(F.collect_list(F.struct("feature", "threshold")).alias("_cuts"))
    )


def _with_salt(rows: DataFrame, rows_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a bucketing salt (``_lot``), and each model key's ID and bucket count (``_pieces``).

    Rows with the same trailing features share a salt, unless there are enough of them to skew a bucket.
    """
    row_salt = F.xxhash64(*map(quoted, rows.columns))
    key = ["_owner", "_lot"]
    rows = rows.select(
        "*", feature_array(), F.xxhash64(*TRAILING_FEATURE_NAMES).alias("_lot")
    )
    row_counts = materialize(rows.groupBy(*key).agg(F.count("*").alias("_rows")))
    bucket_counts = row_counts.groupBy("_owner").agg(
        F.ceil(F.sum("_rows") / rows_per_task).alias("_pieces")
    )
    skewed_keys = broadcast_if_small(
        row_counts.where(F.col("_rows") > rows_per_task // 10)
    )
    rows = (
        rows.join(skewed_keys, key, "left")
        .withColumn("_lot", F.nvl2("_rows", row_salt, F.col("_lot")))
        .drop("_rows")
    )
    return rows, broadcast_if_small(
        bucket_counts.withColumn("_home_owner", F.monotonically_increasing_id())
    )


def _tasks(bucket_counts: DataFrame, per_key: int = 0) -> int:
    # Tree traversal costs far more per row than shuffling, so set the partition count explicitly instead of by bytes.
    cores = bucket_counts.sparkSession.sparkContext.defaultParallelism
    return 2 * cores + (
        bucket_counts.selectExpr(f"sum(_pieces - 1 + {per_key})").first()[0] or 0
    )


def _cogroup_with_model_parts(
    rows: DataFrame,
    model_parts: DataFrame,
    keys: Sequence[str],
    bucket_counts: DataFrame,
) -> PandasCogroupedOps:
    """Bucket each key's rows by salt, and cogroup every bucket with a copy of that key's model parts."""
    bucket_exprs = F.pmod("_lot", "_pieces"), F.expr(
        "explode(sequence(0L, _pieces - 1))"
    )
    num_partitions = _tasks(bucket_counts, per_key=int("_pack" in keys))
    left, right = (
        df.join(bucket_counts, list(keys))
        .withColumn("_piece", bucket)
        .drop("_pieces")
        .repartition(num_partitions, *keys, "_piece")
        for df, bucket in zip((rows, model_parts), bucket_exprs)
    )
    return left.groupBy(*keys, "_piece").cogroup(
        right.select(*model_parts.columns, "_piece").groupBy(*keys, "_piece")
    )


def _score_top_levels(
    rows: pa.Table, saved: pa.Table
) -> tuple[pa.Table, np.ndarray, dict[int, Tree]]:
    """Return the rows scored without the packed branches, their features, and the tree levels above those branches."""
    rows = rows.take(
        np.lexsort([to_feature_matrix(rows["x"])[:, 0], rows["_lot"].to_numpy()])
    )
    x, top_trees = to_feature_matrix(rows["x"]), {}
    output_cols = {
        "model_kind": pa.nulls(len(rows), pa.string()),
        "y_pred": pa.nulls(len(rows), pa.float64()),
    }
    if len(saved) and len(rows):
        model, top_trees = decode_model(saved)
        output_cols = {
            "model_kind": pa.repeat(model.kind, len(rows)),
            "y_pred": pa.array(model.predict(x)),
        }
    inputs = rows.drop_columns(["_owner", "x", "_lot", "_home_owner", "_piece"])
    return (
        pa.table(
            [*inputs.columns, *output_cols.values()],
            [*inputs.column_names, *output_cols],
        ),
        x,
        top_trees,
    )


def _predict_unsplit_model(rows: pa.Table, saved: pa.Table) -> pa.Table:
    return _score_top_levels(rows, saved)[0]


def _extract_thresholds(cuts: pa.ListScalar) -> list[np.ndarray]:
    """Return each feature's thresholds in ascending order."""
    names, values = (
        field.to_numpy(zero_copy_only=False) for field in cuts.values.flatten()
    )
    return [np.sort(values[names == name]) for name in FEATURES]


def _predict_and_route(
    key: tuple[pa.Scalar, ...], rows: pa.Table, saved: pa.Table
) -> pa.Table:
    """Return one block of partially scored rows, plus blocks of the runs routed to each tree and branch pack."""
    scored, x, top_trees = _score_top_levels(
        rows, saved.filter(saved["_cuts"].is_null())
    )
    cuts = saved["_cuts"].drop_null()
    thresholds = (
        _extract_thresholds(cuts[0]) if len(cuts) else [np.empty(0)] * len(FEATURES)
    )
    # A value exceeds the n-th threshold if and only if its rank exceeds n. NaN exceeds no threshold.
    ranks = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, x.T)]
    ) * ~np.isnan(x)
    ranks = ranks.astype(np.min_scalar_type(max(map(len, thresholds))))
    bounds = find_order_size_runs(x)
    branch_parts = saved.select(["tree", "leaf", "_pack", "_branch"]).drop_null()
    run_ids = lengths_to_segment_ids(np.diff(bounds))
    tree_ids, leaves, pack_ids, branch_ids = map(np.asarray, branch_parts.columns)

    blocks = [(None, serialize_block(scored), None)] if len(rows) else []
    for tree_id, top_tree in top_trees.items():
        leaf_to_part = np.full(len(top_tree.value), -1)
        leaf_to_part[leaves[tree_ids == tree_id]] = np.flatnonzero(tree_ids == tree_id)
        part_idx = leaf_to_part.take(
            top_tree.leaves_of_runs(
                x, np.arange(len(x)), bounds, np.zeros_like(bounds[1:])
            )
        )
        segment_bounds = find_run_offsets(run_ids, part_idx)
        to_route = np.flatnonzero(part_idx[segment_bounds[:-1]] >= 0)
        to_route = to_route[
            np.argsort(pack_ids[part_idx[segment_bounds[to_route]]], kind="stable")
        ]
        starts = segment_bounds[to_route]
        lengths = np.diff(segment_bounds)[to_route]
        first_feature_ranks = to_list_array(
            ranks[concat_ranges(starts, lengths), 0], lengths
        )
        branch_inputs = {
            "start": starts,
            "branch": branch_ids[part_idx[starts]],
            "ranks": to_fixed_size_column(ranks[starts]),
        }
        routed = serialize_blocks_by_key(
            pa.table(branch_inputs | {"first": first_feature_ranks}),
            "_pack",
            pack_ids[part_idx[starts]],
        )
        blocks += [
            (tree_id, record["block"], record["_pack"]) for record in routed.to_pylist()
        ]
    origin_cols = [
        rows["_home_owner"].take(np.zeros(len(blocks), int)),
        pa.repeat(key[-1], len(blocks)),
    ]
    columns = map(
        pa.array, list(zip(*blocks)) or [()] * 3, [pa.int32(), pa.binary(), pa.int64()]
    )
    return pa.table([*origin_cols, *columns], [*_ORIGIN_KEY, "tree", "block", "_pack"])


def _encode_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each branch with rank-encoded thresholds, weighted leaf values and delta-encoded child indices."""
    for batch in batches:
        blocks = []
        for cuts, branch, weight in zip(
            batch["_cuts"], *decode_trees(pa.table(batch)), strict=True
        ):
            value = weight * branch.value
            is_internal = branch.feature != LEAF
            for feature, thresholds in enumerate(_extract_thresholds(cuts)):
                nodes = np.flatnonzero(branch.feature == feature)
                value[nodes] = np.searchsorted(thresholds, branch.value[nodes])
            deltas = np.diff(branch.children[is_internal].ravel(), prepend=0).astype(
                np.int32
            )
            arrays = {
                "feature": branch.feature,
                "cuts": value[is_internal],
                "results": value[~is_internal],
                "steps": deltas,
            }
            blocks.append(
                serialize_block(
                    pa.table(
                        {
                            name: to_list_array(array, [len(array)])
                            for name, array in arrays.items()
                        }
                    )
                )
            )
        yield batch.drop_columns(["trees", "_cuts"]).append_column(
            "block", pa.array(blocks, pa.binary())
        )


def _decode_branch(branch: pa.Table) -> Tree:
    feature, thresholds, leaf_values, deltas = map(flat_values, branch.columns)
    is_internal = feature != LEAF
    value = np.empty(len(feature))
    children = np.zeros((len(feature), 2), np.int32)
    value[is_internal], value[~is_internal], children[is_internal] = (
        thresholds,
        leaf_values,
        np.cumsum(deltas).reshape(-1, 2),
    )
    return Tree(feature, value, children)


def _predict_branch_pack(visits: pa.Table, branches: pa.Table) -> pa.Table:
    branches = branches.sort_by("_branch")
    results = []
    (nodes, roots), branch_ids = (
        concat_trees([*map(_decode_branch, iter_block_tables([branches]))]),
        branches["_branch"].to_numpy(),
    )
    for runs in iter_block_tables([visits]):
        lengths = runs["first"].combine_chunks().value_lengths().to_numpy()
        ranks = np.repeat(to_feature_matrix(runs["ranks"]), lengths, axis=0)
        ranks[:, 0] = flat_values(runs["first"])
        run_roots = roots.take(np.searchsorted(branch_ids, runs["branch"].to_numpy()))
        leaves = nodes.leaves_of_runs(
            ranks, np.arange(len(ranks)), lengths_to_offsets(lengths), run_roots
        )
        results.append(
            serialize_block(
                pa.table(
                    {
                        "start": runs["start"],
                        "result": to_list_array(nodes.value[leaves], lengths),
                    }
                )
            )
        )
    return visits.select([*_ORIGIN_KEY, "tree"]).append_column(
        "block", pa.array(results, pa.binary())
    )


def _merge_partial_predictions(blocks: pa.Table) -> pa.Table:
    scored = deserialize_blocks(blocks.filter(blocks["tree"].is_null())["block"])
    branch_sums = np.zeros(len(scored))
    # Sum in tree order so that identical rows get identical floating-point results.
    for runs in iter_block_tables([blocks.drop_null().sort_by("tree")]):
        lengths = runs["result"].combine_chunks().value_lengths().to_numpy()
        branch_sums[concat_ranges(runs["start"].to_numpy(), lengths)] += flat_values(
            runs["result"]
        )
    pred_idx = scored.num_columns - 1
    return scored.set_column(
        pred_idx, "y_pred", pc.add(scored.column(pred_idx), branch_sums)
    )
