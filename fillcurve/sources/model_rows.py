"""Serialization of models to and from table rows.

A header row, where ``tree`` is null, holds a model's intercept and coefficients, and may hold whole trees. Every other
row holds one part of a tree: either its root part, or a subtree that replaces node ``leaf`` of the root part. A root
part stores its expected number of subtrees in ``buds``. This keeps row size bounded, however large the trees are.
Each part also stores its node count in ``nodes`` and, in ``gains``, each feature's error reduction within the part,
multiplied by the tree's weight.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.errors import ModelError
from fillcurve.functions.segments import to_list_array, find_run_offsets
from fillcurve.ml.model import LEAF, Model, Tree, attach_subtrees
from fillcurve.schema import FEATURES, SAVED_MODEL_TYPES, ddl
from fillcurve.session import create_small_df

# Maximum number of nodes that one process may load and broadcast to the executors: 90 MB at 18 bytes per node.
MAX_LOADED_NODES = 5_000_000
INCOMPLETE_TREE_MESSAGE = "a tree lacks its top or some of its branches"

_PART_TYPES = {
    "tree": "int",
    "leaf": "int",
    "buds": "int",
    "nodes": "bigint",
    "gains": "array<double>",
}
MODEL_ROW_TYPES = SAVED_MODEL_TYPES | _PART_TYPES
PART_COLUMNS = ("model_id", *_PART_TYPES, "trees")
PART_SCHEMA = ddl({name: MODEL_ROW_TYPES[name] for name in PART_COLUMNS})

_NODE_FIELDS = ("feature", "threshold", "lo", "hi", "leaf_value")

# (model ID, tree ID, replaced leaf, subtree count, tree weight, nodes)
TreePart = tuple[int, int, int | None, int, float, Tree]


def models_to_df(spark: SparkSession, models: Mapping[int, Model]) -> DataFrame:
    """Serialize models keyed by model_id to a DataFrame, without the bundle and metric columns."""
    headers, parts = [], []
    for model_id, model in models.items():
        is_linear = model.kind in ("LR", "LinearSVR") or model.coefficients.any()
        terms = list(zip(FEATURES, model.coefficients)) if is_linear else []
        headers.append((model_id, model.kind, model.intercept, terms, [], 0))
        parts += [
            (model_id, tree_id, None, 0, *tree)
            for tree_id, tree in enumerate(zip(model.weights, model.trees))
        ]
    types = {
        name: data_type
        for name, data_type in SAVED_MODEL_TYPES.items()
        if name not in ("bundle", "metric")
    }
    parts_df = spark.createDataFrame(encode_parts(parts), PART_SCHEMA)
    return append_tree_parts(
        create_small_df(spark, headers, ddl(types | {"nodes": "bigint"})),
        parts_df,
        headers[0][1],
    )


def append_tree_parts(
    models_df: DataFrame, parts_df: DataFrame, kind: str
) -> DataFrame:
    """Union the rows of models of a single kind with additional tree part rows."""
    empty_terms = F.array().cast(SAVED_MODEL_TYPES["coefficients"])
    padded_df = parts_df.withColumns(
        {
            "model_kind": F.lit(kind),
            "intercept": F.lit(0.0),
            "coefficients": empty_terms,
        }
    )
    return models_df.unionByName(padded_df, allowMissingColumns=True)


def encode_parts(parts: Iterable[TreePart]) -> pa.Table:
    """Encode tree parts as an Arrow table with one ``PART_SCHEMA`` row per part."""
    *int_columns, weights, trees = list(zip(*parts)) or [()] * 6
    empty_tree = Tree(np.empty(0, np.int16), np.empty(0), np.empty((0, 2), np.int32))
    feature, value, children = (
        np.concatenate([tree[field] for tree in (empty_tree, *trees)])
        for field in range(3)
    )
    is_leaf = feature == LEAF
    sizes = np.array([len(tree.value) for tree in trees], np.int64)
    split_fields = [
        pa.array(array, mask=is_leaf)
        for array in (feature, value, *children.astype(np.int32).T)
    ]
    fields = [
        pa.array(FEATURES).take(split_fields[0]),
        *split_fields[1:],
        pa.array(value, mask=~is_leaf),
    ]
    nodes = to_list_array(pa.StructArray.from_arrays(fields, _NODE_FIELDS), sizes)
    weighted_trees = pa.StructArray.from_arrays(
        [pa.array(weights, pa.float64()), nodes], ["weight", "nodes"]
    )
    gains = [
        None if tree.gains is None else weight * tree.gains
        for weight, tree in zip(weights, trees)
    ]
    int_columns = map(pa.array, int_columns, [pa.int64(), *[pa.int32()] * 3])
    trees_column = to_list_array(weighted_trees, np.ones_like(sizes))
    return pa.table(
        [*int_columns, sizes, pa.array(gains, pa.list_(pa.float64())), trees_column],
        list(PART_COLUMNS),
    )


def assemble_model(rows: pa.Table) -> Model:
    """Build a model from all rows of one model_id, validating that it yields a prediction for every input."""
    try:
        model, partial_trees = decode_model(rows)
        if partial_trees:
            raise ModelError(INCOMPLETE_TREE_MESSAGE)
    except ModelError as error:
        raise ModelError(f"model {rows['model_id'][0]} is malformed: {error}") from None
    return model


def find_row_error(row: pa.Table) -> str | None:
    """Return the validation error message for a single model row, or None if it is valid."""
    try:
        _decode_linear_part(row)
        return (
            INCOMPLETE_TREE_MESSAGE
            if len(decode_trees(row)[0]) != 1 and row["tree"][0].is_valid
            else None
        )
    except ModelError as error:
        return str(error)


def decode_model(rows: pa.Table) -> tuple[Model, dict[int, Tree]]:
    """Decode the rows of one model_id, returning the model and its partial trees keyed by tree ID.

    A tree is partial if any of its subtree rows has been emptied. It predicts 0 in place of each omitted subtree.
    """
    headers = rows.filter(rows["tree"].is_null())
    parts = rows.filter(rows["tree"].is_valid())
    if not len(headers):
        raise ModelError("it has no row with its intercept")
    trees, weights = decode_trees(headers)
    roots = {}
    subtrees = defaultdict(dict)
    partial_trees = {}
    tree_counts = pc.list_value_length(parts["trees"]).to_pylist()
    for i, (tree_id, leaf, num_subtrees) in enumerate(
        zip(*parts.select(["tree", "leaf", "buds"]).to_pydict().values())
    ):
        nodes, weight = decode_trees(parts.slice(i, 1)) if tree_counts[i] else ([], [])
        if leaf is None:
            roots[tree_id] = *nodes, *weight, num_subtrees
        else:
            subtrees[tree_id][leaf] = nodes[0] if nodes else None
    if subtrees.keys() - roots.keys() or any(
        len(root) != 3 or root[2] != len(subtrees[n]) for n, root in roots.items()
    ):
        raise ModelError(INCOMPLETE_TREE_MESSAGE)
    for tree_id, (root, weight, _) in sorted(roots.items()):
        trees.append(
            attach_subtrees(
                root,
                {leaf: nodes for leaf, nodes in subtrees[tree_id].items() if nodes},
            )
        )
        weights.append(weight)
        if unexpanded_leaves := [
            leaf for leaf, nodes in subtrees[tree_id].items() if not nodes
        ]:
            trees[-1].value[unexpanded_leaves] = 0
            partial_trees[tree_id] = trees[-1]
    kind = headers["model_kind"][0].as_py()
    if kind == "AB" and not trees:
        raise ModelError("it has no trees to take a median of")
    return Model(kind, *_decode_linear_part(headers), trees, weights), partial_trees


def decode_trees(rows: pa.Table) -> tuple[list[Tree], list[float]]:
    """Decode the trees or tree parts in ``rows`` and return them with their weights."""
    weighted_trees = pc.list_flatten(rows["trees"]).combine_chunks()
    weights = pc.struct_field(weighted_trees, "weight").to_numpy(zero_copy_only=False)
    if not np.isfinite(weights).all():
        raise ModelError("a weight is missing or not finite")
    return [
        _decode_tree(nodes.values) for nodes in pc.struct_field(weighted_trees, "nodes")
    ], weights.tolist()


def _decode_linear_part(rows: pa.Table) -> tuple[float, np.ndarray]:
    intercept = rows["intercept"][0].as_py()
    terms = rows["coefficients"][0].as_py() or []
    coefficients = np.zeros(len(FEATURES))
    feature_indices = _positions(
        pa.array([term["feature"] if term else None for term in terms], pa.string())
    )
    np.add.at(
        coefficients,
        feature_indices,
        np.array([term and term["weight"] for term in terms], float),
    )
    if (feature_indices == LEAF).any() or not np.isfinite(
        np.array([intercept, *coefficients], float)
    ).all():
        raise ModelError("a coefficient is missing or not finite")
    return intercept, coefficients


def _positions(feature_names: pa.Array) -> np.ndarray:
    unknown_features = set(feature_names.unique().to_pylist()) - {*FEATURES, None}
    if unknown_features:
        raise ModelError(
            f"it names unknown features: {', '.join(sorted(unknown_features))}"
        )
    return (
        pc.index_in(feature_names, pa.array(FEATURES))
        .fill_null(LEAF)
        .to_numpy()
        .astype(np.int16)
    )


def _decode_tree(nodes: pa.StructArray | None) -> Tree:
    if nodes is None or len(nodes) == 0:
        raise ModelError("a broken tree has no nodes")
    feature_names, threshold, lo, hi, leaf_value = (
        pc.struct_field(nodes, field) for field in _NODE_FIELDS
    )
    feature = _positions(feature_names)
    is_internal = feature != LEAF
    value = pc.if_else(is_internal, threshold, leaf_value).to_numpy(
        zero_copy_only=False
    )
    children = np.column_stack([lo.fill_null(-1), hi.fill_null(-1)])

    frontier = np.zeros(1, int)
    for _ in range(len(feature)):
        if frontier.min() < 0 or frontier.max() >= len(feature):
            raise ModelError("a broken tree points to a node that does not exist")
        if (
            np.isnan(value[frontier]).any()
            or np.isinf(value[frontier[~is_internal[frontier]]]).any()
        ):
            raise ModelError("a broken tree lacks a threshold or a finite leaf value")
        frontier = frontier[is_internal[frontier]]
        if len(frontier) == 0:
            return Tree(feature, value, children)
        frontier = np.sort(children[frontier], axis=None)
        frontier = frontier[find_run_offsets(frontier)[:-1]]
    raise ModelError("a broken tree has a path that never reaches a leaf")
