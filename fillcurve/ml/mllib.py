"""Fit tree ensembles with MLlib and convert them to this package's model format.

MLlib is the simplest option for a single ensemble of shallow trees. Deep trees and hyperparameter searches use
``ensembles`` instead.
"""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from fillcurve.errors import NoTrainingRowsError
from fillcurve.ml.model import LEAF, Model, Tree
from fillcurve.schema import FEATURES
from fillcurve.session import make_work_dir_path

_NODE_COLUMNS = (
    "treeID AS tree",
    "nodeData.id AS node",
    f"smallint(if(nodeData.leftChild < 0, {LEAF}, nodeData.split.featureIndex)) AS feature",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), nodeData.prediction) AS value",
    "nodeData.leftChild AS lo",
    "nodeData.rightChild AS hi",
    "nodeData.gain * nodeData.impurityStats[0] AS gain",
)


def fit_with_mllib(
    df: DataFrame, regressor: RandomForestRegressor | GBTRegressor
) -> Model:
    """Fit the regressor to the 38 features of ``df``, using its configured label column."""
    if df.isEmpty():
        raise NoTrainingRowsError("there are no rows to fit trees to")
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol=regressor.getFeaturesCol()
    ).transform(df)
    mllib_model = regressor.fit(assembled_df)

    # PySpark does not expose a tree's nodes, but a saved model holds them as a Parquet table.
    model_dir = make_work_dir_path(df.sparkSession, "mllib-model")
    mllib_model.save(model_dir)
    nodes = (
        df.sparkSession.read.parquet(f"{model_dir}/data")
        .selectExpr(*_NODE_COLUMNS)
        .toArrow()
        .to_pandas()
    )
    trees = []
    for _, tree_nodes in nodes.sort_values("node").groupby("tree"):
        splits = tree_nodes[tree_nodes.feature != LEAF]
        gains = np.bincount(splits.feature, splits.gain, len(FEATURES))
        trees.append(
            Tree(
                tree_nodes.feature.to_numpy(),
                tree_nodes.value.to_numpy(),
                np.column_stack([tree_nodes.lo, tree_nodes.hi]),
                gains,
            )
        )
    if isinstance(regressor, RandomForestRegressor):
        return Model("RF", trees=trees, weights=[1 / len(trees)] * len(trees))
    return Model("GB", trees=trees, weights=mllib_model.treeWeights)
