"""Test scoring directly from a model table, without loading the model onto the driver."""

from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from fillcurve.ml import routing, trees
from fillcurve.ml.fitting import fit_random_forest
from fillcurve.ml.scoring import predict
from fillcurve.schema import FEATURES
from fillcurve.session import materialize
from tests.support import assert_same_rows, make_features_df, make_feature_rows


@pytest.fixture(scope="module")
def intervals_and_forest(spark):
    x = np.repeat(
        np.random.default_rng(0).normal(size=(100, len(FEATURES))), 20, axis=0
    )
    x[:, 0] = np.arange(2_000) % 20
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "BRANCH_ROWS", 1_200)
        return x, fit_random_forest(
            make_features_df(spark, make_feature_rows(x, x[:, 0] / 9 + x[:, 1])),
            n_trees=4,
        )


def test_routing_payload_is_under_eight_bytes_per_row_per_tree(
    spark, monkeypatch, intervals_and_forest
):
    (x, forest), materialized_dfs = intervals_and_forest, []
    monkeypatch.setattr(
        routing,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    features_df = make_features_df(
        spark, make_feature_rows(np.random.default_rng(1).permutation(x), x[:, 0])
    )
    predictions_df = routing.predict_from_table(
        features_df, forest.rows, nodes_per_task=2_000
    )
    assert_same_rows(
        predictions_df.drop("model_kind"),
        predict(features_df, forest.load()),
        tolerance=1e-12,
    )
    assert materialized_dfs[-1].filter("tree IS NOT NULL").selectExpr(
        "sum(length(block))"
    ).first()[0] < 8 * 4 * len(x)


def test_edge_case_predictions_match_in_memory_model(
    spark, monkeypatch, intervals_and_forest
):
    monkeypatch.setattr(routing, "VISITING_BYTES_PER_TASK", 5_000)
    x, forest = intervals_and_forest
    x, model = x[:400].copy(), forest.load()
    for row, node in enumerate(np.flatnonzero(model.trees[0].feature >= 0)[:100]):
        x[row, model.trees[0].feature[node]] = model.trees[0].value[node]
    x[100:110, ::2], x[110:120, 1], x[120:130, 0], x[200:] = (
        np.nan,
        np.inf,
        -np.inf,
        x[199],
    )
    features_df = make_features_df(spark, make_feature_rows(x, np.zeros(400)))
    predictions = routing.predict_from_table(
        features_df, forest.rows, nodes_per_task=2_000, rows_per_task=100
    ).toArrow()
    assert_same_rows(
        predictions.drop_columns("model_kind"),
        predict(features_df, model),
        tolerance=1e-12,
    )
    assert len(predictions.sort_by("row_id")["y_pred"][199:].unique()) == 1


def test_saved_trees_use_zstd_compression(intervals_and_forest):
    file_metadata = [
        pq.read_metadata(urlparse(path).path)
        for path in intervals_and_forest[1].rows.inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_large_model_scoring_returns_nulls_for_rows_without_a_model(
    spark, intervals_and_forest
):
    x, forest = intervals_and_forest
    features_df = make_features_df(
        spark,
        make_feature_rows(x[:40], np.zeros(40))
        + make_feature_rows(x[:5], np.zeros(5), "BBB", 40),
    )
    model_df = forest.rows.selectExpr("*", "'AAA' AS symbol")
    predictions = (
        routing.predict_from_table(
            features_df, model_df, ["symbol"], nodes_per_task=2_000
        )
        .toArrow()
        .sort_by("row_id")
    )
    np.testing.assert_allclose(
        predictions["y_pred"][:40], forest.load().predict(x[:40])
    )
    assert (
        predictions["y_pred"][40:].to_pylist()
        == predictions["model_kind"][40:].to_pylist()
        == [None] * 5
    )
