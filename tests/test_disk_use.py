"""Tests for shuffles and materialized intermediate results in the feature and prediction jobs."""

import re
from unittest import mock

import numpy as np
import pytest

from fillcurve.config import Config
from fillcurve.jobs.upserts import upsert_features
from fillcurve.ml import scoring
from fillcurve.ml.model import Model
from fillcurve.operators import features
from fillcurve.operators.cleaning import get_latest_valid_bars
from fillcurve.operators.scaling import ColumnStats
from fillcurve.plans.scoring import predict_from_ticks
from fillcurve.plans.streams import stream_predict_from_ticks
from fillcurve.schema import BAR_SPREAD_COLUMN, FEATURES, SCENARIO_KEY
from fillcurve.session import materialize
from fillcurve.sources import tables
from fillcurve.streaming import models
from tests.support import (
    assert_same_rows,
    at,
    bar,
    make_bars_df,
    make_book_df,
    make_features_df,
    make_feature_rows,
    physical_plan,
    snapshot,
)
from tests.test_tree_walks import random_tree


def spy_on(monkeypatch, module, name):
    monkeypatch.setattr(module, name, mock.Mock(wraps=getattr(module, name)))
    return getattr(module, name)


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)\)", physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize(("kind", "deviation"), [("RF", 9e4), ("AB", 9e4), ("RF", 0.0)])
def test_per_interval_scoring_matches_per_order_scoring(
    spark, monkeypatch, kind, deviation
):
    monkeypatch.setattr(scoring, "_WALKED_AT_ONCE", 70)
    rng = np.random.default_rng(0)
    config = Config()
    scaler = {"vol": ColumnStats(1e4, deviation)}
    model = Model(
        kind, trees=[random_tree(rng, 30) for _ in range(3)], weights=[0.2, 0.4, 0.4]
    )
    intervals_df = make_features_df(
        spark,
        make_feature_rows(rng.integers(9, size=(10, len(FEATURES))), np.zeros(10)),
    )
    intervals_df = intervals_df.drop("vol", "order_size").coalesce(1)
    per_interval_df = scoring.predict(
        intervals_df, model, features.scale_order_sizes(config, scaler)
    )
    exploded_df = per_interval_df.selectExpr(
        "symbol", "time_interval", "explode(y_pred) AS (order_size, y_pred)"
    )
    per_order_df = scoring.predict(
        features.fan_out(intervals_df, config, False, scaler), model
    )
    assert_same_rows(
        exploded_df, per_order_df.select(*SCENARIO_KEY, "y_pred"), tolerance=0
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("labels", [True, False])
def test_warm_up_is_trimmed_without_shuffling_by_symbol_alone(
    spark, small_dir, monkeypatch, labels
):
    materialize_spy = spy_on(monkeypatch, features, "materialize")
    features.materialize_feature_intervals(
        *tables.load_feeds(spark, small_dir), labels=labels
    )
    shuffle_keys = get_shuffle_keys(materialize_spy.call_args.args[0])
    assert ["symbol", "_chunk"] in shuffle_keys
    assert ["symbol"] not in shuffle_keys


@pytest.mark.usefixtures("as_if_large")
def test_bar_lookup_reuses_window_shuffle(spark):
    times = [at("2024-03-11 09:00"), at("2024-03-11 09:05")]
    book_df = make_book_df(
        spark,
        [snapshot(snapshot_id, "AAA", time) for snapshot_id, time in enumerate(times)],
    )
    slots_df = materialize(features.build_feature_slots(book_df, Config()))
    bars_df = materialize(
        get_latest_valid_bars(make_bars_df(spark, [bar(0, "AAA", times[0])]))
    )
    anchor_features_df = features.compute_anchor_features(slots_df, bars_df, Config())
    assert get_shuffle_keys(anchor_features_df) == [["symbol", "_chunk"]]
    assert [
        row[f"{BAR_SPREAD_COLUMN}_1h"]
        for row in anchor_features_df.orderBy("slot").collect()
    ] == [None, 0.0025]


@pytest.mark.usefixtures("as_if_large")
def test_upsert_merge_partitions_by_symbol_and_interval(spark, tmp_path):
    base_row = make_feature_rows(np.ones((1, len(FEATURES))), [1.0])[0]
    for load_id in range(2):
        rows = [
            base_row | {"row_id": 10 * load_id + size, "order_size": size}
            for size in range(load_id, 3)
        ]
        table = upsert_features(
            str(tmp_path), str(load_id), make_features_df(spark, rows)
        )
    assert get_shuffle_keys(table.read()) == [["symbol", "time_interval"]]
    assert sorted(table.read().select("order_size", "row_id").collect()) == [
        (0, 0),
        (1, 11),
        (2, 12),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_stream_scores_revised_intervals_without_sort_merge_join(
    spark, small_dir, monkeypatch
):
    predict_spy = spy_on(monkeypatch, models, "predict")
    stream_predict_from_ticks(spark, small_dir)
    intervals_df = predict_spy.call_args.args[0]
    assert (
        intervals_df.count()
        == intervals_df.select("symbol", "time_interval").distinct().count()
        > 0
    )
    assert "SortMergeJoin" not in physical_plan(intervals_df)
