import json
import math
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fillcurve.config import Config
from fillcurve.errors import ConfigError, ModelError, SchemaError
from fillcurve.jobs import ingest
from fillcurve.ml.model import Model
from fillcurve.operators.features import build_feature_slots
from fillcurve.schema import FEATURES, SAVED_MODEL_TYPES
from fillcurve.session import create_small_df
from fillcurve.sources import tables
from fillcurve.sources.feeds import read_minute_book
from fillcurve.sources.models import find_model, load_model, load_models, save_models
from fillcurve.sources.replay import replay_as_csv
from fillcurve.sources.results import (
    read_features,
    read_metrics,
    write_features,
    write_metrics,
)
from tests.support import assert_same_rows, physical_plan, write_parquet

TOP_OF_BOOK_HEADER = "L1_AskSize,Time_Minute,L1_BidPrice,Venue,L1_BidSize,L1_AskPrice,Normalised_Order_Book_Imbalance"


def test_single_security_file_does_not_require_id_or_symbol_columns(spark, tmp_path):
    (tmp_path / "book.csv").write_text(
        f"{TOP_OF_BOOK_HEADER}\r\n4,2/4/2024 8:05,1,X,2,3,0.5\r\n4,2/4/2024 8:06,n/a,X,2,3,\r\n"
    )
    first, second = read_minute_book(
        spark, str(tmp_path / "book.csv"), Config(symbol="ONE")
    ).collect()
    assert first[1:-2] == ("ONE", "2/4/2024 8:05", 1, 2, 3, 4, 0.5)
    assert second[1:-2] == ("ONE", "2/4/2024 8:06", None, 2, 3, 4, None)
    assert first.snapshot_id < second.snapshot_id


def test_extra_columns_are_preserved_and_checked_for_completeness(spark, tmp_path):
    line = "4,2/4/2024 8:05,1,X,2,3,0.5"
    (tmp_path / "book.csv").write_text(
        f",{TOP_OF_BOOK_HEADER},No. of Trades\n0,{line},7\n1,{line},\n"
    )
    load_result = ingest.load_minute_book(
        spark, str(tmp_path / "book.csv"), str(tmp_path / "table")
    )
    assert [
        (row.venue, row["no. of trades"]) for row in load_result.valid.collect()
    ] == [("X", "7")]
    assert [row.status for row in load_result.rejected.collect()] == ["incomplete"]
    assert (
        build_feature_slots(
            read_minute_book(spark, str(tmp_path / "book.csv")), Config()
        )
        .first()
        .snapshots
        == 1
    )


@pytest.mark.parametrize(
    "column", ["symbol", "time_minute", "l5_asksize", "l3_bidprice"]
)
def test_schema_error_names_missing_column(spark, small_dir, tmp_path, column):
    pq.write_table(
        pq.read_table(f"{small_dir}/minute_book.parquet").drop_columns(column),
        tmp_path / "book.parquet",
    )
    with pytest.raises(SchemaError, match=column):
        read_minute_book(spark, str(tmp_path / "book.parquet"))


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{TOP_OF_BOOK_HEADER}\n4,2/4/2024 8:05,1,X,2,3,0.5\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{','.join(TOP_OF_BOOK_HEADER.split(',')[::-1])}\n0.5,3,2,X,1,2/4/2024 8:05,4\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_minute_book(spark, str(tmp_path)).collect()


def test_load_accounts_for_every_row_and_is_idempotent(spark, awkward_dir, tmp_path):
    book_df = tables.minute_book(spark, awkward_dir)
    config = replay_as_csv(book_df, f"{tmp_path}/feed")
    for _ in range(2):
        load_result = ingest.load_minute_book(
            spark, f"{tmp_path}/feed", f"{tmp_path}/table", config
        )
    assert (load_result.rows_read, load_result.rows_kept) == (
        book_df.count(),
        load_result.valid.count(),
    )
    all_ids_df = load_result.valid.select("snapshot_id").union(
        load_result.rejected.select("snapshot_id")
    )
    assert_same_rows(all_ids_df, book_df.select("snapshot_id"))
    assert {row.status for row in load_result.rejected.collect()} == {
        "incomplete",
        "bad_time",
    }
    single_day_plan = physical_plan(
        load_result.valid.filter("trade_date = DATE '2024-04-02'")
    )
    assert re.search(
        r"PartitionFilters: .*status#\d+ = valid.*trade_date#\d+ = 2024-04-02",
        single_day_plan,
    )

    (tmp_path / "table" / "status=valid" / "notes.txt").write_text("kept")
    with pytest.raises(ConfigError, match="other than an earlier output"):
        ingest.load_minute_book(spark, f"{tmp_path}/feed", f"{tmp_path}/table", config)


def test_empty_feed_loads_no_rows(spark, tmp_path):
    (tmp_path / "book.csv").write_text(f"{TOP_OF_BOOK_HEADER}\n")
    load_result = ingest.load_minute_book(
        spark, str(tmp_path / "book.csv"), str(tmp_path / "table")
    )
    assert (
        load_result.valid.count(),
        load_result.rejected.count(),
        load_result.rows_read,
        load_result.rows_kept,
    ) == (0, 0, 0, 0)


def test_enrichment_reports_row_counts(spark, awkward_dir):
    result = ingest.enrich_feeds(*tables.load_feeds(spark, awkward_dir))
    assert result.joined == result.rows.count() > result.snapshots
    assert result.snapshots == result.rows.select("snapshot_id").distinct().count()


def test_invalid_files_are_quarantined(spark, awkward_dir, tmp_path):
    report_df = ingest.validate_deliveries(
        tables.feed_files(spark, awkward_dir), str(tmp_path / "quarantine")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    invalid_df = report_df.filter("status != 'ok'")
    assert_same_rows(
        quarantined_df.select("file_id", "status"),
        invalid_df.select("file_id", "status"),
    )


@pytest.mark.parametrize(
    ("name", "header"),
    [("a", ""), ("b", "time_interval"), ("c.parquet", "time_interval")],
)
def test_feature_files_round_trip_and_overwrite_existing_output(
    spark, awkward_dir, tmp_path, name, header
):
    features_df = tables.stored_features(spark, awkward_dir)
    path = str(tmp_path / name)
    write_features(features_df.limit(3), path, header)
    write_features(features_df, path, header)
    assert_same_rows(
        read_features(spark, path, config=Config(multiline_csv=True)),
        features_df,
        tolerance=0,
    )


def test_unlabelled_feature_file_is_valid_for_scoring_but_not_training(spark, tmp_path):
    path = tmp_path / "features.csv"
    path.write_text(
        f",{','.join(FEATURES).upper()}\n2024-04-02 09:00:00,{','.join(['0.5'] * len(FEATURES))}\n"
    )
    row = read_features(spark, str(path)).first()
    assert (str(row.time_interval), row.vol, row.order_size) == (
        "2024-04-02 09:00:00",
        0.5,
        None,
    )
    with pytest.raises(SchemaError, match="selling_cost_label"):
        read_features(spark, str(path), labelled=True)


def test_metrics_round_trip_as_single_json_object(spark, tmp_path):
    metrics_df = create_small_df(
        spark,
        [(3.0, 1.5, None, -1.4)],
        "mse double, mae double, explained_var double, r2 double",
    )
    write_metrics(metrics_df, str(tmp_path / "metrics"))
    (json_path,) = Path(tmp_path / "metrics").glob("*.json")
    assert json.loads(json_path.read_text()) == {
        "mse": 3,
        "mae": 1.5,
        "explained_var": None,
        "r2": -1.4,
    }
    assert_same_rows(read_metrics(spark, str(tmp_path / "metrics")), metrics_df)


def test_bundle_deduplicates_model_selected_by_multiple_metrics(
    spark, small_dir, tmp_path
):
    forest = load_model(spark, tables.models_path(small_dir))
    path = str(tmp_path / "bundle")
    save_models(
        spark, {"mean_mse": forest, "mean_mae": Model("LR", 7.0), "r2": forest}, path
    )
    x = np.random.default_rng(0).normal(size=(50, len(FEATURES)))
    assert len(load_models(spark, path)) == 2
    np.testing.assert_allclose(
        load_model(spark, path, "r2").predict(x), forest.predict(x), rtol=1e-14
    )
    assert set(load_model(spark, path, "mean_mae").predict(x)) == {7}
    with pytest.raises(ModelError, match="ex_var"):
        load_model(spark, path, "ex_var")
    with pytest.raises(ModelError, match="no saved models"):
        load_model(spark, str(tmp_path / "nothing"))


def test_model_without_metric_matches_any_metric_and_highest_id_is_selected(
    spark, awkward_dir
):
    path = tables.models_path(awkward_dir)
    assert [
        find_model(spark, path, metric)[0]
        for metric in ("mean_mse", "mean_mae", "anything")
    ] == [7, 9, 7]


SPLIT_NODE = {"feature": "vol", "threshold": 0.0, "lo": 1, "hi": 1}
LEAF_NODE = {"leaf_value": 1.0}


@pytest.mark.parametrize(
    ("coefficients", "nodes", "complaint"),
    [
        ([{"feature": "Vol", "weight": 1.0}], [LEAF_NODE], "unknown features: Vol"),
        ([{"feature": "vol", "weight": None}], [LEAF_NODE], "missing or not finite"),
        ([None], [LEAF_NODE], "missing or not finite"),
        (
            [],
            [SPLIT_NODE | {"feature": "slippage"}, LEAF_NODE],
            "unknown features: slippage",
        ),
        ([], [], "no nodes"),
        ([], None, "no nodes"),
        ([], [SPLIT_NODE | {"hi": 2}, LEAF_NODE], "does not exist"),
        ([], [SPLIT_NODE | {"lo": None}, LEAF_NODE], "does not exist"),
        ([], [SPLIT_NODE | {"hi": 0}, LEAF_NODE], "never reaches a leaf"),
        ([], [SPLIT_NODE | {"threshold": None}, LEAF_NODE], "lacks a threshold"),
        ([], [SPLIT_NODE, {"leaf_value": math.nan}], "finite leaf value"),
    ],
)
def test_malformed_models_are_rejected(spark, tmp_path, coefficients, nodes, complaint):
    values = (
        5,
        "live",
        None,
        "GB",
        0.0,
        coefficients,
        [{"weight": 1.0, "nodes": nodes}],
    )
    write_parquet(
        tmp_path / "models.parquet",
        [dict(zip(SAVED_MODEL_TYPES, values))],
        SAVED_MODEL_TYPES,
    )
    with pytest.raises(ModelError, match=f"model 5 is malformed.*{complaint}"):
        load_models(spark, str(tmp_path / "models.parquet"))
