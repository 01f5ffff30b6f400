"""Check that feature and prediction outputs are losslessly compressed and readable by standard CSV readers."""

import gzip

import numpy as np
import pandas as pd

from fillcurve.schema import FEATURES
from fillcurve.sources import files
from fillcurve.sources.replay import replay_as_csv
from fillcurve.sources.results import read_features, write_features, write_predictions
from tests.support import assert_same_rows, make_features_df, make_feature_rows


def make_interval_features_df(spark):
    x = np.repeat(np.random.default_rng(0).normal(size=(30, len(FEATURES))), 20, axis=0)
    x[:, 0] = np.arange(600) % 20
    return make_features_df(spark, make_feature_rows(x, x[:, 0] + x[:, 1]))


def assert_compressed(output_dir):
    parts = [part.read_bytes() for part in output_dir.glob("part-*")]
    assert (
        0 < 4 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)
    )


def test_feature_files_are_losslessly_compressed_and_respect_row_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "GZIP_FILE_ROWS", 250)
    features_df = make_interval_features_df(spark)
    write_features(features_df.coalesce(1), str(tmp_path))
    assert_compressed(tmp_path)
    assert sorted(len(pd.read_csv(part)) for part in tmp_path.glob("part-*")) == [
        100,
        250,
        250,
    ]
    assert_same_rows(
        read_features(spark, str(tmp_path), labelled=True), features_df, tolerance=0
    )


def test_predictions_are_compressed(spark, tmp_path):
    write_predictions(
        make_interval_features_df(spark).selectExpr("*", "vol / 3 AS y_pred"),
        str(tmp_path),
    )
    assert_compressed(tmp_path)
    assert (
        spark.read.csv(str(tmp_path), header=True).where("y_pred IS NOT NULL").count()
        == 600
    )


def test_replayed_feature_files_are_compressed_and_keep_unnamed_column(spark, tmp_path):
    features_df = make_interval_features_df(spark)
    config = replay_as_csv(features_df, str(tmp_path))
    assert_compressed(tmp_path)
    assert all(
        pd.read_csv(part).columns[0].startswith("Unnamed")
        for part in tmp_path.glob("part-*")
    )
    assert_same_rows(
        read_features(spark, str(tmp_path), True, config), features_df, tolerance=0
    )
