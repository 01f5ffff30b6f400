"""Test metrics, holdout splits, grid search and model selection, both globally and per security."""

import math

import numpy as np
import pytest

from fillcurve.config import Config
from fillcurve.ml.routing import predict_from_table
from fillcurve.ml.scoring import evaluate_predictions
from fillcurve.plans import training
from fillcurve.plans.features_sql import EXTRACT_FEATURES_UNLABELLED
from fillcurve.schema import FEATURES, PRICE_LABEL
from fillcurve.session import create_small_df
from tests.support import read_labelled_features, r2

FAST_CONFIG = Config(
    grids={
        "RF": {"n_trees": [6, 3], "max_features": [38]},
        "AB": {"n_trees": [2], "max_depth": [1]},
        "LinearSVR": {"c_value": [1.0, 0.01]},
    }
)


def random_feature_matrix(num_rows, seed=0):
    return np.random.default_rng(seed).normal(size=(num_rows, len(FEATURES)))


def test_metrics_for_varying_and_constant_labels(spark):
    cases = {
        "varying": ([1, 2, 3, 4], [2, 3, 4, 7], [3, 1.5, 0.4, -1.4]),
        "exact": ([0.1] * 3, [0.1] * 3, [0, 0, 1, 1]),
        "shifted": ([0.1] * 3, [1.1] * 3, [1, 1, 1, 0]),
        "scattered": ([5, 5], [4, 6], [1, 1, 0, 0]),
    }
    rows = [
        (name, *pair)
        for name, (labels, predictions, _) in cases.items()
        for pair in zip(labels, predictions)
    ]
    metrics_df = evaluate_predictions(
        create_small_df(
            spark, rows, f"name string, {PRICE_LABEL} double, y_pred double"
        ),
        ["name"],
    )
    assert {row.name: list(row[2:]) for row in metrics_df.collect()} == {
        k: pytest.approx(v[2]) for k, v in cases.items()
    }


def test_splits_hold_out_a_quarter_of_rows_intervals_or_timestamps(spark, medium_dir):
    splits_pdf = training.split_holdout(spark, medium_dir).toPandas()
    assert set(splits_pdf.row_id) == set(read_labelled_features(medium_dir).row_id)
    flags_by_interval = splits_pdf.groupby(
        ["symbol", "time_interval"]
    ).holdout_by_interval
    assert (flags_by_interval.nunique() == 1).all()
    flags_by_id_bucket = [
        group for _, group in splits_pdf.groupby(splits_pdf.row_id % 20).holdout_by_row
    ]
    for holdout_flags in (
        splits_pdf.holdout_by_row,
        flags_by_interval.first(),
        *flags_by_id_bucket,
    ):
        assert abs(holdout_flags.sum() - len(holdout_flags) / 4) <= 2 * math.sqrt(
            len(holdout_flags)
        )
    times = np.sort(splits_pdf.time_interval.unique())
    assert (
        splits_pdf.holdout_by_time
        == splits_pdf.time_interval.isin(times[-math.ceil(len(times) / 4) :])
    ).all()


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (training.fit_random_forest, PRICE_LABEL, 0.9),
        (training.fit_slippage_forest, "slippage", 0.7),
    ],
)
def test_forests_meet_minimum_holdout_r2_on_stored_features(
    spark, small_dir, query, label, least
):
    predictions_pdf = query(spark, small_dir).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.is_holdout]
    train_pdf = predictions_pdf[~predictions_pdf.is_holdout]
    assert 0.2 <= len(holdout_pdf) / len(predictions_pdf) <= 0.3
    assert r2(holdout_pdf[label], holdout_pdf.y_pred) >= least
    assert predictions_pdf.y_pred.between(
        train_pdf[label].min() - 1e-9, train_pdf[label].max() + 1e-9
    ).all()


def test_forest_predictions_track_price_across_order_sizes_within_interval(
    spark, medium_dir
):
    predictions_pdf = read_labelled_features(medium_dir).merge(
        training.fit_random_forest(spark, medium_dir).toPandas()
    )
    prices_by_interval = predictions_pdf.groupby(list(FEATURES[1:]))[
        [PRICE_LABEL, "y_pred"]
    ]
    price_ranges = prices_by_interval.max() - prices_by_interval.min()
    assert 0.7 < price_ranges.y_pred.median() / price_ranges[PRICE_LABEL].median() < 1.3
    assert prices_by_interval.corr().xs(PRICE_LABEL, level=-1).y_pred.median() > 0.9


def test_only_row_level_split_has_data_leakage(spark, small_dir):
    audit_pdf = (
        training.split_leakage_audit(spark, small_dir).toPandas().set_index("split_by")
    )
    assert (
        audit_pdf.train_rows + audit_pdf.test_rows
        == len(read_labelled_features(small_dir))
    ).all()
    assert audit_pdf.leaked_rows["row"] > 0.9 * audit_pdf.test_rows["row"]
    assert audit_pdf.leaked_rows["interval"] == audit_pdf.leaked_rows["time"] == 0
    assert audit_pdf.mse.idxmin() == "row"
