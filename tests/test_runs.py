"""Test the four run modes through the library entry point and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from fillcurve.config import Config
from fillcurve.plans import features_sql, training
from fillcurve.schema import FEATURES, PRICE_LABEL, SCENARIO_KEY
from tests.support import assert_same_rows, r2, ridge, run_sql

FAST_CONFIG = Config(models=["RF", "LR"], grids={"RF": {"n_trees": [8]}})


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_predicts_holdout_dates_with_saved_and_refitted_scalers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw_features = run_sql(
        f"WITH {features_sql.FEATURE_CTES} FROM raw_labelled", data_dir
    )
    x = raw_features.select(FEATURES).to_pandas().values
    row_dates = raw_features["time_interval"].to_numpy().astype("datetime64[D]")
    unique_dates = np.unique(row_dates)
    is_holdout = np.isin(
        row_dates, unique_dates[len(unique_dates) - len(unique_dates) // 4 :]
    )
    assert is_holdout.any()

    def standardize(fit_mask):
        return (x - x[fit_mask].mean(axis=0)) / x[fit_mask].std(axis=0)

    weights = ridge(
        standardize(~is_holdout)[~is_holdout],
        raw_features[PRICE_LABEL].to_numpy()[~is_holdout],
    )
    expected = raw_features.select([*SCENARIO_KEY, PRICE_LABEL]).filter(is_holdout)
    for column, fit_mask in {
        "y_pred": ~is_holdout,
        "y_pred_rescaled": is_holdout,
    }.items():
        expected = expected.append_column(
            column, [standardize(fit_mask)[is_holdout] @ weights[:-1] + weights[-1]]
        )
    assert_same_rows(
        training.predict_with_saved_scaler(spark, data_dir), expected, tolerance=1e-6
    )
