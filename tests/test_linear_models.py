"""Compare linear fits with NumPy solutions. The `awkward_dir` dataset has a constant and a duplicated feature."""

import numpy as np
import pandas as pd
import pytest

from fillcurve.errors import ModelError
from fillcurve.ml.fitting import fit_linear, fit_linear_svr
from fillcurve.ml.grouped_linear import tune_per_symbol
from fillcurve.ml.linear import ABSOLUTE_LOSS, SQUARED_LOSS
from fillcurve.ml.linear_fits import solve_linear_fits
from fillcurve.ml.training_set import FitSpec, TrainingSet
from fillcurve.operators.cleaning import filter_labelled_rows
from fillcurve.plans import training
from fillcurve.schema import FEATURES, PRICE_LABEL
from fillcurve.sources import tables
from fillcurve.sources.models import load_model, save_linear_models
from tests.support import (
    make_features_df,
    make_feature_rows,
    read_labelled_features,
    r2,
    ridge,
)

FACTORS = [*FEATURES, "intercept"]


def to_xy(rows):
    return rows[list(FEATURES)].to_numpy(), rows[PRICE_LABEL].to_numpy()


def smallest_least_squares(x, labels):
    weights = np.linalg.lstsq(x - x.mean(axis=0), labels - labels.mean(), rcond=1e-10)[
        0
    ]
    return np.append(weights, labels.mean() - x.mean(axis=0) @ weights)


def compute_residuals(rows, weights):
    x, labels = to_xy(rows)
    return labels - x @ weights[:-1] - weights[-1]


def compute_fold_mse(rows, c_value):
    fold_masks = [rows.row_id % 3 == fold for fold in range(3)]
    return [
        np.mean(compute_residuals(rows[mask], ridge(*to_xy(rows[~mask]), c_value)) ** 2)
        for mask in fold_masks
    ]


def get_weights(report):
    return report.set_index("factor").weight[FACTORS].to_numpy()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "directly"),
    [(training.fit_linear, smallest_least_squares), (training.fit_svr_squared, ridge)],
)
def test_closed_form_fits_match_numpy(spark, request, folder, query, directly):
    data_dir = request.getfixturevalue(folder)
    expected = directly(*to_xy(read_labelled_features(data_dir)))
    np.testing.assert_allclose(
        get_weights(query(spark, data_dir).toPandas()), expected, atol=1e-6
    )


@pytest.mark.parametrize("count", [1, 5])
def test_underdetermined_fit_returns_minimum_norm_solution(spark, count):
    rng = np.random.default_rng(2)
    x = rng.normal(3, 1, (count, len(FEATURES)))
    labels = rng.normal(size=count)
    model = fit_linear(make_features_df(spark, make_feature_rows(x, labels)))
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept],
        smallest_least_squares(x, labels),
        atol=1e-9,
    )


def test_least_squares_handles_unscaled_features(spark):
    rng = np.random.default_rng(2)
    scales = np.logspace(-4, 7, len(FEATURES))
    x = rng.normal(5, 1, (300, len(FEATURES))) * scales
    model = fit_linear(
        make_features_df(spark, make_feature_rows(x, x @ (1 / scales) + 4))
    )
    np.testing.assert_allclose(model.coefficients * scales, 1, atol=1e-7)


def test_absolute_loss_objective_is_near_optimal(spark, awkward_dir):
    rows = read_labelled_features(awkward_dir)
    report = training.fit_svr_absolute(spark, awkward_dir).toPandas()
    weights = get_weights(report)
    primal_objective = (
        weights @ weights / 2 + np.abs(compute_residuals(rows, weights)).sum()
    )
    assert list(report.objective) == pytest.approx([primal_objective] * 39)

    # Dual coordinate ascent gives a lower bound on the primal objective.
    x, labels = to_xy(rows)
    design_matrix = np.column_stack([x, np.ones(len(x))])
    duals = np.zeros(len(x))
    implied_weights = np.zeros(39)
    for _ in range(600):
        for i, row in enumerate(design_matrix):
            updated_dual = min(
                max(duals[i] + (labels[i] - row @ implied_weights) / (row @ row), -1), 1
            )
            implied_weights += (updated_dual - duals[i]) * row
            duals[i] = updated_dual
    assert primal_objective <= 1.001 * (
        duals @ labels - implied_weights @ implied_weights / 2
    )


def test_absolute_loss_converges_quickly_at_any_scale_and_raises_if_not_converged(
    spark, medium_dir
):
    training_set = TrainingSet(
        filter_labelled_rows(tables.stored_features(spark, medium_dir))
    )
    # Scaling C is equivalent to replicating every row.
    fit_specs = [
        FitSpec({"c_value": c_value, "loss": ABSOLUTE_LOSS})
        for c_value in (1, 10**4, 10**8)
    ]
    assert np.isfinite(solve_linear_fits(training_set, fit_specs, max_passes=24)).all()
    with pytest.raises(ModelError, match="not proven optimal in 1 passes"):
        solve_linear_fits(training_set, fit_specs, max_passes=1)


def test_absolute_loss_is_more_robust_to_outliers_than_squared_loss(spark):
    x = np.random.default_rng(4).normal(size=(400, len(FEATURES)))
    features_df = make_features_df(
        spark, make_feature_rows(x, 2 * x[:, 0] + 1_000 * (np.arange(400) < 10))
    )
    absolute_model, squared_model = (
        fit_linear_svr(features_df, loss=loss) for loss in (ABSOLUTE_LOSS, SQUARED_LOSS)
    )
    assert abs(absolute_model.intercept) < 0.1 < 10 < squared_model.intercept


def test_svr_grid_search_is_scored_out_of_fold(spark, awkward_dir):
    rows = read_labelled_features(awkward_dir)
    report = training.tune_linear_svr(spark, awkward_dir).toPandas()
    assert len(report) == 6
    assert list(report.mean_mse[report.is_best]) == [report.mean_mse.min()]
    for result in report[report.loss == SQUARED_LOSS].itertuples():
        assert [result.mse_0, result.mse_1, result.mse_2] == pytest.approx(
            compute_fold_mse(rows, result.c_value)
        )


def test_tunes_separate_model_per_symbol(spark, awkward_dir):
    reports = dict(
        list(
            training.tune_linear_per_symbol(spark, awkward_dir)
            .toPandas()
            .groupby("symbol")
        )
    )
    eligible_groups = {
        s: rows
        for s, rows in read_labelled_features(awkward_dir).groupby("symbol")
        if (rows.row_id % 3).nunique() == 3
    }
    assert reports.keys() == eligible_groups.keys()
    for symbol, rows in eligible_groups.items():
        cv_mse, best_c = min(
            (np.mean(compute_fold_mse(rows, c)), c) for c in (1, 0.1, 0.01)
        )
        first_row = reports[symbol].iloc[0]
        assert (
            first_row.best_c,
            first_row.cv_mse,
            first_row.train_rows,
        ) == pytest.approx((best_c, cv_mse, len(rows)))
        np.testing.assert_allclose(
            get_weights(reports[symbol]), ridge(*to_xy(rows), best_c), atol=1e-8
        )


def test_tuned_models_can_be_loaded_by_symbol(spark, tmp_path):
    x = np.random.default_rng(6).normal(size=(200, len(FEATURES)))
    rows = make_feature_rows(x, 3 * x[:, 4], "UP") + make_feature_rows(
        x, -3 * x[:, 4], "DOWN", 1_000
    )
    save_linear_models(
        tune_per_symbol(make_features_df(spark, rows), [1.0]),
        "LinearSVR",
        str(tmp_path / "models"),
    )
    slopes = [
        load_model(spark, str(tmp_path / "models"), symbol=symbol).coefficients[4]
        for symbol in ("UP", "DOWN")
    ]
    assert slopes == pytest.approx([3, -3], abs=0.05)


def test_walk_forward_backtest_trains_only_on_earlier_weeks(spark, awkward_dir):
    rows = read_labelled_features(awkward_dir)
    week_starts = (
        rows.time_interval - pd.to_timedelta(rows.time_interval.dt.weekday, "D")
    ).dt.date
    report = training.walk_forward_backtest(spark, awkward_dir).collect()
    assert sorted(row.week_start for row in report) == sorted(set(week_starts))[1:]
    for row in report:
        train_rows = rows[week_starts < row.week_start]
        test_rows = rows[week_starts == row.week_start]
        residuals = compute_residuals(test_rows, ridge(*to_xy(train_rows)))
        assert (row.train_rows, row.test_rows) == (len(train_rows), len(test_rows))
        assert row.mae == pytest.approx(np.abs(residuals).mean())
        assert row.r2 == pytest.approx(
            r2(test_rows[PRICE_LABEL], test_rows[PRICE_LABEL] - residuals)
        )
