"""Check result invariants of the model training, tuning and comparison queries under their default settings."""

import itertools

import numpy as np
import pytest

from fillcurve.config import DEFAULT_CONFIG, DEFAULT_GRIDS
from fillcurve.plans import features_sql, training
from fillcurve.schema import FEATURES, HORIZONS, PRICE_LABEL
from fillcurve.session import run_in_parallel
from fillcurve.sources.models import load_model
from fillcurve.sources.results import read_features, read_metrics
from tests.support import assert_same_rows, read_labelled_features, r2, ridge, run_sql

SPREAD_FEATURES = {f"level1_spread_{horizon}" for horizon in HORIZONS}
MODEL_SAVING_QUERIES = [
    training.train_from_ticks,
    training.train_from_features,
    training.tune_adaboost,
    training.tune_gradient_boosting,
    training.tune_random_forest,
    training.fit_adaboost,
    training.fit_gradient_boosting,
]
REPORT_QUERIES = [
    training.cross_validate_models,
    training.feature_importance_by_model,
    training.top_features_report,
]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return {
        query: str(tmp_path_factory.mktemp(query.__name__))
        for query in MODEL_SAVING_QUERIES
    }


@pytest.fixture(scope="module")
def results(spark, small_dir, outputs):
    """Run the queries concurrently, since each is a long sequence of short Spark jobs."""

    def run_query(query):
        return query(
            spark, small_dir, **({"output": outputs[query]} if query in outputs else {})
        ).toPandas()

    return dict(
        zip(
            MODEL_SAVING_QUERIES + REPORT_QUERIES,
            run_in_parallel(
                spark, run_query, MODEL_SAVING_QUERIES + REPORT_QUERIES, threads=7
            ),
        )
    )


@pytest.fixture(scope="module")
def rows(small_dir):
    return read_labelled_features(small_dir)


def to_feature_matrix(rows):
    return rows[list(FEATURES)].to_numpy()


def held_out_r2(predictions):
    assert 0.2 <= predictions.is_holdout.mean() <= 0.3
    return r2(
        predictions[PRICE_LABEL][predictions.is_holdout],
        predictions.y_pred[predictions.is_holdout],
    )


@pytest.mark.parametrize(
    "query", [training.train_from_ticks, training.train_from_features]
)
def test_training_saves_best_model_per_metric_and_holdout_r2(
    spark, small_dir, results, outputs, rows, query
):
    inputs = rows
    if query is training.train_from_ticks:
        saved_features = (
            read_features(spark, f"{outputs[query]}/features").drop("row_id").toArrow()
        )
        assert_same_rows(
            saved_features, run_sql(features_sql.EXTRACT_FEATURES_LABELLED, small_dir)
        )
        inputs = saved_features.to_pandas()
    predictions = results[query].merge(inputs)
    assert len(predictions) == len(results[query]) == len(inputs)
    assert (
        0.9
        <= held_out_r2(predictions)
        == pytest.approx(read_metrics(spark, f"{outputs[query]}/metrics").first().r2)
    )
    best_models = {
        metric: load_model(spark, f"{outputs[query]}/model", metric)
        for metric in DEFAULT_CONFIG.metrics
    }
    assert set(predictions.model_kind) == {best_models["mean_mse"].kind}
    np.testing.assert_allclose(
        predictions.y_pred,
        best_models["mean_mse"].predict(to_feature_matrix(predictions)),
    )


@pytest.mark.parametrize(
    ("query", "least"),
    [(training.fit_gradient_boosting, 0.9), (training.fit_adaboost, 0.85)],
)
def test_boosting_models_meet_min_holdout_r2_and_are_saved(
    spark, results, outputs, rows, query, least
):
    predictions = results[query].merge(rows)
    saved_model = load_model(spark, outputs[query])
    assert len(predictions) == len(results[query]) == len(rows)
    assert held_out_r2(predictions) >= least
    np.testing.assert_allclose(
        predictions.y_pred, saved_model.predict(to_feature_matrix(predictions))
    )
    if saved_model.kind == "AB":
        train_labels = predictions[PRICE_LABEL][~predictions.is_holdout]
        assert predictions.y_pred.between(
            train_labels.min() - 1e-9, train_labels.max() + 1e-9
        ).all()
        assert predictions.y_pred.nunique() <= 400


@pytest.mark.parametrize(
    ("query", "kind", "share"),
    [
        (training.tune_random_forest, "RF", 0.1),
        (training.tune_adaboost, "AB", 0.15),
        (training.tune_gradient_boosting, "GB", 0.1),
    ],
)
def test_grid_search_selects_first_best_candidate_and_saves_model(
    spark, results, outputs, rows, query, kind, share
):
    grid = DEFAULT_GRIDS[kind]
    report = (
        results[query]
        .set_index(list(grid), drop=False)
        .loc[list(itertools.product(*grid.values()))]
    )
    assert len(report) == len(results[query])
    np.testing.assert_allclose(
        report.mean_mse, (report.mse_0 + report.mse_1 + report.mse_2) / 3
    )
    assert np.flatnonzero(report.is_best).tolist() == [report.mean_mse.argmin()]
    assert report.mean_mse.min() < share * rows[PRICE_LABEL].var()
    saved_model, (best_n_trees,) = (
        load_model(spark, outputs[query]),
        report.n_trees[report.is_best],
    )
    assert saved_model.kind == kind
    assert len(saved_model.trees) == best_n_trees or (
        kind == "AB" and len(saved_model.trees) < best_n_trees
    )
    assert (
        r2(rows[PRICE_LABEL], saved_model.predict(to_feature_matrix(rows))) > 1 - share
    )


def test_cross_validation_scores_default_models_on_every_fold(results, rows):
    scores = results[training.cross_validate_models].set_index(["model_kind", "fold"])
    assert sorted(scores.index) == sorted(
        itertools.product(DEFAULT_CONFIG.models, range(3))
    )
    assert scores.r2["RF"].min() >= 0.9
    assert scores.r2["AB"].min() >= 0.85
    for fold, test_rows in rows.groupby(rows.row_id % 3):
        train_rows = rows.drop(test_rows.index)
        weights = ridge(to_feature_matrix(train_rows), train_rows[PRICE_LABEL])
        residuals = (
            test_rows[PRICE_LABEL]
            - to_feature_matrix(test_rows) @ weights[:-1]
            - weights[-1]
        )
        assert set(scores.test_rows[:, fold]) == {len(test_rows)}
        assert scores.mse["LinearSVR", fold] == pytest.approx(np.mean(residuals**2))


def test_feature_importance_ranks_all_features_for_each_model(results, rows):
    report = results[training.feature_importance_by_model]
    assert set(report.model_kind) == set(DEFAULT_GRIDS)
    for kind, ranking in report.groupby("model_kind"):
        ranking = ranking.set_index("factor").loc[list(FEATURES)]
        assert list(ranking.importance_rank) == list(
            ranking.importance.abs().rank(method="first", ascending=False)
        )
        if kind == "LinearSVR":
            np.testing.assert_allclose(
                ranking.importance,
                ridge(to_feature_matrix(rows), rows[PRICE_LABEL])[:-1],
                atol=2e-4,
            )
        elif kind != "LR":
            assert ranking.importance.min() >= 0
            assert ranking.importance.sum() == pytest.approx(1, abs=0.002)
            assert SPREAD_FEATURES & set(ranking.index[ranking.importance_rank <= 5])


def test_top_ten_features_include_spread_feature(results):
    report = results[training.top_features_report].sort_values("importance_rank")
    assert list(report.importance_rank) == list(range(1, 11))
    assert len(set(report.factor) & set(FEATURES)) == 10
    assert report.importance.is_monotonic_decreasing
    assert 0.26 <= report.importance.sum() <= 1.001
    assert SPREAD_FEATURES & set(report.factor[:3])
