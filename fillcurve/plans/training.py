"""Fitting, tuning and comparing models. Unless said otherwise, they learn from the labelled stored features."""

import functools
import logging
from collections.abc import Callable

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, DEFAULT_GRIDS, Config
from fillcurve.errors import NoTrainingRowsError
from fillcurve.jobs.runs import RunPaths, run
from fillcurve.ml import fitting, grouped_linear
from fillcurve.ml.audit import audit_splits
from fillcurve.ml.importance import (
    FACTORS,
    coefficients,
    feature_importance,
    top_features,
)
from fillcurve.ml.linear import ABSOLUTE_LOSS
from fillcurve.ml.mllib import fit_with_mllib
from fillcurve.ml.model import Model
from fillcurve.ml.per_symbol import train_each_symbol
from fillcurve.ml.routing import predict_from_table
from fillcurve.ml.scoring import evaluate_predictions, predict, prediction
from fillcurve.ml.search import cross_validate, grid_search
from fillcurve.ml.training_set import TrainingSet
from fillcurve.operators import splits
from fillcurve.operators.cleaning import filter_labelled_rows
from fillcurve.operators.features import (
    fit_batch_scaler,
    materialize_feature_intervals,
    build_feature_rows,
)
from fillcurve.operators.lookups import join_lookup
from fillcurve.operators.scaling import centre_constant_columns, standardize
from fillcurve.schema import (
    FEATURES,
    INTERVAL_KEY,
    PRICE_LABEL,
    SCENARIO_KEY,
    SLIPPAGE_LABEL,
    SYMBOL_KEY,
)
from fillcurve.session import (
    run_in_parallel,
    materialize,
    make_work_dir_path,
    ensure_min_partitions,
    create_small_df,
)
from fillcurve.sources import tables
from fillcurve.sources.models import (
    StoredModel,
    has_model,
    load_model,
    select_models_for_metric,
    read_model_rows,
    save_linear_models,
    save_model,
)
from fillcurve.sources.outputs import create_overwrite_writer
from fillcurve.sources.replay import replay_as_csv
from fillcurve.sources.results import load_scaler, save_scaler

MIN_SYMBOL_ROWS = 20

_WEIGHTS_SCHEMA = "factor string, weight double"
_SCENARIO_SCHEMA = "symbol string, time_interval timestamp_ntz, order_size bigint"
_HOLDOUT_SCHEMA_TEMPLATE = "row_id bigint, {} double, is_holdout boolean, y_pred double"
_SELECTED_MODEL_SCHEMA = (
    f"{PRICE_LABEL} double, is_holdout boolean, model_kind string, y_pred double"
)

log = logging.getLogger(__name__)


def _return_empty_if_no_rows(schema: str) -> Callable:
    """Let a report on a model be empty, instead of failing, where there is nothing to fit the model to."""

    def decorate(report: Callable) -> Callable:
        @functools.wraps(report)
        def guarded(
            spark: SparkSession, *arguments: object, **options: object
        ) -> DataFrame:
            try:
                return report(spark, *arguments, **options)
            except NoTrainingRowsError as error:
                log.warning("%s: %s", report.__name__, error)
                return create_small_df(spark, [], schema)

        return guarded

    return decorate


def _load_labelled_rows(
    spark: SparkSession, data_dir: str, label: str = PRICE_LABEL
) -> DataFrame:
    return filter_labelled_rows(tables.stored_features(spark, data_dir), label)


def _save_and_reload(
    spark: SparkSession, model: Model | StoredModel, output: str | None
) -> Model | StoredModel:
    path = output or make_work_dir_path(spark, "model")
    save_model(spark, model, path)
    return load_model(spark, path)


def _train_on_stored_features(
    spark: SparkSession, data_dir: str, paths: RunPaths, config: Config
) -> DataFrame:
    config = replay_as_csv(
        tables.stored_features(spark, data_dir), paths.features, config
    )
    return run(spark, "TRAINING_ONLY", paths, config).predictions


@_return_empty_if_no_rows(f"{_SCENARIO_SCHEMA}, {_SELECTED_MODEL_SCHEMA}")
def train_from_ticks(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Build features from the raw feeds, tune and select models, save them, and predict with the winner."""
    paths = RunPaths.under(
        output or make_work_dir_path(spark, "training"), input_dir=data_dir
    )
    scored = run(spark, "TRAINING", paths, config).predictions
    return scored.select(
        *SCENARIO_KEY, PRICE_LABEL, "is_holdout", "model_kind", "y_pred"
    )


@_return_empty_if_no_rows(f"row_id bigint, {_SELECTED_MODEL_SCHEMA}")
def train_from_features(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Tune and select models on feature files, save them, and predict with the winner."""
    scored = _train_on_stored_features(
        spark,
        data_dir,
        RunPaths.under(output or make_work_dir_path(spark, "training")),
        config,
    )
    return scored.select("row_id", PRICE_LABEL, "is_holdout", "model_kind", "y_pred")


@_return_empty_if_no_rows(f"{_SCENARIO_SCHEMA}, y_pred double")
def train_then_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train least squares on stored history and export it; in a second run, predict the raw feeds from that file.

    If ``output`` already holds the exported model, as after a stop between the runs, only the second one is made.
    """
    config = Config(models=["LR"])
    folder = output or make_work_dir_path(spark, "train-then-predict")
    paths = RunPaths.under(f"{folder}/prediction", input_dir=data_dir)
    if not has_model(spark, paths.model):
        _train_on_stored_features(
            spark,
            data_dir,
            RunPaths.under(f"{folder}/training", export=paths.model),
            config,
        )
    return run(spark, "PREDICTION", paths, config).predictions.select(
        *SCENARIO_KEY, "y_pred"
    )


@_return_empty_if_no_rows(
    f"{_SCENARIO_SCHEMA}, {PRICE_LABEL} double, y_pred double, y_pred_rescaled double"
)
def predict_with_saved_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scaler and a linear model on the feeds' earlier dates, save both, and predict the latest quarter of dates.

    ``y_pred`` uses the saved scaler. ``y_pred_rescaled`` scales the later rows on themselves instead, as a run with
    the 'per_batch' scaler does, which hides from the model how the market has moved since training.
    """
    paths = RunPaths.under(output or make_work_dir_path(spark, "saved-scaler"))
    intervals = materialize_feature_intervals(*tables.load_feeds(spark, data_dir))
    is_later = splits.is_in_latest_dates(intervals)
    history = intervals.filter(~is_later)
    save_scaler(
        spark,
        centre_constant_columns(fit_batch_scaler(history, DEFAULT_CONFIG, labels=True)),
        paths.scaler,
    )

    rows = build_feature_rows(
        intervals, DEFAULT_CONFIG, labels=True, scaler=load_scaler(spark, paths.scaler)
    )
    model = _save_and_reload(
        spark, fitting.fit_linear_svr(rows.filter(~is_later)), paths.model
    )
    rescaled = standardize(predict(rows.filter(is_later), model), FEATURES)
    return rescaled.select(
        *SCENARIO_KEY, PRICE_LABEL, "y_pred", prediction(model).alias("y_pred_rescaled")
    )


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ways to set a quarter of the rows aside for testing: by row, by whole interval and by time."""
    rows = _load_labelled_rows(spark, data_dir)
    flags = [
        splits.is_holdout(rows, by).alias(f"holdout_by_{by}")
        for by in splits.SPLIT_STRATEGIES
    ]
    return rows.select("row_id", *INTERVAL_KEY, *flags)


@_return_empty_if_no_rows(_WEIGHTS_SCHEMA)
def fit_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The least-squares coefficients of the selling price."""
    return coefficients(
        spark,
        _save_and_reload(
            spark, fitting.fit_linear(_load_labelled_rows(spark, data_dir)), output
        ),
    )


@_return_empty_if_no_rows(_WEIGHTS_SCHEMA)
def fit_svr_squared(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The coefficients of the linear support vector regressor with squared loss."""
    return coefficients(
        spark,
        _save_and_reload(
            spark, fitting.fit_linear_svr(_load_labelled_rows(spark, data_dir)), output
        ),
    )


@_return_empty_if_no_rows(f"{_WEIGHTS_SCHEMA}, objective double")
def fit_svr_absolute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The coefficients of the linear support vector regressor with absolute loss, and the objective they reach."""
    rows = _load_labelled_rows(spark, data_dir)
    model = _save_and_reload(
        spark, fitting.fit_linear_svr(rows, loss=ABSOLUTE_LOSS), output
    )
    loss = (
        predict(rows, model).selectExpr(f"sum(abs({PRICE_LABEL} - y_pred))").first()[0]
    )
    penalty = (model.coefficients @ model.coefficients + model.intercept**2) / 2
    return coefficients(spark, model).withColumn(
        "objective", F.lit(float(penalty + loss))
    )


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    fit: Callable,
    label: str = PRICE_LABEL,
) -> DataFrame:
    rows = splits.split_holdout(_load_labelled_rows(spark, data_dir, label))
    saved = fit(rows.filter("NOT is_holdout"), label, path=output)
    return predict(ensure_min_partitions(rows), saved).select(
        "row_id", label, "is_holdout", "y_pred"
    )


@_return_empty_if_no_rows(_HOLDOUT_SCHEMA_TEMPLATE.format(PRICE_LABEL))
def fit_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """A random forest's selling price for its training rows and for a held-out quarter."""
    return _fit_and_predict(spark, data_dir, output, fitting.fit_random_forest)


@_return_empty_if_no_rows(_HOLDOUT_SCHEMA_TEMPLATE.format(PRICE_LABEL))
def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The selling price of gradient-boosted trees for their training rows and for a held-out quarter."""
    return _fit_and_predict(spark, data_dir, output, fitting.fit_gradient_boosting)


@_return_empty_if_no_rows(_HOLDOUT_SCHEMA_TEMPLATE.format(PRICE_LABEL))
def fit_adaboost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """AdaBoost's selling price for its training rows and for a held-out quarter."""
    return _fit_and_predict(spark, data_dir, output, fitting.fit_adaboost)


@_return_empty_if_no_rows(_HOLDOUT_SCHEMA_TEMPLATE.format(SLIPPAGE_LABEL))
def fit_slippage_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """A shallow forest's prediction of the share of an order that stays unsold."""

    def fit(rows: DataFrame, label: str, path: str | None) -> Model | StoredModel:
        forest = RandomForestRegressor(
            labelCol=label, numTrees=20, maxDepth=9, featureSubsetStrategy="all"
        )
        return _save_and_reload(
            spark, fit_with_mllib(rows, forest.setSeed(splits.SEED)), path
        )

    return _fit_and_predict(spark, data_dir, output, fit, SLIPPAGE_LABEL)


def _tune_model(
    spark: SparkSession, data_dir: str, output: str | None, kind: str
) -> DataFrame:
    report, best = grid_search(
        _load_labelled_rows(spark, data_dir),
        kind,
        DEFAULT_CONFIG.grid(kind),
        DEFAULT_CONFIG.cv,
    )
    if best is not None:
        save_model(spark, best, output or make_work_dir_path(spark, "model"))
    return report


def tune_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the random forest's grid, and save the best setting fitted on all rows."""
    return _tune_model(spark, data_dir, output, "RF")


def tune_adaboost(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate AdaBoost's grid, and save the best setting fitted on all rows."""
    return _tune_model(spark, data_dir, output, "AB")


def tune_gradient_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the gradient-boosted trees' grid, and save the best setting fitted on all rows."""
    return _tune_model(spark, data_dir, output, "GB")


def tune_linear_svr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the support vector regressor's grid, and save the best setting fitted on all rows."""
    return _tune_model(spark, data_dir, output, "LinearSVR")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four default model kinds, untuned, compared fold by fold on all four metrics."""
    untuned = {kind: [{}] for kind in DEFAULT_CONFIG.models}
    return cross_validate(
        _load_labelled_rows(spark, data_dir), untuned, DEFAULT_CONFIG.cv
    ).drop("point")


@_return_empty_if_no_rows(
    "model_kind string, factor string, importance double, importance_rank int"
)
def feature_importance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features ranked under each of the five model kinds."""
    rows = TrainingSet(_load_labelled_rows(spark, data_dir))
    models = run_in_parallel(
        spark,
        lambda kind: fitting.fit_and_save(rows, kind, {}),
        fitting.DEFAULT_SETTINGS,
    )
    return feature_importance(spark, models)


@_return_empty_if_no_rows("importance_rank int, factor string, importance double")
def top_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features that matter most to a forest that may use any feature at each split."""
    rows = splits.split_holdout(_load_labelled_rows(spark, data_dir)).filter(
        "NOT is_holdout"
    )
    forest = fitting.fit_random_forest(rows, max_features=len(FEATURES))
    return top_features(feature_importance(spark, [forest])).select(
        "importance_rank", "factor", "importance"
    )


def _train_symbol_models(
    spark: SparkSession, data_dir: str, path: str, config: Config
) -> DataFrame:
    rows = _load_labelled_rows(spark, data_dir)
    eligible = (
        rows.groupBy("symbol")
        .count()
        .filter(F.col("count") >= MIN_SYMBOL_ROWS)
        .select("symbol")
    )
    rows = splits.split_holdout(
        join_lookup(rows, eligible, SYMBOL_KEY, ["row_id"]), config.split_by
    )
    train_each_symbol(rows.filter("NOT is_holdout"), path, config)
    return rows


def train_per_symbol(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Give every security with enough rows its own winning models and hold-out metrics, and predict with them."""
    folder = output or make_work_dir_path(spark, "per-symbol")
    rows = _train_symbol_models(spark, data_dir, f"{folder}/models", config)
    saved = read_model_rows(spark, f"{folder}/models")
    winners = select_models_for_metric(
        saved, config.model_scoring, config.bundle, SYMBOL_KEY
    )
    scored = predict_from_table(rows, winners, SYMBOL_KEY)
    scored = materialize(
        scored.select(
            "row_id", "symbol", PRICE_LABEL, "is_holdout", "model_kind", "y_pred"
        )
    )
    create_overwrite_writer(
        evaluate_predictions(scored.filter("is_holdout"), SYMBOL_KEY),
        f"{folder}/metrics",
    ).save(format="json")
    return scored


def predict_per_symbol(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Train and save each security's own models; then score stored features and the raw feeds in two runs with them."""
    folder = output or make_work_dir_path(spark, "per-symbol")
    _train_symbol_models(spark, data_dir, f"{folder}/models", config)
    stored, fresh = (
        RunPaths.under(f"{folder}/{name}", input_dir=data_dir, model=f"{folder}/models")
        for name in ("stored", "fresh")
    )
    csv_config = replay_as_csv(
        tables.stored_features(spark, data_dir), stored.features, config
    )
    runs = [
        run(spark, mode, paths, settings).predictions.withColumn(
            "run_mode", F.lit(mode)
        )
        for mode, paths, settings in [
            ("PREDICTION_ONLY", stored, csv_config),
            ("PREDICTION", fresh, config),
        ]
    ]
    return DataFrame.unionByName(*runs, allowMissingColumns=True).selectExpr(
        "run_mode",
        "row_id",
        *SCENARIO_KEY,
        "model_kind IS NOT NULL AS has_model",
        "model_kind",
        "y_pred",
    )


def tune_linear_per_symbol(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """A tuned linear price model for every security, saved so that each can be loaded by its symbol."""
    c_values = DEFAULT_GRIDS["LinearSVR"]["c_value"]
    fits = materialize(
        grouped_linear.tune_per_symbol(_load_labelled_rows(spark, data_dir), c_values)
    )
    save_linear_models(fits, "LinearSVR", output or make_work_dir_path(spark, "models"))
    factors = F.explode(F.map_from_arrays(F.lit(list(FACTORS)), "weights")).alias(
        "factor", "weight"
    )
    return fits.select("symbol", factors, "best_c", "cv_mse", "train_rows")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's accuracy under a linear model retrained on all earlier history."""
    return grouped_linear.validate_walk_forward(_load_labelled_rows(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much splitting by row flatters a forest's accuracy, against splitting by interval or by time."""
    return audit_splits(_load_labelled_rows(spark, data_dir))
