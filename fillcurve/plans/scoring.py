"""Batch prediction with saved models and evaluation against labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.functions.metrics import regression_metrics
from fillcurve.jobs.runs import RunPaths, RunResult, run
from fillcurve.ml.audit import audit_price_impact
from fillcurve.ml.scoring import evaluate_predictions, predict, predict_with_models
from fillcurve.ml.selection import select_best
from fillcurve.operators.cleaning import filter_labelled_rows, filter_scorable_rows
from fillcurve.operators.orders import extract_order_features
from fillcurve.schema import PRICE_LABEL, SCENARIO_KEY
from fillcurve.session import make_work_dir_path, ensure_min_partitions
from fillcurve.sources import tables
from fillcurve.sources.models import load_model, load_models
from fillcurve.sources.replay import replay_as_csv


def _predict_from_ticks(
    spark: SparkSession, data_dir: str, output: str | None, bundle: str, labels: bool
) -> RunResult:
    output_dir = output or make_work_dir_path(spark, "prediction")
    paths = RunPaths.under(
        output_dir, input_dir=data_dir, model=tables.models_path(data_dir)
    )
    return run(spark, "PREDICTION", paths, Config(bundle=bundle), labels)


def _predict_from_features(
    spark: SparkSession, data_dir: str, output: str | None, bundle: str, labels: bool
) -> RunResult:
    output_dir = output or make_work_dir_path(spark, "prediction")
    paths = RunPaths.under(output_dir, model=tables.models_path(data_dir))
    config = replay_as_csv(
        tables.stored_features(spark, data_dir), paths.features, Config(bundle=bundle)
    )
    return run(spark, "PREDICTION_ONLY", paths, config, labels)


def predict_from_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the selling price per order size from the raw feeds, using the standalone model in the 'forest' bundle."""
    return _predict_from_ticks(
        spark, data_dir, output, "forest", labels=False
    ).predictions.select(*SCENARIO_KEY, "y_pred")


def evaluate_from_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the live model on labelled features built from the raw feeds."""
    return _predict_from_ticks(spark, data_dir, output, "live", labels=True).metrics


def predict_from_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each complete stored feature row with the live model."""
    predictions_df = _predict_from_features(
        spark, data_dir, output, "live", labels=False
    ).predictions
    return predictions_df.select("row_id", *SCENARIO_KEY, "y_pred")


def evaluate_from_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the previous model on the labelled stored features."""
    return _predict_from_features(
        spark, data_dir, output, "previous", labels=True
    ).metrics


def predict_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sell order's price from prior market data and return it with the price computed from the book."""
    model = load_model(spark, tables.models_path(data_dir))
    order_features_df = extract_order_features(
        tables.sell_orders(spark, data_dir), *tables.load_feeds(spark, data_dir)
    )
    return predict(order_features_df, model).select(
        "order_id", *SCENARIO_KEY, "y_pred", PRICE_LABEL
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete stored feature row with every saved model."""
    scorable_df = filter_scorable_rows(
        ensure_min_partitions(tables.stored_features(spark, data_dir))
    )
    return predict_with_models(
        scorable_df, load_models(spark, tables.models_path(data_dir)), ["row_id"]
    ).drop("model_kind")


def select_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best saved model per symbol and metric, evaluated on the labelled stored features."""
    labelled_df = filter_labelled_rows(
        ensure_min_partitions(tables.stored_features(spark, data_dir))
    )
    predictions_df = predict_with_models(
        labelled_df,
        load_models(spark, tables.models_path(data_dir)),
        ["symbol", PRICE_LABEL],
    )
    metrics_df = evaluate_predictions(
        predictions_df, ["symbol", "model_id", "model_kind"]
    ).drop("scored_rows")
    return select_best(
        metrics_df, DEFAULT_CONFIG.metrics, F.col("model_id"), ["symbol"], decimals=6
    )


def error_by_size_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's error metrics by order size and hour of day."""
    model = load_model(spark, tables.models_path(data_dir))
    return (
        predict(filter_labelled_rows(tables.stored_features(spark, data_dir)), model)
        .groupBy("order_size", F.hour("time_interval").alias("hour_of_day"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(F.col(PRICE_LABEL) - F.col("y_pred")).alias("mean_error"),
            *regression_metrics(),
        )
    )


def price_impact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved model captures the price impact of larger orders, which overall accuracy does not show."""
    models = load_models(spark, tables.models_path(data_dir))
    return audit_price_impact(
        filter_labelled_rows(tables.stored_features(spark, data_dir)), models
    )
