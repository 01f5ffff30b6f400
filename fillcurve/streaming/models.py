"""Streaming jobs for model scoring, monitoring and refitting."""

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.errors import NoTrainingRowsError
from fillcurve.jobs.refresh import FeatureStore
from fillcurve.ml.grouped_linear import compute_moment_cells, cells_to_matrix
from fillcurve.ml.linear import linear_model, solve_squared_loss_svr
from fillcurve.ml.model import Model
from fillcurve.ml.scoring import evaluate_predictions, predict
from fillcurve.operators.cleaning import filter_labelled_rows, filter_scorable_rows
from fillcurve.operators.features import fan_out, scale_order_sizes
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.operators.scaling import Scaler, standardize
from fillcurve.schema import SCENARIO_KEY, TRAILING_FEATURE_NAMES
from fillcurve.session import materialize
from fillcurve.sources.models import bundle_to_df
from fillcurve.sources.stored_table import StoredTable, open_daily_table
from fillcurve.streaming.batches import for_each_batch, for_each_feed_batch


def open_predictions_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the predictions table maintained by ``maintain_predictions``."""
    return open_daily_table(spark, f"{path}/predictions", "trade_date")


def maintain_predictions(
    book: DataFrame,
    bars: DataFrame,
    model: Model,
    scaler: Scaler,
    path: str,
    config: Config = DEFAULT_CONFIG,
) -> DataStreamWriter:
    """Maintain a predicted price per interval and order size from both live feeds, using a fixed model and scaler.

    Each batch refreshes the features and rescores the (symbol, date) pairs whose features may have changed.
    """
    feature_store = FeatureStore(book.sparkSession, path, config)
    predictions_table = open_predictions_table(book.sparkSession, path)

    def process_batch(load_id: str, new_book: DataFrame, new_bars: DataFrame) -> None:
        affected_keys, dates = feature_store.apply(load_id, new_book, new_bars)
        features = feature_store.features.read(
            dates, among=broadcast_if_small(affected_keys)
        )
        scored_intervals = predict(
            standardize(features, TRAILING_FEATURE_NAMES, scaler),
            model,
            scale_order_sizes(config, scaler),
        )
        scored_df = fan_out(
            scored_intervals, config, False, scaler, "y_pred"
        ).withColumn("y_pred", F.expr("y_pred[order_size]"))
        predictions = scored_df.select(
            *SCENARIO_KEY, "y_pred", F.to_date("time_interval").alias("trade_date")
        )
        predictions_table.replace(load_id, predictions, affected_keys)

    return for_each_feed_batch(book, bars, process_batch)


def score_features(features: DataFrame, model: Model, path: str) -> DataStreamWriter:
    """Append a prediction for every complete feature row to the Parquet table at ``path``, exactly once."""
    scored_df = predict(filter_scorable_rows(features), model).select(
        "row_id", *SCENARIO_KEY, "y_pred"
    )
    return scored_df.writeStream.format("parquet").option("path", path)


def open_accuracy_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the daily metrics table maintained by ``track_accuracy``."""
    return StoredTable(spark, f"{path}/accuracy")


def track_accuracy(features: DataFrame, model: Model, path: str) -> DataStreamWriter:
    """Maintain the model's four metrics per trade date over all labelled rows so far. State is one row per date."""
    table = open_accuracy_table(features.sparkSession, path)
    daily_metrics = evaluate_predictions(
        predict(filter_labelled_rows(features), model),
        [F.to_date("time_interval").alias("trade_date")],
    )

    def write_batch(load_id: str, metrics: DataFrame) -> None:
        # Spark commits state only once a batch is fully consumed, so materialize it even if it was already applied.
        table.overwrite(load_id, materialize(metrics))

    return for_each_batch(daily_metrics, write_batch).outputMode("complete")


def open_refitted_model_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the ``refit_linear`` table (standalone model and ``train_rows``), empty until a usable row arrives."""
    return StoredTable(spark, f"{path}/model")


def refit_linear(
    features: DataFrame, path: str, c_value: float = 1.0
) -> DataStreamWriter:
    """Refit a squared-loss linear SVR after each batch, using all labelled rows so far.

    State is the 1,600 cells of the moment matrix, so the cost per batch does not grow with history.
    """
    spark = features.sparkSession
    table = open_refitted_model_table(spark, path)

    def refit(load_id: str, cells: DataFrame) -> None:
        model_df, train_rows = bundle_to_df(spark, {}), 0
        with contextlib.suppress(NoTrainingRowsError):
            moments = cells_to_matrix(cells)
            model_df = bundle_to_df(
                spark,
                {
                    None: linear_model(
                        "LinearSVR", solve_squared_loss_svr(moments, c_value)
                    )
                },
            )
            train_rows = int(moments[-2, -2])
        table.overwrite(
            load_id, model_df.withColumn("train_rows", F.lit(train_rows).cast("bigint"))
        )

    return for_each_batch(
        compute_moment_cells(filter_labelled_rows(features)), refit
    ).outputMode("complete")
