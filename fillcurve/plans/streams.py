"""Streaming jobs that replay the stored tables in arrival order and stop once all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG
from fillcurve.functions.times import to_epoch_minutes
from fillcurve.operators.features import fit_batch_scaler, materialize_feature_intervals
from fillcurve.session import make_work_dir_path
from fillcurve.sources import tables
from fillcurve.sources.models import load_model
from fillcurve.sources.replay import replay_as_stream
from fillcurve.sources.results import load_scaler, save_scaler
from fillcurve.streaming import book, models
from fillcurve.streaming.batches import catch_up


def _replay_snapshots(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return replay_as_stream(
        tables.minute_book(spark, data_dir),
        to_epoch_minutes("received_at"),
        f"{folder}/landing/book",
    )


def _bars(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return replay_as_stream(
        tables.hourly_bars(spark, data_dir),
        to_epoch_minutes("received_at"),
        f"{folder}/landing/bars",
    )


def _replay_features(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return replay_as_stream(
        tables.stored_features(spark, data_dir),
        F.col("row_id"),
        f"{folder}/landing/features",
    )


def stream_ingest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid snapshots, quarantine the rest, and return each snapshot's status."""
    folder = make_work_dir_path(spark, "stream")
    catch_up(
        book.ingest_book(_replay_snapshots(spark, data_dir, folder), folder),
        f"{folder}/checkpoint",
    )
    return book.read_ingested(spark, folder).select(
        "snapshot_id", "symbol", "minute_ts", "status"
    )


def stream_enrich_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid snapshot with the latest bar for its hour, handling late-arriving and revised bars."""
    folder = make_work_dir_path(spark, "stream")
    feeds = _replay_snapshots(spark, data_dir, folder), _bars(spark, data_dir, folder)
    catch_up(book.enrich_with_bars(*feeds, folder), f"{folder}/checkpoint")
    return book.open_enriched_table(spark, folder).read()


def stream_cost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute selling prices and unfilled fractions, updating intervals that receive late snapshots."""
    folder = make_work_dir_path(spark, "stream")
    catch_up(
        book.maintain_cost_curves(_replay_snapshots(spark, data_dir, folder), folder),
        f"{folder}/checkpoint",
    )
    return book.open_cost_curves_table(spark, folder).read()


def stream_trailing_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate depth, imbalance and spread over 15-minute and one-hour windows that slide every five minutes."""
    folder = make_work_dir_path(spark, "stream")
    catch_up(
        book.maintain_trailing_liquidity(
            _replay_snapshots(spark, data_dir, folder), folder
        ),
        f"{folder}/checkpoint",
    )
    return book.read_trailing_liquidity(spark, folder)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order size against the latest order book snapshot for each symbol."""
    folder = make_work_dir_path(spark, "stream")
    catch_up(
        book.maintain_latest_quotes(_replay_snapshots(spark, data_dir, folder), folder),
        f"{folder}/checkpoint",
    )
    return book.open_latest_quotes_table(spark, folder).read()


def stream_predict_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict selling prices from the snapshot and bar streams, using a model and scaler saved before streaming."""
    folder = make_work_dir_path(spark, "stream")
    history_df = materialize_feature_intervals(
        *tables.load_feeds(spark, data_dir), labels=False
    )
    save_scaler(
        spark,
        fit_batch_scaler(history_df, DEFAULT_CONFIG, labels=False),
        f"{folder}/scaler",
    )

    model = load_model(spark, tables.models_path(data_dir), bundle="forest")
    scaler = load_scaler(spark, f"{folder}/scaler")
    feeds = _replay_snapshots(spark, data_dir, folder), _bars(spark, data_dir, folder)
    catch_up(
        models.maintain_predictions(*feeds, model, scaler, folder),
        f"{folder}/checkpoint",
    )
    return models.open_predictions_table(spark, folder).read().drop("trade_date")


def stream_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete feature row using the live model with the lowest mean absolute error."""
    folder = make_work_dir_path(spark, "stream")
    model = load_model(spark, tables.models_path(data_dir), "mean_mae")
    writer = models.score_features(
        _replay_features(spark, data_dir, folder), model, f"{folder}/predictions"
    )
    catch_up(writer, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/predictions")


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's evaluation metrics per trade date."""
    folder = make_work_dir_path(spark, "stream")
    model = load_model(spark, tables.models_path(data_dir))
    catch_up(
        models.track_accuracy(_replay_features(spark, data_dir, folder), model, folder),
        f"{folder}/checkpoint",
    )
    return models.open_accuracy_table(spark, folder).read()


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save a linear price model after each micro-batch, and return its final coefficients."""
    folder = make_work_dir_path(spark, "stream")
    catch_up(
        models.refit_linear(_replay_features(spark, data_dir, folder), folder),
        f"{folder}/checkpoint",
    )
    coefficients_expr = "inline(array_append(coefficients, ('intercept' AS feature, intercept AS weight))) AS (factor, weight)"
    return (
        models.open_refitted_model_table(spark, folder)
        .read()
        .selectExpr(coefficients_expr, "train_rows")
    )
