"""Feed and file ingestion, and incremental batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.functions.times import to_epoch_minutes
from fillcurve.jobs import ingest, upserts
from fillcurve.jobs.refresh import FeatureStore
from fillcurve.schema import BAR_SPREAD_COLUMN, BAR_VALUE_COLUMNS, level_columns
from fillcurve.session import make_work_dir_path
from fillcurve.sources import deliveries, tables
from fillcurve.sources.replay import (
    compute_batch_boundaries,
    split_into_batches,
    replay_as_csv,
)
from fillcurve.sources.results import read_features


def ingest_minute_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the minute feed from CSV into a typed table, quarantining incomplete and malformed snapshots."""
    output_dir = output or make_work_dir_path(spark, "minute-book")
    config = replay_as_csv(tables.minute_book(spark, data_dir), f"{output_dir}/feed")
    return ingest.load_minute_book(
        spark, f"{output_dir}/feed", f"{output_dir}/table", config
    ).valid


def ingest_hourly_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the hourly feed from CSV into a typed table, quarantining incomplete and malformed bars."""
    output_dir = output or make_work_dir_path(spark, "hourly-bars")
    config = replay_as_csv(tables.hourly_bars(spark, data_dir), f"{output_dir}/feed")
    return ingest.load_hourly_bars(
        spark, f"{output_dir}/feed", f"{output_dir}/table", config
    ).valid


def enrich_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each valid snapshot to every bar for its symbol and hour, adding the bar's liquidity proxy."""
    return ingest.enrich_feeds(*tables.load_feeds(spark, data_dir)).rows.select(
        "snapshot_id",
        "bar_id",
        "symbol",
        "minute_ts",
        *level_columns(1),
        *BAR_VALUE_COLUMNS,
        BAR_SPREAD_COLUMN,
    )


def read_book_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order book feed files of any depth and column order into one table of book levels."""
    return deliveries.parse_book_levels(tables.feed_files(spark, data_dir))


def read_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly feed files with any column order into one typed table."""
    return deliveries.bars(tables.feed_files(spark, data_dir))


def validate_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each feed file, count its valid lines and quarantine those that cannot be loaded."""
    return ingest.validate_deliveries(
        tables.feed_files(spark, data_dir),
        output or make_work_dir_path(spark, "quarantine"),
    )


def load_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots from vendor files, allowing extra columns, and join each to the latest bar for its hour."""
    return ingest.load_histories(tables.vendor_files(spark, data_dir)).rows


def upsert_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly feed in batches and return the latest bar per symbol and hour."""
    table_dir = make_work_dir_path(spark, "current-bars")
    for batch_id, batch_df in enumerate(
        split_into_batches(
            tables.hourly_bars(spark, data_dir), to_epoch_minutes("received_at")
        )
    ):
        table = upserts.upsert_bars(table_dir, str(batch_id), batch_df)
    return table.read()


def upsert_minute_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the minute feed in batches and return the latest snapshot per symbol and minute."""
    table_dir = make_work_dir_path(spark, "current-book")
    for batch_id, batch_df in enumerate(
        split_into_batches(
            tables.minute_book(spark, data_dir), to_epoch_minutes("received_at")
        )
    ):
        table = upserts.upsert_snapshots(table_dir, str(batch_id), batch_df)
    return table.read()


def upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feature files from overlapping runs and return one row per symbol, interval and order size."""
    work_dir = make_work_dir_path(spark, "feature-store")
    for batch_id, batch_df in enumerate(
        split_into_batches(tables.stored_features(spark, data_dir), F.col("row_id"))
    ):
        run_dir = f"{work_dir}/run-{batch_id}"
        config = replay_as_csv(batch_df, run_dir)
        table = upserts.upsert_features(
            f"{work_dir}/store",
            str(batch_id),
            read_features(spark, run_dir, config=config),
        )
    return table.read()


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the unscaled feature table from batches of both feeds."""
    book_df, bars_df = tables.load_feeds(spark, data_dir)
    store = FeatureStore(spark, make_work_dir_path(spark, "features"))
    arrival_minute = to_epoch_minutes("received_at")
    boundaries = compute_batch_boundaries(book_df, arrival_minute)
    for batch_id, feed_batches in enumerate(
        zip(
            split_into_batches(book_df, arrival_minute, boundaries),
            split_into_batches(bars_df, arrival_minute, boundaries),
        )
    ):
        store.apply(str(batch_id), *feed_batches)
    return store.read()
