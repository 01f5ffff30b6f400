"""Loaders for the Parquet tables in a data directory, each validated against its declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fillcurve import schema
from fillcurve.session import ensure_min_partitions
from fillcurve.sources.feeds import read_hourly_bars, read_minute_book
from fillcurve.sources.files import conform_to_schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def models_path(data_dir: str) -> str:
    """Return the path of the saved models table."""
    return table_path(data_dir, "saved_models")


def _read(
    spark: SparkSession, data_dir: str, name: str, column_types: Mapping[str, str]
) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), column_types, name
    )


def minute_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order book snapshots."""
    return read_minute_book(spark, table_path(data_dir, "minute_book"))


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw hourly bars."""
    return read_hourly_bars(spark, table_path(data_dir, "hourly_bars"))


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the minute book and the hourly bars."""
    return minute_book(spark, data_dir), hourly_bars(spark, data_dir)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scaled feature rows saved by earlier runs."""
    return _read(spark, data_dir, "stored_features", schema.FEATURE_TYPES)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files for both feeds, one file per row."""
    return ensure_min_partitions(
        _read(spark, data_dir, "feed_files", schema.FEED_FILE_TYPES)
    )


def vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor CSV files for both feeds, which contain full histories for a subset of securities."""
    return ensure_min_partitions(
        _read(spark, data_dir, "vendor_files", schema.FEED_FILE_TYPES)
    )


def sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sell orders submitted by a trading desk for pricing."""
    return _read(spark, data_dir, "sell_orders", schema.SELL_ORDER_TYPES)


def run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved order size and interval length configurations."""
    return _read(spark, data_dir, "run_configs", schema.RUN_CONFIG_TYPES)
