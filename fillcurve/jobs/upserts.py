"""Upsert jobs that maintain the current row per key as late, duplicate and corrected rows arrive.

Precedence depends only on row values, so upserts are idempotent and independent of load order.
Each function merges one load and returns the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.operators.cleaning import (
    BAR_PRECEDENCE,
    SNAPSHOT_PRECEDENCE,
    nullify_non_finite,
    get_latest_valid_bars,
    filter_scorable_rows,
    filter_valid_snapshots,
)
from fillcurve.schema import HOUR_KEY, INTERVAL_KEY, LABELS, PRICE_LABEL, SCENARIO_KEY
from fillcurve.sources.stored_table import StoredTable, open_daily_table


def upsert_bars(path: str, load_id: str, bars: DataFrame) -> StoredTable:
    """Upsert bars, keeping the most recently received valid bar per symbol and hour."""
    table = open_daily_table(bars.sparkSession, path, "hour_start")
    table.upsert(load_id, get_latest_valid_bars(bars), HOUR_KEY, BAR_PRECEDENCE)
    return table


def upsert_snapshots(path: str, load_id: str, book: DataFrame) -> StoredTable:
    """Upsert snapshots, keeping the most recently received valid snapshot per symbol and minute."""
    table = open_daily_table(book.sparkSession, path, "minute_ts")
    snapshots = filter_valid_snapshots(book).drop("trade_date", "hour_of_day")
    table.upsert(load_id, snapshots, ["symbol", "minute_ts"], SNAPSHOT_PRECEDENCE)
    return table


def upsert_features(path: str, load_id: str, features: DataFrame) -> StoredTable:
    """Upsert one complete feature row per symbol, interval and order size, preferring labelled, then newer rows."""
    table = open_daily_table(
        features.sparkSession, path, "time_interval", alike=INTERVAL_KEY
    )
    missing_labels = {
        name: F.lit(None).cast("double")
        for name in LABELS
        if name not in features.columns
    }
    updates_df = nullify_non_finite(
        filter_scorable_rows(features).withColumns(missing_labels), LABELS
    )
    table.upsert(
        load_id, updates_df, SCENARIO_KEY, [f"{PRICE_LABEL} IS NOT NULL", "row_id"]
    )
    return table
