"""Streaming jobs over the raw feeds. Each job writes under its ``path`` and has a matching reader function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fillcurve.config import DEFAULT_CONFIG, INTERVAL_MINUTES, Config
from fillcurve.functions.times import (
    parse_day_first_timestamp,
    hour_start,
    to_epoch_minutes,
    from_epoch_minutes,
)
from fillcurve.jobs.upserts import upsert_bars
from fillcurve.operators.cleaning import (
    SNAPSHOT_PRECEDENCE,
    get_latest_valid_bars,
    get_latest_per_key,
    get_rejection_reason,
    filter_valid_snapshots,
)
from fillcurve.operators.enrichment import enrich_book
from fillcurve.operators.features import prepare_snapshots
from fillcurve.operators.pricing import (
    get_bid_columns,
    aggregate_bid_totals,
    build_book_from_totals,
    compute_cost_curves,
)
from fillcurve.operators.rolling import build_feature_sql, aggregate_slot_totals
from fillcurve.schema import (
    BAR_SPREAD_COLUMN,
    BOOK_MEASURES,
    HISTORY_BAR_VALUE_COLUMNS,
    HORIZONS,
    HOUR_KEY,
    INTERVAL_KEY,
    LABELS,
    SCENARIO_KEY,
    build_trailing_features,
)
from fillcurve.session import cached, materialize
from fillcurve.sources.files import write_table
from fillcurve.sources.stored_table import StoredTable, open_daily_table
from fillcurve.streaming.batches import for_each_batch, for_each_feed_batch

ALLOWED_LATENESS_MINUTES = 5

_SNAPSHOT_KEY = ("snapshot_id", "symbol", "minute_ts")
_LIQUIDITY_HORIZONS = {suffix: HORIZONS[suffix] for suffix in ("15t", "1h")}
_LIQUIDITY_COLUMNS = build_trailing_features(BOOK_MEASURES, _LIQUIDITY_HORIZONS)


def ingest_book(book: DataFrame, path: str) -> DataStreamWriter:
    """Append valid snapshots to ``path``/book and invalid ones to ``path``/quarantine, with a status column.

    A valid snapshot is 'late' if it arrived more than five minutes after its interval ended, otherwise 'on_time'.
    """
    deadline = from_epoch_minutes(
        to_epoch_minutes("minute_ts", INTERVAL_MINUTES)
        + INTERVAL_MINUTES
        + ALLOWED_LATENESS_MINUTES
    )
    arrival_status = F.when(F.col("received_at") > deadline, "late").otherwise(
        "on_time"
    )
    status = F.coalesce(get_rejection_reason(book, F.col("minute_ts")), arrival_status)

    def write_batch(load_id: str, df: DataFrame) -> None:
        is_valid = F.col("status").isin("late", "on_time")
        # A replayed batch overwrites its own directories, so it creates no duplicates.
        with cached(df):
            write_table(df.filter(is_valid), f"{path}/book/load={load_id}")
            write_table(df.filter(~is_valid), f"{path}/quarantine/load={load_id}")

    parsed_book = book.withColumn("minute_ts", parse_day_first_timestamp("time_minute"))
    return for_each_batch(parsed_book.withColumn("status", status), write_batch)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read all snapshots written by ``ingest_book``, including quarantined ones."""
    return spark.read.parquet(f"{path}/book").unionByName(
        spark.read.parquet(f"{path}/quarantine")
    )


def open_enriched_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of snapshots joined to their latest bars, maintained by ``enrich_with_bars``."""
    return open_daily_table(spark, f"{path}/enriched", "minute_ts")


def enrich_with_bars(book: DataFrame, bars: DataFrame, path: str) -> DataStreamWriter:
    """Join each valid snapshot to the latest bar for its hour and upsert the result, regardless of arrival order."""
    enriched_table = open_enriched_table(book.sparkSession, path)

    def process_batch(load_id: str, new_book: DataFrame, new_bars: DataFrame) -> None:
        bar_table = upsert_bars(f"{path}/bars", load_id, new_bars)
        snapshots = filter_valid_snapshots(new_book).select(*_SNAPSHOT_KEY)
        revised_dates = bar_table.changed_by(load_id)
        dates = {*enriched_table.partitions_of(snapshots), *revised_dates}
        if enriched_table.live_folders():
            existing_df = enriched_table.read(revised_dates).withColumn(
                "hour_start", hour_start("minute_ts")
            )
            affected_df = existing_df.join(
                get_latest_valid_bars(new_bars), list(HOUR_KEY), "left_semi"
            )
            snapshots = snapshots.union(affected_df.select(*_SNAPSHOT_KEY))
        enriched_df = enrich_book(snapshots, bar_table.read(dates))
        enriched_df = enriched_df.select(
            *_SNAPSHOT_KEY, "bar_id", *HISTORY_BAR_VALUE_COLUMNS, BAR_SPREAD_COLUMN
        )
        enriched_table.upsert(load_id, enriched_df, _SNAPSHOT_KEY)

    return for_each_feed_batch(book, bars, process_batch)


def open_cost_curves_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the cost curves table maintained by ``maintain_cost_curves``."""
    return open_daily_table(spark, f"{path}/curves", "time_interval")


def maintain_cost_curves(
    book: DataFrame, path: str, config: Config = DEFAULT_CONFIG
) -> DataStreamWriter:
    """Add each batch to the stored bid totals per interval, and reprice only the affected intervals."""
    totals_table = open_daily_table(
        book.sparkSession, f"{path}/totals", "time_interval"
    )
    curves_table = open_cost_curves_table(book.sparkSession, path)

    def process_batch(load_id: str, snapshots: DataFrame) -> None:
        batch_totals = materialize(
            aggregate_bid_totals(snapshots, config.interval_minutes)
        )
        totals_table.accumulate(load_id, batch_totals, INTERVAL_KEY)
        affected_keys = batch_totals.select(*INTERVAL_KEY)
        curves = compute_cost_curves(
            build_book_from_totals(
                totals_table.read(totals_table.changed_by(load_id), affected_keys)
            ),
            config.order_sizes,
        )
        curves_table.replace(
            load_id, curves.select(*SCENARIO_KEY, "snapshots", *LABELS), affected_keys
        )

    return for_each_batch(filter_valid_snapshots(book), process_batch)


def _open_liquidity_table(spark: SparkSession, path: str) -> StoredTable:
    return open_daily_table(spark, f"{path}/windows", "window_end")


def maintain_trailing_liquidity(book: DataFrame, path: str) -> DataStreamWriter:
    """Maintain sums and counts over 15-minute and one-hour windows that slide every five minutes.

    Each batch is pre-aggregated to five-minute totals before each total is exploded into its twelve windows.
    """
    liquidity_table = _open_liquidity_table(book.sparkSession, path)
    agg_columns = [
        "snapshots",
        *[f"{measure}_{agg}" for measure in BOOK_MEASURES for agg in ("sum", "count")],
    ]
    contributions = [
        F.expr(f"if(age <= {horizon_minutes}, {column}, null) AS {column}_{suffix}")
        for suffix, horizon_minutes in _LIQUIDITY_HORIZONS.items()
        for column in agg_columns
    ]
    offsets = F.sequence(
        F.lit(INTERVAL_MINUTES),
        F.lit(max(_LIQUIDITY_HORIZONS.values())),
        F.lit(INTERVAL_MINUTES),
    )

    def process_batch(load_id: str, snapshots: DataFrame) -> None:
        with cached(
            aggregate_slot_totals(snapshots, BOOK_MEASURES, INTERVAL_MINUTES)
        ) as slots:
            window_end = from_epoch_minutes(F.expr("slot + age")).alias("window_end")
            batch_totals = slots.withColumn("age", F.explode(offsets)).select(
                "symbol", window_end, *contributions
            )
            liquidity_table.accumulate(load_id, batch_totals, ["symbol", "window_end"])

    return for_each_batch(prepare_snapshots(book), process_batch)


def read_trailing_liquidity(spark: SparkSession, path: str) -> DataFrame:
    """Return snapshot counts, depth, imbalance and spread per window written by ``maintain_trailing_liquidity``."""
    counts = [
        f"coalesce(snapshots_{suffix}, 0) AS snapshots_{suffix}"
        for suffix in _LIQUIDITY_HORIZONS
    ]
    features = [
        build_feature_sql(
            f, f"{f.measure}_sum_{f.suffix}", f"{f.measure}_count_{f.suffix}"
        )
        for f in _LIQUIDITY_COLUMNS
    ]
    return (
        _open_liquidity_table(spark, path)
        .read()
        .selectExpr("symbol", "window_end", *counts, *features)
    )


def open_latest_quotes_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the ``maintain_latest_quotes`` table. It has one partition because most securities change in every batch."""
    return StoredTable(spark, f"{path}/board")


def maintain_latest_quotes(
    book: DataFrame, path: str, config: Config = DEFAULT_CONFIG
) -> DataStreamWriter:
    """Maintain a sell quote per order size from each security's latest snapshot. State is one row per security."""
    quotes_table = open_latest_quotes_table(book.sparkSession, path)
    bids = filter_valid_snapshots(book).select(
        "symbol", "minute_ts", *SNAPSHOT_PRECEDENCE, *get_bid_columns(book)
    )

    def process_batch(load_id: str, df: DataFrame) -> None:
        # Spark commits state only once a batch is fully consumed, so materialize it even if it was already applied.
        updated_snapshots = materialize(df)
        curves = compute_cost_curves(updated_snapshots, config.order_sizes)
        quotes = curves.select(
            "symbol", "order_size", "snapshot_id", "minute_ts", *LABELS
        )
        quotes_table.replace(load_id, quotes, updated_snapshots.select("symbol"))

    latest_snapshots = get_latest_per_key(
        bids, ["symbol"], ["minute_ts", *SNAPSHOT_PRECEDENCE]
    )
    return for_each_batch(latest_snapshots, process_batch).outputMode("update")
