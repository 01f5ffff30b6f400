"""Ingest raw feeds into typed tables. Each job overwrites its own output, so reruns are idempotent."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.functions.planning import with_pushdown_barrier
from fillcurve.functions.times import (
    parse_day_first_timestamp,
    hour_start,
    parse_year_first_timestamp,
)
from fillcurve.operators import histories
from fillcurve.operators.cleaning import (
    get_rejection_reason,
    filter_valid_bars,
    filter_valid_snapshots,
)
from fillcurve.operators.enrichment import enrich_book
from fillcurve.operators.lookups import join_lookup
from fillcurve.schema import (
    BAR_VALUE_COLUMNS,
    HISTORY_BAR_VALUE_COLUMNS,
    HOUR_KEY,
    quoted,
)
from fillcurve.session import materialize
from fillcurve.sources import deliveries
from fillcurve.sources.feeds import read_hourly_bars, read_minute_book
from fillcurve.sources.files import write_table
from fillcurve.sources.outputs import create_overwrite_writer

_PARTITION_COLUMNS = ("status", "trade_date")

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """Valid rows and rejected rows (with their ``status``) read back from the target table, plus row counts."""

    valid: DataFrame
    rejected: DataFrame
    rows_read: int
    rows_kept: int


class EnrichmentResult(NamedTuple):
    """Snapshots joined to their bars, with counts of valid snapshots, valid bars and joined rows."""

    rows: DataFrame
    snapshots: int
    bars: int
    joined: int


def load_minute_book(
    spark: SparkSession, source: str, target: str, config: Config = DEFAULT_CONFIG
) -> LoadResult:
    """Load snapshots from ``source`` into ``target``, partitioned by ``status`` and, for valid rows, by date."""
    feed_df = read_minute_book(spark, source, config)
    return _load_feed(
        feed_df,
        "minute_ts",
        parse_day_first_timestamp("time_minute"),
        filter_valid_snapshots(feed_df).columns,
        target,
    )


def load_hourly_bars(
    spark: SparkSession, source: str, target: str, config: Config = DEFAULT_CONFIG
) -> LoadResult:
    """Load bars from ``source`` into ``target``, partitioned by ``status`` and, for valid rows, by date."""
    feed_df = read_hourly_bars(spark, source, config)
    return _load_feed(
        feed_df,
        "time_hour_clean",
        parse_year_first_timestamp("time_hour"),
        filter_valid_bars(feed_df).columns,
        target,
    )


def _load_feed(
    feed_df: DataFrame,
    ts_col: str,
    ts_expr: Column,
    valid_columns: Sequence[str],
    target: str,
) -> LoadResult:
    """Write the feed to ``target`` in a single pass, collecting row counts during the write."""
    is_valid = F.col("status") == "valid"
    observation = Observation()
    output_df = (
        feed_df.withColumn(ts_col, with_pushdown_barrier(ts_expr))
        .withColumn(
            "status",
            F.coalesce(get_rejection_reason(feed_df, F.col(ts_col)), F.lit("valid")),
        )
        .withColumns(
            {
                "trade_date": F.when(is_valid, F.to_date(ts_col)),
                "hour_of_day": F.hour(ts_col),
            }
        )
        .hint("rebalance", *_PARTITION_COLUMNS)
        .observe(
            observation, F.count("*").alias("read"), F.count_if(is_valid).alias("kept")
        )
    )
    create_overwrite_writer(output_df, target, _PARTITION_COLUMNS).save(
        format="parquet"
    )
    rows_read = observation.get["read"]
    rows_kept = observation.get["kept"]
    log.info("%s: read %d rows, kept %d", target, rows_read, rows_kept)

    stored_df = feed_df.sparkSession.read.schema(output_df.schema).parquet(target)
    rejected_df = stored_df.filter(~is_valid).select(
        *map(quoted, feed_df.drop("status").columns), "status"
    )
    return LoadResult(
        stored_df.filter(is_valid).select(*map(quoted, valid_columns)),
        rejected_df,
        rows_read,
        rows_kept,
    )


def enrich_feeds(book: DataFrame, bars: DataFrame) -> EnrichmentResult:
    """Join each valid snapshot to all valid bars for its hour, and report input and output row counts."""
    snapshots = filter_valid_snapshots(book)
    bars = filter_valid_bars(bars).select(
        "symbol",
        hour_start("time_hour_clean").alias("hour_start"),
        "bar_id",
        *BAR_VALUE_COLUMNS
    )
    # Derive the join's row count from per-hour counts to avoid executing the join.
    counts = (
        snapshots.select(
            "symbol", hour_start("minute_ts").alias("hour_start"), "snapshot_id"
        )
        .unionByName(bars, allowMissingColumns=True)
        .groupBy("symbol", "hour_start")
        .agg(F.count("snapshot_id").alias("snapshots"), F.count("bar_id").alias("bars"))
        .selectExpr("sum(snapshots)", "sum(bars)", "sum(snapshots * greatest(bars, 1))")
        .first()
    )
    result = EnrichmentResult(
        enrich_book(snapshots, bars), *(count or 0 for count in counts)
    )
    log.info(
        "%d snapshots and %d bars give %d rows",
        result.snapshots,
        result.bars,
        result.joined,
    )
    return result


def load_histories(files: DataFrame) -> EnrichmentResult:
    """Parse delivered history files, join each snapshot to the current bar for its hour, and report row counts."""
    snapshots = materialize(deliveries.parse_history_snapshots(files).drop("bids"))
    bars = materialize(deliveries.parse_history_bars(files))
    keyed_snapshots = snapshots.withColumn("hour_start", hour_start("minute_ts"))
    joined_df = join_lookup(
        keyed_snapshots,
        histories.deduplicate_history_bars(bars),
        HOUR_KEY,
        ["file_id", "line_no"],
        "left",
    )
    # Deduplication leaves at most one bar per join key, so the left join preserves the snapshot count.
    count = snapshots.count()
    result = EnrichmentResult(
        joined_df.select(*snapshots.columns, "bar_file_id", *HISTORY_BAR_VALUE_COLUMNS),
        count,
        bars.count(),
        count,
    )
    log.info(
        "%d snapshots and %d bars give %d rows",
        result.snapshots,
        result.bars,
        result.joined,
    )
    return result


def validate_deliveries(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Write files that cannot be loaded to ``quarantine_path``, and return a report covering all delivered files."""
    inspected_df = deliveries.inspect_files(files)
    write_table(deliveries.get_rejected_files(inspected_df), quarantine_path)
    return deliveries.build_file_report(inspected_df)
