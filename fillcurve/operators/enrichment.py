"""Enrichment of snapshots with derived measures and hourly bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.book import (
    liquidity_proxy,
    relative_spread,
    top_level_share,
    top_spread,
    total_depth,
    weighted_spread,
)
from fillcurve.functions.times import hour_start
from fillcurve.operators.lookups import join_lookup
from fillcurve.schema import BAR_SPREAD_COLUMN, HOUR_KEY, get_book_depth


def with_book_measures(snapshots: DataFrame) -> DataFrame:
    """Add the spreads, each side's depth and its top-level share, for a book of any depth."""
    depth = get_book_depth(snapshots.columns)
    return snapshots.withColumns(
        {
            "level1_spread": top_spread(),
            "level1_spread_perc": relative_spread(),
            "tot_bidsize": total_depth("bid", depth),
            "tot_asksize": total_depth("ask", depth),
            "l1_bidsize_perc": top_level_share("bid", depth),
            "l1_asksize_perc": top_level_share("ask", depth),
            "level1_spread_weighted": weighted_spread(),
        }
    )


def lag_bars(bars: DataFrame, hours: int) -> DataFrame:
    """Shift each bar's ``hour_start`` forward by ``hours``. With a lag of 1, snapshots join only to completed bars."""
    return (
        bars.withColumn(
            "hour_start", F.timestamp_add("HOUR", F.lit(hours), "hour_start")
        )
        if hours
        else bars
    )


def enrich_book(snapshots: DataFrame, bars: DataFrame, how: str = "left") -> DataFrame:
    """Join snapshots to bars on symbol and ``hour_start``, and add the bars' liquidity proxy.

    By default, unmatched snapshots get nulls. Multiple bars for the same hour produce one row each.
    """
    keyed = snapshots.withColumn("hour_start", hour_start("minute_ts"))
    return join_lookup(
        keyed,
        bars.withColumn(BAR_SPREAD_COLUMN, liquidity_proxy()),
        HOUR_KEY,
        ["snapshot_id"],
        how,
    )


def inner_join_bars(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Like ``enrich_book``, but drop snapshots that have no matching bar."""
    return enrich_book(snapshots, bars, "inner")
