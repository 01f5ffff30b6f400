"""Hourly and daily views of the two feeds for exploratory analysis.

The hourly views keep incomplete rows: they require only a symbol and a parseable timestamp, and ignore nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.book import liquidity_proxy, top_spread, total_depth
from fillcurve.functions.numeric import all_finite, row_mean
from fillcurve.functions.times import hour_start, parse_year_first_timestamp
from fillcurve.operators.cleaning import (
    nullify_non_finite,
    get_latest_valid_bars,
    deduplicate_bars,
    parse_hour_time,
    parse_minute_time,
    filter_valid_snapshots,
)
from fillcurve.operators.enrichment import with_book_measures
from fillcurve.operators.lookups import join_lookup
from fillcurve.operators.ordering import with_row_number
from fillcurve.operators.statistics import describe_values
from fillcurve.schema import HOUR_KEY, IMBALANCE_COLUMN, get_book_depth, level_columns

BAR_TIME_FIELDS = ("time_hour", "mintimehour", "maxtimehour")
_CONSTANT_PRICE_TOLERANCE = 1e-9


def parse_snapshots(book: DataFrame) -> DataFrame:
    """Return snapshots with a symbol and a parseable timestamp, including incomplete ones."""
    return nullify_non_finite(
        parse_minute_time(book).filter("symbol IS NOT NULL AND minute_ts IS NOT NULL")
    )


def parse_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar received for each symbol and clock hour, even if it is incomplete."""
    parsed = parse_hour_time(bars).filter(
        "symbol IS NOT NULL AND time_hour_clean IS NOT NULL"
    )
    return deduplicate_bars(nullify_non_finite(parsed))


def aggregate_hourly_levels(book: DataFrame) -> DataFrame:
    """Aggregate by symbol and hour: snapshot count, mean top spread, and each level's mean prices and total sizes."""
    depth = get_book_depth(book.columns)
    return (
        parse_snapshots(book)
        .groupBy("symbol", hour_start("minute_ts").alias("hour_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.avg(top_spread()).alias("mean_spread"),
            *[
                F.expr(f"avg({name}) AS {name}")
                for name in level_columns(depth, "bidprice", "askprice")
            ],
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in level_columns(depth, "bidsize", "asksize")
            ],
        )
    )


def join_hourly_feeds(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Inner join the output of ``aggregate_hourly_levels`` to the latest bar for each symbol and hour."""
    return aggregate_hourly_levels(book).join(parse_latest_bars(bars), list(HOUR_KEY))


def with_hourly_book_price(hourly_levels: DataFrame) -> DataFrame:
    """Add ``book_price`` to hourly levels: the mean of all levels' mean prices on both sides."""
    return hourly_levels.withColumn(
        "book_price",
        row_mean(
            level_columns(get_book_depth(hourly_levels.columns), "bidprice", "askprice")
        ),
    )


def with_hourly_depth(hourly_levels: DataFrame) -> DataFrame:
    """Add ``bid_size``, ``ask_size`` and their sum ``quoted_size`` to hourly levels."""
    bid_depth, ask_depth = (
        total_depth(side, get_book_depth(hourly_levels.columns))
        for side in ("bid", "ask")
    )
    return hourly_levels.withColumns(
        {
            "bid_size": bid_depth,
            "ask_size": ask_depth,
            "quoted_size": bid_depth + ask_depth,
        }
    )


def compare_feeds(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each hour's book price and quoted size alongside the hourly feed's price, volume and spread."""
    return with_hourly_depth(
        with_hourly_book_price(join_hourly_feeds(book, bars))
    ).select(
        *HOUR_KEY,
        "snapshots",
        "book_price",
        "twap",
        "bid_size",
        "ask_size",
        "quoted_size",
        "volume",
        "avg_bid_ask_spread",
        liquidity_proxy().alias("liquidity_proxy"),
    )


def unpivot_levels(hourly_levels: DataFrame) -> DataFrame:
    """Unpivot hourly levels to one row per side and book level."""
    level_structs = ", ".join(
        f"struct('{side}' AS side, {level} AS book_level, l{level}_{side}size AS total_size, "
        f"l{level}_{side}price AS mean_price)"
        for side in ("bid", "ask")
        for level in range(1, get_book_depth(hourly_levels.columns) + 1)
    )
    return hourly_levels.selectExpr(*HOUR_KEY, f"inline(array({level_structs}))")


def profile_spreads(hourly_levels: DataFrame) -> DataFrame:
    """Summarize the distribution of each symbol's hourly mean spread, weighting all hours equally."""
    spreads = hourly_levels.selectExpr("symbol", "mean_spread AS value").filter(
        "value IS NOT NULL"
    )
    return describe_values(spreads, ["symbol"]).withColumnRenamed(
        "value_count", "hour_count"
    )


def measure_time_alignment(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Measure how closely the hourly feed's TWAP tracks the book price when joined on each of its time fields."""
    prices = (
        with_hourly_book_price(aggregate_hourly_levels(book))
        .select(*HOUR_KEY, "book_price")
        .filter("book_price IS NOT NULL")
    )
    candidate_hours = [
        F.struct(
            F.lit(name).alias("time_field"),
            hour_start(parse_year_first_timestamp(name)).alias("hour_start"),
        )
        for name in BAR_TIME_FIELDS
    ]
    exploded_bars = bars.filter(all_finite(["twap"])).select(
        "bar_id", "symbol", "twap", F.inline(F.array(*candidate_hours))
    )

    def is_non_constant(name: str) -> Column:
        return F.max(name) - F.min(name) >= _CONSTANT_PRICE_TOLERANCE

    pearson = F.try_divide(
        F.covar_pop("twap", "book_price"),
        F.stddev_pop("twap") * F.stddev_pop("book_price"),
    )
    return (
        join_lookup(exploded_bars, prices, HOUR_KEY, ["bar_id"])
        .groupBy("symbol", "time_field")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("avg(abs(twap - book_price)) AS mean_abs_gap"),
            F.when(
                is_non_constant("twap") & is_non_constant("book_price"), pearson
            ).alias("correlation"),
        )
    )


def rank_by_liquidity(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Rank each day's symbols by relative spread, tightest first, and report depth, imbalance and traded volume."""
    daily_quotes = (
        with_book_measures(filter_valid_snapshots(book))
        .groupBy("trade_date", "symbol")
        .agg(
            F.count("*").alias("snapshots"),
            F.avg("level1_spread_perc").alias("mean_spread_perc"),
            F.avg("tot_bidsize").alias("mean_bid_depth"),
            F.avg("tot_asksize").alias("mean_ask_depth"),
            F.avg(IMBALANCE_COLUMN).alias("mean_imbalance"),
        )
    )
    daily_volume = (
        get_latest_valid_bars(bars)
        .groupBy(F.to_date("hour_start").alias("trade_date"), "symbol")
        .agg(F.sum("volume").alias("traded_volume"))
    )
    order_by = [F.round("mean_spread_perc", 10).asc_nulls_last(), "symbol"]
    daily_stats = daily_quotes.join(daily_volume, ["trade_date", "symbol"], "left")
    return with_row_number(
        daily_stats, ["trade_date"], order_by, "spread_rank"
    ).withColumn("spread_rank", F.col("spread_rank").cast("int"))
