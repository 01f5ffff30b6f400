"""Profiling and data quality reports for the feeds and stored features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.functions.times import (
    parse_day_first_timestamp,
    parse_year_first_timestamp,
)
from fillcurve.operators import enrichment, profiles, quality
from fillcurve.operators.cleaning import (
    select_matching_columns,
    filter_valid_bars,
    filter_valid_snapshots,
)
from fillcurve.operators.correlation import compute_correlation_matrix
from fillcurve.operators.statistics import approximate_profile, profile_columns
from fillcurve.schema import (
    BAR_SPREAD_COLUMN,
    BAR_VALUE_COLUMNS,
    FEATURES,
    HOUR_KEY,
    IMBALANCE_COLUMN,
    LABELS,
    get_book_depth,
    level_columns,
)
from fillcurve.sources import tables


def _get_quote_columns(book: DataFrame) -> list[str]:
    return [*level_columns(get_book_depth(book.columns)), IMBALANCE_COLUMN]


def _load_matched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.join_hourly_feeds(*tables.load_feeds(spark, data_dir))


def match_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join snapshots, including incomplete ones, to the latest bar received for their hour."""
    book, bars = tables.load_feeds(spark, data_dir)
    matched = enrichment.inner_join_bars(
        profiles.parse_snapshots(book),
        profiles.parse_latest_bars(bars).drop("received_at"),
    )
    return matched.select(
        "snapshot_id",
        "bar_id",
        "symbol",
        "minute_ts",
        *_get_quote_columns(book),
        *BAR_VALUE_COLUMNS,
        BAR_SPREAD_COLUMN
    )


def compare_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's book price and quoted size with the hourly feed's price, volume and spread."""
    return profiles.compare_feeds(*tables.load_feeds(spark, data_dir))


def hourly_book_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quoted price across all levels and both sides for each hour present in both feeds."""
    return profiles.with_hourly_book_price(_load_matched_hours(spark, data_dir)).select(
        *HOUR_KEY, "book_price"
    )


def hourly_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bid and ask size across all levels for each hour present in both feeds."""
    depth = profiles.with_hourly_depth(_load_matched_hours(spark, data_dir))
    return depth.select(*HOUR_KEY, "bid_size", "ask_size", "quoted_size")


def hourly_level_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sizes, one column per side and level, for each hour present in both feeds."""
    return select_matching_columns(
        _load_matched_hours(spark, data_dir), "size$", keep=HOUR_KEY
    )


def hourly_level_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean prices, one column per side and level, for each hour present in both feeds."""
    return select_matching_columns(
        _load_matched_hours(spark, data_dir), "price$", keep=HOUR_KEY
    )


def hourly_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quoted size and mean price with one row per hour, side and book level."""
    return profiles.unpivot_levels(_load_matched_hours(spark, data_dir))


def hourly_spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each security's hourly mean spread."""
    return profiles.profile_spreads(_load_matched_hours(spark, data_dir))


def profile_book_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the joined feeds."""
    matched = match_book(spark, data_dir)
    return profile_columns(matched, [*_get_quote_columns(matched), *BAR_VALUE_COLUMNS])


def profile_prices_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each security's price columns to help detect bad quotes."""
    prices = select_matching_columns(
        tables.minute_book(spark, data_dir).filter("symbol IS NOT NULL"),
        "price",
        keep=["symbol"],
    )
    return profile_columns(prices, prices.columns[1:], keys=["symbol"])


def approx_book_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail percentiles of every book column in one pass, without a sort."""
    book = tables.minute_book(spark, data_dir)
    return approximate_profile(book, _get_quote_columns(book))


def screen_low_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars whose lowest price is suspiciously low."""
    low_bars = quality.filter_low_prices(tables.hourly_bars(spark, data_dir), "low")
    return low_bars.select("bar_id", "symbol", "time_hour", *BAR_VALUE_COLUMNS)


def screen_low_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top of book for snapshots whose best ask is suspiciously low."""
    low_asks = quality.filter_low_prices(
        tables.minute_book(spark, data_dir), "l1_askprice"
    )
    return low_asks.select("snapshot_id", "symbol", "time_minute", *level_columns(1))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all stored features and both labels."""
    return compute_correlation_matrix(
        tables.stored_features(spark, data_dir), [*FEATURES, *LABELS]
    )


def feed_time_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which of the hourly feed's three time fields aligns its prices with the order book."""
    return profiles.measure_time_alignment(*tables.load_feeds(spark, data_dir))


def daily_liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank securities daily by relative spread, and report their depth, imbalance and traded volume."""
    return profiles.rank_by_liquidity(*tables.load_feeds(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and invalid values per feed column, and how many rows are incomplete due to that column alone."""
    book, bars = tables.load_feeds(spark, data_dir)
    book_report = quality.count_missing_values(
        book, {"time_minute": parse_day_first_timestamp("time_minute")}
    )
    bars_report = quality.count_missing_values(
        bars, {"time_hour": parse_year_first_timestamp("time_hour")}
    )
    return book_report.select(
        F.lit("minute_book").alias("table_name"), "*"
    ).unionByName(bars_report.withColumn("table_name", F.lit("hourly_bars")))


def book_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per security and day, the anomalous snapshots that pass validation but distort labels and features."""
    return quality.count_book_anomalies(
        filter_valid_snapshots(tables.minute_book(spark, data_dir))
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours present in only one of the two feeds."""
    book, bars = tables.load_feeds(spark, data_dir)
    return quality.find_unmatched_hours(
        filter_valid_snapshots(book), filter_valid_bars(bars)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intraday gaps in the minute feed and the number of interval starts missed in each."""
    return quality.find_quote_gaps(
        filter_valid_snapshots(tables.minute_book(spark, data_dir))
    )
