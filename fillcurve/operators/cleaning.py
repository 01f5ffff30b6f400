"""Validation of feed rows and deduplication of re-sent or revised records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.functions.numeric import all_finite, non_finite_to_null
from fillcurve.functions.planning import with_pushdown_barrier
from fillcurve.functions.times import (
    parse_day_first_timestamp,
    hour_start,
    parse_year_first_timestamp,
)
from fillcurve.schema import (
    BAR_VALUE_COLUMNS,
    FEATURES,
    HOUR_KEY,
    IMBALANCE_COLUMN,
    PRICE_LABEL,
    quoted,
)

# Deduplication order: among rows for the same minute or hour, the greatest by these columns is the latest.
SNAPSHOT_PRECEDENCE = ("received_at", "snapshot_id")
BAR_PRECEDENCE = ("received_at", "bar_id")


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("double", "float")]


def is_complete(df: DataFrame) -> Column:
    """Return true for rows with no null, NaN or infinite value in any column, even those unused downstream."""
    float_columns = _get_float_columns(df)
    not_null_sql = " AND ".join(
        f"{quoted(name)} IS NOT NULL"
        for name in df.columns
        if name not in float_columns
    )
    return all_finite(float_columns) & F.expr(not_null_sql or "true")


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or infinite value."""
    return df.filter(is_complete(df))


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (by default, all floating-point columns)."""
    return df.withColumns(
        {name: non_finite_to_null(name) for name in columns or _get_float_columns(df)}
    )


def select_matching_columns(
    df: DataFrame, pattern: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and those whose name contains a match for the case-sensitive regex ``pattern``."""
    matching_columns = [
        name for name in df.columns if name not in keep and re.search(pattern, name)
    ]
    return df.select(*map(quoted, [*keep, *matching_columns]))


def _replace_time_string(
    df: DataFrame, source_column: str, name: str, timestamp: Column
) -> DataFrame:
    position = df.columns.index(source_column)
    before = map(quoted, df.columns[:position])
    after = map(quoted, df.columns[position + 1 :])
    parsed = df.withColumn(name, with_pushdown_barrier(timestamp))
    return parsed.select(
        *before,
        name,
        F.to_date(name).alias("trade_date"),
        F.hour(name).alias("hour_of_day"),
        *after,
    )


def parse_minute_time(book: DataFrame) -> DataFrame:
    """Replace time_minute with minute_ts, trade_date and hour_of_day, all null if parsing fails."""
    return _replace_time_string(
        book, "time_minute", "minute_ts", parse_day_first_timestamp("time_minute")
    )


def parse_hour_time(bars: DataFrame) -> DataFrame:
    """Replace time_hour with time_hour_clean, trade_date and hour_of_day, all null if parsing fails."""
    return _replace_time_string(
        bars, "time_hour", "time_hour_clean", parse_year_first_timestamp("time_hour")
    )


def get_rejection_reason(feed: DataFrame, timestamp: Column) -> Column:
    """Return 'incomplete' or 'bad_time' for a feed row that cannot be loaded, or null for a valid row."""
    return F.when(~is_complete(feed), "incomplete").when(timestamp.isNull(), "bad_time")


def filter_valid_snapshots(book: DataFrame) -> DataFrame:
    """Return complete snapshots with a parseable timestamp.

    Duplicates and anomalous prices are retained, and symbols are never normalised.
    """
    return parse_minute_time(drop_incomplete_rows(book)).filter("minute_ts IS NOT NULL")


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return complete bars with a parseable timestamp, dropping the two unused trade-time string columns."""
    complete_bars = drop_incomplete_rows(bars).drop("mintimehour", "maxtimehour")
    return parse_hour_time(complete_bars).filter("time_hour_clean IS NOT NULL")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``precedence`` for each key.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*precedence))
    return df.groupBy(*keys).agg(latest_row.alias("winner")).select(*keys, "winner.*")


def deduplicate_bars(parsed_bars: DataFrame) -> DataFrame:
    """Return the latest bar received for each symbol and clock hour. Timestamps must already be parsed."""
    value_columns = [
        name
        for name in (*BAR_VALUE_COLUMNS, IMBALANCE_COLUMN)
        if name in _get_float_columns(parsed_bars)
    ]
    hourly_bars = parsed_bars.select(
        "symbol",
        hour_start("time_hour_clean").alias("hour_start"),
        "bar_id",
        *value_columns,
        "received_at",
    )
    return get_latest_per_key(hourly_bars, HOUR_KEY, BAR_PRECEDENCE)


def get_latest_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the latest valid bar received for each symbol and clock hour in the raw hourly feed."""
    return deduplicate_bars(filter_valid_bars(bars))


def filter_scorable_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows in which every model input is finite."""
    return features.filter(all_finite(FEATURES))


def filter_labelled_rows(features: DataFrame, label: str = PRICE_LABEL) -> DataFrame:
    """Return the feature rows in which every model input and the label are finite."""
    return features.filter(all_finite([*FEATURES, label]))
