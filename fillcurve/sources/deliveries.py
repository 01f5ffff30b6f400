"""Parsing of delivered CSV files stored as table rows, each with its own header, book depth and column order.

Fields are unquoted and comma-separated, lines end in LF or CRLF, and whitespace is not trimmed. Each header is resolved
to field positions once per file. Invalid files and lines are skipped without failing the job.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.config import INTERVAL_MINUTES
from fillcurve.functions.planning import with_pushdown_barrier
from fillcurve.functions.times import (
    parse_day_first_timestamp,
    interval_start,
    parse_year_first_timestamp,
)
from fillcurve.operators.lookups import merge_copies, merge_rare_copies
from fillcurve.schema import (
    BAR_VALUE_COLUMNS,
    HISTORY_BAR_VALUE_COLUMNS,
    IMBALANCE_COLUMN,
    level_columns,
)

# Vendor header names and null markers.
MINUTE_TIME = "Time_Minute"
LEVEL_HEADERS = ("BidPrice", "BidSize", "AskPrice", "AskSize")
HOUR_TIME = "Time_Hour"
BAR_HEADERS = ("VWAP", "TWAP", "Avg_Bid_Ask_Spread", "Low", "Volume")
NULL_MARKERS = ("", "NA", "NaN", "null")

_LEVEL_FIELDS = ("bid_price", "bid_size", "ask_price", "ask_size")
_LINE_END_PATTERN = r"\r?\n"
_DECIMAL_PATTERN = r"^[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"


class RequiredColumns(NamedTuple):
    """Required numeric columns for each feed, in addition to the book level columns of minute files."""

    minute: Sequence[str]
    hour: Sequence[str]


CAPTURE_REQUIRED_COLUMNS = RequiredColumns(minute=(), hour=BAR_HEADERS)
HISTORY_REQUIRED_COLUMNS = RequiredColumns(
    minute=("Normalised_Order_Book_Imbalance",), hour=("VWAP", "Avg_Bid_Ask_Spread")
)


def _level_positions(header: Column) -> Column:
    """Return the header positions of each book level's four columns. The last level listed is always incomplete."""
    levels = F.sequence(F.lit(1), F.floor(F.size(header) / len(LEVEL_HEADERS)) + 1)

    def find_positions(level: Column) -> Column:
        names = [
            F.concat(F.lit("L"), level.cast("string"), F.lit(f"_{field}"))
            for field in LEVEL_HEADERS
        ]
        return F.array(*[F.array_position(header, name) for name in names])

    return F.transform(levels, find_positions)


def inspect_files(
    files_df: DataFrame,
    required: RequiredColumns = CAPTURE_REQUIRED_COLUMNS,
    merge: Callable = merge_rare_copies,
) -> DataFrame:
    """Deduplicate files and add each file's delivery count, lines, status, book depth and field positions."""
    header = F.col("header")
    is_minute = F.col("feed") == "minute"
    first_line = F.split(F.coalesce("csv_text", F.lit("")), _LINE_END_PATTERN, 2)[0]
    first_incomplete_level = F.array_position(
        F.transform("levels", lambda level: F.array_contains(level, 0)), True
    )
    extra_positions, bar_positions = (
        F.array(*[F.array_position(header, name) for name in names]).cast("array<long>")
        for names in required
    )
    book_positions = F.concat(
        F.flatten(F.slice("levels", 1, F.col("book_levels"))), extra_positions
    )
    is_missing_columns = F.expr(
        "time_field = 0 OR feed = 'minute' AND book_levels = 0 OR array_contains(value_fields, 0)"
    )
    status = (
        F.when(~F.col("feed").isin("minute", "hour"), "unknown_feed")
        .when(F.expr("csv_text IS NULL OR csv_text = ''"), "empty")
        .when(is_missing_columns, "missing_columns")
        .otherwise("ok")
    )
    return (
        merge(files_df, "file_id", "deliveries")
        .withColumn("lines", F.split("csv_text", _LINE_END_PATTERN))
        .withColumn("header", with_pushdown_barrier(F.split(first_line, ",")))
        .withColumn("levels", with_pushdown_barrier(_level_positions(header)))
        .withColumn("book_levels", first_incomplete_level.cast("int") - 1)
        .withColumn(
            "time_field",
            F.array_position(
                header, F.when(is_minute, MINUTE_TIME).otherwise(HOUR_TIME)
            ),
        )
        .withColumn(
            "value_fields",
            F.when(is_minute, book_positions)
            .otherwise(bar_positions)
            .cast("array<int>"),
        )
        .withColumn("status", status)
        .withColumn(
            "book_levels",
            F.when(is_minute & (F.col("status") == "ok"), F.col("book_levels")),
        )
        .withColumn("width", F.size(header))
        .drop("header", "levels")
    )


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _parse_lines(inspected_df: DataFrame) -> DataFrame:
    """Explode files into one row per line, with the parsed ``time`` and ``values`` and a ``good`` validity flag."""
    fields = F.col("fields")
    time = F.when(
        F.col("feed") == "minute", parse_day_first_timestamp("time_text")
    ).otherwise(parse_year_first_timestamp("time_text"))
    is_valid = (
        F.expr(
            "status = 'ok' AND line_no > 1 AND size(fields) = width AND time IS NOT NULL"
        )
        & ~F.arrays_overlap(fields, F.lit(list(NULL_MARKERS)))
        & F.expr(
            "forall(values, value -> value IS NOT NULL AND abs(value) < double('inf'))"
        )
    )
    split_lines = F.transform("lines", lambda line: F.split(line, ","))
    return (
        inspected_df.select(
            "*", F.posexplode_outer(split_lines).alias("position", "fields")
        )
        .withColumn("line_no", F.col("position") + 1)
        .withColumn("time_text", F.get(fields, F.expr("int(time_field) - 1")))
        .withColumns(
            {
                "time": time,
                "values": F.transform(
                    "value_fields", lambda pos: _parse_double(F.get(fields, pos - 1))
                ),
            }
        )
        .withColumn("good", is_valid)
    )


def _parse_valid_lines(
    files_df: DataFrame,
    feed: str,
    num_copies: Column,
    required: RequiredColumns = CAPTURE_REQUIRED_COLUMNS,
    merge: Callable = merge_rare_copies,
) -> DataFrame:
    """Parse a feed's files and repeat each valid line with a ``copy`` index from 1 to ``num_copies``."""
    lines_df = _parse_lines(
        inspect_files(files_df.filter(F.col("feed") == feed), required, merge)
    )
    # Drop invalid lines by exploding null, because a filter would parse every line a second time.
    return lines_df.withColumn(
        "copy", F.explode(F.when(F.col("good"), F.sequence(F.lit(1), num_copies)))
    )


def parse_book_levels(files_df: DataFrame, by_file: bool = False) -> DataFrame:
    """Parse minute files into one row per valid line and complete book level.

    ``by_file`` shuffles all files once by file ID, so that per-file aggregations need no further shuffle.
    """
    stride = len(_LEVEL_FIELDS)
    merge = merge_copies if by_file else merge_rare_copies
    value_exprs = [
        f"values[{stride} * (copy - 1) + {offset}] AS {name}"
        for offset, name in enumerate(_LEVEL_FIELDS)
    ]
    return _parse_valid_lines(
        files_df, "minute", F.col("book_levels"), merge=merge
    ).selectExpr(
        "file_id",
        "line_no",
        "copy AS book_level",
        "symbol",
        "time AS minute_ts",
        *value_exprs,
    )


def bars(files_df: DataFrame) -> DataFrame:
    """Parse hourly files into one bar per valid line."""
    value_exprs = [
        f"values[{offset}] AS {name}" for offset, name in enumerate(BAR_VALUE_COLUMNS)
    ]
    return _parse_valid_lines(files_df, "hour", F.lit(1)).selectExpr(
        "file_id", "line_no", "symbol", "time AS time_hour_clean", *value_exprs
    )


def parse_history_snapshots(files_df: DataFrame) -> DataFrame:
    """Parse minute files that have an imbalance column into one snapshot per valid line.

    Each snapshot has the top of book, the total bid and ask sizes, the imbalance and a ``bids`` array.
    """

    def field_expr(name: str) -> str:
        return (
            f"values[{len(_LEVEL_FIELDS)} * (level - 1) + {_LEVEL_FIELDS.index(name)}]"
        )

    levels_expr = "sequence(1, book_levels)"
    bid_expr = f"(level AS book_level, {field_expr('bid_price')} AS bid_price, {field_expr('bid_size')} AS bid_size)"
    return _parse_valid_lines(
        files_df, "minute", F.lit(1), HISTORY_REQUIRED_COLUMNS
    ).selectExpr(
        *("file_id", "line_no", "symbol", "time AS minute_ts", "book_levels"),
        *[
            f"values[{offset}] AS {name}"
            for offset, name in enumerate(level_columns(1))
        ],
        f"aggregate({levels_expr}, 0D, (sum, level) -> sum + {field_expr('bid_size')}) AS tot_bidsize",
        f"aggregate({levels_expr}, 0D, (sum, level) -> sum + {field_expr('ask_size')}) AS tot_asksize",
        f"element_at(values, -1) AS {IMBALANCE_COLUMN}",
        f"transform({levels_expr}, level -> {bid_expr}) AS bids",
    )


def parse_history_bars(files_df: DataFrame) -> DataFrame:
    """Parse hourly files into one bar per valid line, requiring only the two value columns used by features."""
    value_exprs = [
        f"values[{offset}] AS {name}"
        for offset, name in enumerate(HISTORY_BAR_VALUE_COLUMNS)
    ]
    return _parse_valid_lines(
        files_df, "hour", F.lit(1), HISTORY_REQUIRED_COLUMNS
    ).selectExpr(
        "file_id",
        "line_no",
        "received_at",
        "symbol",
        "time AS time_hour_clean",
        *value_exprs,
    )


def aggregate_bid_books(
    levels_df: DataFrame,
    interval_minutes: int = INTERVAL_MINUTES,
    keys: Sequence[str] = ("file_id", "symbol"),
) -> DataFrame:
    """Aggregate levels per key and interval into a ``bids`` array of mean price and total size, sorted by level."""
    group_keys = [*keys, "time_interval"]
    return (
        levels_df.withColumn(
            "time_interval", interval_start("minute_ts", interval_minutes)
        )
        .groupBy(*group_keys, "book_level")
        .agg(F.avg("bid_price").alias("bid_price"), F.sum("bid_size").alias("bid_size"))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("book_level", "bid_price", "bid_size"))
            ).alias("bids")
        )
    )


def build_file_report(inspected_df: DataFrame) -> DataFrame:
    """Report each inspected file's status, book depth, and counts of non-empty and valid data lines."""
    return (
        _parse_lines(inspected_df)
        .groupBy("file_id", "symbol", "feed", "deliveries", "status", "book_levels")
        .agg(
            F.expr("count_if(line_no > 1 AND fields != array('')) AS data_lines"),
            F.count_if("good").alias("good_lines"),
        )
    )


def get_rejected_files(inspected_df: DataFrame) -> DataFrame:
    """Return the files that failed inspection, with their raw text and rejection reason."""
    return inspected_df.filter("status != 'ok'").select(
        "file_id", "symbol", "feed", "status", "csv_text"
    )
