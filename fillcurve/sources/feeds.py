"""Readers for the minute and hourly market data feeds, stored as Parquet or as CSV with a header.

Columns are matched by name, ignoring case and order. Metadata columns are optional in CSV files: the symbol defaults to
the configured one, the arrival time defaults to the file's modification time in UTC, and IDs are assigned by file path
and line order, so a revision in a later file or line takes precedence. Extra CSV columns are passed through as strings,
and a missing value in one makes the row incomplete, as in any other column.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.schema import (
    HOURLY_BAR_TYPES,
    IMBALANCE_COLUMN,
    OPTIONAL_BAR_COLUMNS,
    get_book_depth,
    minute_book_types,
    quoted,
    require_columns,
)
from fillcurve.sources.files import (
    conform_to_schema,
    read_csv_header,
    infer_format,
    add_row_id,
    read_csv,
)


def read_minute_book(
    spark: SparkSession, path: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Read order book snapshots, inferring the depth from the column names. Every level requires all four fields."""
    return _read_feed(
        spark,
        path,
        config,
        "snapshot_id",
        lambda columns: minute_book_types(get_book_depth(columns)),
    )


def read_hourly_bars(
    spark: SparkSession, path: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Read hourly bars of price, spread and traded volume."""
    return _read_feed(spark, path, config, "bar_id", lambda columns: HOURLY_BAR_TYPES)


def feed_paths(input_dir: str, config: Config = DEFAULT_CONFIG) -> tuple[str, str]:
    """Return the paths of the minute and hourly feeds under ``input_dir``."""
    return (
        f"{input_dir}/{config.input_file_minute}",
        f"{input_dir}/{config.input_file_hour}",
    )


def read_feeds(
    spark: SparkSession, input_dir: str, config: Config = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Read the minute and hourly feeds from the configured files under ``input_dir``.

    The spread and ``vwap`` are the only required bar values. Some vendors report order book imbalance hourly, so it is
    read from the bars if the snapshots lack that column.
    """

    def get_book_types(columns: list[str]) -> dict[str, str]:
        return _drop_missing_optional_columns(
            minute_book_types(get_book_depth(columns)), [IMBALANCE_COLUMN], columns
        )

    def get_bar_types(columns: list[str]) -> dict[str, str]:
        extra_types = (
            {} if IMBALANCE_COLUMN in book_df.columns else {IMBALANCE_COLUMN: "double"}
        )
        return _drop_missing_optional_columns(
            HOURLY_BAR_TYPES | extra_types,
            [IMBALANCE_COLUMN, *OPTIONAL_BAR_COLUMNS],
            columns,
        )

    book_path, bars_path = feed_paths(input_dir, config)
    book_df = _read_feed(spark, book_path, config, "snapshot_id", get_book_types)
    bars_df = _read_feed(spark, bars_path, config, "bar_id", get_bar_types)
    require_columns(
        [*book_df.columns, *bars_df.columns],
        [IMBALANCE_COLUMN],
        f"{book_path}, like {bars_path},",
    )
    return book_df, bars_df


def _drop_missing_optional_columns(
    types: Mapping[str, str], optional: list[str], columns: list[str]
) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in types.items()
        if name in columns or name not in optional
    }


def _read_feed(
    spark: SparkSession,
    path: str,
    config: Config,
    id_column: str,
    get_types: Callable[[list[str]], Mapping[str, str]],
) -> DataFrame:
    if infer_format(path) == "parquet":
        feed_df = spark.read.parquet(path)
        return conform_to_schema(
            feed_df, get_types([name.lower() for name in feed_df.columns]), path
        )

    header = read_csv_header(spark, path, config.multiline_csv)
    types = get_types(header)
    feed_df = read_csv(spark, path, header, types, config.multiline_csv)
    modified_at = F.expr(
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970')"
    )
    defaults = {"symbol": F.lit(config.symbol), "received_at": modified_at}
    feed_df = feed_df.withColumns(
        {name: value for name, value in defaults.items() if name not in header}
    )
    require_columns([id_column, *feed_df.columns], types, path)
    if id_column not in header:
        feed_df = add_row_id(feed_df, id_column)
    return feed_df.select(
        *types, *[quoted(name) for name in header if name and name not in types]
    )
