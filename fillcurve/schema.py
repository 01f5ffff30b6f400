"""Column names, feature definitions and table schemas."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from fillcurve.errors import SchemaError

SYMBOL_KEY = ("symbol",)
HOUR_KEY = ("symbol", "hour_start")
INTERVAL_KEY = ("symbol", "time_interval")
SCENARIO_KEY = (*INTERVAL_KEY, "order_size")

# Quote fields for each order book level, and the other numeric columns in the minute and hourly feeds.
LEVEL_FIELDS = ("bidprice", "bidsize", "askprice", "asksize")
IMBALANCE_COLUMN = "normalised_order_book_imbalance"
BAR_VALUE_COLUMNS = ("vwap", "twap", "avg_bid_ask_spread", "low", "volume")
# Required and optional hourly feed columns for feature generation.
HISTORY_BAR_VALUE_COLUMNS = ("vwap", "avg_bid_ask_spread")
OPTIONAL_BAR_COLUMNS = ("twap", "low", "volume", "mintimehour", "maxtimehour")

# Per-snapshot measures that are aggregated into features, and the lookback horizons in minutes.
BOOK_MEASURES = {
    "l1_bidsize": "sum",
    "tot_bidsize": "sum",
    "l1_asksize": "sum",
    "tot_asksize": "sum",
    "l1_bidsize_perc": "mean",
    "l1_asksize_perc": "mean",
    IMBALANCE_COLUMN: "mean",
    "level1_spread": "mean",
    "level1_spread_perc": "mean",
}
BAR_SPREAD_COLUMN = "onehour_bidask_spread_perc"
HORIZONS = {"15t": 15, "1h": 60, "24h": 24 * 60, "120h": 120 * 60}

PRICE_LABEL = "selling_cost_label"
SLIPPAGE_LABEL = "slippage"
LABELS = (PRICE_LABEL, SLIPPAGE_LABEL)


class TrailingFeature(NamedTuple):
    """A rolling sum or mean of a measure over the preceding ``length`` minutes or rows, excluding the current one."""

    measure: str
    aggregate: str
    length: int
    suffix: str

    @property
    def name(self) -> str:
        """The feature's column name."""
        return f"{self.measure}_{self.suffix}"


def build_trailing_features(
    measures: Mapping[str, str], window_lengths: Mapping[str, int]
) -> tuple[TrailingFeature, ...]:
    """Build one feature per window length (keyed by suffix) and measure (mapped to 'sum' or 'mean')."""
    return tuple(
        TrailingFeature(measure, aggregate, length, suffix)
        for suffix, length in window_lengths.items()
        for measure, aggregate in measures.items()
    )


TRAILING_FEATURES = tuple(
    feature
    for feature in build_trailing_features(
        {**BOOK_MEASURES, BAR_SPREAD_COLUMN: "mean"}, HORIZONS
    )
    if feature.measure != BAR_SPREAD_COLUMN or feature.suffix == "1h"
)
TRAILING_FEATURE_NAMES = tuple(feature.name for feature in TRAILING_FEATURES)
FEATURES = ("vol", *TRAILING_FEATURE_NAMES)

_LEVEL_COLUMN_PATTERN = re.compile(rf"l([1-9][0-9]*)_(?:{'|'.join(LEVEL_FIELDS)})")


def get_book_depth(columns: Iterable[str]) -> int:
    """Return the deepest order book level found in the column names, defaulting to 1."""
    return max(
        (
            int(match[1])
            for match in map(_LEVEL_COLUMN_PATTERN.fullmatch, columns)
            if match
        ),
        default=1,
    )


def level_columns(depth: int, *fields: str) -> list[str]:
    """Return column names for ``fields`` (all four by default) at levels 1 to ``depth``, ordered by level."""
    return [
        f"l{level}_{field}"
        for level in range(1, depth + 1)
        for field in fields or LEVEL_FIELDS
    ]


def require_columns(
    actual_columns: Sequence[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise a SchemaError listing any required columns that are missing from ``source``."""
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{source} is missing required columns: {', '.join(missing_columns)}"
        )


def minute_book_types(depth: int) -> dict[str, str]:
    """Return the column types for a minute feed with ``depth`` levels on each side of the order book."""
    return {
        "snapshot_id": "bigint",
        "symbol": "string",
        "time_minute": "string",
        **dict.fromkeys([*level_columns(depth), IMBALANCE_COLUMN], "double"),
        "received_at": "timestamp_ntz",
    }


HOURLY_BAR_TYPES = {
    "bar_id": "bigint",
    "symbol": "string",
    "time_hour": "string",
    **dict.fromkeys(BAR_VALUE_COLUMNS, "double"),
    "mintimehour": "string",
    "maxtimehour": "string",
    "received_at": "timestamp_ntz",
}
FEATURE_TYPES = {
    "row_id": "bigint",
    "symbol": "string",
    "time_interval": "timestamp_ntz",
    "order_size": "bigint",
    **dict.fromkeys([*FEATURES, *LABELS], "double"),
}
FEED_FILE_TYPES = {
    "file_id": "bigint",
    "symbol": "string",
    "feed": "string",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}
SELL_ORDER_TYPES = {
    "order_id": "bigint",
    "symbol": "string",
    "placed_at": "timestamp_ntz",
    "order_size": "bigint",
}
SAVED_MODEL_TYPES = {
    "model_id": "bigint",
    "bundle": "string",
    "metric": "string",
    "model_kind": "string",
    "intercept": "double",
    "coefficients": "array<struct<feature:string,weight:double>>",
    "trees": (
        "array<struct<weight:double,"
        "nodes:array<struct<feature:string,threshold:double,lo:int,hi:int,leaf_value:double>>>>"
    ),
}
RUN_CONFIG_TYPES = {
    "config_id": "bigint",
    "config_name": "string",
    "vol_set1": "array<bigint>",
    "vol_set2": "array<bigint>",
    "time_window": "array<string>",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
