"""Build the feature table from full security histories, delivered as files of arbitrary book depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.errors import ConfigError
from fillcurve.functions.book import relative_spread, top_spread
from fillcurve.functions.times import hour_start
from fillcurve.operators.cleaning import get_latest_per_key
from fillcurve.operators.features import (
    join_interval_features,
    find_first_anchors,
    select_model_columns,
    get_slot_minutes,
    compute_anchor_features,
    filter_usable_intervals,
)
from fillcurve.operators.pricing import get_fillable_sizes, sweep_bid_array
from fillcurve.operators.rolling import aggregate_slot_totals
from fillcurve.operators.scaling import fit_scalers_by_key, standardize_by_key
from fillcurve.schema import (
    BOOK_MEASURES,
    FEATURES,
    HISTORY_BAR_VALUE_COLUMNS,
    HOUR_KEY,
    LABELS,
    SYMBOL_KEY,
    TRAILING_FEATURE_NAMES,
)
from fillcurve.session import materialize, ensure_min_partitions
from fillcurve.sources.deliveries import aggregate_bid_books

# A feature is treated as constant within a security if its standard deviation is at most this fraction of its mean.
CONSTANT_RATIO = 1e-9


def deduplicate_history_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and clock hour, ordered by arrival time, then file id, then line number."""
    hourly = bars.withColumn("hour_start", hour_start("time_hour_clean"))
    latest = get_latest_per_key(hourly, HOUR_KEY, ["received_at", "file_id", "line_no"])
    return latest.selectExpr(
        *HOUR_KEY, "file_id AS bar_file_id", *HISTORY_BAR_VALUE_COLUMNS
    )


def extract_history_features(
    snapshots: DataFrame, bars: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the labelled feature table from the output of ``parse_history_snapshots`` and ``parse_history_bars``.

    All files for a security form one history, and features are scaled per security. Sell orders are priced against
    every book level present in an interval's snapshots.
    """
    if config.open_policy != "drop":
        raise ConfigError(
            "snapshots of delivered files have no order within a minute, which carried windows need"
        )
    snapshots = materialize(snapshots)
    measures = {
        f"l1_{side}size_perc": F.try_divide(f"l1_{side}size", f"tot_{side}size")
        for side in ("bid", "ask")
    }
    measures |= {"level1_spread": top_spread(), "level1_spread_perc": relative_spread()}
    slots = materialize(
        aggregate_slot_totals(
            snapshots.withColumns(measures), BOOK_MEASURES, get_slot_minutes(config)
        )
    )
    anchored = compute_anchor_features(slots, deduplicate_history_bars(bars), config)
    books = aggregate_bid_books(
        snapshots.selectExpr("symbol", "minute_ts", "inline(bids)"),
        config.interval_minutes,
        SYMBOL_KEY,
    )
    intervals = join_interval_features(
        books,
        filter_usable_intervals(anchored, find_first_anchors(slots, config), config),
    )

    with_sizes = ensure_min_partitions(
        materialize(
            intervals.withColumn(
                "sizes", get_fillable_sizes("bids", config.order_sizes)
            )
        )
    )
    orders = with_sizes.withColumn("order_size", F.explode("sizes"))
    trailing_scalers = fit_scalers_by_key(
        with_sizes,
        TRAILING_FEATURE_NAMES,
        SYMBOL_KEY,
        "cardinality(sizes)",
        CONSTANT_RATIO,
    )
    scalers = trailing_scalers.join(
        fit_scalers_by_key(
            select_model_columns(orders, None), ["vol"], SYMBOL_KEY, "1", CONSTANT_RATIO
        ),
        "symbol",
    )
    unscaled = select_model_columns(sweep_bid_array(orders, "bids"), None, *LABELS)
    return standardize_by_key(
        unscaled, FEATURES, SYMBOL_KEY, ["time_interval"], scalers
    )
