"""Cost curves and feature tables for many saved configs (order sizes and interval length) at once."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.config import MINUTES_PER_DAY, UNIT_MINUTES, Config
from fillcurve.functions.times import to_epoch_minutes
from fillcurve.operators.cleaning import get_latest_valid_bars
from fillcurve.operators.features import (
    build_feature_slots,
    build_interval_books,
    compute_anchor_features,
    filter_usable_intervals,
)
from fillcurve.operators.lookups import join_lookup
from fillcurve.operators.pricing import get_bid_columns, sweep_bids
from fillcurve.operators.rolling import aggregate_slot_totals
from fillcurve.operators.scaling import fit_scalers_by_key, standardize_by_key
from fillcurve.schema import (
    FEATURES,
    INTERVAL_KEY,
    LABELS,
    SCENARIO_KEY,
    TRAILING_FEATURE_NAMES,
)
from fillcurve.session import materialize, ensure_min_partitions

_SIZE_RANGE_COLUMNS = ("vol_set1", "vol_set2")
_SIZES_PER_CHUNK = 10_000
_INTERVAL_LENGTH_KEY = ("interval_minutes", "symbol")
_SIZE_KEY = ("config_id", "size_position", *SCENARIO_KEY)


def validate_configs(configs: DataFrame) -> DataFrame:
    """Add ``interval_minutes`` and ``problem``, which holds the first validation error or null for a valid config."""
    count = F.get("time_window", 0)
    unit = F.get("time_window", 1)
    minutes_per_unit = F.create_map(
        *[F.lit(item) for pair in UNIT_MINUTES.items() for item in pair]
    )
    is_well_formed = (F.size("time_window") == 2) & count.rlike(r"^[0-9]+\z")
    minutes = F.when(
        is_well_formed,
        F.try_multiply(count.try_cast("int"), F.try_element_at(minutes_per_unit, unit)),
    )

    def error_unless(is_valid: Column, message: str) -> Column:
        return F.when(is_valid, None).otherwise(message)

    def is_valid_range(name: str) -> Column:
        return F.expr(
            f"size({name}) = 3 AND size(array_compact({name})) = 3 AND get({name}, 2) > 0"
        )

    first_error = F.coalesce(
        *[
            error_unless(
                is_valid_range(name),
                f"{name} is not a start, a stop and a positive step",
            )
            for name in _SIZE_RANGE_COLUMNS
        ],
        error_unless(
            minutes.isNotNull(), "time_window is not a count and a unit, T or H"
        ),
        error_unless(
            F.try_mod(F.lit(MINUTES_PER_DAY), minutes) == 0,
            "time_window does not divide a day",
        ),
    )
    return configs.withColumns({"interval_minutes": minutes, "problem": first_error})


def _explode_order_sizes(valid_configs: DataFrame) -> DataFrame:
    """Return one row per config and ``size_position``. Ranges are exploded in two steps to avoid one huge array."""
    first_count, second_count = (
        f"if({name}[0] < {name}[1], ({name}[1] - 1BD - {name}[0]) DIV {name}[2] + 1, 0)"
        for name in _SIZE_RANGE_COLUMNS
    )
    ranges_sql = f"stack(2, {_SIZE_RANGE_COLUMNS[0]}, {first_count}, 0L, {_SIZE_RANGE_COLUMNS[1]}, {second_count}, {first_count}) AS (bounds, count, earlier)"
    return (
        valid_configs.selectExpr("config_id", "interval_minutes", ranges_sql)
        .filter("count > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {_SIZES_PER_CHUNK})) AS start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_SIZES_PER_CHUNK}, count) - 1)) AS step",
        )
        .selectExpr(
            "config_id",
            "interval_minutes",
            "int(earlier + step + 1) AS size_position",
            "bigint(bounds[0] + step * 1BD * bounds[2]) AS order_size",
        )
    )


def _get_valid_configs(checked_configs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the valid configs and their distinct interval lengths."""
    valid_configs = checked_configs.filter("problem IS NULL").select(
        "config_id", "interval_minutes", *_SIZE_RANGE_COLUMNS
    )
    # Safe to collect: only 36 lengths divide a day, regardless of the number of configs.
    return (
        valid_configs,
        valid_configs.agg(F.collect_set("interval_minutes")).first()[0],
    )


def _explode_interval_lengths(df: DataFrame, lengths: list[int]) -> DataFrame:
    return df.withColumn(
        "interval_minutes", F.explode(F.lit(lengths).cast("array<int>"))
    )


def _price_order_sizes(books: DataFrame, valid_configs: DataFrame) -> DataFrame:
    """Sweep each book's bids for every order size of the configs that match its interval length."""
    return sweep_bids(
        join_lookup(
            books,
            _explode_order_sizes(valid_configs),
            ["interval_minutes"],
            INTERVAL_KEY,
        )
    )


def compute_cost_curves_per_config(
    snapshots: DataFrame, checked_configs: DataFrame
) -> DataFrame:
    """Price every order size of every valid config. The feed is aggregated once, into slots that divide all lengths."""
    valid_configs, lengths = _get_valid_configs(checked_configs)
    slots = aggregate_slot_totals(
        snapshots,
        [],
        math.gcd(MINUTES_PER_DAY, *lengths),
        also_sum=get_bid_columns(snapshots),
    )
    books = build_interval_books(
        _explode_interval_lengths(slots, lengths),
        "interval_minutes",
        _INTERVAL_LENGTH_KEY,
    )
    return _price_order_sizes(books, valid_configs).select(
        *_SIZE_KEY, F.expr("order_size / 2 AS vol_interval"), *LABELS
    )


def extract_features_per_config(
    book: DataFrame, bars: DataFrame, checked_configs: DataFrame
) -> DataFrame:
    """Build the labelled feature table from the raw feeds for every valid config, standardized per config.

    Trailing features do not depend on the config, so all configs share one scan of the feeds and one set of windows.
    """
    valid_configs, lengths = _get_valid_configs(checked_configs)
    finest_config = Config(time_window=(str(math.gcd(MINUTES_PER_DAY, *lengths)), "T"))
    slots = materialize(build_feature_slots(book, finest_config, labels=True))
    first_slots = (
        _explode_interval_lengths(slots, lengths)
        .filter("anchors > 0 AND slot % interval_minutes = 0")
        .groupBy(*_INTERVAL_LENGTH_KEY)
        .agg(F.min("slot").alias("first_slot"))
    )
    anchor_features = compute_anchor_features(
        slots, get_latest_valid_bars(bars), finest_config
    )
    features = filter_usable_intervals(
        anchor_features, first_slots, finest_config, keep=["interval_minutes"]
    )
    aligned_features = features.filter(
        to_epoch_minutes("time_interval") % F.col("interval_minutes") == 0
    )
    books = build_interval_books(
        _explode_interval_lengths(slots, lengths),
        "interval_minutes",
        _INTERVAL_LENGTH_KEY,
    )
    join_keys = [*_INTERVAL_LENGTH_KEY, "time_interval"]
    intervals = ensure_min_partitions(
        materialize(books.join(aligned_features, join_keys))
    )

    fills = _price_order_sizes(intervals, valid_configs).filter("filled_size != 0")
    unscaled_features = fills.selectExpr(
        *_SIZE_KEY, "double(order_size) AS vol", *TRAILING_FEATURE_NAMES, *LABELS
    )
    # Fit the trailing feature scalers on one row per config and interval, weighted by its output row count.
    weighted_intervals = intervals.join(
        fills.groupBy("config_id", *join_keys).count(), join_keys
    )
    trailing_scalers = fit_scalers_by_key(
        weighted_intervals, TRAILING_FEATURE_NAMES, ["config_id"], "count"
    )
    scalers = trailing_scalers.join(
        fit_scalers_by_key(unscaled_features, ["vol"], ["config_id"]), "config_id"
    )
    return standardize_by_key(
        unscaled_features, FEATURES, ["config_id"], INTERVAL_KEY, scalers
    )
