"""Build the model feature table from the raw minute and hourly feeds.

The minute feed is scanned once and aggregated into slot totals. Trailing features, the warm-up cutoff and the labels
are all derived from those totals, and rows are exploded by order size only after the last shuffle.
"""

import math
import statistics
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, MINUTES_PER_DAY, Config
from fillcurve.functions.book import liquidity_proxy
from fillcurve.functions.times import to_epoch_minutes, from_epoch_minutes
from fillcurve.operators.cleaning import get_latest_valid_bars, filter_valid_snapshots
from fillcurve.operators.enrichment import lag_bars, inner_join_bars, with_book_measures
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.operators.pricing import (
    get_bid_columns,
    build_book_from_totals,
    compute_cost_curves,
    expand_scenarios,
    with_filled_sizes,
)
from fillcurve.operators.rolling import (
    flag_session_open,
    is_session_open,
    apply_session_windows,
    compute_time_windows,
    aggregate_slot_totals,
)
from fillcurve.operators.scaling import Scaler, ColumnStats, fit_scaler, standardize
from fillcurve.schema import (
    BAR_SPREAD_COLUMN,
    BOOK_MEASURES,
    HORIZONS,
    HOUR_KEY,
    IMBALANCE_COLUMN,
    INTERVAL_KEY,
    LABELS,
    PRICE_LABEL,
    SCENARIO_KEY,
    SYMBOL_KEY,
    TRAILING_FEATURES,
    TRAILING_FEATURE_NAMES,
    build_trailing_features,
)
from fillcurve.session import materialize, ensure_min_partitions

WARMUP_MINUTES = 6 * MINUTES_PER_DAY
SHORT_FEATURES = tuple(
    feature for feature in TRAILING_FEATURES if feature.length <= HORIZONS["1h"]
)


def prepare_snapshots(book: DataFrame) -> DataFrame:
    """Filter the raw minute feed to valid snapshots and add their book measures."""
    return with_book_measures(filter_valid_snapshots(book))


def get_slot_minutes(config: Config) -> int:
    """Return the largest slot length that evenly divides the interval length and every horizon."""
    return math.gcd(config.interval_minutes, *HORIZONS.values())


def build_feature_slots(
    book: DataFrame, config: Config, labels: bool = False
) -> DataFrame:
    """Aggregate the raw minute feed into slot totals. With ``labels``, also sum every bid price and size."""
    bid_columns = get_bid_columns(book) if labels else []
    return _aggregate_measures(book, get_slot_minutes(config), bid_columns)


def _aggregate_measures(
    book: DataFrame, minutes: int, also_sum: Sequence[str] = ()
) -> DataFrame:
    snapshots = prepare_snapshots(book)
    measures = [name for name in BOOK_MEASURES if name in snapshots.columns]
    return aggregate_slot_totals(snapshots, measures, minutes, also_sum=also_sum)


def compute_bar_measures(
    slots: DataFrame, bars: DataFrame, lag_hours: int = 0
) -> DataFrame:
    """Return the hourly liquidity proxy from deduplicated bars, plus the imbalance if the snapshots lack it."""
    hourly_imbalance = (
        [] if f"{IMBALANCE_COLUMN}_sum" in slots.columns else [IMBALANCE_COLUMN]
    )
    return lag_bars(bars, lag_hours).select(
        *HOUR_KEY, liquidity_proxy().alias(BAR_SPREAD_COLUMN), *hourly_imbalance
    )


def is_anchor(config: Config) -> Column:
    """Return whether a slot starts an interval and has a snapshot at exactly that timestamp."""
    return F.expr(f"anchors > 0 AND slot % {config.interval_minutes} = 0")


def find_first_anchors(slots: DataFrame, config: Config) -> DataFrame:
    """Return each symbol's earliest anchored interval as ``first_slot``, the start of its warm-up period."""
    return (
        slots.filter(is_anchor(config))
        .groupBy("symbol")
        .agg(F.min("slot").alias("first_slot"))
    )


def trim_warmup(
    slots: DataFrame, first_anchors: DataFrame, minutes: int = WARMUP_MINUTES
) -> DataFrame:
    """Drop slots less than ``minutes`` after their symbol's ``first_slot``, as they lack a full history."""
    return (
        slots.join(first_anchors, "symbol")
        .filter(f"slot >= first_slot + {minutes}")
        .drop("first_slot")
    )


def compute_anchor_features(
    slots: DataFrame, bars: DataFrame, config: Config
) -> DataFrame:
    """Compute the 37 trailing features at the start of every anchored interval."""
    hourly = compute_bar_measures(slots, bars, config.bar_lag_hours)
    return compute_time_windows(slots, TRAILING_FEATURES, hourly=hourly).filter(
        is_anchor(config)
    )


def filter_usable_intervals(
    anchored: DataFrame,
    first_anchors: DataFrame,
    config: Config,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop warm-up intervals, intervals with a null feature and, under the ``drop`` open policy, the opening hour."""
    if config.open_policy == "drop":
        anchored = anchored.filter(~is_session_open(HORIZONS["1h"]))
    # Avoid dropna: with this many computed columns, it makes Spark's constraint inference take exponential time.
    complete = anchored.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in TRAILING_FEATURE_NAMES)
    )
    return _with_slot_timestamp(
        trim_warmup(complete, first_anchors),
        "time_interval",
        [*keep, *TRAILING_FEATURE_NAMES],
    )


def _with_slot_timestamp(
    slots: DataFrame, time: str, columns: Sequence[str]
) -> DataFrame:
    return slots.withColumn(time, from_epoch_minutes("slot")).selectExpr(
        "symbol", time, *columns
    )


def _slot_hour_start() -> Column:
    return from_epoch_minutes(F.expr("slot - pmod(slot, 60)")).alias("hour_start")


def _find_hours_near_open(slots: DataFrame, span: int) -> DataFrame:
    """Return the symbol-hours that carryover windows need: opening hours and those with a day's last snapshots."""
    day_window = Window.partitionBy("symbol", F.to_date("hour_start")).orderBy(
        F.desc("hour_start")
    )
    return (
        slots.groupBy("symbol", _slot_hour_start())
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.max(is_session_open(span)).alias("is_open"),
        )
        .withColumn("later", F.sum("snapshots").over(day_window) - F.col("snapshots"))
        .filter(f"is_open OR later < {span}")
        .select(*HOUR_KEY)
    )


def _apply_session_carryover(
    time_features: DataFrame, slots: DataFrame, book: DataFrame, bars: DataFrame
) -> DataFrame:
    hours = _find_hours_near_open(slots, HORIZONS["1h"]).join(
        bars.drop("received_at"), list(HOUR_KEY), "left"
    )
    return apply_session_windows(
        time_features, inner_join_bars(prepare_snapshots(book), hours), SHORT_FEATURES
    )


def compute_rolling_features(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the 37 trailing features at every quoted minute of the raw feeds."""
    slots = _aggregate_measures(book, 1)
    windows = compute_time_windows(
        slots,
        TRAILING_FEATURES,
        rows=book.count(),
        hourly=compute_bar_measures(slots, get_latest_valid_bars(bars)),
    )
    return _with_slot_timestamp(windows, "minute_ts", TRAILING_FEATURE_NAMES)


def compute_session_features(book: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the 15-minute and one-hour features per quoted minute, carrying over the previous session at the open."""
    bars = get_latest_valid_bars(bars)
    slots = materialize(_aggregate_measures(book, 1))
    time_features = compute_time_windows(
        slots, SHORT_FEATURES, hourly=compute_bar_measures(slots, bars)
    )
    spans = {feature.suffix: feature.length for feature in SHORT_FEATURES}
    flagged = flag_session_open(
        _apply_session_carryover(time_features, slots, book, bars), spans
    )
    return _with_slot_timestamp(
        flagged,
        "minute_ts",
        [f"open_{suffix}" for suffix in spans] + [f.name for f in SHORT_FEATURES],
    )


def _build_intervals(
    slots: DataFrame, book: DataFrame, bars: DataFrame, config: Config
) -> DataFrame:
    anchored = compute_anchor_features(slots, bars, config)
    if config.open_policy == "carry":
        anchored = _apply_session_carryover(
            anchored, slots, book, lag_bars(bars, config.bar_lag_hours)
        )
    # Spark estimates as many first anchors as slots, so without a hint it shuffles all features before replanning.
    return filter_usable_intervals(
        anchored, broadcast_if_small(find_first_anchors(slots, config)), config
    )


def compute_interval_features(
    book: DataFrame, bars: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the unscaled trailing features for every usable interval of the raw feeds."""
    return _build_intervals(
        materialize(build_feature_slots(book, config)),
        book,
        get_latest_valid_bars(bars),
        config,
    )


def build_interval_books(
    slots: DataFrame, minutes: int | str, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Build each interval's bid book from the labelled output of ``build_feature_slots``.

    ``minutes`` is the interval length, or the name of a column that holds it.
    """
    start = from_epoch_minutes(F.expr(f"slot - pmod(slot, {minutes})")).alias(
        "time_interval"
    )
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("snapshots", *get_bid_columns(slots))
    ]
    return build_book_from_totals(slots.groupBy(*keys, start).agg(*sums))


def join_interval_features(books: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each interval's bid book to the features at its exact start time."""
    return books.join(intervals, list(INTERVAL_KEY))


def materialize_feature_intervals(
    book: DataFrame,
    bars: DataFrame,
    config: Config = DEFAULT_CONFIG,
    labels: bool = True,
) -> DataFrame:
    """Materialize the rows of ``compute_interval_features`` for reuse. With ``labels``, include their bid books."""
    slots = materialize(build_feature_slots(book, config, labels))
    intervals = _build_intervals(slots, book, get_latest_valid_bars(bars), config)
    if labels:
        intervals = join_interval_features(
            build_interval_books(slots, config.interval_minutes), intervals
        )
    return ensure_min_partitions(materialize(intervals))


def select_model_columns(
    orders: DataFrame, scaler: Scaler | None, *extra_columns: str
) -> DataFrame:
    """Select the scenario key, the 38 model inputs and ``extra_columns``. Scale ``vol`` if a scaler is given."""
    selected = orders.selectExpr(
        *SCENARIO_KEY,
        "double(order_size) AS vol",
        *TRAILING_FEATURE_NAMES,
        *extra_columns,
    )
    return standardize(selected, ["vol"], scaler) if scaler else selected


def scale_order_sizes(config: Config, scaler: Scaler) -> dict[int, float]:
    """Map each order size to the scaled ``vol`` that ``select_model_columns`` produces for it."""
    mean, stddev = scaler["vol"]
    return {
        size: (size - mean) / stddev if stddev else 0.0 for size in config.order_sizes
    }


def fan_out(
    intervals: DataFrame,
    config: Config,
    labels: bool,
    scaler: Scaler | None,
    *extra_columns: str,
) -> DataFrame:
    """Explode to one row per interval and order size.

    Only ``vol`` is scaled here; trailing features and ``extra_columns`` pass through unchanged.
    """
    if labels:
        filled = compute_cost_curves(intervals, config.order_sizes).filter(
            "filled_size != 0"
        )
        return select_model_columns(filled, scaler, *LABELS, *extra_columns)
    return select_model_columns(
        expand_scenarios(intervals, config.order_sizes), scaler, *extra_columns
    )


def build_feature_rows(
    intervals: DataFrame, config: Config, labels: bool, scaler: Scaler | None = None
) -> DataFrame:
    """Build the model inputs for every interval and order size, scaling shared features before the fan-out."""
    return fan_out(
        standardize(intervals, TRAILING_FEATURE_NAMES, scaler) if scaler else intervals,
        config,
        labels,
        scaler,
    )


def fit_batch_scaler(intervals: DataFrame, config: Config, labels: bool) -> Scaler:
    """Fit a scaler that gives every feature mean 0 and variance 1 over ``build_feature_rows`` of these intervals.

    Trailing feature statistics use each interval once, weighted by its number of output rows.
    """
    if not labels:
        size_stats = ColumnStats(
            statistics.fmean(config.order_sizes), statistics.pstdev(config.order_sizes)
        )
        return {"vol": size_stats, **fit_scaler(intervals, TRAILING_FEATURE_NAMES)}
    with_sizes = with_filled_sizes(intervals, config.order_sizes)
    orders = with_sizes.selectExpr("explode(filled_sizes) AS vol").selectExpr(
        "double(vol)"
    )
    return {
        **fit_scaler(orders, ["vol"]),
        **fit_scaler(with_sizes, TRAILING_FEATURE_NAMES, "cardinality(filled_sizes)"),
    }


def extract_features(
    book: DataFrame,
    bars: DataFrame,
    config: Config = DEFAULT_CONFIG,
    labels: bool = True,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Return one row of 38 scaled features per symbol, usable interval and order size.

    If no ``scaler`` is given, one is fitted on this batch. With ``labels``, the result also includes the mean fill
    price and unfilled fraction, and excludes orders with no fills.
    """
    intervals = materialize_feature_intervals(book, bars, config, labels)
    return build_feature_rows(
        intervals, config, labels, scaler or fit_batch_scaler(intervals, config, labels)
    )


def compare_bar_lookahead(
    book: DataFrame, bars: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure look-ahead bias by comparing the spread feature from the current, unfinished hour and the prior hour."""
    bars = get_latest_valid_bars(bars)
    slots = aggregate_slot_totals(
        filter_valid_snapshots(book), [], get_slot_minutes(config)
    )
    current_hour = bars.select(*HOUR_KEY, liquidity_proxy().alias("own_hour"))
    lagged = lag_bars(current_hour, 1).withColumnRenamed("own_hour", "lagged")
    hourly = current_hour.unionByName(lagged, allowMissingColumns=True)
    features = build_trailing_features(
        {"own_hour": "mean", "lagged": "mean"}, {"spread": HORIZONS["1h"]}
    )
    columns = [
        "own_hour_spread",
        "lagged_spread",
        "own_hour_spread - lagged_spread AS look_ahead",
    ]
    windows = compute_time_windows(slots, features, rows=book.count(), hourly=hourly)
    return _with_slot_timestamp(
        windows.filter(is_anchor(config)), "time_interval", columns
    )


def count_rows_by_stage(
    book: DataFrame, bars: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows remaining per symbol after each stage from the raw feed to the training table."""
    bars = get_latest_valid_bars(bars)
    slots = materialize(build_feature_slots(book, config, labels=True))
    books = build_interval_books(slots, config.interval_minutes)
    hours = slots.select("symbol", _slot_hour_start(), "snapshots")
    anchored = slots.filter(is_anchor(config))
    curves = compute_cost_curves(
        join_interval_features(books, _build_intervals(slots, book, bars, config)),
        config.order_sizes,
    )

    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        return df.select(
            "symbol",
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )

    one, snapshot_count = F.lit(1), F.col("snapshots")
    stages = select_counts(book.filter("symbol IS NOT NULL"), raw_rows=one)
    for stage in (
        select_counts(slots, valid_rows=snapshot_count),
        select_counts(
            hours.join(bars, list(HOUR_KEY), "left_semi"), rows_with_bar=snapshot_count
        ),
        select_counts(books, intervals=one),
        select_counts(anchored, anchored=one),
        select_counts(
            trim_warmup(anchored, find_first_anchors(slots, config)),
            after_warmup=one,
            after_open=(
                ~is_session_open(HORIZONS["1h"])
                if config.open_policy == "drop"
                else one
            ),
        ),
        select_counts(
            curves,
            complete_intervals=F.col("order_size") == config.order_sizes[0],
            labelled_rows=F.col(PRICE_LABEL).isNotNull(),
        ),
    ):
        stages = stages.unionByName(stage, allowMissingColumns=True)
    return stages.groupBy("symbol").agg(
        *[F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in stages.columns[1:]]
    )
