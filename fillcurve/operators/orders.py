"""Price a trading desk's actual sell orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, INTERVAL_MINUTES, Config
from fillcurve.functions.planning import with_pushdown_barrier
from fillcurve.functions.times import interval_start
from fillcurve.operators.cleaning import SNAPSHOT_PRECEDENCE
from fillcurve.operators.features import (
    fit_batch_scaler,
    materialize_feature_intervals,
    select_model_columns,
)
from fillcurve.operators.lookups import join_lookup
from fillcurve.operators.pricing import (
    get_bid_columns,
    compute_level_fill,
    resample_book,
    sweep_bids,
)
from fillcurve.operators.scaling import standardize
from fillcurve.schema import (
    INTERVAL_KEY,
    LABELS,
    TRAILING_FEATURE_NAMES,
    get_book_depth,
)


def deduplicate_orders(orders: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Drop duplicate orders and add the ``time_interval`` in which each was placed."""
    distinct_orders = orders.select(
        "order_id", "symbol", "placed_at", "order_size"
    ).distinct()
    return distinct_orders.withColumn(
        "time_interval", interval_start("placed_at", minutes)
    )


def price_orders(
    orders: DataFrame, snapshots: DataFrame, minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Price each order against its interval's book; ``status`` gives the reason when an order has no price."""
    distinct_orders = deduplicate_orders(orders, minutes)
    books = resample_book(snapshots, minutes).join(
        distinct_orders.select(*INTERVAL_KEY).distinct(), list(INTERVAL_KEY)
    )
    joined = join_lookup(distinct_orders, books, INTERVAL_KEY, ["order_id"], "left")
    status = (
        F.when(
            F.expr("symbol IS NULL OR placed_at IS NULL OR order_size IS NULL"),
            "incomplete",
        )
        .when(F.col("snapshots").isNull(), "no_book")
        .otherwise("priced")
    )
    result_columns = [
        F.when(F.col("status") == "priced", F.col(name)).alias(name)
        for name in ("filled_size", *LABELS)
    ]
    priced = sweep_bids(joined).withColumn("status", status)
    return priced.select(
        "order_id", *INTERVAL_KEY, "order_size", "status", *result_columns
    )


def extract_order_features(
    orders: DataFrame, book: DataFrame, bars: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return model inputs and labels for every order of positive size whose interval has features.

    Inputs are scaled like the feature table of the same feeds, so orders do not affect each other.
    """
    intervals = materialize_feature_intervals(book, bars, config, labels=True)
    scaler = fit_batch_scaler(intervals, config, labels=False)
    distinct_orders = deduplicate_orders(
        orders.filter("order_size > 0"), config.interval_minutes
    )
    joined = join_lookup(
        distinct_orders,
        standardize(intervals, TRAILING_FEATURE_NAMES, scaler),
        INTERVAL_KEY,
        ["order_id"],
    )
    return select_model_columns(sweep_bids(joined), scaler, "order_id", *LABELS)


def get_quotes_as_of(minutes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each (symbol, minute_ts) in ``minutes`` to the latest bids at or before it on the same date.

    Both sides are first aggregated to one row per minute, so no window partition exceeds 1,440 rows.
    """
    quote = F.struct(*SNAPSHOT_PRECEDENCE, *get_bid_columns(snapshots)).alias("quote")
    timeline = (
        snapshots.select("symbol", "minute_ts", quote)
        .unionByName(
            minutes.select("symbol", "minute_ts", F.lit(True).alias("wanted")),
            allowMissingColumns=True,
        )
        .groupBy("symbol", "minute_ts")
        .agg(F.max("quote").alias("quote"), F.max("wanted").alias("wanted"))
    )
    day_window = Window.partitionBy("symbol", F.to_date("minute_ts")).orderBy(
        "minute_ts"
    )
    forward_filled = timeline.withColumn(
        "quote", F.last("quote", ignorenulls=True).over(day_window)
    )
    return forward_filled.filter("wanted AND quote IS NOT NULL").select(
        "symbol", "minute_ts", "quote.*"
    )


def fill_orders(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Simulate each order against the book as of its placement, returning one row per level that it fills from."""
    valid_orders = orders.filter(
        "symbol IS NOT NULL AND placed_at IS NOT NULL AND order_size > 0"
    )
    minute_orders = deduplicate_orders(valid_orders, minutes=1).withColumnRenamed(
        "time_interval", "minute_ts"
    )
    sweep = join_lookup(
        minute_orders,
        get_quotes_as_of(minute_orders, snapshots),
        ["symbol", "minute_ts"],
        ["order_id"],
    )
    sweep = sweep.withColumn("left_0", F.col("order_size").cast("double"))

    fills = []
    for level in range(1, get_book_depth(snapshots.columns) + 1):
        remaining = F.col(f"left_{level - 1}")
        sweep = sweep.withColumn(
            f"fill_{level}",
            compute_level_fill(F.greatest(f"l{level}_bidsize", F.lit(0.0)), remaining),
        )
        sweep = sweep.withColumn(f"left_{level}", remaining - F.col(f"fill_{level}"))
        fills.append(
            f"struct({level} AS book_level, snapshot_id, fill_{level} AS fill_size, "
            f"l{level}_bidprice AS fill_price, left_{level} AS remaining_size)"
        )
    return sweep.selectExpr("order_id", f"inline(array({', '.join(fills)}))").filter(
        "fill_size > 0"
    )


def liquidate_orders(
    orders: DataFrame, snapshots: DataFrame, minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Fill each order against its interval's book, and any remainder against later books on the same date.

    Returns one row per complete order of positive size, with its filled size, mean fill price, unfilled fraction,
    number of intervals with fills and last such interval. Orders do not deplete the books for each other. Each day's
    bids are collected into one array, bounded by the intervals in a day, so the join never fans orders out by interval.
    """
    distinct_orders = deduplicate_orders(
        orders.filter(
            "symbol IS NOT NULL AND placed_at IS NOT NULL AND order_size > 0"
        ),
        minutes,
    )
    distinct_orders = distinct_orders.withColumn(
        "trade_date", F.to_date("time_interval")
    )
    day_keys = ["symbol", "trade_date"]
    level_structs = [
        f"(time_interval AS time, {level} AS level, l{level}_bidsize AS size, l{level}_bidprice AS price)"
        for level in range(1, get_book_depth(snapshots.columns) + 1)
    ]
    daily_bids = (
        resample_book(snapshots, minutes)
        .withColumn("trade_date", F.to_date("time_interval"))
        .join(distinct_orders.select(*day_keys).distinct(), day_keys, "left_semi")
        .selectExpr(*day_keys, f"explode(array({', '.join(level_structs)})) AS rung")
        .filter("rung.size > 0")
        .groupBy(*day_keys)
        .agg(F.sort_array(F.collect_list("rung")).alias("ladder"))
    )

    def apply_fill(acc: Column, bid: Column) -> Column:
        fill = F.least(bid["size"], acc["remaining"])
        next_state = F.struct(
            (acc["remaining"] - fill).alias("remaining"),
            (acc["filled"] + fill).alias("filled"),
            (acc["proceeds"] + fill * bid["price"]).alias("proceeds"),
            (
                acc["intervals"] + (~bid["time"].eqNullSafe(acc["last"])).cast("int")
            ).alias("intervals"),
            bid["time"].alias("last"),
        )
        return F.when(
            (acc["remaining"] > 0) & (bid["time"] >= F.col("time_interval")), next_state
        ).otherwise(acc)

    initial_state = F.expr(
        "(double(order_size) AS remaining, 0D AS filled, 0D AS proceeds, 0 AS intervals, NULL::timestamp_ntz AS last)"
    )
    return (
        join_lookup(distinct_orders, daily_bids, day_keys, ["order_id"], "left")
        .withColumn(
            "sale",
            with_pushdown_barrier(
                F.coalesce(
                    F.aggregate("ladder", initial_state, apply_fill), initial_state
                )
            ),
        )
        .selectExpr(
            "order_id",
            "symbol",
            "order_size",
            "sale.filled AS filled_size",
            "try_divide(sale.proceeds, sale.filled) AS mean_price",
            "sale.remaining / order_size AS slippage",
            "sale.intervals AS intervals_used",
            "sale.last AS last_interval",
        )
    )
