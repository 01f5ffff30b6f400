"""Price sell orders by resampling snapshots into per-interval bid books and sweeping those books."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.config import INTERVAL_MINUTES, ORDER_SIZES
from fillcurve.functions.book import avg_fill_price, slippage
from fillcurve.functions.planning import with_pushdown_barrier
from fillcurve.functions.times import interval_start
from fillcurve.schema import (
    PRICE_LABEL,
    SLIPPAGE_LABEL,
    SYMBOL_KEY,
    get_book_depth,
    level_columns,
)


def get_bid_columns(book: DataFrame) -> list[str]:
    """Return the price and size column names of every bid level, best level first."""
    return level_columns(get_book_depth(book.columns), "bidprice", "bidsize")


def aggregate_bid_totals(
    snapshots: DataFrame,
    minutes: int = INTERVAL_MINUTES,
    keys: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Count snapshots and sum bid prices and sizes per interval. The totals are additive across loads."""
    sums = [F.sum(name).alias(name) for name in get_bid_columns(snapshots)]
    interval = interval_start("minute_ts", minutes).alias("time_interval")
    return snapshots.groupBy(*keys, interval).agg(
        F.count("*").alias("snapshots"), *sums
    )


def build_book_from_totals(totals: DataFrame) -> DataFrame:
    """Convert summed bid prices to unweighted means, leaving sizes as sums."""
    price_columns = level_columns(get_book_depth(totals.columns), "bidprice")
    return totals.withColumns(
        {name: F.expr(f"{name} / snapshots") for name in price_columns}
    )


def resample_book(
    snapshots: DataFrame,
    minutes: int = INTERVAL_MINUTES,
    keys: Sequence[str] = SYMBOL_KEY,
) -> DataFrame:
    """Build a bid book per non-empty interval, with each level's total size and unweighted mean price."""
    return build_book_from_totals(aggregate_bid_totals(snapshots, minutes, keys))


def expand_scenarios(
    books: DataFrame, order_sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Explode each row into one row per ``order_size``, without a join or shuffle."""
    return books.withColumn(
        "order_size", F.expr(f"explode({_order_sizes_array_sql(order_sizes)})")
    )


def _order_sizes_array_sql(order_sizes: Sequence[int]) -> str:
    return f"array({', '.join(f'{size}L' for size in order_sizes)})"


def compute_level_fill(size: Column, remaining: Column) -> Column:
    """Return the quantity filled at one level: the lesser of ``size`` and ``remaining``, or 0 if nothing remains."""
    return F.when(
        remaining > 0, F.least(F.coalesce(size, F.lit(0.0)), remaining)
    ).otherwise(0.0)


def sweep_bids(orders: DataFrame) -> DataFrame:
    """Fill ``order_size`` against the row's bids in level order, regardless of price.

    Adds filled_size, selling_cost_label (the mean fill price, null if nothing fills) and slippage (the unfilled
    fraction). An order stops at the first level whose cumulative size covers it, fully consuming all earlier levels.
    """
    return _compute_fills(_with_cumulative_bids(orders))


def _with_cumulative_bids(books: DataFrame) -> DataFrame:
    """Add the cumulative size and notional value of the top k levels, for k from 0 to the book depth."""
    size_sql = value_sql = "0D"
    cumulative = ["0D AS _size_0", "0D AS _value_0"]
    for level in range(1, get_book_depth(books.columns) + 1):
        size_sql += f" + coalesce(l{level}_bidsize, 0)"
        value_sql += f" + coalesce(l{level}_bidsize * l{level}_bidprice, 0)"
        cumulative += [f"{size_sql} AS _size_{level}", f"{value_sql} AS _value_{level}"]
    return books.selectExpr("*", *cumulative)


def _filled_size_sql(depth: int) -> str:
    is_fully_filled = " OR ".join(f"order_size <= _size_{k}" for k in range(depth + 1))
    return f"if({is_fully_filled}, greatest(order_size, 0D), _size_{depth})"


def with_filled_sizes(
    books: DataFrame, order_sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Add ``filled_sizes``, the order sizes that the row's book fills at least partially."""
    fillable_sizes_sql = f"filter({_order_sizes_array_sql(order_sizes)}, order_size -> {_filled_size_sql(get_book_depth(books.columns))} != 0)"
    return _with_cumulative_bids(books).select(
        *books.columns,
        with_pushdown_barrier(F.expr(fillable_sizes_sql)).alias("filled_sizes"),
    )


def _compute_fills(orders: DataFrame) -> DataFrame:
    depth = get_book_depth(orders.columns)
    when_clauses = " ".join(
        f"WHEN order_size <= _size_{k + 1} THEN _value_{k} + (order_size - _size_{k}) * l{k + 1}_bidprice"
        for k in range(depth)
    )
    fills = orders.selectExpr(
        "*",
        f"{_filled_size_sql(depth)} AS filled_size",
        f"CASE {when_clauses} ELSE _value_{depth} END AS _proceeds",
    )
    return _with_labels(
        fills.drop(
            *[f"_{total}_{k}" for total in ("size", "value") for k in range(depth + 1)]
        )
    )


def _sweep_levels(levels_column: str, order_size: Column) -> Column:
    """Fill an order against an array of levels, returning a struct of the ``remaining`` quantity and ``proceeds``."""

    def make_state(remaining: Column, proceeds: Column) -> Column:
        return F.struct(remaining.alias("remaining"), proceeds.alias("proceeds"))

    def apply_fill(acc: Column, level: Column) -> Column:
        fill = compute_level_fill(level["bid_size"], acc["remaining"])
        return make_state(
            acc["remaining"] - fill, acc["proceeds"] + fill * level["bid_price"]
        )

    return F.aggregate(
        levels_column, make_state(order_size.cast("double"), F.lit(0.0)), apply_fill
    )


def get_fillable_sizes(
    levels_column: str, order_sizes: Sequence[int] = ORDER_SIZES
) -> Column:
    """Return the order sizes that ``sweep_bid_array`` would fill at least partially."""
    return F.filter(
        F.expr(_order_sizes_array_sql(order_sizes)),
        lambda size: size - _sweep_levels(levels_column, size)["remaining"] != 0,
    )


def sweep_bid_array(orders: DataFrame, levels_column: str) -> DataFrame:
    """Like ``sweep_bids``, for variable-depth books stored as an array of (bid_price, bid_size), best level first."""
    swept = orders.withColumn(
        "_end", with_pushdown_barrier(_sweep_levels(levels_column, F.col("order_size")))
    )
    totals = {
        "filled_size": F.expr("order_size - _end.remaining"),
        "_proceeds": F.col("_end.proceeds"),
    }
    return _with_labels(swept.withColumns(totals).drop("_end"))


def _with_labels(fills: DataFrame) -> DataFrame:
    labels = {
        PRICE_LABEL: avg_fill_price(F.col("_proceeds")),
        SLIPPAGE_LABEL: slippage(),
    }
    return fills.withColumns(labels).drop("_proceeds")


def compute_cost_curves(
    books: DataFrame, order_sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Price every order size against every book. Orders do not deplete the book for each other."""
    return _compute_fills(expand_scenarios(_with_cumulative_bids(books), order_sizes))
