"""Row-level liquidity measures for snapshots, bars and sales. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillcurve.functions.numeric import row_sum
from fillcurve.schema import PRICE_LABEL, level_columns


def top_spread() -> Column:
    """Return the best ask minus the best bid, which is negative for a crossed book."""
    return F.col("l1_askprice") - F.col("l1_bidprice")


def relative_spread() -> Column:
    """Return the top-of-book spread as a fraction of the best ask."""
    return F.try_divide(top_spread(), "l1_askprice")


def weighted_spread() -> Column:
    """Return top-of-book ask notional minus bid notional, divided by the total size quoted at that level."""
    return F.expr(
        "try_divide(l1_askprice * l1_asksize - l1_bidprice * l1_bidsize, l1_bidsize + l1_asksize)"
    )


def total_depth(side: str, depth: int) -> Column:
    """Return the total resting quantity across all levels of the 'bid' or 'ask' side."""
    return row_sum(level_columns(depth, f"{side}size"))


def top_level_share(side: str, depth: int) -> Column:
    """Return the fraction of a side's total quantity that is at the best level."""
    return F.try_divide(f"l1_{side}size", total_depth(side, depth))


def liquidity_proxy() -> Column:
    """Return an hourly bar's average spread as a fraction of its VWAP."""
    return F.try_divide("avg_bid_ask_spread", "vwap")


def avg_fill_price(proceeds: Column) -> Column:
    """Return ``proceeds`` divided by ``filled_size``, or null if nothing was filled."""
    return F.try_divide(proceeds, "filled_size")


def slippage() -> Column:
    """Return the unfilled fraction of ``order_size``, or 0 for a zero-size order."""
    return F.expr("if(order_size > 0, (order_size - filled_size) / order_size, 0)")


def discount_bp() -> Column:
    """Return the discount of the average fill price to the best bid, in basis points."""
    return 10_000 * (1 - F.try_divide(PRICE_LABEL, "l1_bidprice"))
