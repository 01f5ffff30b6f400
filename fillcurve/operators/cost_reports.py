"""Reports on the cost curves of resampled order books."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.functions.book import discount_bp, total_depth
from fillcurve.operators.pricing import compute_cost_curves, sweep_bids
from fillcurve.schema import PRICE_LABEL, SLIPPAGE_LABEL, get_book_depth, level_columns

# Approximate percentiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000
_PRICE_TOLERANCE = 1e-9


def _compute_discounts(books: DataFrame) -> DataFrame:
    fills = compute_cost_curves(books.filter("l1_bidprice > 0")).filter(
        "filled_size != 0"
    )
    return fills.withColumns(
        {"discount": discount_bp(), "hour_of_day": F.hour("time_interval")}
    )


def rank_best_selling_hours(books: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the best hours of day to sell each symbol and order size, by lowest unfilled fraction, then discount."""
    hourly_stats = (
        _compute_discounts(books)
        .groupBy("symbol", "order_size", "hour_of_day")
        .agg(
            F.count("*").alias("intervals"),
            F.avg(SLIPPAGE_LABEL).alias("mean_slippage"),
            F.avg("discount").alias("mean_discount_bp"),
        )
    )
    rank_window = Window.partitionBy("symbol", "order_size").orderBy(
        F.round("mean_slippage", 6), F.round("mean_discount_bp", 6), "hour_of_day"
    )
    ranked = hourly_stats.withColumn(
        "hour_rank", F.row_number().over(rank_window)
    ).filter(F.col("hour_rank") <= top_n)
    return ranked.select(
        "symbol",
        "order_size",
        "hour_rank",
        "hour_of_day",
        "intervals",
        "mean_slippage",
        "mean_discount_bp",
    )


def compute_max_order_sizes(
    books: DataFrame, min_bid_ratio: float = 0.9995
) -> DataFrame:
    """Return each book's largest fully filled order, at any price and at ``min_bid_ratio`` of the best bid or above."""
    is_filled = F.col(SLIPPAGE_LABEL) == 0
    is_near_bid = is_filled & (
        F.col(PRICE_LABEL) >= min_bid_ratio * F.col("l1_bidprice") - _PRICE_TOLERANCE
    )
    conditions = {"largest_filled": is_filled, "largest_near_bid": is_near_bid}
    return (
        compute_cost_curves(
            books.withColumn(
                "bid_depth", total_depth("bid", get_book_depth(books.columns))
            )
        )
        .groupBy("symbol", "time_interval")
        .agg(
            F.first("l1_bidprice").alias("best_bid"),
            F.first("bid_depth").alias("bid_depth"),
            *[
                F.max(F.when(cond, F.col("order_size")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )


def compare_summed_and_average_depth(books: DataFrame) -> DataFrame:
    """Compare daily mean labels computed from summed depth with those from average per-snapshot depth."""
    size_columns = level_columns(get_book_depth(books.columns), "bidsize")
    summed = compute_cost_curves(books).drop("filled_size")
    averaged = summed.withColumnsRenamed(
        {PRICE_LABEL: "price_summed", SLIPPAGE_LABEL: "slippage_summed"}
    ).withColumns({name: F.expr(f"{name} / snapshots") for name in size_columns})
    return (
        sweep_bids(averaged)
        .groupBy("symbol", F.to_date("time_interval").alias("trade_date"), "order_size")
        .agg(
            F.count("*").alias("intervals"),
            F.avg("slippage_summed").alias("slippage_summed"),
            F.avg(SLIPPAGE_LABEL).alias("slippage_averaged"),
            F.avg("price_summed").alias("price_summed"),
            F.avg(PRICE_LABEL).alias("price_averaged"),
        )
    )


def estimate_cost_quantiles(books: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of discount and unfilled fraction, per order size and hour of day."""
    return (
        _compute_discounts(books)
        .groupBy("order_size", "hour_of_day")
        .agg(
            F.count("*").alias("scenario_count"),
            F.percentile_approx("discount", [0.5, 0.95, 0.99], _SKETCH_ACCURACY).alias(
                "discount"
            ),
            F.percentile_approx(SLIPPAGE_LABEL, [0.5, 0.95], _SKETCH_ACCURACY).alias(
                "unsold"
            ),
        )
        .selectExpr(
            "order_size",
            "hour_of_day",
            "scenario_count",
            "discount[0] AS discount_p50",
            "discount[1] AS discount_p95",
            "discount[2] AS discount_p99",
            "unsold[0] AS slippage_p50",
            "unsold[1] AS slippage_p95",
        )
    )
