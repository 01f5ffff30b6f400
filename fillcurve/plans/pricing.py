"""Cost curves across order sizes and simulated execution prices for actual sell orders."""

from pyspark.sql import DataFrame, SparkSession

from fillcurve.operators import cost_reports, orders, pricing, scenarios
from fillcurve.operators.cleaning import filter_valid_snapshots
from fillcurve.schema import LABELS, SCENARIO_KEY
from fillcurve.session import make_work_dir_path
from fillcurve.sources import deliveries, tables
from fillcurve.sources.files import write_table


def _load_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_snapshots(tables.minute_book(spark, data_dir))


def resample_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample snapshots into the five-minute bid books used to price sell orders."""
    return pricing.resample_book(_load_valid_snapshots(spark, data_dir))


def selling_cost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fill price and unfilled fraction for each interval and order size."""
    return pricing.compute_cost_curves(resample_book(spark, data_dir)).select(
        *SCENARIO_KEY, *LABELS
    )


def cost_curves_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost curves directly from feed files, using each file's full book depth."""
    books_df = deliveries.aggregate_bid_books(
        deliveries.parse_book_levels(tables.feed_files(spark, data_dir), by_file=True)
    )
    curves_df = pricing.sweep_bid_array(pricing.expand_scenarios(books_df), "bids")
    return curves_df.selectExpr(
        "file_id", *SCENARIO_KEY, "size(bids) AS book_levels", *LABELS
    )


def cost_curves_by_config(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cost curves for each valid run config. Write invalid configs to a report with the rejection reason."""
    configs_df = scenarios.validate_configs(tables.run_configs(spark, data_dir))
    report_path = output or make_work_dir_path(spark, "unusable-configs")
    write_table(
        configs_df.filter("problem IS NOT NULL").select(
            "config_id", "config_name", "problem"
        ),
        report_path,
        "csv",
    )
    return scenarios.compute_cost_curves_per_config(
        _load_valid_snapshots(spark, data_dir), configs_df
    )


def price_sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each sell order against the book for the five-minute interval in which it was placed."""
    return orders.price_orders(
        tables.sell_orders(spark, data_dir), _load_valid_snapshots(spark, data_dir)
    )


def order_fills_at_last_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each order's fills per book level against the latest snapshot as of its placement time."""
    return orders.fill_orders(
        tables.sell_orders(spark, data_dir), _load_valid_snapshots(spark, data_dir)
    )


def liquidate_sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's time to fill and average price, carrying unfilled size into later intervals that day."""
    return orders.liquidate_orders(
        tables.sell_orders(spark, data_dir), _load_valid_snapshots(spark, data_dir)
    )


def best_hours_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best hours of the day to sell for each symbol and order size."""
    return cost_reports.rank_best_selling_hours(resample_book(spark, data_dir))


def sellable_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest fully filled order size per interval, overall and within five basis points of the best bid."""
    return cost_reports.compute_max_order_sizes(resample_book(spark, data_dir))


def depth_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the optimistic label bias from summing resting sizes over an interval instead of averaging them."""
    return cost_reports.compare_summed_and_average_depth(resample_book(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the discount and unfilled fraction by order size and hour of day."""
    return cost_reports.estimate_cost_quantiles(resample_book(spark, data_dir))
