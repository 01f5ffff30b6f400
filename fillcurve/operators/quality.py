"""Data quality checks for the feeds. They only report issues and never remove rows from other jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.config import INTERVAL_MINUTES, MINUTES_PER_DAY
from fillcurve.functions.numeric import non_finite_to_null
from fillcurve.functions.times import hour_start, to_epoch_minutes, from_epoch_minutes
from fillcurve.schema import HOUR_KEY, get_book_depth, level_columns

LOW_PRICE_THRESHOLD = 10.0


def filter_low_prices(
    df: DataFrame, column: str, threshold: float = LOW_PRICE_THRESHOLD
) -> DataFrame:
    """Return rows whose price is strictly below ``threshold``. Null and NaN prices are excluded."""
    return df.filter(F.col(column) < threshold)


def count_missing_values(df: DataFrame, parse_exprs: Mapping[str, Column]) -> DataFrame:
    """For each column, count nulls, invalid values, and rows where it is the only null or invalid column.

    Invalid values are NaN, infinities, and strings whose expression in ``parse_exprs`` evaluates to null.
    """
    cleaned_exprs = {
        name: non_finite_to_null(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    } | dict(parse_exprs)
    flagged = df.withColumns(
        {
            f"{name}_flawed": cleaned_exprs.get(name, F.col(name)).isNull()
            for name in df.columns
        }
    )
    flagged = flagged.withColumn(
        "flaws", F.expr(" + ".join(f"int({name}_flawed)" for name in df.columns))
    )
    column_stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS total_rows, count_if({name} IS NULL) AS null_rows, "
        f"count_if({name}_flawed AND {name} IS NOT NULL) AS bad_rows, "
        f"count_if({name}_flawed AND flaws = 1) AS sole_cause_rows)"
        for name in df.columns
    )
    return flagged.selectExpr(f"array({column_stats_sql}) AS report").select(
        F.inline("report")
    )


def count_book_anomalies(snapshots: DataFrame) -> DataFrame:
    """Count, per symbol and day, the snapshots that pass validation but distort labels and features."""
    depth = get_book_depth(snapshots.columns)

    def unordered_levels_sql(side: str, comparison: str) -> str:
        conditions = [
            f"l{level}_{side}price {comparison} l{level - 1}_{side}price"
            for level in range(2, depth + 1)
        ]
        return " OR ".join(conditions) or "false"

    def empty_side_sql(side: str) -> str:
        return " AND ".join(
            f"{name} = 0" for name in level_columns(depth, f"{side}size")
        )

    checks = {
        "crossed": "l1_askprice > 0 AND l1_askprice < l1_bidprice",
        "locked": "l1_askprice > 0 AND l1_askprice = l1_bidprice",
        "bids_unordered": unordered_levels_sql("bid", ">"),
        "asks_unordered": unordered_levels_sql("ask", "<"),
        "no_bids": empty_side_sql("bid"),
        "no_asks": empty_side_sql("ask"),
        "low_asks": f"l1_askprice < {LOW_PRICE_THRESHOLD}",
    }
    return snapshots.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("snapshots"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in checks.items()
        ],
        F.expr("count(*) - count(DISTINCT minute_ts) AS extra_in_minute"),
    )


def find_unmatched_hours(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the symbol-hours that have valid rows in only one of the two feeds."""
    book_hours = snapshots.select(
        "symbol",
        hour_start("minute_ts").alias("hour_start"),
        F.lit(False).alias("is_bar"),
    )
    bar_hours = bars.select(
        "symbol",
        hour_start("time_hour_clean").alias("hour_start"),
        F.lit(True).alias("is_bar"),
    )
    return (
        book_hours.unionByName(bar_hours)
        .groupBy(*HOUR_KEY)
        .agg(
            F.expr("count_if(NOT is_bar) AS snapshots"),
            F.expr("count_if(is_bar) AS bars"),
        )
        .filter("snapshots = 0 OR bars = 0")
        .selectExpr(
            *HOUR_KEY,
            "if(bars = 0, 'no_bar', 'no_book') AS problem",
            "snapshots",
            "bars",
        )
    )


def find_quote_gaps(
    snapshots: DataFrame, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Find intraday gaps between consecutive snapshots, counting the missing minutes and interval starts in each."""
    day_window = Window.partitionBy(
        "symbol", F.floor(F.col("minute") / MINUTES_PER_DAY)
    ).orderBy("minute")
    missing_starts_sql = f"int(floor((minute - 1) / {interval_minutes}) - floor(previous / {interval_minutes}))"
    return (
        snapshots.select("symbol", to_epoch_minutes("minute_ts").alias("minute"))
        .distinct()
        .withColumn("previous", F.lag("minute").over(day_window))
        .filter("minute - previous > 1")
        .select(
            "symbol",
            from_epoch_minutes(F.expr("previous + 1")).alias("gap_start"),
            from_epoch_minutes(F.expr("minute - 1")).alias("gap_end"),
            F.expr("int(minute - previous - 1)").alias("missing_minutes"),
            F.expr(missing_starts_sql).alias("lost_interval_starts"),
        )
    )
