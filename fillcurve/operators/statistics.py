"""Summary statistics of numeric columns. Null, NaN and infinite values are skipped column by column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillcurve.functions.numeric import non_finite_to_null
from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.operators.ordering import range_partition_rows
from fillcurve.session import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PERCENTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}
VALUES_PER_BLOCK = 4_096


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per ``value`` with its column ``position``, which is cheaper to hash and sort than a name."""
    values = df.select(
        *keys,
        F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "position", "value"
        ),
    )
    values = values.withColumn("value", non_finite_to_null("value"))
    if keys:
        return values
    # Add one null row per column so that every column is reported even when the input is empty.
    placeholder_rows = [(position, None) for position in range(len(columns))]
    return values.unionByName(
        create_small_df(
            df.sparkSession, placeholder_rows, "position int, value double"
        ).coalesce(1)
    )


def _with_column_names(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    name = F.get(F.lit(list(columns)), "position")
    return report.withColumn("position", name).withColumnRenamed(
        "position", "column_name"
    )


def compute_weighted_moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute statistics of ``value`` per key, using ``weight`` as a frequency weight.

    Returns ``count``, ``mean``, ``squares`` (sum of squared deviations), ``least`` (min) and ``most`` (max).
    Spark's numerically stable variance is computed per integer weight, and those few results are then pooled.
    """
    mean_squared_deviation = "part.var_pop + pow(part.avg - mean, 2)"
    return (
        values.groupBy(*keys, "weight")
        .agg(
            *[
                F.expr(f"{name}(value) AS {name}")
                for name in ("count", "avg", "var_pop", "min", "max")
            ]
        )
        .withColumn("count", F.expr("count * weight"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.expr("try_divide(sum(count * avg), sum(count)) AS mean"),
            F.expr(
                "filter(collect_list((count, avg, var_pop)), part -> part.count > 0) AS squares"
            ),
            F.min("min").alias("least"),
            F.max("max").alias("most"),
        )
        .withColumn(
            "squares",
            F.expr(
                f"aggregate(squares, 0D, (sum, part) -> sum + part.count * ({mean_squared_deviation}))"
            ),
        )
    )


def describe_values(
    values: DataFrame, keys: Sequence[str], block_size: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles of ``value`` per non-null key.

    Spark's ``percentile`` collects a group's values in one task. This instead counts each distinct value and uses a
    distributed sort. Cumulative block counts identify the few blocks containing the quartiles, and only those are ranked.
    """
    value_counts = range_partition_rows(
        values.groupBy(*keys, "value").agg(F.count("value").alias("weight")),
        keys,
        ["value"],
    )
    value_counts = value_counts.withColumn("block", F.expr(f"_row DIV {block_size}"))
    key_window = Window.partitionBy(*keys)
    quartile_conditions = [
        f"(total - 1) * {quantile} BETWEEN before - 1 AND before + weight"
        for quantile in QUARTILES.values()
    ]
    quartile_blocks = (
        value_counts.groupBy(*keys, "block")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "total": F.sum("weight").over(key_window),
                "before": _sum_preceding_weight(key_window.orderBy("block")),
            }
        )
        .filter(" OR ".join(quartile_conditions))
        .drop("weight")
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("_row")
    quartiles = (
        value_counts.join(broadcast_if_small(quartile_blocks), [*keys, "block"])
        .withColumn("before", F.col("before") + _sum_preceding_weight(block_window))
        .groupBy(*keys)
        .agg(
            *[
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ]
        )
    )
    return (
        compute_weighted_moments(value_counts, keys)
        .join(quartiles, list(keys))
        .selectExpr(
            *keys,
            "count AS value_count",
            "mean AS mean_value",
            "if(count > 1, sqrt(squares / (count - 1)), null) AS std_value",
            "least AS min_value",
            *QUARTILES,
            "most AS max_value",
        )
    )


def _sum_preceding_weight(window: WindowSpec) -> Column:
    return F.sum("weight").over(window) - F.col("weight")


def _interpolate_quantile(quantile: float) -> Column:
    rank = (F.col("total") - 1) * quantile
    lower = F.max(F.when(F.col("before") <= F.floor(rank), F.col("value")))
    upper = F.max(F.when(F.col("before") <= F.ceil(rank), F.col("value")))
    return lower + (upper - lower) * F.max(rank % 1)


def profile_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``describe_values`` statistics with one row per key and ``column_name``."""
    return _with_column_names(
        describe_values(_unpivot_columns(df, columns, keys), [*keys, "position"]),
        columns,
    )


def approximate_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Compute each column's exact count, min and max, and percentiles with relative rank error up to ``1 / accuracy``."""
    # Each task emits one sketch per column to merge, so cap the partition count by cores rather than input size.
    coalesced = df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)
    approx_percentiles = F.percentile_approx(
        "value", list(PERCENTILES.values()), accuracy
    )
    report = (
        _unpivot_columns(coalesced, columns)
        .groupBy("position")
        .agg(
            F.count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *[
                approx_percentiles[position].alias(name)
                for position, name in enumerate(PERCENTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )
    return _with_column_names(report, columns)
