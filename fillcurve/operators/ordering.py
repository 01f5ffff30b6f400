"""Row numbers and running totals within groups of any size.

A window function would process each group in a single task. These operators range-partition the groups instead,
so a group's window only processes one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.operators.lookups import broadcast_if_small
from fillcurve.session import materialize


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_piece`` (partition id) and ``_row`` (increasing in sort order)."""
    # Range bounds come from sampling, so materialize the partitions before anything depends on them.
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        ordered.withColumns(
            {"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _sum_preceding(name: str, keys: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per non-null key as ``name``, and optionally the key's row count as ``total``."""
    partitioned = range_partition_rows(df, keys, order_by)
    totals = {total: F.sum("size").over(Window.partitionBy(*keys))} if total else {}
    offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .withColumns(
            {
                "_shift": _sum_preceding("size", keys, "_piece")
                - F.col("first_row")
                + 1,
                **totals,
            }
        )
        .drop("size", "first_row")
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), [*keys, "_piece"])
    return with_offsets.select(
        *df.columns, F.expr("_row + _shift").alias(name), *totals
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the sum over preceding rows with the same non-null key, and ``<column>_total``."""
    partitioned = range_partition_rows(df, keys, order_by)
    partition_keys = [*keys, "_piece"]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *partition_keys,
            *[
                _sum_preceding(name, keys, "_piece").alias(f"{name}_before")
                for name in columns
            ],
            *[
                F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
                for name in columns
            ],
        )
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + _sum_preceding(name, partition_keys, "_row")
        for name in columns
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(prefix_sums)
        .drop("_piece", "_row")
    )
