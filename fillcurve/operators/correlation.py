"""Pairwise-complete Pearson correlation matrix: each column pair uses the rows where both values are finite."""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIR_KEY = ("column_a", "column_b")
_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "scatter_aa", "scatter_bb", "scatter_ab")
# A scatter this small relative to its underlying sums is rounding error, so the column is treated as constant.
_VARIANCE_TOLERANCE = 1e-13


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair; the correlation is null if either is constant over the pair's rows.

    With SQL aggregates, 40 columns would need thousands of expressions. Instead, each task computes the moments of all
    pairs with four matrix products, and Spark merges the partial results. The input is scanned once.
    """
    schema = ", ".join(
        [
            *[f"{name} string" for name in _PAIR_KEY],
            *[f"{name} double" for name in _MOMENT_COLUMNS],
        ]
    )
    values = df.selectExpr(*[f"double({name})" for name in columns])
    window = Window.partitionBy(*_PAIR_KEY)
    pooled_means = {
        f"overall_{side}": F.try_divide(
            F.sum(F.expr(f"n * mean_{side}")).over(window), F.sum("n").over(window)
        )
        for side in "ab"
    }

    def pooled_scatter(x: str, y: str) -> Column:
        return F.expr(
            f"sum(scatter_{x}{y} + n * ((mean_{x} - overall_{x}) * (mean_{y} - overall_{y})))"
        )

    def has_variance(side: str) -> Column:
        return pooled_scatter(side, side) > _VARIANCE_TOLERANCE**2 * F.expr(
            f"sum(n * mean_{side} * mean_{side})"
        )

    pearson = F.try_divide(
        pooled_scatter("a", "b"),
        F.sqrt(pooled_scatter("a", "a") * pooled_scatter("b", "b")),
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return (
        values.mapInArrow(
            functools.partial(_compute_partition_moments, list(columns)), schema
        )
        .withColumns(pooled_means)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("pair_count"),
            F.when(has_variance("a") & has_variance("b"), clamped).alias("correlation"),
        )
    )


def _compute_partition_moments(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the count, means and scatter of every column pair in a partition.

    For numerical stability, each column is centred on the median of its first batch with finite values.
    """
    centres = np.full(len(names), np.nan)
    sums = np.zeros((4, len(names), len(names)))
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        for column_index in np.flatnonzero(np.isnan(centres) & is_finite.any(axis=1)):
            centres[column_index] = np.median(
                values[column_index, is_finite[column_index]]
            )
        centred = np.where(is_finite, values - centres[:, None], 0)
        mask = is_finite.astype(float)
        sums += [
            mask @ mask.T,
            centred @ mask.T,
            centred**2 @ mask.T,
            centred @ centred.T,
        ]

    counts, sum_values, sum_squares, sum_products = sums
    shifts = sum_values / np.maximum(counts, 1)
    means = np.nan_to_num(centres)[:, None] + shifts
    scatter = sum_squares - sum_values * shifts
    scatter[scatter <= _VARIANCE_TOLERANCE * sum_squares] = 0
    moments = (
        counts,
        means,
        means.T,
        scatter,
        scatter.T,
        sum_products - counts * (shifts * shifts.T),
    )
    pairs = (np.repeat(names, len(names)), np.tile(names, len(names)))
    yield pa.record_batch(
        [*pairs, *[matrix.ravel() for matrix in moments]],
        names=[*_PAIR_KEY, *_MOMENT_COLUMNS],
    )
