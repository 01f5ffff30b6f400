"""Fit linear models for many groups at once, from moment matrices that Spark aggregates per group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.errors import NoTrainingRowsError
from fillcurve.functions.metrics import regression_metrics
from fillcurve.ml.linear import (
    mean_squared_error,
    compute_moments,
    solve_squared_loss_svr,
)
from fillcurve.ml.matrices import feature_array, to_feature_matrix, matrix_to_arrow
from fillcurve.ml.training_set import MAX_PARTITION_ROWS
from fillcurve.operators.lookups import join_lookup, split_large_groups
from fillcurve.schema import FEATURES, PRICE_LABEL

MOMENT_DIM = len(FEATURES) + 2


def compute_moment_cells(
    df: DataFrame,
    label: str = PRICE_LABEL,
    keys: Sequence[str] = (),
    features_col: str | None = None,
) -> DataFrame:
    """Compute the moment matrix for each key as rows of ``cell`` and ``value``. Supports streaming DataFrames.

    Moments are pre-aggregated per batch, so a key's rows never need to fit in one task. ``features_col`` optionally
    names an array column that holds the features.
    """
    keys = list(keys)

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = to_feature_matrix(batch["x"]), batch["label"].to_numpy()
            key_columns, group_row_indices = {}, [slice(None)]
            if keys:
                indexed = pa.table(batch.select(keys)).append_column(
                    "row", [np.arange(len(y))]
                )
                grouped = indexed.group_by(keys, use_threads=False).aggregate(
                    [("row", "list")]
                )
                key_columns, group_row_indices = {
                    key: grouped[key].combine_chunks() for key in keys
                }, grouped["row_list"].to_numpy()
            cells = np.array(
                [
                    compute_moments(x[row_idx], y[row_idx]).ravel()
                    for row_idx in group_row_indices
                ]
            )
            yield pa.record_batch({**key_columns, "cells": matrix_to_arrow(cells)})

    input_df = df.select(
        *keys,
        F.col(features_col).alias("x") if features_col else feature_array(),
        F.col(label).alias("label"),
    )
    schema = ", ".join(
        [
            *[f"{name} {data_type}" for name, data_type in input_df.dtypes[:-2]],
            "cells array<double>",
        ]
    )
    return sum_cells(input_df.mapInArrow(compute_batch_moments, schema), keys)


def sum_cells(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``cells`` arrays element-wise per key, returning rows of ``cell`` and ``value``."""
    cells_df = partials_df.selectExpr(*keys, "posexplode(cells) AS (cell, value)")
    return cells_df.groupBy(*keys, "cell").agg(F.sum("value").alias("value"))


def cells_to_matrix(cells_df: DataFrame) -> np.ndarray:
    """Collect the ungrouped output of ``compute_moment_cells`` into a single moment matrix."""
    values = [row.value for row in sorted(cells_df.select("cell", "value").collect())]
    if not values:
        raise NoTrainingRowsError("there are no rows to fit a linear model to")
    return np.reshape(values, (MOMENT_DIM, MOMENT_DIM))


def compute_total_moments(df: DataFrame, label: str = PRICE_LABEL) -> np.ndarray:
    """Compute the moment matrix over all rows."""
    return cells_to_matrix(compute_moment_cells(df, label))


def _collect_sorted_values(*sort_cols: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*sort_cols, "value")))["value"]


def tune_per_symbol(
    df: DataFrame, c_values: Sequence[float], n_folds: int = 3
) -> DataFrame:
    """Fit a squared-loss SVR per symbol, selecting C by cross-validation. Ties go to the first candidate.

    Returns one row per symbol with data in every fold: ``weights`` (intercept last), best_c, cv_mse and train_rows.
    Fitting and scoring need only each fold's moment matrix, so the moments are computed once.
    """

    def cross_validate(cells: pa.Array) -> pa.Array:
        results = []
        for fold_moments in (
            cells.flatten()
            .to_numpy()
            .reshape(len(cells), n_folds, MOMENT_DIM, MOMENT_DIM)
        ):
            train_moments = [
                np.delete(fold_moments, fold, axis=0).sum(axis=0)
                for fold in range(n_folds)
            ]
            cv_errors = [
                np.mean(
                    [
                        mean_squared_error(held_out, solve_squared_loss_svr(train, c))
                        for held_out, train in zip(fold_moments, train_moments)
                    ]
                )
                for c in c_values
            ]
            best_c = c_values[np.argmin(cv_errors)]
            total_moments = fold_moments.sum(axis=0)
            results.append(
                (
                    solve_squared_loss_svr(total_moments, best_c),
                    float(best_c),
                    min(cv_errors),
                    int(total_moments[-2, -2]),
                )
            )
        return pa.StructArray.from_arrays(
            map(pa.array, zip(*results)), ["weights", "best_c", "cv_mse", "train_rows"]
        )

    # Sorting makes a symbol's rows contiguous, so that a batch yields a few matrices instead of one per row.
    clustered_df = (
        split_large_groups(df, ["symbol"], ["row_id"], MAX_PARTITION_ROWS)
        .withColumn("fold", F.pmod("row_id", F.lit(n_folds)))
        .repartition("symbol", "piece")
        .sortWithinPartitions("symbol")
    )
    cross_validate_udf = F.arrow_udf(
        cross_validate,
        "weights array<double>, best_c double, cv_mse double, train_rows bigint",
    )
    return (
        compute_moment_cells(clustered_df, keys=["symbol", "fold"])
        .groupBy("symbol")
        .agg(_collect_sorted_values("fold", "cell").alias("cells"))
        .filter(F.size("cells") == n_folds * MOMENT_DIM**2)
        .select("symbol", F.inline(F.array(cross_validate_udf("cells"))))
    )


def validate_walk_forward(df: DataFrame, c_value: float = 1.0) -> DataFrame:
    """Return regression metrics for each week after the first, using a squared-loss SVR fitted to all prior weeks.

    Cumulative sums of weekly moment matrices give every week's fit from one scan; a second scan scores them all.
    """

    def solve_weights(cells: pa.Array) -> pa.Array:
        matrices = (
            cells.flatten().to_numpy().reshape(len(cells), MOMENT_DIM, MOMENT_DIM)
        )
        return matrix_to_arrow(
            np.array([solve_squared_loss_svr(moments, c_value) for moments in matrices])
        )

    with_week_df = df.withColumn(
        "week_start", F.trunc(F.to_date("time_interval"), "week")
    )
    prior_weeks_window = (
        Window.partitionBy("cell")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weights_df = (
        compute_moment_cells(with_week_df, keys=["week_start"])
        .withColumn("value", F.sum("value").over(prior_weeks_window))
        .filter("value IS NOT NULL")
        .groupBy("week_start")
        .agg(_collect_sorted_values("cell").alias("cells"))
        .select(
            "week_start",
            F.col("cells")[(MOMENT_DIM - 2) * (MOMENT_DIM + 1)]
            .cast("bigint")
            .alias("train_rows"),
            F.arrow_udf(solve_weights, "array<double>")("cells").alias("weights"),
        )
    )
    terms = F.zip_with(
        "weights", F.array(*FEATURES, F.lit(1.0)), lambda weight, value: weight * value
    )
    return (
        join_lookup(with_week_df, weights_df, ["week_start"], ["row_id"])
        .withColumn(
            "y_pred", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .groupBy("week_start", "train_rows")
        .agg(F.count("*").alias("test_rows"), *regression_metrics())
    )
