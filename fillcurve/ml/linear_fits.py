"""Fit linear models for many groups, folds and settings at once. Each pass is one Spark aggregation of small matrices."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillcurve.errors import ModelError
from fillcurve.functions.segments import find_run_offsets
from fillcurve.ml.grouped_linear import MOMENT_DIM, compute_moment_cells, sum_cells
from fillcurve.ml.linear import (
    ABSOLUTE_LOSS,
    AbsoluteLossSolver,
    build_design_matrix,
    solve_least_squares,
    linear_model,
    compute_newton_sums,
)
from fillcurve.ml.matrices import to_feature_matrix, matrix_to_arrow
from fillcurve.ml.training_set import (
    OUT_OF_FOLD_SCHEMA,
    FitSpec,
    TrainingSet,
    get_fit_folds,
    get_fit_groups,
    get_group_rows,
)
from fillcurve.sources.model_rows import models_to_df

MAX_PASSES = 300


def fit_linear_models(training: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
    """Train each fit and return the model rows. Fits with a loss setting use SVR; the others use least squares."""
    kinds = ["LinearSVR" if fit.settings else "LR" for fit in fits]
    return models_to_df(
        training.spark,
        dict(enumerate(map(linear_model, kinds, solve_linear_fits(training, fits)))),
    )


def validate_linear_models(
    training: TrainingSet, fits: Sequence[FitSpec], sizes: Sequence[int]
) -> DataFrame:
    """Return the out-of-fold predictions of each fit."""
    weights = solve_linear_fits(training, fits)
    groups = get_fit_groups(fits)
    folds = get_fit_folds(fits)

    def predict_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, fit_idx = get_group_rows(batch, groups)
            is_held_out = batch["fold"].to_numpy()[row_idx] == folds[fit_idx]
            row_idx = row_idx[is_held_out]
            fit_idx = fit_idx[is_held_out]
            predictions = (
                np.einsum(
                    "ij,ij->i",
                    to_feature_matrix(batch["x"])[row_idx],
                    weights[fit_idx, :-1],
                )
                + weights[fit_idx, -1]
            )
            columns = [
                fit_idx,
                np.full(len(fit_idx), sizes[0]),
                batch["label"].take(row_idx),
                predictions,
            ]
            yield pa.record_batch(columns, ["fit", "n_trees", "label", "y_pred"])

    return training.rows.mapInArrow(predict_out_of_fold, OUT_OF_FOLD_SCHEMA)


def solve_linear_fits(
    training: TrainingSet, fits: Sequence[FitSpec], max_passes: int = MAX_PASSES
) -> np.ndarray:
    """Return each fit's weights, intercept last. Raises ``ModelError`` if an absolute-loss fit does not converge."""
    cells = compute_moment_cells(
        training.rows, "label", ["group", "fold"], "x"
    ).toArrow()
    fold_moments = np.zeros((*training.counts.shape, MOMENT_DIM * MOMENT_DIM))
    fold_moments[
        cells["group"].to_numpy(), cells["fold"].to_numpy(), cells["cell"].to_numpy()
    ] = cells["value"].to_numpy()
    train_moments = [
        fold_moments[fit.group, np.arange(training.folds) != fit.fold]
        .sum(axis=0)
        .reshape(MOMENT_DIM, MOMENT_DIM)
        for fit in fits
    ]
    if not fits[0].settings:
        return np.array([solve_least_squares(moments) for moments in train_moments])

    # Every solver starts at the exact squared-loss solution, so only absolute-loss fits need to iterate.
    solvers = [
        AbsoluteLossSolver(moments, fit.settings["c_value"])
        for fit, moments in zip(fits, train_moments)
    ]
    active_solvers = {
        fit_id: solvers[fit_id]
        for fit_id, fit in enumerate(fits)
        if fit.settings["loss"] == ABSOLUTE_LOSS
    }
    for _ in range(max_passes):
        if active_solvers:
            _newton_step(training.rows, fits, active_solvers)
            active_solvers = {
                fit_id: solver
                for fit_id, solver in active_solvers.items()
                if not solver.done
            }
    if active_solvers:
        raise ModelError(
            f"{len(active_solvers)} absolute-loss fits were not proven optimal in {max_passes} passes"
        )
    return np.array([solver.best for solver in solvers])


def _newton_step(
    df: DataFrame,
    fits: Sequence[FitSpec],
    active_solvers: Mapping[int, AbsoluteLossSolver],
) -> None:
    groups = get_fit_groups(fits)[list(active_solvers)]
    folds = get_fit_folds(fits)[list(active_solvers)]
    iterates = [solver.probes for solver in active_solvers.values()]

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_sums = {}
        for batch in batches:
            design_matrix = build_design_matrix(
                to_feature_matrix(batch["x"]), batch["label"].to_numpy()
            )
            row_idx, fit_idx = get_group_rows(batch, groups)
            is_train = batch["fold"].to_numpy()[row_idx] != folds[fit_idx]
            row_idx = row_idx[is_train]
            fit_idx = fit_idx[is_train]
            offsets = find_run_offsets(fit_idx)
            for start, end in zip(offsets[:-1], offsets[1:]):
                batch_sums = compute_newton_sums(
                    design_matrix[row_idx[start:end]], iterates[fit_idx[start]]
                )
                partition_sums[fit_idx[start]] = partition_sums.get(
                    fit_idx[start], 0
                ) + np.concatenate(batch_sums, axis=None)
        if partition_sums:
            yield pa.record_batch(
                {
                    "fit": list(partition_sums),
                    "cells": matrix_to_arrow(np.array(list(partition_sums.values()))),
                }
            )

    cells = sum_cells(
        df.mapInArrow(compute_partition_sums, "fit long, cells array<double>"), ["fit"]
    ).toArrow()
    total_sums = np.zeros(
        (len(active_solvers), MOMENT_DIM * MOMENT_DIM + MOMENT_DIM + 1)
    )
    total_sums[cells["fit"].to_numpy(), cells["cell"].to_numpy()] = cells[
        "value"
    ].to_numpy()
    for solver, fit_sums in zip(active_solvers.values(), total_sums):
        solver.advance(
            fit_sums[: MOMENT_DIM * MOMENT_DIM].reshape(MOMENT_DIM, MOMENT_DIM),
            fit_sums[MOMENT_DIM * MOMENT_DIM : -1],
            fit_sums[-1],
        )
