"""Linear regressors whose weights are solved from a 40 x 40 moment matrix that Spark aggregates over the rows.

MLlib has no support vector regressor, and its least squares does not return the minimum-norm solution.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fillcurve.ml.model import Model

ABSOLUTE_LOSS = "epsilon_insensitive"
SQUARED_LOSS = "squared_epsilon_insensitive"

# The absolute-loss solver stops once its relative duality gap is within this tolerance.
OPTIMALITY_GAP = 5e-4

_RANK_TOLERANCE = 1e-12
_MAX_RETAINED_ITERATES = 8
_DUAL_BOUND = 0.99
_OVERSHOOT_FACTOR = 1.05


def build_design_matrix(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Stack the features, an intercept column of ones and the labels as columns."""
    return np.column_stack([features, np.ones(len(labels)), labels])


def compute_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the moment (Gram) matrix of the features, intercept and labels. It is additive across rows."""
    design_matrix = build_design_matrix(features, labels)
    return design_matrix.T @ design_matrix


def linear_model(kind: str, weights: np.ndarray) -> Model:
    """Build a model from feature weights followed by the intercept."""
    return Model(kind, float(weights[-1]), weights[:-1])


def solve_least_squares(moments: np.ndarray) -> np.ndarray:
    """Return the least-squares weights, choosing minimum-norm feature weights if the solution is not unique."""
    means = moments[-2] / moments[-2, -2]
    scatter = moments - moments[-2, -2] * np.outer(means, means)
    # Normalise the columns so that the numerical rank does not depend on their units.
    norms = np.sqrt(np.diag(moments)[:-2])
    norms[norms == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[:-2, :-2] / np.outer(norms, norms)
    )
    eigenvectors /= norms[:, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    weights = eigenvectors[:, is_nonzero] @ (
        scatter[:-2, -1] @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero]).Q
    weights -= null_basis @ (null_basis.T @ weights)
    return np.append(weights, means[-1] - means[:-2] @ weights)


def solve_squared_loss_svr(moments: np.ndarray, c_value: float) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm, intercept included, plus C times the squared errors."""
    return np.linalg.solve(
        moments[:-1, :-1] + np.eye(len(moments) - 1) / (2 * c_value), moments[:-1, -1]
    )


def mean_squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    """Compute the mean squared error of ``weights`` on the rows summarised by a moment matrix."""
    residual_coefs = np.append(-weights, 1)
    return max(float(residual_coefs @ moments @ residual_coefs), 0.0) / moments[-2, -2]


class _NewtonIterate(NamedTuple):
    """Candidate weights, and the width over which the absolute loss is smoothed around zero to evaluate them."""

    weights: np.ndarray
    smoothing: float


class AbsoluteLossSolver:
    """Minimises half the squared weight norm plus C times the absolute errors, by Newton steps on a smoothed loss.

    The steps are primal-dual (Chan, Golub and Mulet, 1999), so they need no line search and take one pass each.
    Each pass also yields a dual-feasible point, whose objective is a lower bound that certifies how close the fit
    is to the optimum of the unsmoothed problem.
    """

    def __init__(self, moments: np.ndarray, c_value: float) -> None:
        self.c_value = c_value
        self.best = solve_squared_loss_svr(moments, c_value)
        self.probes = [
            _NewtonIterate(
                self.best,
                0.1 * math.sqrt(mean_squared_error(moments, self.best)) + 1e-12,
            )
        ]
        self._upper, self._lower = math.inf, 0.0

    @property
    def done(self) -> bool:
        return self._lower >= self._upper * (1 - OPTIMALITY_GAP)

    def advance(
        self, hessian_sums: np.ndarray, gradient_sums: np.ndarray, absolute_error: float
    ) -> None:
        """Choose the next iterate from the aggregated output of ``compute_newton_sums`` at the latest one."""
        weights, smoothing = self.probes[-1]
        loss = self.c_value * absolute_error
        dual_sums = self.c_value * gradient_sums
        objective = weights @ weights / 2 + loss
        if objective < self._upper:
            self._upper, self.best = objective, weights
        self._lower = max(
            self._lower, dual_sums[-1] - dual_sums[:-1] @ dual_sums[:-1] / 2
        )

        smoothing_gap = loss - dual_sums @ np.append(-weights, 1)
        gap_tolerance = OPTIMALITY_GAP * self._upper / 2
        if smoothing_gap > gap_tolerance:
            smoothing *= max(0.3, 0.8 * math.sqrt(gap_tolerance / smoothing_gap))
        if objective > _OVERSHOOT_FACTOR * self._upper and len(self.probes) > 2:
            # Without earlier iterates the step reduces to reweighted least squares, which cannot overshoot.
            self.probes = [_NewtonIterate(self.best, smoothing)]
            return
        step = np.linalg.solve(
            np.eye(len(weights)) + self.c_value * hessian_sums[:-1, :-1],
            dual_sums[:-1] - weights,
        )
        self.probes = [*self.probes, _NewtonIterate(weights + step, smoothing)][
            -_MAX_RETAINED_ITERATES:
        ]


def compute_newton_sums(
    design_matrix: np.ndarray, iterates: Sequence[_NewtonIterate]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the curvature-weighted moments, gradient-weighted column sums and total absolute error at the last iterate.

    Each row's dual variable is rebuilt from its residuals at earlier iterates, so rows carry no state between passes.
    """
    gradient = curvature = prev_residuals = 0.0
    for weights, smoothing in iterates:
        residuals = design_matrix @ np.append(-weights, 1)
        dual = np.clip(
            gradient + curvature * (residuals - prev_residuals),
            -_DUAL_BOUND,
            _DUAL_BOUND,
        )
        smoothed_loss = np.sqrt(residuals * residuals + smoothing * smoothing)
        gradient = residuals / smoothed_loss
        prev_residuals = residuals
        curvature = (1 - dual * gradient) / smoothed_loss
    weighted_design = design_matrix * np.sqrt(curvature)[:, None]
    return (
        weighted_design.T @ weighted_design,
        gradient @ design_matrix,
        np.abs(residuals).sum(),
    )
