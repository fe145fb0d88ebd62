"""Executor-side numerical routines for one Newton step on a plant's day factors.

With each inverter's total matched, the Jacobian of the fitted daily totals ``F`` with respect to the log factors is
``diag(F) - R.T @ R``, where ``R`` has one row per inverter. The *summary* of a set of inverters is ``F`` stacked on
``R``. Summaries merge losslessly, and a QR decomposition limits ``R`` to at most one row per day.
"""

import sys
from collections.abc import Callable, Iterable

import numpy as np
from pyspark import cloudpickle

# Convergence tolerances for the relative difference between fitted and actual daily totals. The looser one applies
# once rounding error prevents further improvement.
TOLERANCE = 1e-12
ROUNDING_TOLERANCE = 1e-10


def summarise(
    inverter_ids: np.ndarray,
    day_indices: np.ndarray,
    actual: np.ndarray,
    expected: np.ndarray,
    log_factors: np.ndarray,
) -> np.ndarray:
    """Build the summary of a set of inverters from all their daily records. ``day_indices`` index ``log_factors``."""
    row_indices = np.unique(inverter_ids, return_inverse=True)[1]
    log_weights = np.full((row_indices.max() + 1, len(log_factors)), -np.inf)
    log_weights[row_indices, day_indices] = np.log(expected) + log_factors[day_indices]
    shares = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    shares /= shares.sum(axis=1, keepdims=True)
    totals = np.bincount(row_indices, actual)
    return merge_summaries(
        [np.vstack([totals @ shares, shares * np.sqrt(totals)[:, None]])]
    )


def merge_summaries(summaries: Iterable[np.ndarray]) -> np.ndarray:
    """Merge partial summaries into one covering all their inverters."""
    fitted, r_matrices = zip(*((summary[0], summary[1:]) for summary in summaries))
    r_matrix = np.vstack(r_matrices)
    return np.vstack(
        [
            sum(fitted),
            (
                np.linalg.qr(r_matrix, "r")
                if len(r_matrix) > r_matrix.shape[1]
                else r_matrix
            ),
        ]
    )


def update_log_factors(
    summary: np.ndarray,
    actual: np.ndarray,
    log_factors: np.ndarray,
    previous_imbalance: float,
    n_passes: int,
) -> tuple[np.ndarray, float]:
    """Return the updated log factors and the pre-update imbalance, or the unchanged factors and 0 once converged."""
    fitted, r_matrix = summary[0], summary[1:]
    log_ratios = np.log(actual / fitted)
    imbalance = np.abs(log_ratios).max()
    if (
        not TOLERANCE < imbalance < np.inf
        or previous_imbalance <= imbalance <= ROUNDING_TOLERANCE
    ):
        return log_factors, 0.0
    # Far from convergence, rescaling each day to its actual total makes more progress than a damped Newton step.
    if imbalance > 1 and n_passes % 2 == 0:
        return log_factors + log_ratios, imbalance
    step = _conjugate_gradients(
        lambda delta: fitted * delta - (r_matrix @ delta) @ r_matrix,
        actual - fitted,
        fitted,
    )
    # This damping lowers the convex objective at every step, so no line search is needed.
    step_range = np.ptp(step)
    return (
        log_factors
        + (step - step.mean())
        * (np.log1p(step_range) / step_range if step_range else 1),
        imbalance,
    )


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive semi-definite system ``matvec(x) = rhs``, preconditioned by ``diagonal``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    tolerance = max(1e-6 * np.abs(direction).max(), TOLERANCE / 10)
    for _ in range(20 * len(rhs)):
        if np.abs(residual / diagonal).max() <= tolerance:
            break
        # Add a small ridge term: days with negligible energy or no inverter shared with other days have no curvature.
        product = matvec(direction) + 1e-13 * diagonal * direction
        curvature = direction @ product
        solution = solution + direction * error / curvature
        residual = residual - product * error / curvature
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + direction * error / previous_error
    return solution


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
