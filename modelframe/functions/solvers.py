"""Solvers that compute coefficients from aggregated statistics. Input size scales with columns, never with rows."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np

_FINITE_DIFFERENCE_STEP = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def independent_column_mask(scatter: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Return a mask of linearly independent columns, selected greedily in order.

    A column is selected if the fraction of its variance unexplained by earlier selections is at least ``tolerance``.
    """
    scale = np.sqrt(np.diag(scatter))
    scale = np.where(scale > 0, scale, np.inf)
    residual = scatter / np.outer(scale, scale)
    mask = np.zeros(len(scale), dtype=bool)
    for i in range(len(scale)):
        if residual[i, i] >= tolerance:
            mask[i] = True
            pivot_row = residual[i, i:]
            residual[i:, i:] -= np.outer(pivot_row, pivot_row / pivot_row[0])
    return mask


def scaled_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric matrix whose columns may be on very different scales."""
    scale = np.sqrt(np.diag(matrix))
    scale = np.outer(scale, scale) + np.finfo(float).tiny
    return np.linalg.pinv(matrix / scale, rcond=1e-15, hermitian=True) / scale


def solve_l1_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1: np.ndarray,
    non_negative: np.ndarray | bool = False,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize ``b'Hb / 2 - linear_term'b + sum(l1 * |b|)`` exactly, using an active-set search over the signs of b.

    Unlike coordinate descent, this does not slow down on nearly collinear columns, which are common in stacking.
    """
    size = len(linear_term)
    hessian = hessian + 1e-13 * np.eye(size)
    sign_constrained = (l1 > 0) | non_negative
    coefs = np.zeros(size) if warm_start is None else warm_start.copy()
    signs = np.sign(coefs)
    active = ~sign_constrained | (coefs != 0)
    tolerance = 1e-13 * np.abs(linear_term).max(initial=0.0)
    for _ in range(20 * size):
        candidate = np.zeros(size)
        candidate[active] = np.linalg.solve(
            hessian[active][:, active], (linear_term - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(sign_constrained & (candidate * signs < 0))
        if len(sign_flips):
            step_sizes = coefs[sign_flips] / (coefs[sign_flips] - candidate[sign_flips])
            coefs += step_sizes.min() * (candidate - coefs)
            leaving = sign_flips[step_sizes.argmin()]
            coefs[leaving], signs[leaving], active[leaving] = 0.0, 0.0, False
            continue
        coefs = candidate
        neg_gradient = linear_term - hessian @ coefs
        kkt_violation = np.where(
            active,
            -np.inf,
            np.where(non_negative, neg_gradient, np.abs(neg_gradient)) - l1,
        )
        entering = kkt_violation.argmax()
        if kkt_violation[entering] <= tolerance:
            return coefs
        signs[entering], active[entering] = np.sign(neg_gradient[entering]), True
    # Rounding error can make the search cycle among equally good solutions, any of which is acceptable.
    neg_gradient = linear_term - hessian @ coefs
    kkt_violation = np.where(
        active,
        np.abs(neg_gradient - l1 * signs),
        np.where(non_negative, neg_gradient, np.abs(neg_gradient)) - l1,
    )
    if kkt_violation.max(initial=0.0) > 1e6 * tolerance:
        raise ConvergenceError("The search for penalized coefficients did not settle.")
    return coefs


class TaylorExpansion(NamedTuple):
    """A function's value, gradient and Hessian at a point."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def newton_target(_: Hashable, at: TaylorExpansion) -> np.ndarray:
    """Return the next Newton iterate, clipping the step and ensuring a descent direction in non-convex regions."""
    eigenvalues, eigenvectors = np.linalg.eigh(at.hessian)
    step = -eigenvectors @ (
        eigenvectors.T @ at.gradient / np.maximum(np.abs(eigenvalues), 1e-10)
    )
    max_step = 2 + np.abs(at.point).max()
    return at.point + step * max_step / max(np.abs(step).max(), max_step)


def minimize_batched(
    initial_points: Mapping[Hashable, np.ndarray],
    evaluate_fn: Callable[
        [dict[Hashable, np.ndarray]], Mapping[Hashable, TaylorExpansion]
    ],
    update_fn: Callable[[Hashable, TaylorExpansion], np.ndarray] = newton_target,
    tolerance: float = 1e-13,
    max_passes: int = 100,
) -> dict[Hashable, TaylorExpansion]:
    """Run damped Newton's method on a batch of problems that share each pass over the data.

    ``evaluate_fn`` evaluates all unconverged problems in one pass. A step that increases the objective is halved.
    A problem converges once its step's predicted improvement is below ``tolerance``.
    """
    best: dict[Hashable, TaylorExpansion] = {}
    trial_points = dict(initial_points)
    for _ in range(max_passes):
        if not trial_points:
            break
        for key, expansion in evaluate_fn(dict(trial_points)).items():
            if key in best and not expansion.value <= best[key].value + 1e-14 * abs(
                best[key].value
            ):
                trial_points[key] = (best[key].point + expansion.point) / 2
            else:
                best[key], trial_points[key] = expansion, update_fn(key, expansion)
            step = trial_points[key] - best[key].point
            if abs(step @ best[key].hessian @ step) < tolerance:
                best[key] = best[key]._replace(point=trial_points.pop(key))
    if trial_points:
        raise ConvergenceError(
            f"{len(trial_points)} of {len(initial_points)} fits had not converged after {max_passes} passes."
        )
    return best


def stencil_points(point: np.ndarray) -> np.ndarray:
    """Return the finite-difference stencil around ``point`` required by ``expansion_from_stencil``."""
    axis_steps = np.diag(_FINITE_DIFFERENCE_STEP * np.maximum(np.abs(point), 1))
    offsets = np.array(
        [
            *axis_steps,
            *(first + second for first, second in combinations(axis_steps, 2)),
        ]
    )
    return point + np.vstack([np.zeros_like(point), offsets, -offsets])


def expansion_from_stencil(point: np.ndarray, values: np.ndarray) -> TaylorExpansion:
    """Estimate the gradient and Hessian by central differences, given function values at ``stencil_points(point)``."""
    size = len(point)
    steps = _FINITE_DIFFERENCE_STEP * np.maximum(np.abs(point), 1)
    forward, backward = np.split(values[1:], 2)
    second_diffs = forward + backward - 2 * values[0]
    hessian = np.diag(second_diffs[:size])
    for second_diff, (row, col) in zip(
        second_diffs[size:], combinations(range(size), 2)
    ):
        hessian[row, col] = hessian[col, row] = (
            second_diff - second_diffs[row] - second_diffs[col]
        ) / 2
    return TaylorExpansion(
        point,
        values[0],
        (forward - backward)[:size] / (2 * steps),
        hessian / np.outer(steps, steps),
    )
