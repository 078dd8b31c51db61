"""Tail probabilities and quantiles of the normal, Student's t and F distributions, for inference on fitted models."""

from __future__ import annotations

import math

import numpy as np

# Nodes and weights for double-exponential quadrature from 0 to infinity (Takahasi and Mori 1974).
_QUADRATURE_STEP = 1 / 32
_QUADRATURE_GRID = np.arange(-4.5, 4.5, _QUADRATURE_STEP)
_QUADRATURE_NODES = np.exp(math.pi / 2 * np.sinh(_QUADRATURE_GRID))
_QUADRATURE_WEIGHTS = _QUADRATURE_NODES * np.cosh(_QUADRATURE_GRID)


def normal_two_sided_p_value(statistic: float) -> float:
    """Return the two-sided p-value of ``statistic`` under the standard normal distribution."""
    return math.erfc(abs(statistic) / math.sqrt(2))


def student_t_two_sided_p_value(statistic: float, dof: float) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t with ``dof`` degrees of freedom."""

    def integrate_tail(start: float) -> float:
        return float(
            _QUADRATURE_WEIGHTS
            @ np.exp(-(dof + 1) / 2 * np.log1p((start + _QUADRATURE_NODES) ** 2 / dof))
        )

    return integrate_tail(abs(statistic)) / integrate_tail(0.0)


def student_t_quantile(probability: float, dof: float) -> float:
    """Return the quantile (inverse CDF) of Student's t at the given probability."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie strictly between 0 and 1.")
    alpha = 2 * min(probability, 1 - probability)
    low, high = 0.0, 1.0
    while student_t_two_sided_p_value(high, dof) > alpha:
        low, high = high, 2 * high
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if student_t_two_sided_p_value(mid, dof) > alpha else (low, mid)
        )
    return math.copysign(low, probability - 0.5)


def f_upper_tail(
    statistic: float, numerator_dof: float, denominator_dof: float
) -> float:
    """Return the upper-tail probability of ``statistic`` under the F distribution."""
    total = denominator_dof + numerator_dof * statistic
    return _incomplete_beta(
        denominator_dof / 2,
        numerator_dof / 2,
        denominator_dof / total,
        numerator_dof * statistic / total,
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularized incomplete beta function at ``x`` using its continued fraction."""
    if x == 0 or one_minus_x == 0:
        return float(one_minus_x == 0)
    if x > (a + 1) / (a + b + 2) and one_minus_x < (b + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    fraction = 1.0
    for m in reversed(range(200 + 10 * math.isqrt(int(min(a, b))))):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        fraction = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / (
            1 + even_term / fraction
        )
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 80)))


def softplus(log_odds: np.ndarray) -> np.ndarray:
    """Compute ``log(1 + exp(x))`` without overflow."""
    return np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
