"""Natural cubic spline basis.

Basis function j is the natural spline that is 1 at knot j + 1 and 0 at every other knot. Together with an intercept,
these span all natural splines on the knots, and they stay well conditioned even with a hundred knots far from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from modelframe.functions import sqltext


def knot_probabilities(deg_free: int) -> list[float]:
    """Return the quantile levels of the knots for a spline with ``deg_free`` basis functions."""
    return [i / deg_free for i in range(deg_free + 1)]


@dataclass(frozen=True, eq=False)
class SplineBasis:
    """Basis functions stored as piecewise cubics; segment i covers the values with i knots below them.

    ``cubics[power, segment, function]`` is the coefficient of ``(x - origins[segment]) ** power``. The two outer
    segments are linear.
    """

    knots: np.ndarray
    origins: np.ndarray
    cubics: np.ndarray

    @classmethod
    def on(cls, knots: Sequence[float]) -> SplineBasis:
        """Build the basis from deduplicated knots. Fewer than two distinct knots give an empty basis."""
        knots = np.unique(np.asarray(knots, dtype=float))
        if len(knots) < 2:
            return cls(
                knots, np.zeros(len(knots) + 1), np.zeros((4, len(knots) + 1, 0))
            )
        knots = knots[np.append(True, np.diff(knots) > 1e-11 * np.ptp(knots))]
        widths = np.diff(knots)[:, None]
        knot_values = np.eye(len(knots))[:, 1:]
        secants = np.diff(knot_values, axis=0) / widths
        second_derivs = np.zeros_like(knot_values)
        if len(knots) > 2:
            off_diagonal = widths[1:-1, 0]
            tridiagonal = (
                np.diag(2 * (widths[:-1, 0] + widths[1:, 0]))
                + np.diag(off_diagonal, 1)
                + np.diag(off_diagonal, -1)
            )
            second_derivs[1:-1] = np.linalg.solve(
                tridiagonal, 6 * np.diff(secants, axis=0)
            )
        slopes = np.vstack(
            [
                secants - widths * (2 * second_derivs[:-1] + second_derivs[1:]) / 6,
                secants[-1] + widths[-1] * second_derivs[-2] / 6,
            ]
        )
        origin_idx = np.append(0, np.arange(len(knots)))
        cubic_coefs = np.pad(
            np.diff(second_derivs, axis=0) / (6 * widths), ((1, 1), (0, 0))
        )
        return cls(
            knots,
            knots[origin_idx],
            np.stack(
                [
                    knot_values[origin_idx],
                    slopes[origin_idx],
                    second_derivs[origin_idx] / 2,
                    cubic_coefs,
                ]
            ),
        )

    @property
    def size(self) -> int:
        return self.cubics.shape[2]

    def at(self, values: np.ndarray) -> np.ndarray:
        """Evaluate the basis functions, returning one row per input value."""
        segment = np.searchsorted(self.knots, values)
        offset = (values - self.origins[segment])[:, None]
        result = self.cubics[3].take(segment, axis=0)
        for power in (2, 1, 0):
            result *= offset
            result += self.cubics[power].take(segment, axis=0)
        return result

    def curve_sql(self, expr: str, weights: np.ndarray) -> str:
        """Build SQL for the weighted sum of the basis functions evaluated at ``expr``."""
        segment_exprs = []
        for origin, coefficients in zip(self.origins, (self.cubics @ weights).T):
            offset = f"({expr} - {sqltext.literal(origin)})"
            c0, c1, c2, c3 = map(sqltext.literal, coefficients)
            segment_exprs.append(
                f"(({c3} * {offset} + {c2}) * {offset} + {c1}) * {offset} + {c0}"
            )
        return sqltext.case_by_interval(expr, self.knots, segment_exprs)
