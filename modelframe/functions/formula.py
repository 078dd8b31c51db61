"""Numeric column definitions that can be evaluated either in Spark SQL or on NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from modelframe.functions.sqltext import balanced_sum, literal, quote


class LinearFormula(NamedTuple):
    """The sum of ``(input - center) * weight`` over the inputs, or ``fill`` if any input is missing."""

    inputs: Sequence[str]
    centers: Sequence[float | None] = (0.0,)
    weights: Sequence[float] = (1.0,)
    fill: float | None = None

    def sql(self) -> str:
        # Zero times infinity is NaN, so one final NaN check covers all inputs. Using sqltext.finite_or_null on each
        # would match the aliases of later projections, and Spark doubles its inferred constraints with every match.
        terms = []
        for name, center, weight in zip(
            map(quote, self.inputs), self.centers, self.weights
        ):
            centered = f"({name} + 0D * {name} - {literal(center)})"
            terms.append(centered if weight == 1 else f"{centered} * {literal(weight)}")
        return f"coalesce(nanvl({balanced_sum(terms)}, NULL), {literal(self.fill)})"

    def of(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """Evaluate the formula on NumPy arrays, with NaN marking missing values."""
        centers = np.array(self.centers, dtype=float)
        total = sum(
            (columns[name] - centers[i]) * self.weights[i]
            for i, name in enumerate(self.inputs)
        )
        return (
            total if self.fill is None else np.where(np.isnan(total), self.fill, total)
        )
