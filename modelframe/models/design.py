"""Design matrices, built block by block inside tasks so that only the narrow source columns are ever stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from modelframe.functions import sqltext
from modelframe.functions.splines import SplineBasis
from modelframe.models.base import Encoder, Feature
from modelframe.operators.moments import Moments


@dataclass(frozen=True, eq=False)
class Design(Encoder):
    """Design matrix encoder that passes numeric features through or expands them into spline terms.

    Categorical features are dummy-encoded over their ``seen`` levels, with the first as the reference level. A row with
    a missing value or an unseen level is encoded as all NaN.
    """

    features: Sequence[Feature]
    seen: Mapping[str, Sequence[int]]
    splines: Mapping[str, SplineBasis]

    @property
    def terms(self) -> list[str]:
        """The names of the matrix columns."""
        return [term for feature in self.features for term in self._terms_of(feature)]

    @property
    def widths(self) -> list[int]:
        """The number of matrix columns for each feature."""
        return [len(self._terms_of(feature)) for feature in self.features]

    def encode(self, values: np.ndarray) -> np.ndarray:
        invalid_mask = np.isnan(values).any(axis=1)
        if not (self.seen or self.splines or invalid_mask.any()):
            return values
        widths = self.widths
        matrix = np.empty(
            (len(values), sum(widths)), order="C" if self.splines else "F"
        )
        for feature, feature_values, end, width in zip(
            self.features, values.T, np.cumsum(widths), widths
        ):
            if feature.name in self.seen:
                indicators = (
                    np.array(self.seen[feature.name])[:, None] == feature_values
                )
                invalid_mask |= ~indicators.any(axis=0)
                matrix[:, end - width : end] = indicators[1:].T
            elif feature.name in self.splines:
                matrix[:, end - width : end] = self.splines[feature.name].at(
                    feature_values
                )
            else:
                matrix[:, end - 1] = feature_values
        matrix[invalid_mask] = np.nan
        return matrix

    def weighted_sum_sql(self, weights: np.ndarray, intercept: float) -> str:
        """Return SQL for ``intercept`` plus the weighted terms; null for rows that ``encode`` maps to NaN."""
        return sqltext.balanced_sum(
            [sqltext.literal(intercept), *self.effects_sql(weights).values()]
        )

    def effects_sql(self, weights: np.ndarray) -> dict[str, str]:
        """Return SQL for the sum of each feature's weighted terms, keyed by feature name."""
        expressions = {}
        ends = np.cumsum(
            [len(self._terms_of(feature)) for feature in self.features], dtype=int
        )
        for feature, feature_weights in zip(self.features, np.split(weights, ends)):
            if feature.name in self.seen:
                effects = dict(zip(self.seen[feature.name], [0.0, *feature_weights]))
                lookup_sql = sqltext.array(
                    effects.get(code) for code in range(len(feature.levels))
                )
                expressions[feature.name] = (
                    f"get(CAST({lookup_sql} AS array<double>), int({feature.sql()}))"
                )
            elif feature.name in self.splines:
                spline_sql = self.splines[feature.name].curve_sql(
                    sqltext.quote(feature.name), feature_weights
                )
                expressions[feature.name] = (
                    f"IF({feature.sql()} IS NULL, NULL, {spline_sql})"
                )
            else:
                expressions[feature.name] = (
                    f"{feature.sql()} * {sqltext.literal(feature_weights[0])}"
                )
        return expressions

    def _terms_of(self, feature: Feature) -> list[str]:
        if feature.name in self.seen:
            return [
                f"{feature.name}_{feature.levels[code]}"
                for code in self.seen[feature.name][1:]
            ]
        if feature.name in self.splines:
            return [
                f"{feature.name}_ns_{i + 1:02d}"
                for i in range(self.splines[feature.name].size)
            ]
        return [feature.name]


@dataclass(frozen=True, eq=False)
class StandardizedBasis(Encoder):
    """An intercept column followed by the ``kept`` design columns, with mean 0 and population standard deviation 1."""

    design: Design
    kept: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(
        cls, design: Design, moments: Moments, column_mask: np.ndarray | None = None
    ) -> StandardizedBasis:
        """Build a basis from the moments of the design columns followed by the outcome.

        ``column_mask`` selects the columns to keep. By default only constant columns are dropped.
        """
        kept = np.flatnonzero(
            moments.deviation()[:-1] > 0 if column_mask is None else column_mask
        )
        return cls(design, kept, moments.mean[kept], moments.scale()[kept])

    @property
    def features(self) -> Sequence[Feature]:
        return self.design.features

    @property
    def width(self) -> int:
        return 1 + len(self.kept)

    def encode(self, values: np.ndarray) -> np.ndarray:
        raw = self.design.encode(values)
        matrix = np.empty(
            (len(raw), self.width), order="F" if raw.flags.f_contiguous else "C"
        )
        matrix[:, 0] = np.where(np.isnan(raw[:, :1]).any(axis=1), np.nan, 1)
        np.subtract(
            raw if len(self.kept) == raw.shape[1] else raw[:, self.kept],
            self.mean,
            out=matrix[:, 1:],
        )
        matrix[:, 1:] *= 1 / self.scale
        return matrix


class FactoredRows(NamedTuple):
    """A wide matrix represented as the product of a sparse factor and ``expansion``.

    ``plain`` holds the factor's leading dense columns. Each item of ``coded`` is a block of columns with one entry per
    row, stored as the values, their column indices within the block, and the block's column range.
    """

    plain: np.ndarray
    coded: Sequence[tuple[np.ndarray, np.ndarray, range]]
    expansion: np.ndarray

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one coefficient per column."""
        factor_weights = self.expansion @ coefficients
        contributions = (
            values * factor_weights[block.start :].take(codes)
            for values, codes, block in self.coded
        )
        return sum(contributions, factor_weights[: len(self.plain)] @ self.plain)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted column sums, given one weight per row."""
        sums = [
            np.bincount(codes, weights * values, len(block))
            for values, codes, block in self.coded
        ]
        return np.concatenate([self.plain @ weights, *sums]) @ self.expansion

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted cross-products of the columns (the Gram matrix)."""
        upper = np.zeros((len(self.expansion),) * 2)
        weighted = self.plain * weights
        upper[: len(weighted), : len(weighted)] = weighted @ self.plain.T
        for values, codes, block in self.coded:
            upper[: len(weighted), block] = [
                np.bincount(codes, row * values, len(block)) for row in weighted
            ]
        for (values, codes, rows), (
            other_values,
            other_codes,
            cols,
        ) in combinations_with_replacement(self.coded, 2):
            sums = np.bincount(
                codes * len(cols) + other_codes,
                weights * values * other_values,
                len(rows) * len(cols),
            )
            upper[rows.start : rows.stop, cols.start : cols.stop] = sums.reshape(
                len(rows), len(cols)
            )
        return (
            self.expansion.T @ (np.triu(upper) + np.triu(upper, 1).T) @ self.expansion
        )


@dataclass(frozen=True, eq=False)
class FactoredEncoder(Encoder):
    """Encoder that produces the ``basis`` matrix as ``FactoredRows``. Rows must be complete and have no unseen levels.

    A categorical feature takes one entry per row regardless of cardinality. A spline takes four: powers 0 to 3 of the
    offset within its knot interval.
    """

    basis: StandardizedBasis

    @property
    def features(self) -> Sequence[Feature]:
        return self.basis.features

    @property
    def n_entries(self) -> int:
        return 1 + len(self.features) + 3 * len(self.basis.design.splines)

    def encode(self, values: np.ndarray) -> FactoredRows:
        design, (centers, expansion), ones = (
            self.basis.design,
            self._layout,
            np.ones(len(values)),
        )
        dense, sparse, end = [ones], [], 1 + len(centers)
        for feature, feature_values in zip(self.features, values.T):
            if feature.name in centers:
                dense.append(feature_values - centers[feature.name])
            elif feature.name in design.seen:
                sparse.append(
                    (
                        ones,
                        feature_values.astype(np.intp),
                        range(end, end := end + len(feature.levels)),
                    )
                )
            else:
                spline = design.splines[feature.name]
                offset = (
                    feature_values
                    - spline.origins[
                        interval := np.searchsorted(spline.knots, feature_values)
                    ]
                )
                for power in (ones, offset, offset * offset, offset * offset * offset):
                    sparse.append(
                        (power, interval, range(end, end := end + len(spline.origins)))
                    )
        return FactoredRows(np.array(dense), sparse, expansion)

    @cached_property
    def _layout(self) -> tuple[dict[str, float], np.ndarray]:
        """The center of each non-spline numeric feature, and the matrix mapping factor columns to basis columns."""
        basis, design = self.basis, self.basis.design
        scaling = np.zeros((len(design.terms), basis.width))
        mean = np.zeros(len(design.terms))
        scaling[basis.kept, np.arange(1, basis.width)], mean[basis.kept] = (
            1 / basis.scale,
            basis.mean,
        )
        centers = {}
        dense = [np.eye(1, basis.width)]
        sparse = []
        end = 0
        for feature in self.features:
            term_slice = slice(end, end := end + len(design._terms_of(feature)))
            if feature.name in design.seen:
                terms = np.arange(len(feature.levels))[:, None] == np.array(
                    design.seen[feature.name][1:], dtype=int
                )
            elif feature.name in design.splines:
                terms = np.vstack(design.splines[feature.name].cubics)
            else:
                centers[feature.name] = mean[term_slice.start]
                dense.append(scaling[term_slice])
                continue
            sparse.append(terms @ scaling[term_slice])
            dense[0] -= mean[term_slice] @ scaling[term_slice]
        return centers, np.vstack([*dense, *sparse])


def mean_products(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X'X / n`` and ``X'y / n`` for a standardized basis X and outcome y.

    ``moments`` must cover the basis's kept columns followed by the outcome.
    """
    correlation = moments.correlation()
    gram = np.eye(len(correlation))
    gram[1:, 1:] = correlation[:-1, :-1]
    return gram, np.append(moments.mean[-1], correlation[:-1, -1] * moments.scale()[-1])
