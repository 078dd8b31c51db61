"""Sufficient statistics for spline designs, computed from rows presorted by each spline column.

After sorting, each spline segment is a contiguous range of rows regardless of knot placement. One sort can therefore
be reused for every tuning candidate, and the per-row cost is independent of the splines' degrees of freedom.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from modelframe.functions.splines import SplineBasis
from modelframe.models.base import Encoder, Feature
from modelframe.models.design import Design, StandardizedBasis
from modelframe.operators.moments import Moments

_MIN_SPLINE_TERMS = 8
_MAX_FLAT_COLUMNS = 32
# If a spline term's scatter is below this fraction of its powers' sum of squares, too much precision has been lost.
_MIN_UNEXPLAINED_FRACTION = 1e-4


class _SortIndex(NamedTuple):
    """One column's sort ``order`` and each row's ``rank``, with that column and the non-spline columns so sorted."""

    order: np.ndarray
    rank: np.ndarray
    values: np.ndarray
    flat: np.ndarray


class SortedRows(NamedTuple):
    """Presorted data. The rows of ``flat`` are an intercept, then centered non-spline numerics and level indicators."""

    values: np.ndarray
    centers: np.ndarray
    flat: np.ndarray
    sortings: Sequence[_SortIndex]

    def moments(self, design: Design, outcome: np.ndarray) -> Moments:
        """Compute the joint moments of the design's terms and the outcome, with the outcome last."""
        matrix = SplineRows(self, design)
        count = len(outcome)
        outcome_moments = Moments.of(outcome[:, None].astype(float))
        slot_gram = matrix.slot_products(np.ones(count))
        gram = matrix.expansion.T @ slot_gram @ matrix.expansion
        outcome_products = matrix.column_sums(outcome - outcome_moments.mean)
        shift = gram[0, 1:] / count
        scatter = np.full(gram.shape, outcome_moments.scatter)
        scatter[:-1, :-1] = gram[1:, 1:] - count * np.outer(shift, shift)
        scatter[-1, :-1] = scatter[:-1, -1] = (
            outcome_products[1:] - outcome_products[0] * shift
        )
        power_sum_squares = (
            np.diag(slot_gram)[len(self.flat) :]
            @ matrix.expansion[len(self.flat) :, 1:] ** 2
        )
        if (
            np.diag(scatter)[:-1] < _MIN_UNEXPLAINED_FRACTION * power_sum_squares
        ).any():
            return Moments.of(np.column_stack([design.encode(self.values), outcome]))
        return Moments(
            count, np.append(matrix.centers + shift, outcome_moments.mean), scatter
        )


@dataclass(frozen=True)
class PresortedEncoder(Encoder):
    """Encodes complete rows with known levels as ``SortedRows``. Designs differing only in knots get equal encoders."""

    features: tuple[Feature, ...]
    curved: frozenset[str]

    @classmethod
    def of(cls, design: Design) -> PresortedEncoder | None:
        """Build an encoder, or return None if there are too few spline terms or too many other columns to benefit."""
        n_flat = sum(
            1 if feature.levels is None else len(feature.levels)
            for feature in design.features
        )
        should_presort = (
            n_flat <= _MAX_FLAT_COLUMNS
            and sum(spline.size for spline in design.splines.values())
            >= _MIN_SPLINE_TERMS
        )
        return (
            cls(
                tuple(design.features),
                frozenset(design.splines.keys() - design.seen.keys()),
            )
            if should_presort
            else None
        )

    def encode(self, values: np.ndarray) -> SortedRows:
        centers = values[0] + (values - values[0]).mean(axis=0)
        flat = [np.ones(len(values))]
        spline_columns = []
        for feature, column, center in zip(self.features, values.T, centers):
            if feature.name in self.curved:
                spline_columns.append(column)
            elif feature.levels is None:
                flat.append(column - center)
            else:
                flat.extend(np.arange(len(feature.levels))[:, None] == column)
        flat, sort_indexes = np.array(flat), []
        for column in spline_columns:
            order = np.argsort(column)
            rank = np.empty(len(column), dtype=np.intp)
            rank[order] = np.arange(len(column))
            sort_indexes.append(
                _SortIndex(order, rank, column[order], flat.take(order, axis=1))
            )
        return SortedRows(values, centers, flat, sort_indexes)


class _SortedSpline(NamedTuple):
    """A spline over sorted rows: segment ``sizes``, per-row ``powers``, and ``slots`` indexed by power and segment."""

    sorting: _SortIndex
    sizes: np.ndarray
    powers: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, spline: SplineBasis, sort_index: _SortIndex, first_slot: int
    ) -> _SortedSpline:
        values = sort_index.values
        sizes = np.diff(
            [0, *np.searchsorted(values, spline.knots, side="right"), len(values)]
        )
        offset = values - np.repeat(spline.origins, sizes)
        powers = np.empty((4, len(values)))
        powers[0] = 1
        for lower, higher in pairwise(powers):
            np.multiply(lower, offset, out=higher)
        return cls(
            sort_index,
            sizes,
            powers,
            first_slot + np.arange(4 * len(sizes)).reshape(4, -1),
        )

    @property
    def piece(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))),
            self.sizes,
        )

    def by_piece(self, terms: np.ndarray) -> np.ndarray:
        """Sum each term within each segment. ``terms`` has one row per term."""
        sums = np.zeros((len(terms), len(self.sizes)))
        non_empty = self.sizes > 0
        sums[:, non_empty] = np.add.reduceat(
            terms, (np.cumsum(self.sizes) - self.sizes)[non_empty], axis=1
        )
        return sums


class SplineRows:
    """The implicit model matrix of a basis or, for a design, an intercept followed by its terms minus ``centers``.

    Sums are accumulated by slot: one per non-spline column, and one per power in each spline segment. ``expansion``
    is the linear map from slots to matrix columns.
    """

    def __init__(self, rows: SortedRows, basis: StandardizedBasis | Design) -> None:
        design = basis.design if isinstance(basis, StandardizedBasis) else basis
        self._flat, self._curves = rows.flat, []
        blocks = [(0, np.ones((1, 1)))]
        centers = []
        flat_slot = 1
        n_slots = len(rows.flat)
        for feature, center in zip(design.features, rows.centers):
            if feature.name in design.seen:
                terms = np.arange(len(feature.levels))[:, None] == np.array(
                    design.seen[feature.name][1:], dtype=int
                )
                first_slot = flat_slot
                flat_slot = flat_slot + len(terms)
                center = 0.0
            elif feature.name in design.splines:
                spline = design.splines[feature.name]
                self._curves.append(
                    _SortedSpline.of(spline, rows.sortings[len(self._curves)], n_slots)
                )
                terms = np.vstack(spline.cubics)
                first_slot = n_slots
                n_slots = n_slots + len(terms)
                center = 0.0
            else:
                first_slot = flat_slot
                flat_slot = flat_slot + 1
                terms = np.ones((1, 1))
            blocks.append((first_slot, terms))
            centers += [center] * terms.shape[1]
        self.centers = np.array(centers)
        self.expansion = np.zeros((n_slots, 1 + len(centers)))
        column = 0
        for first_slot, terms in blocks:
            self.expansion[
                first_slot : first_slot + len(terms),
                column : (column := column + terms.shape[1]),
            ] = terms
        if basis is not design:
            self.expansion[0, basis.kept + 1] = self.centers[basis.kept] - basis.mean
            self.expansion = self.expansion[
                :, np.append(0, basis.kept + 1)
            ] / np.append(1, basis.scale)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one coefficient per column."""
        slot_coefficients = self.expansion @ coefficients
        result = slot_coefficients[: len(self._flat)] @ self._flat
        for sort_index, sizes, powers, slots in self._curves:
            result += np.einsum(
                "ij,ij->j", np.repeat(slot_coefficients[slots], sizes, axis=1), powers
            ).take(sort_index.rank)
        return result

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of each column, given one weight per row."""
        sums = [
            spline.by_piece(spline.powers * weights.take(spline.sorting.order)).ravel()
            for spline in self._curves
        ]
        return np.concatenate([self._flat @ weights, *sums]) @ self.expansion

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix of the columns."""
        return self.expansion.T @ self.slot_products(weights) @ self.expansion

    def slot_products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix of the slots."""
        gram = np.zeros((len(self.expansion),) * 2)
        n_flat = len(self._flat)
        gram[:n_flat, :n_flat] = (self._flat * weights) @ self._flat.T
        weighted_splines = [
            (spline, spline.powers * weights.take(spline.sorting.order))
            for spline in self._curves
        ]
        for spline, weighted_powers in weighted_splines:
            bounds = pairwise([0, *np.cumsum(spline.sizes).tolist()])
            flat_products = np.array(
                [
                    weighted_powers[:, start:end] @ spline.sorting.flat[:, start:end].T
                    for start, end in bounds
                ]
            )
            gram[spline.slots.T, :n_flat], gram[:n_flat, spline.slots] = (
                flat_products,
                flat_products.T,
            )
            # Since x^i * x^j = x^(i+j), seven power sums cover all sixteen products.
            power_sums = np.vstack(
                [
                    spline.by_piece(weighted_powers),
                    spline.by_piece(weighted_powers[1:] * spline.powers[3]),
                ]
            )
            gram[spline.slots[:, None], spline.slots] = power_sums[
                np.add.outer(range(4), range(4))
            ]
        for (spline, weighted_powers), (other, _) in combinations(weighted_splines, 2):
            row_slots, col_slots, products = _spline_cross_products(
                spline, weighted_powers, other
            )
            gram[row_slots[:, None], col_slots] = gram[
                col_slots, row_slots[:, None]
            ] = products
        return gram


def _spline_cross_products(
    spline: _SortedSpline, weighted_powers: np.ndarray, other: _SortedSpline
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both splines' slots and the cross-products of their powers for each pair of segments that share rows."""
    other_rank = other.sorting.rank.take(spline.sorting.order)
    order = np.argsort(other.piece.take(other_rank), kind="stable")
    segment = spline.piece.take(order)
    other_segment = other.piece
    group_starts = np.flatnonzero(
        np.append(
            True,
            (segment[1:] != segment[:-1]) | (other_segment[1:] != other_segment[:-1]),
        )
    )
    terms = weighted_powers.take(order, axis=1)
    offset = other.powers[1].take(other_rank.take(order))
    products = [np.add.reduceat(terms, group_starts, axis=1)]
    for _ in range(3):
        terms *= offset
        products.append(np.add.reduceat(terms, group_starts, axis=1))
    return (
        spline.slots[:, segment[group_starts]],
        other.slots[:, other_segment[group_starts]],
        np.stack(products, axis=1),
    )
