"""Compute the means and centered cross-products of many columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelframe.functions import sqltext
from modelframe.operators.passes import aggregate_rows
from modelframe.operators.resamples import SPLIT
from modelframe.operators.split_rows import SplitRows, stack_columns


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, means and centered cross-products (``scatter``) of a set of rows. Adding two instances merges them.

    Centering each batch separately preserves precision for columns with a large mean and small variance, and gives a
    constant column a scatter of exactly 0.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_cols: int) -> Moments:
        return cls(0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        count, n_cols = matrix.shape
        if count == 0:
            return cls.empty(n_cols)
        centered = matrix - matrix[0]
        shift = centered.mean(axis=0)
        centered -= shift
        return cls(count, matrix[0] + shift, centered.T @ centered)

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def take(self, indices: Sequence[int] | np.ndarray) -> Moments:
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count, self.mean[indices], self.scatter[indices][:, indices]
        )

    def deviation(self, sample: bool = False) -> np.ndarray:
        """Return the population or sample standard deviations, with 0 where undefined."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - sample, 1))

    def scale(self, sample: bool = False) -> np.ndarray:
        """Return the divisors for standardization: the standard deviation, or 1 for a constant column."""
        stddev = self.deviation(sample)
        return np.where(stddev > 0, stddev, 1.0)

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix, with 0 where undefined."""
        return self.scatter / max(self.count, 1) / np.outer(self.scale(), self.scale())


def split_moments(
    split_rows: SplitRows, columns_by_split: Sequence[Sequence[str]]
) -> list[Moments]:
    """Compute the moments of each split's columns, using only the rows in which all of them are finite."""
    finite_exprs = {
        name: sqltext.finite_or_null(sqltext.quote(name))
        for names in columns_by_split
        for name in names
    }
    selected_df, reader = split_rows.select(finite_exprs)

    def compute_batch_moments(table: pa.Table) -> Iterator[tuple[int, Moments]]:
        for split, split_data in reader.read(table, range(len(columns_by_split))):
            matrix = stack_columns(split_data, columns_by_split[split])
            yield split, Moments.of(matrix[~np.isnan(matrix).any(axis=1)])

    moments_by_split = (
        aggregate_rows(selected_df, compute_batch_moments) if finite_exprs else {}
    )
    return [
        moments_by_split.get(split, Moments.empty(len(names)))
        for split, names in enumerate(columns_by_split)
    ]


def table_moments(frame: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, using only the rows in which all of them are finite."""
    return split_moments(SplitRows(frame.selectExpr("*", f"0 AS {SPLIT}")), [columns])[
        0
    ]
