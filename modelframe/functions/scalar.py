"""Row-wise column functions that propagate nulls."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    regexp_substr,
    try_divide,
    when,
)

from modelframe.functions.sqltext import quote


def column(name: str | Column) -> Column:
    """Return the column with exactly this name; dots are not treated as nested field access."""
    return F.col(quote(name)) if isinstance(name, str) else name


def is_finite(col: str | Column) -> Column:
    """Check for finite values. Written as a range predicate so it can be pushed down to the Parquet scan."""
    return (column(col) > -math.inf) & (column(col) < math.inf)


def is_positive(col: str | Column) -> Column:
    """Check for finite values greater than zero."""
    return (column(col) > 0) & (column(col) < math.inf)


def finite_or_null(col: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), column(col))


def if_else(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Return ``true_value`` or ``false_value`` according to the condition, or null if the condition is null."""
    return when(condition, true_value).when(~condition, false_value)


def recode(col: str | Column, mapping: Mapping[Any, Any]) -> Column:
    """Replace values using ``mapping``; unmapped values become null."""
    return coalesce(*[when(column(col) == old, new) for old, new in mapping.items()])


def first_match(col: str | Column, pattern: str) -> Column:
    """Extract the first regex match, or null if there is none."""
    return regexp_substr(column(col), lit(pattern))


def interval_labels(breaks: Sequence[float]) -> list[str]:
    """Return the bin labels produced by ``cut``, in ascending order."""
    return [f"({low:g},{high:g}]" for low, high in pairwise(breaks)]


def cut(col: str | Column, breaks: Sequence[float]) -> Column:
    """Bin values into left-open, right-closed intervals and return the label, or null if out of range."""
    value = column(col)
    intervals = zip(pairwise(breaks), interval_labels(breaks))
    return coalesce(
        *[
            when((value > low) & (value <= high), label)
            for (low, high), label in intervals
        ]
    )


def equal_width_bin(
    col: Column, low: Column, high: Column, num_bins: int, epsilon: float = 0.0
) -> Column:
    """Return the one-based bin index among ``num_bins`` equal-width bins from ``low`` to ``high``.

    ``epsilon`` moves a value that falls just below an edge due to rounding error into the bin starting at that edge.
    """
    position = coalesce(try_divide(num_bins * (col - low), high - low), lit(0.0))
    return when(
        col.isNotNull(), least(floor(position + epsilon) + 1, lit(num_bins))
    ).cast("int")
