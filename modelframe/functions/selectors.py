"""Pick columns by name, kind or role.

Selectors combine with ``&``, ``|``, ``-`` and ``~``, and are resolved only when a step is reached, so they also see
the columns that earlier steps made.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

NUMERIC = "numeric"
NOMINAL = "nominal"
OTHER = "other"
PREDICTOR = "predictor"
OUTCOME = "outcome"
ID = "id"


def get_type_kind(data_type: DataType) -> str:
    """Whether a type holds numbers, categories or something that models cannot use directly."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return NOMINAL if isinstance(data_type, (StringType, BooleanType)) else OTHER


@dataclass(frozen=True)
class Selector:
    """A test on a column and its role. Selectors with the same description are equal."""

    description: str
    accepts: Callable[[StructField, str], bool] = field(compare=False, repr=False)

    def __and__(self, other: Selector) -> Selector:
        return Selector(
            f"({self} & {other})",
            lambda *column: self.accepts(*column) and other.accepts(*column),
        )

    def __or__(self, other: Selector) -> Selector:
        return Selector(
            f"({self} | {other})",
            lambda *column: self.accepts(*column) or other.accepts(*column),
        )

    def __invert__(self) -> Selector:
        return Selector(f"~{self}", lambda *column: not self.accepts(*column))

    def __sub__(self, other: Selector) -> Selector:
        return self & ~other

    def __str__(self) -> str:
        return self.description


ColumnSelection = Selector | str | Sequence[str]


def matches(pattern: str) -> Selector:
    """Columns whose name holds a match of the regular expression."""
    return Selector(
        f"matches({pattern!r})",
        lambda column, _: re.search(pattern, column.name) is not None,
    )


def starts_with(prefix: str) -> Selector:
    """Columns whose name starts with the text."""
    return matches("^" + re.escape(prefix))


def ends_with(suffix: str) -> Selector:
    """Columns whose name ends with the text."""
    return matches(re.escape(suffix) + "$")


def named(*names: str) -> Selector:
    """Those of the named columns that exist."""
    return Selector(f"named{names!r}", lambda column, _: column.name in names)


def has_kind(kind: str) -> Selector:
    """Columns of one kind, as ``kind_of`` tells them apart."""
    return Selector(kind, lambda column, _: get_type_kind(column.dataType) == kind)


def has_role(role: str) -> Selector:
    """Columns with one role."""
    return Selector(f"has_role({role!r})", lambda _, actual: actual == role)


ALL_COLUMNS = Selector("everything", lambda *_: True)
PREDICTORS = has_role(PREDICTOR)
OUTCOMES = has_role(OUTCOME)
NUMERIC_PREDICTORS = PREDICTORS & has_kind(NUMERIC)
NOMINAL_PREDICTORS = PREDICTORS & has_kind(NOMINAL)


def column_range(schema: StructType, first: str, last: str) -> list[str]:
    """The columns from ``first`` to ``last`` in table order, both included."""
    return schema.names[schema.names.index(first) : schema.names.index(last) + 1]


def resolve_columns(
    columns: ColumnSelection, schema: StructType, roles: Mapping[str, str] | None = None
) -> list[str]:
    """Name the selected columns. Plain names must exist; a column without a stated role is a predictor."""
    if isinstance(columns, Selector):
        return [
            column.name
            for column in schema
            if columns.accepts(column, (roles or {}).get(column.name, PREDICTOR))
        ]
    names = [columns] if isinstance(columns, str) else list(columns)
    if missing := [name for name in names if name not in schema.names]:
        raise ValueError(f"The table has no column named {', '.join(missing)}.")
    return names
