"""Helpers for safely building Spark SQL expression strings.

Fitted steps and linear models are stored as SQL expressions, which serialize as plain text, run in generated code and
work on streaming DataFrames. Names and values that come from data are always escaped with ``quote`` or ``literal``.
"""

from __future__ import annotations

import datetime
import math
import numbers
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest
from typing import Any

# Escape dollar signs because Spark substitutes ${name} variables before parsing.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})

_DOUBLE_PATTERN = r"(?<![\w.])-?\d[\d.]*(?:e[+-]\d+)?D\b"
_CONSTANTS_PATTERN = (
    rf"array\({_DOUBLE_PATTERN}(?:, {_DOUBLE_PATTERN})*\)|{_DOUBLE_PATTERN}"
)
_CONSTANTS_OR_QUOTED_RE = re.compile(
    rf"({_CONSTANTS_PATTERN}|'(?:[^'\\]|\\.)*'|`[^`]*`)"
)


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_if_needed(name: str) -> str:
    """Quote a column name only when required, for SQL meant for people or other engines."""
    return name if re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII) else quote(name)


def literal(value: Any) -> str:
    """Render a value as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return str(int(value))
    if isinstance(value, numbers.Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if type(value) is datetime.date:
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL constant.")


def array(values: Iterable[Any]) -> str:
    """Render values as a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expr: str, values: Sequence[Any]) -> str:
    """Build an IN predicate on ``expr``, or FALSE if ``values`` is empty."""
    return f"{expr} IN ({', '.join(map(literal, values))})" if values else "FALSE"


def case(expr: str, branches: Mapping[Any, str], default: str = "NULL") -> str:
    """Build a CASE expression on the value of ``expr``. Comparison is null-safe, so ``None`` matches null."""
    if not branches:
        return default
    when_clauses = " ".join(
        f"WHEN {expr} <=> {literal(value)} THEN {result}"
        for value, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {default} END"


def case_by_index(index_expr: str, branches: Sequence[str]) -> str:
    """Build an expression that selects the branch at the zero-based position ``index_expr``.

    Branches that differ only in their double literals are merged into one expression with array lookups, so the
    generated code does not grow with the number of branches.
    """
    merged = []
    for fragments in zip_longest(
        *map(_CONSTANTS_OR_QUOTED_RE.split, branches), fillvalue=""
    ):
        if len(set(fragments)) == 1:
            merged.append(fragments[0])
        elif all(re.fullmatch(_CONSTANTS_PATTERN, fragment) for fragment in fragments):
            merged.append(f"get(array({', '.join(fragments)}), {index_expr})")
        else:
            return case(
                index_expr,
                {i: sql for i, sql in enumerate(branches) if sql != branches[0]},
                branches[0],
            )
    return "".join(merged)


def case_by_interval(expr: str, edges: Sequence[Any], results: Sequence[str]) -> str:
    """Build a binary search for ``results[i]``, where i is the number of ascending ``edges`` strictly below ``expr``.

    Null maps to the first result.
    """
    if len(edges) == 0:
        return results[0]
    mid = len(edges) // 2
    lower_branch = case_by_interval(expr, edges[:mid], results[: mid + 1])
    upper_branch = case_by_interval(expr, edges[mid + 1 :], results[mid + 1 :])
    return f"IF({expr} > {literal(edges[mid])}, {upper_branch}, {lower_branch})"


def count_edges_below(expr: str, edges: Sequence[Any], offset: int = 0) -> str:
    """Build SQL for ``offset`` plus the number of ascending ``edges`` strictly below ``expr``."""
    return case_by_interval(
        expr, edges, [str(offset + count) for count in range(len(edges) + 1)]
    )


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the expressions as a balanced binary tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def finite_or_null(expr: str) -> str:
    """Cast ``expr`` to double, replacing NaN and infinite values with null."""
    return f"IF(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def optimization_barrier(expr: str) -> str:
    """Wrap ``expr`` without changing its value so the optimizer neither inlines it nor infers constraints from it."""
    return f"IF(spark_partition_id() >= 0, {expr}, NULL)"


def column_names(labels: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Generate unique column names from labels, adding a numeric suffix on collision. Like Spark, this ignores case."""
    used_names = {name.casefold() for name in taken}
    names = []
    for label in labels:
        name = base_name = label.replace("${", "$_{")
        suffix = 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names
