"""Handing the rows of many splits to tasks as arrays.

Splits overlap heavily: a row is in nine of ten folds, or in every rolling window. Where possible it is therefore
sent and cached once, with the number of times that each split has it, and columns that differ between the splits
are computed in the task. Otherwise each split has rows of its own.
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelframe.functions import sqltext
from modelframe.functions.formula import LinearFormula
from modelframe.operators.passes import (
    ANY_LABEL,
    BLOCK_ROWS,
    to_matrix,
    list_array_to_matrix,
    narrowest,
    iter_indices_by_label,
)
from modelframe.operators.resamples import COPIES, SPLIT

Arrays = dict[str, np.ndarray]
FormulasBySplit = Sequence[Mapping[str, LinearFormula]]


class Block(NamedTuple):
    """The ``values`` of each column, and either the rows' one split or each split's copies of them.

    Indicators and codes take one byte each rather than eight, which decides the size of a cache of wide rows.
    """

    values: Sequence[np.ndarray]
    membership: int | np.ndarray


@dataclass(frozen=True, eq=False)
class SplitReader:
    """Turns chunks of a selection back into the columns of each split."""

    names: Sequence[str]
    pending: Sequence[FormulasBySplit]

    def pack(self, table: pa.Table) -> Iterator[tuple[int, Block]]:
        """Cut a chunk into labeled blocks."""
        values = to_matrix(table.remove_column(0)).T
        if table.column_names[0] == SPLIT:
            for split, rows in iter_indices_by_label(
                table[SPLIT].to_numpy(), BLOCK_ROWS
            ):
                yield split, Block(
                    [narrowest(each.take(rows)) for each in values], split
                )
            return
        copies = list_array_to_matrix(table[COPIES]).T
        for rows in (
            slice(start, start + BLOCK_ROWS)
            for start in range(0, table.num_rows, BLOCK_ROWS)
        ):
            yield ANY_LABEL, Block(
                [narrowest(each[rows]) for each in values], copies[:, rows].copy()
            )

    def unpack(
        self, block: Block, wanted: Container[int]
    ) -> Iterator[tuple[int, Arrays]]:
        """The block's rows of each wanted split that has any."""
        values = np.array(block.values, dtype=float)
        membership = block.membership
        splits = (
            [(membership, None)]
            if isinstance(membership, int)
            else enumerate(membership)
        )
        for split, copies in splits:
            if split in wanted and (copies is None or copies.any()):
                own = (
                    values
                    if copies is None
                    else values.take(np.repeat(np.arange(len(copies)), copies), axis=1)
                )
                columns = dict(zip(self.names, own))
                for formulas in self.pending:
                    columns |= {
                        name: formula.of(columns)
                        for name, formula in formulas[split].items()
                    }
                yield split, columns

    def read(
        self, table: pa.Table, wanted: Container[int]
    ) -> Iterator[tuple[int, Arrays]]:
        """``pack`` and ``unpack`` in one go."""
        return (
            found
            for _, block in self.pack(table)
            for found in self.unpack(block, wanted)
        )


@dataclass(frozen=True, eq=False)
class SplitRows:
    """A frame with ``SPLIT``, or one with ``COPIES`` and the formulas that are still ``pending`` on it."""

    frame: DataFrame
    pending: Sequence[FormulasBySplit] = ()

    @property
    def is_shared(self) -> bool:
        return COPIES in self.frame.columns

    def select(self, columns: Mapping[str, str]) -> tuple[DataFrame, SplitReader]:
        """What tasks need to get the named columns, each given as SQL for a double, and how they read it."""
        needed, pending = dict(columns), []
        for formulas in reversed(self.pending):
            pending.insert(
                0,
                [
                    {name: own[name] for name in own if name in needed}
                    for own in formulas
                ],
            )
            inputs = {
                name
                for own in pending[0]
                for formula in own.values()
                for name in formula.inputs
            }
            needed |= {
                name: sqltext.finite_or_null(sqltext.quote(name))
                for name in sorted(inputs)
            }
        stored = {
            name: sql for name, sql in needed.items() if name in self.frame.columns
        }
        values = [f"{sql} AS _{index}" for index, sql in enumerate(stored.values())]
        return self.frame.selectExpr(
            COPIES if self.is_shared else SPLIT, *values
        ), SplitReader(list(stored), pending)


def stack_columns(columns: Arrays, names: Sequence[str]) -> np.ndarray:
    """The named columns as a column-major matrix."""
    return (
        np.array([columns[name] for name in names])
        .reshape(len(names), len(next(iter(columns.values()))))
        .T
    )
