"""Build the suffix array of a collection of aligned strings, one column of symbols at a time.

Uses the construction of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP) extension of Cox et al.
(2016). Symbols are qualified by their column, which gives the positional Burrows-Wheeler transform of Durbin (2014).
Each iteration inserts one symbol from every string, from the last column to the first. Suffixes sort by column first,
so each iteration produces one new segment of the arrays and never rewrites earlier ones. It reads the previous
iteration's file and writes its own, both sequentially. Only a few integers per string are held in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from modelframe.llm.ragged import run_start_mask

# Sentinel prepended to every string. This byte never occurs in valid UTF-8.
START_SYMBOL = 0xFF


class ColumnSuffixes(NamedTuple):
    """The sorted suffixes that start in one column. Ties are broken by string index."""

    preceding: np.ndarray
    """The symbol before the suffix, i.e. the Burrows-Wheeler transform."""
    common: np.ndarray
    """The length of the longest common prefix (LCP) with the previous suffix."""
    string: np.ndarray
    """The index of the string that the suffix belongs to."""


def iter_sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, first_columns: np.ndarray, folder: str
) -> Iterator[tuple[int, ColumnSuffixes]]:
    """Yield each column index with its sorted suffixes. String ``i`` in ``data`` starts at ``first_columns[i]``.

    A string's empty suffix belongs to the column after its last symbol. Intermediate files are written to a temporary
    directory under the URI ``folder``, which is deleted afterwards.
    """
    end_columns = first_columns + np.diff(offsets)
    base_offsets = offsets[:-1] - first_columns
    last_column = int(end_columns.max(initial=0))
    dtypes = ColumnSuffixes(
        np.dtype(np.uint8),
        np.min_scalar_type(last_column + 1),
        np.min_scalar_type(len(first_columns)),
    )
    # With the sentinels inserted, the symbol before a column is at the string's base offset plus the column index.
    padded_data = np.insert(data, offsets[:-1], START_SYMBOL)
    base_offsets = base_offsets + np.arange(len(base_offsets))
    fs, temp_dir = FileSystem.from_uri(f"{folder}/suffixes-{uuid.uuid4().hex}")
    fs.create_dir(temp_dir)
    try:
        string_ids, lcp = np.empty(0, dtypes.string), np.empty(0, dtypes.common)
        for column in range(last_column, -1, -1):
            if column < last_column:
                string_ids, lcp = _extend_suffixes(
                    _read_suffixes(fs, f"{temp_dir}/{column + 1}", dtypes)
                )
            ending_ids = np.flatnonzero(end_columns == column)
            string_ids = np.concatenate([ending_ids, string_ids], dtype=np.intp)
            lcp = np.concatenate([np.zeros(len(ending_ids), dtypes.common), lcp])
            segment = ColumnSuffixes(
                padded_data[column + base_offsets[string_ids]],
                lcp,
                string_ids.astype(dtypes.string),
            )
            with fs.open_output_stream(f"{temp_dir}/{column}") as file:
                for values in segment:
                    file.write(values)
        for column in range(last_column + 1):
            yield column, _read_suffixes(fs, f"{temp_dir}/{column}", dtypes)
    finally:
        fs.delete_dir(temp_dir)


def _extend_suffixes(segment: ColumnSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Prepend each suffix's preceding symbol and return the string indices and LCP values in the new sort order.

    By the LF mapping, the k-th row preceded by a symbol maps to the k-th suffix that starts with it. That suffix's LCP
    is one more than the minimum LCP since the symbol's previous occurrence.
    """
    order = np.argsort(segment.preceding, kind="stable")[
        : np.count_nonzero(segment.preceding != START_SYMBOL)
    ]
    padded_lcp = np.pad(segment.common, (0, 1))
    lcp = np.zeros(len(order), padded_lcp.dtype)
    lcp[1:] = 1 + np.minimum.reduceat(padded_lcp, order + 1)[:-1]
    lcp[run_start_mask(segment.preceding[order])] = 0
    return segment.string[order], lcp


def _read_suffixes(fs: FileSystem, path: str, dtypes: ColumnSuffixes) -> ColumnSuffixes:
    with fs.open_input_stream(path) as file:
        content = file.read()
    field_offsets = np.cumsum([0, *(dtype.itemsize for dtype in dtypes)])
    n_rows = len(content) // field_offsets[-1]
    return ColumnSuffixes(
        *(
            np.frombuffer(content, dtype, n_rows, n_rows * offset)
            for dtype, offset in zip(dtypes, field_offsets)
        )
    )
