"""Byte-level substring deduplication across documents, using adjacent entries in suffix arrays.

Column-wise suffix array construction takes one iteration per column, so it is not run on whole documents. Documents
are split into short overlapping pieces, which are partitioned by anchor and aligned on it. Each window belongs to one
piece, and equal windows start in the same column of the same partition. The longest common prefixes (LCPs) of all
partitions therefore reveal the same duplicates as a single global suffix array.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelframe.llm import anchors
from modelframe.llm.blocks import DocumentBlock, BlockedCorpus
from modelframe.llm.column_bwt import iter_sorted_suffixes
from modelframe.llm.files import resolve_folder_uri
from modelframe.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    hash_strings,
    find_sequence_indices,
    concat_ranges,
    run_start_mask,
    iter_slices,
    to_binary,
)
from modelframe.runtime import get_shared_dir

_PIECES_TOPIC = "pieces"
_MASK_DTYPE = np.dtype("<u4")
_WINDOWS_PER_PIECE = 8 * _MASK_DTYPE.itemsize
_ALL_WINDOWS_MASK = _MASK_DTYPE.type(np.iinfo(_MASK_DTYPE).max)
_HEADER_DTYPE = np.dtype([("rank", "<i8"), ("lead", "<u4")])


class _BlockPieces(NamedTuple):
    """A block's pieces. ``start``, ``n_windows`` and ``code`` are per occurrence; the rest are per distinct piece."""

    start: np.ndarray
    n_windows: np.ndarray
    code: np.ndarray
    content: pa.Array
    key: np.ndarray
    lead: np.ndarray
    first_rank: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int | None = None,
    crowded_runs: int = anchors.MAX_ANCHOR_COUNT,
) -> DataFrame:
    """Remove each byte covered by ``window`` bytes of UTF-8 that also occur in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``length`` of each maximal removed run) and
    ``kept`` (the remaining bytes). ``kept`` is binary because a span may end inside a multibyte character. Windows are
    matched against the original input and never cross document boundaries. Duplicates within a document, or between
    rows with the same id or a null id, are kept. Nothing is removed from null, empty or short texts, other columns
    are ignored, and empty input produces empty output.

    ``block_bytes`` limits the text size per task. An anchor with at least ``crowded_runs`` occurrences is treated as
    a hot key, and its windows are distributed across partitions individually. Each block deduplicates its pieces
    before the shuffle, so a frequent passage cannot overload a partition. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("A window holds at least one byte.")
    folder = resolve_folder_uri(docs.sparkSession, get_shared_dir(docs.sparkSession))
    extract_pieces = partial(
        _extract_pieces,
        window=window,
        crowded_runs=min(crowded_runs, anchors.MAX_ANCHOR_COUNT),
    )
    return (
        BlockedCorpus.of(docs, block_bytes)
        .join(
            anchors.ANCHOR_TOPIC,
            lambda block: anchors.build_anchor_requests(_runs(block, window)),
            anchors.add_up_sightings,
        )
        .join(
            _PIECES_TOPIC,
            lambda block: _build_requests(extract_pieces(block)),
            partial(_build_responses, window=window, folder=folder),
        )
        .map(
            lambda block: _remove_duplicate_spans(block, extract_pieces(block), window),
            "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary",
        )
    )


def mark_duplicate_windows(
    pieces: pa.Array,
    anchor_offsets: np.ndarray,
    ranks: np.ndarray,
    window: int,
    folder: str,
) -> np.ndarray:
    """Return a bitmask per piece in a partition, flagging the windows that also occur in a piece with a lower rank.

    ``anchor_offsets`` holds the number of bytes before each piece's anchor. Suffixes that start with the same window
    are adjacent in sorted order and have an LCP of at least ``window``.
    """
    first_columns = int(anchor_offsets.max(initial=0)) - anchor_offsets.astype(np.int64)
    masks = np.zeros(len(pieces), _MASK_DTYPE)
    for column, suffixes in iter_sorted_suffixes(
        *from_binary(pieces), first_columns, folder
    ):
        is_group_start = suffixes.common < window
        repeated = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        piece_indices = suffixes.string[repeated]
        is_group_start = is_group_start[repeated]
        piece_ranks = ranks[piece_indices]
        duplicates = piece_indices[
            piece_ranks
            > np.minimum.reduceat(piece_ranks, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        ]
        masks[duplicates] |= (1 << (column - first_columns[duplicates])).astype(
            _MASK_DTYPE
        )
    return masks


def _runs(block: DocumentBlock, window: int) -> anchors.AnchorRuns:
    return anchors.find_anchor_runs(*from_binary(block.texts), window)


def _extract_pieces(
    block: DocumentBlock, window: int, crowded_runs: int
) -> _BlockPieces:
    data, bounds = from_binary(block.texts)
    runs, frequency = anchors.find_shared_runs(block, _runs(block, window))
    stride = np.where(frequency >= crowded_runs, 1, _WINDOWS_PER_PIECE)
    n_pieces = -(-runs.n_windows // stride)
    run_indices = np.repeat(np.arange(len(stride)), n_pieces)
    offset_in_run = concat_ranges(0, n_pieces) * stride[run_indices]
    start = runs.start[run_indices] + offset_in_run
    n_windows = np.minimum(
        stride[run_indices], runs.n_windows[run_indices] - offset_in_run
    )

    code_by_content: dict[bytes, int] = {}
    contents = iter_slices(data.tobytes(), start, start + n_windows + window - 1)
    codes = np.fromiter(
        (code_by_content.setdefault(piece, len(code_by_content)) for piece in contents),
        np.int64,
        len(start),
    )
    distinct_contents = pa.array(list(code_by_content), pa.binary())
    first_indices = np.unique(codes, return_index=True)[1]
    partition_keys = np.where(
        stride[run_indices[first_indices]] == 1,
        hash_strings(distinct_contents),
        runs.anchor[run_indices[first_indices]],
    )
    anchor_offsets = (
        runs.lead[run_indices[first_indices]] - offset_in_run[first_indices]
    )
    return _BlockPieces(
        start,
        n_windows,
        codes,
        distinct_contents,
        partition_keys,
        anchor_offsets,
        block.ranks[find_sequence_indices(bounds, start[first_indices])],
    )


def _build_requests(pieces: _BlockPieces) -> tuple[np.ndarray, pa.Array]:
    headers = np.empty(len(pieces.key), _HEADER_DTYPE)
    headers["rank"], headers["lead"] = pieces.first_rank, pieces.lead
    return pieces.key, pc.binary_join_element_wise(
        to_binary(headers), pieces.content, b""
    )


def _build_responses(questions: pa.Array, window: int, folder: str) -> pa.Array:
    headers, _ = from_binary(
        pc.binary_slice(questions, 0, _HEADER_DTYPE.itemsize), _HEADER_DTYPE
    )
    pieces = pc.binary_replace_slice(questions, 0, _HEADER_DTYPE.itemsize, b"")
    return to_binary(
        mark_duplicate_windows(
            pieces, headers["lead"], headers["rank"].copy(), window, folder
        )
    )


def _remove_duplicate_spans(
    block: DocumentBlock, pieces: _BlockPieces, window: int
) -> pa.Table:
    data, bounds = from_binary(block.texts)
    masks = from_binary(block.answers(_PIECES_TOPIC, pieces.key), _MASK_DTYPE)[0][
        pieces.code
    ]
    masks[
        block.ranks[find_sequence_indices(bounds, pieces.start)]
        > pieces.first_rank[pieces.code]
    ] = _ALL_WINDOWS_MASK
    is_duplicate = (
        np.unpackbits(masks.view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, _WINDOWS_PER_PIECE)
    )
    piece_indices, offsets = np.nonzero(
        is_duplicate & (np.arange(_WINDOWS_PER_PIECE) < pieces.n_windows[:, None])
    )
    duplicate_starts = pieces.start[piece_indices] + offsets

    is_span_start = run_start_mask(find_sequence_indices(bounds, duplicate_starts))
    is_span_start[1:] |= np.diff(duplicate_starts) > window
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    span_bounds = np.searchsorted(starts, bounds)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[find_sequence_indices(bounds, starts)], ends - starts],
        ["start", "length"],
    )
    remaining_bytes = b"".join(
        iter_slices(data.tobytes(), np.append(0, ends), np.append(starts, len(data)))
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": to_binary(
                np.frombuffer(remaining_bytes, np.uint8),
                bounds - lengths_to_offsets(ends - starts)[span_bounds],
            ),
        }
    )
