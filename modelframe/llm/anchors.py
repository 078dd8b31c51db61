"""Find candidate duplicate windows in a corpus without shuffling every window.

A window's anchor is its minimizer: the leftmost n-gram with the smallest hash, where n is about half the window length
(Roberts et al. 2004). Identical windows have the same anchor at the same offset, and adjacent windows usually share an
anchor. Counting one anchor per run of windows therefore filters out most of the corpus, but never drops a window that
occurs in two documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelframe.llm.blocks import DocumentBlock
from modelframe.llm.ragged import from_binary, concat_ranges, run_start_mask, to_binary

ANCHOR_TOPIC = "anchors"
MAX_ANCHOR_COUNT = np.iinfo(np.uint16).max

_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
# Within a bucket, anchors are compared by their upper 32 bits. A collision only adds a few false-positive windows.
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u2")])


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one text that share an anchor, identified by their first window's flat offset."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    """The anchor's offset within the first window, in symbols."""


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int
) -> AnchorRuns:
    """Group all windows that do not cross a text boundary into runs that share an anchor."""
    ngrams_per_window = min(window // 2 + 2, window)
    is_valid_start = np.ones(len(symbols), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    is_boundary = run_start_mask(is_valid_start)
    is_boundary[offsets[offsets < len(symbols)]] = True
    chunk_runs = [
        AnchorRuns(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.int64))
        )
    ]
    # Pack each n-gram's position into the low bits of its hash, so the minimum also gives the argmin.
    position_mask = np.uint64((1 << (_CHUNK_SIZE + window).bit_length()) - 1)
    for chunk_start in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        hashes = hash_windows(
            symbols[chunk_start : chunk_start + _CHUNK_SIZE + window - 1],
            window - ngrams_per_window + 1,
        )
        minima = _sliding_window_min(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64),
            ngrams_per_window,
        )
        run_starts = np.flatnonzero(
            run_start_mask(minima)
            | is_boundary[chunk_start : chunk_start + len(minima)]
        )
        is_valid_run = is_valid_start[run_starts + chunk_start]
        n_windows = np.diff(run_starts, append=len(minima))[is_valid_run]
        run_starts = run_starts[is_valid_run]
        positions = (minima[run_starts] & position_mask).astype(np.int64)
        chunk_runs.append(
            AnchorRuns(
                run_starts + chunk_start,
                n_windows,
                _mix_bits(hashes[positions]),
                positions - run_starts,
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each window of ``width`` symbols, computed by repeated width doubling."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    values = hashes = symbols.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(_HASH_BASE, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values[current_width:]
            current_width += 1
    return _mix_bits(hashes)


def build_anchor_requests(runs: AnchorRuns) -> tuple[np.ndarray, pa.Array]:
    """Build one request per distinct anchor in a block, containing the anchor's run count in that block."""
    anchors, counts = np.unique(runs.anchor, return_counts=True)
    entries = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
    entries["tag"], entries["count"] = anchors >> np.uint64(32), np.minimum(
        counts, MAX_ANCHOR_COUNT
    )
    return anchors, to_binary(entries)


def add_up_sightings(questions: pa.Array) -> pa.Array:
    """Return the corpus-wide run count for each anchor request in a bucket, capped at ``MAX_ANCHOR_COUNT``."""
    entries, _ = from_binary(questions, _ANCHOR_COUNT_DTYPE)
    _, inverse = np.unique(entries["tag"], return_inverse=True)
    return to_binary(
        np.minimum(np.bincount(inverse, entries["count"]), MAX_ANCHOR_COUNT).astype(
            "<u2"
        )[inverse]
    )


def find_shared_runs(
    block: DocumentBlock, runs: AnchorRuns
) -> tuple[AnchorRuns, np.ndarray]:
    """Return the block's runs whose anchor occurs in multiple runs across the corpus, and each anchor's run count."""
    anchors, inverse = np.unique(runs.anchor, return_inverse=True)
    counts = from_binary(block.answers(ANCHOR_TOPIC, anchors), "<u2")[0][inverse]
    is_shared = counts > 1
    return AnchorRuns(*(column[is_shared] for column in runs)), counts[is_shared]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))
