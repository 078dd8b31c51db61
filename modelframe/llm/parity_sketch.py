"""Parity sketches of shingle sets (based on Mitzenmacher, Pagh and Pham 2014).

Each shingle flips one bit of its set's sketch. Shared shingles flip the same bits, so the Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference. Sets whose sizes have the same bit length form
a *band*. Sketches in a band are split into more *parts* than the maximum symmetric difference of two similar sets, so
by the pigeonhole principle similar sets have at least one identical part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelframe.functions.randomness import splitmix64
from modelframe.llm.ragged import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    run_start_mask,
    split_on_whitespace,
    to_binary,
)

SKETCH_SCHEMA = "n_shingles long, band int, is_home boolean, sketch binary, parts array<long>, n_spare long"

# Each part holds only a few shingles, so it must be wide to avoid collisions between unrelated texts in a large corpus.
_PART_BITS = 1 << 24
# Extra parts beyond the required minimum let a set skip its most frequent parts.
_SPARE_PARTS_RATIO = Fraction(1, 4)
_NO_WORD_ID = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle holds at least one word, and the threshold lies above 0 and at most at 1."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of ASCII-lowercased shingles. A text with too few words yields one shorter shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def allows(
        self, n_differences: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_differences * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def most_differences(self, size: np.ndarray, max_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with a similar set, if the smaller set has size <= ``max_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = np.where(
            size <= max_size, size * denominator // numerator, max_size
        )
        return (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can be similar to a set of the given size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * numerator // denominator)


def sketch_texts(
    texts: pa.Array, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield row indices and ``SKETCH_SCHEMA`` columns for each text's home band and any lower bands it can match in.

    ``parts`` holds the hash of every non-empty part, plus as many empty parts as the pigeonhole principle requires.
    ``n_spare`` is the number of parts beyond that minimum. ``sketch`` is folded to 32 bits per part and remains a valid
    parity sketch.
    """
    hashes, offsets = _hash_distinct_shingles(texts, config.shingle_words)
    sizes = np.diff(offsets)
    home_band, min_band = (
        np.frexp(x)[1].astype(np.int64) for x in (sizes, config.least_partner(sizes))
    )
    for band_delta in range(int((home_band - min_band).max()) + 1):
        rows = np.flatnonzero(home_band - band_delta >= min_band)
        row_hashes = (
            hashes[concat_ranges(offsets[rows], sizes[rows])] if band_delta else hashes
        )
        band = home_band[rows] - band_delta
        metadata = {
            "n_shingles": sizes[rows],
            "band": band.astype(np.int32),
            "is_home": np.full(len(rows), not band_delta),
        }
        yield rows, metadata | _build_sketches(row_hashes, sizes[rows], band, config)


def _build_sketches(
    hashes: np.ndarray, sizes: np.ndarray, band: np.ndarray, config: SimilarityConfig
) -> dict[str, pa.Array]:
    max_size = (1 << band) - 1
    n_parts = config.most_differences(max_size, max_size) + 1
    n_parts += n_parts * _SPARE_PARTS_RATIO.numerator // _SPARE_PARTS_RATIO.denominator
    offsets = lengths_to_offsets(n_parts)
    bit_idx = (hashes >> np.uint64(1)).view(np.int64) % np.repeat(
        n_parts * _PART_BITS, sizes
    )
    part_idx = bit_idx // _PART_BITS + np.repeat(offsets[:-1], sizes)
    # A part's hash and its folded form are both XOR-linear in its bits, so the full bit vector is never materialized.
    part_hashes = np.zeros(offsets[-1], np.uint64)
    folded = np.zeros(offsets[-1], np.uint32)
    np.bitwise_xor.at(part_hashes, part_idx, splitmix64(bit_idx))
    np.bitwise_xor.at(
        folded, part_idx, np.uint32(1) << (bit_idx & 31).astype(np.uint32)
    )

    keys = part_hashes ^ splitmix64(
        concat_ranges(0, n_parts) << 8 | np.repeat(band, n_parts), 1
    )
    non_empty = part_hashes != 0
    n_required = np.where(sizes > 0, config.most_differences(sizes, max_size) + 1, 0)
    n_non_empty = np.diff(lengths_to_offsets(non_empty)[offsets])
    n_empty_before = lengths_to_offsets(~non_empty)
    emit_mask = non_empty | (
        n_empty_before[:-1]
        < np.repeat(n_empty_before[offsets[:-1]] + n_required - n_non_empty, n_parts)
    )
    return {
        "sketch": to_binary(folded, offsets),
        "parts": pa.ListArray.from_arrays(
            lengths_to_offsets(emit_mask)[offsets].astype(np.int32),
            keys[emit_mask].view(np.int64),
        ),
        "n_spare": np.maximum(n_non_empty - n_required, 0),
    }


def _hash_distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct shingle hashes and per-text offsets. Shingles are deduplicated by their words, not by hash."""
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    word_ids = np.insert(
        encoded.indices.to_numpy(), np.repeat(offsets[1:], padding), _NO_WORD_ID
    )
    counts = np.maximum(n_words + padding - shingle_words + 1, 0) * (n_words > 0)
    starts = concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    word_hashes = np.append(hash_strings(encoded.dictionary), np.uint64(0))[word_ids]
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_words):
        hashes = splitmix64(hashes ^ word_hashes[shift:][starts])

    group_ids = (
        pa.array(hashes + doc_idx.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    candidates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    dedup_keys = np.stack(
        [
            doc_idx[candidates],
            *(word_ids[starts[candidates] + shift] for shift in range(shingle_words)),
        ]
    )
    order = np.lexsort(dedup_keys)
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[candidates[order]] = np.any(
        [run_start_mask(key[order]) for key in dedup_keys], axis=0
    )
    return (
        hashes[is_distinct],
        lengths_to_offsets(is_distinct)[lengths_to_offsets(counts)],
    )
