"""A run-length grammar built by recompression (Jeż 2015), with longest common extension (LCE) queries (I 2017).

Block compression replaces each maximal run of one symbol. Pair compression replaces each "left" symbol followed by a
"right" symbol. Identical rules map to the same symbol, so equal substrings are parsed identically except at their
boundaries. Comparing two substrings therefore takes one step per level up the derivation and one per level back down.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelframe.functions.randomness import splitmix64
from modelframe.llm.ragged import find_sequence_indices, run_start_mask

FORWARD, BACKWARD = 1, -1


class GrammarLevel(NamedTuple):
    """One level of the derivation. Symbol i of the next level expands to ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    forms_blocks: bool


class Grammar:
    """Recompression grammar for a sequence of non-negative integers whose first and last symbols must be unique."""

    def __init__(self, text: np.ndarray) -> None:
        self.levels: list[GrammarLevel] = []
        self._n_symbols = int(text.max()) + 1
        symbols = text.astype(np.int64)
        while len(symbols) > 1:
            symbols = self._compress_pairs(self._compress_blocks(symbols))

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int = FORWARD
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct positions."""
        positions, stack = np.stack([first, second]), []
        for level in self.levels:
            matches = np.flatnonzero(np.equal(*level.symbols[positions]))
            if not len(matches):
                break
            parents, n_remaining, at_boundary = _locate_in_parents(
                level, positions[:, matches], direction
            )
            is_aligned = at_boundary.all(axis=0)
            n_skipped = np.where(is_aligned, 0, n_remaining.min(axis=0))
            positions[:, matches] += direction * n_skipped
            should_ascend = is_aligned | (n_remaining[0] == n_remaining[1])
            stack.append((level, positions, matches[should_ascend]))
            positions = (parents + direction * ~is_aligned)[:, should_ascend]
        # Invariant while descending: the symbols at each pair of positions differ, and everything before them matches.
        for level, level_positions, ascended_idx in reversed(stack):
            children = (
                level.bounds[positions]
                if direction == FORWARD
                else level.bounds[positions + 1] - 1
            )
            n_shared = (
                (level.bounds[positions + 1] - level.bounds[positions]).min(axis=0)
                if level.forms_blocks
                else 1
            )
            level_positions[:, ascended_idx] = (
                children + direction * n_shared * np.equal(*level.symbols[children])
            )
            positions = level_positions
        return np.abs(positions[0] - first)

    def _compress_blocks(self, symbols: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(np.append(run_start_mask(symbols), True))
        parents = symbols[offsets[:-1]]
        counts = np.diff(offsets)
        if len(blocks := np.flatnonzero(counts > 1)):
            parents[blocks] = self._new_symbols(parents[blocks], counts[blocks])
            self.levels.append(GrammarLevel(symbols, offsets, forms_blocks=True))
        return parents

    def _compress_pairs(self, symbols: np.ndarray) -> np.ndarray:
        """Merge left-right pairs. Sides are re-randomized per level, so about a quarter of adjacent pairs merge."""
        is_left = splitmix64(symbols, len(self.levels)).view(np.int64) < 0
        offsets = np.flatnonzero(
            np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
        )
        parents = symbols[offsets[:-1]]
        pairs = np.flatnonzero(np.diff(offsets) > 1)
        parents[pairs] = self._new_symbols(parents[pairs], symbols[offsets[pairs] + 1])
        self.levels.append(GrammarLevel(symbols, offsets, forms_blocks=False))
        return parents

    def _new_symbols(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Allocate a new symbol for each distinct rule, either (symbol, run length) or (left symbol, right symbol)."""
        rules = pa.array(heads << 32 | tails).dictionary_encode()
        first_id, self._n_symbols = self._n_symbols, self._n_symbols + len(
            rules.dictionary
        )
        return first_id + rules.indices.to_numpy().astype(np.int64)


def _locate_in_parents(
    level: GrammarLevel, positions: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's parent, the children remaining in ``direction`` (inclusive), and whether all remain."""
    parents = find_sequence_indices(level.bounds, positions)
    starts = level.bounds[parents]
    ends = level.bounds[parents + 1]
    n_remaining = ends - positions if direction == FORWARD else positions - starts + 1
    return parents, n_remaining, n_remaining == ends - starts
