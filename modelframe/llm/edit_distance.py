"""Edit distance bounded by a small threshold, implemented as a Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    getbit,
    least,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from modelframe.llm.rows import bind_once

MAX_EDITS = 30


def to_code_points(text: Column) -> Column:
    """Convert a string to an array of Unicode code points."""
    return transform(
        F.slice(split(text, ""), 1, length(text)), lambda char: F.ascii(char)
    )


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö 2003). The band's ``2 * max_edits + 1`` cells in a
    column of the distance matrix are encoded as two bit vectors, holding the positive and negative vertical deltas
    between adjacent rows. Each character of ``right`` updates all cells at once.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}.")
    band_width = 2 * max_edits + 1
    band_mask = _long_literal((1 << band_width) - 1)
    above_first_row_mask = _long_literal((1 << max_edits) - 1)

    def compute_distance(a: Column, b: Column) -> Column:
        length_diff = size(a) - size(b)

        def build_match_mask(char: Column, j: Column) -> Column:
            matches = [
                get(a, j + (bit - max_edits)) == char for bit in range(band_width)
            ]
            return sum(
                when(is_match, _long_literal(1 << bit)).otherwise(0)
                for bit, is_match in enumerate(matches)
            )

        def advance(state: Column, match_mask: Column) -> Column:
            vertical_pos = state["rises"]
            vertical_neg = state["falls"]

            def build_next_state(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(band_mask)
                )
                shifted_diagonal = shiftright(diagonal_zero, 1)
                return _state_struct(
                    diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                        shifted_diagonal.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                    ),
                    shifted_diagonal.bitwiseAND(horizontal_pos),
                    state["edits"] + 1 - getbit(diagonal_zero, length_diff + max_edits),
                )

            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return bind_once(
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask),
                build_next_state,
            )

        final_state = aggregate(
            transform(b, build_match_mask),
            _state_struct(
                band_mask.bitwiseXOR(above_first_row_mask),
                above_first_row_mask,
                F.abs(length_diff),
            ),
            lambda state, match_mask: when(state["edits"] > max_edits, state).otherwise(
                advance(state, match_mask)
            ),
        )
        return least(final_state["edits"], lit(max_edits + 1))

    return bind_once(
        to_code_points(left),
        lambda a: bind_once(to_code_points(right), lambda b: compute_distance(a, b)),
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _state_struct(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
    return struct(
        vertical_pos.alias("rises"), vertical_neg.alias("falls"), edits.alias("edits")
    )
