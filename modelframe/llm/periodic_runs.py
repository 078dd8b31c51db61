"""Detect and collapse consecutive word-for-word repeats, as found in broken web pages and generated text.

In a run of period q, every word except the last q equals the word q positions later. These matches form a contiguous
span with a known minimum length, so sampling at that stride hits every run. All periods together need about n log n
sample points, and each is extended exactly in both directions by longest common extension (LCE) queries on a grammar
of the text. Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from modelframe.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    run_start_mask,
    split_on_whitespace,
    rebatch_by_text_size,
    to_binary,
)
from modelframe.llm.recompression import BACKWARD, Grammar
from modelframe.llm.rows import to_valid_utf8
from modelframe.runtime import ship_package

_BATCH_BYTES = 1 << 20
_POINTS_PER_STEP = 1 << 20
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_removed long, text string"


class _PeriodicRuns(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each periodic run to its first period.

    A run is a maximal span of words with smallest period q and a length of at least ``min_words`` and
    ``min_repeats * q`` words. Runs may overlap or nest. A word is removed, along with its trailing whitespace, if it
    falls after the first period of any run that contains it.

    Returns one row per input row with ``doc_id``, ``n_words``, ``runs`` (zero-based ``start``, ``length`` and
    ``period``, sorted by start and then period), ``n_removed``, the cleaned ``text``, and ``document`` (the input row
    with the cleaned text). Texts without runs, including null and empty texts, are unchanged. IDs do not affect the
    result, duplicate rows are preserved, other columns are passed through, and empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")
    ship_package(docs.sparkSession)
    collapse = partial(_collapse_batch, min_repeats=min_repeats, min_words=min_words)

    @arrow_udf(_RESULT_SCHEMA)
    def collapse_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays([collapse(batch["text"]) for batch in batches])

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it once per struct field.
    result = collapse_udf.asNondeterministic()(to_valid_utf8(col("text")))
    text = coalesce("found.text", col("document.text").cast("string"))
    return docs.select(struct("*").alias("document"), result.alias("found")).select(
        col("document.doc_id").cast("long").alias("doc_id"),
        "found.n_words",
        "found.runs",
        "found.n_removed",
        text.alias("text"),
        col("document").withField("text", text).alias("document"),
    )


def _collapse_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.StructArray:
    """Return the runs and cleaned text for each text in a batch. The cleaned text is null if there are no runs."""
    words, offsets = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    # Insert unique separators before, between and after the texts so that one grammar covers the whole batch.
    separators = len(encoded.dictionary) + np.arange(len(offsets))
    symbols = np.insert(encoded.indices.to_numpy(), offsets, separators)
    text_starts = offsets + np.arange(1, len(offsets) + 1)
    start, length, period = _find_periodic_runs(
        symbols, text_starts[:-1], np.diff(offsets), min_repeats, min_words
    )

    run_offsets = np.searchsorted(start, text_starts)
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    start = start - text_starts[doc_idx]
    start_counts, end_counts = (
        np.bincount(offsets[doc_idx] + start + shift, minlength=len(words) + 1)
        for shift in (period, length)
    )
    remove_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = np.diff(lengths_to_offsets(remove_mask)[offsets])
    is_changed = n_removed > 0
    cleaned_texts = _remove_words(
        texts.filter(is_changed), remove_mask[np.repeat(is_changed, np.diff(offsets))]
    )
    runs = pa.StructArray.from_arrays([start, length, period], _PeriodicRuns._fields)
    columns = {
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
        "n_removed": n_removed,
        "text": cleaned_texts.take(
            pa.array(np.cumsum(is_changed) - 1, mask=~is_changed)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_periodic_runs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    sizes: np.ndarray,
    min_repeats: int,
    min_words: int,
) -> _PeriodicRuns:
    """Find the runs in the texts beginning at ``text_starts``, sorted by start index in ``symbols`` and then period."""
    grammar = Grammar(symbols)
    chunks = [np.empty((3, 0), np.int64)]
    for point, period in _iter_sample_points(
        text_starts, sizes, min_repeats, min_words
    ):
        matches = np.flatnonzero(symbols[point] == symbols[point + period])
        point, period = point[matches], period[matches]
        backward_lce = grammar.extensions(point - 1, point + period - 1, BACKWARD)
        length = backward_lce + grammar.extensions(point, point + period) + period
        long_enough = length >= np.maximum(min_words, min_repeats * period)
        chunks.append(np.stack([point - backward_lce, length, period])[:, long_enough])
    runs = np.hstack(chunks)
    # Deduplicate: a run is also detected at multiples of its period, with the same span (Fine and Wilf 1965).
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]
    return _PeriodicRuns(*runs[:, np.lexsort((runs[2], runs[0]))])


def _iter_sample_points(
    text_starts: np.ndarray, sizes: np.ndarray, min_repeats: int, min_words: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of sample points and their periods, such that every run is sampled at its own period."""
    n_periods = sizes // min_repeats
    period = concat_ranges(1, n_periods)
    text_start = np.repeat(text_starts, n_periods)
    stride = np.maximum(min_words, min_repeats * period) - period
    counts = (np.repeat(sizes, n_periods) - period) // stride
    for batch_slice in _iter_batch_slices(counts):
        batch_starts, batch_strides, batch_periods = (
            np.repeat(x[batch_slice], counts[batch_slice])
            for x in (text_start, stride, period)
        )
        yield batch_starts + concat_ranges(
            1, counts[batch_slice]
        ) * batch_strides - 1, batch_periods


def _iter_batch_slices(counts: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(counts)[:-1] // _POINTS_PER_STEP)
    )
    return map(slice, starts, [*starts[1:], len(counts)])


def _remove_words(texts: pa.Array, remove_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in ``remove_mask``, along with their trailing whitespace."""
    data, offsets = from_binary(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_segment_start = in_word & run_start_mask(in_word)
    is_segment_start[offsets[:-1]] = True
    # Each segment is either a word with its trailing whitespace or a text's leading whitespace.
    starts = np.flatnonzero(is_segment_start)
    keep_segment = np.ones(len(starts), bool)
    keep_segment[in_word[starts]] = ~remove_mask
    keep_byte = np.repeat(keep_segment, np.diff(starts, append=len(data)))
    return to_binary(data[keep_byte], lengths_to_offsets(keep_byte)[offsets]).view(
        pa.string()
    )
