"""Word-level substring deduplication across documents, using a compacted de Bruijn graph.

Each window of k words is an edge, and a contiguous range of a document is a walk. Grouping by edge identifies the
junctions: repeated edges whose occurrences differ in the preceding or following word. Joining the junctions back to
the occurrences splits the walks into the graph's nonbranching paths, regardless of their length, as in Minkin, Pham
and Medvedev (2017). All occurrences of an edge then belong to occurrences of the same path, so a repeated passage is
compared once as a span instead of once per window.

Edges are represented only by hashes. Each occurrence of a path is read back from its source offsets, and two
occurrences are treated as equal only if the SHA-256 digests of their words match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_insert,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline_outer,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from modelframe.llm import anchors
from modelframe.llm.blocks import DocumentBlock, BlockedCorpus
from modelframe.llm.ragged import (
    lengths_to_offsets,
    hash_strings,
    find_sequence_indices,
    concat_ranges,
    run_start_mask,
    split_on_whitespace,
    rebatch_by_text_size,
)
from modelframe.llm.rows import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    rank_to_id,
    select_keyed_rows,
    bind_once,
    to_valid_utf8,
)
from modelframe.operators.joins import lookup
from modelframe.runtime import materialize_and_release

_WALKS_SCHEMA = "walk long, rank long, text_hash long, start long, text string"
_EDGES_SCHEMA = "walk long, offset long, edge long, before long, after long"
_BATCH_BYTES = 1 << 20
# Sentinel for the missing neighboring word at the start or end of a walk.
_NO_WORD_HASH = 0


def find_repeated_spans(
    docs: DataFrame, window: int = 13, block_bytes: int | None = None
) -> DataFrame:
    """Find every occurrence of a compacted path that also appears in a document with a smaller id.

    Returns the row's ``key`` and ``doc_id``, the span's ``start`` (word offset) and ``n_words``, and
    ``first_doc_id``. Consecutive paths overlap by ``window - 1`` words. ``block_bytes`` limits the text size per task
    and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    walks = materialize_and_release(find_candidate_walks(docs, window, block_bytes))
    edges = build_edges(walks, window)
    spans = materialize_and_release(
        build_compacted_paths(
            walks, edges, materialize_and_release(find_junctions(edges)), window
        )
    )
    path_stats = spans.groupBy("digest").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("n_spans")
    )
    return (
        lookup(spans, path_stats.filter("n_spans > 1"), ["digest"], frequency="n_spans")
        .filter("rank > first_rank")
        .select(
            struct("rank", "text_hash").alias("key"),
            rank_to_id(col("rank")).alias("doc_id"),
            "start",
            "n_words",
            col("first_rank").alias("first_doc_id"),
        )
    )


def find_candidate_walks(
    docs: DataFrame, window: int, block_bytes: int | None = None
) -> DataFrame:
    """Find the maximal runs of windows with repeated anchors. Only these windows can occur in two documents.

    Returns a unique ``walk`` id, the row's ``rank`` and ``text_hash``, the walk's ``start`` (word offset) and its
    ``text``, with words joined by single spaces.
    """

    def build_requests(block: DocumentBlock) -> tuple[np.ndarray, pa.Array]:
        words, bounds = split_on_whitespace(block.texts)
        return anchors.build_anchor_requests(
            anchors.find_anchor_runs(_hash_words(words), bounds, window)
        )

    corpus_with_counts = BlockedCorpus.of(docs, block_bytes).join(
        anchors.ANCHOR_TOPIC, build_requests, anchors.add_up_sightings
    )
    return corpus_with_counts.map(
        lambda block: _extract_block_walks(block, window), _WALKS_SCHEMA
    )


def build_edges(walks: DataFrame, window: int) -> DataFrame:
    """Return one row per window with its ``walk``, ``offset``, hash (``edge``) and the hashes of its adjacent words."""
    return walks.select("walk", "text").mapInArrow(
        lambda batches: _generate_edge_batches(batches, window), _EDGES_SCHEMA
    )


def find_junctions(edges: DataFrame) -> DataFrame:
    """Return each repeated ``edge`` that ``opens`` or ``closes`` a nonbranching path, with its ``n_occurrences``."""

    def is_path_boundary(neighbor_col: str) -> Column:
        return (F.min(neighbor_col) != F.max(neighbor_col)) | (
            F.min(neighbor_col) == _NO_WORD_HASH
        )

    return (
        edges.groupBy("edge")
        .agg(
            F.count("*").alias("n_occurrences"),
            is_path_boundary("before").alias("opens"),
            is_path_boundary("after").alias("closes"),
        )
        .filter("n_occurrences > 1 AND (opens OR closes)")
    )


def build_compacted_paths(
    walks: DataFrame, edges: DataFrame, junctions: DataFrame, window: int
) -> DataFrame:
    """Return the walk segments between junctions: ``rank``, ``text_hash``, ``start``, ``n_words`` and ``digest``."""
    split_points = (
        lookup(
            edges.select("walk", "offset", "edge"),
            junctions,
            ["edge"],
            frequency="n_occurrences",
        )
        .filter("opens OR closes")
        .selectExpr(
            "walk",
            "explode(array(IF(opens, offset, NULL), IF(closes, offset + 1, NULL))) AS cut",
        )
        .groupBy("walk")
        .agg(sort_array(collect_set("cut")).alias("cuts"))
    )

    def split_into_paths(words: Column) -> Column:
        def build_path(start_offset: Column, end_offset: Column) -> Column:
            n_words = end_offset - start_offset + window - 1
            path_text = array_join(
                F.slice(words, (start_offset + 1).cast("int"), n_words.cast("int")), " "
            )
            start = col("start") + start_offset
            digest = unhex(sha2(path_text, 256))
            return struct(
                start.alias("start"), n_words.alias("n_words"), digest.alias("digest")
            )

        n_paths = size("cuts") - 1
        return zip_with(
            F.slice("cuts", 1, n_paths), F.slice("cuts", 2, n_paths), build_path
        )

    # Use inline_outer so the optimizer does not evaluate the paths a second time to filter out empty arrays.
    return walks.join(split_points, "walk").select(
        "rank",
        "text_hash",
        inline_outer(bind_once(split("text", " "), split_into_paths)),
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, block_bytes: int | None = None
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Returns, per row, ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and ``document``
    (the input row with the remaining text). A word is removed with its trailing whitespace; all other whitespace is
    preserved. Windows are matched against the original input. Duplicates within a document, or between rows with the
    same id or a null id, are kept. Null, empty and short texts are unchanged, other columns are passed through, and
    empty input produces empty output.
    """
    span = struct("start", (col("start") + col("n_words")).alias("end"))
    spans = find_repeated_spans(docs, window, block_bytes)
    spans = spans.groupBy("key").agg(sort_array(collect_set(span)).alias("cuts"))
    original_text = col("document.text")
    removed_spans = col("cuts")
    previous_ends = array_insert(removed_spans["end"], 1, lit(0).cast("long"))
    newly_covered = zip_with(
        removed_spans,
        previous_ends,
        lambda current, prev_end: current["end"] - greatest(current["start"], prev_end),
    )
    n_removed = aggregate(
        array_compact(newly_covered), lit(0).cast("long"), lambda acc, n: acc + n
    )
    remaining_text = when(removed_spans.isNull(), original_text).otherwise(
        _keep_word_ranges(
            to_valid_utf8(original_text), previous_ends, removed_spans["start"]
        )
    )
    return (
        select_keyed_rows(docs)
        .join(spans, "key", "left")
        .withColumns({"text": remaining_text, "n_removed": coalesce(n_removed, lit(0))})
        .select(
            col("document.doc_id").cast("long").alias("doc_id"),
            "text",
            (
                regexp_count(to_valid_utf8(col("text")), lit(WORD_PATTERN))
                + col("n_removed")
            ).alias("n_words"),
            "n_removed",
            col("document").withField("text", col("text")).alias("document"),
        )
    )


def _keep_word_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Keep the leading whitespace and the words in each ``[start, end)`` range; a missing end means end of text."""

    def concat_word_ranges(words: Column) -> Column:
        def slice_words(start: Column, end: Column) -> Column:
            count = greatest(coalesce(end, size(words)) - start, lit(0))
            return array_join(
                F.slice(words, (start + 1).cast("int"), count.cast("int")), ""
            )

        return array_join(zip_with(starts, ends, slice_words), "")

    words_with_whitespace = regexp_extract_all(
        text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return concat(
        regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
        bind_once(words_with_whitespace, concat_word_ranges),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def _extract_block_walks(block: DocumentBlock, window: int) -> pa.Table:
    words, bounds = split_on_whitespace(block.texts)
    runs, _ = anchors.find_shared_runs(
        block, anchors.find_anchor_runs(_hash_words(words), bounds, window)
    )
    run_ends = runs.start + runs.n_windows
    is_walk_start = run_start_mask(find_sequence_indices(bounds, runs.start))
    is_walk_start[1:] |= runs.start[1:] > run_ends[:-1]
    starts = runs.start[is_walk_start]
    lengths = run_ends[np.roll(is_walk_start, -1)] + window - 1 - starts
    walk_words = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32),
        words.take(concat_ranges(starts, lengths)),
    )
    doc_indices = find_sequence_indices(bounds, starts)
    return pa.table(
        {
            "walk": (block.number << 32) + np.arange(len(starts)),
            "rank": block.ranks[doc_indices],
            "text_hash": block.text_hashes[doc_indices],
            "start": starts - bounds[doc_indices],
            "text": pc.binary_join(walk_words, " "),
        }
    )


def _generate_edge_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        words, bounds = split_on_whitespace(batch["text"])
        word_hashes = _hash_words(words).view(np.int64)
        n_edges = np.diff(bounds) - window + 1
        walk_indices = np.repeat(np.arange(len(n_edges)), n_edges)
        offsets = concat_ranges(0, n_edges)
        positions = bounds[walk_indices] + offsets
        yield pa.record_batch(
            {
                "walk": batch["walk"].take(walk_indices),
                "offset": offsets,
                "edge": anchors.hash_windows(word_hashes, window).view(np.int64)[
                    positions
                ],
                "before": np.where(
                    offsets > 0, word_hashes[positions - 1], _NO_WORD_HASH
                ),
                "after": np.where(
                    offsets + 1 < n_edges[walk_indices],
                    word_hashes.take(positions + window, mode="clip"),
                    _NO_WORD_HASH,
                ),
            }
        )
