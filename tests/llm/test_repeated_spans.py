"""Tests for repeated span removal with suffix arrays and de Bruijn graphs."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from modelframe.llm import jobs, sql
from modelframe.llm.anchors import find_anchor_runs
from modelframe.llm.column_bwt import START_SYMBOL, iter_sorted_suffixes
from modelframe.llm.ragged import lengths_to_offsets, find_sequence_indices, iter_slices
from modelframe.llm.substring_dedup import (
    find_candidate_walks,
    build_compacted_paths,
    build_edges,
    find_junctions,
    remove_repeated_spans,
    find_repeated_spans,
)
from modelframe.llm.suffix_dedup import mark_duplicate_windows, remove_repeated_bytes
from tests.llm.brute_force import duplicate_span_masks, sha256, utf8, words
from tests.llm.corpus import assert_rows, prose


def without_repeats(sequences, window):
    """Deduplicate by brute force, yielding each row's ID, original length, kept symbols and removed span count."""
    for (doc_id, sequence), mask in zip(
        sequences, duplicate_span_masks(sequences, window)
    ):
        kept = [
            symbol for symbol, is_duplicate in zip(sequence, mask) if not is_duplicate
        ]
        yield doc_id, len(sequence), kept, sum(
            is_duplicate for is_duplicate, _ in groupby(mask)
        )


def make_repetitive_rows(separator):
    """Generate rows over a two-symbol alphabet, so windows frequently repeat, branch and form cycles."""
    rng = random.Random(1)
    return [
        (i // 2 * 3, separator.join(rng.choices("ab", k=rng.randint(0, 70))))
        for i in range(40)
    ]


@pytest.mark.parametrize(
    ("n_strings", "longest"), [(0, 0), (1, 0), (25, 9), (300, 4), (5, 300)]
)
def test_column_bwt_sorts_all_suffixes(n_strings, longest, tmp_path):
    rng = random.Random(n_strings)
    strings = [
        bytes(rng.choices(b"\x00abb", k=rng.randint(0, longest)))
        for _ in range(n_strings)
    ] * 2
    start_columns = [rng.randint(0, 3) for _ in range(n_strings)] * 2
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    segments = iter_sorted_suffixes(
        data, offsets, np.array(start_columns, np.int64), tmp_path.as_uri()
    )
    actual = [(column, *row) for column, segment in segments for row in zip(*segment)]

    suffixes = sorted(
        (start_columns[string_id] + i, s[i:], string_id, i)
        for string_id, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    expected = []
    for (column, suffix, string_id, i), prev in zip(suffixes, [(None, b""), *suffixes]):
        lcp = (
            max(n for n in range(len(prev[1]) + 1) if suffix[:n] == prev[1][:n])
            if column == prev[0]
            else 0
        )
        expected.append(
            (column, strings[string_id][i - 1] if i else START_SYMBOL, lcp, string_id)
        )
    assert actual == expected
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "passage",
    [prose("shared", 400), "ab" * 200, "x" * 300],
    ids=["prose", "periodic", "run"],
)
def test_lcp_alone_finds_all_windows_of_long_duplicate(passage, tmp_path):
    texts = [utf8(f"<{passage}>"), utf8(f"0123456[{passage}]")]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = find_anchor_runs(np.frombuffer(data, np.uint8), offsets, 50)
    chunks = pa.array(
        iter_slices(data, runs.start, runs.start + runs.n_windows + 49), pa.binary()
    )
    masks = mark_duplicate_windows(
        chunks,
        runs.lead,
        find_sequence_indices(offsets, runs.start),
        50,
        tmp_path.as_uri(),
    )

    actual = [
        start + bit
        for start, mask in zip(runs.start, masks.tolist())
        for bit in range(32)
        if mask >> bit & 1
    ]
    assert actual == list(range(offsets[1] + 8, offsets[2] - 50))


def test_byte_dedup_matches_brute_force_on_edge_cases(odd):
    expected = without_repeats([(doc_id, utf8(text)) for doc_id, text in odd.rows], 50)
    assert_rows(
        odd.run(jobs.suffix_array_dedup),
        [
            (doc_id, size, size - len(kept), n_spans, sha256(bytes(kept)))
            for doc_id, size, kept, n_spans in expected
        ],
    )


@pytest.mark.parametrize(("window", "crowded_runs"), [(1, 1000), (9, 1000), (12, 3)])
def test_byte_dedup_is_independent_of_blocks_and_skew_threshold(
    corpus_of, window, crowded_runs
):
    corpus = corpus_of(make_repetitive_rows(""))
    expected = without_repeats(
        [(doc_id, utf8(text)) for doc_id, text in corpus.rows], window
    )
    result_df = remove_repeated_bytes(corpus.docs, window, 64, crowded_runs)
    assert_rows(
        result_df.selectExpr("doc_id", "kept", "size(spans)"),
        [(i, bytes(k), n) for i, _, k, n in expected],
    )


def test_byte_dedup_handles_wide_windows_with_chunked_runs(corpus_of):
    passage = prose("shared", 200)
    corpus = corpus_of([(i, f"{'<[({'[i] * (1 + 7 * i)}{passage}") for i in range(4)])
    result_df = remove_repeated_bytes(corpus.docs, 300).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows(result_df, [(i, 1 + 7 * i, len(utf8(passage))) for i in (1, 2, 3)])


def test_byte_matches_never_cross_document_boundaries(corpus_of):
    corpus = corpus_of([(1, "abcd"), (1, "efgh"), (2, "cdefghab"), (3, "--abcdefgh")])
    result_df = remove_repeated_bytes(corpus.docs, 4).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows(result_df, [(2, 2, 4), (3, 2, 8)])


def test_substring_dedup_matches_brute_force_on_edge_cases(odd, any_size):
    expected = without_repeats(
        [(doc_id, tuple(words(text))) for doc_id, text in odd.rows], 13
    )
    assert_rows(
        odd.run(jobs.substring_dedup),
        [
            (doc_id, size, size - len(kept), sha256(utf8(" ".join(kept))))
            for doc_id, size, kept, _ in expected
        ],
    )


@pytest.mark.parametrize("window", [1, 9])
def test_substring_dedup_handles_highly_branched_graph(corpus_of, window):
    corpus = corpus_of(make_repetitive_rows(" "))
    expected = without_repeats(
        [(doc_id, tuple(words(text))) for doc_id, text in corpus.rows], window
    )
    result_df = remove_repeated_spans(corpus.docs, window, block_bytes=128).selectExpr(
        "doc_id", "trim(text)", "n_removed"
    )
    assert_rows(
        result_df,
        [
            (doc_id, " ".join(kept), size - len(kept))
            for doc_id, size, kept, _ in expected
        ],
    )


def test_long_passage_compacts_into_single_path(corpus_of):
    passage = prose("shared", 500)
    corpus = corpus_of([(4, f"x {passage} y"), (9, f"\tone  two\n{passage}\nthree\n")])
    assert_rows(find_repeated_spans(corpus.docs).drop("key"), [(9, 2, 500, 4)])
    cleaned_df = remove_repeated_spans(corpus.docs).select("doc_id", "text")
    assert_rows(cleaned_df, [corpus.rows[0], (9, "\tone  two\nthree\n")])


def test_junction_splits_all_walks_into_consistent_paths(corpus_of, any_size):
    prefix, left, right = (
        " ".join(f"{name}{i}" for i in range(size))
        for name, size in zip("slr", (40, 30, 20))
    )
    corpus = corpus_of(
        [
            (1, f"{prefix} {left}"),
            (2, f"{prefix} {left}"),
            (3, f"{prefix} {right}"),
            (4, f"{prefix} {right}"),
        ]
    )
    walks_df = find_candidate_walks(corpus.docs, 13)
    edges_df = build_edges(walks_df, 13)
    junctions_df = find_junctions(edges_df)
    assert_rows(
        junctions_df.drop("edge"),
        [(4, True, False), (4, False, True), (2, False, True), (2, False, True)],
    )

    paths_df = build_compacted_paths(walks_df, edges_df, junctions_df, 13).selectExpr(
        "rank", "start", "n_words", "lower(hex(digest))"
    )
    expected = [
        (doc_id, start, len(path_words), sha256(utf8(" ".join(path_words))))
        for doc_id, text in corpus.rows
        for start, path_words in [(0, words(text)[:40]), (28, words(text)[28:])]
    ]
    assert_rows(paths_df, expected)


def test_substring_dedup_matches_sql(tables):
    tables.assert_matches(jobs.substring_dedup, sql.SUBSTRING_DEDUP_SQL)
