"""Tests for recompression and periodic run detection. All repetitive texts are synthetic."""

import random
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelframe.llm import jobs
from modelframe.llm.periodic_runs import collapse_periodic_runs
from modelframe.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.brute_force import remove_runs, periodic_runs, sha256, utf8, words
from tests.llm.corpus import assert_rows

REPEAT_UNITS = st.lists(st.integers(0, 2), min_size=1, max_size=4)
PERIODIC_SEGMENTS = st.lists(
    st.tuples(REPEAT_UNITS, st.integers(1, 5)), min_size=1, max_size=6
)


def make_repetitive_words(rng, depth):
    """Generate a list of words with nested, overlapping and truncated repeats."""
    if depth == 0:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 3))
    unit = make_repetitive_words(rng, depth - 1)
    return (unit * 7)[: rng.randint(len(unit), 6 * len(unit))] + make_repetitive_words(
        rng, rng.randrange(depth)
    )


@settings(deadline=None)
@given(PERIODIC_SEGMENTS, st.sampled_from([FORWARD, BACKWARD]))
def test_longest_common_extensions_match_brute_force(segments, direction):
    text = [8, *(symbol for unit, count in segments for symbol in unit * count), 9]
    first, second = np.triu_indices(len(text), 1)
    alignments = (
        zip(text[a::direction], text[b::direction]) for a, b in zip(first, second)
    )
    expected = [
        len(list(takewhile(lambda pair: pair[0] == pair[1], alignment)))
        for alignment in alignments
    ]
    assert (
        Grammar(np.array(text)).extensions(first, second, direction).tolist()
        == expected
    )


def test_periodic_text_has_small_shallow_grammar():
    levels = Grammar(np.r_[100, np.tile(np.arange(7), 20_000), 101]).levels
    assert (
        len(levels) < 100
        and len(np.unique(np.concatenate([level.symbols for level in levels]))) < 60
    )


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (2, 1), (3, 20)])
def test_runs_match_brute_force(corpus_of, tiny_batches, min_repeats, min_words):
    rng = random.Random(min_repeats)
    texts = [make_repetitive_words(rng, rng.randint(0, 4)) for _ in range(150)]
    actual = collapse_periodic_runs(
        corpus_of(enumerate(map(" ".join, texts))).docs, min_repeats, min_words
    ).collect()
    assert len(actual) == len(texts) and sum(len(row.runs) for row in actual) > 200
    for row in actual:
        runs = periodic_runs(texts[row.doc_id], min_repeats, min_words)
        assert list(map(tuple, row.runs)) == runs
        assert words(row.text) == remove_runs(texts[row.doc_id], runs)
        assert row.n_words - row.n_removed == len(words(row.text))


def test_collapse_preserves_surrounding_whitespace_and_document_boundaries(corpus_of):
    rows = [
        (1, " so\tno no\nno  no no no end\n"),
        (2, "x x x"),
        (3, "x x x"),
        (4, "\ny y y y y y"),
        (5, None),
        (6, ""),
    ]
    collapsed_df = collapse_periodic_runs(corpus_of(rows).docs.coalesce(1))
    expected = dict(rows) | {1: " so\tno end\n", 4: "\ny "}
    result_df = collapsed_df.select("doc_id", "document.text", "document.start")
    assert_rows(result_df, [(*row, "start") for row in expected.items()])


def test_long_single_word_repetition_is_one_run(corpus_of):
    (row,) = collapse_periodic_runs(corpus_of([(1, "ha " * 400_000)]).docs).collect()
    assert (row.runs, row.text) == ([(0, 400_000, 1)], "ha ")


def test_report_matches_brute_force_on_edge_cases(odd):
    expected = []
    for doc_id, text in odd.rows:
        runs = periodic_runs(words(text))
        top_run = max(runs, key=lambda run: run[1] / run[2], default=(None,) * 3)
        serialized_runs = "".join(
            f"{start},{length},{period}\n" for start, length, period in runs
        )
        digests = sha256(utf8(serialized_runs)), sha256(
            utf8(" ".join(remove_runs(words(text), runs)))
        )
        expected.append(
            (
                doc_id,
                len(runs),
                *top_run,
                top_run[1] and 1000 * top_run[1] // top_run[2],
                *digests,
            )
        )
    assert_rows(odd.run(jobs.periodic_runs).drop("n_words", "n_removed"), expected)
