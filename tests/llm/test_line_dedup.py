"""Tests for line deduplication with an edit-distance similarity join."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from modelframe.llm import edit_join, jobs
from modelframe.llm.edit_distance import banded_edit_distance
from modelframe.llm.line_dedup import dedup_lines, explain_near_duplicate_lines
from modelframe.llm.rows import select_keyed_texts
from tests.llm.brute_force import edit_distance, is_within_edit_distance, words
from tests.llm.corpus import assert_rows
from tests.support import to_spark


def apply_random_edits(rng, line, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_is_exact_up_to_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    left = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 5, 9, 80])))
        for _ in range(400)
    ]
    right = [apply_random_edits(rng, line, rng.randint(0, 9), "ab😀") for line in left]
    distance = banded_edit_distance(col("a"), col("b"), max_edits)
    expected = [min(edit_distance(a, b), max_edits + 1) for a, b in zip(left, right)]
    assert_rows(
        to_spark(spark, a=left, b=right).select("id", distance), enumerate(expected)
    )


@pytest.mark.parametrize(("max_edits", "bucket_lines"), [(1, 1024), (2, 2), (3, 1024)])
def test_edit_join_finds_all_near_duplicates_of_earlier_lines(
    corpus_of, max_edits, bucket_lines
):
    rng = random.Random(max_edits)
    alphabet = "abcdeé漢"
    bases = [
        "".join(rng.choices(alphabet, k=length))
        for length in (3, 5, 8, 12, 15, 16, 23, 24, 25, 32, 36, 48)
    ]
    lines = sorted(
        {
            apply_random_edits(rng, base, rng.randint(0, 6), alphabet)
            for base in bases
            for _ in range(30)
        }
        - {""}
    )
    rng.shuffle(lines)
    candidates = [
        (j, i, a, b)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if abs(len(a) - len(b)) <= max_edits
    ]
    true_matches = {
        (j, i, n)
        for j, i, a, b in candidates
        if (n := edit_distance(a, b)) <= max_edits
    }
    actual = explain_near_duplicate_lines(
        corpus_of(enumerate(lines)).docs, max_edits, bucket_lines
    )
    actual = list(
        map(tuple, actual.select("doc_id", "earlier_doc_id", "n_edits").collect())
    )
    assert len(actual) > 30 and true_matches.issuperset(actual)
    assert sorted(doc_id for doc_id, _, _ in actual) == sorted(
        {doc_id for doc_id, _, _ in true_matches}
    )


@pytest.mark.parametrize("field_chars", [1, 12], ids=["near copies", "template"])
def test_edit_join_scales_linearly_on_similar_lines(
    corpus_of, monkeypatch, field_chars
):
    comparison_counts = []
    original_candidates = edit_join._candidates
    original_verified = edit_join._verified

    def candidates_spy(entries_df, *args):
        comparison_counts.extend(
            count
            for _, count in entries_df.groupBy("bucket")
            .agg(F.count("*") * count_if("open"))
            .collect()
        )
        return original_candidates(entries_df, *args)

    def verified_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(edit_join, "_candidates", candidates_spy)
    monkeypatch.setattr(edit_join, "_verified", verified_spy)

    def count_comparisons(n_lines):
        comparison_counts.clear()
        lines = [
            f"Your order {chr(0x4E00 + i) * field_chars} has left our store"
            for i in range(n_lines)
        ]
        assert explain_near_duplicate_lines(
            corpus_of(enumerate(lines)).docs
        ).count() == (n_lines - 1 if field_chars == 1 else 0)
        return sum(comparison_counts)

    assert count_comparisons(4000) <= 4.4 * count_comparisons(1000)


def test_removes_later_exact_and_near_duplicate_lines(corpus_of, any_size):
    corpus = corpus_of(
        [
            (1, "All rights reserved 2020\nMenu\n\nMenu"),
            (2, "Menus\n \nAll rights reserved 2021\nA line of its very own"),
            (3, "Al rights reserved 2021!\nAll right reserved 2020"),
            (None, "A line of its very own\nLast"),
            (4, None),
            (5, ""),
        ]
    )
    expected = [
        (1, "All rights reserved 2020\nMenu\n", 3, 1, 0),
        (2, " \nA line of its very own", 3, 2, 2),
        (3, "", 2, 2, 2),
        (None, "Last", 2, 1, 0),
        (4, None, 0, 0, 0),
        (5, "", 0, 0, 0),
    ]
    assert_rows(corpus.run(jobs.line_dedup), expected)


def test_keeps_first_occurrence_of_each_line_on_edge_cases(odd):
    seen_lines, deduped_texts = set(), {}
    for row in select_keyed_texts(odd.docs).distinct().orderBy("key").collect():
        kept_lines = []
        for line in row.text.split("\n"):
            if not words(line) or not any(
                is_within_edit_distance(line, seen_line, 2) for seen_line in seen_lines
            ):
                kept_lines.append(line)
            if words(line):
                seen_lines.add(line)
        deduped_texts[row.doc_id, row.text] = "\n".join(kept_lines)
    expected = [
        (doc_id, text and deduped_texts[doc_id, text], "line")
        for doc_id, text in odd.rows
    ]
    assert_rows(
        dedup_lines(odd.docs).select("doc_id", "document.text", "document.line"),
        expected,
    )
