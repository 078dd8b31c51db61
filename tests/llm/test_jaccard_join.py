"""Tests for parity sketches and the Jaccard similarity join built on them."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from modelframe.llm import jaccard_join, jobs
from modelframe.llm.jaccard_join import drop_similar_documents, find_similar_groups
from modelframe.llm.parity_sketch import SimilarityConfig, sketch_texts
from tests.llm.brute_force import jaccard_groups, shingle_set, words
from tests.llm.corpus import assert_rows, prose


def make_near_duplicate_texts(seed):
    """Generate texts of varying length by randomly editing earlier ones, so pairs fall on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for n_words in (2, 5, 9, 19, 34, 66, 70, 130, 260):
        variants = [words(prose(f"{seed}/{n_words}", n_words))]
        for _ in range(17):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + n_words // 40)):
                position = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
                tokens[position : position + rng.randint(0, 2)] = words(
                    prose(rng.random(), rng.randint(0, 2))
                )
            variants.append(tokens)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.fixture
def compared(monkeypatch):
    """Record the tile row count and candidate pair count for each round."""
    round_counts = []
    original = jaccard_join._close_pairs

    def close_pairs_spy(tiles, *args, **kwargs):
        pairs_df = original(tiles, *args, **kwargs)
        round_counts.append((tiles.count(), pairs_df.count()))
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_close_pairs", close_pairs_spy)
    return round_counts


def test_sketches_lower_bound_symmetric_difference_and_similar_sets_share_parts():
    texts = [*make_near_duplicate_texts(0), "echo " * 50, ""]
    sketches = {}
    for row_indices, columns in sketch_texts(
        pa.array(texts), SimilarityConfig(3, Fraction(7, 10))
    ):
        for index, row in zip(row_indices, pa.table(columns).to_pylist()):
            sketches.setdefault(index, {})[row["band"]] = row
    shingle_sets = [shingle_set(text, 3) for text in texts]
    assert all(
        row["n_shingles"] == len(shingle_sets[index])
        for index, bands in sketches.items()
        for row in bands.values()
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        sketch_pairs = [
            (sketches[i][band], sketches[j][band])
            for band in sketches[i].keys() & sketches[j].keys()
        ]
        for x, y in sketch_pairs:
            assert (
                int.from_bytes(x["sketch"]) ^ int.from_bytes(y["sketch"])
            ).bit_count() <= len(a ^ b)
        if a and 10 * len(a & b) >= 7 * len(a | b):
            assert any(
                len(set(x["parts"]) & set(y["parts"])) > max(x["n_spare"], y["n_spare"])
                for x, y in sketch_pairs
            )


@pytest.mark.parametrize(
    ("width", "percent", "tile_rows"),
    [(4, 85, 3), (5, 80, 1024), (2, 40, 5), (1, 100, 1024)],
)
def test_groups_match_brute_force(corpus_of, monkeypatch, width, percent, tile_rows):
    monkeypatch.setattr(jaccard_join, "_QUOTA_GROWTH", 2)
    corpus = corpus_of(enumerate(make_near_duplicate_texts(width)))
    result = find_similar_groups(corpus.docs, width, percent / 100, tile_rows)
    assert_rows(result, jaccard_groups(corpus.rows, width, percent))


def test_groups_match_brute_force_on_edge_cases(odd, any_size):
    assert_rows(odd.run(jobs.ngram_jaccard_join), jaccard_groups(odd.rows, 4, 85))


def test_deduplicates_pair_exactly_at_threshold(corpus_of):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 17)),
        (2, make_text("A", 20)),
        (3, make_text("b", 84)),
        (4, make_text("b", 99)),
        (5, None),
        (6, None),
    ]
    assert_rows(
        drop_similar_documents(corpus_of(rows).docs, 4, 0.85).select("doc_id", "text"),
        rows[:1] + rows[2:],
    )


def test_large_near_duplicate_group_scales_linearly(corpus_of, compared):
    rows = [(doc_id, f"{prose('page', 120)} visitor{doc_id}") for doc_id in range(2000)]
    result = find_similar_groups(corpus_of(rows).docs, 4, 0.85, tile_rows=50)
    assert_rows(result.select("component_id", "group_size").distinct(), [(0, 2000)])
    assert all(total < 4 * len(rows) for total in map(sum, zip(*compared)))


def test_shared_boilerplate_produces_few_candidates(corpus_of, compared):
    rows = [
        (doc_id, f"{prose('footer', 70)} {prose(doc_id, 70)}") for doc_id in range(600)
    ]
    assert (
        find_similar_groups(corpus_of(rows).docs, 4, 0.85)
        .filter("group_size > 1")
        .isEmpty()
    )
    assert sum(n_rows for n_rows, _ in compared) < 60
