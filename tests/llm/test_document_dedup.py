"""Tests for document-level exact and near deduplication."""

import random
from collections import Counter, defaultdict

import pytest

from modelframe.llm import jobs, sql
from modelframe.llm.components import find_connected_components
from modelframe.llm.exact_dedup import drop_exact_duplicates, fold_case_and_space
from modelframe.llm.simhash import find_hamming_edges
from tests.llm.brute_force import connected_components, fingerprint, rank, sha256, utf8
from tests.llm.corpus import assert_rows
from tests.support import to_spark


def test_exact_duplicates_are_grouped_across_partitions_and_batches(
    odd, any_size, tiny_batches
):
    ids_by_content = defaultdict(list)
    for doc_id, text in odd.rows:
        ids_by_content[utf8(text)].append(doc_id)
    expected = []
    for content, ids in ids_by_content.items():
        ids = sorted(ids, key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        expected += [
            (doc_id, ids[0], len(ids), index == 0, sha256(content))
            for index, doc_id in enumerate(ids)
        ]
    assert_rows(odd.run(jobs.exact_dedup), expected)


def test_normalized_dedup_keeps_smallest_id(corpus_of):
    corpus = corpus_of(
        [
            (None, "a b"),
            (7, "A  B\n"),
            (3, " a\tb"),
            (3, " a\tb"),
            (5, "ab"),
            (9, None),
            (8, " "),
        ]
    )
    deduplicated_df = drop_exact_duplicates(corpus.docs, normalize=fold_case_and_space)
    assert deduplicated_df.columns == corpus.docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(3, " a\tb"), (5, "ab"), (8, " ")]
    )


def test_exact_duplicates_match_sql(tables):
    tables.assert_matches(jobs.exact_dedup, sql.EXACT_DEDUP_SQL)


def test_near_duplicate_groups_match_brute_force_on_edge_cases(odd, any_size):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in odd.rows]
    roots = connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    group_sizes = Counter(roots[value] for _, value in fingerprints)
    min_ids = {
        root: min((i for i, value in fingerprints if roots[value] == root), key=rank)
        for root in group_sizes
    }
    expected = [
        (i, f"{value:016x}", min_ids[roots[value]], group_sizes[roots[value]])
        for i, value in fingerprints
    ]
    assert len(group_sizes) < len(roots)
    assert_rows(odd.run(jobs.simhash_near_dedup), expected)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    masks = [1 << bit for bit in range(0, 63, 5)] + [-(1 << 63)]
    fingerprints = [sum(rng.sample(masks, rng.randint(0, 7))) for _ in range(70)]

    def is_within_distance(a, b):
        return ((a ^ b) % 2**64).bit_count() <= max_bits

    edges = set(
        map(
            frozenset,
            find_hamming_edges(
                to_spark(spark, fingerprint=fingerprints), max_bits
            ).collect(),
        )
    )
    assert all(is_within_distance(*edge) for edge in edges)
    assert connected_components(
        set(fingerprints), lambda a, b: {a, b} in edges
    ) == connected_components(set(fingerprints), is_within_distance)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (700, 700),
    ]
    components_df = find_connected_components(
        to_spark(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert_rows(
        components_df,
        [(node, 0) for node in range(1, 100)]
        + [(node, 500) for node in [*range(501, 560), 999]],
    )
