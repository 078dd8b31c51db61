"""Tests for Merkle manifests, inclusion proofs (witnesses) and manifest verification."""

import pytest
from pyspark.sql.functions import isnull

from modelframe.llm import jobs
from modelframe.llm.manifest import (
    MerkleTreeBuilder,
    ManifestLayout,
    build_manifest,
    find_unlisted_rows,
    verify_manifest,
)
from tests.llm.brute_force import manifest, merkle_leaf, merkle_tree, sha256
from tests.llm.corpus import assert_rows


def entries(manifest_df):
    return sorted(
        ((*row[:4], tuple(map(tuple, row.witness))) for row in manifest_df.collect()),
        key=repr,
    )


@pytest.mark.parametrize(
    ("size", "height"), [(1, 0), (2, 1), (3, 1), (4, 2), (9, 2), (10, 3), (27, 3)]
)
def test_incremental_tree_matches_bottom_up_construction(size, height):
    leaves = [sha256(bytes([i])) for i in range(size)]
    builder = MerkleTreeBuilder(3, height)
    witnesses = [builder.append(leaf) for leaf in leaves]
    assert (builder.close(), witnesses) == merkle_tree(leaves, 3)


def test_witness_grows_when_sibling_group_completes():
    builder, lengths = MerkleTreeBuilder(2, 3), []
    witness = builder.append("0")
    for leaf in "1234567":
        builder.append(leaf)
        lengths.append(len(witness))
    assert lengths == [1, 1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize(("fan_out", "block_levels"), [(8, 3), (3, 1), (2, 2)])
def test_manifest_is_independent_of_block_size(
    corpus_of, tiny_batches, fan_out, block_levels
):
    group_sizes = {None: 9, "": 1, "en": 28, "é": 4, "z": 16, "Z": 2}
    rows = [
        (7 * i - 20, f"text {i}", group)
        for group, size in group_sizes.items()
        for i in range(size)
    ]
    layout = ManifestLayout(
        ["doc_id", "source", "text"], "source", fan_out, block_levels
    )
    expected = manifest(
        [
            (doc_id, group, merkle_leaf(doc_id, group, text))
            for doc_id, text, group in rows
        ],
        fan_out,
    )
    assert entries(build_manifest(corpus_of(rows).docs, layout)) == sorted(
        expected, key=repr
    )


def test_manifest_lists_and_verifies_all_edge_case_rows(odd, any_size):
    leaf_rows = odd.docs.selectExpr(
        "doc_id", "source", "NULL", "n_chars", "text"
    ).collect()
    manifest_rows = manifest(
        [(row.doc_id, None, merkle_leaf(*row)) for row in leaf_rows]
    )
    expected = [
        (*row, sha256("".join(map("".join, witness)).encode()), row[-1], True)
        for *row, witness in manifest_rows
    ]
    assert_rows(odd.run(jobs.merkle_manifest), expected)


def test_single_row_root_equals_leaf_hash(corpus_of):
    leaf = sha256(b"1:5--1:12:\xc3\xa9")
    assert entries(build_manifest(corpus_of([(5, "é")]).docs)) == [
        (5, leaf, leaf, leaf, ())
    ]


def test_detects_modified_missing_and_added_rows(corpus_of):
    # The copy is deliberately corrupted.
    unchanged_rows = [(i, f"text {i}") for i in range(10, 30)] + [(4, "kept")]
    manifest_df = build_manifest(
        corpus_of(
            [*unchanged_rows, (1, "Changed"), (2, "lost"), (3, None), (4, "twin")]
        ).docs
    )
    corrupted_df = corpus_of(
        [*unchanged_rows, (1, "changed"), (3, ""), (4, "other twin"), (5, "added")]
    ).docs
    failed_df = verify_manifest(manifest_df, corrupted_df).filter("NOT verified")
    assert_rows(
        failed_df.select("doc_id", isnull("folded_root")),
        [(1, False), (2, True), (3, False), (4, False)],
    )
    assert_rows(
        find_unlisted_rows(manifest_df, corrupted_df).select("doc_id"),
        [(1,), (3,), (4,), (5,)],
    )
