"""Tests for contiguous, byte-balanced sharding."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from modelframe.llm import jobs
from modelframe.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import rank, utf8
from tests.llm.corpus import assert_rows


def test_shards_split_at_equal_byte_intervals_on_edge_cases(odd, any_size):
    rows = odd.run(jobs.byte_balanced_shards).orderBy("shard", "slot").collect()
    expected = Counter(
        (i, len(utf8(text)) + 16, zlib.crc32(utf8(text)), "bytes")
        for i, text in odd.rows
    )
    assert Counter(row[:4] for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in odd.rows), key=rank
    )
    total_bytes = sum(row.size for row in rows)
    offset = 0
    rows_per_shard = Counter()
    for row in rows:
        assert (row.shard, row.slot) == (
            (2 * offset + row.size) * 40 // (2 * total_bytes),
            rows_per_shard[row.shard],
        )
        offset += row.size
        rows_per_shard[row.shard] += 1


def test_identical_rows_are_distributed_evenly(corpus_of, as_if_huge):
    sharded_df = assign_shards(corpus_of([(1, "same")] * 60).docs, 4)
    assert_rows(
        sharded_df.select("shard", "slot"),
        [(shard, slot) for shard in range(4) for slot in range(15)],
    )


def test_shard_size_deviation_is_below_max_document_size(tables):
    sharded_df = tables.run(jobs.byte_balanced_shards)
    shard_sizes = sharded_df.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < sharded_df["size"].max()


def test_shards_are_written_in_order_with_all_columns(corpus_of, tmp_path):
    corpus = corpus_of((i, "x" * (i % 5)) for i in range(30))
    write_shards(corpus.docs, str(tmp_path / "shards"), 3)
    files = sorted((tmp_path / "shards").glob("shard=*/part=*/*.parquet"))
    documents = [
        document
        for file in files
        for document in pq.read_table(file)["document"].to_pylist()
    ]
    assert len(files) == 3
    assert documents == [
        row.asDict() for row in corpus.docs.orderBy("doc_id").collect()
    ]


def test_large_shard_is_split_into_ordered_files_of_bounded_size(
    corpus_of, tmp_path, any_size
):
    # Each row is 20 bytes, so each shard is 960 bytes.
    write_shards(
        corpus_of((i, "four") for i in range(96)).docs,
        str(tmp_path / "shards"),
        2,
        file_bytes=80,
    )
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    ]
    assert [len(rows) for rows in rows_by_file] == [4] * 24
    actual = [
        (row["document"]["doc_id"], row["slot"])
        for rows in rows_by_file
        for row in rows
    ]
    assert actual == [(i, i % 48) for i in range(96)]
