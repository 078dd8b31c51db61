"""Tests for token encoding and decoding, sequence packing and token records."""

import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from modelframe.llm import bpe, jobs
from modelframe.llm.packing import (
    OpenBins,
    DocumentChunk,
    build_sequences,
    pack_documents,
)
from modelframe.llm.token_records import frame, read_records, write_records
from modelframe.llm.tokenizer import Tokenizer
from tests.llm.brute_force import id_bytes, rank, sha256, token_ids, utf8
from tests.llm.corpus import assert_rows, prose

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　́.,!'aZ9é漢😀Σİ",
    "'s",
    "'ll",
    "the",
    "\n\n",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, texts
):
    for tokenizer in (byte_tokenizer, word_tokenizer):
        ids, offsets = tokenizer.encode_texts(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            token_ids(tokenizer, t) for t in texts
        ]


def test_rejects_tokenizer_that_cannot_encode_per_word(byte_tokenizer, tmp_path):
    definition = json.loads(byte_tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        Tokenizer.from_file("prefixed.json", str(tmp_path))


def test_bpe_round_trip_matches_reference_tokenizer_on_edge_cases(odd, byte_tokenizer):
    encoded = [
        (doc_id, token_ids(byte_tokenizer, text), text) for doc_id, text in odd.rows
    ]
    expected = [
        (doc_id, len(ids), sha256(id_bytes(ids)), sha256(utf8(text)))
        for doc_id, ids, text in encoded
    ]
    assert_rows(odd.run(jobs.bpe_round_trip), expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, byte_tokenizer, tiny_batches
):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(256), 50256, 99999], k=rng.randint(0, 30))
        for _ in range(60)
    ]
    rows = list(enumerate([*sequences, [], None, [64, None]]))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "position long, ids array<int>"), byte_tokenizer
    )
    decode = byte_tokenizer.model.decode
    expected = [
        (n, decode([i for i in ids or [] if i is not None], skip_special_tokens=False))
        for n, ids in rows
    ]
    assert_rows(decoded_df, expected)


def test_bin_packing_picks_fill_level_minimizing_sum_of_squares():
    bins, level_counts = OpenBins(12), Counter()

    def simulate_placement(level, length):
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < 12 else [])
        )

    for length in np.random.default_rng(0).integers(1, 13, 400).tolist():
        candidates = [level for level in [0, *level_counts] if level + length <= 12]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert bins.best_level(length) == best_level
        assert bool(bins.place(DocumentChunk(0, length, 0, np.zeros(length)))) == (
            best_level + length == 12
        )
        level_counts = simulate_placement(best_level, length)
    assert (
        Counter(
            sum(len(chunk.ids) for chunk in chunks)
            for chunks in bins.close(max_padding=12)
        )
        == level_counts
    )


def test_packs_each_token_exactly_once_on_edge_cases(odd, byte_tokenizer):
    chunks = odd.run(jobs.sequence_packing).collect()
    encoded = [
        (doc_id, token_ids(byte_tokenizer, text) + [0]) for doc_id, text in odd.rows
    ]
    ids_by_document = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    fill_levels = defaultdict(int)
    position_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = ids_by_document[chunk.doc_id, chunk.doc_tokens][
            chunk.start : chunk.start + chunk.length
        ]
        assert ids and (chunk.ids_crc32, chunk.offset) == (
            zlib.crc32(id_bytes(ids)),
            fill_levels[chunk.sequence_id],
        )
        fill_levels[chunk.sequence_id] += chunk.length
        position_counts.update(
            (chunk.doc_id, chunk.doc_tokens, chunk.start + i)
            for i in range(chunk.length)
        )
    assert position_counts == Counter(
        (doc_id, len(ids), pos) for doc_id, ids in encoded for pos in range(len(ids))
    )
    assert max(fill_levels.values()) == 1024


def test_packing_efficiency_exceeds_97_percent(tables):
    chunks_df = tables.run(jobs.sequence_packing)
    assert chunks_df.length.sum() > 0.97 * 1024 * chunks_df.sequence_id.nunique()


def test_sequences_contain_whole_documents_and_padding(
    corpus_of, byte_tokenizer, tiny_batches
):
    corpus = corpus_of((i, prose(i, i % 7)) for i in range(60))
    packed_df = pack_documents(
        corpus.docs, byte_tokenizer, 40, end_id=0, max_padding=40
    )
    actual = {}
    for row in build_sequences(packed_df, 40, pad_id=50256).collect():
        ids = list(struct.unpack("<40I", row.id_bytes))
        for doc_id, length in zip(row.doc_ids, row.lengths):
            actual[doc_id], ids = ids[:length], ids[length:]
        assert set(ids) <= {50256}
    assert actual == {
        doc_id: token_ids(byte_tokenizer, text) + [0] for doc_id, text in corpus.rows
    }


def test_record_matches_documented_layout():
    # The CRC-32 of an empty payload is zero, so the masked CRC equals the mask constant.
    assert frame(b"")[:8] + frame(b"")[12:] == struct.pack("<QI", 0, 0xA282EAD8)
    # The CRC-32 of these digits is 0xCBF43926, which is 0x724D97E8 when rotated.
    assert frame(b"123456789")[12:] == b"123456789" + struct.pack(
        "<I", (0x724D97E8 + 0xA282EAD8) % 2**32
    )


def test_records_round_trip_in_order_on_edge_cases(odd, word_tokenizer, any_size):
    records = odd.run(jobs.token_records).orderBy("start").collect()
    encoded = [
        (doc_id, token_ids(word_tokenizer, text) + [1]) for doc_id, text in odd.rows
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(id_bytes(ids))) for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in records)
        == expected
    )
    assert [row.doc_id for row in records] == sorted(
        (doc_id for doc_id, _ in odd.rows), key=rank
    )
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]


def test_read_records_supports_shuffling_and_detects_corruption(
    spark, corpus_of, word_tokenizer, tmp_path
):
    docs = corpus_of((i, prose(i, 9)) for i in range(50)).docs
    output_dir = tmp_path / "token files"
    write_records(docs, str(output_dir), word_tokenizer, end_id=70_000)
    ordered, shuffled = (
        read_records(spark, str(output_dir), seed).collect() for seed in (None, 5)
    )
    assert [row.doc_id for row in ordered] == list(range(50))
    assert shuffled != ordered and sorted(shuffled) == ordered
    assert all(row.id_bytes.endswith(id_bytes([70_000])) for row in ordered)
    with pytest.raises(Exception, match="already exists"):
        write_records(docs, str(output_dir), word_tokenizer, end_id=1)

    # Flip one bit to simulate corruption.
    file = min((output_dir / "records").iterdir())
    corrupted_bytes = bytearray(file.read_bytes())
    corrupted_bytes[30] ^= 1
    file.write_bytes(corrupted_bytes)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_records(spark, str(output_dir)).collect()
