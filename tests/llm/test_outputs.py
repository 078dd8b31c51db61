"""Tests for the outputs that the CLI writes with ``--apply``."""

import numpy as np
import pytest

from modelframe.llm import jobs
from modelframe.llm.__main__ import main
from modelframe.llm.files import to_arrow_uri
from modelframe.llm.outputs import WRITERS
from modelframe.llm.token_records import read_records
from tests.llm.brute_force import id_bytes, token_ids
from tests.llm.corpus import Corpus, assert_rows, prose

SHARED, OWN = (" ".join(prose(seed, 40).split()) for seed in ("shared", "own"))
COMBINED_TEXT = f"{SHARED}\n{OWN}"
ROWS = [(1, SHARED), (2, SHARED), (3, COMBINED_TEXT), (4, "short")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return Corpus(spark, ROWS, tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def apply(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("modelframe.llm.__main__.build_session", lambda: spark)

    def run_job(job, output_name):
        main([job, "--apply", "--input", corpus.folder, "--output", str(tmp_path)])
        return spark.read.parquet(str(tmp_path / output_name))

    return run_job


def test_every_job_has_a_writer():
    assert list(WRITERS) == jobs.__all__


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("quality_rules", ROWS[:3]),
        ("exact_dedup", ROWS[1:]),
        ("simhash_near_dedup", [ROWS[0], *ROWS[2:]]),
        ("ngram_jaccard_join", [ROWS[0], *ROWS[2:]]),
        ("periodic_runs", ROWS),
        ("line_dedup", [(1, SHARED), (2, ""), (3, OWN), (4, "short")]),
        ("substring_dedup", [(1, SHARED), (2, ""), (3, OWN), (4, "short")]),
    ],
)
def test_cleaning_jobs_write_documents_with_input_schema(apply, corpus, job, expected):
    output_df = apply(job, "documents.parquet")
    assert output_df.dtypes == corpus.docs.dtypes
    assert_rows(
        output_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )


def test_suffix_array_dedup_writes_deduplicated_bytes(apply):
    expected = [(1, SHARED.encode()), (2, b""), (3, f"\n{OWN}".encode()), (4, b"short")]
    assert_rows(
        apply("suffix_array_dedup", "kept_bytes.parquet").select("doc_id", "kept"),
        expected,
    )


def test_shards_contain_all_documents(apply):
    assert_rows(
        apply("byte_balanced_shards", "shards").select(
            "document.doc_id", "document.text"
        ),
        ROWS,
    )


def test_writes_token_ids_per_document_and_as_packed_sequences(apply, byte_tokenizer):
    expected = {doc_id: token_ids(byte_tokenizer, text) for doc_id, text in ROWS}
    assert dict(apply("bpe_round_trip", "token_ids.parquet").collect()) == expected
    for row in apply("sequence_packing", "sequences.parquet").collect():
        ids = [token for doc_id in row.doc_ids for token in [*expected.pop(doc_id), 0]]
        assert np.frombuffer(row.id_bytes, "<u4").tolist() == ids + [0] * (
            1024 - len(ids)
        )
    assert not expected


def test_writes_token_records_without_report(spark, apply, word_tokenizer, tmp_path):
    apply("token_records", "index.parquet")
    expected = [
        (doc_id, id_bytes([*token_ids(word_tokenizer, text), 1]))
        for doc_id, text in ROWS
    ]
    assert_rows(
        read_records(spark, str(tmp_path)).select("doc_id", "id_bytes"), expected
    )
    assert not (tmp_path / "result.parquet").exists()


def test_to_arrow_uri_maps_supported_schemes_and_rejects_others():
    assert to_arrow_uri("s3a://made-up/corpus") == "s3://made-up/corpus"
    assert to_arrow_uri("hdfs://made-up:8020/corpus") == "hdfs://made-up:8020/corpus"
    with pytest.raises(ValueError, match="cannot open ftp folders"):
        to_arrow_uri("ftp://made-up/corpus")
