"""Writers for each corpus operator's full output with production settings: documents, token ids, shards or sequences.

The jobs with the same names report counts and digests instead. Cleaning operators write a ``documents`` table with the
input's columns, so they can be chained by using one's output directory as the next one's input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from modelframe.llm import bpe, jobs
from modelframe.llm.exact_dedup import drop_exact_duplicates
from modelframe.llm.jaccard_join import drop_similar_documents
from modelframe.llm.line_dedup import dedup_lines
from modelframe.llm.manifest import build_manifest
from modelframe.llm.packing import build_sequences, pack_documents
from modelframe.llm.periodic_runs import collapse_periodic_runs
from modelframe.llm.quality import drop_low_quality
from modelframe.llm.rows import extract_cleaned_documents
from modelframe.llm.sharding import write_shards
from modelframe.llm.simhash import drop_near_duplicates
from modelframe.llm.substring_dedup import remove_repeated_spans
from modelframe.llm.suffix_dedup import remove_repeated_bytes
from modelframe.llm.token_records import write_records
from modelframe.llm.tokenizer import Tokenizer
from modelframe.sources.tables import write_table

Writer = Callable[[DataFrame, str], None]


def _make_table_writer(
    table_name: str, transform: Callable[[DataFrame], DataFrame]
) -> Writer:
    return lambda docs, folder: write_table(transform(docs), folder, table_name)


def _remove_duplicate_lines(docs: DataFrame) -> DataFrame:
    return extract_cleaned_documents(dedup_lines(docs, jobs.MAX_LINE_EDITS))


def _remove_near_duplicates(docs: DataFrame) -> DataFrame:
    return drop_near_duplicates(
        docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_MAX_DISTANCE
    )


def _remove_repeated_passages(docs: DataFrame) -> DataFrame:
    return extract_cleaned_documents(
        remove_repeated_spans(docs, jobs.DEDUP_WINDOW_WORDS)
    )


def _remove_similar_texts(docs: DataFrame) -> DataFrame:
    return drop_similar_documents(
        docs, jobs.JACCARD_SHINGLE_WORDS, jobs.JACCARD_THRESHOLD
    )


def _remove_periodic_runs(docs: DataFrame) -> DataFrame:
    return extract_cleaned_documents(
        collapse_periodic_runs(docs, jobs.MIN_RUN_REPEATS, jobs.MIN_RUN_WORDS)
    )


def _encode_documents(docs: DataFrame) -> DataFrame:
    return bpe.encode(docs, Tokenizer.from_file(jobs.BYTE_TOKENIZER_FILE)).drop(
        "id_bytes"
    )


def _build_packed_sequences(docs: DataFrame) -> DataFrame:
    packed = pack_documents(
        docs,
        Tokenizer.from_file(jobs.BYTE_TOKENIZER_FILE),
        jobs.SEQUENCE_TOKENS,
        jobs.SEQUENCE_END_ID,
    )
    return build_sequences(packed, jobs.SEQUENCE_TOKENS, pad_id=jobs.SEQUENCE_END_ID)


def _write_records(docs: DataFrame, folder: str) -> None:
    write_records(
        docs, folder, Tokenizer.from_file(jobs.WORD_TOKENIZER_FILE), jobs.RECORD_END_ID
    )


WRITERS: dict[str, Writer] = {
    "bpe_round_trip": _make_table_writer("token_ids", _encode_documents),
    "byte_balanced_shards": lambda docs, folder: write_shards(
        docs, f"{folder}/shards", jobs.NUM_SHARDS
    ),
    "exact_dedup": _make_table_writer(
        "documents", lambda docs: drop_exact_duplicates(docs, jobs.KEEP_STRATEGY)
    ),
    "line_dedup": _make_table_writer("documents", _remove_duplicate_lines),
    "merkle_manifest": _make_table_writer("manifest", build_manifest),
    "ngram_jaccard_join": _make_table_writer("documents", _remove_similar_texts),
    "periodic_runs": _make_table_writer("documents", _remove_periodic_runs),
    "quality_rules": _make_table_writer("documents", drop_low_quality),
    "sequence_packing": _make_table_writer("sequences", _build_packed_sequences),
    "simhash_near_dedup": _make_table_writer("documents", _remove_near_duplicates),
    "substring_dedup": _make_table_writer("documents", _remove_repeated_passages),
    "suffix_array_dedup": _make_table_writer(
        "kept_bytes", lambda docs: remove_repeated_bytes(docs, jobs.DEDUP_WINDOW_BYTES)
    ),
    "token_records": _write_records,
}
