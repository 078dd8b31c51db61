"""Jobs that run each corpus operator on the ``documents`` table with production settings and report counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from modelframe.llm import bpe
from modelframe.llm.exact_dedup import find_duplicate_groups
from modelframe.llm.jaccard_join import find_similar_groups
from modelframe.llm.line_dedup import dedup_lines
from modelframe.llm.manifest import build_manifest, verify_manifest, proof_digest
from modelframe.llm.packing import pack_documents
from modelframe.llm.periodic_runs import collapse_periodic_runs
from modelframe.llm.quality import evaluate_documents
from modelframe.llm.rows import to_valid_utf8, extract_words
from modelframe.llm.sharding import assign_shards, estimate_row_bytes
from modelframe.llm.simhash import find_near_duplicate_groups
from modelframe.llm.substring_dedup import remove_repeated_spans
from modelframe.llm.suffix_dedup import remove_repeated_bytes
from modelframe.llm.token_records import read_records, write_records
from modelframe.llm.tokenizer import Tokenizer
from modelframe.runtime import new_work_dir
from modelframe.sources.tables import read_table

__all__ = [
    "bpe_round_trip",
    "byte_balanced_shards",
    "exact_dedup",
    "line_dedup",
    "merkle_manifest",
    "ngram_jaccard_join",
    "periodic_runs",
    "quality_rules",
    "sequence_packing",
    "simhash_near_dedup",
    "substring_dedup",
    "suffix_array_dedup",
    "token_records",
]

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_LINE_EDITS = 2
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
KEEP_STRATEGY = "largest"
DEDUP_WINDOW_BYTES = 50
DEDUP_WINDOW_WORDS = 13
NUM_SHARDS = 40
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 0
RECORD_END_ID = 1
MIN_RUN_REPEATS = 4
MIN_RUN_WORDS = 6
JACCARD_SHINGLE_WORDS = 4
JACCARD_THRESHOLD = 0.85

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return the cleaned text with removal counts."""
    return dedup_lines(_read_documents(spark, data_dir), MAX_LINE_EDITS).drop(
        "document"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, and report the token count and digests of the token ids and decoded text."""
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_FILE, tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the document with the largest id is the one to keep."""
    return find_duplicate_groups(_read_documents(spark, data_dir), KEEP_STRATEGY).drop(
        "key"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its host pass the rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "any_failed",
        "host",
        "host_failure_rate",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in an earlier document, and report removal counts and a digest of the remainder."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), DEDUP_WINDOW_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and report word counts and a digest of the remaining words."""
    cleaned = remove_repeated_spans(
        _read_documents(spark, data_dir), DEDUP_WINDOW_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 contiguous shards of nearly equal size.

    ``law`` names the balancing strategy. ``grown_shard`` is null because, with this strategy, adding a shard would move
    every shard boundary.
    """
    checksum = crc32(to_valid_utf8(col("text")).cast("binary"))
    sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        estimate_row_bytes(col("text")).alias("size"),
        checksum.alias("text_crc32"),
    )
    return assign_shards(sizes, NUM_SHARDS, col("size")).select(
        "document.*",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences, and report each chunk's position and token id checksum."""
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_FILE, tokenizer_dir)
    packed = pack_documents(
        _read_documents(spark, data_dir), tokenizer, SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return packed.withColumn("ids_crc32", crc32("id_bytes")).select(*PIECE_COLUMNS)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, read them back, and report each record's position and checksum."""
    records_dir = output_dir or new_work_dir(spark, "token-records")
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_records(
        _read_documents(spark, data_dir), records_dir, tokenizer, RECORD_END_ID
    )
    return (
        read_records(spark, records_dir)
        .withColumn("ids_crc32", crc32("id_bytes"))
        .drop("id_bytes")
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``periodic_run_report`` on the ``documents`` table."""
    return periodic_run_report(_read_documents(spark, data_dir))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each text's run count, its most repeated run, and digests of all runs and of the remaining words."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_periodic_runs(docs, MIN_RUN_REPEATS, MIN_RUN_WORDS)
    return collapsed.withColumn(
        "top", aggregate("runs", get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
        "n_words",
        "n_removed",
    )


def merkle_manifest(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Run ``manifest_report`` against the copy in ``copy_dir``, or against a second read of ``data_dir`` by default."""
    return manifest_report(
        *(
            read_table(spark, directory, "documents")
            for directory in (data_dir, copy_dir or data_dir)
        )
    )


def manifest_report(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Report each document's Merkle tree digests and whether its row in ``copy`` verifies against the root."""
    proof_sha256 = proof_digest(col("witness")).alias("proof_sha256")
    verification = verify_manifest(build_manifest(docs), copy)
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's distinct 4-word shingle count and the smallest id in its connected component (Jaccard >= 0.85)."""
    return find_similar_groups(
        _read_documents(spark, data_dir), JACCARD_SHINGLE_WORDS, JACCARD_THRESHOLD
    )


def _words_digest() -> Column:
    return sha2(array_join(extract_words(to_valid_utf8(col("text"))), " "), 256)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
