"""Turn raw documents into packed training sequences: filter, deduplicate (exact, near, substring), tokenize and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and all return an empty result for empty input. See
``modelframe.llm`` for how null texts, null ids and duplicate rows are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from modelframe.llm import jobs
from modelframe.llm.exact_dedup import drop_exact_duplicates
from modelframe.llm.files import is_committed
from modelframe.llm.packing import pack_documents
from modelframe.llm.quality import drop_low_quality
from modelframe.llm.rows import extract_cleaned_documents
from modelframe.llm.simhash import drop_near_duplicates
from modelframe.llm.substring_dedup import remove_repeated_spans
from modelframe.llm.tokenizer import Tokenizer
from modelframe.runtime import build_session, new_work_dir
from modelframe.sources.tables import read_table, table_path, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from hosts that mostly fail the quality rules."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id."""
    return drop_exact_duplicates(docs, jobs.KEEP_STRATEGY)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates with SimHash, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(
        docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_MAX_DISTANCE
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that also occur in a document with a smaller id, and recompute ``n_chars`` for modified texts.

    No row is dropped, even if its text becomes empty.
    """
    return extract_cleaned_documents(
        remove_repeated_spans(docs, jobs.DEDUP_WINDOW_WORDS)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its sequence position and token ids (``id_bytes``)."""
    packed_df = pack_documents(
        docs,
        Tokenizer.from_file(jobs.BYTE_TOKENIZER_FILE),
        jobs.SEQUENCE_TOKENS,
        jobs.SEQUENCE_END_ID,
    )
    return packed_df.withColumn("ids_crc32", crc32("id_bytes")).select(
        *jobs.PIECE_COLUMNS, "id_bytes"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as ``<stage>.parquet`` and read by the next stage.

    Tables are written to ``output_dir``, or to a new directory under the shared work directory. With ``resume``, the
    leading stages already committed there by an earlier run on the same input are skipped. Output is never
    overwritten, so partial output from an unfinished stage raises an error until it is deleted.
    """
    work_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        resume = resume and is_committed(spark, table_path(work_dir, name))
        if not resume:
            write_table(stage(spark, docs, sf_dir), work_dir, name)
        docs = read_table(spark, work_dir, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the tables of the stages"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage completed in that folder",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.input, args.output, args.resume)


if __name__ == "__main__":
    main()
