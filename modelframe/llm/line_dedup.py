"""Exact and fuzzy line-level deduplication, implemented entirely with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from modelframe.llm.edit_join import find_near_duplicate_lines
from modelframe.llm.rows import (
    WORD_PATTERN,
    rank_to_id,
    select_keyed_rows,
    select_keyed_texts,
    bind_once,
    to_valid_utf8,
)
from modelframe.runtime import materialize_and_release


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, bucket_lines: int = 512
) -> DataFrame:
    """Remove every line within edit distance ``max_edits`` of an earlier line, ordered by id and line number.

    Lines are split on line feeds and compared against the original input, including lines that are themselves removed.
    Blank lines are kept and never match. All other lines are deduplicated, regardless of length.

    Returns for each row ``doc_id``, the cleaned ``text``, ``n_lines`` (non-blank lines), ``n_removed``,
    ``n_near_removed`` (removed lines with no earlier exact duplicate) and ``document`` (the input row with the cleaned
    text). Null and empty texts are unchanged. Null ids sort last, rows sharing an id are ordered by text hash, and rows
    with the same id and text count as one document. Other columns are passed through, and empty input produces empty
    output. Index buckets larger than ``bucket_lines`` are split, which does not affect the result.
    """
    lines = _distinct_lines(docs)
    dedup_results = (
        lines.select("place")
        .join(
            find_near_duplicate_lines(lines, max_edits, bucket_lines), "place", "left"
        )
        .groupBy(col("place.key").alias("key"))
        .agg(
            collect_list(when(col("n_edits").isNull(), col("place.line_no"))).alias(
                "originals"
            ),
            count("n_edits").alias("n_near_removed"),
        )
    )
    input_text = col("document.text")
    unique_line_nos = coalesce("originals", array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        blank_line_nos = array_compact(
            transform(
                all_lines,
                lambda line, line_no: when(~line.rlike(WORD_PATTERN), line_no),
            )
        )

        def build_result(kept_line_nos: Column) -> Column:
            text = array_join(
                transform(kept_line_nos, lambda line_no: get(all_lines, line_no)), "\n"
            )
            n_removed = (size(all_lines) - size(kept_line_nos)).cast("long")
            return struct(
                when(input_text.isNotNull(), text).alias("text"),
                n_removed.alias("n_removed"),
            )

        return bind_once(
            sort_array(concat(unique_line_nos, blank_line_nos)), build_result
        )

    return (
        select_keyed_rows(docs)
        .join(dedup_results, "key", "left")
        .select(
            "*",
            inline(
                array(bind_once(split(to_valid_utf8(input_text), "\n"), rebuild_text))
            ),
        )
        .select(
            col("document.doc_id").cast("long").alias("doc_id"),
            "text",
            (size(unique_line_nos) + col("n_removed")).alias("n_lines"),
            "n_removed",
            zeroifnull("n_near_removed").alias("n_near_removed"),
            col("document").withField("text", col("text")).alias("document"),
        )
    )


def explain_near_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, bucket_lines: int = 512
) -> DataFrame:
    """Pair the first occurrence of each line removed as a near-duplicate with that of one earlier matching line.

    Returns ``doc_id``, ``line_no`` (zero-based), ``earlier_doc_id``, ``earlier_line_no`` and ``n_edits``.
    """
    return find_near_duplicate_lines(
        _distinct_lines(docs), max_edits, bucket_lines
    ).select(
        rank_to_id(col("place.key.rank")).alias("doc_id"),
        "place.line_no",
        rank_to_id(col("earlier_place.key.rank")).alias("earlier_doc_id"),
        col("earlier_place.line_no").alias("earlier_line_no"),
        "n_edits",
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with the position of its first occurrence (``place``) and a ``line_id``."""
    return materialize_and_release(
        select_keyed_texts(docs)
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        .groupBy("line")
        .agg(F.min(struct("key", "line_no")).alias("place"))
        .withColumn("line_id", monotonically_increasing_id())
    )
