"""Shared helpers for document rows: text normalization, tokenization and join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from modelframe.functions.scalar import column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_RANK = 2**63 - 1


def to_valid_utf8(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def optional_text(docs: DataFrame, col_name: str) -> Column:
    """Return the named column cast to string, or null if the column does not exist."""
    return (
        column(col_name)
        if col_name.lower() in map(str.lower, docs.columns)
        else lit(None)
    ).cast("string")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if used inside a higher-order array function."""
    return transform(array(value), lambda x: func(x))[0]


def rank_to_id(rank: Column) -> Column:
    """Convert a key's ``rank`` back to a document ID, mapping the null-ID sentinel to null."""
    return when(rank != _NULL_ID_RANK, rank)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text`` as valid UTF-8.

    The key is a struct of ``rank`` (the ID, or a sentinel that sorts last if the ID is null) and ``text_hash``. Keys
    sort by ID, are never null, and distinguish rows that have the same ID but different texts.
    """
    text = to_valid_utf8(col("text")).alias("text")
    return docs.select(
        _key(), col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def select_keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``key`` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return docs.select(_key(), struct("*").alias("document"), *extra_cols)


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys_df``. The other columns break ties on ID and text."""
    tiebreaker = to_json(col("document").withField("text", lit("")))
    # Flatten the key into top-level columns so the window and the join share a single shuffle of the texts.
    keyed_df = select_keyed_rows(docs).select("key.*", "document")
    flat_keys_df = keys_df.select("key.*")
    ranked_df = keyed_df.withColumn(
        "copy_no",
        row_number().over(
            Window.partitionBy(*flat_keys_df.columns).orderBy(tiebreaker)
        ),
    )
    return (
        ranked_df.filter("copy_no = 1")
        .join(flat_keys_df, flat_keys_df.columns, "left_semi")
        .select("document.*")
    )


def extract_cleaned_documents(cleaned_df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct, recomputing ``n_chars`` (if present) for rows that had text removed."""
    document = col("document")
    schema = cleaned_df.schema["document"].dataType
    if "n_chars" in schema.names:
        updated_n_chars = when(
            col("n_removed") > 0, length("text").cast(schema["n_chars"].dataType)
        )
        document = document.withField(
            "n_chars", updated_n_chars.otherwise(document["n_chars"])
        )
    return cleaned_df.select(document.alias("document")).select("document.*")


def _key() -> Column:
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    return struct(rank.alias("rank"), text_hash.alias("text_hash")).alias("key")
