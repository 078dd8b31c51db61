"""Near-duplicate detection using SimHash fingerprints (Charikar 2002), matched by intersecting Hamming balls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)
from xxhash import xxh64_intdigest

from modelframe.llm.components import find_connected_components
from modelframe.llm.ragged import (
    lengths_to_offsets,
    join_with_spaces,
    concat_ranges,
    iter_slices,
    split_on_whitespace,
    rebatch_by_text_size,
)
from modelframe.llm.rows import rank_to_id, select_keyed_texts, select_one_row_per_key
from modelframe.operators.joins import lookup
from modelframe.runtime import materialize, ship_package

HASH_SEED = 42
_FINGERPRINT_BITS = 64
_BATCH_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``max_bits``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ID in the group, or
    null if all its IDs are null) and ``group_size``. Null and blank texts have fingerprint zero and are matched like
    any other text. Rows are matched on text only, not on ID, and duplicate rows fall in the same group. Other columns
    are ignored, and empty input produces empty output.
    """
    components_df = _with_component_roots(docs, shingle_words, max_bits)
    groups_df = components_df.groupBy("root").agg(
        rank_to_id(F.min("key.rank")).alias("component_id"),
        count("*").alias("group_size"),
    )
    labeled_df = lookup(components_df, groups_df, ["root"], frequency="group_size")
    return labeled_df.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest ID, from each ``find_near_duplicate_groups`` group."""
    min_keys_df = (
        _with_component_roots(docs, shingle_words, max_bits)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return select_one_row_per_key(docs, min_keys_df)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``key``, ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are ASCII-lowercased
    words joined by spaces, and every occurrence is counted. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has none.
    """
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "fingerprint", _simhash(batch["text"], shingle_words)
            )

    ship_package(docs.sparkSession)
    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches,
        "key struct<rank: long, text_hash: long>, doc_id long, fingerprint long",
    )


def find_hamming_edges(fingerprints_df: DataFrame, max_bits: int) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all fingerprints within Hamming distance ``max_bits``.

    Each distinct fingerprint is exploded into its variants within radius ``ceil(max_bits / 2)``, and rows are bucketed
    by variant. Any two matching fingerprints share a bucket whose variant is within ``floor(max_bits / 2)`` of one of
    them, and such an inner fingerprint matches everything in that bucket. Linking each member to the smallest inner
    fingerprint therefore preserves connectivity without enumerating all pairs. Bucket size is bounded by the size of
    the Hamming ball, so there are no hot keys.
    """
    if max_bits < 0:
        raise ValueError("max_bits cannot be negative.")
    bit_flips = [
        bits
        for n_flips in range((max_bits + 1) // 2 + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n_flips)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    fingerprint = col("fingerprint")
    inner_fingerprint = when(bit_count("mask") <= max_bits // 2, fingerprint)
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints_df.select(fingerprint)
        .distinct()
        .repartition(n_partitions, fingerprint)
        .withColumn("mask", explode(lit(masks)))
        .select(
            fingerprint.alias("a"),
            F.min(inner_fingerprint)
            .over(Window.partitionBy(fingerprint.bitwiseXOR(col("mask"))))
            .alias("b"),
        )
        .filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
        .filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_bits)
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Compute fingerprints and add ``root``, the smallest fingerprint in each row's connected component."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    roots_df = find_connected_components(
        find_hamming_edges(fingerprints_df, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints_df, roots_df, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(offsets[:-1], n_shingles)
    joined_words, byte_offsets = join_with_spaces(words)
    shingles = iter_slices(
        joined_words,
        byte_offsets[shingle_starts],
        byte_offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    ).view(np.int64)

    non_empty = n_shingles > 0
    text_starts = lengths_to_offsets(n_shingles)[:-1][non_empty]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(_FINGERPRINT_BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[non_empty] |= (2 * bit_counts > n_shingles[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)
