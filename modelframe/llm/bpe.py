"""Byte-pair encoding via a join on the corpus's distinct words, and decoding via a join on the vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from modelframe.functions.scalar import column
from modelframe.llm.blocks import DocumentBlock, BlockedCorpus
from modelframe.llm.ragged import from_binary, hash_strings, to_binary
from modelframe.llm.rows import to_valid_utf8
from modelframe.llm.tokenizer import Tokenizer, split_words
from modelframe.runtime import materialize, ship_package, create_local_df

_WORDS_TOPIC = "words"
# Per-row overhead far exceeds the cost of a lookup, so the decoding join handles several token ids per row.
_IDS_PER_ROW = 8


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int | None = None
) -> DataFrame:
    """Encode each text, matching the tokenizer's output without added special tokens, truncation or padding.

    Returns one row per input row with ``doc_id``, ``ids`` and ``id_bytes`` (the same ids as little-endian uint32).
    Null and empty texts produce no token ids. Document ids do not affect the encoding, duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.

    Distinct words are hash-partitioned and encoded once for the whole corpus, then their token ids are joined back to
    each occurrence. The word table grows with the corpus and is never broadcast. ``block_bytes`` limits the amount of
    text per task; larger blocks shuffle fewer words.
    """

    def build_word_requests(block: DocumentBlock) -> tuple[np.ndarray, pa.Array]:
        words = split_words(block.texts)[0].dictionary
        return hash_strings(words), words

    def encode_distinct_words(words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        return tokenizer.encode_words(dict_array.dictionary).take(dict_array.indices)

    def assemble_token_ids(block: DocumentBlock) -> pa.Table:
        words, word_offsets = split_words(block.texts)
        ids, offsets = tokenizer.ids_by_position(
            block.answers(_WORDS_TOPIC, hash_strings(words.dictionary)),
            words,
            word_offsets,
        )
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "ids": id_lists,
                "id_bytes": to_binary(ids, offsets),
            }
        )

    blocks = BlockedCorpus.of(docs, block_bytes, split_share=1.0).join(
        _WORDS_TOPIC, build_word_requests, encode_distinct_words
    )
    return blocks.map(
        assemble_token_ids, "doc_id long, ids array<int>, id_bytes binary"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens. Overwrites any existing ``text`` column.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    passthrough_columns = [
        column(name) for name in encoded.columns if name.lower() not in ("ids", "text")
    ]
    rows = encoded.select(
        struct(*passthrough_columns, lit("").alias("text")).alias("row"), "ids"
    )
    schema = (
        StructType()
        .add("row", rows.schema["row"].dataType.toNullable())
        .add("utf8", BinaryType())
    )
    chunk_starts = sequence(
        lit(1), greatest(array_size("ids"), lit(1)), lit(_IDS_PER_ROW)
    )
    chunks = posexplode_outer(
        transform(chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    )
    rows = rows.withColumn("n_runs", size(chunk_starts)).select(
        "row", "n_runs", chunks.alias("run_no", "run")
    )
    # The broadcast is bounded by the vocabulary size. It avoids a shuffle, so a text's pieces stay adjacent and in order.
    vocab_df = materialize(build_vocab_table(spark, tokenizer))
    for i in range(_IDS_PER_ROW):
        broadcast_vocab_df = broadcast(vocab_df.toDF("id", f"piece_{i}"))
        rows = rows.withColumn("id", get("run", i)).join(
            broadcast_vocab_df, "id", "left"
        )
    chunk_bytes = concat(
        *[coalesce(f"piece_{i}", lit(b"")) for i in range(_IDS_PER_ROW)]
    )
    return (
        rows.select(
            when(col("run_no") == col("n_runs") - 1, col("row")).alias("row"),
            chunk_bytes.alias("piece"),
        )
        .mapInArrow(_concatenate_pieces, schema)
        .select(col("row").withField("text", to_valid_utf8(col("utf8"))).alias("row"))
        .select("row.*")
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a lookup table from each token ``id`` in a byte-level vocabulary to its bytes (``piece``)."""
    if not isinstance(tokenizer.model.decoder, tokenizers.decoders.ByteLevel):
        raise ValueError("Only byte-level vocabularies can be decoded.")
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    substitute_code_points = count(0x100)
    char_to_byte = {
        chr(byte if chr(byte) in alphabet else next(substitute_code_points)): byte
        for byte in range(256)
    }
    pieces = [
        (
            token_id,
            (
                bytes(map(char_to_byte.get, token))
                if alphabet.issuperset(token)
                else token.encode()
            ),
        )
        for token, token_id in tokenizer.model.get_vocab().items()
    ]
    return create_local_df(spark, pieces, "id int, piece binary")


def _concatenate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive pieces into texts. A non-null ``row`` marks the last piece of a text."""
    pending: list[np.ndarray] = []
    for batch in batches:
        data, offsets = from_binary(batch["piece"])
        last_indices = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        if len(last_indices):
            end_offsets = offsets[last_indices + 1]
            texts = to_binary(
                np.concatenate([*pending, data[: end_offsets[-1]]]),
                np.append(0, end_offsets + sum(map(len, pending))),
            )
            yield pa.record_batch(
                {"row": batch["row"].take(last_indices), "utf8": texts}
            )
            pending, data = [], data[end_offsets[-1] :]
        pending.append(data.copy())
