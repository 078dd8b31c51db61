"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelframe.llm.ragged import rebatch_by_text_size
from modelframe.llm.rows import select_keyed_texts
from modelframe.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from modelframe.runtime import ship_package

_BATCH_BYTES = 8 << 20
_SEQUENCES_PER_PARTITION = 1 << 32
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("id_bytes", pa.binary())]
)


class DocumentChunk(NamedTuple):
    """A contiguous slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> DocumentChunk:
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


PackingBin = list[DocumentChunk]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``id_bytes`` (its token ids as little-endian uint32).

    Each partition is packed independently in id order, so there is no shuffle and the sequences depend on the input
    partitioning. A long document fills whole sequences, and its remainder is packed like a short document. Chunks are
    only split further at the end of a partition, to fill bins that would need more than ``max_padding`` padding tokens.
    Set ``max_padding`` to ``capacity`` to disable this.

    A null or empty text encodes to just ``end_id``. Every row is a separate document, even if it is a duplicate or its
    id is null or repeated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bins = OpenBins(capacity)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            token_ids, offsets = tokenizer.encode_texts(batch["text"], end_id)
            full_bins = []
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                document = DocumentChunk(doc_id, end - start, 0, token_ids[start:end])
                full_bins += [
                    open_bins.place(document.part(pos, pos + capacity))
                    for pos in range(0, end - start, capacity)
                ]
            yield _bins_to_record_batch(filter(None, full_bins), sequence_ids)
        yield _bins_to_record_batch(open_bins.close(max_padding), sequence_ids)

    ship_package(docs.sparkSession)
    sorted_docs = (
        select_keyed_texts(docs).sortWithinPartitions("key").select("doc_id", "text")
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA))


def build_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    ``id_bytes`` is padded to ``capacity`` tokens. ``doc_ids`` and ``lengths`` describe the chunks, for attention masks.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "id_bytes")))
    sequence_bytes = aggregate(
        col("parts.id_bytes"), lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                sequence_bytes,
                capacity * TOKEN_ID_DTYPE.itemsize,
                lit(TOKEN_ID_DTYPE.type(pad_id).tobytes()),
            ).alias("id_bytes"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


class OpenBins:
    """Tracks a partition's partially filled bins and the number of bins at each fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._by_level: list[list[PackingBin]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level (0 for a new bin) where adding a chunk minimizes the sum of squared bin counts.

        Empty and full bins are excluded from the sum, and ties go to the fullest bin.
        """
        source_counts = self._counts[: self._capacity - length + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self._counts[length:] + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            self._capacity
            - length
            - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def place(self, chunk: DocumentChunk) -> PackingBin | None:
        """Add a chunk to a bin at the best fill level, and return the bin if it is now full."""
        bin_, level = [], self.best_level(len(chunk.ids))
        if level:
            bin_ = self._by_level[level].pop()
            self._counts[level] -= 1
        bin_.append(chunk)
        level += len(chunk.ids)
        if level == self._capacity:
            return bin_
        self._by_level[level].append(bin_)
        self._counts[level] += 1
        return None

    def close(self, max_padding: int) -> Iterator[PackingBin]:
        """Flush all bins. Among those needing more than ``max_padding`` padding, fill the fullest from the emptiest."""
        min_level = max(self._capacity - max_padding, 0)
        yield from (bin_ for bins in self._by_level[min_level:] for bin_ in bins)
        underfilled = deque(
            bin_ for bins in self._by_level[:min_level] for bin_ in bins
        )
        while underfilled:
            bin_ = underfilled.pop()
            free_space = self._capacity - sum(len(chunk.ids) for chunk in bin_)
            while free_space and underfilled:
                chunk = underfilled[0].pop()
                bin_.append(chunk.part(0, free_space))
                if len(chunk.ids) > free_space:
                    underfilled[0].append(chunk.part(free_space))
                elif not underfilled[0]:
                    underfilled.popleft()
                free_space -= len(bin_[-1].ids)
            yield bin_


def _bins_to_record_batch(
    bins: Iterable[PackingBin], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = [
        (
            chunk.doc_id,
            chunk.start,
            len(chunk.ids),
            chunk.doc_tokens,
            sequence_id,
            offset,
            chunk.ids.tobytes(),
        )
        for bin_, sequence_id in zip(bins, sequence_ids)
        for chunk, offset in zip(
            bin_, accumulate((len(chunk.ids) for chunk in bin_), initial=0)
        )
    ]
    return pa.record_batch(
        [[row[index] for row in rows] for index in range(len(_PACKED_SCHEMA))],
        schema=_PACKED_SCHEMA,
    )
