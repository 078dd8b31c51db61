"""Join fine-grained text items (words, windows, edges) to corpus-wide results computed for them.

Each document has hundreds of these items, too many to shuffle as individual rows with their own positions.
Instead, documents are partitioned into blocks of bounded size. A block sends one request per distinct item, batched
into one message per hash bucket, and the responses are cogrouped with the block and matched by position. This limits
skew: a bucket receives an item at most once per block, however frequent it is. Messages are shuffled in bundles
according to a ``RoutingPlan`` with bounded fan-out.

A block's content and order depend only on its rows, so a retried task rebuilds exactly the same block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64

from modelframe.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    run_start_mask,
    rebatch_by_text_size,
    to_binary,
)
from modelframe.llm.routing import (
    BUNDLE_SCHEMA,
    DEFAULT_FAN_OUT,
    FAN_OUT_KEY,
    RoutingPlan,
    unpack_bundles,
)
from modelframe.llm.rows import select_keyed_texts
from modelframe.runtime import ship_package, union_all

_MIN_SPLIT_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_ROWS = 512
_BLOCKS_PER_CORE = 2


class DocumentBlock:
    """The documents in one block, sorted by id, and the responses the block has received."""

    def __init__(self, rows: pa.Table, bundles: pa.Table | None, n_buckets: int):
        rows = rows.sort_by([("rank", "ascending"), ("text_hash", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.ranks = rows["rank"].to_numpy()
        self.text_hashes = rows["text_hash"].to_numpy()
        decompress = zstandard.ZstdDecompressor().decompress
        self.texts = pa.array(
            [decompress(blob) for blob in rows["packed"].to_numpy()], pa.binary()
        ).view(pa.string())
        self._bundles = bundles
        self._n_buckets = n_buckets

    def answers(self, topic: str, keys: np.ndarray) -> pa.Array:
        """Return the response to each request for ``topic``. ``keys`` must match the keys sent with the requests."""
        if not len(keys):
            return pa.array([], pa.binary())
        entries, _ = _deserialize_entries(
            unpack_bundles(self._bundles.filter(pc.field("topic") == topic))
        )
        order, _ = _sort_by_bucket(keys, self._n_buckets)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return entries.take(inverse_order)


@dataclass(frozen=True, eq=False)
class BlockedCorpus:
    """A corpus partitioned into blocks. All passes in a query reuse the same shuffle of the compressed texts."""

    rows: DataFrame
    count: int
    replies: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int | None, split_share: float = 0.5
    ) -> BlockedCorpus:
        """Partition the documents into blocks that average at most ``block_bytes`` of text.

        The default is ``split_share`` times the session's file split size, a proxy for how much data a task can hold.
        """
        spark = docs.sparkSession
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        block_bytes = block_bytes or int(
            split_share * max(split_bytes, _MIN_SPLIT_BYTES)
        )
        ship_package(spark)
        n_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0
        )
        n_blocks = max(
            -(-n_bytes // block_bytes),
            _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        rows = select_keyed_texts(docs).select(
            xxhash64("key").alias("key_hash"), "key.*", "doc_id", "text"
        )
        schema = "rank long, text_hash long, doc_id long, block int, packed binary"
        return cls(
            rows.mapInArrow(lambda batches: _assign_blocks(batches, n_blocks), schema),
            n_blocks,
        )

    def map(self, func: Callable[[DocumentBlock], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        n_blocks = self.count

        def process_block(rows, bundles):
            result = func(DocumentBlock(rows, bundles, n_blocks))
            return pa.Table.from_batches(
                result.to_batches(_OUTPUT_BATCH_ROWS), result.schema
            )

        grouped = self._one_per_task(self.rows, "block")
        if not self.replies:
            return grouped.applyInArrow(lambda rows: process_block(rows, None), schema)
        return grouped.cogroup(
            self._one_per_task(union_all(self.replies), "station")
        ).applyInArrow(process_block, schema)

    def join(
        self,
        topic: str,
        request_fn: Callable[[DocumentBlock], tuple[np.ndarray, pa.Array]],
        response_fn: Callable[[pa.Array], pa.Array],
    ) -> BlockedCorpus:
        """Send each block's requests and attach the responses for later tasks to read with ``DocumentBlock.answers``.

        ``request_fn`` returns a 64-bit hash key and a binary payload per request. Requests with the same key go to the
        same bucket. ``response_fn`` receives all requests in a bucket and returns a binary response for each.
        """
        plan = RoutingPlan.between(
            self.count,
            int(self.rows.sparkSession.conf.get(FAN_OUT_KEY, str(DEFAULT_FAN_OUT))),
        )

        def send_requests(block):
            keys, requests = request_fn(block)
            order, buckets = _sort_by_bucket(keys, plan.count)
            bucket_starts = np.flatnonzero(run_start_mask(buckets))
            header = {
                "sender": np.full(len(bucket_starts), block.number),
                "receiver": buckets[bucket_starts],
            }
            return plan.bundled(
                pa.table(
                    header
                    | _serialize_entries(
                        requests.take(order), np.append(bucket_starts, len(order))
                    )
                )
            )

        def handle_requests(bundles):
            messages = unpack_bundles(bundles)
            requests, offsets = _deserialize_entries(messages)
            header = {"sender": messages["receiver"], "receiver": messages["sender"]}
            return plan.bundled(
                pa.table(header | _serialize_entries(response_fn(requests), offsets))
            )

        grouped_requests = self._one_per_task(
            plan.delivered(self.map(send_requests, BUNDLE_SCHEMA)), "station"
        )
        responses = plan.delivered(
            grouped_requests.applyInArrow(handle_requests, BUNDLE_SCHEMA)
        )
        return replace(
            self, replies=(*self.replies, responses.withColumn("topic", lit(topic)))
        )

    def _one_per_task(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.count, partition_col).groupBy(partition_col)


def _assign_blocks(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Assign rows to blocks by key hash and compress their texts. Duplicate keys go round-robin to avoid skew."""
    compress = zstandard.ZstdCompressor().compress
    key_counts = Counter()
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        block_ids = []
        for key in batch["key_hash"].to_pylist():
            block_ids.append((key + key_counts[key]) % n_blocks)
            key_counts[key] += 1
        compressed = [
            compress(text)
            for text in batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        passthrough_columns = batch.select(["rank", "text_hash", "doc_id"]).columns
        yield pa.record_batch(
            [
                *passthrough_columns,
                pa.array(block_ids, pa.int32()),
                pa.array(compressed, pa.binary()),
            ],
            names=["rank", "text_hash", "doc_id", "block", "packed"],
        )


def _sort_by_bucket(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    buckets = (keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _serialize_entries(entries: pa.Array, offsets: np.ndarray) -> dict[str, pa.Array]:
    data, entry_offsets = from_binary(entries)
    lengths = np.diff(entry_offsets).astype(np.uint32)
    return {
        "lengths": to_binary(lengths, offsets),
        "entries": to_binary(data, entry_offsets[offsets]),
    }


def _deserialize_entries(messages: pa.Table) -> tuple[pa.Array, np.ndarray]:
    lengths, offsets = from_binary(messages["lengths"].combine_chunks(), np.uint32)
    data, _ = from_binary(messages["entries"].combine_chunks())
    return to_binary(data, lengths_to_offsets(lengths)), offsets
