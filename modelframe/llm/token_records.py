"""Store token ids in length-delimited binary records, with a separate index for random access.

A folder contains ``records/*.bin``, the Parquet table ``index`` and the single-row table ``manifest``. All numbers are
little-endian. The record layout is::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, uint8 non-null flag for doc_id, uint8 bytes per token id, the token ids
    uint32  masked CRC-32 of the payload

Masking rotates the checksum and adds a constant, so it stays reliable for data that embeds its own checksums.
Each task attempt writes a separate file, and only files referenced by the index are read. A failed or retried task
can therefore leave an orphaned file, but cannot corrupt the output.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from modelframe.llm.files import resolve_folder_uri
from modelframe.llm.prefix_sums import with_prefix_sums
from modelframe.llm.ragged import (
    lengths_to_offsets,
    split_batch_by_size,
    rebatch_by_text_size,
)
from modelframe.llm.rows import select_keyed_texts
from modelframe.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from modelframe.runtime import materialize, ship_package, create_local_df
from modelframe.sources.tables import read_table, write_table

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<q?B")
_MASK_DELTA = 0xA282EAD8
_BATCH_BYTES = 8 << 20


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(
    docs: DataFrame, folder: str, tokenizer: Tokenizer, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write one record per row in ascending ``doc_id`` order.

    The index stores each record's ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start`` (the total
    token count of all preceding records). A null or empty text is encoded as just ``end_id``. Null ids sort last, ties
    on id are broken by text hash, and duplicate rows each get a record. Other columns are ignored, and empty input
    produces an empty index. The folder must be accessible to all executors. Fails if it already contains records.
    """
    spark = docs.sparkSession
    ship_package(spark)
    digest = hashlib.sha256(tokenizer.definition.encode()).hexdigest()
    write_table(
        create_local_df(
            spark, [(digest, end_id)], "tokenizer_sha256 string, end_id long"
        ),
        folder,
        "manifest",
    )
    write_file = partial(
        _write_file,
        folder=resolve_folder_uri(spark, f"{folder}/records"),
        tokenizer=tokenizer,
        end_id=end_id,
    )
    index_entries = materialize(
        select_keyed_texts(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange("key", "origin")
        .sortWithinPartitions("key")
        .select("doc_id", "text")
        .mapInArrow(
            write_file,
            "doc_id long, file string, offset long, n_bytes long, n_tokens long",
        )
    )
    index = with_prefix_sums(
        index_entries, ["file", "offset"], {"tokens": col("n_tokens")}
    )
    write_table(
        index.withColumnRenamed("tokens_before", "start").drop("tokens_total"),
        folder,
        "index",
    )


def read_records(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Read and validate all records, in write order or, if ``seed`` is given, in random order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``id_bytes`` (the token ids as little-endian uint32 values).
    Only the index is shuffled; tasks fetch their records by offset. A corrupt record raises ``CorruptRecordError``.
    """
    ship_package(spark)
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    # Index rows are much smaller than the records they reference, so Spark must not coalesce their partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_table(spark, folder, "index")
        .select("file", "offset", "n_bytes", "start")
        .repartitionByRange(n_partitions, sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            partial(
                _fetch_records, folder=resolve_folder_uri(spark, f"{folder}/records")
            ),
            "doc_id long, start long, n_tokens long, id_bytes binary",
        )
    )


def frame(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its payload."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if frame(payload) != record:
        raise CorruptRecordError(
            "A token record does not match its length or checksums."
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, tokenizer: Tokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a single file whose name sorts by partition id, and yield its index entries."""
    batches = rebatch_by_text_size(batches, _BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    storage_dtype = (
        tokenizer.narrow_id
        if end_id <= np.iinfo(tokenizer.narrow_id).max
        else TOKEN_ID_DTYPE
    )
    file_name = f"part-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.bin"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{file_name}") as sink:
        for batch in chain([first_batch], batches):
            token_ids, bounds = tokenizer.encode_texts(batch["text"], end_id)
            token_ids = token_ids.astype(storage_dtype)
            records = [
                frame(
                    _DOCUMENT.pack(doc_id or 0, doc_id is not None, token_ids.itemsize)
                    + token_ids[start:end].tobytes()
                )
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(bounds)
                )
            ]
            n_bytes = np.array([len(record) for record in records])
            location_columns = {
                "file": [file_name] * len(batch),
                "offset": sink.tell() + lengths_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
            }
            sink.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **location_columns,
                    "n_tokens": np.diff(bounds),
                }
            )


def _fetch_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for input_batch in batches:
        for batch in split_batch_by_size(
            input_batch, input_batch["n_bytes"].to_numpy(), _BATCH_BYTES
        ):
            locations = list(
                zip(
                    *(batch[name].to_pylist() for name in ("file", "offset", "n_bytes"))
                )
            )
            records_by_file = {}
            for file_name, file_locations in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with fs.open_input_file(f"{path}/{file_name}") as source:
                    records_by_file[file_name] = _read_ranges(
                        source, [location[1:] for location in file_locations]
                    )
            doc_ids, token_ids = zip(
                *(
                    _parse_payload(decode_record(records_by_file[file_name][offset]))
                    for file_name, offset, _ in locations
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"],
                    "n_tokens": [len(ids) for ids in token_ids],
                    "id_bytes": [ids.tobytes() for ids in token_ids],
                }
            )


def _read_ranges(
    source: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> dict[int, bytes]:
    """Read ascending ``(offset, size)`` ranges into a dict keyed by offset, coalescing contiguous reads."""
    offsets, sizes = np.array(byte_ranges).T
    data_by_offset = {}
    for run in np.split(
        np.arange(len(byte_ranges)), np.flatnonzero(np.diff(offsets) != sizes[:-1]) + 1
    ):
        data = source.read_at(sizes[run].sum(), offsets[run[0]])
        data_by_offset.update(
            zip(
                offsets[run].tolist(),
                (
                    data[start:end]
                    for start, end in pairwise(lengths_to_offsets(sizes[run]))
                ),
            )
        )
    return data_by_offset


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, bytes_per_token = _DOCUMENT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_DOCUMENT.size
    ).astype(TOKEN_ID_DTYPE)
