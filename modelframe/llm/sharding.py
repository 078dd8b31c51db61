"""Split a corpus into shards of nearly equal size, ordered by document ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    format_string,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from modelframe.llm.prefix_sums import with_prefix_sums

ROW_OVERHEAD_BYTES = 16
TARGET_FILE_BYTES = 512 << 20


def estimate_row_bytes(text: Column) -> Column:
    """Estimate row size as the text's UTF-8 byte length (zero for null) plus a fixed per-row overhead."""
    return (zeroifnull(octet_length(text)) + ROW_OVERHEAD_BYTES).cast("long")


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a zero-based position within that shard (``slot``).

    Rows are ordered by ``doc_id``, their cumulative size is split into equal ranges, and each row is assigned to the
    range containing its midpoint. A shard's size therefore differs from the mean by less than the largest row, and a
    shard can only be empty next to a row larger than the mean shard size. ``size`` defaults to ``estimate_row_bytes``
    of the text; sizes that are null or below one are treated as one. Null IDs sort last, ties on ID are broken by a
    content hash, and each duplicate row gets its own slot.

    Returns ``document`` (the input row as a struct), ``size``, ``shard``, ``slot`` and ``offset`` (the total size of
    the preceding rows in the shard). Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = (
        estimate_row_bytes(col("text"))
        if size is None
        else greatest(size.cast("long"), lit(1))
    )
    sized_df = docs.select(struct("*").alias("document"), size.alias("size"))
    sized_df = sized_df.withColumn("content", xxhash64(col("document").cast("string")))
    order_by = [col("document.doc_id").asc_nulls_last(), "content"]
    sharded_df = with_prefix_sums(
        sized_df, order_by, {"bytes": col("size"), "rows": lit(1)}
    ).withColumn(
        "shard",
        expr(
            f"int(CAST(2 * bytes_before + size AS decimal(20)) * {n_shards:d} DIV (2 * bytes_total))"
        ),
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("row"), F.min("bytes_before").alias("byte")
    )
    slot = col("rows_before") - col("row")
    offset = col("bytes_before") - col("byte")
    # ``shard_starts_df`` has one row per shard, so it is small enough to broadcast.
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        "document", "size", "shard", slot.alias("slot"), offset.alias("offset")
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write each shard's ``slot`` and ``document`` columns, in order, as Parquet to ``<folder>/shard=<n>/part=<m>``.

    Each part is a single file holding the rows that start within one ``file_bytes`` range, so a large shard is written
    by multiple tasks in parallel. Part names sort in slot order. An existing folder is never overwritten.
    """
    if file_bytes < 1:
        raise ValueError("A file holds at least one byte.")
    part = format_string("%09d", expr(f"`offset` DIV {file_bytes:d}"))
    sharded_df = assign_shards(docs, n_shards).select(
        "shard", part.alias("part"), "slot", "document"
    )
    sorted_df = sharded_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(folder)
