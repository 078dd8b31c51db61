"""Exact deduplication by sorting the texts and comparing the full content of adjacent rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
)

from modelframe.llm.rows import (
    select_keyed_texts,
    select_one_row_per_key,
    extract_words,
)
from modelframe.operators.joins import lookup
from modelframe.runtime import materialize, ship_package

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

_SPLITTER_BYTES = 32
_RUNS_SCHEMA = (
    "key struct<rank: long, text_hash: long>, doc_id long, text_sha256 string, position long, "
    "run struct<position: long, keep_id: long, size: long>, border_content binary"
)


def fold_case_and_space(text: Column) -> Column:
    """Normalize text by lowercasing it and collapsing whitespace."""
    return array_join(extract_words(lower(text)), " ")


def find_duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
) -> DataFrame:
    """Group rows with identical text, after applying ``normalize`` if given, and choose one row to keep per group.

    Returns one row per input row with ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized
    text's ``text_sha256``. Null and empty texts form one group. Exactly one row per group is kept, even if its id or
    the entire row is duplicated. A row with a null id is kept only if all ids in its group are null. Other columns are
    ignored, and empty input produces empty output.

    Rows are range-partitioned using sampled boundaries. To keep the sample small, the partition key uses a text's
    leading bytes and digest instead of the full text. It also includes the id, which spreads very large groups across
    partitions. Runs at a batch boundary are then merged with other runs that have the same full text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest".')
    ship_package(docs.sparkSession)
    text = (
        col("text") if normalize is None else coalesce(normalize(col("text")), lit(""))
    )
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    rows = materialize(
        select_keyed_texts(docs)
        .select(
            "key",
            "doc_id",
            text.cast("binary").alias("content"),
            spark_partition_id().alias("origin"),
        )
        .withColumns(
            {
                "lead": substring("content", 1, _SPLITTER_BYTES),
                "text_sha256": sha2("content", 256),
            }
        )
        .repartitionByRange("lead", "text_sha256", id_order, "key", "origin")
        .sortWithinPartitions("lead", "text_sha256", "content", id_order, "key")
        .select(
            "key",
            "doc_id",
            "text_sha256",
            monotonically_increasing_id().alias("position"),
            "content",
        )
        .mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    )
    merged_run_agg = struct(
        F.min("position").alias("position"),
        min_by("doc_id", "position").alias("keep_id"),
        F.sum("run.size").alias("size"),
    )
    merged_runs = rows.filter(col("border_content").isNotNull()).groupBy(
        "text_sha256", "border_content"
    )
    merged_runs = merged_runs.agg(merged_run_agg.alias("merged")).drop("border_content")
    group = coalesce("merged", "run")
    return lookup(
        rows.drop("border_content"),
        merged_runs,
        ["text_sha256"],
        frequency="merged.size",
    ).select(
        "key",
        "doc_id",
        group["keep_id"].alias("keep_id"),
        group["size"].alias("group_size"),
        (group["position"] == col("position")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, returning the unmodified row that ``find_duplicate_groups`` keeps for each group."""
    return select_one_row_per_key(
        docs, find_duplicate_groups(docs, keep, normalize).filter("kept")
    )


def _find_duplicate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each row with its run of identical content. A batch's first and last runs also emit their content."""
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        first_rows = batch.select(["position", "doc_id"]).take(run_starts[run_ids])
        run_sizes = pa.array(np.diff(run_starts, append=len(batch))[run_ids])
        run = pa.StructArray.from_arrays(
            [*first_rows.columns, run_sizes], ["position", "keep_id", "size"]
        )
        null_mask = np.ones(len(batch), bool)
        null_mask[run_starts[[0, -1]]] = False
        border_content = content.take(pa.array(np.arange(len(batch)), mask=null_mask))
        yield batch.drop_columns("content").append_column("run", run).append_column(
            "border_content", border_content
        )
