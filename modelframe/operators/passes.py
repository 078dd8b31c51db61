"""Sum array-valued statistics, such as gradients and histograms, over a table.

A kernel maps one bounded block of rows to a dictionary of statistics. Each task computes partial sums over its
blocks, executors merge them by key, and only the totals reach the driver. One pass serves any number of models.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from modelframe.functions import sqltext
from modelframe.runtime import GROUP_ROWS_KEY, materialize, ship_package, get_size_limit

Totals = dict[Hashable, Any]
# Reduces a key's total on an executor, so that only the final result is collected to the driver.
FinalizeFn = Callable[[Hashable, Any], Any]

BLOCK_ROWS = 1 << 14
ANY_LABEL = -1

_CHUNK_VALUES = 1 << 22
_MIN_ROWS_PER_TASK = 2000
_GROUPS_PER_TASK = 2
_TASKS_PER_CORE = 6
_MERGES_PER_TASK = 16
_MERGE_BUCKETS = 32
_BLOCK_SCHEMA = "label int, payload binary"
_PARTIAL_SCHEMA = "key string, lane int, payload binary"


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for a pass over ``n_rows``: one per core, unless the input is very small or very large."""
    cores = spark.sparkContext.defaultParallelism
    max_rows = _GROUPS_PER_TASK * get_size_limit(spark, GROUP_ROWS_KEY)
    return max(
        min(cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / max_rows),
        1,
    )


def to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert numeric Arrow columns to a column-major matrix, mapping null to NaN."""
    matrix = np.empty((table.num_rows, table.num_columns), order="F")
    for index, values in enumerate(table.columns):
        matrix[:, index] = values.to_numpy(zero_copy_only=False)
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric lists to a matrix."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def narrowest(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless unsigned integer dtype of up to 32 bits, or return the values unchanged."""
    if not (
        values.min(initial=0) >= 0 and (max_value := values.max(initial=0)) < 1 << 32
    ):
        return values
    downcast = values.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, values) else values


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's Arrow batches into tables of a few million values."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += max(
            batch.num_rows * batch.num_columns,
            batch.nbytes // 8 if batch.num_rows else 0,
        )
        if size >= _CHUNK_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def iter_indices_by_label(
    labels: np.ndarray, max_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label with its row indices, in evenly sized chunks of at most ``max_rows``."""
    order = np.argsort(labels, kind="stable")
    for label_indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        for chunk in (
            np.array_split(label_indices, -(-len(label_indices) // max_rows))
            if len(label_indices)
            else ()
        ):
            yield int(labels[label_indices[0]]), chunk


def aggregate_rows(
    df: DataFrame,
    kernel: Callable[[pa.Table], Iterable[tuple[Hashable, Any]]],
    finalize_fn: FinalizeFn | None = None,
) -> Totals:
    """Apply the kernel to each chunk of rows and sum the results by key in a single pass."""
    ship_package(df.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_partials(
            _sum_by_key(
                item for table in iter_chunks(batches) for item in kernel(table)
            )
        )

    return _combine_partials(
        df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA), None, finalize_fn
    )


@dataclass(frozen=True, eq=False)
class BlockTable:
    """A table packed into labeled blocks of arrays to avoid converting its rows on every pass."""

    frame: DataFrame
    partitions: int | None = None
    changes: tuple[Callable[[Any], Any], ...] = ()

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        build_fn: Callable[[pa.Table], Iterable[tuple[int, Any]]],
        n_partitions: int | None = None,
    ) -> BlockTable:
        """Convert each chunk of rows into labeled blocks using ``build_fn``.

        The first pass caches the blocks on the executors until ``close``; lost blocks are recomputed from lineage.
        """
        ship_package(df.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_chunks(batches):
                yield from (
                    _serialize_block(label, block) for label, block in build_fn(table)
                )

        return cls(df.mapInArrow(pack_partition, _BLOCK_SCHEMA).persist(), n_partitions)

    @classmethod
    def of_groups(
        cls,
        df: DataFrame,
        label: str,
        build_fn: Callable[[pa.Table], Any],
        n_partitions: int,
    ) -> BlockTable:
        """Like ``pack``, but build one block per integer ``label``. The row count per label must be bounded."""
        ship_package(df.sparkSession)

        def pack_group(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_serialize_block(table[label][0].as_py(), build_fn(table))]
            )

        groups = df.repartitionById(n_partitions, label).groupBy(label)
        return cls(
            groups.applyInArrow(pack_group, _BLOCK_SCHEMA).persist(), n_partitions
        )

    def map(self, transform: Callable[[Any], Any]) -> BlockTable:
        """Lazily apply ``transform`` to every block each time it is read."""
        return replace(self, changes=(*self.changes, transform))

    def labeled(self, labels: Iterable[int]) -> BlockTable:
        """Filter to the blocks with one of the given labels or with ``ANY_LABEL``."""
        # Unlike an IN list, an array is not inlined in the generated code, so all passes can reuse that code.
        labels_sql = sqltext.array({ANY_LABEL, *labels})
        return replace(
            self, frame=self.frame.where(f"array_contains({labels_sql}, label)")
        )

    def stored(self) -> BlockTable:
        """Apply pending ``map`` transforms and materialize the blocks to shared storage."""
        return BlockTable(materialize(self._changed()), self.partitions)

    def cached(self) -> BlockTable:
        """Like ``stored``, but cache on the executors from the next pass until ``close``; lost blocks are recomputed."""
        return BlockTable(self._changed().persist(), self.partitions)

    def close(self) -> None:
        self.frame.unpersist()

    def total(
        self, kernel: Callable[[Any], Totals], finalize_fn: FinalizeFn | None = None
    ) -> Totals:
        """Apply the kernel to each block and sum the results by key."""
        transforms = self.changes

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = map(kernel, _deserialize_payloads(batches, transforms))
            return _serialize_partials(
                _sum_by_key(item for result in results for item in result.items())
            )

        return _combine_partials(
            self.frame.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA),
            self.partitions,
            finalize_fn,
        )

    def regroup(
        self,
        split_fn: Callable[[Any], Iterable[tuple[int, Any]]],
        merge_fn: Callable[[int, list], Any],
        n_groups: int,
    ) -> BlockTable:
        """Split blocks into parts, shuffle by group ID and merge each group into a block. Group size must be bounded."""

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                part for batch in batches for part in zip(*batch.to_pydict().values())
            )
            for group, group_parts in groupby(parts, key=itemgetter(0)):
                yield _serialize_block(
                    group,
                    merge_fn(
                        group,
                        [pickle.loads(payload) for _, payload in sorted(group_parts)],
                    ),
                )

        cores = self.frame.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_groups, _TASKS_PER_CORE * cores), n_groups // _MERGES_PER_TASK, 1
        )
        parts_df = self.rows(
            lambda block: starmap(_serialize_block, split_fn(block)), _BLOCK_SCHEMA
        )
        shuffled_df = parts_df.repartitionById(n_tasks, "label").sortWithinPartitions(
            "label"
        )
        return BlockTable(
            shuffled_df.mapInArrow(merge_partition, _BLOCK_SCHEMA), n_tasks
        )

    def rows(
        self, to_batches: Callable[[Any], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``to_batches`` to every block."""
        transforms = (*self.changes, to_batches)
        return self.frame.mapInArrow(
            lambda batches: chain.from_iterable(
                _deserialize_payloads(batches, transforms)
            ),
            schema,
        )

    def collect(self) -> dict[int, Any]:
        """Collect the output of ``regroup``, keyed by group. Intended for blocks that hold fitted models, not rows."""
        return {label: pickle.loads(payload) for label, payload in self.frame.collect()}

    def _changed(self) -> DataFrame:
        transforms = self.changes

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    _serialize_block,
                    batch.column("label").to_pylist(),
                    _deserialize_payloads([batch], transforms),
                )

        return self.frame.mapInArrow(transform_partition, _BLOCK_SCHEMA)


def _combine_partials(
    partials: DataFrame, n_partitions: int | None, finalize_fn: FinalizeFn | None
) -> Totals:
    """Sum the partial aggregates, merging by bucket on the executors first unless partitions are known to be few."""

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_partials(
            {
                key: finalize_fn(key, value)
                for key, value in _sum_by_key(_deserialize_payloads(batches)).items()
            }
        )

    if n_partitions is None or n_partitions > _MERGE_BUCKETS:
        partials = partials.repartition("key", "lane").mapInArrow(
            _merge_partials, _PARTIAL_SCHEMA
        )
    if finalize_fn is not None:
        partials = partials.repartition("key").mapInArrow(
            finalize_partition, _PARTIAL_SCHEMA
        )
    return _sum_by_key(pickle.loads(row["payload"]) for row in partials.collect())


def _serialize_block(label: int, block: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "label": pa.array([label], pa.int32()),
            "payload": pa.array([pickle.dumps(block)]),
        }
    )


def _deserialize_payloads(
    batches: Iterable[pa.RecordBatch], transforms: Iterable[Callable[[Any], Any]] = ()
) -> Iterator[Any]:
    items = (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch.column("payload")
    )
    for transform in transforms:
        items = map(transform, items)
    return items


def _serialize_partials(totals: Mapping[Hashable, Any]) -> Iterator[pa.RecordBatch]:
    if totals:
        bucket_ids = pa.array(
            [TaskContext.get().partitionId() % _MERGE_BUCKETS] * len(totals), pa.int32()
        )
        payloads = [pickle.dumps(item) for item in totals.items()]
        yield pa.record_batch(
            {
                "key": [repr(key) for key in totals],
                "lane": bucket_ids,
                "payload": payloads,
            }
        )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _serialize_partials(_sum_by_key(_deserialize_payloads(batches)))


def _sum_by_key(items: Iterable[tuple[Hashable, Any]]) -> dict[Hashable, Any]:
    totals: dict[Hashable, Any] = {}
    for key, value in items:
        totals[key] = _add(totals[key], value) if key in totals else value
    return totals


def _add(left: Any, right: Any) -> Any:
    return tuple(map(_add, left, right)) if isinstance(left, tuple) else left + right
