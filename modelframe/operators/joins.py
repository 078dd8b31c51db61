"""Null-safe joins and skew-resistant lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, desc, explode, expr, lit, sequence
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from modelframe.functions import sqltext
from modelframe.functions.randomness import random_index
from modelframe.functions.scalar import column
from modelframe.runtime import BROADCAST_BYTES_KEY, materialize, get_size_limit

_MOST_HOT_KEYS = 10_000
_MAX_INLINED_KEYS = 64
_STREAM_SALT_BUCKETS = 16
_BYTES_PER_FIELD = 16


@dataclass(frozen=True, eq=False)
class SizedTable:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> SizedTable:
        """Materialize the DataFrame and measure its size in the same pass."""
        observation = Observation()
        row_bytes_sql = _estimate_bytes_sql("", frame.schema)
        materialized_df = materialize_fn(
            frame.observe(
                observation,
                expr("count(*) AS n_rows"),
                expr(f"sum({row_bytes_sql}) AS n_bytes"),
            )
        )
        return cls(
            materialized_df, observation.get["n_rows"], observation.get["n_bytes"] or 0
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> SizedTable:
        """Apply a filter or projection. The size is recomputed unless the full table can already be broadcast."""
        frame = transform(self.frame)
        if self.fits_broadcast:
            return replace(self, frame=frame)
        n_rows, n_bytes = frame.selectExpr(
            "count(*)", f"sum({_estimate_bytes_sql('', frame.schema)})"
        ).first()
        return SizedTable(frame, n_rows, n_bytes or 0)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_size_limit(
            self.frame.sparkSession, BROADCAST_BYTES_KEY
        )


def lookup(
    frame: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    frequency: str | None = None,
) -> DataFrame:
    """Left join ``frame`` to a lookup ``table`` that has one row per key. Null keys match each other.

    The table is broadcast if its measured size is small enough. Otherwise, rows with the most frequent (hot) keys
    are joined to a broadcast of just their matches, and only the remaining, evenly distributed rows are shuffled.
    ``frequency`` is an optional SQL expression over ``table`` that gives each key's row count in ``frame``, which
    avoids counting them. A stream's hot keys cannot be counted in advance, so all of its keys are salted.
    """
    table = table if isinstance(table, SizedTable) else SizedTable.of(table)
    keyed_df = _with_join_key(frame, keys, keep_keys=True)
    lookup_df = _with_join_key(table.frame, keys, keep_keys=False)
    if table.fits_broadcast:
        return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")
    if frame.isStreaming:
        salted_df = keyed_df.withColumn(
            "_salt",
            random_index(
                lit(_STREAM_SALT_BUCKETS), 0, "salt", expr("string(struct(*))")
            ),
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df, ["_key", "_salt"], "left").drop(
            "_key", "_salt"
        )
    key_counts_df = (
        lookup_df.selectExpr("_key", f"{frequency} AS count")
        if frequency
        else keyed_df.groupBy("_key").count()
    )
    hot_keys_df = materialize(
        key_counts_df.orderBy(desc("count")).limit(_MOST_HOT_KEYS).select("_key")
    )
    hot_lookup_df = lookup_df.join(broadcast(hot_keys_df), "_key", "left_semi")
    hot_df = keyed_df.join(broadcast(hot_keys_df), "_key", "left_semi").join(
        broadcast(hot_lookup_df), "_key", "left"
    )
    cold_df = keyed_df.join(broadcast(hot_keys_df), "_key", "left_anti").join(
        lookup_df.hint("merge"), "_key", "left"
    )
    return hot_df.unionByName(cold_df).drop("_key")


def with_mapped_column(
    frame: DataFrame, mapping_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Like ``lookup`` for one value column. A small mapping is inlined as a CASE expression to avoid a join."""
    pairs_df = mapping_df.select(column(key), column(value_col))
    head_rows = pairs_df.limit(_MAX_INLINED_KEYS + 1).collect()
    if len(head_rows) > _MAX_INLINED_KEYS:
        return lookup(frame, pairs_df, [key])
    case_sql = sqltext.case(
        sqltext.quote(key), {k: sqltext.literal(v) for k, v in head_rows}
    )
    return frame.withColumn(value_col, expr(case_sql).cast(pairs_df.schema[1].dataType))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join of any type in which null keys match. The key columns appear once in the result."""
    left, right = (
        _with_join_key(side, keys, keep_keys=False) for side in (left, right)
    )
    return left.join(right, "_key", how).select("_key.*", "*").drop("_key")


def _with_join_key(frame: DataFrame, keys: Sequence[str], keep_keys: bool) -> DataFrame:
    """Pack the join keys into a ``_key`` struct. Unlike plain columns, struct fields compare equal when both are null."""
    passthrough_cols = (
        ["*"]
        if keep_keys
        else [sqltext.quote(name) for name in frame.columns if name not in keys]
    )
    return frame.selectExpr(
        f"struct({', '.join(map(sqltext.quote, keys))}) AS _key", *passthrough_cols
    )


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes, erring on the high side."""
    if isinstance(data_type, StructType):
        prefix = f"{value_sql}." if value_sql else ""
        return sqltext.balanced_sum(
            [
                _estimate_bytes_sql(prefix + sqltext.quote(field.name), field.dataType)
                for field in data_type
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"({_BYTES_PER_FIELD} + coalesce(octet_length({value_sql}), 0))"
    return (
        str(_BYTES_PER_FIELD)
        if isinstance(data_type, AtomicType)
        else _estimate_bytes_sql(f"string({value_sql})", StringType())
    )
