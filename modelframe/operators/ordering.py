"""Compute row numbers and running totals without shuffling an entire group into a single task.

Rows are split into slices, which are contiguous ranges of the sort order. Per-slice totals determine each slice's
offset, which is added to the result of a window function evaluated within the slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    rank,
    shiftright,
    spark_partition_id,
    struct,
)

from modelframe.functions.randomness import row_hash
from modelframe.functions.scalar import column
from modelframe.operators.joins import SizedTable, lookup
from modelframe.runtime import GROUP_ROWS_KEY, materialize, get_size_limit

_SLICES_PER_PARTITION = 8


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each named expression's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within each group. Range partitioning samples the data, so slices are balanced for any
    distribution of values. They are materialized before use because resampling would produce different boundaries.
    """
    order_by = [column(key) for key in order_by]
    sliced_df = df.repartitionByRange(*map(column, by), *order_by).withColumn(
        "_slice_no", spark_partition_id()
    )
    return _compute_running_totals(materialize(sliced_df), order_by, sum_exprs, by)


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, order_by, {output_col: lit(1)}, by).drop(
        f"{output_col}_total"
    )


def with_ranks(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank by descending value within each group. Ties share a rank, as in SQL ``RANK``."""
    table = SizedTable.of(df)
    if table.n_rows <= get_size_limit(df.sparkSession, GROUP_ROWS_KEY):
        rank_window = Window.partitionBy(*map(column, by)).orderBy(
            column(value_col).desc()
        )
        return table.frame.withColumn(output_col, rank().over(rank_window))
    counts = table.frame.groupBy(*map(column, by), column(value_col)).agg(
        count("*").alias("_tied")
    )
    ranks = with_running_totals(
        counts, [column(value_col).desc()], {"_through": col("_tied")}, by
    ).select(
        *map(column, by),
        column(value_col),
        F.expr("int(_through - _tied + 1)").alias(output_col),
    )
    return lookup(table.frame, ranks, [*by, value_col])


def with_random_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a random 0-based position within each group, and the group size as ``<output_col>_total``.

    Rows are ordered by a hash of the unique ``key_cols``, whose leading bits give balanced slices without sampling.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bits = (n_partitions * _SLICES_PER_PARTITION).bit_length()
    sort_hash = row_hash(seed, f"order/{output_col}", *key_cols)
    sliced_df = df.withColumns(
        {"_hash": sort_hash, "_slice_no": shiftright(sort_hash, 64 - n_bits)}
    )
    numbered_df = _compute_running_totals(
        sliced_df, [col("_hash"), *map(column, key_cols)], {output_col: lit(1)}, by
    )
    return numbered_df.withColumn(output_col, col(output_col) - 1).drop("_hash")


def select_rows_at_positions(
    df: DataFrame, order_by: Sequence[str | Column], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at the given 1-based positions in the sort order. A ``range`` may be of any length."""
    position = col("_position")
    if isinstance(positions, range) and positions:
        first, last = sorted([positions[0], positions[-1]])
        condition = position.between(first, last) & (
            (position - first) % positions.step == 0
        )
    else:
        condition = position.isin(*positions)
    return (
        with_row_numbers(df, order_by, "_position").filter(condition).drop("_position")
    )


def _compute_running_totals(
    df: DataFrame,
    order_by: list[Column],
    sum_exprs: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    # A struct key makes the join null-safe and lets the window and the join share one shuffle.
    keyed_df = df.withColumn("_slice", struct(*map(column, by), "_slice_no")).drop(
        "_slice_no"
    )
    group_window = Window.partitionBy(
        *[col("_slice").getField(name) for name in by]
    ).orderBy("_slice._slice_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        keyed_df.groupBy("_slice")
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .select(
            "_slice",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sum_exprs
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in sum_exprs
            ],
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed_df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()}
        )
        .join(offsets, "_slice")
        .withColumns({name: col(name) + col(f"_before_{name}") for name in sum_exprs})
        .drop("_slice", *[f"_before_{name}" for name in sum_exprs])
    )
