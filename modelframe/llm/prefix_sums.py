"""Distributed exclusive prefix sums, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from modelframe.runtime import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], values: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before`` (the sum over all preceding rows) and ``<name>_total`` for each entry in ``values``.

    Rows that tie on ``order_by`` must be interchangeable. Ties are broken by input partition ID, so even a heavily
    skewed key is spread across partitions. The partitioned data is materialized before use, because resampling would
    produce different range boundaries.
    """
    order_by = [*order_by, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_part", spark_partition_id())
    )
    preceding_partitions = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_part")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_part",
            *[
                zeroifnull(F.sum(name).over(preceding_partitions)).alias(
                    f"{name}_before"
                )
                for name in values
            ],
            *[
                F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
                for name in values
            ],
        )
    )
    local_sums = {
        name: zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    # ``offsets_df`` has one row per partition, so it is small enough to broadcast.
    return (
        partitioned_df.join(broadcast(offsets_df), "_part")
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before") + local_sums[name]
                for name in values
            }
        )
        .drop("_part", "_origin")
    )
