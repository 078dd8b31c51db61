"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from modelframe.operators.joins import lookup
from modelframe.runtime import GROUP_ROWS_KEY, get_size_limit, materialize_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until every component is a star. The steps never
    increase the edge count, and each iteration at least halves the length of a chain.
    """
    oriented_edges = edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    current_edges, n_edges, n_changed = _materialize_edges(
        oriented_edges.withColumn("moved", lit(True))
    )
    while n_changed:
        n_partitions = -(-n_edges // get_size_limit(edges.sparkSession, GROUP_ROWS_KEY))
        next_edges = _small_star(_large_star(current_edges.coalesce(n_partitions)))
        current_edges, n_edges, n_changed = _materialize_edges(
            next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Write the edges to Parquet and return the resulting DataFrame, the edge count and the number of changed edges.

    A checkpoint would propagate the optimizer's size estimate, whose digit count multiplies with every iteration until
    query planning stalls.
    """
    observation = Observation()
    materialized_df = materialize_parquet(
        edges.observe(
            observation, count("*").alias("all"), count_if("moved").alias("moved")
        )
    )
    return materialized_df, observation.get["all"], observation.get["moved"]


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbor, if it has a smaller one."""
    joined_df = lookup(
        edges.select("high", "low"),
        _min_neighbors(edges).withColumnRenamed("high", "low"),
        ["low"],
    )
    return joined_df.select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    is_changed = col("low") != col("least")
    return lookup(edges, _min_neighbors(edges), ["high"]).select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (is_changed | col("moved")).alias("moved"),
    )
