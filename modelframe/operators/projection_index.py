"""An approximate k-nearest-neighbor self-join for high-dimensional points, with measured recall.

A *tree* sorts the points by the side they lie on of each of several random hyperplanes through their mean, then splits
that order into equal-sized leaves (after Bawa, Condie and Ganesan 2005). Each leaf is searched by brute force. Leaf
size is bounded for any data, even if most points are identical. Trees are added until a bounded sample reaches the
target recall, measured against an exact search over all points. The number needed depends on how clustered the data is.

Every tree shuffles all points, and unclustered data needs increasingly many trees. When it is cheaper, the points are
randomly partitioned into a few bounded blocks instead, and each pair of blocks is searched by brute force in one task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from modelframe.functions.randomness import random_index, row_hash
from modelframe.functions.solvers import ConvergenceError
from modelframe.operators.ordering import with_running_totals
from modelframe.operators.passes import (
    matrix_to_list_array,
    list_array_to_matrix,
    iter_indices_by_label,
    aggregate_rows,
)
from modelframe.runtime import materialize, materialize_and_release, union_all

_NUM_HYPERPLANES = 48
_FIRST_TREES, _MOST_TREES_AT_ONCE = 4, 32
_ROWS_PER_STEP = 4096
_LEAST_BLOCKS = 12
_BLOCK_VALUES = 1 << 22
_PAIRS_PER_STEP = 1 << 23
# Processing a point in one more tree costs about as much as this many pairwise comparisons.
_PAIRS_PER_TREE = 8192

_log = logging.getLogger(__name__)


class NeighborSearchResult(NamedTuple):
    """The points with their ``neighbors``, the recall measured on the sample, and the number of trees used.

    In a block-pair search, each block counts as a tree, since it also costs one copy of every point.
    """

    table: DataFrame
    recall: float
    trees: int


@dataclass(frozen=True)
class ProjectionIndex:
    """Search settings. ``recall`` is measured on ``audit_rows`` sampled points; all points are indexed and searched."""

    recall: float = 0.97
    leaf_rows: int = 512
    audit_rows: int = 512
    max_trees: int = 4096
    seed: int = 0

    def nearest(self, points: DataFrame, k: int) -> NeighborSearchResult:
        """Add ``neighbors``: the ``distance`` and ``id`` of up to k other points in the same group, nearest first.

        Each point needs a low-cardinality integer ``group``, a unique ``id`` of any type and finite coordinates in
        ``point``. Distances are Euclidean and exact. Raises ``ConvergenceError`` if the target recall is not reached
        within ``max_trees``.
        """
        if self.leaf_rows < 2 * (k + 1):
            raise ValueError(
                "leaf_rows must be at least twice the number of neighbors plus two."
            )
        points = materialize(points.select("group", "id", "point"))
        sample = materialize(
            points.orderBy(row_hash(self.seed, "audit", "id")).limit(self.audit_rows)
        )
        group_stats = aggregate_rows(
            points.drop("id"),
            partial(_compute_group_stats, sample_table := sample.toArrow(), k),
        )
        # Rounding removes the least significant digits, which depend on the order of summation.
        means = {
            group: (total / count).astype(np.float32)
            for group, (count, total, _) in group_stats.items()
        }
        max_group_size, n_dims = max(
            ((count, len(total)) for count, total, _ in group_stats.values()),
            default=(0, 0),
        )
        n_blocks = max(
            math.ceil(max_group_size * n_dims / _BLOCK_VALUES), _LEAST_BLOCKS
        )
        previous_pairs = []
        n_trees = 0
        target_trees = _FIRST_TREES
        while n_trees < self.max_trees:
            trees = range(
                n_trees,
                min(target_trees, n_trees + _MOST_TREES_AT_ONCE, self.max_trees),
            )
            sorted_neighbors = sort_array(
                collect_set(struct("distance", col("other").alias("id")))
            )
            if n_trees + n_blocks < min(
                target_trees, self.max_trees
            ) and max_group_size <= _PAIRS_PER_TREE * (target_trees - n_trees):
                trees = range(n_trees, n_trees + n_blocks)
                pairs = self._block_pairs(points, n_blocks, k)
            else:
                pairs = union_all(
                    [*previous_pairs, self._leaf_pairs(points, means, trees, k)]
                )
            neighbors_df = materialize_and_release(
                pairs.groupBy("id").agg(
                    F.slice(sorted_neighbors, 1, k).alias("neighbors")
                )
            )
            n_trees = trees.stop
            recall = _estimate_recall(
                sample_table,
                group_stats,
                neighbors_df.join(broadcast(sample), "id", "left_semi"),
            )
            _log.info(
                "%d trees find %.1f%% of the sample's neighbors.", n_trees, 100 * recall
            )
            if recall >= self.recall:
                joined_df = points.join(neighbors_df, "id", "left").withColumn(
                    "neighbors", coalesce("neighbors", array())
                )
                return NeighborSearchResult(joined_df, recall, n_trees)
            previous_pairs = [
                neighbors_df.selectExpr("id", "inline(neighbors) AS (distance, other)")
            ]
            # The miss rate decays roughly geometrically per tree; add a margin because the remaining cases are harder.
            target_trees = math.ceil(
                1.3
                * n_trees
                * math.log(max(1 - self.recall, 1e-4))
                / math.log(1 - max(recall, 0.01))
            )
        raise ConvergenceError(
            f"{n_trees} trees did not reach a recall of {self.recall}; use larger leaves."
        )

    def _block_pairs(self, points: DataFrame, n_blocks: int, k: int) -> DataFrame:
        """Return ``(id, distance, other)`` rows for each point's k nearest neighbors in every block."""
        id_type = points.schema["id"].dataType.simpleString()
        blocks_df = points.withColumn(
            "block", random_index(lit(n_blocks), self.seed, "blocks", "id")
        )
        blocks_df = blocks_df.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS partner"
        )
        high = greatest("block", "partner")
        low = least("block", "partner")
        tiles = blocks_df.withColumn(
            "tile", (high * (high + 1) / 2 + low).cast("int")
        ).drop("partner")
        tiles = tiles.repartitionById(n_blocks * (n_blocks + 1) // 2, "tile").groupBy(
            "tile", "group"
        )
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, k),
            f"id {id_type}, distance double, other {id_type}",
        )

    def _leaf_pairs(
        self, points: DataFrame, means: Mapping[int, np.ndarray], trees: range, k: int
    ) -> DataFrame:
        """Return ``(id, distance, other)`` rows for each point's k nearest neighbors in its leaf of every tree."""
        seed = self.seed
        id_type = points.schema["id"].dataType.simpleString()

        @arrow_udf("array<double>")
        def compute_sort_keys(group: pa.Array, point: pa.Array) -> pa.Array:
            centered = list_array_to_matrix(point) - np.array(
                [means[group_id] for group_id in group.to_pylist()]
            )
            return matrix_to_list_array(
                np.hstack(
                    [
                        _sort_keys(centered, np.random.default_rng([seed, tree]))
                        for tree in trees
                    ]
                )
            )

        keyed_df = points.select(
            "group",
            "id",
            compute_sort_keys.asNondeterministic()("group", "point").alias("keys"),
        )
        keyed_df = keyed_df.withColumn(
            "tree", explode(sequence(lit(0), lit(len(trees) - 1)))
        )
        keyed_df = keyed_df.selectExpr(
            "group",
            "id",
            "tree",
            "keys[2 * tree] AS sides",
            "keys[2 * tree + 1] AS along",
        )
        order_by = ["sides", "along", "id"]
        ranked_df = with_running_totals(
            materialize(keyed_df), order_by, {"place": lit(1)}, ["group", "tree"]
        )
        leaf_sql = f"bigint((place - 0.5D) / place_total * ceil(place_total / {self.leaf_rows})) AS leaf"
        leaves = (
            ranked_df.selectExpr("id", "tree", leaf_sql)
            .join(points, "id")
            .groupBy("group", "tree", "leaf")
        )
        return leaves.applyInArrow(
            lambda leaf: _search(leaf, k),
            f"id {id_type}, distance double, other {id_type}",
        )


def _sort_keys(centered: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the Gray-code rank of each point's hyperplane sign bits, and one more projection as a tiebreaker.

    In Gray-code order, consecutive ranks differ by a single sign bit.
    """
    projected = centered @ rng.normal(size=(centered.shape[1], _NUM_HYPERPLANES + 1))
    rank_bits = np.logical_xor.accumulate(projected[:, :-1] > 0, axis=1)
    return np.column_stack(
        [
            rank_bits @ 2.0 ** np.arange(_NUM_HYPERPLANES)[::-1],
            projected[:, -1].astype(np.float32),
        ]
    )


def _find_k_nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unordered indices of up to k nearest candidates for each point, and their exact distances."""
    shifted = candidates - candidates[0]
    distance_scores = -2 * (points - candidates[0]) @ shifted.T
    distance_scores += (shifted**2).sum(axis=1)
    if k == 1:
        neighbor_idx = distance_scores.argmin(axis=1, keepdims=True)
    else:
        neighbor_idx = np.argpartition(
            distance_scores, min(k, len(candidates)) - 1, axis=1
        )[:, :k]
    return neighbor_idx, np.sqrt(
        ((points[:, None] - candidates[neighbor_idx]) ** 2).sum(axis=2)
    )


def _search(leaf: pa.Table, k: int) -> pa.Table:
    leaf = leaf.sort_by("id")
    points = list_array_to_matrix(leaf["point"])
    neighbor_idx, distances = _find_k_nearest(points, points, k + 1)
    row_idx, col_idx = np.nonzero(neighbor_idx != np.arange(len(points))[:, None])
    ids = leaf["id"].combine_chunks()
    return pa.table(
        {
            "id": ids.take(row_idx),
            "distance": distances[row_idx, col_idx],
            "other": ids.take(neighbor_idx[row_idx, col_idx]),
        }
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find nearest neighbors in both directions between a tile's two blocks, or within its only block."""
    tile = tile.sort_by("id")
    points = list_array_to_matrix(tile["point"])
    ids = tile["id"].combine_chunks()
    results = []
    blocks = [
        indices
        for _, indices in iter_indices_by_label(tile["block"].to_numpy(), len(points))
    ]
    for query_idx, candidate_idx in zip(blocks, reversed(blocks)):
        candidates = points[candidate_idx]
        for batch_idx in np.array_split(
            query_idx, math.ceil(len(query_idx) * len(candidate_idx) / _PAIRS_PER_STEP)
        ):
            neighbor_idx, distances = _find_k_nearest(
                points[batch_idx], candidates, k + (query_idx is candidate_idx)
            )
            row_idx, col_idx = np.nonzero(
                candidate_idx[neighbor_idx] != batch_idx[:, None]
            )
            results.append(
                (
                    batch_idx[row_idx],
                    distances[row_idx, col_idx],
                    candidate_idx[neighbor_idx[row_idx, col_idx]],
                )
            )
    row_idx, distances, other_idx = map(np.concatenate, zip(*results))
    return pa.table(
        {"id": ids.take(row_idx), "distance": distances, "other": ids.take(other_idx)}
    )


@dataclass(frozen=True, eq=False)
class _NearestDistances:
    """The smallest distances per sampled point, in ascending order. Adding two instances keeps the smallest overall."""

    distances: np.ndarray

    def __add__(self, other: _NearestDistances) -> _NearestDistances:
        return _NearestDistances(
            np.sort(np.hstack([self.distances, other.distances]))[
                :, : self.distances.shape[1]
            ]
        )


def _compute_group_stats(
    sample: pa.Table, k: int, points: pa.Table
) -> Iterator[tuple[int, tuple]]:
    """Yield per-group partials: count, coordinate sum, and each sampled point's k + 1 smallest distances.

    The extra distance accounts for each point matching itself.
    """
    coordinates = list_array_to_matrix(points["point"])
    queries = list_array_to_matrix(sample["point"])
    for group, indices in iter_indices_by_label(
        points["group"].to_numpy(), _ROWS_PER_STEP
    ):
        _, distances = _find_k_nearest(
            queries[sample["group"].to_numpy() == group], coordinates[indices], k + 1
        )
        nearest = _NearestDistances(
            np.full((len(distances), k + 1), np.inf)
        ) + _NearestDistances(distances)
        yield group, (len(indices), coordinates[indices].sum(axis=0), nearest)


def _estimate_recall(
    sample: pa.Table, group_stats: Mapping[int, tuple], neighbors_df: DataFrame
) -> float:
    """Return the fraction of the sample's true neighbors that were found. An equidistant point counts as a match."""
    distances_by_id = dict(neighbors_df.select("id", "neighbors.distance").collect())
    ids = [
        tuple(point_id.values()) if isinstance(point_id, dict) else point_id
        for point_id in sample["id"].to_pylist()
    ]
    n_found = n_true = 0
    for group, (*_, nearest) in group_stats.items():
        for sample_idx, distances in zip(
            np.flatnonzero(sample["group"].to_numpy() == group), nearest.distances
        ):
            true_distances = distances[np.isfinite(distances)]
            n_found += sum(
                distance <= true_distances[-1] * (1 + 1e-9)
                for distance in distances_by_id.get(ids[sample_idx], ())
            )
            n_true += len(true_distances) - 1
    return float(n_found / n_true) if n_true else 1.0
