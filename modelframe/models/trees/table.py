"""A forest of any size, stored as a DataFrame with one row per node.

The table is partitioned the same way the forest was trained. A *trunk* holds the top nodes of a batch of trees, and
a *part* is a size-bounded group of the subtrees below them. For scoring, a trunk's parts are merged into size-bounded
*bundles*. Row blocks traverse the trunks and are then routed only to the bundles they reach, so neither the driver
nor any task holds more than the trunks and one bundle. Trunks are processed a few at a time, and only their
aggregated results are retained.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from modelframe.functions import sqltext
from modelframe.functions.randomness import random_index, splitmix64
from modelframe.models.base import SCORES, Model
from modelframe.models.training import REGRESSION, group_indices_by_key
from modelframe.models.trees.bagging import Bagging, row_hash_sql
from modelframe.models.trees.cells import Binning, cell_column
from modelframe.models.trees.fitted import (
    to_scores,
    compute_gain_importance,
    scores_sql,
)
from modelframe.models.trees.growth import Trees
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.passes import (
    matrix_to_list_array,
    iter_chunks,
    list_array_to_matrix,
    narrowest,
    iter_indices_by_label,
)
from modelframe.runtime import (
    GROUP_ROWS_KEY,
    materialize,
    materialize_and_release,
    ship_package,
    get_size_limit,
    union_all,
)

NODE_SCHEMA = (
    "tree int, trunk int, trunk_node int, part int, node int, "
    "feature int, threshold int, left int, gain float, value array<double>"
)

_TRUNK_NODES_AT_ONCE = 1 << 19
_BLOCK_ROWS = 4096
_BLOCKS_PER_TASK = 64
_TRAVERSALS_PER_GROUP_ROW = 16
_NODES_PER_GROUP_ROW = 4
_WAVE_TRAVERSALS_PER_CORE = 1 << 24
_MIN_TOP_TREES_PER_WAVE = 4
_PAYLOAD_SCHEMA = "lane int, has_rows boolean, payload binary"


def node_rows(
    trees: Trees,
    tree_ids: np.ndarray,
    trunk_id: int,
    trunk_node_ids: np.ndarray,
    part_id: int | None,
) -> pa.RecordBatch:
    """Convert the nodes of a trunk or part to a record batch.

    ``node`` and ``left`` are local to that trunk or part, and the right child is at ``left + 1``. ``tree_ids`` gives
    the tree ID of each root. ``trunk_node_ids`` gives the positions of the leading nodes in the trunk.
    """
    n_nodes = len(trees.left)
    int_columns = {
        "tree": tree_ids[trees.tree],
        "trunk": np.full(n_nodes, trunk_id),
        "trunk_node": np.ma.masked_less(
            np.pad(
                trunk_node_ids, (0, n_nodes - len(trunk_node_ids)), constant_values=-1
            ),
            0,
        ),
        "part": np.ma.masked_array(
            np.full(n_nodes, part_id or 0), np.full(n_nodes, part_id is None)
        ),
        "node": np.arange(n_nodes),
        "feature": trees.feature,
        "threshold": trees.threshold,
        "left": trees.left,
    }
    columns = {
        name: pa.array(values.astype(np.int32)) for name, values in int_columns.items()
    }
    return pa.record_batch(
        columns | {"gain": trees.gain, "value": matrix_to_list_array(trees.value)}
    )


class _TopTreeBatch(NamedTuple):
    """The top nodes of a batch of trees (a trunk), with routing information for the subtrees below them.

    ``numbers`` holds the tree IDs. ``bundle`` and ``root`` give the bundle and node where traversal continues from
    each trunk leaf. Every bundle starts with a copy of the top nodes. ``parts`` maps each part to its bundle and node
    offset. ``sizes`` and ``lanes`` give each bundle's node count and the partitions that share its traversals.
    """

    numbers: np.ndarray
    trees: Trees
    bundle: np.ndarray
    root: np.ndarray
    parts: Mapping[int, tuple[int, int]]
    sizes: Sequence[int]
    lanes: Sequence[range]


class _Traversals(NamedTuple):
    """(tree, row) index pairs for one trunk and row block. A permuted feature is read from the ``donor`` row."""

    tree: np.ndarray
    row: np.ndarray
    donor: np.ndarray | None = None

    def descend(
        self,
        trees: Trees,
        start_nodes: np.ndarray,
        bins: np.ndarray,
        permuted_feature: int | None,
    ) -> np.ndarray:
        if permuted_feature is None:
            return trees.descend(
                bins, self.row.astype(np.intp) * bins.shape[1], start_nodes
            )
        permuted_bins = bins.take(self.row, axis=0)
        permuted_bins[:, permuted_feature] = bins[self.donor, permuted_feature]
        return trees.descend(
            permuted_bins, np.arange(0, permuted_bins.size, bins.shape[1]), start_nodes
        )

    def take(self, indices: np.ndarray) -> _Traversals:
        return _Traversals(*(array[indices] for array in self if array is not None))

    def changed(self, bins: np.ndarray, permuted_feature: int | None) -> np.ndarray:
        """Return the indices of traversals whose bin changes under permutation. All others keep their original path."""
        if permuted_feature is None:
            return np.zeros(0, dtype=np.intp)
        return np.flatnonzero(
            bins[:, permuted_feature].take(self.row)
            != bins[:, permuted_feature].take(self.donor)
        )


class _LeafResults(NamedTuple):
    """Completed traversals with their leaf ``values``, pass-through column (``carried``) and tree IDs (``numbers``)."""

    carried: pa.Array
    numbers: np.ndarray
    walks: _Traversals
    shuffled: int | None
    values: np.ndarray


class _TraversalTask(NamedTuple):
    """Specification of one pass over the forest.

    ``choose`` selects traversals from a block's row keys and the tree IDs, ``shuffles`` lists the features to permute
    in turn, and ``report`` converts leaf results to rows matching ``schema``. Those rows are grouped by the ``by``
    columns, and the remaining columns are summed.
    """

    choose: Callable[[np.ndarray, np.ndarray], _Traversals]
    shuffles: Sequence[int | None]
    report: Callable[[_LeafResults], pa.RecordBatch]
    schema: str
    by: Sequence[str]


@dataclass(frozen=True, eq=False)
class ForestTable(Model):
    """A forest that predicts ``offset`` plus the mean leaf value of the ``n_trees`` trees in ``nodes``.

    Streaming DataFrames are not supported.
    """

    encoder: Binning
    nodes: DataFrame
    trunk_sizes: Mapping[int, int]
    n_trees: int
    offset: float
    mode: str
    bagging: Bagging | None

    def score(self, frame: DataFrame) -> DataFrame:
        if frame.isStreaming:
            raise ValueError(
                "A forest that is kept as a table scores a stream batch by batch, inside foreachBatch."
            )
        binned_df = materialize(self._with_cells(frame))
        cells_df = (
            binned_df.select("_cell")
            .distinct()
            .selectExpr("_cell", "_cell AS carried", "xxhash64(_cell) AS key")
        )
        scores_df = self._means(cells_df, _all_tree_traversals).selectExpr(
            "carried AS _cell", SCORES
        )
        return lookup(binned_df, scores_df, ["_cell"]).drop("_cell")

    def out_of_bag_scores(self, training_df: DataFrame) -> DataFrame:
        """Return the key, out-of-bag tree count ``n_oob`` and mean scores of each row that is out-of-bag for any tree."""
        key = sqltext.quote(self.bagging.key)
        binned_df = self._with_cells(training_df).selectExpr(
            "_cell", f"{key} AS carried", self._key_column()
        )
        return self._means(
            binned_df, partial(_out_of_bag_traversals, self.bagging)
        ).selectExpr(f"carried AS {key}", "n_oob", SCORES)

    def out_of_bag_losses(
        self, training_df: DataFrame, label_sql: str, seed: int
    ) -> DataFrame:
        """Return each tree's total ``loss`` over its ``n_oob`` out-of-bag rows, with each feature permuted in turn.

        ``shuffled`` is the permuted feature, or null for the baseline. ``label_sql`` is a SQL expression for the
        outcome or its class code. The loss is squared error for regression and 0-1 loss for classification. Rows are
        assigned to random blocks and permuted within them, so a value may come from any of the tree's out-of-bag rows.
        """
        binned_df = self._with_cells(training_df).selectExpr(
            "_cell", f"{label_sql} AS carried", self._key_column()
        )
        permuted_features = [None, *range(len(self.encoder.features))]
        schema = "tree int, shuffled int, n bigint, loss double"
        loss_fn = partial(_compute_losses, self.offset, self.mode)
        task = _TraversalTask(
            partial(_permuted_traversals, self.bagging, seed),
            permuted_features,
            loss_fn,
            schema,
            ["tree", "shuffled"],
        )
        return self._walk(binned_df, task, seed).withColumnRenamed("n", "n_oob")

    def gain_importance(
        self, spark: SparkSession, labels: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each feature's share of the total split gain, ranked from 1."""
        features, gains = zip(*self.nodes.groupBy("feature").sum("gain").collect())
        return compute_gain_importance(
            spark, self.encoder, np.array(features), np.array(gains), labels
        )

    def _with_cells(self, frame: DataFrame) -> DataFrame:
        ship_package(frame.sparkSession)
        return frame.withColumn("_cell", cell_column([self.encoder], lit(0)))

    def _key_column(self) -> str:
        return f"bigint({row_hash_sql(self.bagging.key)}) AS key"

    def _means(
        self,
        binned_df: DataFrame,
        select_traversals: Callable[[np.ndarray, np.ndarray], _Traversals],
    ) -> DataFrame:
        """Return the number of selected trees and their mean scores for each value of ``carried``."""
        sum_columns = [
            f"sum_{i}" for i in range(len(self.nodes.select("value").first()[0]))
        ]
        base_fields = [
            f"carried {binned_df.schema['carried'].dataType.simpleString()}",
            "n bigint",
        ]
        schema = ", ".join([*base_fields, *[f"{name} double" for name in sum_columns]])
        mean_exprs = [
            f"{sqltext.literal(self.offset)} + {name} / n" for name in sum_columns
        ]
        sums_df = self._walk(
            binned_df,
            _TraversalTask(select_traversals, [None], _sum_by_row, schema, ["carried"]),
        )
        return sums_df.selectExpr(
            "carried", "n AS n_oob", scores_sql(mean_exprs, self.mode)
        )

    def _walk(
        self, binned_df: DataFrame, task: _TraversalTask, seed: int = 0
    ) -> DataFrame:
        """Run ``task`` and sum its results. The input needs ``_cell``, a random ``key`` and a ``carried`` column."""
        spark = binned_df.sparkSession
        table = SizedTable.of(binned_df)
        n_blocks = max(math.ceil(table.n_rows / _BLOCK_ROWS), 1)
        n_partitions = max(
            min(n_blocks, spark.sparkContext.defaultParallelism),
            n_blocks // _BLOCKS_PER_TASK,
        )
        blocked_df = table.frame.withColumn(
            "block", random_index(lit(n_blocks), seed, "walks", "key").cast("int")
        )
        blocks = blocked_df.repartitionById(n_partitions, "block").groupBy("block")
        partial_sums = []
        for trunk_ids in self._waves(table.n_rows):
            nodes_df = self.nodes.filter(
                col("trunk").between(trunk_ids[0], trunk_ids[-1])
            )
            tops = spark.sparkContext.broadcast(
                trunks := _load_top_trees(nodes_df, table.n_rows)
            )
            n_lanes = max(trunk.lanes[-1].stop for trunk in trunks.values())
            subtrees_df = nodes_df.filter("part IS NOT NULL").drop(
                "tree", "trunk_node", "gain"
            )
            payloads_df = subtrees_df.mapInArrow(
                partial(_build_node_payloads, tops), _PAYLOAD_SCHEMA
            ).union(
                blocks.applyInArrow(
                    _make_row_packer(tops, self.encoder.bin_type, task), _PAYLOAD_SCHEMA
                )
            )
            partitioned_df = payloads_df.repartitionById(
                n_lanes, "lane"
            ).sortWithinPartitions("lane", "has_rows")
            results_df = partitioned_df.mapInArrow(
                partial(_score_partition, tops, task), task.schema
            )
            partial_sums.append(
                materialize_and_release(_sum_by_keys(results_df, task.by))
            )
        return _sum_by_keys(union_all(partial_sums), task.by)

    def _waves(self, n_rows: int) -> list[list[int]]:
        """Split the trunk IDs into consecutive groups with bounded top-node and traversal counts for ``n_rows`` rows."""
        trunk_ids = list(self.trunk_sizes)
        n_cores = self.nodes.sparkSession.sparkContext.defaultParallelism
        traversals_per_trunk = max(n_rows * self.n_trees // len(trunk_ids), 1)
        traversal_groups = np.arange(len(trunk_ids)) // max(
            _WAVE_TRAVERSALS_PER_CORE * n_cores // traversals_per_trunk,
            _MIN_TOP_TREES_PER_WAVE,
        )
        size_groups = np.cumsum(list(self.trunk_sizes.values())) // _TRUNK_NODES_AT_ONCE
        return [
            [trunk_ids[i] for i in indices]
            for indices in group_indices_by_key(
                zip(traversal_groups, size_groups)
            ).values()
        ]


def _sum_by_keys(results_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return results_df.groupBy(*key_columns).agg(
        *[
            F.sum(name).alias(name)
            for name in results_df.columns
            if name not in key_columns
        ]
    )


def _nodes_to_trees(nodes: pa.Table, position_column: str) -> Trees:
    """Convert node rows to arrays indexed by ``position_column``, populating only what ``Trees.descend`` needs."""
    order = _row_indices_by_position(nodes[position_column].to_numpy())
    feature, threshold, left = (
        nodes[name].to_numpy()[order] for name in ("feature", "threshold", "left")
    )
    return Trees(
        order[:0],
        order[:0],
        feature,
        threshold,
        left,
        list_array_to_matrix(nodes["value"])[order],
        np.zeros(len(order)),
    )


def _row_indices_by_position(positions: np.ndarray) -> np.ndarray:
    row_indices = np.zeros(positions.max() + 1, dtype=np.intp)
    row_indices[positions] = np.arange(len(positions))
    return row_indices


def _load_top_trees(nodes_df: DataFrame, n_rows: int) -> dict[int, _TopTreeBatch]:
    """Collect the top nodes and plan the bundles.

    Lanes are allocated on the assumption that a bundle's share of the traversals matches its share of the nodes.
    """
    max_group_rows = get_size_limit(nodes_df.sparkSession, GROUP_ROWS_KEY)
    trunks = {}
    n_lanes = 0
    lengths_df = nodes_df.groupBy("trunk", "part").agg(expr("max(node) + 1 AS length"))
    top_nodes = (
        nodes_df.filter("trunk_node IS NOT NULL")
        .join(lengths_df, ["trunk", "part"], "left")
        .toArrow()
    )
    for trunk_id, row_indices in iter_indices_by_label(
        top_nodes["trunk"].to_numpy(), top_nodes.num_rows
    ):
        trunk_nodes = top_nodes.take(row_indices)
        order, tree_ids = _row_indices_by_position(
            trunk_nodes["trunk_node"].to_numpy()
        ), np.unique(trunk_nodes["tree"])
        part, node, length = (
            trunk_nodes[name].fill_null(-1).to_numpy()[order]
            for name in ("part", "node", "length")
        )
        parts, sizes, lanes = {-1: (0, 0)}, [len(order)], []
        for part_id, part_size in sorted(
            set(zip(part[part >= 0].tolist(), length[part >= 0].tolist()))
        ):
            if sizes[-1] - len(order) >= _NODES_PER_GROUP_ROW * max_group_rows:
                sizes.append(len(order))
            parts[part_id] = len(sizes) - 1, sizes[-1]
            sizes[-1] += part_size
        for n_traversals in n_rows * len(tree_ids) * np.divide(sizes, sum(sizes)):
            lanes.append(
                range(
                    n_lanes,
                    n_lanes := n_lanes
                    + 1
                    + int(n_traversals / (_TRAVERSALS_PER_GROUP_ROW * max_group_rows)),
                )
            )
        bundle_ids, part_offsets = np.array(
            [parts[part_id] for part_id in part.tolist()]
        ).T
        trees = _nodes_to_trees(trunk_nodes, "trunk_node").cut(part < 0)
        trunks[trunk_id] = _TopTreeBatch(
            tree_ids, trees, bundle_ids, part_offsets + node, parts, sizes, lanes
        )
    return trunks


def _build_payload_batch(lane: int, has_rows: bool, content: tuple) -> pa.RecordBatch:
    columns = {
        "lane": pa.array([lane], pa.int32()),
        "has_rows": [has_rows],
        "payload": [pickle.dumps(content)],
    }
    return pa.record_batch(columns)


def _build_node_payloads(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each part's nodes as downcast arrays for every lane of its bundle. Only leaves need their values."""
    for table in map(pa.Table.combine_chunks, iter_chunks(batches)):
        trunk_ids, part_ids, *node_columns = (
            table[name].to_numpy()
            for name in ("trunk", "part", "node", "feature", "threshold")
        )
        child_offsets = table["left"].to_numpy() - node_columns[0]
        values = list_array_to_matrix(table["value"])
        for _, indices in iter_indices_by_label(
            trunk_ids.astype(np.int64) << 32 | part_ids, table.num_rows
        ):
            trunk = tops.value[trunk_ids[indices[0]]]
            (bundle_id, part_offset), (node, feature, threshold) = trunk.parts[
                part_ids[indices[0]]
            ], (column[indices] for column in node_columns)
            arrays = map(
                narrowest,
                (
                    np.diff(node, prepend=node[0]),
                    feature,
                    threshold,
                    child_offsets[indices],
                ),
            )
            content = (
                part_offset + int(node[0]),
                *arrays,
                values[indices[child_offsets[indices] == 0]],
            )
            yield from (
                _build_payload_batch(lane, False, content)
                for lane in trunk.lanes[bundle_id]
            )


def _make_row_packer(
    tops: Broadcast, bin_type: np.dtype, task: _TraversalTask
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs a block's traversals, and the rows they need, into one payload per bundle reached.

    If a trunk has a single bundle, the row keys are sent instead and the receiving task generates the traversals.
    """

    def split_by_bundle(
        trunk: _TopTreeBatch, carried: pa.Array, bins: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        if len(trunk.sizes) == 1:
            yield 0, (carried, bins, keys)
            return
        traversals = task.choose(keys, trunk.numbers)
        index_dtype = np.min_scalar_type(len(bins))
        subsets = [
            np.arange(len(traversals.row)),
            *[traversals.changed(bins, feature) for feature in task.shuffles[1:]],
        ]
        trunk_leaves = [
            traversals.take(subset).descend(
                trunk.trees, traversals.tree[subset], bins, feature
            )
            for subset, feature in zip(subsets, task.shuffles)
        ]
        bundle_ids = trunk.bundle[np.concatenate(trunk_leaves)]
        traversal_indices = np.concatenate(subsets)
        for bundle_id, positions in iter_indices_by_label(
            bundle_ids, max(len(bundle_ids), 1)
        ):
            routed = traversals.take(
                np.flatnonzero(np.bincount(traversal_indices[positions]))
            )
            row_indices = [indices for indices in routed[1:] if indices is not None]
            is_used = np.bincount(np.concatenate(row_indices), minlength=len(bins)) > 0
            index_map = (np.cumsum(is_used) - 1).astype(index_dtype)
            routed = _Traversals(
                narrowest(routed.tree), *[index_map[indices] for indices in row_indices]
            )
            yield bundle_id, (carried.filter(is_used), bins[is_used], routed)

    def pack_block(block: pa.Table) -> pa.Table:
        block, block_id = block.sort_by("key"), block["block"][0].as_py()
        bins = np.frombuffer(b"".join(block["_cell"].to_pylist()), bin_type).reshape(
            block.num_rows, -1
        )
        row_data = block["carried"].combine_chunks(), bins, block["key"].to_numpy()
        routes = (
            (trunk.lanes[bundle_id], content)
            for trunk in tops.value.values()
            for bundle_id, content in split_by_bundle(trunk, *row_data)
        )
        payloads = [
            _build_payload_batch(lanes[block_id % len(lanes)], True, content)
            for lanes, content in routes
        ]
        return pa.Table.from_batches(payloads, _build_payload_batch(0, True, ()).schema)

    return pack_block


def _score_partition(
    tops: Broadcast, task: _TraversalTask, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebuild each lane's bundle from its leading node payloads, then score the row blocks that follow one at a time."""
    bundle_by_lane = {
        lane: (trunk, i)
        for trunk in tops.value.values()
        for i, lanes in enumerate(trunk.lanes)
        for lane in lanes
    }
    records = (record for batch in batches for record in zip(*batch.columns))
    for lane, lane_records in groupby(records, key=lambda record: record[0].as_py()):
        trunk, bundle_id = bundle_by_lane[lane]
        trees = _pad_trees(trunk.trees, trunk.sizes[bundle_id])
        for _, has_rows, payload in lane_records:
            content = pickle.loads(payload.as_buffer())
            if has_rows.as_py():
                yield from map(
                    task.report,
                    _traverse_to_leaves(trunk, bundle_id, trees, task, content),
                )
                continue
            first_node, node_deltas, feature, threshold, child_offsets, values = content
            node_ids = first_node + np.cumsum(node_deltas, dtype=np.intp)
            trees.feature[node_ids], trees.threshold[node_ids], trees.left[node_ids] = (
                feature,
                threshold,
                node_ids + child_offsets,
            )
            trees.value[node_ids[child_offsets == 0]] = values


def _pad_trees(trees: Trees, n_nodes: int) -> Trees:
    """Return a copy of ``trees`` with its traversal arrays zero-padded to ``n_nodes``."""
    arrays = {name: getattr(trees, name) for name in ("feature", "threshold", "left")}
    pad_width = n_nodes - len(trees.left)
    padded = {name: np.pad(values, (0, pad_width)) for name, values in arrays.items()}
    return replace(trees, value=np.pad(trees.value, ((0, pad_width), (0, 0))), **padded)


def _traverse_to_leaves(
    trunk: _TopTreeBatch,
    bundle_id: int,
    trees: Trees,
    task: _TraversalTask,
    block: tuple,
) -> Iterator[_LeafResults]:
    """For each permuted feature, yield the results of the block's traversals that end in this bundle."""
    carried, bins, traversals_or_keys = block

    def find_leaves(subset: _Traversals, permuted_feature: int | None) -> np.ndarray:
        trunk_leaves = subset.descend(trunk.trees, subset.tree, bins, permuted_feature)
        in_bundle = np.flatnonzero(trunk.bundle[trunk_leaves] == bundle_id)
        leaf_ids = np.full(len(trunk_leaves), -1)
        leaf_ids[in_bundle] = subset.take(in_bundle).descend(
            trees, trunk.root[trunk_leaves[in_bundle]], bins, permuted_feature
        )
        return leaf_ids

    traversals = (
        traversals_or_keys
        if isinstance(traversals_or_keys, _Traversals)
        else task.choose(traversals_or_keys, trunk.numbers)
    )
    baseline_leaves = find_leaves(traversals, None)
    for permuted_feature in task.shuffles:
        leaves = baseline_leaves.copy()
        changed = traversals.changed(bins, permuted_feature)
        leaves[changed] = find_leaves(traversals.take(changed), permuted_feature)
        completed = np.flatnonzero(leaves >= 0)
        yield _LeafResults(
            carried,
            trunk.numbers,
            traversals.take(completed),
            permuted_feature,
            trees.value[leaves[completed]],
        )


def _all_tree_traversals(keys: np.ndarray, numbers: np.ndarray) -> _Traversals:
    return _Traversals(
        np.repeat(np.arange(len(numbers)), len(keys)),
        np.tile(np.arange(len(keys)), len(numbers)),
    )


def _out_of_bag_traversals(
    bagging: Bagging, keys: np.ndarray, numbers: np.ndarray
) -> _Traversals:
    return _Traversals(
        *np.nonzero(bagging.draws(numbers, keys, np.ones(len(keys))) == 0)
    )


def _permuted_traversals(
    bagging: Bagging, seed: int, keys: np.ndarray, numbers: np.ndarray
) -> _Traversals:
    tree, row, _ = _out_of_bag_traversals(bagging, keys, numbers)
    sort_keys = splitmix64(
        keys[row].view(np.uint64) ^ splitmix64(splitmix64(numbers, seed), 2)[tree]
    )
    return _Traversals(tree, row, row[np.lexsort((sort_keys, tree))])


def _sum_by_row(arrival: _LeafResults) -> pa.RecordBatch:
    carried, _, traversals, _, values = arrival
    sums = {
        f"sum_{i}": np.bincount(traversals.row, column, len(carried)).astype(float)
        for i, column in enumerate(values.T)
    }
    counts = np.bincount(traversals.row, minlength=len(carried))
    return pa.record_batch({"carried": carried, "n": counts} | sums).filter(counts > 0)


def _compute_losses(offset: float, mode: str, arrival: _LeafResults) -> pa.RecordBatch:
    labels, tree_ids, traversals, permuted_feature, values = arrival
    scores = to_scores(offset + values, mode)
    y_true = labels.to_numpy()[traversals.row]
    loss = (
        (scores[:, 0] - y_true) ** 2
        if mode == REGRESSION
        else scores.argmax(axis=1) != y_true
    )
    key_columns = {
        "tree": tree_ids,
        "shuffled": pa.array([permuted_feature] * len(tree_ids), pa.int32()),
    }
    counts, losses = (
        np.bincount(traversals.tree, weights, len(tree_ids)) for weights in (None, loss)
    )
    return pa.record_batch(key_columns | {"n": counts, "loss": losses.astype(float)})
