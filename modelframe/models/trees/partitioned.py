"""Distributed training for batches of trees on partitioned cells (based on Panda et al. 2009).

The roots, and all nodes with more rows than fit in one group, form the *top trees*. Each of their levels takes one
pass in which executors aggregate histograms and choose the splits. Histograms of smaller nodes would soon be larger
than their rows, so the cells of these *subtrees* are instead shuffled to tasks that run the same split search locally.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelframe.models.trees.bundles import FeatureBundles, grow_bundled_trees
from modelframe.models.trees.cells import Cells, build_cell_sums_batch, cell_sums_schema
from modelframe.models.trees.growth import (
    Subtrees,
    BestSplits,
    NodeEntries,
    TreeGrower,
    Trees,
)
from modelframe.models.trees.siblings import SiblingPairs
from modelframe.models.trees.table import NODE_SCHEMA, node_rows
from modelframe.operators.joins import SizedTable
from modelframe.operators.passes import BlockTable, narrowest, iter_indices_by_label
from modelframe.runtime import (
    GROUP_ROWS_KEY,
    materialize_and_release,
    releasing_shuffles,
    get_size_limit,
)

_MAX_COLLECTED_SLOTS = 1 << 18

# Maps a batch ID and a block to the block's cells and their root entries, or None if the block is from another source.
RootEntriesFn = Callable[[int, Any], tuple[Cells, NodeEntries] | None]


class ModelSlice(NamedTuple):
    """Model ``fit``, which uses the first ``n_trees`` of a batch and only splits nodes with ``split_size`` rows or more."""

    fit: int
    n_trees: int
    split_size: int

    def values(
        self, trees: Trees, node_sizes: np.ndarray, tree_indices: np.ndarray
    ) -> np.ndarray:
        """Return the model's value for the rows in each node, given each node's size and tree index in the batch."""
        return (
            trees.value[trees.stops(node_sizes >= self.split_size)]
            * (tree_indices < self.n_trees)[:, None]
        )


class _PackedEntries(NamedTuple):
    """Entries encoded for the shuffle as runs of ascending cells. ``marks`` is a bitmap with a bit per run and cell."""

    marks: np.ndarray
    node: np.ndarray
    totals: list[np.ndarray]

    @classmethod
    def of(
        cls,
        cell: np.ndarray,
        node: np.ndarray,
        totals: Sequence[np.ndarray],
        n_cells: int,
    ) -> _PackedEntries:
        bit_positions = np.cumsum(np.diff(cell, prepend=-1) <= 0) * n_cells + cell
        bitmap = np.zeros(bit_positions.max(initial=-1) + 1, dtype=bool)
        bitmap[bit_positions] = True
        return cls(
            np.packbits(bitmap), narrowest(node), [narrowest(row) for row in totals]
        )

    def entries(self, bins: np.ndarray, offset: int) -> NodeEntries:
        """Decode the entries for ``bins`` that start at ``offset`` in a flattened bin matrix."""
        cell = np.flatnonzero(np.unpackbits(self.marks).view(bool)) % len(bins)
        totals = np.array(self.totals, dtype=float).reshape(len(self.totals), len(cell))
        return NodeEntries(
            cell * bins.shape[1] + offset, self.node.astype(np.intp), totals
        )


class _SubtreePayload(NamedTuple):
    """Cell data for one subtree group: bins, training entries (``fitted``) and held-out entries to score."""

    bins: np.ndarray
    fitted: NodeEntries | _PackedEntries
    held_out: NodeEntries | _PackedEntries


class _GrownSubtrees(NamedTuple):
    """The pruned subtrees of group ``number``, the net gain (``surplus``) of each, and the held-out cells to score.

    ``sizes`` holds each node's row count and ``leaves`` each held-out entry's leaf. Both are None if the subtrees are
    pruned or there is nothing to score.
    """

    number: int
    trees: Trees
    surplus: np.ndarray
    bins: np.ndarray
    held_out: NodeEntries
    sizes: np.ndarray | None = None
    leaves: np.ndarray | None = None


class TopTrees:
    """Batches of trees, keyed by batch ID and grown down to the roots of their subtrees.

    ``prices`` maps each batch to be pruned to its cost-complexity penalty per split. ``in_place`` is for trees whose
    histograms stay small: they are grown entirely as top trees, no cells are shuffled, and only the smaller of two
    siblings is aggregated. ``n_cells`` gives the number of training cells per batch, if known; many rows in few cells
    need neither a deep top tree nor many groups. Trees grown in place skip their first pass if ``root_histograms``
    provides the root histogram of every batch.
    """

    def __init__(
        self,
        growers: Mapping[int, TreeGrower],
        blocks: BlockTable,
        get_root_entries: RootEntriesFn,
        prices: Mapping[int, float] | None = None,
        in_place: bool = False,
        n_cells: Mapping[int, int] | None = None,
        root_histograms: Mapping[int, np.ndarray] | None = None,
    ) -> None:
        n_cells = n_cells or dict.fromkeys(growers, sys.maxsize)
        max_group_rows = (
            0 if in_place else get_size_limit(blocks.frame.sparkSession, GROUP_ROWS_KEY)
        )
        histograms: dict[int, np.ndarray] = {}
        while growing := {
            batch: grower for batch, grower in growers.items() if grower.is_open
        }:
            if in_place:
                histograms, root_histograms = (
                    root_histograms
                    or _compute_level_histograms(
                        growing, blocks, get_root_entries, histograms
                    ),
                    None,
                )
                splits_by_batch = {
                    batch: growing[batch].choose(histogram)
                    for batch, histogram in histograms.items()
                }
            else:
                splits_by_batch = _find_next_splits(growing, blocks, get_root_entries)
            for batch, splits in splits_by_batch.items():
                growing[batch].extend(
                    splits,
                    max_group_rows if n_cells[batch] > max_group_rows else sys.maxsize,
                )
        self._blocks = blocks
        self._at_roots = get_root_entries
        self._prices = prices or {}
        self.trees = {batch: grower.finish() for batch, grower in growers.items()}
        self._sizes = {batch: grower.sizes() for batch, grower in growers.items()}
        self._groups = [
            (batch, group)
            for batch in growers
            for group in growers[batch].branches(max_group_rows, n_cells[batch])
        ]

    def stored_branches(self) -> SizedTable:
        """Grow the subtrees and materialize them in the shared directory for ``whole_trees`` or ``node_table``."""
        subtrees = SizedTable.of(
            self._finished(self._grower(), score=False).frame, materialize_and_release
        )
        self._prune(BlockTable(subtrees.frame))
        return subtrees

    def whole_trees(self, materialized: SizedTable | None = None) -> dict[int, Trees]:
        """Collect the subtrees and attach them to the top trees. They must be ``materialized`` first only if pruned."""
        groups = self._groups
        subtrees_by_batch = {batch: [] for batch in self.trees}
        if groups:
            with releasing_shuffles(self._blocks.frame.sparkSession):
                grown = self._branches(materialized).collect()
            for group_id, (batch, group) in enumerate(groups):
                subtrees_by_batch[batch].append((group.nodes, grown[group_id].trees))
        return {
            batch: top_tree.grafted(subtrees_by_batch[batch])
            for batch, top_tree in self.trees.items()
        }

    def node_table(
        self, materialized: SizedTable | None, tree_ids: Mapping[int, np.ndarray]
    ) -> DataFrame:
        """Return one row per node, given each batch's ``tree_ids``. The subtrees stay on the executors.

        Subtrees that are not ``materialized`` are grown lazily when the table is read, unless pruning needs them first.
        """
        materialized = materialized or (
            self.stored_branches() if self._prices else None
        )
        groups, top_trees = self._groups, self.trees
        reachable = {
            batch: top_tree.reachable() for batch, top_tree in top_trees.items()
        }

        def build_subtree_rows(grown: _GrownSubtrees) -> Iterator[pa.RecordBatch]:
            batch, (subtree_roots, _) = groups[grown.number]
            rows = node_rows(
                grown.trees,
                tree_ids[batch][top_trees[batch].tree[subtree_roots]],
                batch,
                subtree_roots,
                grown.number,
            )
            yield rows.filter(reachable[batch][subtree_roots][grown.trees.tree])

        top_masks = {batch: mask.copy() for batch, mask in reachable.items()}
        for batch, group in groups:
            top_masks[batch][group.nodes] = False
        top_rows = [
            node_rows(
                top_trees[batch],
                tree_ids[batch],
                batch,
                np.arange(len(top_masks[batch])),
                None,
            ).filter(top_masks[batch])
            for batch in top_masks
        ]
        subtree_df = self._branches(materialized).rows(build_subtree_rows, NODE_SCHEMA)
        top_df = subtree_df.sparkSession.createDataFrame(
            pa.Table.from_batches(top_rows).combine_chunks(), subtree_df.schema
        )
        return subtree_df.union(top_df.coalesce(1))

    def held_out_sums(
        self, batch_models: Sequence[tuple[int, Sequence[ModelSlice]]]
    ) -> DataFrame:
        """Grow the subtrees and return only partial sums that add up to each held-out cell's total over the trees.

        Rows are built by ``build_cell_sums_batch``. ``batch_models`` gives each batch's source and the model slices
        that use it; a pruned batch cannot be shared between models. The blocks must be plain ``Cells``.
        """
        groups = self._groups
        grow = self._grower()
        materialized = None
        if self._prices:
            self._prune(
                materialized := BlockTable(
                    materialize_and_release(self._finished(grow, score=True).frame)
                )
            )
        top_trees, sizes, batch_models = (
            self.trees,
            self._sizes,
            {batch: batch_models[batch] for batch in self.trees},
        )

        def score_top_trees(cells: Cells) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(float)
            for batch, top_tree in top_trees.items():
                source, model_slices = batch_models[batch]
                for model_slice in model_slices if source == cells.source else ():
                    model_trees = replace(
                        top_tree,
                        value=model_slice.values(top_tree, sizes[batch], top_tree.tree),
                    )
                    sums[model_slice.fit] += model_trees.total(cells.held_out_bins)
            return (
                build_cell_sums_batch(fit, cells.held_out_bins, total)
                for fit, total in sums.items()
            )

        def score_subtrees(grown: _GrownSubtrees) -> list[pa.RecordBatch]:
            (batch, group), trees, (row_offsets, root, _) = (
                groups[grown.number],
                grown.trees,
                grown.held_out,
            )
            leaf = (
                trees.descend(grown.bins, row_offsets, root)
                if grown.leaves is None
                else grown.leaves
            )
            cell = row_offsets // grown.bins.shape[1]
            reachable = top_trees[batch].reachable()[group.nodes][trees.tree, None]
            distinct_cells = np.flatnonzero(np.bincount(cell))
            node_sizes = (
                np.full(len(trees.left), np.inf) if grown.sizes is None else grown.sizes
            )
            tree_indices = top_trees[batch].tree[group.nodes][trees.tree]
            record_batches = []
            for model_slice in batch_models[batch][1]:
                values = model_slice.values(trees, node_sizes, tree_indices)
                deltas = (values - values[trees.tree]) * reachable
                sums = np.column_stack(
                    [
                        np.bincount(cell, column.take(leaf)).take(distinct_cells)
                        for column in deltas.T
                    ]
                )
                record_batches.append(
                    build_cell_sums_batch(
                        model_slice.fit, grown.bins.take(distinct_cells, axis=0), sums
                    )
                )
            return record_batches

        schema = cell_sums_schema(next(iter(top_trees.values())).value.shape[1])
        if materialized:
            subtree_df = materialized.rows(score_subtrees, schema)
        else:
            subtree_df = self._finished(
                lambda *args: score_subtrees(grow(*args)), score=True
            ).rows(list, schema)
        return self._blocks.rows(score_top_trees, schema).union(subtree_df)

    def _branches(self, materialized: SizedTable | None) -> BlockTable:
        return (
            BlockTable(materialized.frame)
            if materialized
            else self._finished(self._grower(), score=False)
        )

    def _grower(self) -> Callable[[int, _SubtreePayload], _GrownSubtrees]:
        return partial(_grow_subtrees, self._groups, self._prices)

    def _prune(self, subtrees: BlockTable) -> None:
        """Prune the top trees. Only the net gain of each subtree needs to be collected."""
        if not self._prices:
            return
        leaf_net_gains = {
            batch: np.zeros(len(top_tree.left))
            for batch, top_tree in self.trees.items()
        }
        for group_id, net_gain in subtrees.rows(
            _to_surplus_batches, "number bigint, surplus array<double>"
        ).collect():
            batch, group = self._groups[group_id]
            leaf_net_gains[batch][group.nodes] = net_gain
        for batch, split_penalty in self._prices.items():
            self.trees[batch] = self.trees[batch].cut(
                self.trees[batch].surplus(split_penalty, leaf_net_gains[batch]) > 0
            )

    def _finished(
        self, process_group: Callable[[int, _SubtreePayload], Any], score: bool
    ) -> BlockTable:
        top_trees = self.trees
        get_root_entries = self._at_roots
        group_lookups = {
            batch: np.full((2, len(top_trees[batch].left)), -1)
            for batch, _ in self._groups
        }
        for group_id, (batch, group) in enumerate(self._groups):
            group_lookups[batch][:, group.nodes] = np.broadcast_arrays(
                group_id, np.arange(len(group.nodes))
            )

        def emit_payloads(block: Any) -> Iterator[tuple[int, _SubtreePayload]]:
            for batch, group_lookup in group_lookups.items():
                if (root_data := get_root_entries(batch, block)) is not None:
                    yield from _build_subtree_payloads(
                        top_trees[batch], group_lookup, *root_data, score
                    )

        return self._blocks.regroup(
            emit_payloads,
            lambda number, payloads: process_group(number, _merge_payloads(payloads)),
            len(self._groups),
        )


def _find_next_splits(
    growing: Mapping[int, TreeGrower],
    blocks: BlockTable,
    get_root_entries: RootEntriesFn,
) -> dict[int, BestSplits]:
    """Find the next level's splits in one pass. Executors choose them unless all task histograms are known to be small."""

    def compute_histograms(block: Any) -> dict[int, np.ndarray]:
        return {
            batch: growing[batch].histogram(*node_data)
            for batch, node_data in _route_to_open_nodes(
                growing, get_root_entries, block
            )
        }

    if _should_merge_on_executors(growing, blocks):
        return blocks.total(compute_histograms, partial(_choose_splits, growing))
    return {
        batch: _choose_splits(growing, batch, total)
        for batch, total in blocks.total(compute_histograms).items()
    }


def _compute_level_histograms(
    growing: Mapping[int, TreeGrower],
    blocks: BlockTable,
    get_root_entries: RootEntriesFn,
    parent_histograms: Mapping[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Compute each batch's histogram of its open nodes in one pass, given the previous level's histograms."""
    siblings = {batch: SiblingPairs.of(grower) for batch, grower in growing.items()}

    def compute_histograms(block: Any) -> dict[int, np.ndarray]:
        routed = _route_to_open_nodes(growing, get_root_entries, block)
        return {
            batch: siblings[batch].histogram(growing[batch], *node_data)
            for batch, node_data in routed
        }

    totals = blocks.total(
        compute_histograms,
        (
            (lambda _, total: total)
            if _should_merge_on_executors(growing, blocks)
            else None
        ),
    )
    return {
        batch: siblings[batch].completed(
            growing[batch].widths, total, parent_histograms.get(batch)
        )
        for batch, total in totals.items()
    }


def _should_merge_on_executors(
    growing: Mapping[int, TreeGrower], blocks: BlockTable
) -> bool:
    n_slots = sum(
        len(grower.node) * int(grower.widths.sum()) for grower in growing.values()
    )
    return (
        blocks.partitions is None or blocks.partitions * n_slots > _MAX_COLLECTED_SLOTS
    )


def _route_to_open_nodes(
    growing: Mapping[int, TreeGrower], get_root_entries: RootEntriesFn, block: Any
) -> Iterator[tuple[int, tuple[np.ndarray, NodeEntries]]]:
    """For each batch that uses the block, yield its bins and the entries that reach an open node."""
    for batch, grower in growing.items():
        if (root_data := get_root_entries(batch, block)) is not None:
            cells, entries = root_data
            for level in range(len(grower.routes)):
                entries = grower.descend(cells.bins, entries, level)
            yield batch, (cells.bins, entries)


def _choose_splits(
    growing: Mapping[int, TreeGrower], batch: int, histogram: np.ndarray
) -> BestSplits:
    return growing[batch].choose(histogram)


def _grow_subtrees(
    groups: Sequence[tuple[int, Subtrees]],
    prices: Mapping[int, float],
    number: int,
    parcel: _SubtreePayload,
) -> _GrownSubtrees:
    batch, group = groups[number]
    grower, (bins, train_entries, held_out), net_gain = (
        group.growth(),
        parcel,
        np.zeros(len(group.nodes)),
    )
    entries = NodeEntries(
        np.append(train_entries.start, held_out.start),
        np.append(train_entries.node, held_out.node),
        train_entries.totals,
    )
    if bundles := FeatureBundles.of(bins, grower.widths):
        bundles = bundles.take(entries.start // bins.shape[1])
    trees, leaves = grow_bundled_trees(
        grower, bins, entries, bundles, slice(len(train_entries.start), None)
    )
    if batch in prices:
        net_gain = trees.surplus(prices[batch])
        trees = trees.cut(net_gain > 0).grafted([])
    grown = _GrownSubtrees(
        number,
        trees,
        net_gain[: len(group.nodes)],
        bins if len(leaves) else bins[:0],
        held_out,
    )
    return (
        grown._replace(sizes=grower.sizes(), leaves=leaves)
        if len(leaves) and batch not in prices
        else grown
    )


def _to_surplus_batches(grown: _GrownSubtrees) -> list[pa.RecordBatch]:
    return [pa.record_batch({"number": [grown.number], "surplus": [grown.surplus]})]


def _build_subtree_payloads(
    top_tree: Trees,
    group_lookup: np.ndarray,
    cells: Cells,
    train_entries: NodeEntries,
    score: bool,
) -> Iterator[tuple[int, _SubtreePayload]]:
    """Partition a block's entries by group. ``group_lookup`` gives each top node's group ID (or -1) and index in it."""
    n_features = cells.bins.shape[1]
    n_trees = len(top_tree.roots)
    held_out_offsets = (
        np.arange(cells.n_fitted, len(cells.bins) if score else 0) * n_features
    )
    row_offsets = np.concatenate(
        [train_entries.start, np.tile(held_out_offsets, n_trees)]
    )
    tree = np.concatenate(
        [train_entries.node, np.repeat(np.arange(n_trees), len(held_out_offsets))]
    )
    group_ids, subtree_indices = group_lookup.take(
        top_tree.descend(cells.bins, row_offsets, top_tree.roots[tree]), axis=1
    )
    for group_id, entry_indices in iter_indices_by_label(
        group_ids, max(len(group_ids), 1)
    ):
        if group_id >= 0:
            cell = row_offsets[entry_indices] // n_features
            n_train = np.searchsorted(entry_indices, len(train_entries.start))
            cell_mask = np.bincount(cell, minlength=len(cells.bins)) > 0
            bins = cells.bins[cell_mask]
            cell = (np.cumsum(cell_mask) - 1)[cell]
            node = subtree_indices[entry_indices]
            totals = train_entries.totals.take(entry_indices[:n_train], axis=1)
            packed_train = _PackedEntries.of(
                cell[:n_train], node[:n_train], totals, len(bins)
            )
            yield group_id, _SubtreePayload(
                bins,
                packed_train,
                _PackedEntries.of(cell[n_train:], node[n_train:], (), len(bins)),
            )


def _merge_payloads(payloads: Sequence[_SubtreePayload]) -> _SubtreePayload:
    bins, train_entries, held_out = zip(*payloads)
    offsets = np.cumsum([0, *(matrix.size for matrix in bins)])

    def unpack_and_concat(parts: Sequence[_PackedEntries]) -> NodeEntries:
        return NodeEntries(
            *map(np.hstack, zip(*map(_PackedEntries.entries, parts, bins, offsets)))
        )

    return _SubtreePayload(
        np.vstack(bins), unpack_and_concat(train_entries), unpack_and_concat(held_out)
    )
