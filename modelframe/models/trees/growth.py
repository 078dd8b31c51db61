"""Level-wise, histogram-based training for a batch of decision trees."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from modelframe.functions.randomness import splitmix64
from modelframe.operators.passes import iter_indices_by_label

ENTRIES_PER_BATCH = 1 << 16
MAX_BINS = _NO_SPLIT = np.iinfo(np.uint16).max
_NUM_FEATURE_PERMUTATIONS = 4096
# Max nodes per tree and min rows per node at which evaluating every split on all rows is faster than tree traversal.
_MOST_SWEPT_NODES, _SWEPT_ROWS_PER_NODE = 127, 256


@dataclass(frozen=True, eq=False)
class Trees:
    """A collection of trees stored as flat per-node arrays.

    A row goes to node ``left`` if its bin for ``feature`` is at most ``threshold``, otherwise to ``left + 1``. For a
    leaf, ``left`` points to the leaf itself. ``tree`` is the index in ``roots`` of the tree that a node belongs to.
    """

    roots: np.ndarray
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate tree collections in order, offsetting their node and tree indices."""
        node_offsets = np.cumsum(
            [0, *(len(part.left) for part in parts)], dtype=np.int32
        )
        tree_offsets = np.cumsum(
            [0, *(len(part.roots) for part in parts)], dtype=np.int32
        )
        shifted = [
            replace(
                part,
                roots=part.roots + node_offset,
                tree=part.tree + tree_offset,
                left=part.left + node_offset,
            )
            for part, node_offset, tree_offset in zip(parts, node_offsets, tree_offsets)
        ]
        return cls(
            **{
                name: np.concatenate([getattr(part, name) for part in shifted])
                for name in vars(shifted[0])
            }
        )

    def only(self, tree_mask: np.ndarray) -> Trees:
        """Return the trees selected by a boolean mask."""
        node_mask = tree_mask[self.tree]
        new_node, new_tree = (
            np.cumsum(mask, dtype=np.int32) - 1 for mask in (node_mask, tree_mask)
        )
        return Trees(
            new_node[self.roots[tree_mask]],
            new_tree[self.tree[node_mask]],
            self.feature[node_mask],
            self.threshold[node_mask],
            new_node[self.left[node_mask]],
            self.value[node_mask],
            self.gain[node_mask],
        )

    def grafted(self, subtrees: Sequence[tuple[np.ndarray, Trees]]) -> Trees:
        """Replace the given leaves with subtrees and renumber the nodes in breadth-first order."""
        combined = Trees.joined([self, *(trees for _, trees in subtrees)])
        node_map = np.arange(len(combined.left))
        node_map[[leaf for leaves, _ in subtrees for leaf in leaves]] = combined.roots[
            len(self.roots) :
        ]
        levels = [self.roots]
        trees = [np.arange(len(self.roots), dtype=np.int32)]
        while (is_internal := combined.threshold[levels[-1]] != _NO_SPLIT).any():
            levels.append(
                node_map[
                    (combined.left[levels[-1][is_internal], None] + [0, 1]).ravel()
                ]
            )
            trees.append(np.repeat(trees[-1][is_internal], 2))
        order = np.concatenate(levels)
        is_internal = combined.threshold[order] != _NO_SPLIT
        left = np.where(
            is_internal,
            len(self.roots) + 2 * (np.cumsum(is_internal) - 1),
            np.arange(len(order)),
        ).astype(np.int32)
        node_fields = {
            name: getattr(combined, name)[order]
            for name in ("feature", "threshold", "value", "gain")
        }
        return Trees(
            roots=trees[0], tree=np.concatenate(trees), left=left, **node_fields
        )

    def inner_levels(self) -> list[np.ndarray]:
        """Return the internal nodes of each level, starting at the roots."""
        levels, nodes = [], self.roots
        while len(nodes := nodes[self.threshold[nodes] != _NO_SPLIT]):
            levels.append(nodes)
            nodes = (self.left[nodes, None] + [0, 1]).ravel()
        return levels

    def reachable(self) -> np.ndarray:
        """Return a mask of the nodes that are reachable from a root."""
        is_reachable = np.zeros(len(self.left), dtype=bool)
        is_reachable[self.roots] = True
        for parents in self.inner_levels():
            is_reachable[self.left[parents]] = is_reachable[self.left[parents] + 1] = (
                True
            )
        return is_reachable

    def surplus(
        self, split_penalty: float, leaf_net_gain: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Compute the maximum net gain of each node's subtree after subtracting ``split_penalty`` per split.

        The result is positive exactly at the splits that weakest-link pruning keeps, provided their ancestors are kept.
        """
        net_gain = np.zeros(len(self.left)) + leaf_net_gain
        for parents in reversed(self.inner_levels()):
            child_gain = net_gain[self.left[parents]] + net_gain[self.left[parents] + 1]
            net_gain[parents] = np.maximum(
                child_gain + self.gain[parents] - split_penalty, 0
            )
        return net_gain

    def cut(self, split_mask: np.ndarray) -> Trees:
        """Turn every node outside ``split_mask`` into a leaf. Node indices are unchanged until ``grafted`` is called."""
        leaf_fields = {
            "feature": 0,
            "threshold": _NO_SPLIT,
            "left": np.arange(len(split_mask), dtype=np.int32),
            "gain": 0,
        }
        return replace(
            self,
            **{
                name: np.where(split_mask, getattr(self, name), value)
                for name, value in leaf_fields.items()
            },
        )

    def stops(self, split_mask: np.ndarray) -> np.ndarray:
        """Map each node to the node where its rows end up if only the splits in ``split_mask`` are applied."""
        terminal_node = np.arange(len(self.left))
        for parents in self.inner_levels():
            pruned = parents[~split_mask[terminal_node[parents]]]
            terminal_node[self.left[pruned]] = terminal_node[self.left[pruned] + 1] = (
                terminal_node[pruned]
            )
        return terminal_node

    def descend(
        self, bins: np.ndarray, row_offsets: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Route each row from its ``node`` to a leaf. ``row_offsets`` locates the rows in the flattened bin matrix."""
        leaves = node.astype(np.intp)
        active_rows = np.arange(len(node))
        while len(node):
            for _ in range(2):
                goes_right = take_unchecked(
                    bins, row_offsets + take_unchecked(self.feature, node)
                ) > take_unchecked(self.threshold, node)
                node = np.add(
                    take_unchecked(self.left, node), goes_right, dtype=np.intp
                )
            leaves[active_rows] = node
            internal = np.flatnonzero(self.threshold.take(node) != _NO_SPLIT)
            node = node.take(internal)
            active_rows = active_rows.take(internal)
            row_offsets = row_offsets.take(internal)
        return leaves

    def leaves(self, bins: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """Return the leaf index of every row in the selected trees, with shape ``(n_trees, n_rows)``."""
        roots = self.roots[trees].astype(np.intp)
        max_scan_nodes = min(_MOST_SWEPT_NODES, len(bins) // _SWEPT_ROWS_PER_NODE)
        if len(roots) and len(self.left) <= max_scan_nodes * len(self.roots):
            columns = np.ascontiguousarray(bins.T)
            return np.array([self._swept(columns, root) for root in roots])
        row_offsets = np.tile(np.arange(len(bins)) * bins.shape[1], len(roots))
        return self.descend(bins, row_offsets, np.repeat(roots, len(bins))).reshape(
            len(roots), len(bins)
        )

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over all trees."""
        batch_size = max(ENTRIES_PER_BATCH // max(len(bins), 1), 1)
        batches = (
            self.leaves(bins, slice(start, start + batch_size))
            for start in range(0, len(self.roots), batch_size)
        )
        return sum(self.value.take(leaves, axis=0).sum(axis=0) for leaves in batches)

    def _swept(self, columns: np.ndarray, root: int) -> np.ndarray:
        """Find every row's leaf in one small tree using vectorized comparisons on whole bin columns."""
        nodes, splits = [root], []
        for index, node in enumerate(nodes):
            if self.threshold[node] != _NO_SPLIT:
                splits.append(
                    (
                        index,
                        len(nodes) - index,
                        self.feature[node],
                        int(self.threshold[node]),
                    )
                )
                nodes += [self.left[node], self.left[node] + 1]
        positions = np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(nodes)))
        for index, left_offset, feature, threshold in splits:
            child_offset = (columns[feature] > threshold).view(
                np.uint8
            ) + positions.dtype.type(left_offset)
            positions += (positions == index).view(np.uint8) * child_offset
        return np.array(nodes, dtype=np.intp).take(positions)


class GrowthLimits(NamedTuple):
    """Per-tree stopping criteria: maximum depth, minimum rows to split a node, minimum rows per leaf and minimum gain.

    ``leaf_weight`` is the minimum weight of a leaf.
    """

    depth: np.ndarray
    split_size: np.ndarray
    leaf_size: np.ndarray
    gain: np.ndarray
    leaf_weight: np.ndarray


class NodeEntries(NamedTuple):
    """Assignments of cells to open nodes. ``start`` is the offset of the cell's bins in the flattened bin matrix.

    The rows of ``totals`` hold the row count, the target sums that leaves average and, for boosting, the Hessian.
    """

    start: np.ndarray
    node: np.ndarray
    totals: np.ndarray


class BestSplits(NamedTuple):
    """The best split of each open node that has one, and the totals of all open nodes."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    totals: np.ndarray


class Subtrees(NamedTuple):
    """Nodes to be grown as independent subtrees, and a factory for their ``TreeGrower``."""

    nodes: np.ndarray
    growth: Callable[[], TreeGrower]


class TreeGrower:
    """Training state for a batch of trees. For each level, call ``histogram``, then ``choose``, then ``extend``.

    A node's value is its sums divided by its weight, and a split's gain is the increase in squared sums divided by
    weight. Using row counts as weights gives squared error or Gini impurity. If ``ridge`` is set, the weight is the
    Hessian plus ``ridge``, which gives the Newton steps used in boosting.
    """

    def __init__(
        self,
        widths: np.ndarray,
        mtry: int,
        limits: GrowthLimits,
        seeds: np.ndarray,
        ridge: float = 0.0,
    ) -> None:
        self.widths = widths
        self.mtry = min(mtry, len(widths))
        self.limits = limits
        self.ridge = ridge
        self.tree = self.node = np.arange(len(seeds), dtype=np.int32)
        self.key = seeds
        self.rows = np.full(len(seeds), np.nan)
        self.routes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._trees = [self.tree]
        self._values = []
        self._sizes = []
        self._splits = []
        self._branches = []

    @property
    def is_open(self) -> bool:
        return len(self.node) > 0

    @property
    def n_nodes(self) -> int:
        return sum(map(len, self._trees))

    @property
    def samples(self) -> bool:
        """Whether candidate features are subsampled at each node."""
        return self.mtry < len(self.widths)

    def histogram(
        self,
        bins: np.ndarray,
        entries: NodeEntries,
        nodes: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Aggregate entry totals by candidate feature, open node and bin. Histograms are additive across cells.

        If ``nodes`` is a mask, ``entries.node`` must index into the selected nodes.
        """
        packed_totals = pack_complex_pairs(entries.totals)
        features = self._candidates()[:, nodes]
        segment_ends = np.cumsum(self.widths[features]).reshape(features.shape)
        sums = [
            np.zeros(segment_ends[-1, -1], dtype=values.dtype)
            for values in packed_totals
        ]
        for node_features, segment_starts in zip(
            features, segment_ends - self.widths[features]
        ):
            slots = take_unchecked(segment_starts, entries.node)
            slots += take_unchecked(
                bins,
                entries.start
                + (
                    take_unchecked(node_features, entries.node)
                    if self.samples
                    else node_features[0]
                ),
            )
            for row, values in zip(sums, packed_totals):
                np.add.at(row, slots, values)
        return unpack_complex_pairs(sums)

    def choose(self, histogram: np.ndarray) -> BestSplits:
        """Find each open node's highest-gain split, breaking near-ties in favor of the first candidate."""
        nonempty_slots = np.flatnonzero(histogram[0] > 0)
        return self._best_splits(
            self._candidates().ravel(),
            nonempty_slots,
            list(histogram.take(nonempty_slots, axis=1)),
        )

    def choose_among(
        self,
        sums: Sequence[np.ndarray],
        node_offsets: np.ndarray,
        feature_offsets: np.ndarray,
    ) -> BestSplits:
        """Like ``choose``, but for ``pack_complex_pairs`` sums of all features, whose bins start at node + feature offset."""
        features = self._candidates()
        segment_starts = (node_offsets + feature_offsets[features]).ravel()
        widths = self.widths[features].ravel()
        slots = np.repeat(segment_starts + widths - np.cumsum(widths), widths)
        slots += np.arange(len(slots))
        nonempty_slots = np.flatnonzero(take_unchecked(sums[0], slots).real > 0)
        slots = take_unchecked(slots, nonempty_slots)
        return self._best_splits(
            features.ravel(),
            nonempty_slots,
            [take_unchecked(values, slots) for values in sums],
        )

    def extend(self, splits: BestSplits, max_subtree_rows: int = 0) -> None:
        """Apply the splits. Splittable children stay open; those with at most ``max_subtree_rows`` go to ``branches``."""
        if not self.routes:
            self._values.append(self._value(splits.totals))
            self._sizes.append(splits.totals[0])
        side_totals = [splits.left, splits.totals[:, splits.node] - splits.left]
        child_totals = np.stack(side_totals, axis=2).reshape(len(splits.left), -1)
        tree = np.repeat(self.tree[splits.node], 2)
        node = self.n_nodes + np.arange(len(tree), dtype=np.int32)
        self._splits.append(
            (
                self.node[splits.node],
                splits.feature,
                splits.threshold,
                node[::2],
                splits.gain,
            )
        )
        self._trees.append(tree)
        self._values.append(self._value(child_totals))
        self._sizes.append(child_totals[0])

        min_split_rows = np.maximum(self.limits.split_size, 2 * self.limits.leaf_size)
        stays_open = (self.limits.depth[tree] > len(self.routes) + 1) & (
            child_totals[0] >= min_split_rows[tree]
        )
        keys = splitmix64(
            (self.key[splits.node, None] + np.arange(2, dtype=np.uint64)).ravel()
        )
        if max_subtree_rows:
            is_deferred = stays_open & (child_totals[0] <= max_subtree_rows)
            remaining_depth = self.limits.depth[tree] - len(self.routes) - 1
            self._branches.append(
                [
                    values[is_deferred]
                    for values in (node, tree, keys, remaining_depth, child_totals[0])
                ]
            )
            stays_open &= ~is_deferred
        feature = np.zeros(len(self.node), dtype=np.intp)
        threshold = np.zeros(len(self.node), dtype=np.uint16)
        child_indices = np.full((len(self.node), 2), -1)
        feature[splits.node], threshold[splits.node] = splits.feature, splits.threshold
        child_indices[splits.node] = np.where(
            stays_open, np.cumsum(stays_open) - 1, -1
        ).reshape(-1, 2)
        self.routes.append((feature, threshold, child_indices))
        self.tree, self.node, self.key = (
            tree[stays_open],
            node[stays_open],
            keys[stays_open],
        )
        self.rows = child_totals[0][stays_open]

    def descend(
        self, bins: np.ndarray, entries: NodeEntries, level: int
    ) -> NodeEntries:
        """Route entries through the splits of one level, dropping those that reach a leaf."""
        feature, threshold, child_indices = self.routes[level]
        goes_right = take_unchecked(
            bins, entries.start + take_unchecked(feature, entries.node)
        ) > take_unchecked(threshold, entries.node)
        node = take_unchecked(child_indices, 2 * entries.node + goes_right)
        if child_indices.min() >= 0:
            return entries._replace(node=node)
        active = np.flatnonzero(node >= 0)
        return NodeEntries(
            take_unchecked(entries.start, active),
            take_unchecked(node, active),
            entries.totals.take(active, axis=1),
        )

    def branches(
        self, entries_per_group: int, n_cells: float = np.inf
    ) -> list[Subtrees]:
        """Partition the nodes deferred by ``extend`` into groups of up to about ``entries_per_group`` entries.

        A node's entry count is bounded by both its row count and the total number of cells, ``n_cells``.
        """
        if not self._branches:
            return []
        node, tree, keys, remaining_depth, row_counts = map(
            np.concatenate, zip(*self._branches)
        )
        limits = GrowthLimits(*(limit[tree] for limit in self.limits))._replace(
            depth=remaining_depth
        )
        entry_counts = np.minimum(row_counts, n_cells)
        group_ids = (np.cumsum(entry_counts) - entry_counts) // entries_per_group

        def make_grower_factory(indices: np.ndarray) -> Callable[[], TreeGrower]:
            group_limits = GrowthLimits(*(limit[indices] for limit in limits))
            return partial(
                TreeGrower,
                self.widths,
                self.mtry,
                group_limits,
                keys[indices],
                self.ridge,
            )

        return [
            Subtrees(node[indices], make_grower_factory(indices))
            for _, indices in iter_indices_by_label(group_ids, max(len(group_ids), 1))
        ]

    def finish(self) -> Trees:
        """Return the trees grown so far."""
        tree = np.concatenate(self._trees)
        feature = np.zeros(len(tree), dtype=np.int16)
        threshold = np.full(len(tree), _NO_SPLIT, dtype=np.uint16)
        left = np.arange(len(tree), dtype=np.int32)
        gain = np.zeros(len(tree), dtype=np.float32)
        split_nodes, *split_fields = map(np.concatenate, zip(*self._splits))
        (
            feature[split_nodes],
            threshold[split_nodes],
            left[split_nodes],
            gain[split_nodes],
        ) = split_fields
        return Trees(
            self._trees[0],
            tree,
            feature,
            threshold,
            left,
            np.concatenate(self._values),
            gain,
        )

    def sizes(self) -> np.ndarray:
        """Return the row count of each node, in the same order as ``finish``."""
        return np.concatenate(self._sizes)

    def _best_splits(
        self,
        features: np.ndarray,
        nonempty_slots: np.ndarray,
        sums: Sequence[np.ndarray],
    ) -> BestSplits:
        """Find the best splits from the ``sums`` in a histogram's non-empty slots. ``features`` labels its segments."""
        n_open = len(self.node)
        widths = self.widths[features]
        prefix_sums = [
            np.zeros(len(nonempty_slots) + 1, dtype=values.dtype) for values in sums
        ]
        for row, values in zip(prefix_sums, sums):
            np.cumsum(values, out=row[1:])
        segment = take_unchecked(
            np.repeat(np.arange(len(features)), widths), nonempty_slots
        )
        bounds = np.append(0, np.cumsum(np.bincount(segment, minlength=len(features))))
        boundary_sums = [take_unchecked(row, bounds) for row in prefix_sums]
        totals = unpack_complex_pairs(
            [row[1 : n_open + 1] - row[:n_open] for row in boundary_sums]
        )

        split_points = np.flatnonzero(segment[:-1] == segment[1:])
        segment = take_unchecked(segment, split_points)
        node = take_unchecked(np.tile(np.arange(n_open), self.mtry), segment)
        left = unpack_complex_pairs(
            [
                take_unchecked(row[1:], split_points) - take_unchecked(base, segment)
                for row, base in zip(prefix_sums, boundary_sums)
            ]
        )
        right = totals.take(node, axis=1, mode="wrap")
        right -= left
        parent_score = self._score(totals)
        gain = (
            self._score(left) + self._score(right) - take_unchecked(parent_score, node)
        )
        if self.limits.leaf_size.max() > 1:
            gain *= np.minimum(left[0], right[0]) >= take_unchecked(
                self.limits.leaf_size[self.tree], node
            )
        if self.limits.leaf_weight.any():
            gain *= np.minimum(
                self._weight(left), self._weight(right)
            ) >= self.limits.leaf_weight[self.tree].take(node)

        min_gain = np.maximum(self.limits.gain[self.tree], 1e-9 * parent_score + 1e-18)
        min_gain[totals[0] < self.limits.split_size[self.tree]] = np.inf
        best_gain = np.zeros(n_open)
        best_idx = np.full(n_open, len(gain))
        np.maximum.at(best_gain, node, gain)
        tied = np.flatnonzero(
            gain > take_unchecked(np.maximum(best_gain * (1 - 1e-7), min_gain), node)
        )
        np.minimum.at(best_idx, node[tied], tied)
        best_idx = best_idx[best_idx < len(gain)]
        midpoint = (
            nonempty_slots[split_points[best_idx]]
            + nonempty_slots[split_points[best_idx] + 1]
            - 1
        ) // 2
        threshold = midpoint - (np.cumsum(widths) - widths)[segment[best_idx]]
        return BestSplits(
            node[best_idx],
            features[segment[best_idx]],
            threshold,
            gain[best_idx],
            left[:, best_idx],
            totals,
        )

    def _candidates(self) -> np.ndarray:
        """Return each open node's candidate features, one row per draw. They depend only on the node's key."""
        if not self.samples:
            return np.broadcast_to(
                np.arange(self.mtry)[:, None], (self.mtry, len(self.node))
            )
        return _feature_permutations(len(self.widths))[: self.mtry].take(
            (self.key % _NUM_FEATURE_PERMUTATIONS).astype(np.intp), axis=1
        )

    def _weight(self, totals: np.ndarray) -> np.ndarray:
        return totals[-1] + self.ridge if self.ridge else totals[0]

    def _sums(self, totals: np.ndarray) -> np.ndarray:
        return totals[1:-1] if self.ridge else totals[1:]

    def _score(self, totals: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,ij->j", self._sums(totals), self._sums(totals)
        ) / self._weight(totals)

    def _value(self, totals: np.ndarray) -> np.ndarray:
        return (self._sums(totals) / self._weight(totals)).T


def pack_complex_pairs(totals: np.ndarray) -> list[np.ndarray]:
    """Pack row pairs into complex arrays to halve the scatter-adds. With an odd row count, the first row stays real."""
    n_unpaired = len(totals) % 2
    pairs = np.empty((len(totals) // 2, totals.shape[1]), dtype=complex)
    pairs.real, pairs.imag = totals[n_unpaired::2], totals[n_unpaired + 1 :: 2]
    return [*totals[:n_unpaired], *pairs]


def unpack_complex_pairs(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Unpack the output of ``pack_complex_pairs`` into real-valued rows."""
    return np.array(
        [
            part
            for row in rows
            for part in ((row.real, row.imag) if row.dtype == complex else (row,))
        ]
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Run ``take`` without the bounds check, which is markedly faster. The indices must be known to be valid."""
    return values.take(indices, mode="wrap")


@cache
def _feature_permutations(count: int) -> np.ndarray:
    return np.random.default_rng(count).permuted(
        np.tile(np.arange(count)[:, None], _NUM_FEATURE_PERMUTATIONS), axis=0
    )


def grow_trees_locally(
    grower: TreeGrower, bins: np.ndarray, entries: NodeEntries
) -> Trees:
    """Grow a batch of trees on cells held entirely in local memory."""
    while True:
        grower.extend(grower.choose(grower.histogram(bins, entries)))
        if not grower.is_open:
            return grower.finish()
        entries = grower.descend(bins, entries, -1)
