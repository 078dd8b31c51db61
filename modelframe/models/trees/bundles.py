"""Task-local growth of the dense tree levels, where nodes still contain many cells.

Predictors with few bins are bundled and counted by their observed bin combinations. A histogram of all predictors then
costs as little as one of a few, so histogram subtraction applies even when nodes sample their own predictors: only the
smaller sibling is counted. The larger one inherits its parent's tag, so its cells need not be reassigned either.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelframe.models.trees.growth import (
    BestSplits,
    NodeEntries,
    TreeGrower,
    Trees,
    grow_trees_locally,
    pack_complex_pairs,
    take_unchecked,
)

_MIN_CELLS_TO_BUNDLE = 1 << 10
_MAX_BUNDLE_COMBINATIONS = 32
_MAX_HISTOGRAM_SLOTS = 1 << 21
_SLOTS_PER_ENTRY = 3
_ENTRIES_PER_JOINT_SLOT = 2
_PROBE_STRIDE = 32


class _FeatureBundle(NamedTuple):
    """A group of predictors: their bins' ``slots`` in a node's histogram, and the code-to-bin matrix ``spread``.

    In a single-predictor bundle the codes are the bins, so ``spread`` is None.
    """

    slots: slice
    n_codes: int
    spread: np.ndarray | None


class FeatureBundles(NamedTuple):
    """Cells encoded both as one code per bundle and as a 64-bit word with one bit field per predictor.

    ``first_slots`` holds each predictor's offset in a node's histogram. A predictor's bit field runs from its bit in
    ``lowest_bits`` up to its guard bit in ``spare_bits``, which is zero in every word.
    """

    codes: np.ndarray
    words: np.ndarray
    bundles: Sequence[_FeatureBundle]
    first_slots: np.ndarray
    lowest_bits: np.ndarray
    spare_bits: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, bin_counts: np.ndarray) -> FeatureBundles | None:
        """Build the bundles, or return None if there are too few cells to benefit or the bins do not fit in 64 bits."""
        field_widths = np.array(
            [int(n_bins - 1).bit_length() + 1 for n_bins in bin_counts], dtype=np.uint64
        )
        if len(bins) < _MIN_CELLS_TO_BUNDLE or field_widths.sum() > 64:
            return None
        columns = np.ascontiguousarray(bins.T)
        lowest_bits = 1 << (np.cumsum(field_widths) - field_widths)
        feature_groups, codes = zip(*_bundle_features(columns, bin_counts))
        order = np.concatenate(feature_groups)
        first_slots = np.empty(len(bin_counts), dtype=np.intp)
        bundles = []
        first_slots[order] = np.cumsum(bin_counts[order]) - bin_counts[order]
        for features, bundle_codes in zip(feature_groups, codes):
            slots = slice(
                first_slots[features[0]],
                first_slots[features[-1]] + bin_counts[features[-1]],
            )
            code_to_bin = (
                _build_code_to_bin_matrix(
                    bundle_codes, columns[features], bin_counts[features]
                )
                if len(features) > 1
                else None
            )
            bundles.append(
                _FeatureBundle(
                    slots,
                    (
                        int(bin_counts[features[0]])
                        if code_to_bin is None
                        else len(code_to_bin)
                    ),
                    code_to_bin,
                )
            )
        codes = np.array(
            codes, dtype=np.min_scalar_type(max(bundle.n_codes for bundle in bundles))
        )
        words = sum(
            column.astype(np.uint64) * bit for column, bit in zip(columns, lowest_bits)
        )
        return cls(
            codes,
            words,
            bundles,
            first_slots,
            lowest_bits,
            lowest_bits << (field_widths - 1),
        )

    @property
    def n_slots(self) -> int:
        return int(self.bundles[-1].slots.stop)

    def take(self, indices: np.ndarray) -> FeatureBundles:
        """Select the cells at the given indices."""
        return self._replace(
            codes=self.codes.take(indices, axis=1), words=self.words.take(indices)
        )

    def histogram(
        self,
        codes: Sequence,
        node: np.ndarray,
        stats: Sequence,
        out: Sequence[np.ndarray],
    ) -> None:
        """Sum each of the cells' ``stats`` by node and bin into the matching ``out`` array, with one row per node."""
        n_nodes = len(out[0])
        node = node.astype(np.uint32)
        for group in self._runs(len(node) // (_ENTRIES_PER_JOINT_SLOT * n_nodes)):
            shape = [n_nodes, *(self.bundles[i].n_codes for i in group)]
            joint_slots = node
            for i in group:
                joint_slots = joint_slots * self.bundles[i].n_codes + codes[i]
            joint_slots = joint_slots.astype(np.intp)
            for hist, stat in zip(out, stats):
                joint = np.zeros(shape, dtype=stat.dtype)
                np.add.at(joint.reshape(-1), joint_slots, stat)
                for i in group:
                    bundle_slots, n_codes, code_to_bin = self.bundles[i]
                    joint = joint.reshape(n_nodes, n_codes, -1)
                    sums, joint = (
                        (joint[:, :, 0], None)
                        if i == group[-1]
                        else (joint.sum(axis=2), joint.sum(axis=1))
                    )
                    hist[:, bundle_slots] = (
                        sums if code_to_bin is None else sums @ code_to_bin
                    )

    def steps(self, splits: BestSplits, right: np.ndarray | bool) -> np.ndarray:
        """Return each split's addend, which overflows the bit field for ``right`` cells, or else borrows for left."""
        first_right_bin = (splits.threshold + 1).astype(np.uint64) * self.lowest_bits[
            splits.feature
        ]
        return right * self.spare_bits[splits.feature] - first_right_bin

    def crossing(
        self, steps: np.ndarray, tags: np.ndarray, cells: slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the cells for which adding their tag's step to their word sets a guard bit."""
        sums = take_unchecked(steps, tags[cells])
        sums += self.words[cells]
        sums &= self.spare_bits.sum()
        return sums != 0

    def _runs(self, max_codes: int) -> list[list[int]]:
        """Group consecutive bundles so that each group has few enough joint codes to be counted in one pass."""
        groups = [[0]]
        for i in range(1, len(self.bundles)):
            if math.prod(self.bundles[j].n_codes for j in (*groups[-1], i)) > max_codes:
                groups.append([])
            groups[-1].append(i)
        return groups


def grow_bundled_trees(
    grower: TreeGrower,
    bins: np.ndarray,
    entries: NodeEntries,
    bundles: FeatureBundles | None,
    output_slice: slice = slice(None),
) -> tuple[Trees, np.ndarray]:
    """Return the same trees as ``grow_trees_locally``, along with the leaf of each entry in ``output_slice``.

    ``bundles`` holds one cell per entry. Entries past the end of the totals are routed to leaves but not fitted on.
    """
    (start, node, totals), n_fitted = entries, entries.totals.shape[1]
    is_dense = bundles is not None and _is_dense(len(grower.node), bundles, n_fitted)
    node = (
        _grow_while_dense(grower, entries, bundles)
        if is_dense
        else node.astype(np.intp)
    )
    if not grower.is_open:
        return grower.finish(), node[output_slice]
    open_index_by_node = np.full(grower.n_nodes, -1)
    open_index_by_node[grower.node] = np.arange(len(grower.node))
    open_index = take_unchecked(open_index_by_node, node)
    active = np.flatnonzero(open_index[:n_fitted] >= 0)
    trees = grow_trees_locally(
        grower,
        bins,
        NodeEntries(
            take_unchecked(start, active),
            take_unchecked(open_index, active),
            totals.take(active, axis=1),
        ),
    )
    leaves = node[output_slice]
    pending = np.flatnonzero(open_index[output_slice] >= 0)
    leaves[pending] = trees.descend(
        bins,
        take_unchecked(start[output_slice], pending),
        take_unchecked(leaves, pending),
    )
    return trees, leaves


def _bundle_features(
    columns: np.ndarray, bin_counts: np.ndarray
) -> list[tuple[list[int], np.ndarray]]:
    """Bundle predictors and code each cell by its observed bin combination, or by its bin for a single predictor."""
    bundles = []
    for feature in np.argsort(bin_counts, kind="stable"):
        feature_bins = columns[feature].astype(np.intp)
        if bundles and bin_counts[feature] <= _MAX_BUNDLE_COMBINATIONS:
            joint_codes = bundles[-1][1] * bin_counts[feature] + feature_bins
            if (dense_ranks := np.cumsum(np.bincount(joint_codes) > 0) - 1)[
                -1
            ] < _MAX_BUNDLE_COMBINATIONS:
                bundles[-1] = [*bundles[-1][0], feature], take_unchecked(
                    dense_ranks, joint_codes
                )
                continue
        bundles.append(([feature], feature_bins))
    return bundles


def _build_code_to_bin_matrix(
    codes: np.ndarray, columns: np.ndarray, bin_counts: np.ndarray
) -> np.ndarray:
    cell_by_code = np.empty(codes.max() + 1, dtype=np.intp)
    cell_by_code[codes] = np.arange(len(codes))
    return np.hstack(
        [
            np.eye(n_bins)[column[cell_by_code]]
            for column, n_bins in zip(columns, bin_counts)
        ]
    )


def _is_dense(n_nodes: int, bundles: FeatureBundles, n_entries: float) -> bool:
    return n_nodes * bundles.n_slots <= min(
        _SLOTS_PER_ENTRY * n_entries, _MAX_HISTOGRAM_SLOTS
    )


def _grow_while_dense(
    grower: TreeGrower, entries: NodeEntries, bundles: FeatureBundles
) -> np.ndarray:
    """Grow from the roots until full histograms are too large relative to the entries, and return each entry's node."""
    stats = pack_complex_pairs(entries.totals)
    n_fitted = entries.totals.shape[1]
    tags = entries.node.astype(np.intp)
    node_by_tag, open_tags, open_rows = np.tile(np.arange(len(grower.node)), (3, 1))
    histograms = [
        np.empty((len(open_rows), bundles.n_slots), dtype=stat.dtype) for stat in stats
    ]
    bundles.histogram(bundles.codes[:, :n_fitted], tags[:n_fitted], stats, histograms)
    entries_per_row = n_fitted / entries.totals[0].sum()
    sample = slice(0, n_fitted, _PROBE_STRIDE)
    while True:
        splits = grower.choose_among(
            histograms, open_rows * bundles.n_slots, bundles.first_slots
        )
        n_splits, n_tags, split_tags = (
            len(splits.node),
            len(node_by_tag),
            open_tags[splits.node],
        )
        left_children = grower.n_nodes + 2 * np.arange(n_splits)
        steps = np.zeros(n_tags, dtype=np.uint64)
        grower.extend(splits)

        # Counting either child gives the same histograms, so a small sample is enough to guess which one is cheaper.
        steps[split_tags] = bundles.steps(splits, True)
        right_surplus = np.bincount(
            tags[sample], bundles.crossing(steps, tags, sample) - 0.5, n_tags
        )[split_tags]
        right_is_smaller = (
            right_surplus + splits.left[0] / splits.totals[0, splits.node] < 0.5
        )
        steps[split_tags], split_index_by_tag = bundles.steps(
            splits, right_is_smaller
        ), np.empty(n_tags, dtype=np.intp)
        moved, split_index_by_tag[split_tags] = np.flatnonzero(
            bundles.crossing(steps, tags)
        ), np.arange(n_splits)
        split_index = take_unchecked(split_index_by_tag, take_unchecked(tags, moved))
        tags[moved], node_by_tag[split_tags] = (
            n_tags + split_index,
            left_children + ~right_is_smaller,
        )
        node_by_tag = np.append(node_by_tag, left_children + right_is_smaller)
        if not (
            grower.is_open
            and _is_dense(2 * n_splits, bundles, entries_per_row * grower.rows.sum())
        ):
            return take_unchecked(node_by_tag, tags)

        moved, parent_histograms = moved[: np.searchsorted(moved, n_fitted)], histograms
        histograms = [
            np.empty((2 * n_splits, bundles.n_slots), dtype=stat.dtype)
            for stat in stats
        ]
        moved_codes, moved_stats = (
            [take_unchecked(array, moved) for array in arrays]
            for arrays in (bundles.codes, stats)
        )
        bundles.histogram(
            moved_codes,
            split_index[: len(moved)],
            moved_stats,
            [hist[:n_splits] for hist in histograms],
        )
        for hist, parent_hist in zip(histograms, parent_histograms):
            parent_hist.take(
                open_rows[splits.node], axis=0, out=hist[n_splits:], mode="wrap"
            )
            hist[n_splits:] -= hist[:n_splits]
        parent, side = np.divmod(grower.node - left_children[0], 2)
        inherits_tag = side != right_is_smaller[parent]
        open_tags, open_rows = (
            np.where(inherits_tag, split_tags[parent], n_tags + parent),
            parent + n_splits * inherits_tag,
        )
