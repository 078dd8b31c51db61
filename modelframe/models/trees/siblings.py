"""Histogram subtraction (Ke et al. 2017): halve the work per level by deriving a histogram as parent minus sibling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelframe.models.trees.growth import NodeEntries, TreeGrower


class SiblingPairs(NamedTuple):
    """Indices of sibling pairs among a level's open nodes. ``counted`` selects all nodes but each pair's ``larger``."""

    parent: np.ndarray
    smaller: np.ndarray
    larger: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, grower: TreeGrower) -> SiblingPairs:
        """Find the current level's sibling pairs. There are none at the roots or when features are sampled per node."""
        can_subtract = grower.routes and not grower.samples
        children = grower.routes[-1][-1] if can_subtract else np.empty((0, 2), np.intp)
        parent = np.flatnonzero((children >= 0).all(axis=1))
        pairs = children[parent]
        smaller, larger = np.take_along_axis(
            pairs, np.argsort(grower.rows[pairs], axis=1, kind="stable"), axis=1
        ).T
        counted = np.ones(len(grower.node), bool)
        counted[larger] = False
        return cls(parent, smaller, larger, counted)

    def histogram(
        self, grower: TreeGrower, bins: np.ndarray, entries: NodeEntries
    ) -> np.ndarray:
        """Compute the histogram of the ``counted`` nodes only. Histograms are additive across cells."""
        if not len(self.parent):
            return grower.histogram(bins, entries)
        entry_indices = np.flatnonzero(self.counted[entries.node])
        node = (np.cumsum(self.counted) - 1)[entries.node[entry_indices]]
        counted_entries = NodeEntries(
            entries.start[entry_indices],
            node,
            entries.totals.take(entry_indices, axis=1),
        )
        return grower.histogram(bins, counted_entries, self.counted)

    def completed(
        self,
        widths: np.ndarray,
        counted_histogram: np.ndarray,
        parent_histogram: np.ndarray | None,
    ) -> np.ndarray:
        """Reconstruct the full level's histogram from those of its ``counted`` nodes and the full parent level."""
        if not len(self.parent):
            return counted_histogram
        parts = []
        for counted_part, parent_part in zip(
            _split_by_predictor(counted_histogram, widths),
            _split_by_predictor(parent_histogram, widths),
        ):
            full_part = np.empty(
                (len(counted_part), len(self.counted), counted_part.shape[2])
            )
            full_part[:, self.counted] = counted_part
            full_part[:, self.larger] = (
                parent_part[:, self.parent] - full_part[:, self.smaller]
            )
            parts.append(full_part.reshape(len(counted_part), -1))
        return np.hstack(parts)


def _split_by_predictor(histogram: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """Split a histogram into one array per feature, each with shape ``(n_totals, n_nodes, n_bins)``."""
    n_nodes = histogram.shape[1] // widths.sum()
    parts = np.split(histogram, n_nodes * np.cumsum(widths)[:-1], axis=1)
    return [part.reshape(len(part), n_nodes, -1) for part in parts]
