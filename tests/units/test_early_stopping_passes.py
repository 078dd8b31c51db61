"""Tests for the scoring pass between boosting iterations when early stopping is enabled."""

from unittest import mock

import numpy as np
from modelframe.models.trees.growth import (
    NodeEntries,
    TreeGrower,
    GrowthLimits,
    Trees,
    grow_trees_locally,
)


def test_leaf_lookup_skips_traversal_for_large_batches_on_small_trees():
    rng = np.random.default_rng(6)
    widths = np.array([9, 300, 4])
    bins = rng.integers(0, widths, (9000, 3)).astype(np.uint16)
    offsets = np.tile(np.arange(9000) * 3, 3)
    tree = np.repeat(np.arange(3), 9000)
    limits = GrowthLimits(
        *np.array([(4, 0, 1, 0, 0), (2, 0, 1, 1e9, 0), (3, 0, 2000, 0, 0)]).T
    )
    entries = NodeEntries(
        offsets, tree, np.array([np.ones(len(offsets)), rng.normal(size=len(offsets))])
    )
    trees = grow_trees_locally(
        TreeGrower(widths, 2, limits, np.arange(3, dtype=np.uint64)), bins, entries
    )
    expected = trees.descend(bins, offsets, trees.roots[tree]).reshape(3, -1)
    with mock.patch.object(Trees, "descend", side_effect=AssertionError):
        np.testing.assert_array_equal(trees.leaves(bins), expected)
