"""Tests for tree growth with feature bundling and sibling histogram subtraction."""

from unittest import mock

import numpy as np
import pytest
from modelframe.models.trees.bundles import FeatureBundles, grow_bundled_trees
from modelframe.models.trees.growth import (
    NodeEntries,
    TreeGrower,
    GrowthLimits,
    grow_trees_locally,
)
from modelframe.tuning import candidates, crossing
from tests.support import to_pandas

N_FITTED, N_CELLS = 4000, 5000


def assert_bundling_preserves_trees(widths, mtry, depth, ridge, n_sums=1):
    """Grow two trees with and without bundling and assert that the trees and all leaf assignments match."""
    rng, widths = np.random.default_rng(8), np.array(widths)
    bins = rng.integers(0, widths, (N_CELLS, len(widths))).astype(
        np.min_scalar_type(widths.max())
    )
    subsets = np.split(np.arange(N_CELLS), [N_FITTED])
    cell = np.concatenate([np.tile(subset, 2) for subset in subsets])
    tree = np.concatenate([np.repeat([0, 1], len(subset)) for subset in subsets])
    counts = rng.integers(1, 5, 2 * N_FITTED)
    sums = counts * (
        rng.normal(size=(n_sums, len(counts))) + bins[cell[: len(counts)], 0] % 3
    )
    totals = np.array(
        [counts, *sums, *([counts * rng.random(len(counts))] if ridge else [])]
    )
    limits = GrowthLimits(
        *np.array([(depth, 0, 1, 0.0, 0), (depth - 1, 30, 7, 0.5, 2)]).T
    )
    unbundled, bundled = (
        TreeGrower(widths, mtry, limits, np.array([3, 4], dtype=np.uint64), ridge)
        for _ in range(2)
    )
    offsets = cell * len(widths)
    bundles = FeatureBundles.of(bins, widths)

    expected = grow_trees_locally(
        unbundled,
        bins,
        NodeEntries(offsets[: len(counts)], tree[: len(counts)], totals),
    )
    actual, leaves = grow_bundled_trees(
        bundled,
        bins,
        NodeEntries(offsets, tree, totals),
        bundles and bundles.take(cell),
    )
    for name in ("tree", "feature", "threshold", "left"):
        np.testing.assert_array_equal(getattr(actual, name), getattr(expected, name))
    np.testing.assert_allclose(actual.value, expected.value, atol=1e-9)
    np.testing.assert_array_equal(bundled.sizes(), unbundled.sizes())
    np.testing.assert_array_equal(leaves, expected.descend(bins, offsets, tree))
    assert len(actual.left) > 10


@pytest.mark.parametrize(
    "widths", [[32, 3, 2, 34, 3, 4, 1, 3], [300, 5], [128] * 8, [34] * 10], ids=len
)
@pytest.mark.parametrize(
    ("mtry", "depth", "ridge", "n_sums"),
    [(2, 6, 1.0, 1), (10, 15, 1.0, 1), (3, 30, 0.0, 3)],
)
def test_bundling_preserves_trees_and_leaf_assignments(
    widths, mtry, depth, ridge, n_sums
):
    assert_bundling_preserves_trees(widths, mtry, depth, ridge, n_sums)


def test_histograms_bundle_low_cardinality_features_and_scan_under_half_of_cells_below_root():
    with mock.patch.object(
        FeatureBundles, "histogram", autospec=True, side_effect=FeatureBundles.histogram
    ) as histogram:
        assert_bundling_preserves_trees([32, 2, 2, 2, 2, 2], 4, 5, 1.0)
    root_shape, *child_shapes = [
        np.shape(call.args[1]) for call in histogram.call_args_list
    ]
    assert root_shape == (2, 2 * N_FITTED) and len(child_shapes) == 4
    assert sum(n_scanned for _, n_scanned in child_shapes) < 4 * N_FITTED
