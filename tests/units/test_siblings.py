"""Tests comparing sibling histogram subtraction with directly computed histograms."""

import numpy as np
import pytest

from modelframe.models.trees.growth import NodeEntries, TreeGrower, GrowthLimits
from modelframe.models.trees.siblings import SiblingPairs

WIDTHS = np.array([2, 9, 5, 17])
N_CELLS = 600
N_TREES = 3


@pytest.mark.parametrize("mtry", [4, 2])
def test_histogram_subtraction_matches_direct_counts_and_skips_larger_sibling(mtry):
    rng = np.random.default_rng(mtry)
    bins = rng.integers(0, WIDTHS, (N_CELLS, len(WIDTHS))).astype(np.uint8)
    row_counts = rng.integers(1, 4, N_CELLS * N_TREES)
    totals = np.array([row_counts, rng.normal(size=len(row_counts)), row_counts / 4])
    offsets = np.tile(np.arange(N_CELLS) * len(WIDTHS), N_TREES)
    entries = NodeEntries(offsets, np.repeat(np.arange(N_TREES), N_CELLS), totals)
    limits = GrowthLimits(
        *np.array([(2, 0, 2, 0, 0), (5, 0, 40, 0, 0), (9, 0, 5, 0, 0)]).T
    )
    grower = TreeGrower(
        WIDTHS, mtry, limits, np.arange(N_TREES, dtype=np.uint64), ridge=1.0
    )

    histogram, n_derived = None, 0
    while grower.is_open:
        siblings = SiblingPairs.of(grower)
        partitions = (
            NodeEntries(*(field[..., i::2] for field in entries)) for i in (0, 1)
        )
        histogram = siblings.completed(
            WIDTHS,
            sum(siblings.histogram(grower, bins, part) for part in partitions),
            histogram,
        )
        np.testing.assert_allclose(
            histogram, grower.histogram(bins, entries), atol=1e-10
        )
        rows_per_node = np.bincount(entries.node, entries.totals[0])
        assert (rows_per_node[siblings.larger] >= rows_per_node[siblings.smaller]).all()
        n_derived += len(siblings.larger)
        grower.extend(grower.choose(histogram))
        entries = grower.descend(bins, entries, -1)
    assert n_derived > 10 if mtry == len(WIDTHS) else n_derived == 0
