"""Tests for Poisson sampling with guide tables."""

import numpy as np

from modelframe.functions.randomness import (
    _poisson_cdf_table,
    poisson_draws,
    splitmix64,
    uniform_draws,
)


def test_guide_table_draws_match_full_cdf_search():
    means = np.tile([1, 2, 37, 5000], 2000)
    keys = splitmix64(np.arange(8000))
    streams = splitmix64(np.arange(5), 1)
    draws = poisson_draws(means, keys, streams)
    uniforms = uniform_draws(keys, streams)
    for mean in np.unique(means).tolist():
        counts, cdf, _ = _poisson_cdf_table(mean)
        assert np.array_equal(
            draws[:, means == mean],
            counts[np.searchsorted(cdf, uniforms[:, means == mean])],
        )
