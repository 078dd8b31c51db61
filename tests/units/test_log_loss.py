"""Tests for log loss derivatives batched over many candidates."""

import tracemalloc

import numpy as np

from modelframe.models.linear import log_loss_derivatives


def test_batched_derivatives_use_bounded_memory_and_match_unbatched():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(9000, 6))
    labels = rng.integers(0, 2, 9000)
    points = rng.normal(size=(160, 6))
    points[0] *= 300
    tracemalloc.start()
    batched = log_loss_derivatives(matrix, labels, points)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(matrix) * len(points) / 2
    for i in (0, 1, 159):
        for actual, (expected,) in zip(
            batched, log_loss_derivatives(matrix, labels, points[[i]])
        ):
            np.testing.assert_allclose(actual[i], expected, atol=1e-9)
