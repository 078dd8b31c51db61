"""Tests for the sparse, factored encoding of wide design matrices."""

import numpy as np

from modelframe.functions.splines import SplineBasis
from modelframe.models.base import Feature
from modelframe.models.design import Design, FactoredEncoder, StandardizedBasis
from modelframe.models.linear import log_loss_derivatives
from modelframe.operators.moments import Moments


def test_factored_encoding_matches_dense_matrix_derivatives():
    rng = np.random.default_rng(1)
    levels = tuple(map(str, range(41)))
    near_constant = 42 + rng.normal(0, 0.001, 900)
    spline_input = rng.normal(size=900)
    values = np.column_stack(
        [
            rng.integers(1, 41, 900),
            near_constant,
            np.full(900, 0.1),
            spline_input,
            np.zeros(900),
        ]
    )
    features = [
        Feature("kind", levels),
        Feature("near"),
        Feature("flat"),
        Feature("bent"),
        Feature("lone", ("a",)),
    ]
    design = Design(
        features,
        {"kind": range(1, 41), "lone": [0]},
        {"bent": SplineBasis.on(np.linspace(-2, 2, 12))},
    )
    labels = rng.integers(0, 2, 900)
    basis = StandardizedBasis.of(
        design, Moments.of(np.column_stack([design.encode(values), labels]))
    )
    factored = FactoredEncoder(basis).encode(values)
    points = rng.normal(0, 0.2, (2, basis.width))
    assert (
        len(factored.plain) + len(factored.coded)
        == FactoredEncoder(basis).n_entries
        == 9
        and basis.width == 52
    )
    for actual, expected in zip(
        *(
            log_loss_derivatives(x, labels, points)
            for x in (factored, basis.encode(values))
        )
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
