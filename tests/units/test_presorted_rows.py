"""Tests for spline design matrix statistics computed from presorted rows."""

import numpy as np
import pytest

from modelframe.functions.solvers import independent_column_mask
from modelframe.functions.splines import SplineBasis
from modelframe.models.base import Feature
from modelframe.models.design import Design, StandardizedBasis
from modelframe.models.linear import log_loss_derivatives
from modelframe.models.presorted import SplineRows, PresortedEncoder
from modelframe.operators.moments import Moments

FEATURES = [
    Feature("kind", tuple("abcd")),
    Feature("bent"),
    Feature("near"),
    Feature("flat"),
    Feature("tied"),
]


def make_spline_design(bent_knots, tied_knots):
    return Design(
        FEATURES,
        {"kind": [1, 2, 3]},
        {"tied": SplineBasis.on(tied_knots), "bent": SplineBasis.on(bent_knots)},
    )


@pytest.mark.parametrize(
    "tied_knots", [range(0, 12, 2), [3], [0, 1, 1 + 1e-7, 1.5, 2, 5, 40]]
)
def test_presorted_moments_and_derivatives_match_dense_for_any_knots(tied_knots):
    rng = np.random.default_rng(7)
    columns = [
        rng.integers(1, 4, 900),
        rng.normal(size=900),
        42 + rng.normal(0, 0.001, 900),
    ]
    values = np.column_stack([*columns, np.full(900, 0.1), rng.integers(0, 11, 900)])
    labels = rng.integers(0, 2, 900)
    design = make_spline_design(np.linspace(-2, 2, 12), tied_knots)
    encoder = PresortedEncoder.of(make_spline_design(range(9), range(5)))
    assert encoder == PresortedEncoder.of(design)

    presorted_rows = encoder.encode(values)
    expected = Moments.of(np.column_stack([design.encode(values), labels == 0]))
    actual = presorted_rows.moments(design, labels == 0)
    np.testing.assert_allclose(actual.mean, expected.mean, atol=1e-12)
    np.testing.assert_allclose(actual.scatter, expected.scatter, atol=1e-10)
    independent_mask = independent_column_mask(expected.scatter[:-1, :-1])
    np.testing.assert_array_equal(
        independent_column_mask(actual.scatter[:-1, :-1]), independent_mask
    )

    basis = StandardizedBasis.of(
        design, expected, independent_mask & (expected.deviation()[:-1] > 1e-4)
    )
    coefficients = rng.normal(0, 0.2, (2, basis.width))
    matrices = SplineRows(presorted_rows, basis), basis.encode(values)
    for presorted, dense in zip(
        *(log_loss_derivatives(matrix, labels, coefficients) for matrix in matrices)
    ):
        np.testing.assert_allclose(presorted, dense, atol=1e-6)
