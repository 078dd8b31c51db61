"""Tests for the running sums used in the knot search."""

import numpy as np
import pyarrow as pa

from modelframe.models.hinge_search import _LeastSquaresFit, _runs
from modelframe.operators.moments import Moments
from modelframe.operators.passes import matrix_to_list_array


def test_duplicate_values_aggregate_into_one_candidate_knot():
    x = np.repeat([-3.0, -2.0, -1.0], [4, 1, 5])
    y = np.arange(10.0)
    zeros = np.zeros(10, dtype=int)
    table = pa.table(
        {
            "lane": zeros,
            "slice": zeros,
            "depth": x,
            "row": matrix_to_list_array(np.column_stack([x, y])),
        }
    )
    (run,) = _runs(table, _LeastSquaresFit.of([], Moments.of(y[:, None])), [()])
    assert run.values.tolist() == [-3, -2, -1] and run.amounts[-1].tolist() == [4, 1, 5]
    assert run.amounts[1].tolist() == [-12, -0.5, 12.5]
