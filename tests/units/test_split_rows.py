"""Tests for packing and unpacking cached row blocks."""

import pickle

import numpy as np
import pyarrow as pa

from modelframe.operators.resamples import SPLIT
from modelframe.operators.split_rows import SplitReader


def test_packing_is_lossless_and_uses_one_byte_per_indicator():
    columns = {f"is_{i}": 1.0 * (np.arange(1000) % 64 == i) for i in range(64)}
    columns |= {
        name: np.resize([1.0, value], 1000)
        for name, value in zip("abcde", [np.nan, -1, 0.5, 2.0**40, 300])
    }
    reader = SplitReader(list(columns), ())
    ((_, block),) = reader.pack(
        pa.table({SPLIT: np.zeros(1000, dtype=np.int32)} | columns)
    )
    ((_, unpacked),) = reader.unpack(block, [0])
    assert len(pickle.dumps(block)) < 1000 * (64 + 5 * 8)
    for name, values in columns.items():
        np.testing.assert_array_equal(unpacked[name], values, strict=True)
