"""Deterministic random numbers derived from a seed and a row key.

Results do not depend on row order, partitioning or task retries, so a recomputed partition draws the same values.
``namespace`` separates the random streams of operators that share a seed.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from modelframe.functions.scalar import column

_GUIDE_TABLE_BITS = 10


def row_hash(seed: int, namespace: str, *keys: str | Column) -> Column:
    """Return a 64-bit hash of the key columns. Distinct values of a single integer key never collide."""
    return xxhash64(lit(f"{namespace}:{seed}"), *map(column, keys))


def uniform(seed: int, namespace: str, *keys: str | Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(row_hash(seed, namespace, *keys), 12) + 0.5) / float(
        1 << 52
    )


def random_index(
    size: Column, seed: int, namespace: str, *keys: str | Column
) -> Column:
    """Sample an integer uniformly from 0 to ``size - 1``."""
    return pmod(row_hash(seed, namespace, *keys), size)


def normal(seed: int, namespace: str, *keys: str | Column) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{namespace}/radius", *keys)))
    return radius * cos(math.tau * uniform(seed, f"{namespace}/angle", *keys))


def splitmix64(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash an integer array to uint64 with the SplitMix64 finalizer. For use inside a task."""
    return _splitmix64_in_place(keys.astype(np.uint64), salt)


def _splitmix64_in_place(state: np.ndarray, salt: int = 0) -> np.ndarray:
    state += np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state ^= state >> np.uint64(30)
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return state


def hash_matrix_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a matrix of doubles. For use inside a task."""
    hashes = np.zeros(len(matrix), dtype=np.uint64)
    for col_values in matrix.T:
        hashes = splitmix64(hashes ^ (col_values + 0.0).view(np.uint64))
    return hashes


def uniform_draws(keys: np.ndarray, streams: np.ndarray) -> np.ndarray:
    """Sample uniformly from [0, 1) inside a task, with one row per stream and one column per key (both 64-bit hashes)."""
    hashes = _splitmix64_in_place(
        (keys ^ streams[:, None]).astype(np.uint64, copy=False)
    )
    hashes >>= np.uint64(11)
    draws = hashes.view(np.int64).astype(float)
    draws *= 2.0**-53
    return draws


def poisson_draws(
    means: np.ndarray, keys: np.ndarray, streams: np.ndarray
) -> np.ndarray:
    """Sample Poisson counts with an integer mean per key, in the same layout as ``uniform_draws``."""
    draws = np.empty((len(streams), len(keys)))
    if not len(keys):
        return draws
    unique_means, table_idx = np.unique(means, return_inverse=True)
    counts, cdfs, guide_tables = zip(*map(_poisson_cdf_table, unique_means.tolist()))
    guide_tables = (
        np.array(guide_tables) + np.cumsum([0, *map(len, counts[:-1])])[:, None]
    ).ravel()
    counts = np.concatenate(counts)
    cdfs = np.concatenate(cdfs)
    table_offsets = table_idx * (2**_GUIDE_TABLE_BITS + 1)
    for i in range(len(streams)):
        (uniforms,) = uniform_draws(keys, streams[i : i + 1])
        buckets = table_offsets + (uniforms * 2**_GUIDE_TABLE_BITS).astype(np.intp)
        # The guide tables resolve most draws directly and narrow the binary search range for the rest.
        low = guide_tables.take(buckets)
        high = guide_tables[1:].take(buckets)
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_above = cdfs[mid] < uniforms[pending]
            low[pending], high[pending] = np.where(
                is_above, mid + 1, low[pending]
            ), np.where(is_above, high[pending], mid)
            pending = pending[low[pending] < high[pending]]
        draws[i] = counts.take(low)
    return draws


@lru_cache(maxsize=4096)
def _poisson_cdf_table(mean: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts with non-negligible probability, their CDF, and a guide table for inverse-CDF lookup."""
    half_width = 9 * math.sqrt(mean) + 9
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_probs = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    cdf = np.cumsum(np.exp(log_probs - log_probs.max()))
    cdf /= cdf[-1]
    return (
        counts,
        cdf,
        np.searchsorted(cdf, np.linspace(0, 1, 2**_GUIDE_TABLE_BITS + 1)).astype(
            np.int32
        ),
    )
