"""Deterministic bootstrap samples that any task can recompute, so they are never materialized."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelframe.functions import sqltext
from modelframe.functions.randomness import poisson_draws, splitmix64


def row_hash_sql(id_column: str) -> str:
    """Build SQL that hashes a row ID to 53 bits, so that a double represents it exactly."""
    return (
        f"double(shiftrightunsigned(xxhash64(string({sqltext.quote(id_column)})), 11))"
    )


class Bagging(NamedTuple):
    """Poisson bootstrap in which each row's sample count is determined by the seed, the tree and the row's key.

    If ``key`` names a column, each row is sampled independently. Otherwise duplicate rows are sampled as one group. The
    row with ``least_key`` is included in every sample, so that no sample is empty even on very small datasets.
    """

    seed: int
    least_key: int
    key: str | None

    def draws(
        self, tree_ids: np.ndarray, keys: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        """Return sample counts with shape (trees, keys), given the number of input rows for each key."""
        tree_seeds = splitmix64(splitmix64(tree_ids, self.seed), 1)
        unsigned_keys = keys.view(np.uint64)
        if self.key is None:
            draws = poisson_draws(row_counts, unsigned_keys, tree_seeds)
        else:
            draws = (
                poisson_draws(np.ones(len(keys)), unsigned_keys, tree_seeds)
                * row_counts
            )
        always_sampled = np.flatnonzero(keys == self.least_key)
        draws[:, always_sampled] = np.maximum(draws[:, always_sampled], 1)
        return draws
