"""Compute value counts and quantiles for all splits in one scan, without duplicating rows across splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from modelframe.operators.joins import SizedTable
from modelframe.operators.quantiles import quantiles_from_counts
from modelframe.operators.resamples import COPIES, SPLIT
from modelframe.operators.split_rows import SplitRows
from modelframe.operators.wrangle import to_long
from modelframe.runtime import GROUP_ROWS_KEY, get_size_limit


@dataclass(frozen=True, eq=False)
class SplitCounts:
    """Per-split statistics. ``frame`` repeats a row for each split it is in; ``shared``, if set, stores it once."""

    frame: DataFrame
    shared: SplitRows | None
    n_splits: int

    def of(self, columns: Sequence[str], dtype: str) -> DataFrame:
        """Return the ``count`` per split, ``variable`` and ``value`` for the given columns, cast to ``dtype``.

        Shared rows are counted with one sum per split, except in columns that a step has made split-specific.
        """
        shared_cols = [name for name in columns if self._is_shared(name)]
        if not shared_cols:
            return self._per_split(columns, dtype)
        counts = self._at_once(shared_cols, dtype)
        per_split_cols = [name for name in columns if name not in shared_cols]
        return (
            counts.unionByName(self._per_split(per_split_cols, dtype))
            if per_split_cols
            else counts
        )

    def quantiles(
        self,
        columns: Sequence[str],
        probabilities: Sequence[float],
        max_rows: int | None = None,
    ) -> dict[tuple[int, str], list[float]]:
        """Return exact quantiles for each (split, column) pair with at least one finite value.

        ``max_rows`` is an upper bound on the number of rows in a split.
        """
        if not columns:
            return {}
        counts = self.of(columns, "double")
        if max_rows is None or max_rows > get_size_limit(
            counts.sparkSession, GROUP_ROWS_KEY
        ):
            sized_counts = SizedTable.of(counts)
            counts = sized_counts.frame
            max_rows = sized_counts.n_rows
        quantiles_df = quantiles_from_counts(
            counts, probabilities, [SPLIT, "variable"], max_rows
        )
        return {(split, name): values for split, name, values in quantiles_df.collect()}

    def _per_split(self, columns: Sequence[str], dtype: str) -> DataFrame:
        long_df = to_long(self.frame, [SPLIT], columns, "variable", "value", dtype)
        return long_df.groupBy(SPLIT, "variable", "value").count()

    def _at_once(self, columns: Sequence[str], dtype: str) -> DataFrame:
        split_sums = array(
            *[F.sum(col(COPIES)[split]) for split in range(self.n_splits)]
        )
        return (
            to_long(self.shared.frame, [COPIES], columns, "variable", "value", dtype)
            .groupBy("variable", "value")
            .agg(split_sums.alias("counts"))
            .select("variable", "value", posexplode("counts").alias(SPLIT, "count"))
            .filter("count > 0")
            .select(SPLIT, "variable", "value", "count")
        )

    def _is_shared(self, name: str) -> bool:
        if not (self.shared and self.shared.is_shared):
            return False
        return not any(
            name in formulas for step in self.shared.pending for formulas in step
        )
