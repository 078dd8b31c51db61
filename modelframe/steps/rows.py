"""Steps that filter, sample or rebalance the training rows. All of them are skipped when scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from modelframe.functions.scalar import column
from modelframe.functions.selectors import NUMERIC, get_type_kind
from modelframe.operators.balance import (
    EVEN,
    LabeledPoints,
    LabeledVectors,
    repeat_rows,
    with_downsample_counts,
    with_upsample_counts,
)
from modelframe.operators.ordering import select_rows_at_positions
from modelframe.operators.projection_index import ProjectionIndex
from modelframe.operators.splits import sample_rows
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import materialize, union_all
from modelframe.steps.base import RowStep


@dataclass(frozen=True)
class KeepRows(RowStep):
    """Keep the training rows that match a SQL condition."""

    condition: str
    judges_rows_alone: ClassVar[bool] = True

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return df.filter(self.condition)


@dataclass(frozen=True)
class DropIncomplete(RowStep):
    """Drop training rows with a missing value in any of ``columns`` (all predictors by default)."""

    columns: Sequence[str] | None = None
    judges_rows_alone: ClassVar[bool] = True

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return drop_incomplete_rows(
            df, predictors if self.columns is None else self.columns
        )


@dataclass(frozen=True)
class SampleRows(RowStep):
    """Randomly sample exactly ``size`` training rows."""

    key: str
    size: int
    seed: int = 0

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return materialize(sample_rows(df, self.key, self.size, seed=self.seed))


@dataclass(frozen=True)
class SliceRows(RowStep):
    """Select the training rows at the given 1-based positions when sorted by ``order``."""

    order: Sequence[str]
    positions: Sequence[int]

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return materialize(select_rows_at_positions(df, self.order, self.positions))


@dataclass(frozen=True)
class Downsample(RowStep):
    """Randomly undersample every outcome class to the size of the minority class."""

    key: str
    seed: int = 0

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return repeat_rows(
            with_downsample_counts(df, self.key, outcome, "_copies", seed=self.seed),
            "_copies",
        )


@dataclass(frozen=True)
class Upsample(RowStep):
    """Oversample every outcome class to the size of the majority class by duplicating random rows."""

    key: str
    seed: int = 0

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        copy_counts_df = with_upsample_counts(
            df, self.key, outcome, "_copies", seed=self.seed
        )
        return repeat_rows(materialize(copy_counts_df), "_copies")


@dataclass(frozen=True)
class _NeighborStep(RowStep):
    key: str
    neighbors: int = 5

    def _points(
        self, df: DataFrame, outcome: str, predictors: Sequence[str]
    ) -> LabeledPoints:
        numeric_cols = [
            name
            for name in predictors
            if get_type_kind(df.schema[name].dataType) == NUMERIC
        ]
        categorical_cols = [name for name in predictors if name not in numeric_cols]
        return LabeledPoints(
            df, self.key, outcome, numeric_cols, categorical_cols, self.neighbors
        )

    def _kept(self, df: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
        return materialize(
            df.join(
                keep_flags_df.filter("NOT kept").select(column(self.key)),
                self.key,
                "left_anti",
            )
        )


def append_synthetic_rows(df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Append synthetic rows to a DataFrame, filling missing columns (such as the key) with nulls."""
    shared_cols = [column(name) for name in synthetic_df.columns if name in df.columns]
    return df.unionByName(synthetic_df.select(*shared_cols), allowMissingColumns=True)


@dataclass(frozen=True)
class Interpolate(_NeighborStep):
    """Oversample every class to the majority class size, SMOTE-style; see ``LabeledPoints.interpolate``."""

    method: str = EVEN
    seed: int = 0

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        synthetic_df = self._points(df, outcome, predictors).interpolate(
            self.method, seed=self.seed
        )
        return append_synthetic_rows(df, materialize(synthetic_df))


@dataclass(frozen=True)
class Jitter(RowStep):
    """Replace the training rows with a class-balanced smoothed bootstrap sample. All predictors must be numeric."""

    key: str
    seed: int = 0

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        synthetic_df = LabeledPoints(df, self.key, outcome, predictors).jitter(
            seed=self.seed
        )
        return append_synthetic_rows(df.filter("FALSE"), materialize(synthetic_df))


@dataclass(frozen=True)
class DropMutualRivals(_NeighborStep):
    """Drop the larger class's row from each Tomek link (mutual nearest neighbors with different classes)."""

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return self._kept(df, self._points(df, outcome, predictors).mutual_rivals())


@dataclass(frozen=True)
class KeepNearMisses(_NeighborStep):
    """Undersample every class to the minority class size, keeping the rows closest to other classes (NearMiss)."""

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        return self._kept(df, self._points(df, outcome, predictors).near_misses())


@dataclass(frozen=True)
class RebalanceVectors(RowStep):
    """Oversample classes using a single vector predictor, then remove Tomek links; see ``LabeledVectors``.

    Rows without a class label or a valid vector are dropped, and synthetic rows are null in all other columns. With
    ``audit``, Tomek links are retained and the output includes lineage columns and a ``kept`` flag.
    """

    key: str
    neighbors: int = 5
    recall: float = ProjectionIndex.recall
    leaf_rows: int = ProjectionIndex.leaf_rows
    seed: int = 0
    audit: bool = False

    def change(
        self, df: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        if len(predictors) != 1:
            raise ValueError(
                "RebalanceVectors takes exactly one predictor, an array of numbers."
            )
        index = ProjectionIndex(self.recall, self.leaf_rows, seed=self.seed)
        vectors = LabeledVectors(df, self.key, outcome, *predictors, index)
        result_df = materialize(
            vectors.with_mutual_rivals(vectors.oversampled(self.neighbors))
        )
        result_df = result_df.withColumnsRenamed(
            {"label": outcome, "point": predictors[0]}
        )
        original_df = result_df.filter("copy_no = 0").withColumn(
            self.key, result_df["base_id"]
        )
        result_df = union_all(
            [
                original_df.join(df.drop(outcome, *predictors), self.key),
                result_df.filter("copy_no > 0"),
            ]
        )
        return (
            result_df
            if self.audit
            else result_df.filter("kept").select(*map(column, df.columns))
        )
