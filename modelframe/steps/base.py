"""Base classes for fitting and applying feature engineering steps.

A step is fitted on the training rows of all splits at once, by aggregating with the split as a grouping key, and
returns one ``FittedStep`` per split. A fit without resampling uses a single split. Fitted parameters are embedded in
SQL expressions, so applying a step is a row-wise projection that does not depend on other rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from modelframe.functions import sqltext
from modelframe.functions.formula import LinearFormula
from modelframe.functions.selectors import (
    ID,
    OUTCOME,
    PREDICTOR,
    ColumnSelection,
    resolve_columns,
)
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.moments import Moments, split_moments
from modelframe.operators.resamples import SPLIT, explode_copies
from modelframe.operators.split_counts import SplitCounts
from modelframe.operators.split_rows import SplitRows
from modelframe.operators.wrangle import to_long, nullify_non_finite
from modelframe.runtime import union_all


class LearnedStatistic(NamedTuple):
    """A statistic estimated while fitting a step, used for reporting."""

    column: str
    statistic: str
    level: str | None = None
    value: float | None = None


@dataclass(frozen=True, eq=False)
class LevelTable:
    """Lookup table of fitted values per level, stored as a DataFrame because cardinality can reach the row count.

    ``table`` contains the split, ``variable``, ``level`` and ``value`` columns. ``joined`` maps each variable to
    the helper column that holds its values after the join.
    """

    table: SizedTable
    joined: Mapping[str, str]
    statistic: str
    split: int

    def rows(self) -> DataFrame:
        """Return the lookup rows for this split."""
        return self.table.frame.filter(col(SPLIT) == self.split).drop(SPLIT)

    def attach(self, frame: DataFrame, all_splits: bool) -> DataFrame:
        """Join the helper columns onto ``frame``, using each row's split if ``all_splits`` and this split otherwise."""
        join_keys = [SPLIT, "_level"] if all_splits else ["_level"]
        for name, helper_col in self.joined.items():
            predicate = f"variable = {sqltext.literal(name)}" + (
                "" if all_splits else f" AND {SPLIT} = {self.split}"
            )
            select_exprs = *join_keys[:-1], "level AS _level", f"value AS {helper_col}"
            lookup_table = self.table.narrowed(
                lambda levels_df: levels_df.filter(predicate).selectExpr(*select_exprs)
            )
            keyed_df = frame.selectExpr("*", f"string({sqltext.quote(name)}) AS _level")
            frame = lookup(keyed_df, lookup_table, join_keys).drop("_level")
        return frame


@dataclass(frozen=True, eq=False)
class FittedStep:
    """A fitted transformation: join ``levels``, evaluate ``helpers``, set ``computed`` and remove ``dropped``.

    ``labels`` holds the original names of computed columns that were renamed to avoid collisions.
    ``formulas`` holds equivalent formulas for the computed columns that tasks can also evaluate locally.
    """

    computed: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()
    learned: Sequence[LearnedStatistic] = ()
    helpers: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)
    levels: LevelTable | None = None
    formulas: Mapping[str, LinearFormula] = field(default_factory=dict)

    @classmethod
    def of_formulas(
        cls,
        formulas: Mapping[str, LinearFormula],
        learned: Sequence[LearnedStatistic],
        dropped: Sequence[str] = (),
    ) -> FittedStep:
        return cls(
            {name: formula.sql() for name, formula in formulas.items()},
            dropped,
            learned,
            formulas=formulas,
        )

    def acts_like(self, other: FittedStep) -> bool:
        same_projection = (self.computed, self.dropped, self.helpers) == (
            other.computed,
            other.dropped,
            other.helpers,
        )
        return same_projection and self.levels is other.levels


def apply_step(frame: DataFrame, fitted_steps: Sequence[FittedStep]) -> DataFrame:
    """Apply a single fitted step to all rows, or one fitted step per split to that split's rows."""
    input_cols = frame.columns
    if fitted_steps[0].levels is not None:
        frame = fitted_steps[0].levels.attach(frame, all_splits=len(fitted_steps) > 1)
    if helper_exprs := _merge_split_expressions(
        [step.helpers for step in fitted_steps], input_cols
    ):
        frame = frame.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in helper_exprs.items()]
        )
    dropped_cols = set.intersection(*(set(step.dropped) for step in fitted_steps))
    computed_exprs = _merge_split_expressions(
        [step.computed for step in fitted_steps], input_cols
    )
    if not (computed_exprs or dropped_cols):
        return frame
    select_exprs = {
        name: sqltext.quote(name) for name in input_cols if name not in dropped_cols
    }
    select_exprs |= {
        name: f"{sql} AS {sqltext.quote(name)}" for name, sql in computed_exprs.items()
    }
    return frame.selectExpr(*select_exprs.values())


def _merge_split_expressions(
    exprs_by_split: Sequence[Mapping[str, str]], input_cols: Sequence[str]
) -> dict[str, str]:
    merged = {}
    for name in dict.fromkeys(name for exprs in exprs_by_split for name in exprs):
        default_expr = sqltext.quote(name) if name in input_cols else "NULL"
        merged[name] = sqltext.case_by_index(
            SPLIT, [exprs.get(name, default_expr) for exprs in exprs_by_split]
        )
    return merged


@dataclass(frozen=True, eq=False)
class TrainingRows:
    """Input to a step: the training rows of all splits and each split's current predictors.

    ``frame`` contains a copy of each row for every split that uses it. ``shared`` holds the same rows without that
    duplication, as long as the preceding steps allow it. ``aggregate``, ``quantiles`` and ``moments`` return one
    entry per split, covering that split's columns.
    """

    frame: DataFrame
    predictors: Sequence[Sequence[str]]
    outcome: str | None
    event: str | None
    carried: frozenset[str]
    shared: SplitRows | None = None
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def splits(self) -> range:
        return range(len(self.predictors))

    def select(self, columns: ColumnSelection) -> list[list[str]]:
        """Resolve a column selection to a list of column names for each split."""
        schema = self.frame.schema
        roles = (
            dict.fromkeys(schema.names, PREDICTOR)
            | dict.fromkeys(self.carried, ID)
            | {self.outcome: OUTCOME}
        )
        selected_cols = resolve_columns(columns, schema, roles)
        return [
            [name for name in selected_cols if name in cols or name in self.carried]
            for cols in self.predictors
        ]

    def aggregate(
        self, columns: ColumnSelection, *templates: str
    ) -> list[dict[str, tuple]]:
        """Evaluate SQL aggregate templates over each column's finite values. ``{0}`` is the column placeholder."""
        cols_by_split = self.select(columns)
        names = union_names(cols_by_split)
        if not names:
            return [{} for _ in cols_by_split]
        agg_exprs = [
            f"struct({', '.join(template.format(sqltext.quote(name)) for template in templates)})"
            for name in names
        ]
        agg_rows = (
            nullify_non_finite(self.frame)
            .groupBy(SPLIT)
            .agg(*map(expr, agg_exprs))
            .collect()
        )
        stats = {
            (row[0], name): tuple(values)
            for row in agg_rows
            for name, values in zip(names, row[1:])
        }
        default = (None,) * len(templates)
        return [
            {name: stats.get((split, name), default) for name in cols}
            for split, cols in enumerate(cols_by_split)
        ]

    def quantiles(
        self, columns: ColumnSelection, probabilities: Sequence[float]
    ) -> list[dict[str, list[float]]]:
        """Compute exact quantiles for each column. Columns with no values get an empty list."""
        cols_by_split = self.select(columns)
        quantiles = SplitCounts(self.frame, self.shared, len(self.splits)).quantiles(
            union_names(cols_by_split), probabilities
        )
        return [
            {name: quantiles.get((split, name), []) for name in cols}
            for split, cols in enumerate(cols_by_split)
        ]

    def moments(self, columns: ColumnSelection) -> list[tuple[list[str], Moments]]:
        """Return the selected column names and their joint moments, computed over complete cases."""
        cols_by_split = self.select(columns)
        return list(
            zip(
                cols_by_split,
                split_moments(self.shared or SplitRows(self.frame), cols_by_split),
            )
        )

    def levels(self, names: Sequence[str], *id_cols: str) -> DataFrame:
        """Unpivot categorical columns to the split, ``id_cols``, ``variable`` and ``level``, dropping null levels."""
        return to_long(
            self.frame, [SPLIT, *id_cols], names, "variable", "level", "string"
        ).filter("level IS NOT NULL")

    def level_counts(self, names: Sequence[str]) -> DataFrame:
        """Count each non-null level per split, returning the split, ``variable``, ``level`` and ``count``."""
        counts_df = SplitCounts(self.frame, self.shared, len(self.splits)).of(
            names, "string"
        )
        return counts_df.filter("value IS NOT NULL").withColumnRenamed("value", "level")

    def new_names(self, labels: Sequence[str]) -> dict[str, str]:
        """Map each label to a column name that does not collide with existing columns."""
        labels = list(dict.fromkeys(labels))
        return dict(zip(labels, sqltext.column_names(labels, self.frame.columns)))

    def after(self, fitted_steps: Sequence[FittedStep]) -> TrainingRows:
        """Return the training rows with each split's fitted step applied. New columns become predictors."""
        predictors = [
            [
                name
                for name in dict.fromkeys([*cols, *step.computed])
                if name not in (*step.dropped, *self.carried)
            ]
            for cols, step in zip(self.predictors, fitted_steps)
        ]
        labels = {
            **self.labels,
            **{
                name: label
                for step in fitted_steps
                for name, label in step.labels.items()
            },
        }
        frame, shared = self._advance(fitted_steps)
        return replace(
            self, frame=frame, shared=shared, predictors=predictors, labels=labels
        )

    def _advance(
        self, fitted_steps: Sequence[FittedStep]
    ) -> tuple[DataFrame, SplitRows | None]:
        shared = self.shared
        if (
            shared
            and not shared.pending
            and all(step.acts_like(fitted_steps[0]) for step in fitted_steps)
        ):
            transformed_df = apply_step(shared.frame, fitted_steps[:1])
            return explode_copies(transformed_df), SplitRows(transformed_df)
        frame = apply_step(self.frame, fitted_steps)
        if shared and all(
            step.computed.keys() == step.formulas.keys() for step in fitted_steps
        ):
            return frame, replace(
                shared,
                pending=[*shared.pending, [step.formulas for step in fitted_steps]],
            )
        return frame, None


def union_names(cols_by_split: Sequence[Sequence[str]]) -> list[str]:
    """Return the distinct column names across all splits, in order of first appearance."""
    return list(dict.fromkeys(name for cols in cols_by_split for name in cols))


@dataclass(frozen=True)
class Step(ABC):
    """Base class for feature engineering steps. ``id`` identifies the step in reports and tuning parameters."""

    id: str | None = field(default=None, kw_only=True)

    @property
    def name(self) -> str:
        return self.id or type(self).__name__

    @abstractmethod
    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        """Fit the step and return one ``FittedStep`` per split."""

    def train(self, rows: TrainingRows) -> tuple[list[FittedStep], TrainingRows]:
        """Fit the step and return the fitted steps along with the transformed rows for the next step."""
        fitted_steps = self.learn(rows)
        return fitted_steps, rows.after(fitted_steps)


@dataclass(frozen=True)
class RowStep(Step):
    """A step that adds or removes rows. It applies only during training, so scoring never drops rows."""

    judges_rows_alone: ClassVar[bool] = False

    @abstractmethod
    def change(
        self, frame: DataFrame, outcome: str | None, predictors: Sequence[str]
    ) -> DataFrame:
        """Filter or resample the training rows of a single split."""

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [FittedStep() for _ in rows.splits]

    def train(self, rows: TrainingRows) -> tuple[list[FittedStep], TrainingRows]:
        if self.judges_rows_alone and len(set(map(tuple, rows.predictors))) == 1:
            transformed_df = self.change(rows.frame, rows.outcome, rows.predictors[0])
        else:
            split_dfs = [
                rows.frame.filter(col(SPLIT) == split) for split in rows.splits
            ]
            transformed_df = union_all(
                self.change(split_dfs[split], rows.outcome, predictors).withColumn(
                    SPLIT, lit(split)
                )
                for split, predictors in enumerate(rows.predictors)
            )
        return self.learn(rows), replace(rows, frame=transformed_df, shared=None)
