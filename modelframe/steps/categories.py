"""Steps for cleaning categorical levels and encoding categorical and text columns as numeric features."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from modelframe.functions import sqltext
from modelframe.functions.selectors import NOMINAL_PREDICTORS, ColumnSelection
from modelframe.functions.sqltext import literal, quote
from modelframe.operators.effects import Prior, pooled_log_odds, pooled_means
from modelframe.operators.joins import SizedTable
from modelframe.operators.resamples import SPLIT
from modelframe.operators.text import (
    Vocabulary,
    token_buckets_sql,
    tokens_sql,
    unit_counts_sql,
)
from modelframe.runtime import collect_summary
from modelframe.steps.base import (
    FittedStep,
    LearnedStatistic,
    LevelTable,
    Step,
    TrainingRows,
    union_names,
)

MAX_LEVELS = 2000
TOO_MANY_LEVELS_MESSAGE = "category levels; pool, hash or effect-encode the widest columns, or fit a SparseElasticNet"


def _cast_string_sql(name: str) -> str:
    return f"string({quote(name)})"


def hash_bucket_sql(name: str, num_buckets: int) -> str:
    """Return SQL that maps a categorical value to a deterministic, 0-based hash bucket, preserving nulls."""
    return f"IF({quote(name)} IS NULL, NULL, int(pmod(xxhash64({_cast_string_sql(name)}), {num_buckets})))"


@dataclass(frozen=True)
class Indicators(Step):
    """Dummy-encode categorical columns as ``<column>_<level>``, dropping the first level unless ``one_hot`` is set.

    Levels come from ``levels`` if provided, otherwise from the training values in code point order. Nulls and
    unknown values produce null in all of the column's indicators.
    """

    columns: ColumnSelection = NOMINAL_PREDICTORS
    one_hot: bool = False
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        cols_by_split = rows.select(self.columns)
        observed_levels = defaultdict(list)
        if cols_to_infer := [
            name for name in union_names(cols_by_split) if name not in self.levels
        ]:
            level_counts = collect_summary(
                rows.level_counts(cols_to_infer),
                TOO_MANY_LEVELS_MESSAGE,
                MAX_LEVELS * len(cols_by_split),
            )
            for split, name, level, _ in sorted(level_counts):
                observed_levels[split, name].append(level)
        levels_by_split = [
            {name: self.levels.get(name, observed_levels[split, name]) for name in cols}
            for split, cols in enumerate(cols_by_split)
        ]
        column_levels = list(
            dict.fromkeys(
                (name, level)
                for levels in levels_by_split
                for name in levels
                for level in levels[name]
            )
        )
        output_cols = dict(
            zip(
                column_levels,
                sqltext.column_names(
                    [f"{name}_{level}" for name, level in column_levels],
                    rows.frame.columns,
                ),
            )
        )
        return [
            self._fitted(levels, output_cols, union_names(cols_by_split))
            for levels in levels_by_split
        ]

    def _fitted(
        self,
        levels: dict[str, Sequence[str]],
        output_cols: dict[tuple[str, str], str],
        input_cols: list[str],
    ) -> FittedStep:
        helper_exprs = {}
        computed_exprs = {}
        labels = {}
        stats = []
        for name, values in levels.items():
            index_col = f"_code_{input_cols.index(name)}"
            helper_exprs[index_col] = (
                f"int({sqltext.case(_cast_string_sql(name), {level: str(i) for i, level in enumerate(values)})})"
            )
            for i, level in enumerate(values):
                stats.append(LearnedStatistic(name, "level", level, float(i + 1)))
                if i or self.one_hot:
                    computed_exprs[output_cols[name, level]] = (
                        f"double({index_col} = {i})"
                    )
                    labels[output_cols[name, level]] = f"{name}_{level}"
        return FittedStep(computed_exprs, list(levels), stats, helper_exprs, labels)


@dataclass(frozen=True)
class PoolRare(Step):
    """Replace unseen levels, and levels with a relative training frequency below ``threshold``, with ``other``.

    At most ``1 / threshold`` levels are retained, regardless of the column's cardinality.
    """

    columns: ColumnSelection
    threshold: float = 0.05
    other: str = "other"

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        totals_by_split = rows.aggregate(self.columns, "count({0})")
        min_frequency = Fraction(str(self.threshold))
        min_counts = [
            {
                name: str(math.ceil(min_frequency * (count or 0)))
                for name, (count,) in totals.items()
            }
            for totals in totals_by_split
        ]
        min_count_expr = sqltext.case_by_index(
            SPLIT, [sqltext.case("variable", counts) for counts in min_counts]
        )
        frequent_df = rows.level_counts(union_names(totals_by_split)).filter(
            f"count >= {min_count_expr}"
        )
        frequent_levels = defaultdict(dict)
        for split, name, level, count in sorted(
            collect_summary(frequent_df, "frequent levels")
        ):
            frequent_levels[split, name][level] = float(count)
        return [
            FittedStep(
                {
                    name: self._pooled(name, list(frequent_levels[split, name]))
                    for name in totals
                },
                learned=[
                    LearnedStatistic(name, "kept", *entry)
                    for name in totals
                    for entry in frequent_levels[split, name].items()
                ],
            )
            for split, totals in enumerate(totals_by_split)
        ]

    def _pooled(self, name: str, frequent_levels: list[str]) -> str:
        return f"IF({quote(name)} IS NULL OR {sqltext.is_in(_cast_string_sql(name), frequent_levels)}, {_cast_string_sql(name)}, {literal(self.other)})"


@dataclass(frozen=True)
class MarkUnknown(Step):
    """Fill nulls in categorical columns with ``level``."""

    columns: ColumnSelection = NOMINAL_PREDICTORS
    level: str = "unknown"

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            FittedStep(
                {
                    name: f"coalesce({_cast_string_sql(name)}, {literal(self.level)})"
                    for name in cols
                }
            )
            for cols in rows.select(self.columns)
        ]


@dataclass(frozen=True)
class MarkNovel(Step):
    """Replace values not seen during training with ``level``. Nulls are preserved."""

    columns: ColumnSelection = NOMINAL_PREDICTORS
    level: str = "new"

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        cols_by_split = rows.select(self.columns)
        helper_cols = {
            name: f"_seen_{i}" for i, name in enumerate(union_names(cols_by_split))
        }
        counts_df = rows.level_counts(list(helper_cols)).selectExpr(
            SPLIT, "variable", "level", "double(count) AS value"
        )
        lookup_table = SizedTable.of(counts_df)
        return [
            FittedStep(
                {
                    c: f"IF({quote(c)} IS NULL OR {helper_cols[c]} > 0, {_cast_string_sql(c)}, {literal(self.level)})"
                    for c in cols
                },
                levels=LevelTable(lookup_table, helper_cols, "seen", split),
            )
            for split, cols in enumerate(cols_by_split)
        ]


@dataclass(frozen=True)
class HashIndicators(Step):
    """Hash each categorical column into a fixed number of ``<column>_hash_<bucket>`` indicators. Needs no fitting."""

    columns: ColumnSelection
    buckets: int = 64

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        cols_by_split = rows.select(self.columns)
        helper_cols = {
            name: f"_bucket_{i}" for i, name in enumerate(union_names(cols_by_split))
        }
        bucket_ids = range(self.buckets)
        return [
            FittedStep(
                {
                    f"{name}_hash_{i:02d}": f"double({helper_cols[name]} = {i})"
                    for name in cols
                    for i in bucket_ids
                },
                dropped=cols,
                helpers={
                    helper_cols[name]: hash_bucket_sql(name, self.buckets)
                    for name in cols
                },
            )
            for cols in cols_by_split
        ]


@dataclass(frozen=True)
class EncodeEffects(Step):
    """Target-encode categorical columns using partial pooling.

    Each level is replaced by the log-odds of the event, or the mean of a numeric outcome, shrunk toward the prior
    mean. Levels with less data are shrunk more. Unseen levels and nulls get the prior mean.
    """

    columns: ColumnSelection

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        cols_by_split = rows.select(self.columns)
        helper_cols = {
            name: f"_effect_{i}" for i, name in enumerate(union_names(cols_by_split))
        }
        levels_df = rows.levels(list(helper_cols), rows.outcome)
        group_cols = [SPLIT, "variable"]
        if rows.event is not None:
            effects = pooled_log_odds(
                levels_df,
                "level",
                expr(f"{_cast_string_sql(rows.outcome)} = {literal(rows.event)}"),
                group_cols,
            )
        else:
            effects = pooled_means(levels_df, "level", rows.outcome, group_cols)
        lookup_table = SizedTable.of(
            effects.levels.select(*group_cols, "level", col("effect").alias("value"))
        )
        fitted_steps = []
        for split, cols in enumerate(cols_by_split):
            priors = {
                name: effects.priors.get((split, name), Prior(0.0, 0.0))
                for name in cols
            }
            fitted_steps.append(
                FittedStep(
                    {
                        name: f"coalesce({helper_cols[name]}, {literal(mean)})"
                        for name, (mean, _) in priors.items()
                    },
                    learned=[
                        LearnedStatistic(c, stat, None, v)
                        for c in cols
                        for stat, v in priors[c]._asdict().items()
                    ],
                    levels=LevelTable(lookup_table, helper_cols, "effect", split),
                )
            )
        return fitted_steps


@dataclass(frozen=True)
class TokenWeights(Step):
    """Replace a text column with ``<column>_<token>`` TF-IDF weights for its ``size`` most frequent training tokens."""

    column: str
    size: int = 100
    stop_words: Sequence[str] = ()

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            self._fitted(rows.frame.filter(col(SPLIT) == split))
            for split in rows.splits
        ]

    def _fitted(self, documents_df: DataFrame) -> FittedStep:
        idf = Vocabulary.learn(
            documents_df, self.column, self.size, self.stop_words
        ).idf
        computed_exprs = {}
        for token, weight in idf.items():
            tf_expr = f"1 - try_divide(array_size(array_remove(_tokens, {literal(token)})), array_size(_tokens))"
            computed_exprs[f"{self.column}_{token}"] = (
                f"coalesce({tf_expr}, 0) * {literal(weight)}"
            )
        return FittedStep(
            computed_exprs,
            dropped=[self.column],
            learned=[
                LearnedStatistic(self.column, "idf", *entry) for entry in idf.items()
            ],
            helpers={
                "_tokens": f"filter({tokens_sql(self.column)}, token -> {sqltext.is_in('token', list(idf))})"
            },
        )


@dataclass(frozen=True)
class HashTokens(Step):
    """Replace a text column with a unit-norm sparse vector of token counts hashed into ``2 ** bits`` buckets.

    All tokens are used and no fitting is needed. Null text, or text with no tokens, produces an empty vector.
    """

    column: str
    bits: int = 18

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 30:
            raise ValueError("bits must lie between 1 and 30.")

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        helper_exprs = {"_buckets": token_buckets_sql(self.column, self.bits)}
        return [
            FittedStep({self.column: unit_counts_sql("_buckets")}, helpers=helper_exprs)
            for _ in rows.splits
        ]
