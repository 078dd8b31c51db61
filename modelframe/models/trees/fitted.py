"""Fitted tree models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from modelframe.functions import sqltext
from modelframe.functions.distributions import sigmoid
from modelframe.models.base import (
    MODEL_NO,
    SCORES,
    MatrixModel,
    Model,
    NumberedModels,
    to_binary_class_scores,
)
from modelframe.models.training import BINARY, REGRESSION, group_indices_by_key
from modelframe.models.trees.cells import Binning, cell_column, cell_keys
from modelframe.models.trees.growth import Trees
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.resamples import SPLIT
from modelframe.runtime import materialize_and_release, create_local_df

_MAX_SQL_NODES = 512


def to_scores(totals: np.ndarray, mode: str, log_odds: bool = False) -> np.ndarray:
    """Convert aggregated leaf values to scores. In binary mode, the values cover only the event class."""
    if mode != BINARY:
        return totals
    return to_binary_class_scores(sigmoid(totals[:, 0]) if log_odds else totals[:, 0])


def scores_sql(values: Sequence[str], mode: str) -> str:
    """Build the SQL equivalent of ``to_scores`` for values given as SQL expressions."""
    if mode != REGRESSION:
        # Round off floating-point error, which depends on summation order and must not break ties between classes.
        values = [f"rint(({value}) * 1e12) / 1e12" for value in values]
    scores = [values[0], f"1 - {values[0]}"] if mode == BINARY else values
    return f"array({', '.join(scores)}) AS {SCORES}"


def compute_gain_importance(
    spark: SparkSession,
    binning: Binning,
    feature: np.ndarray,
    gain: np.ndarray,
    labels: Mapping[str, str] | None,
) -> DataFrame:
    """Return each feature's share of the total gain, ranked from 1. All shares are 0 if there is no gain."""
    names = [
        (labels or {}).get(predictor.name, predictor.name)
        for predictor in binning.features
    ]
    gains = np.bincount(feature, gain, len(names))
    ranked = sorted(
        zip(names, gains / (gains.sum() or 1.0)), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
    return create_local_df(spark, rows, "feature string, gain double, rank int")


@dataclass(frozen=True, eq=False)
class TreeEnsemble(MatrixModel):
    """Predicts ``offset`` plus the mean of the trees' leaf values."""

    encoder: Binning
    trees: Trees
    offset: float
    mode: str

    def predict(self, encoded: np.ndarray) -> np.ndarray:
        _, unique_indices, inverse = np.unique(
            cell_keys(encoded), return_index=True, return_inverse=True
        )
        return self._scores(self.trees.total(encoded[unique_indices]))[inverse]

    def gain_importance(
        self, spark: SparkSession, labels: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each feature's share of the total split gain, ranked from 1. All shares are 0 if no tree splits."""
        return compute_gain_importance(
            spark, self.encoder, self.trees.feature, self.trees.gain, labels
        )

    def _scores(self, sums: np.ndarray) -> np.ndarray:
        return to_scores(self.offset + sums / len(self.trees.roots), self.mode)


@dataclass(frozen=True, eq=False)
class BoostedEnsemble(TreeEnsemble):
    """Predicts ``offset`` plus the sum of the trees' leaf values; for a classifier these are log-odds.

    With early stopping, ``history`` has the mean training and validation loss after every round that was run, and
    the ensemble is truncated at the best round.
    """

    history: Sequence[Sequence[float]] = ()

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return the losses per boosting round, with ``is_best`` marking the round the model was truncated at."""
        rows = [
            (round_no, *losses, round_no == len(self.trees.roots))
            for round_no, losses in enumerate(self.history, 1)
        ]
        return create_local_df(
            spark,
            rows,
            "round_no int, train_loss double, validation_loss double, is_best boolean",
        )

    def _scores(self, sums: np.ndarray) -> np.ndarray:
        return to_scores(self.offset + sums, self.mode, log_odds=True)


@dataclass(frozen=True, eq=False)
class SingleTree(TreeEnsemble):
    """A single tree that can be exported as rules and, unless it is very large, scores rows with plain SQL."""

    def score(self, frame: DataFrame) -> DataFrame:
        if len(self.trees.left) > _MAX_SQL_NODES:
            return super().score(frame)
        node_scores_sql = ", ".join(
            sqltext.array(scores) for scores in self._scores(self.trees.value)
        )
        return frame.selectExpr(
            "*", f"array({node_scores_sql})[{self.leaf_sql()}] AS {SCORES}"
        )

    def details(self) -> dict[str, str]:
        return {"leaf": f"bigint({self.leaf_sql()})"}

    def leaf_sql(self, node: int = 0) -> str:
        """Build a SQL expression for the node index of a row's leaf."""
        left, feature, threshold = self._split_of(node)
        if left == node:
            return str(node)
        return f"IF({self._condition(feature, 0, threshold)}, {self.leaf_sql(left)}, {self.leaf_sql(left + 1)})"

    def rules(self, leaves_only: bool = True) -> dict[int, str]:
        """Return, for each leaf (or each node), a standard SQL predicate that matches exactly its rows."""
        rules, stack = {}, [(0, {})]
        while stack:
            node, bin_ranges = stack.pop()
            left, feature, threshold = self._split_of(node)
            if left == node or not leaves_only:
                conditions = [
                    self._condition(index, *bounds, standard=True)
                    for index, bounds in bin_ranges.items()
                ]
                rules[node] = " AND ".join(conditions) or "TRUE"
            if left == node:
                continue
            low, high = bin_ranges.get(feature, (0, self.encoder.widths[feature] - 1))
            stack.append((left, bin_ranges | {feature: (low, threshold)}))
            stack.append((left + 1, bin_ranges | {feature: (threshold + 1, high)}))
        return rules

    def _split_of(self, node: int) -> tuple[int, int, int]:
        return (
            int(self.trees.left[node]),
            int(self.trees.feature[node]),
            int(self.trees.threshold[node]),
        )

    def _condition(
        self, index: int, low: int, high: int, standard: bool = False
    ) -> str:
        """Build a SQL predicate that is true if a predictor is in bins ``low`` to ``high``, otherwise false or null."""
        feature = self.encoder.features[index]
        table = self.encoder.tables[index]
        to_literal = _standard_sql_literal if standard else sqltext.literal
        if feature.levels is not None:
            name = (
                sqltext.quote_if_needed(feature.name)
                if standard
                else f"string({sqltext.quote(feature.name)})"
            )
            *in_range, includes_null = (low <= table) & (table <= high)
            levels_sql = ", ".join(
                to_literal(level)
                for level, included in zip(feature.levels, in_range)
                if included != includes_null
            )
            if not levels_sql:
                return str(includes_null).upper()
            return (
                f"({name} IS NULL OR {name} NOT IN ({levels_sql}))"
                if includes_null
                else f"{name} IN ({levels_sql})"
            )
        name = sqltext.quote_if_needed(feature.name) if standard else feature.sql()
        if high == 0:
            return f"{name} IS NULL"
        bounds = [f"{name} > {to_literal(table[low - 2])}"] if low >= 2 else []
        bounds += (
            [f"{name} <= {to_literal(table[high - 1])}"] if high <= len(table) else []
        )
        range_sql = " AND ".join(bounds) or f"{name} IS NOT NULL"
        return f"({name} IS NULL OR {range_sql})" if low == 0 else range_sql


@dataclass(frozen=True, eq=False)
class CellScores(Model):
    """A model stored as precomputed values for the held-out cells. Tuning keeps these instead of many large trees.

    ``table`` holds the output of ``build_cell_sums_batch`` for all models that were fitted together. This model's
    values are ``offset`` plus the sums for ``fit`` divided by ``n_trees``.
    """

    binning: Binning
    table: SizedTable
    fit: int
    mode: str
    offset: float = 0.0
    n_trees: int = 1

    def score(self, frame: DataFrame) -> DataFrame:
        input_df = frame.selectExpr(
            "struct(*) AS _row",
            *[sqltext.quote(feature.name) for feature in self.binning.features],
        )
        return self.score_many(
            input_df.withColumn(SPLIT, lit(0)), {0: (0, self)}, ["_row"]
        ).select("_row.*", SCORES)

    @classmethod
    def score_many(
        cls, frame: DataFrame, fits: NumberedModels, keep: Sequence[str]
    ) -> DataFrame:
        """Join each row to its cell once to get the scores of all models, then explode to one row per model."""
        model_numbers, (splits, models) = list(fits), zip(*fits.values())
        model_groups = group_indices_by_key(
            zip(splits, (model.binning for model in models))
        )
        model_params = [
            (
                models[index].fit,
                group_id,
                model_numbers[index],
                models[index].offset,
                models[index].n_trees,
            )
            for group_id, group in enumerate(model_groups.values())
            for index in group
        ]
        schema = f"_fit int, _place int, {MODEL_NO} int, _offset double, _n_trees int"
        sums_df = models[0].table.frame
        mode = models[0].mode
        sum_columns = sums_df.columns[2:]
        values_sql = ", ".join(
            f"_offset + {name} / _n_trees AS {name}" for name in sum_columns
        )
        # Flat numeric arrays are far more compact than a nested score array per model.
        cell_scores_df = (
            sums_df.join(
                broadcast(create_local_df(frame.sparkSession, model_params, schema)),
                "_fit",
            )
            .groupBy("_place", "_cell")
            .agg(expr(f"collect_list(struct({MODEL_NO}, {values_sql})) AS _found"))
            .selectExpr(
                "_place",
                "_cell",
                *[f"_found.{name} AS {name}" for name in (MODEL_NO, *sum_columns)],
            )
        )
        keep_columns = [sqltext.quote(name) for name in keep]
        groups_by_split = group_indices_by_key(split for split, _ in model_groups)
        split_map_sql = ", ".join(
            f"{split}, {sqltext.array(group_ids)}"
            for split, group_ids in groups_by_split.items()
        )
        cell = cell_column(
            [binning for _, binning in model_groups], col("_place")
        ).alias("_cell")
        keyed_df = frame.selectExpr(
            "*", f"explode(map({split_map_sql})[{SPLIT}]) AS _place"
        ).select(*keep_columns, "_place", cell)
        model_numbers_sql = ", ".join(
            sqltext.array(model_numbers[index] for index in group)
            for group in model_groups.values()
        )
        coalesced_sql = ", ".join(f"coalesce({name}, array())" for name in sum_columns)
        return (
            lookup(
                keyed_df,
                SizedTable.of(cell_scores_df, materialize_and_release),
                ["_place", "_cell"],
            )
            .withColumn(
                MODEL_NO,
                expr(f"coalesce({MODEL_NO}, array({model_numbers_sql})[_place])"),
            )
            .selectExpr(
                *keep_columns,
                f"inline(arrays_zip({MODEL_NO}, {coalesced_sql})) AS ({MODEL_NO}, {', '.join(sum_columns)})",
            )
            .selectExpr(*keep_columns, MODEL_NO, scores_sql(sum_columns, mode))
        )


def _standard_sql_literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else repr(float(value))
    )
