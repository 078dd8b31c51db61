"""Unpenalized logistic regression with fixed effects for categorical columns whose cardinality grows with the data.

The effects are stored in lookup tables and joined to the rows. Each sweep of block coordinate descent takes one Newton
step for the ordinary predictors and one for each high-cardinality (*wide*) column. Levels of the same column do not
interact, so a single aggregation updates all of them.

Most effects converge within a few sweeps. The exceptions are *islands*: connected components of rare levels from
different columns that mostly co-occur with each other and would need dozens of sweeps to converge. The sweeps identify
them by label propagation, and each island's rows are then shuffled to one partition and optimized locally. Islands
that exceed the group row limit are left to the regular sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from modelframe.functions import sqltext
from modelframe.functions.distributions import sigmoid
from modelframe.functions.solvers import ConvergenceError, independent_column_mask
from modelframe.functions.sqltext import quote
from modelframe.models.base import SCORES, Feature, Model
from modelframe.models.design import StandardizedBasis
from modelframe.models.linear import LinearModel, log_loss_derivatives
from modelframe.models.training import BINARY, Learner, Request, TrainingData
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.passes import to_matrix, iter_chunks, aggregate_rows
from modelframe.operators.resamples import SPLIT
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import (
    GROUP_ROWS_KEY,
    run_concurrently,
    materialize,
    get_size_limit,
)

# A level with only one outcome class has no finite effect (perfect separation), so use these log-odds instead.
_SATURATED_LOG_ODDS = 20
_MAX_STEP_SIZE = 2
_MAX_ISLAND_LEVEL_ROWS = 100
_SWEEPS_BEFORE_ISLANDS = 3
_MAX_LOCAL_SWEEPS = 1000


@dataclass(frozen=True, eq=False)
class WideLogisticModel(Model):
    """A linear model plus, for each wide column, a lookup table of each level's ``effect``, ``size`` and ``island``."""

    narrow: LinearModel
    levels: Mapping[str, SizedTable]

    def with_levels(
        self, frame: DataFrame, are_training_rows: bool = True
    ) -> DataFrame:
        """Join each wide column's level state unless it is already present. Unseen levels get null."""
        for name, table in self.levels.items():
            if _state_column(name) not in frame.columns:
                frame = lookup(
                    frame,
                    table,
                    [name],
                    frequency=(
                        f"{_quoted_state_column(name)}.size"
                        if are_training_rows
                        else None
                    ),
                )
        return frame

    def offset_sql(self) -> str:
        """Return SQL for the sum of the effects joined by ``with_levels``."""
        return sqltext.balanced_sum(
            [f"{_quoted_state_column(name)}.effect" for name in self.levels]
        )

    def log_odds_sql(self) -> str:
        """Return SQL for the event's log-odds. Requires the columns added by ``with_levels``."""
        return f"({self.offset_sql()} + {self.narrow.linear_sql()})"

    def score(self, frame: DataFrame) -> DataFrame:
        joined_df = self.with_levels(frame, are_training_rows=False)
        probability_df = joined_df.selectExpr(
            "*", f"1 / (1 + exp(-{self.log_odds_sql()})) AS _chance"
        )
        return probability_df.selectExpr(
            *map(quote, frame.columns), f"array(_chance, 1 - _chance) AS {SCORES}"
        )


@dataclass(frozen=True)
class WideLogisticRegression(Learner):
    """Logistic regression with fixed effects for the high-cardinality categorical columns listed in ``wide``.

    The fit converges once every level's mean predicted probability is within ``tolerance`` of its observed event
    rate. The two are exactly equal at the maximum likelihood estimate.
    """

    wide: Sequence[str]
    tolerance: float = 0.01
    max_sweeps: int = 100
    modes: ClassVar[frozenset[str]] = frozenset({BINARY})

    def matrix_columns(self, predictors: Sequence[str]) -> Sequence[str]:
        return [name for name in predictors if name not in self.wide]

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[WideLogisticModel]:
        designs = data.designs(requests)
        event_sql = f"int({Feature(data.outcome, data.classes).sql()} = 0) AS _event"
        fit_tasks = []
        for request, design, moments in zip(
            requests, designs, data.moments(requests, designs, again=False)
        ):
            basis = StandardizedBasis.of(
                design, moments, independent_column_mask(moments.scatter[:-1, :-1])
            )
            training_df = drop_incomplete_rows(
                data.frame.filter(col(SPLIT) == request.split), request.predictors
            )
            training_df = training_df.selectExpr(
                *map(quote, request.predictors), event_sql
            ).persist()
            data.cleanup.callback(training_df.unpersist)
            initial_model = WideLogisticModel(
                LinearModel(basis, np.zeros(basis.width), None, moments.count, np.nan),
                {},
            )
            fit_tasks.append(partial(request.learner._fit, training_df, initial_model))
        return run_concurrently(data.frame.sparkSession, fit_tasks)

    def _fit(
        self, training_df: DataFrame, model: WideLogisticModel
    ) -> WideLogisticModel:
        for sweep in range(1, self.max_sweeps + 1):
            model, max_residual = self._sweep(training_df, model)
            if max_residual <= self.tolerance:
                return model
            if sweep >= _SWEEPS_BEFORE_ISLANDS and len(self.wide) > 1:
                model = _optimize_islands(training_df, model, self.tolerance / 5)
        raise ConvergenceError(
            f"A level's mean probability was still off by {max_residual:.3g} after {self.max_sweeps} sweeps."
        )

    def _sweep(
        self, training_df: DataFrame, model: WideLogisticModel
    ) -> tuple[WideLogisticModel, float]:
        """Run one sweep. The level tables are joined once, and later steps rejoin only those updated since."""
        joined_df = model.with_levels(training_df)
        with ExitStack() as cleanup:
            if not all(table.fits_broadcast for table in model.levels.values()):
                cleanup.callback(joined_df.persist().unpersist)
            model, max_residual = _update_coefficients(joined_df, model)
            for name in self.wide:
                model, level_residual = _update_level_effects(
                    joined_df, model, name, self.tolerance / 5
                )
                joined_df, max_residual = joined_df.drop(_state_column(name)), max(
                    max_residual, level_residual
                )
        return model, max_residual


def _state_column(name: str) -> str:
    return f"_of_{name}"


def _quoted_state_column(name: str) -> str:
    return quote(_state_column(name))


def _update_coefficients(
    training_df: DataFrame, model: WideLogisticModel
) -> tuple[WideLogisticModel, float]:
    """Take one Newton step for the ordinary predictors.

    Return the updated model and the largest absolute mean gradient before the step.
    """
    basis = model.narrow.basis
    coefficients = model.narrow.estimates

    def compute_derivatives(table: pa.Table) -> Iterator[tuple[int, tuple]]:
        values = to_matrix(table)
        derivatives = log_loss_derivatives(
            basis.encode(values[:, 2:]),
            values[:, 0],
            coefficients[None],
            offset=values[:, 1],
        )
        yield 0, (len(values), *derivatives)

    input_exprs = [
        "1 - _event",
        model.offset_sql(),
        *[feature.sql() for feature in basis.features],
    ]
    input_df = model.with_levels(training_df).selectExpr(
        *[f"{sql} AS _{index}" for index, sql in enumerate(input_exprs)]
    )
    count, _, (gradient,), (hessian,) = aggregate_rows(input_df, compute_derivatives)[0]
    step = -np.linalg.solve(hessian + 1e-9 * count * np.eye(basis.width), gradient)
    step *= _MAX_STEP_SIZE / max(np.abs(step).max(), _MAX_STEP_SIZE)
    return (
        replace(model, narrow=replace(model.narrow, estimates=coefficients + step)),
        np.abs(gradient).max() / count,
    )


def _update_level_effects(
    training_df: DataFrame, model: WideLogisticModel, name: str, tolerance: float
) -> tuple[WideLogisticModel, float]:
    """Take one Newton step for every level of a wide column.

    Return the updated model and the largest absolute difference between a level's event rate and mean probability
    before the step. A rare level that has not converged takes the minimum island label among itself and the levels
    it co-occurs with.
    """
    island_exprs = [
        f"xxhash64({quote(name)})",
        *[f"{_quoted_state_column(other)}.island" for other in model.levels],
    ]
    step_sql = f"greatest(least(slope / (curvature + 1e-12), {_MAX_STEP_SIZE}), -{_MAX_STEP_SIZE})"
    state_sql = f"""struct(
        CASE events WHEN 0 THEN -{_SATURATED_LOG_ODDS} WHEN size THEN {_SATURATED_LOG_ODDS} ELSE effect + {step_sql} END AS effect,
        size,
        IF(size <= {_MAX_ISLAND_LEVEL_ROWS} AND abs(slope) > size * {sqltext.literal(tolerance)}, island, NULL) AS island
    )"""
    observation = Observation()
    levels_df = (
        model.with_levels(training_df)
        .selectExpr(
            f"{quote(name)} AS level",
            (
                f"{_quoted_state_column(name)}.effect AS effect"
                if name in model.levels
                else "0D AS effect"
            ),
            f"array_min(array({', '.join(island_exprs)})) AS island",
            f"1 / (1 + exp(-{model.log_odds_sql()})) AS p",
            "_event",
        )
        .groupBy("level", "effect")
        .agg(
            expr("count(*) AS size"),
            expr("sum(_event) AS events"),
            expr("sum(_event - p) AS slope"),
            expr("sum(p * (1 - p)) AS curvature"),
            expr("min(island) AS island"),
        )
        .observe(observation, expr("max(abs(slope) / size) AS gap"))
        .selectExpr(
            f"level AS {quote(name)}", f"{state_sql} AS {_quoted_state_column(name)}"
        )
    )
    return (
        replace(model, levels={**model.levels, name: SizedTable.of(levels_df)}),
        observation.get["gap"],
    )


def _optimize_islands(
    training_df: DataFrame, model: WideLogisticModel, tolerance: float
) -> WideLogisticModel:
    """Optimize the effects of island levels while holding all other effects fixed."""
    input_exprs = [
        f"least({', '.join(f'{_quoted_state_column(name)}.island' for name in model.levels)}) AS island"
    ]
    for i, name in enumerate(model.levels):
        input_exprs.append(f"string({quote(name)}) AS level_{i}")
        input_exprs.append(
            f"IF({_quoted_state_column(name)}.island IS NULL, 0, {_quoted_state_column(name)}.size) AS size_{i}"
        )
    islands_df = model.with_levels(training_df).selectExpr(
        "_event", f"{model.log_odds_sql()} AS log_odds", *input_exprs
    )
    islands_df = materialize(islands_df.filter("island IS NOT NULL"))
    oversized_df = (
        islands_df.groupBy("island")
        .count()
        .filter(col("count") > get_size_limit(training_df.sparkSession, GROUP_ROWS_KEY))
    )
    small_islands_df = (
        lookup(islands_df, oversized_df, ["island"], frequency="count")
        .filter("count IS NULL")
        .drop("count")
    )
    partitioned_df = small_islands_df.repartition("island").sortWithinPartitions(
        "island"
    )
    n_categories = len(model.levels)

    def optimize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for table in iter_chunks(batches)
            for batch in _compute_effect_shifts(table, n_categories, tolerance)
        )

    shifts_df = materialize(
        partitioned_df.mapInArrow(
            optimize_partition, "_category bigint, _level string, _shift double"
        )
    )

    def apply_shifts(category_index: int, name: str) -> SizedTable:
        levels_df = model.levels[name].frame.selectExpr(
            "*", f"string({quote(name)}) AS _level"
        )
        updated_state = expr(_quoted_state_column(name)).withField(
            "effect", expr(f"{_quoted_state_column(name)}.effect + coalesce(_shift, 0)")
        )
        joined_df = levels_df.join(
            shifts_df.filter(f"_category = {category_index}"), "_level", "left"
        )
        return SizedTable.of(
            joined_df.select(quote(name), updated_state.alias(levels_df.columns[1]))
        )

    tables = run_concurrently(
        training_df.sparkSession,
        [partial(apply_shifts, i, name) for i, name in enumerate(model.levels)],
    )
    return replace(model, levels=dict(zip(model.levels, tables)))


def _compute_effect_shifts(
    table: pa.Table, n_categories: int, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Run local sweeps on a bounded chunk of rows, updating only the island levels whose rows are all in the chunk."""
    event = table["_event"].to_numpy()
    log_odds = table["log_odds"].to_numpy().copy()
    levels = [
        table[f"level_{i}"].combine_chunks().dictionary_encode()
        for i in range(n_categories)
    ]
    codes = [encoded.indices.to_numpy() for encoded in levels]
    sizes = [np.bincount(level_codes) for level_codes in codes]
    is_updatable = [
        np.bincount(codes[i], table[f"size_{i}"].to_numpy()) == sizes[i] ** 2
        for i in range(n_categories)
    ]
    shifts = [np.zeros(len(level_sizes)) for level_sizes in sizes]
    for _ in range(_MAX_LOCAL_SWEEPS):
        max_residual = 0.0
        for i, level_codes in enumerate(codes):
            probability = sigmoid(log_odds)
            gradient = np.bincount(level_codes, event - probability) * is_updatable[i]
            step = (
                gradient
                / (np.bincount(level_codes, probability * (1 - probability)) + 1e-12)
            ).clip(-_MAX_STEP_SIZE, _MAX_STEP_SIZE)
            shifts[i] += step
            log_odds += step[level_codes]
            max_residual = max(max_residual, np.abs(gradient / sizes[i]).max())
        if max_residual <= tolerance:
            break
    for i, shift in enumerate(shifts):
        yield pa.record_batch(
            {
                "_category": np.full(len(shift), i),
                "_level": levels[i].dictionary,
                "_shift": shift,
            }
        )
