"""Weibull regression for censored times, with shared coefficients and one scale per stratum."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelframe.functions import sqltext
from modelframe.functions.scalar import column, is_positive
from modelframe.functions.solvers import (
    TaylorExpansion,
    independent_column_mask,
    minimize_batched,
    scaled_inverse,
)
from modelframe.functions.sqltext import quote
from modelframe.models.base import SCORES, Encoder, Feature, Model
from modelframe.models.design import StandardizedBasis
from modelframe.models.linear import LinearModel
from modelframe.models.training import (
    REGRESSION,
    Learner,
    Request,
    TrainingData,
    StatisticTask,
    group_indices_by_key,
)
from modelframe.operators.resamples import SPLIT
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import create_local_df


@dataclass(frozen=True, eq=False)
class WeibullModel(Model):
    """A Weibull model with survival function ``exp(-exp((ln t - location) / scale))``, using the stratum's scale.

    Predicts the expected time to event. All outputs are null if a predictor is missing or the stratum is unknown.
    """

    location: LinearModel
    strata: str | None
    scales: Mapping[str, float]
    n_events: int
    log_likelihood: float

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the location coefficients followed by the scale parameters."""
        scale_rows = [
            (f"scale_{self.strata}_{level}" if self.strata else "scale", s)
            for level, s in self.scales.items()
        ]
        location_df = self.location.coefficient_table(spark).select("term", "estimate")
        return location_df.union(
            create_local_df(spark, scale_rows, "term string, estimate double")
        )

    def score(self, df: DataFrame) -> DataFrame:
        factor = self._by_stratum(lambda scale: math.gamma(1 + scale))
        return df.selectExpr(
            "*", f"array(exp({self.location.linear_sql()}) * {factor}) AS {SCORES}"
        )

    def details(self) -> dict[str, str]:
        factor = self._by_stratum(lambda scale: math.log(2) ** scale)
        return {"pred_median": f"exp({self.location.linear_sql()}) * {factor}"}

    def survival_sql(self, time: str) -> str:
        """Build SQL for the survival probability at ``time``, which is a SQL expression."""
        return f"exp(-exp({self._standardized(time)}))"

    def log_likelihood_sql(self, time: str, status: str) -> str:
        """Build SQL for the log density at ``time`` if ``status`` is 1, or the log survival probability if censored."""
        z = self._standardized(time)
        return (
            f"{status} * ({z} - {self._by_stratum(math.log)} - ln({time})) - exp({z})"
        )

    def _standardized(self, time: str) -> str:
        return (
            f"((ln({time}) - {self.location.linear_sql()}) / {self._by_stratum(float)})"
        )

    def _by_stratum(self, scale_fn: Callable[[float], float]) -> str:
        values = {
            level: sqltext.literal(scale_fn(scale))
            for level, scale in self.scales.items()
        }
        return sqltext.case(_stratum_sql(self.strata), values)


@dataclass(frozen=True, eq=False)
class _SurvivalEncoder(Encoder):
    """Encodes rows as the event indicator and stratum code, followed by the standardized predictors."""

    basis: StandardizedBasis
    features: Sequence[Feature]

    def encode(self, values: np.ndarray) -> np.ndarray:
        return np.hstack([values[:, :2], self.basis.encode(values[:, 2:])])


@dataclass(frozen=True)
class WeibullRegression(Learner):
    """Maximizes the likelihood with Newton's method, using complete rows whose outcome (a time) is positive.

    The ``status`` column is 1 for an observed event and 0 for a right-censored time; it is not required for
    scoring. ``strata`` names a predictor whose levels each get a scale parameter instead of a coefficient.
    """

    status: str
    strata: str | None = None
    modes: ClassVar[frozenset[str]] = frozenset({REGRESSION})

    def matrix_columns(self, predictors: Sequence[str]) -> Sequence[str]:
        return [name for name in predictors if name not in (self.status, self.strata)]

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[WeibullModel]:
        models = {}
        for learner, indices in group_indices_by_key(
            request.learner for request in requests
        ).items():
            with closing(
                learner._log_times(data, [requests[i] for i in indices])
            ) as log_time_data:
                models |= zip(
                    indices, learner._fit(log_time_data, [requests[i] for i in indices])
                )
        return [models[i] for i in range(len(requests))]

    def _log_times(
        self, data: TrainingData, requests: Sequence[Request]
    ) -> TrainingData:
        complete_df = drop_incomplete_rows(
            data.frame, [*data.columns, *filter(None, [self.strata])]
        )
        log_time_df = complete_df.filter(
            is_positive(data.outcome) & column(self.status).isin(0, 1)
        ).selectExpr(
            *map(quote, data.columns),
            f"ln({quote(data.outcome)}) AS _log_time",
            f"{quote(self.status)} AS _event",
            f"{_stratum_sql(self.strata)} AS _stratum",
            SPLIT,
        )
        sources = [
            (split, ("_event", "_stratum", *names))
            for split, names in (request.source for request in requests)
        ]
        return TrainingData(log_time_df, "_log_time", None, sources)

    def _fit(
        self, data: TrainingData, requests: Sequence[Request]
    ) -> list[WeibullModel]:
        designs = data.designs(requests)
        moments = data.moments(requests, designs)
        survival_features = [data.features["_event"], data.features["_stratum"]]
        levels = survival_features[1].levels
        n_events = {}
        encoders = []
        initial_points = {}
        for i, (design, stats) in enumerate(zip(designs, moments)):
            basis = StandardizedBasis.of(
                design, stats, independent_column_mask(stats.scatter[:-1, :-1])
            )
            encoders.append(
                _SurvivalEncoder(basis, [*survival_features, *design.features])
            )
            initial_points[i] = np.r_[
                stats.mean[-1],
                np.zeros(basis.width - 1),
                np.full(len(levels), math.log(stats.scale()[-1])),
            ]

        def evaluate_objective(
            points: dict[int, np.ndarray],
        ) -> dict[int, TaylorExpansion]:
            tasks = {
                i: StatisticTask(requests[i].split, encoders[i], point)
                for i, point in points.items()
            }
            expansions = {}
            for i, (event_count, *totals) in data.total(
                _negative_log_likelihood, tasks
            ).items():
                n_events[i] = int(event_count)
                expansions[i] = TaylorExpansion(
                    points[i], *(total / moments[i].count for total in totals)
                )
            return expansions

        def build_model(i: int, optimum: TaylorExpansion) -> WeibullModel:
            basis = encoders[i].basis
            count = moments[i].count
            seen_strata = data.by_level(requests[i].split, "_stratum")
            covariance = (
                scaled_inverse(optimum.hessian)[: basis.width, : basis.width] / count
            )
            location = LinearModel(
                basis,
                optimum.point[: basis.width],
                covariance,
                count,
                float(optimum.value),
                math.nan,
            )
            scales = {
                level: math.exp(log_scale)
                for level, log_scale in zip(levels, optimum.point[basis.width :])
                if level in seen_strata
            }
            return WeibullModel(
                location,
                self.strata,
                scales,
                n_events[i],
                -float(optimum.value) * count,
            )

        return [
            build_model(i, optimum)
            for i, optimum in sorted(
                minimize_batched(initial_points, evaluate_objective).items()
            )
        ]


def _stratum_sql(strata: str | None) -> str:
    return f"string({quote(strata)})" if strata else "''"


def _negative_log_likelihood(
    encoded: np.ndarray, log_time: np.ndarray, point: np.ndarray
) -> tuple:
    """Return the event count, then the loss and its gradient and Hessian w.r.t. the coefficients and log scales."""
    event, matrix = encoded[:, 0], encoded[:, 2:]
    coefficients, log_scales = np.split(point, [matrix.shape[1]])
    strata = (encoded[:, 1:2] == np.arange(len(log_scales))).astype(float)
    log_scale = (strata @ log_scales).clip(-50, 50)
    scaled = matrix * np.exp(-log_scale)[:, None]
    z = log_time * np.exp(-log_scale) - scaled @ coefficients
    cum_hazard = np.exp(np.minimum(z, 200))
    residual = cum_hazard - event
    cross_hessian = (scaled.T * (residual + z * cum_hazard)) @ strata
    scale_hessian = np.diag((z * residual + z * z * cum_hazard) @ strata)
    hessian = np.block(
        [
            [(scaled.T * cum_hazard) @ scaled, cross_hessian],
            [cross_hessian.T, scale_hessian],
        ]
    )
    gradient = np.concatenate([-residual @ scaled, (event - z * residual) @ strata])
    return (
        event.sum(),
        cum_hazard.sum() - event @ (z - log_scale - log_time),
        gradient,
        hessian,
    )
