"""A linear mixed model with a random intercept and slope per subject, fitted by restricted maximum likelihood (REML).

One aggregation reduces each subject to a few sufficient statistics, regardless of its row count. For given variance
ratios, the fixed effects and the residual variance have closed forms (Bates et al. 2015), so only three parameters are
optimized, and each optimizer pass reads only the per-subject statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from modelframe.functions import sqltext
from modelframe.functions.scalar import column
from modelframe.functions.solvers import (
    TaylorExpansion,
    expansion_from_stencil,
    minimize_batched,
    stencil_points,
)
from modelframe.functions.sqltext import literal, quote
from modelframe.models.base import SCORES, Model
from modelframe.models.linear import LinearModel, LinearRegression
from modelframe.models.training import REGRESSION, Learner, Request, TrainingData
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.passes import (
    BLOCK_ROWS,
    BlockTable,
    to_matrix,
    choose_task_count,
)
from modelframe.operators.resamples import SPLIT
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import run_concurrently, create_local_df


@dataclass(frozen=True, eq=False)
class MixedModel(Model):
    """A fitted mixed model: fixed effects, random-effects covariance, and per-subject effects in ``subjects``."""

    fixed: LinearModel
    slope: str
    subject: str
    covariance: np.ndarray
    residual_variance: float
    n_subjects: int
    subjects: DataFrame

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the fixed effects, followed by the standard deviations and correlation of the random components."""
        std_devs = np.sqrt(np.diag(self.covariance))
        rows = [
            ("sd_intercept", std_devs[0]),
            (f"sd_{self.slope}", std_devs[1]),
            ("correlation", self.covariance[0, 1] / (std_devs.prod() or math.nan)),
            ("sd_residual", math.sqrt(self.residual_variance)),
        ]
        fixed_df = self.fixed.coefficient_table(spark).select("term", "estimate")
        return fixed_df.union(
            create_local_df(spark, rows, "term string, estimate double")
        )

    def score(self, df: DataFrame) -> DataFrame:
        random_sql = f"coalesce(random_intercept, 0) + coalesce(random_slope, 0) * {sqltext.finite_or_null(quote(self.slope))}"
        joined_df = lookup(df, self.subjects, [self.subject])
        return joined_df.selectExpr(
            *map(quote, df.columns),
            f"array({self.fixed.linear_sql()} + {random_sql}) AS {SCORES}",
        )

    def details(self) -> dict[str, str]:
        return {
            "pred_population": f"IF({SCORES}[0] IS NULL, NULL, {self.fixed.linear_sql()})"
        }


@dataclass(frozen=True)
class MixedRegression(Learner):
    """Fits ``outcome = fixed effects + a + b * slope + error`` on the complete rows, with one (a, b) per subject.

    ``slope`` and ``subject`` name two of the predictors, and the others are the fixed effects. Subjects not seen during
    training are scored with the fixed effects only.
    """

    slope: str
    subject: str
    modes: ClassVar[frozenset[str]] = frozenset({REGRESSION})

    def matrix_columns(self, predictors: Sequence[str]) -> Sequence[str]:
        return [name for name in predictors if name not in (self.slope, self.subject)]

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[MixedModel]:
        def fit(request: Request) -> MixedModel:
            (split, fixed_cols), learner = request.source, request.learner
            return _fit(
                data.frame.filter(col(SPLIT) == split),
                data.outcome,
                fixed_cols,
                learner.slope,
                learner.subject,
            )

        return run_concurrently(
            data.frame.sparkSession, [partial(fit, request) for request in requests]
        )


def _fit(
    df: DataFrame, outcome: str, fixed_cols: Sequence[str], slope: str, subject: str
) -> MixedModel:
    complete_df = drop_incomplete_rows(df, [outcome, *fixed_cols, slope, subject])
    request = Request(0, tuple(fixed_cols), LinearRegression())
    with closing(
        TrainingData(
            complete_df.withColumn(SPLIT, lit(0)), outcome, None, [request.source]
        )
    ) as data:
        (ols,) = LinearRegression.fit_all(data, [request])
    if ols.covariance is None or not ols.residual_squares:
        raise ValueError(
            "A mixed model needs rows that its fixed effects do not fit exactly."
        )
    center, scale = complete_df.agg(
        avg(column(slope)), stddev_pop(column(slope))
    ).first()
    scale = scale or 1.0

    # Sum the standardized fixed terms and the OLS residual per subject, both alone and times the standardized slope.
    terms = [*ols.basis_sql(), f"({quote(outcome)} - {ols.linear_sql()})"]
    slope_sql = f"(({quote(slope)} - {literal(center)}) / {literal(scale)})"
    summands = [
        "1D",
        slope_sql,
        f"{slope_sql} * {slope_sql}",
        *terms,
        *[f"{slope_sql} * {term}" for term in terms],
    ]
    agg_exprs = [F.expr(f"sum({sql}) AS _{i}") for i, sql in enumerate(summands)]
    subject_sums = SizedTable.of(complete_df.groupBy(column(subject)).agg(*agg_exprs))
    dof = ols.degrees_of_freedom
    gram = np.zeros((len(terms), len(terms)))
    gram[:-1, :-1] = np.linalg.inv(ols.covariance) * ols.residual_squares / dof
    gram[-1, -1] = ols.residual_squares

    factor, reduced_gram = _fit_covariance_factor(
        subject_sums.narrowed(lambda table: table.drop(subject)), gram, dof
    )
    correction = np.linalg.solve(reduced_gram[:-1, :-1], reduced_gram[:-1, -1])
    variance = float(reduced_gram[-1, -1] - correction @ reduced_gram[:-1, -1]) / dof
    unscale = np.array([[1, -center / scale], [0, 1 / scale]])
    effects_df = _estimate_random_effects(
        subject_sums.frame,
        subject,
        factor @ factor.T,
        np.append(-correction, 1),
        unscale,
    )
    fixed_model = LinearModel(
        ols.basis, ols.estimates + correction, None, ols.n_rows, math.nan, math.nan
    )
    covariance = variance * unscale @ factor @ factor.T @ unscale.T
    return MixedModel(
        fixed_model,
        slope,
        subject,
        covariance,
        variance,
        subject_sums.n_rows,
        effects_df,
    )


def _fit_covariance_factor(
    subject_sums: SizedTable, gram: np.ndarray, dof: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Cholesky factor of the relative covariance of the random effects.

    Return the factor and the cross-products that remain after absorbing the random effects.
    """

    def to_blocks(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (0, to_matrix(table.slice(start, BLOCK_ROWS)).T)
            for start in range(0, table.num_rows, BLOCK_ROWS)
        )

    def sum_absorbed_terms(points: np.ndarray) -> list[tuple[float, np.ndarray]]:
        totals = blocks.total(
            lambda block: {
                i: _compute_absorbed_terms(block, *point)
                for i, point in enumerate(points)
            }
        )
        return [totals[i] for i in range(len(points))]

    def compute_deviance(log_determinant: float, absorbed: np.ndarray) -> float:
        reduced_gram = gram - absorbed
        fixed_log_determinant = np.linalg.slogdet(reduced_gram[:-1, :-1])[1]
        log_rss_ratio = (
            np.linalg.slogdet(reduced_gram)[1]
            - fixed_log_determinant
            - math.log(gram[-1, -1])
        )
        return (log_determinant + fixed_log_determinant) / dof + log_rss_ratio

    def evaluate_objective(points: dict[int, np.ndarray]) -> dict[int, TaylorExpansion]:
        deviances = [
            compute_deviance(*terms)
            for terms in sum_absorbed_terms(stencil_points(points[0]))
        ]
        return {0: expansion_from_stencil(points[0], np.array(deviances))}

    n_tasks = choose_task_count(subject_sums.frame.sparkSession, subject_sums.n_rows)
    with closing(
        BlockTable.pack(subject_sums.frame.repartition(n_tasks), to_blocks, n_tasks)
    ) as blocks:
        best = minimize_batched(
            {0: np.array([1.0, 0.0, 1.0])}, evaluate_objective, tolerance=1e-11
        )[0].point
        return (
            np.array([[best[0], 0], [best[1], best[2]]]),
            gram - sum_absorbed_terms(best[None])[0][1],
        )


def _compute_absorbed_terms(
    sums: np.ndarray, a: float, b: float, c: float
) -> tuple[float, np.ndarray]:
    """Return the log determinants and absorbed cross-products, summed over subjects, for factor [[a, 0], [b, c]]."""
    count, slope_sum, slope_sq_sum = sums[:3]
    term_sums, slope_term_sums = np.split(sums[3:], 2)
    d1 = 1 + a * a * count + 2 * a * b * slope_sum + b * b * slope_sq_sum
    l21 = c * (a * slope_sum + b * slope_sq_sum) / d1
    d2 = 1 + c * c * slope_sq_sum - l21 * l21 * d1
    leading = a * term_sums + b * slope_term_sums
    trailing = c * slope_term_sums - l21 * leading
    return (
        np.log(d1 * d2).sum(),
        (leading / d1) @ leading.T + (trailing / d2) @ trailing.T,
    )


def _estimate_random_effects(
    sums_df: DataFrame,
    subject: str,
    relative_cov: np.ndarray,
    weights: np.ndarray,
    unscale: np.ndarray,
) -> DataFrame:
    """Return each subject's conditional modes (BLUPs) u, solving ``(I + R Z'Z) u = R Z'r`` for its residuals r."""

    def build_dot_sql(coefficients: Sequence[float], exprs: Sequence[str]) -> str:
        return sqltext.balanced_sum(
            [f"{literal(coef)} * {expr}" for coef, expr in zip(coefficients, exprs)]
        )

    width = len(weights)
    residual_sums = [
        build_dot_sql(weights, [f"_{3 + block * width + i}" for i in range(width)])
        for block in (0, 1)
    ]
    gram_cols = [["_0", "_1"], ["_1", "_2"]]
    lhs = [
        f"{int(i == j)} + {build_dot_sql(relative_cov[i], gram_cols[j])} AS m{i}{j}"
        for i in (0, 1)
        for j in (0, 1)
    ]
    rhs = [f"{build_dot_sql(relative_cov[i], residual_sums)} AS r{i}" for i in (0, 1)]
    solution = [
        f"({numerator}) / (m00 * m11 - m01 * m10)"
        for numerator in ("m11 * r0 - m01 * r1", "m00 * r1 - m10 * r0")
    ]
    return sums_df.selectExpr(quote(subject), *lhs, *rhs).selectExpr(
        quote(subject),
        f"{build_dot_sql(unscale[0], solution)} AS random_intercept",
        f"{build_dot_sql(unscale[1], solution)} AS random_slope",
    )
