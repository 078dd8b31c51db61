"""Linear and logistic regression, with or without an elastic-net penalty.

Least squares needs one pass to compute the moments, regardless of how many penalties are tried. Logistic regression
takes a few Newton passes, shared by all candidates and splits.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelframe.functions import sqltext
from modelframe.functions.distributions import (
    f_upper_tail,
    normal_two_sided_p_value,
    sigmoid,
    softplus,
    student_t_quantile,
    student_t_two_sided_p_value,
)
from modelframe.functions.solvers import (
    TaylorExpansion,
    independent_column_mask,
    minimize_batched,
    solve_l1_quadratic,
    scaled_inverse,
)
from modelframe.models.base import SCORES, MatrixModel, to_binary_class_scores
from modelframe.models.design import (
    Design,
    FactoredEncoder,
    FactoredRows,
    StandardizedBasis,
    mean_products,
)
from modelframe.models.presorted import SplineRows, PresortedEncoder, SortedRows
from modelframe.models.training import (
    BINARY,
    REGRESSION,
    Learner,
    Request,
    TrainingData,
    StatisticTask,
    group_indices_by_key,
)
from modelframe.operators.moments import Moments
from modelframe.runtime import create_local_df

INTERCEPT = "intercept"
_MIN_P_VALUE = 2e-16
# At or above this ratio of columns to entries per row, summing the sparse entries is cheaper than a dense matrix.
_COLUMNS_PER_ENTRY = 3
# Number of log-odds values per chunk, small enough to fit in the CPU cache.
_LOG_ODDS_PER_STEP = 1 << 15


@dataclass(frozen=True, eq=False)
class LinearModel(MatrixModel):
    """A fitted linear predictor. ``estimates`` and ``covariance`` are on the well-conditioned scale of ``basis``.

    ``objective`` is the minimized mean loss plus penalty. ``covariance`` is None for a penalized fit, and
    ``residual_squares`` is None for a logistic one.
    """

    basis: StandardizedBasis
    estimates: np.ndarray
    covariance: np.ndarray | None
    n_rows: int
    objective: float
    residual_squares: float | None = None

    @property
    def encoder(self) -> Design:
        return self.basis.design

    @property
    def is_logistic(self) -> bool:
        return self.residual_squares is None

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.encoder.terms]

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficient of each term on the original scale; 0 for terms that were not estimated."""
        return self._to_original_scale() @ self.estimates

    @property
    def degrees_of_freedom(self) -> int:
        return self.n_rows - len(self.estimates)

    @property
    def is_determined(self) -> bool:
        """Whether every coefficient is identifiable from the training rows."""
        return self.n_rows > 0 and len(self.estimates) == len(self.terms)

    def predict(self, encoded: np.ndarray) -> np.ndarray:
        coefficients = self.coefficients
        linear_predictor = encoded @ coefficients[1:] + coefficients[0]
        return (
            to_binary_class_scores(sigmoid(linear_predictor))
            if self.is_logistic
            else linear_predictor[:, None]
        )

    def score(self, df: DataFrame) -> DataFrame:
        if not self.is_logistic:
            return df.selectExpr("*", f"array({self.linear_sql()}) AS {SCORES}")
        probability_df = df.selectExpr(
            "*", f"1 / (1 + exp(-{self.linear_sql()})) AS _chance"
        )
        return probability_df.selectExpr(
            "*", f"array(_chance, 1 - _chance) AS {SCORES}"
        ).drop("_chance")

    def linear_sql(self) -> str:
        """Return the linear predictor as a SQL expression."""
        return self._sql(self.estimates)

    def basis_sql(self) -> list[str]:
        """Return a SQL expression for each column of the standardized basis."""
        return [self._sql(unit_vector) for unit_vector in np.eye(self.basis.width)]

    def coefficient_table(
        self, spark: SparkSession, labels: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return each term's estimate, standard error, test statistic and two-sided p-value; null if not estimable.

        ``labels`` provides display names for terms whose columns had to be renamed.
        """
        is_estimated = np.isin(np.arange(len(self.terms)), [0, *(self.basis.kept + 1)])
        estimates = np.where(is_estimated, self.coefficients, np.nan)
        std_errors = np.where(
            is_estimated, np.sqrt(np.diag(self._original_covariance())), np.nan
        )
        statistics = estimates / np.where(std_errors > 0, std_errors, np.nan)
        terms = [(labels or {}).get(term, term) for term in self.terms]
        schema = "term string, estimate double, std_error double, statistic double, p_value double"
        return create_local_df(
            spark,
            zip(
                terms, estimates, std_errors, statistics, map(self._p_value, statistics)
            ),
            schema,
        )

    def covariance_table(self, spark: SparkSession) -> DataFrame:
        """Return the covariance of every ordered pair of coefficients."""
        matrix = self._original_covariance()
        rows = [
            (a, b, matrix[i, j])
            for i, a in enumerate(self.terms)
            for j, b in enumerate(self.terms)
        ]
        return create_local_df(
            spark, rows, "term_a string, term_b string, covariance double"
        )

    def f_test(self, reduced: LinearModel) -> tuple[int, float | None, float | None]:
        """Run an F-test against a nested least-squares model fitted to the same rows.

        Return the number of dropped terms, the F statistic and its p-value.
        """
        n_dropped = len(self.estimates) - len(reduced.estimates)
        residual_dof = self.degrees_of_freedom
        if not (n_dropped and residual_dof and self.residual_squares):
            return n_dropped, None, None
        statistic = (
            max(reduced.residual_squares / self.residual_squares - 1, 0.0)
            * residual_dof
            / n_dropped
        )
        return (
            n_dropped,
            statistic,
            max(f_upper_tail(statistic, n_dropped, residual_dof), _MIN_P_VALUE),
        )

    def interval_half_width_sql(self, level: float = 0.95) -> str:
        """Return SQL for the half-width of a least-squares prediction interval; null if it cannot be estimated."""
        if self.is_logistic:
            raise ValueError("Prediction intervals need a least-squares model.")
        if self.covariance is None:
            return "double(NULL)"
        eigvals, eigvecs = np.linalg.eigh(self.covariance)
        variances = [
            f"pow({self._sql(vec * math.sqrt(max(val, 0)))}, 2)"
            for val, vec in zip(eigvals, eigvecs.T)
        ]
        residual_variance = sqltext.literal(
            self.residual_squares / self.degrees_of_freedom
        )
        quantile = sqltext.literal(
            student_t_quantile((1 + level) / 2, self.degrees_of_freedom)
        )
        return f"{quantile} * sqrt({sqltext.balanced_sum([residual_variance, *variances])})"

    def _sql(self, standardized_weights: np.ndarray) -> str:
        weights = self._to_original_scale() @ standardized_weights
        return (
            f"({self.encoder.weighted_sum_sql(weights[1:], weights[0])})"
            if self.n_rows
            else "double(NULL)"
        )

    def _to_original_scale(self) -> np.ndarray:
        transform = np.zeros((len(self.terms), self.basis.width))
        transform[0] = np.append(1, -self.basis.mean / self.basis.scale)
        transform[self.basis.kept + 1, np.arange(1, self.basis.width)] = (
            1 / self.basis.scale
        )
        return transform

    def _original_covariance(self) -> np.ndarray:
        if self.covariance is None:
            return np.full((len(self.terms),) * 2, np.nan)
        matrix = (
            self._to_original_scale() @ self.covariance @ self._to_original_scale().T
        )
        return (matrix + matrix.T) / 2

    def _p_value(self, statistic: float) -> float | None:
        if math.isnan(statistic):
            return None
        if self.is_logistic:
            return max(normal_two_sided_p_value(statistic), _MIN_P_VALUE)
        return max(
            student_t_two_sided_p_value(statistic, self.degrees_of_freedom),
            _MIN_P_VALUE,
        )


@dataclass(frozen=True)
class _ElasticNet(Learner):
    """Base class for learners with an elastic-net penalty on the slopes b of the standardized predictors.

    The penalty term is ``penalty * (mixture * |b| + (1 - mixture) * b^2 / 2)``. ``splines`` maps numeric predictors to
    the degrees of freedom of a natural spline that replaces them. Without a penalty, a term that is a linear
    combination of earlier ones is not estimated.
    """

    penalty: float = 0.0
    mixture: float = 1.0
    non_negative: bool = False
    splines: Mapping[str, int] = field(default_factory=dict)

    @property
    def is_plain(self) -> bool:
        return self.penalty == 0 and not self.non_negative

    def restraints(
        self, width: int, ridge_scale: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each coefficient's L1 penalty, L2 penalty and non-negativity flag. The intercept is exempt."""
        is_slope = np.arange(width) > 0
        l1 = self.penalty * self.mixture
        l2 = self.penalty * (1 - self.mixture) * ridge_scale
        return l1 * is_slope, l2 * is_slope, self.non_negative & is_slope


def _standardize(
    data: TrainingData, requests: Sequence[Request], again: bool
) -> list[tuple[StandardizedBasis, Moments]]:
    """Return each request's standardized basis and the moments of its kept columns followed by the outcome."""
    designs = data.designs(requests, [request.learner.splines for request in requests])
    keys = [
        (design, request.learner.is_plain) for request, design in zip(requests, designs)
    ]
    results_by_key = {}
    for (design, is_plain), moments in dict(
        zip(keys, data.moments(requests, designs, again))
    ).items():
        basis = StandardizedBasis.of(
            design,
            moments,
            independent_column_mask(moments.scatter[:-1, :-1]) if is_plain else None,
        )
        results_by_key[design, is_plain] = basis, moments.take([*basis.kept, -1])
    return [results_by_key[key] for key in keys]


@dataclass(frozen=True)
class LinearRegression(_ElasticNet):
    """Minimizes half the mean squared error plus the penalty.

    The L2 penalty is divided by the outcome's standard deviation.
    """

    modes: ClassVar[frozenset[str]] = frozenset({REGRESSION})
    needs_rows: ClassVar[bool] = False

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[LinearModel]:
        problems = _standardize(data, requests, again=False)
        return [
            request.learner._solve(*problem)
            for request, problem in zip(requests, problems)
        ]

    def _solve(self, basis: StandardizedBasis, moments: Moments) -> LinearModel:
        if moments.count == 0:
            return LinearModel(basis, np.full(1, np.nan), None, 0, math.nan, math.nan)
        gram, xty = mean_products(moments)
        l1, l2, non_negative = self.restraints(basis.width, 1 / moments.scale()[-1])
        if self.is_plain:
            estimates = np.linalg.solve(gram, xty)
        else:
            estimates = solve_l1_quadratic(gram + np.diag(l2), xty, l1, non_negative)
        slopes = estimates[1:]
        mse = max(
            moments.deviation()[-1] ** 2
            - 2 * slopes @ xty[1:]
            + slopes @ gram[1:, 1:] @ slopes,
            0.0,
        )
        residual_dof = moments.count - basis.width
        covariance = (
            scaled_inverse(gram) * mse / residual_dof
            if self.is_plain and residual_dof > 0
            else None
        )
        objective = mse / 2 + l1 @ np.abs(estimates) + l2 @ estimates**2 / 2
        return LinearModel(
            basis,
            estimates,
            covariance,
            moments.count,
            float(objective),
            float(mse * moments.count),
        )


@dataclass(frozen=True)
class LogisticRegression(_ElasticNet):
    """Minimizes the mean log loss plus the penalty, until a step's predicted decrease falls below ``tolerance``."""

    tolerance: float = 1e-13
    modes: ClassVar[frozenset[str]] = frozenset({BINARY})

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[LinearModel]:
        bases, moments = zip(*_standardize(data, requests, again=True))
        penalties = [
            request.learner.restraints(basis.width)
            for request, basis in zip(requests, bases)
        ]
        factored = {
            basis: FactoredEncoder(basis)
            for basis in bases
            if basis.width >= _COLUMNS_PER_ENTRY * FactoredEncoder(basis).n_entries
        }
        encoders = [
            PresortedEncoder.of(basis.design) or factored.get(basis, basis)
            for basis in bases
        ]

        def add_penalty(index: int, loss: TaylorExpansion) -> TaylorExpansion:
            (l1, l2, _), point = penalties[index], loss.point
            value = loss.value + l1 @ np.abs(point) + l2 @ point**2 / 2
            return TaylorExpansion(
                point, value, loss.gradient + l2 * point, loss.hessian + np.diag(l2)
            )

        def solve_subproblem(index: int, approx: TaylorExpansion) -> np.ndarray:
            l1, _, non_negative = penalties[index]
            return solve_l1_quadratic(
                approx.hessian,
                approx.hessian @ approx.point - approx.gradient,
                l1,
                non_negative,
                approx.point,
            )

        def compute_initial_point(index: int) -> np.ndarray:
            """Take one Newton step from the intercept-only model, using the moments to save a pass over the data."""
            gram, xty = mean_products(moments[index])
            event_rate = np.clip(xty[0], 1e-12, 1 - 1e-12)
            intercept_only = np.append(
                math.log(event_rate / (1 - event_rate)), np.zeros(len(xty) - 1)
            )
            loss = TaylorExpansion(
                intercept_only,
                0.0,
                np.append(0, -xty[1:]),
                gram * event_rate * (1 - event_rate),
            )
            return solve_subproblem(index, add_penalty(index, loss))

        def evaluate_objectives(
            points: dict[int, np.ndarray],
        ) -> dict[int, TaylorExpansion]:
            groups = [
                group
                for indices in group_indices_by_key(bases).values()
                if (group := [index for index in indices if index in points])
            ]
            tasks = {
                first: StatisticTask(
                    requests[first].split,
                    encoders[first],
                    (bases[first], [points[i] for i in (first, *rest)]),
                )
                for first, *rest in groups
            }
            totals = data.total(_batched_derivatives, tasks)
            return {
                index: add_penalty(
                    index,
                    TaylorExpansion(
                        points[index], *(total / moments[index].count for total in sums)
                    ),
                )
                for group in groups
                for index, *sums in zip(group, *totals[group[0]])
            }

        initial_points = {
            index: compute_initial_point(index) for index in range(len(requests))
        }
        solutions = minimize_batched(
            initial_points,
            evaluate_objectives,
            solve_subproblem,
            min(request.learner.tolerance for request in requests),
        )
        return [
            LinearModel(
                bases[index],
                solutions[index].point,
                (
                    scaled_inverse(solutions[index].hessian) / moments[index].count
                    if request.learner.is_plain
                    else None
                ),
                moments[index].count,
                float(solutions[index].value),
            )
            for index, request in enumerate(requests)
        ]


def _batched_derivatives(
    rows: np.ndarray | FactoredRows | SortedRows,
    classes: np.ndarray,
    team: tuple[StandardizedBasis, list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    basis, points = team
    matrix = SplineRows(rows, basis) if isinstance(rows, SortedRows) else rows
    return log_loss_derivatives(matrix, classes, np.array(points))


def log_loss_derivatives(
    matrix: np.ndarray | FactoredRows | SplineRows,
    classes: np.ndarray,
    points: np.ndarray,
    offset: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the summed log loss, gradient and Hessian for each row of coefficients in ``points``."""
    event = (classes == 0).astype(float)
    if isinstance(matrix, FactoredRows | SplineRows):
        return tuple(
            map(
                np.array,
                zip(
                    *(
                        _factored_derivatives(matrix, event, point, offset)
                        for point in points
                    )
                ),
            )
        )
    if matrix.shape[1] < min(len(points), 32):
        return _narrow_derivatives(
            matrix, event, points, np.broadcast_to(offset, (len(points), len(event)))
        )
    log_odds = points @ matrix.T + offset
    prob = sigmoid(log_odds)
    hessians = np.array(
        [
            scaled.T @ scaled
            for scaled in (matrix * np.sqrt(w)[:, None] for w in prob * (1 - prob))
        ]
    )
    return (
        softplus(log_odds).sum(axis=1) - log_odds @ event,
        (prob - event) @ matrix,
        hessians,
    )


def _narrow_derivatives(
    matrix: np.ndarray, event: np.ndarray, points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the log loss and its derivatives for many coefficient vectors over few columns.

    The pairwise column products are shared across the vectors, and each row needs only one exponential per vector.
    """
    (n_points, width), chunk_size = points.shape, max(
        _LOG_ODDS_PER_STEP // len(points), 1
    )
    triu_rows, triu_cols = np.triu_indices(width)
    losses = np.zeros(n_points)
    gradients = np.zeros((n_points, width))
    upper = np.zeros((n_points, len(triu_rows)))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(event), chunk_size)
    ):
        sign = 1 - 2 * event[chunk]
        signed = matrix[chunk].T * sign
        neg_margin = points @ signed + offsets[:, chunk] * sign
        clipped = np.minimum(neg_margin, 80)
        odds = np.exp(clipped)
        losses += (np.log1p(odds) + (neg_margin - clipped)).sum(axis=1)
        prob_correct = 1 / (1 + odds)
        prob_incorrect = odds * prob_correct
        gradients += prob_incorrect @ signed.T
        upper += (prob_incorrect * prob_correct) @ (
            signed[triu_rows] * signed[triu_cols]
        ).T
    hessians = np.empty((n_points, width, width))
    hessians[:, triu_rows, triu_cols] = hessians[:, triu_cols, triu_rows] = upper
    return losses, gradients, hessians


def _factored_derivatives(
    rows: FactoredRows | SplineRows,
    event: np.ndarray,
    point: np.ndarray,
    offset: np.ndarray | float,
) -> tuple[float, np.ndarray, np.ndarray]:
    log_odds = rows.times(point) + offset
    prob = sigmoid(log_odds)
    loss = softplus(log_odds).sum() - log_odds @ event
    return loss, rows.column_sums(prob - event), rows.products(prob * (1 - prob))
