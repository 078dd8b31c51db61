"""Steps that impute, scale, transform and combine numeric columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.errors import AnalysisException

from modelframe.functions import sqltext
from modelframe.functions.formula import LinearFormula
from modelframe.functions.selectors import NUMERIC_PREDICTORS, ColumnSelection
from modelframe.functions.splines import SplineBasis, knot_probabilities
from modelframe.functions.sqltext import literal, quote
from modelframe.operators.moments import Moments
from modelframe.steps.base import (
    FittedStep,
    LearnedStatistic,
    Step,
    TrainingRows,
    union_names,
)


def _value(name: str) -> str:
    return sqltext.finite_or_null(quote(name))


@dataclass(frozen=True)
class ImputeMedian(Step):
    """Impute missing numeric values with the exact training median."""

    columns: ColumnSelection = NUMERIC_PREDICTORS

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            FittedStep.of_formulas(
                {
                    name: LinearFormula([name], fill=values[0])
                    for name, values in medians.items()
                    if values
                },
                [
                    LearnedStatistic(
                        name, "median", None, values[0] if values else None
                    )
                    for name, values in medians.items()
                ],
            )
            for medians in rows.quantiles(self.columns, [0.5])
        ]


@dataclass(frozen=True)
class Normalize(Step):
    """Subtract the training mean and divide by the sample standard deviation; a constant column is only centered."""

    columns: ColumnSelection = NUMERIC_PREDICTORS
    centers: ClassVar[bool] = True
    scales: ClassVar[bool] = True

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        stddev_sql = "IF(min({0}) < max({0}), 1, 0) * stddev_samp({0})"
        return [
            self._fitted(stats)
            for stats in rows.aggregate(self.columns, "avg(double({0}))", stddev_sql)
        ]

    def _fitted(self, stats: dict[str, tuple]) -> FittedStep:
        formulas, learned = {}, []
        for name, (mean, stddev) in stats.items():
            weight = 1 / stddev if self.scales and stddev else 1.0
            formulas[name] = LinearFormula(
                [name], [mean if self.centers else 0.0], [weight]
            )
            if self.centers:
                learned.append(LearnedStatistic(name, "mean", None, mean))
            if self.scales:
                learned.append(LearnedStatistic(name, "sd", None, stddev))
        return FittedStep.of_formulas(formulas, learned)


@dataclass(frozen=True)
class Center(Normalize):
    """Subtract the training mean."""

    scales: ClassVar[bool] = False


@dataclass(frozen=True)
class Scale(Normalize):
    """Divide by the training sample standard deviation."""

    centers: ClassVar[bool] = False


@dataclass(frozen=True)
class Log(Step):
    """Log-transform columns in place; non-positive values become null."""

    columns: ColumnSelection
    base: float = 10.0

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        sql = (
            "log10({})"
            if self.base == 10
            else f"log({literal(float(self.base))}, {{}})"
        )
        return [
            FittedStep({name: sql.format(_value(name)) for name in names})
            for names in rows.select(self.columns)
        ]


@dataclass(frozen=True)
class Derive(Step):
    """Add or replace columns using row-level SQL expressions; new columns may reference those added before them.

    Aggregate and window functions are rejected because they would be recomputed on the scoring data.
    """

    expressions: Mapping[str, str]

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        df = rows.frame
        for name, sql in self.expressions.items():
            try:
                df.filter(f"({sql}) IS NULL")
            except AnalysisException as error:
                raise ValueError(
                    f"{name} must be a valid expression of one row's columns."
                ) from error
            if name not in df.columns:
                df = df.selectExpr("*", f"{sql} AS {quote(name)}")
        return [FittedStep(dict(self.expressions)) for _ in rows.splits]


@dataclass(frozen=True)
class Interact(Step):
    """Add the product of every ``left`` column with every ``right`` column, named ``<left>_x_<right>``."""

    left: ColumnSelection
    right: ColumnSelection

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        interactions = [
            {
                f"{rows.labels.get(a, a)}_x_{rows.labels.get(b, b)}": f"double({quote(a)}) * {quote(b)}"
                for a in left_cols
                for b in right_cols
                if a != b
            }
            for left_cols, right_cols in zip(
                rows.select(self.left), rows.select(self.right)
            )
        ]
        names = rows.new_names(union_names(interactions))
        return [
            FittedStep(
                {names[label]: sql for label, sql in terms.items()},
                labels={names[label]: label for label in terms},
            )
            for terms in interactions
        ]


@dataclass(frozen=True)
class NaturalSpline(Step):
    """Replace each column with ``deg_free`` natural cubic spline terms, with knots at evenly spaced training quantiles.

    The terms extrapolate linearly beyond the training range. Duplicate knots are removed, resulting in fewer terms.
    """

    columns: ColumnSelection
    deg_free: int = 2

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        knots_by_split = rows.quantiles(self.columns, knot_probabilities(self.deg_free))
        return [
            self._fitted(knots, union_names(knots_by_split)) for knots in knots_by_split
        ]

    @staticmethod
    def _fitted(knots: dict[str, list[float]], names: list[str]) -> FittedStep:
        helpers, computed, learned = {}, {}, []
        for name, quantiles in knots.items():
            basis = SplineBasis.on(quantiles)
            segment_col, offset_col = (
                f"_piece_{names.index(name)}",
                f"_offset_{names.index(name)}",
            )
            helpers[segment_col] = sqltext.count_edges_below(quote(name), basis.knots)
            helpers[offset_col] = (
                f"{_value(name)} - {sqltext.array(basis.origins)}[{segment_col}]"
            )
            for term in range(basis.size):
                c0, c1, c2, c3 = (
                    f"{sqltext.array(coeffs)}[{segment_col}]"
                    for coeffs in basis.cubics[:, :, term]
                )
                cubic_sql = f"(({c3} * {offset_col} + {c2}) * {offset_col} + {c1}) * {offset_col} + {c0}"
                computed[f"{name}_ns_{term + 1:02d}"] = cubic_sql
            learned += [
                LearnedStatistic(name, "knot", None, float(knot))
                for knot in basis.knots
            ]
        return FittedStep(computed, list(knots), learned, helpers)


@dataclass(frozen=True)
class PrincipalComponents(Step):
    """Replace the columns with their leading principal component scores ``pc1``, ``pc2``, etc.

    Columns are first centered and, if ``standardize`` is set, scaled. Means, scales and components are computed in
    a single pass over the complete rows. Each component's sign is chosen so that its largest loading is positive.
    """

    columns: ColumnSelection
    num_comp: int = 4
    standardize: bool = True
    keep_original: bool = False
    prefix: str = "pc"

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            self._fitted(names, moments)
            for names, moments in rows.moments(self.columns)
        ]

    def _fitted(self, names: list[str], moments: Moments) -> FittedStep:
        scale = moments.scale(sample=True) if self.standardize else np.ones(len(names))
        variances, eigenvectors = np.linalg.eigh(
            moments.scatter / max(moments.count - 1, 1) / np.outer(scale, scale)
        )
        means = moments.mean.tolist() if moments.count else [None] * len(names)
        formulas, learned = {}, []
        for rank in range(1, min(self.num_comp, len(names)) + 1):
            component, variance, loadings = (
                f"{self.prefix}{rank}",
                float(variances[-rank]),
                eigenvectors[:, -rank],
            )
            loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
            formulas[component] = LinearFormula(
                names, means, (loadings / scale).tolist()
            )
            learned += [
                LearnedStatistic(name, "loading", component, float(value))
                for name, value in zip(names, loadings)
            ]
            learned.append(LearnedStatistic(component, "variance", None, variance))
            learned.append(
                LearnedStatistic(
                    component,
                    "variance_share",
                    None,
                    variance / (float(variances.sum()) or 1.0),
                )
            )
        return FittedStep.of_formulas(
            formulas, learned, dropped=() if self.keep_original else names
        )
