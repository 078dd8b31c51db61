"""Feature selection steps that drop columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from modelframe.functions.selectors import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    ColumnSelection,
)
from modelframe.functions.solvers import independent_column_mask
from modelframe.steps.base import FittedStep, LearnedStatistic, Step, TrainingRows


def _make_drop_step(names: Sequence[str], reason: str) -> FittedStep:
    return FittedStep(
        dropped=names,
        learned=[LearnedStatistic(name, "dropped", reason) for name in names],
    )


@dataclass(frozen=True)
class Drop(Step):
    """Drop the selected columns."""

    columns: ColumnSelection

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            _make_drop_step(names, "selected") for names in rows.select(self.columns)
        ]


@dataclass(frozen=True)
class DropConstant(Step):
    """Drop columns with fewer than two distinct training values."""

    columns: ColumnSelection = PREDICTORS

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            _make_drop_step(
                [name for name, (has_variance,) in stats.items() if not has_variance],
                "constant",
            )
            for stats in rows.aggregate(self.columns, "min({0}) < max({0})")
        ]


@dataclass(frozen=True)
class DropCorrelated(Step):
    """Drop columns until no pair has an absolute training correlation above ``threshold``.

    Each iteration takes the most correlated pair and drops the column with the higher mean absolute correlation
    with the remaining columns.
    """

    columns: ColumnSelection = NUMERIC_PREDICTORS
    threshold: float = 0.9

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        return [
            _make_drop_step(self._excess(names, moments.correlation()), "correlated")
            for names, moments in rows.moments(self.columns)
        ]

    def _excess(self, names: list[str], correlation: np.ndarray) -> list[str]:
        # Round so that floating-point error does not break ties.
        abs_corr = np.abs(correlation).round(12)
        np.fill_diagonal(abs_corr, 0)
        dropped = []
        while abs_corr.max(initial=0) > self.threshold:
            first, second = divmod(int(np.triu(abs_corr).argmax()), len(names))
            corr_sums = abs_corr.sum(axis=1).round(10)
            drop_idx = first if corr_sums[first] > corr_sums[second] else second
            abs_corr[drop_idx, :] = abs_corr[:, drop_idx] = 0
            dropped.append(names[drop_idx])
        return dropped


@dataclass(frozen=True)
class DropDependent(Step):
    """Drop columns that are constant or linearly dependent on earlier columns, based on complete training rows."""

    columns: ColumnSelection = NUMERIC_PREDICTORS

    def learn(self, rows: TrainingRows) -> list[FittedStep]:
        fitted = []
        for names, moments in rows.moments(self.columns):
            keep_mask = independent_column_mask(moments.scatter)
            statuses = np.where(
                keep_mask,
                "kept",
                np.where(moments.deviation() > 0, "dependent", "constant"),
            ).tolist()
            n_rows = float(moments.count)
            learned = [
                LearnedStatistic(name, "rows_examined", status, n_rows)
                for name, status in zip(names, statuses)
            ]
            fitted.append(
                FittedStep(
                    dropped=[name for name, keep in zip(names, keep_mask) if not keep],
                    learned=learned,
                )
            )
        return fitted
