"""Hyperparameter grids and the candidate workflows built from them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelframe.models.training import Learner
from modelframe.runtime import create_local_df
from modelframe.workflow import Preprocessor, Workflow

Grid = Sequence[Mapping[str, Any]]

_NUM_CANDIDATE_DESIGNS = 50


@dataclass(frozen=True)
class Range:
    """A hyperparameter search range on a linear or log scale; integer-valued if both bounds are integers."""

    low: float
    high: float
    log: bool = False

    @property
    def size(self) -> float:
        """The number of distinct values, or infinity for a continuous range."""
        return (
            self.high - self.low + 1
            if isinstance(self.low, int) and isinstance(self.high, int)
            else math.inf
        )

    def at(self, position: float) -> float:
        """Map a position in [0, 1] to a value in the range."""
        is_integer = math.isfinite(self.size)
        upper = self.high + is_integer
        value = (
            self.low * (upper / self.low) ** position
            if self.log
            else self.low + (upper - self.low) * position
        )
        return (
            min(math.floor(value), self.high)
            if is_integer
            else float(min(value, self.high))
        )


# Default search range per hyperparameter. ``mtry`` is omitted because its range depends on the number of columns.
DEFAULT_RANGES = {
    "trees": Range(1, 2000),
    "tree_depth": Range(1, 15),
    "min_n": Range(2, 40),
    "learn_rate": Range(1e-3, 10**-0.5, log=True),
    "loss_reduction": Range(1e-10, 10**1.5, log=True),
    "cost_complexity": Range(1e-10, 0.1, log=True),
    "penalty": Range(1e-10, 1.0, log=True),
    "mixture": Range(0.0, 1.0),
    "hidden_units": Range(1, 10),
    "epochs": Range(10, 1000),
    "dropout": Range(0.0, 0.9),
    "cost": Range(2.0**-10, 2.0**5, log=True),
    "rbf_sigma": Range(1e-10, 1.0, log=True),
    "prod_degree": Range(1, 2),
    "neighbors": Range(0, 9),
    "deg_free": Range(1, 15),
    "num_comp": Range(1, 4),
}


def default_ranges(
    param_names: Iterable[str],
    n_columns: int | None = None,
    overrides: Mapping[str, Range] | None = None,
) -> dict[str, Range]:
    """Return each hyperparameter's range from ``overrides`` or the defaults. ``mtry`` ranges up to ``n_columns``."""
    param_names, overrides = list(param_names), dict(overrides or {})
    ranges = (
        DEFAULT_RANGES
        | ({"mtry": Range(1, n_columns)} if n_columns else {})
        | overrides
    )
    if unknown := [name for name in param_names if name not in ranges]:
        raise ValueError(f"There is no default range for {', '.join(unknown)}.")
    if unused := [name for name in overrides if name not in param_names]:
        raise ValueError(
            f"A range was given for {', '.join(unused)}, which is not tuned."
        )
    return {name: ranges[name] for name in param_names}


def range_table(spark: SparkSession, ranges: Mapping[str, Range]) -> DataFrame:
    """Return one row per hyperparameter with the bounds and scale of its range."""
    rows = [
        (name, float(bounds.low), float(bounds.high), bounds.log)
        for name, bounds in ranges.items()
    ]
    return create_local_df(
        spark, rows, "setting string, low double, high double, log_scale boolean"
    )


def crossing(**values: Iterable[Any]) -> Grid:
    """Return the Cartesian product of the distinct values of each hyperparameter."""
    return [
        dict(zip(values, combination))
        for combination in product(*map(dict.fromkeys, values.values()))
    ]


def regular_grid(ranges: Mapping[str, Range], levels: int = 3) -> Grid:
    """Return the Cartesian product of ``levels`` evenly spaced values per hyperparameter."""
    return crossing(
        **{
            name: map(bounds.at, np.linspace(0, 1, levels))
            for name, bounds in ranges.items()
        }
    )


def spread_grid(ranges: Mapping[str, Range], size: int, *, seed: int) -> Grid:
    """Return a space-filling grid of ``size`` distinct combinations, or the full grid if it has at most that many.

    Samples several Latin hypercubes and uses the one with the largest minimum pairwise distance (maximin criterion).
    """
    if math.prod(bounds.size for bounds in ranges.values()) <= size:
        return crossing(
            **{
                name: range(bounds.low, bounds.high + 1)
                for name, bounds in ranges.items()
            }
        )
    rng = np.random.default_rng(seed)

    def sample_latin_hypercube() -> np.ndarray:
        return (np.column_stack([rng.permutation(size) for _ in ranges]) + 0.5) / size

    def min_pairwise_distance(points: np.ndarray) -> float:
        return np.linalg.norm(points[:, None] - points, axis=2)[
            np.triu_indices(size, 1)
        ].min(initial=math.inf)

    points = list(
        max(
            (sample_latin_hypercube() for _ in range(_NUM_CANDIDATE_DESIGNS)),
            key=min_pairwise_distance,
        )
    )
    combinations: dict[tuple, None] = {}
    while len(combinations) < size:
        point = points.pop(0) if points else rng.random(len(ranges))
        combinations[
            tuple(
                bounds.at(position) for bounds, position in zip(ranges.values(), point)
            )
        ] = None
    return [dict(zip(ranges, values)) for values in combinations]


@dataclass(frozen=True, eq=False)
class Candidate:
    """A fully specified workflow, with the ID, config number and hyperparameters that identify it in results."""

    workflow: Workflow
    wflow_id: str = "model"
    config: int = 1
    settings: Mapping[str, Any] = field(default_factory=dict)


def candidates(
    workflow: Workflow | Callable[..., Workflow], grid: Grid, wflow_id: str = "model"
) -> list[Candidate]:
    """Build one candidate per grid row by passing its hyperparameters to a base workflow or a factory function."""
    factory = workflow.with_settings if isinstance(workflow, Workflow) else workflow
    return [
        Candidate(factory(**settings), wflow_id, config, settings)
        for config, settings in enumerate(grid, 1)
    ]


def cross_workflows(
    preprocessors: Mapping[str, Preprocessor], learners: Mapping[str, Learner]
) -> dict[str, Workflow]:
    """Build a workflow for every preprocessor and learner pair, named ``<preprocessor>_<learner>``."""
    return {
        f"{a}_{b}": Workflow(preprocessors[a], learners[b])
        for a in preprocessors
        for b in learners
    }
