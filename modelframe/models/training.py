"""The learner interface and the training data passed to learners.

A learner class fits many models in one batch, typically every candidate on every split. Fitting runs as aggregation
passes over the rows, and each pass is shared by all of the models.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from modelframe.functions import sqltext
from modelframe.functions.randomness import uniform
from modelframe.functions.selectors import NOMINAL, NUMERIC, get_type_kind
from modelframe.functions.splines import SplineBasis, knot_probabilities
from modelframe.models.base import Encoder, Feature, Model
from modelframe.models.design import Design
from modelframe.models.presorted import PresortedEncoder, SortedRows
from modelframe.operators.moments import Moments
from modelframe.operators.passes import (
    BlockTable,
    FinalizeFn,
    Totals,
    iter_chunks,
    choose_task_count,
    aggregate_rows,
)
from modelframe.operators.resamples import SPLIT, explode_copies
from modelframe.operators.split_counts import SplitCounts
from modelframe.operators.split_rows import Arrays, SplitReader, SplitRows
from modelframe.operators.wrangle import drop_incomplete_rows, to_long
from modelframe.runtime import (
    GROUP_ROWS_KEY,
    collect_summary,
    ship_package,
    get_size_limit,
)
from modelframe.steps.categories import MAX_LEVELS, TOO_MANY_LEVELS_MESSAGE

REGRESSION = "regression"
BINARY = "binary"
MULTICLASS = "multiclass"

NO_COMPLETE_ROWS_MESSAGE = (
    "No row has the outcome and all predictors; fill or drop the empty columns."
)

Statistic = Callable[[np.ndarray, np.ndarray, Any], Any]


class Request(NamedTuple):
    """A request to fit one model."""

    split: int
    predictors: tuple[str, ...]
    learner: Learner

    @property
    def source(self) -> tuple[int, tuple[str, ...]]:
        """The split and matrix columns that the model is fitted on."""
        return self.split, tuple(self.learner.matrix_columns(self.predictors))


class StatisticTask(NamedTuple):
    """One statistic to compute in a pass: the split to read, the encoder to apply, and the parameter values to use."""

    split: int
    encoder: Encoder
    state: Any = None


class Learner(ABC):
    """A model's hyperparameters. Subclasses are frozen dataclasses whose fields can be tuned."""

    modes: ClassVar[frozenset[str]]
    needs_rows: ClassVar[bool] = True

    @classmethod
    @abstractmethod
    def fit_all(cls, data: TrainingData, requests: Sequence[Request]) -> list[Model]:
        """Fit one model per request and return them in request order."""

    @classmethod
    def batch_size(cls, data: TrainingData, requests: Sequence[Request]) -> int:
        """Return the maximum number of models to hold in memory at once."""
        return len(requests)

    def matrix_columns(self, predictors: Sequence[str]) -> Sequence[str]:
        """Return the predictors that tasks need as matrix columns."""
        return predictors


@dataclass(eq=False)
class TrainingData:
    """The preprocessed analysis rows of all splits. Classes are encoded by index, with the event class first.

    ``sources`` lists every (split, predictors) pair that may be requested. ``shared`` is a deduplicated form of
    ``frame``, if available. ``held_out`` returns the preprocessed assessment rows; ``assessment_only`` means that
    models will score only those rows. ``reused`` enables caching even for a single pass.
    """

    frame: DataFrame
    outcome: str
    event: str | None
    sources: Sequence[tuple[int, tuple[str, ...]]]
    shared: SplitRows | None = None
    held_out: Callable[[], DataFrame] | None = None
    assessment_only: bool = False
    reused: bool = False
    cleanup: ExitStack = field(default_factory=ExitStack, init=False)

    def __post_init__(self) -> None:
        self.frame = drop_incomplete_rows(self.frame, [self.outcome])
        self._rows = SplitRows(self.frame)
        if self.shared:
            self._rows = replace(
                self.shared,
                frame=drop_incomplete_rows(self.shared.frame, [self.outcome]),
            )
        kinds = {
            struct_field.name: get_type_kind(struct_field.dataType)
            for struct_field in self.frame.schema
        }
        self.columns = list(
            dict.fromkeys(name for _, predictors in self.sources for name in predictors)
        )
        if unsupported := [
            name for name in self.columns if kinds[name] not in (NUMERIC, NOMINAL)
        ]:
            raise ValueError(
                f"Models take numbers and categories; derive features from {', '.join(unsupported)} first."
            )
        self.numbers = [name for name in self.columns if kinds[name] == NUMERIC]
        self._splits = range(1 + max(split for split, _ in self.sources))
        self._classifies = kinds[self.outcome] == NOMINAL or self.event is not None
        self._memo: dict[Hashable, Any] = {}

    def close(self) -> None:
        """Release all cached data and broadcast variables."""
        self.cleanup.close()

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Memoize the result of ``compute`` under ``key`` for later requests on the same data."""
        if key not in self._memo:
            self._memo[key] = compute()
        return self._memo[key]

    @cached_property
    def classes(self) -> tuple[str, ...] | None:
        if not self._classifies:
            return None
        other_classes = sorted({row["label"] for row in self._summary} - {self.event})
        return tuple(
            other_classes if self.event is None else [self.event, *other_classes]
        )

    @property
    def mode(self) -> str:
        return (
            REGRESSION
            if self.classes is None
            else BINARY if len(self.classes) <= 2 else MULTICLASS
        )

    @property
    def n_scores(self) -> int:
        return len(self.classes) if self.classes else 1

    @cached_property
    def features(self) -> dict[str, Feature]:
        def get_levels(name: str) -> tuple[str, ...]:
            return tuple(
                sorted(
                    {row["level"] for row in self._summary if row["variable"] == name}
                    - {None}
                )
            )

        return {
            name: Feature(name, None if name in self.numbers else get_levels(name))
            for name in self.columns
        }

    def outcome_moments(self, split: int) -> Moments:
        """Return the count, mean and scatter of the outcome, or of its class indicators."""
        return self.by_level(split, "").get(None) or Moments.empty(self.n_scores)

    def by_level(self, split: int, name: str) -> dict[str | None, Moments]:
        """Return ``outcome_moments`` for each level of a categorical column, including null."""
        return self._outcome_by_level[split, name]

    def quantiles(
        self, names: Sequence[str], probabilities: Sequence[float]
    ) -> dict[tuple[int, str], np.ndarray]:
        """Compute exact quantiles by split and column. Pairs with no values map to an empty array."""
        result = defaultdict(lambda: np.zeros(0))
        if names:
            max_rows = max(self.outcome_moments(split).count for split in self._splits)
            exact_quantiles = SplitCounts(
                self.frame, self._rows, len(self._splits)
            ).quantiles(names, probabilities, max_rows)
            result.update(
                {key: np.array(values) for key, values in exact_quantiles.items()}
            )
        return result

    def designs(
        self,
        requests: Sequence[Request],
        splines: Sequence[Mapping[str, int]] | None = None,
    ) -> list[Design]:
        """Build one design per request, given spline degrees of freedom by column. Equal requests share an instance."""
        splines = splines or [{}] * len(requests)
        grid = sorted(
            {
                p
                for spline_spec in splines
                for deg_free in spline_spec.values()
                for p in knot_probabilities(deg_free)
            }
        )
        spline_columns = sorted(
            {name for spline_spec in splines for name in spline_spec}
        )
        knot_quantiles = self.once(
            ("knots", *spline_columns, *grid),
            lambda: self.quantiles(spline_columns, grid),
        )

        def build_basis(split: int, name: str, deg_free: int) -> SplineBasis:
            values = knot_quantiles[split, name]
            return SplineBasis.on(
                values[np.searchsorted(grid, knot_probabilities(deg_free))]
                if len(values)
                else []
            )

        def get_seen_level_codes(split: int, name: str) -> list[int]:
            if len(self.by_level(split, name).keys() - {None}) > MAX_LEVELS:
                raise ValueError(
                    f"{name} has more than {MAX_LEVELS:,} {TOO_MANY_LEVELS_MESSAGE}."
                )
            return [
                code
                for code, level in enumerate(self.features[name].levels)
                if level in self.by_level(split, name)
            ]

        designs = []
        for (split, names), spline_spec in zip(
            (request.source for request in requests), splines
        ):
            key = ("design", split, names, *sorted(spline_spec.items()))
            if key not in self._memo:
                self._memo[key] = Design(
                    [self.features[name] for name in names],
                    {
                        name: get_seen_level_codes(split, name)
                        for name in names
                        if name not in self.numbers
                    },
                    {
                        name: build_basis(split, name, deg_free)
                        for name, deg_free in spline_spec.items()
                    },
                )
            designs.append(self._memo[key])
        return designs

    def moments(
        self, requests: Sequence[Request], designs: Sequence[Design], again: bool = True
    ) -> list[Moments]:
        """Compute the joint moments of each design and the outcome (the event indicator for classifiers)."""
        distinct_tasks = list(
            dict.fromkeys(
                StatisticTask(request.split, design)
                for request, design in zip(requests, designs)
            )
        )
        tasks = [
            (
                StatisticTask(split, presorted, design)
                if (presorted := PresortedEncoder.of(design))
                else StatisticTask(split, design)
            )
            for split, design, _ in distinct_tasks
        ]
        totals = self.total(
            _event_moments if self._classifies else _joint_moments,
            dict(enumerate(tasks)),
            again,
        )
        by_design = {
            task.encoder: totals.get(index) for index, task in enumerate(distinct_tasks)
        }
        if len(totals) < len(distinct_tasks) and requests[0].learner.needs_rows:
            raise ValueError(NO_COMPLETE_ROWS_MESSAGE)
        return [
            by_design[design] or Moments.empty(len(design.terms) + 1)
            for design in designs
        ]

    def total(
        self,
        statistic: Statistic,
        tasks: Mapping[Hashable, StatisticTask],
        again: bool = True,
        finalize: FinalizeFn | None = None,
    ) -> Totals:
        """Sum ``statistic(encoded rows, outcome, state)`` over blocks of complete rows for each key, in one pass.

        ``again`` indicates that more passes will follow, which makes caching worthwhile.
        """
        if not tasks:
            return {}
        plan = defaultdict(lambda: defaultdict(list))
        for key, (split, encoder, state) in tasks.items():
            plan[split][encoder].append((key, state))
        (df, reader), outcome = self._selection, self.outcome

        def compute_statistics(
            splits: Iterator[tuple[int, Arrays]],
        ) -> Iterator[tuple[Hashable, Any]]:
            for split, columns in splits:
                for encoder, items in plan[split].items():
                    values, targets = encoder.inputs(columns), columns[outcome]
                    if (has_missing := np.isnan(values).any(axis=1)).any():
                        values, targets = values[~has_missing], targets[~has_missing]
                    if len(targets):
                        encoded = encoder.encode(values)
                        yield from (
                            (key, statistic(encoded, targets, state))
                            for key, state in items
                        )

        # Caching rows that are duplicated per split would multiply the cache size, so large tables are rescanned.
        fits_cache = self._is_small or self.shared or len(self._splits) == 1
        if "blocks" in self._memo or ((again or self.reused) and fits_cache):
            blocks = self.once("blocks", self._packed).labeled(plan)
            return blocks.total(
                lambda block: dict(compute_statistics(reader.unpack(block, plan))),
                finalize,
            )
        return aggregate_rows(
            df, lambda table: compute_statistics(reader.read(table, plan)), finalize
        )

    def derive(
        self,
        transform: Callable[[int, Arrays], Iterable[pa.RecordBatch]],
        schema: str,
        held_out: bool = False,
        extra: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Build a DataFrame by applying ``transform`` to every block of each split's analysis or held-out rows.

        ``extra`` adds passthrough columns to the blocks, mapping each name to a SQL expression of type double.
        """
        ship_package(self.frame.sparkSession)
        source = SplitRows(self.held_out()) if held_out else self._rows
        df, reader = (
            self._select(source, extra) if held_out or extra else self._selection
        )
        splits = self._splits

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_chunks(batches):
                for split, columns in reader.read(table, splits):
                    yield from transform(split, columns)

        return df.mapInArrow(transform_partition, schema)

    @cached_property
    def _selection(self) -> tuple[DataFrame, SplitReader]:
        return self._select(self._rows)

    def _select(
        self, rows: SplitRows, extra: Mapping[str, str] | None = None
    ) -> tuple[DataFrame, SplitReader]:
        features = [Feature(self.outcome, self.classes), *self.features.values()]
        return rows.select(
            {feature.name: feature.sql() for feature in features} | dict(extra or {})
        )

    @cached_property
    def _n_rows(self) -> int:
        return sum(self.outcome_moments(split).count for split in self._splits)

    @cached_property
    def _is_small(self) -> bool:
        """Whether one task per core is enough for the rows of all splits."""
        spark = self.frame.sparkSession
        return (
            choose_task_count(spark, self._n_rows)
            <= spark.sparkContext.defaultParallelism
        )

    def _packed(self) -> BlockTable:
        """Pack the rows into cached blocks. Small tables are repartitioned across cores first; large ones are not."""
        (df, reader), spark, n_tasks = self._selection, self.frame.sparkSession, None
        if self._is_small:
            n_tasks = choose_task_count(spark, self._n_rows)
            salt = uniform(0, "blocks", expr("struct(*)"))
            if self._n_rows <= 2 * get_size_limit(spark, GROUP_ROWS_KEY):
                # At this size the statistics outweigh the rows, so minimize the number of splits per partition.
                df = (explode_copies(df) if self.shared else df).withColumn(
                    "_lot", salt
                )
                partition_id = expr(
                    f"int(({SPLIT} + _lot) * {n_tasks} / {len(self._splits)})"
                )
                df = df.repartitionById(n_tasks, partition_id).drop("_lot")
            else:
                df = df.repartition(n_tasks)
        return self.cleanup.enter_context(
            closing(BlockTable.pack(df, reader.pack, n_tasks))
        )

    @cached_property
    def _summary(self) -> list[Row]:
        """Outcome statistics by split, categorical level and class. The variable "" denotes all rows."""
        outcome = sqltext.quote(self.outcome)
        label_sql, number_sql = (
            (f"string({outcome})", "0D")
            if self._classifies
            else ("''", f"double({outcome})")
        )
        df = self.frame.selectExpr(
            "*", f"{label_sql} AS _label", f"{number_sql} AS _number", "NULL AS _all"
        )
        variables = {
            "_all": "",
            **{name: name for name in self.columns if name not in self.numbers},
        }
        summary_df = (
            to_long(
                df,
                [SPLIT, "_label", "_number"],
                variables,
                "variable",
                "level",
                "string",
            )
            .groupBy(SPLIT, "variable", "level", col("_label").alias("label"))
            .agg(
                *map(
                    expr,
                    [
                        "count(*) AS n",
                        "avg(_number) AS mean",
                        "var_pop(_number) AS variance",
                    ],
                )
            )
        )
        return sorted(
            collect_summary(
                summary_df,
                f"combinations of splits, classes and {TOO_MANY_LEVELS_MESSAGE}",
            ),
            key=repr,
        )

    @cached_property
    def _outcome_by_level(self) -> dict[tuple[int, str], dict[str | None, Moments]]:
        result = defaultdict(dict)
        for split, variable, level, label, count, mean, variance in self._summary:
            mean = np.array(
                [mean]
                if self.classes is None
                else [float(label == class_name) for class_name in self.classes]
            )
            moments = Moments(
                count, mean, np.full((len(mean), len(mean)), count * variance)
            )
            result[split, variable][level] = (
                result[split, variable].get(level, Moments.empty(len(mean))) + moments
            )
        return result


def group_indices_by_key(keys: Iterable[Hashable]) -> dict[Hashable, list[int]]:
    """Map each key to the indices at which it occurs."""
    indices = defaultdict(list)
    for index, key in enumerate(keys):
        indices[key].append(index)
    return dict(indices)


def _joint_moments(
    rows: np.ndarray | SortedRows, outcome: np.ndarray, design: Design | None
) -> Moments:
    return (
        rows.moments(design, outcome)
        if design
        else Moments.of(np.vstack([rows.T, outcome]).T)
    )


def _event_moments(
    rows: np.ndarray | SortedRows, classes: np.ndarray, design: Design | None
) -> Moments:
    return _joint_moments(rows, classes == 0, design)
