"""Spark ML estimators for preprocessors (feature steps) and workflows (a preprocessor plus a learner)."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched
from typing import Any, NamedTuple

from pyspark import ml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from modelframe.functions import sqltext
from modelframe.functions.selectors import (
    ALL_COLUMNS,
    PREDICTORS,
    ColumnSelection,
    resolve_columns,
)
from modelframe.models.base import MODEL_NO, SCORES, Model
from modelframe.models.training import (
    Learner,
    Request,
    TrainingData,
    group_indices_by_key,
)
from modelframe.operators.resamples import SPLIT, Resamples, Split, explode_copies
from modelframe.operators.split_rows import SplitRows
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import (
    run_concurrently,
    materialize,
    create_local_df,
    ensure_min_partitions,
    union_all,
)
from modelframe.sources.model_store import Saveable
from modelframe.sources.tables import require_columns
from modelframe.steps.base import FittedStep, Step, TrainingRows, apply_step

_MANY_WORKFLOWS_THRESHOLD = 20
_LEARNED_SCHEMA = "step_no int, step string, column_name string, statistic string, level string, value double"


@dataclass(kw_only=True)
class Preprocessor(ml.Estimator):
    """Defines column roles and the steps that transform predictors into model inputs.

    Columns that are neither outcome nor predictor pass through unchanged; those in ``ids`` must also be present
    when scoring. ``event`` names the positive class of the outcome.
    """

    outcome: str | None = None
    predictors: ColumnSelection = ALL_COLUMNS
    steps: Sequence[Step] = ()
    ids: Sequence[str] = ()
    event: str | None = None

    def __post_init__(self) -> None:
        super().__init__()
        self.steps = tuple(self.steps)

    def then(self, *steps: Step) -> Preprocessor:
        """Return a copy with ``steps`` appended."""
        return replace(self, steps=(*self.steps, *steps))

    def learn(
        self, resamples: Resamples
    ) -> tuple[list[FittedPreprocessor], TrainingRows]:
        """Fit all steps on each split's analysis rows; return the fitted preprocessors and the transformed rows."""
        schema = resamples.frame.schema
        reserved_cols = resolve_columns(
            [*filter(None, [self.outcome]), *self.ids], schema
        )
        predictors = [
            name
            for name in resolve_columns(self.predictors, schema)
            if name not in reserved_cols
        ]
        passthrough_cols = frozenset(schema.names).union([SPLIT]).difference(predictors)
        shared = SplitRows(resamples.shared_analysis()) if len(resamples) > 1 else None
        df = explode_copies(shared.frame) if shared else resamples.all_analysis()
        rows = TrainingRows(
            df,
            [predictors] * len(resamples),
            self.outcome,
            self.event,
            passthrough_cols,
            shared,
        )
        by_step = []
        for step in self.steps:
            fitted, rows = step.train(rows)
            by_step.append(fitted)
        inputs = StructType(
            [schema[name] for name in (*self.ids, *predictors)]
        ).jsonValue()
        names = [step.name for step in self.steps]
        return [
            FittedPreprocessor(
                inputs,
                self.outcome,
                list(cols),
                names,
                [fits[split] for fits in by_step],
                rows.labels,
            )
            for split, cols in enumerate(rows.predictors)
        ], rows

    def fit_with_rows(self, frame: DataFrame) -> tuple[FittedPreprocessor, DataFrame]:
        """Fit and also return the processed training rows. Unlike ``transform``, this applies training-only steps."""
        (fitted,), rows = self.learn(make_full_data_split(frame))
        return fitted, rows.frame.drop(SPLIT)

    def _fit(self, dataset: DataFrame) -> FittedPreprocessor:
        return self.fit_with_rows(dataset)[0]


@dataclass(eq=False)
class FittedPreprocessor(ml.Model, Saveable):
    """Fitted preprocessing steps. ``predictors`` lists the model inputs they produce, in order."""

    inputs: Mapping[str, Any]
    outcome: str | None
    predictors: Sequence[str]
    step_names: Sequence[str]
    steps: Sequence[FittedStep]
    labels: Mapping[str, str]

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def input_schema(self) -> StructType:
        """The schema of the ID and predictor columns required in new data, excluding the outcome."""
        return StructType.fromJson(self.inputs)

    @property
    def predictor_labels(self) -> dict[str, str]:
        """A mapping from each model input's column name to its unsanitized label."""
        return {name: self.labels.get(name, name) for name in self.predictors}

    def learned(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics of all steps as a long-format DataFrame."""
        steps = list(enumerate(zip(self.step_names, self.steps), 1))
        rows = [
            (step_no, name, *value)
            for step_no, (name, step) in steps
            for value in step.learned
        ]
        dfs = [create_local_df(spark, rows, _LEARNED_SCHEMA)]
        for step_no, (name, step) in steps:
            if step.levels is not None:
                constants = {
                    "step_no": lit(step_no),
                    "step": lit(name),
                    "statistic": lit(step.levels.statistic),
                }
                dfs.append(
                    step.levels.rows()
                    .withColumnRenamed("variable", "column_name")
                    .withColumns(constants)
                )
        return union_all(dfs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.schema, self.input_schema, "these rows")
        for step in self.steps:
            dataset = apply_step(dataset, [step])
        return dataset


@dataclass
class Workflow(ml.Estimator):
    """A preprocessor and a learner that are fitted as one unit.

    ``uses`` selects the learner's inputs from the processed predictors. Workflows that differ only in ``uses`` or the
    learner share their preprocessing and their passes over the data.
    """

    preprocessor: Preprocessor
    learner: Learner
    uses: ColumnSelection = PREDICTORS

    def __post_init__(self) -> None:
        super().__init__()

    def with_settings(self, **settings: Any) -> Workflow:
        """Return a copy with learner or step fields overridden. Use ``<step id>__<field>`` to target one step."""
        stages = [self.learner, *self.preprocessor.steps]
        for key, value in settings.items():
            stage_id, _, name = key.rpartition("__")
            eligible = [
                idx
                for idx, stage in enumerate(stages)
                if stage_id in ("", getattr(stage, "id", None))
            ]
            matches = [
                idx
                for idx in eligible
                if name in {field.name for field in dataclasses.fields(stages[idx])}
            ]
            if len(matches) != 1:
                raise ValueError(
                    f"The setting {key} must match exactly one step or the learner, not {len(matches)}."
                )
            stages[matches[0]] = replace(stages[matches[0]], **{name: value})
        return Workflow(
            replace(self.preprocessor, steps=stages[1:]), stages[0], self.uses
        )

    def fit_each(self, resamples: Resamples) -> list[FittedWorkflow]:
        """Fit once per split, sharing passes over the data. Assessment rows are used only for early stopping."""
        return fit_workflows([self], resamples)[0]

    def _fit(self, dataset: DataFrame) -> FittedWorkflow:
        return self.fit_each(make_full_data_split(dataset))[0]


@dataclass(eq=False)
class FittedWorkflow(ml.Model, Saveable):
    """Scores batch and streaming DataFrames, preserving all input rows and columns and appending predictions.

    The prediction columns are ``pred`` for regression, or ``pred_class`` and one ``prob_<class>`` per class for
    classification. They are null for rows the model cannot score.
    """

    preprocessor: FittedPreprocessor
    model: Model
    classes: Sequence[str] | None

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def scores(self) -> dict[str, str]:
        """A mapping from each class to its probability column name."""
        return probability_columns(self.classes)

    def predict(self, frame: DataFrame, **extra: str) -> DataFrame:
        """Like ``transform``, with ``extra`` columns defined as SQL expressions over the processed predictors."""
        new_cols = prediction_sql(self.classes) | extra
        if conflicts := [name for name in new_cols if name in frame.columns]:
            raise ValueError(
                f"The rows already have a column named {', '.join(conflicts)}."
            )
        scored_df = self.model.score(
            self.preprocessor.transform(frame.selectExpr("*", "struct(*) AS _input"))
        )
        return scored_df.selectExpr(
            "_input.*",
            *[f"{sql} AS {sqltext.quote(name)}" for name, sql in new_cols.items()],
        )

    def augment(self, frame: DataFrame) -> DataFrame:
        """Like ``transform``, adding model detail columns and ``residual`` if the outcome is numeric and present."""
        outcome = self.preprocessor.outcome
        extra = self.model.details()
        if self.classes is None and outcome in frame.columns:
            extra["residual"] = f"{sqltext.quote(outcome)} - {SCORES}[0]"
        return self.predict(frame, **extra)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset)


def make_full_data_split(frame: DataFrame) -> Resamples:
    """Create a single split that uses every row for training."""
    return Resamples(frame, [Split("TRUE")])


def probability_columns(classes: Sequence[str] | None) -> dict[str, str]:
    """Map each class to its probability column name."""
    return dict(
        zip(
            classes or (),
            sqltext.column_names(f"prob_{label}" for label in classes or ()),
        )
    )


def prediction_sql(classes: Sequence[str] | None) -> dict[str, str]:
    """Build the SQL expressions that derive prediction columns from model scores. Ties go to the first class."""
    if classes is None:
        return {"pred": f"{SCORES}[0]"}
    argmax_expr = f"get({sqltext.array(classes)}, int(array_position({SCORES}, array_max({SCORES}))) - 1)"
    prob_exprs = {
        name: f"{SCORES}[{idx}]"
        for idx, name in enumerate(probability_columns(classes).values())
    }
    return {"pred_class": argmax_expr, **prob_exprs}


class Predictions(NamedTuple):
    """A chunk of held-out predictions and its row count (0 if not counted)."""

    frame: DataFrame
    n_rows: int


def batch_by_size(sizes: Sequence[int], max_size: float) -> list[list[int]]:
    """Group consecutive indices into batches of total size at most ``max_size``. Larger items get their own batch."""
    batches, total = [], 0
    for idx, size in enumerate(sizes):
        if not batches or total + size > max_size:
            batches.append([])
            total = 0
        batches[-1].append(idx)
        total += size
    return batches


class Trainer:
    """Fits workflows that share a preprocessor on the splits of one set of resamples.

    The preprocessor is fitted once per split at construction time. A *fit* is identified by a
    ``(workflow index, split index)`` pair.
    """

    def __init__(
        self,
        workflows: Mapping[int, Workflow],
        resamples: Resamples,
        assessment_only: bool,
        reused: bool,
    ) -> None:
        self.workflows = workflows
        self._resamples = resamples
        preprocessor = next(iter(workflows.values())).preprocessor
        if preprocessor.outcome is None:
            raise ValueError("A workflow's preprocessor must name the outcome.")
        self.preprocessors, rows = preprocessor.learn(resamples)
        self._requests = {
            (idx, split): Request(split, tuple(predictors), workflow.learner)
            for idx, workflow in workflows.items()
            for split, predictors in enumerate(rows.select(workflow.uses))
        }
        sources = list(
            dict.fromkeys(request.source for request in self._requests.values())
        )
        has_holdout = any(
            split.assessment != Split.assessment for split in resamples.splits
        )
        get_holdout = (lambda: self._held_out) if has_holdout else None
        self.data = TrainingData(
            rows.frame,
            preprocessor.outcome,
            preprocessor.event,
            sources,
            rows.shared,
            get_holdout,
            assessment_only,
            reused,
        )

    @classmethod
    def for_each_preprocessor(
        cls,
        workflows: Sequence[Workflow],
        resamples: Resamples,
        assessment_only: bool = False,
        reused: bool = False,
    ) -> list[Trainer]:
        """Create one trainer per distinct preprocessor, keying each workflow by its index in ``workflows``."""
        preprocessors = [workflow.preprocessor for workflow in workflows]
        groups = [
            {i: workflows[i] for i in indices}
            for indices in group_indices_by_key(
                map(preprocessors.index, preprocessors)
            ).values()
        ]
        builders = [
            partial(cls, group, resamples, assessment_only, reused) for group in groups
        ]
        return run_concurrently(resamples.frame.sparkSession, builders)

    def close(self) -> None:
        self.data.close()

    def has_rows(self, split: int) -> bool:
        return self.data.outcome_moments(split).count > 0

    def fit(
        self, fits: Sequence[tuple[int, int]]
    ) -> Iterator[dict[tuple[int, int], Model]]:
        """Fit models in as few batches as memory allows, with one learner type per batch."""
        for learner_cls, indices in group_indices_by_key(
            type(self._requests[fit].learner) for fit in fits
        ).items():
            group = [fits[idx] for idx in indices]
            if self.data.mode not in learner_cls.modes:
                raise ValueError(
                    f"{learner_cls.__name__} cannot fit a {self.data.mode} outcome."
                )
            if learner_cls.needs_rows and not all(
                self.has_rows(split) for _, split in group
            ):
                raise ValueError(
                    f"There are no rows with an outcome for {learner_cls.__name__} to fit."
                )
            for batch in batched(
                group,
                learner_cls.batch_size(
                    self.data, [self._requests[fit] for fit in group]
                ),
            ):
                yield dict(
                    zip(
                        batch,
                        learner_cls.fit_all(
                            self.data, [self._requests[fit] for fit in batch]
                        ),
                    )
                )

    def assess(
        self,
        fits: Sequence[tuple[int, int]],
        keep: Sequence[str],
        max_rows: float = math.inf,
    ) -> list[Predictions]:
        """Fit models and return their predictions for the assessment rows in chunks.

        The output columns are ``keep``, the outcome, ``candidate``, ``resample`` and the predictions. A fit is never
        divided across chunks, and a chunk exceeds ``max_rows`` only if it holds a single fit.
        """
        n_splits = len(self._resamples)
        keep_cols = list(dict.fromkeys([*keep, self.data.outcome]))
        new_cols = {
            "candidate": f"int({MODEL_NO} div {n_splits})",
            "resample": f"{MODEL_NO} % {n_splits} + 1",
        }
        new_cols |= prediction_sql(self.data.classes)
        exprs = [
            *map(sqltext.quote, keep_cols),
            *[f"{sql} AS {sqltext.quote(name)}" for name, sql in new_cols.items()],
        ]
        parts, latest_parts, seen_learners = [], [], set()
        sizes = self._held_out_sizes if fits and math.isfinite(max_rows) else {}
        for batch in self.fit(fits):
            learner_cls = type(self._requests[next(iter(batch))].learner)
            if learner_cls in seen_learners:
                # Not all models fit in memory, so materialize the previous batch's predictions to release its models.
                latest_parts = [
                    part._replace(frame=materialize(part.frame))
                    for part in latest_parts
                ]
            seen_learners.add(learner_cls)
            parts, latest_parts = parts + latest_parts, []
            indexed_models = [
                (idx * n_splits + split, (split, model))
                for (idx, split), model in batch.items()
            ]
            n_rows, model_types = [sizes.get(split, 0) for _, split in batch], list(
                map(type, batch.values())
            )
            for chunk in batch_by_size(n_rows, max_rows):
                scored_dfs = [
                    model_type.score_many(
                        self._held_out,
                        dict(indexed_models[chunk[j]] for j in indices),
                        keep_cols,
                    )
                    for model_type, indices in group_indices_by_key(
                        model_types[i] for i in chunk
                    ).items()
                ]
                latest_parts.append(
                    Predictions(
                        union_all(scored_dfs).selectExpr(*exprs),
                        sum(n_rows[i] for i in chunk),
                    )
                )
        return parts + latest_parts

    @cached_property
    def _held_out_sizes(self) -> dict[int, int]:
        return dict(self._held_out.groupBy(SPLIT).count().collect())

    @cached_property
    def _held_out(self) -> DataFrame:
        df = self._resamples.all_assessment()
        steps = list(zip(*(fitted.steps for fitted in self.preprocessors)))
        for per_split in steps:
            df = apply_step(df, per_split)
        df = drop_incomplete_rows(df, [self.data.outcome])
        if self.data.reused or len(self.workflows) >= _MANY_WORKFLOWS_THRESHOLD:
            return ensure_min_partitions(materialize(df))
        # Steps that differ across splits produce a large query plan, so materialize to execute it only once.
        steps_differ = any(
            not step.acts_like(per_split[0])
            for per_split in steps
            for step in per_split
        )
        return materialize(df) if steps_differ else df


def fit_workflows(
    workflows: Sequence[Workflow], resamples: Resamples
) -> list[list[FittedWorkflow]]:
    """Fit every workflow on every split, sharing computation where possible."""
    splits = range(len(resamples))

    def run_trainer(trainer: Trainer) -> dict[tuple[int, int], FittedWorkflow]:
        with closing(trainer):
            batches = trainer.fit(
                [(idx, split) for idx in trainer.workflows for split in splits]
            )
            return {
                (idx, split): FittedWorkflow(
                    trainer.preprocessors[split], model, trainer.data.classes
                )
                for batch in batches
                for (idx, split), model in batch.items()
            }

    trainers = Trainer.for_each_preprocessor(workflows, resamples)
    results = run_concurrently(
        resamples.frame.sparkSession,
        [partial(run_trainer, trainer) for trainer in trainers],
    )
    fitted = {fit: workflow for result in results for fit, workflow in result.items()}
    return [[fitted[idx, split] for split in splits] for idx in range(len(workflows))]


def predict_workflows(
    fits: Sequence[FittedWorkflow], frame: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score ``frame`` with each workflow, returning the ``keep`` columns, ``candidate`` index and predictions.

    All workflows must share the same model type and preprocessor.
    """
    first = fits[0]
    features_df = first.preprocessor.transform(frame).withColumn(SPLIT, lit(0))
    scored_df = first.model.score_many(
        features_df, {idx: (0, fitted.model) for idx, fitted in enumerate(fits)}, keep
    )
    pred_exprs = [
        f"{sql} AS {sqltext.quote(name)}"
        for name, sql in prediction_sql(first.classes).items()
    ]
    return scored_df.selectExpr(
        *map(sqltext.quote, keep), f"{MODEL_NO} AS candidate", *pred_exprs
    )
