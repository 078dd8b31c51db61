"""Hyperparameter search over resamples: exhaustive evaluation, or racing with early elimination of poor candidates."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from modelframe.functions import sqltext
from modelframe.functions.distributions import student_t_quantile
from modelframe.models.base import SCORES
from modelframe.operators.metrics import (
    LOWER_IS_BETTER,
    evaluate,
    requires_sort,
    summarize_resamples,
)
from modelframe.operators.resamples import Resamples
from modelframe.operators.splits import PART, TEST, filter_parts
from modelframe.runtime import (
    collect_summary,
    run_concurrently,
    leaving_no_files,
    create_local_df,
    union_all,
)
from modelframe.tuning.grids import Candidate
from modelframe.workflow import (
    FittedWorkflow,
    Trainer,
    Workflow,
    batch_by_size,
    prediction_sql,
    probability_columns,
)

CandidatesLike = Sequence[Candidate] | Mapping[str, Workflow] | Workflow

_log = logging.getLogger(__name__)

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}
_SORTED_ROWS_PER_CORE = 1 << 19


class Score(NamedTuple):
    """A metric value for one candidate (0-based index) on one resample (1-based index)."""

    candidate: int
    resample: int
    metric: str
    estimate: float | None
    n_rows: int


@dataclass(frozen=True, eq=False)
class TuningResult:
    """The results of a search. Optional ``metric`` arguments default to the first metric.

    ``predictions`` holds every held-out prediction with its ``candidate`` and ``resample``; it is evaluated lazily.
    ``dropped`` maps each candidate eliminated by racing to the number of resamples it was evaluated on.
    """

    candidates: Mapping[int, Candidate]
    metrics: Sequence[str]
    scores: Sequence[Score]
    predictions: DataFrame
    classes: Sequence[str] | None
    dropped: Mapping[int, int]

    @property
    def spark(self) -> SparkSession:
        return self.predictions.sparkSession

    def candidate_table(self) -> DataFrame:
        """Return one row per candidate with its index, ``wflow_id``, ``config``, settings and ``dropped`` flag."""
        setting_types = {}
        for name, value in (
            item
            for candidate in self.candidates.values()
            for item in candidate.settings.items()
        ):
            if value is not None and setting_types.get(name) != "double":
                setting_types[name] = _SQL_TYPES[
                    type(value.item() if isinstance(value, np.generic) else value)
                ]
        rows = [
            (
                idx,
                candidate.wflow_id,
                candidate.config,
                *map(candidate.settings.get, setting_types),
                idx in self.dropped,
            )
            for idx, candidate in self.candidates.items()
        ]
        settings_ddl = "".join(
            f"{sqltext.quote(name)} {sql_type}, "
            for name, sql_type in setting_types.items()
        )
        return create_local_df(
            self.spark,
            rows,
            f"candidate int, wflow_id string, config int, {settings_ddl}dropped boolean",
        )

    def labeled_predictions(self) -> DataFrame:
        """Return the held-out predictions joined with each candidate's ``wflow_id`` and ``config``."""
        labels_df = self.candidate_table().select("candidate", "wflow_id", "config")
        return self.predictions.join(broadcast(labels_df), "candidate")

    def resample_metrics(self) -> DataFrame:
        """Return one row per candidate, resample and metric."""
        return self.candidate_table().join(self._score_table(self.scores), "candidate")

    def summary(self) -> DataFrame:
        """Aggregate scores by candidate and metric into ``mean``, resample count ``n`` and ``std_err``."""
        placeholders = [
            Score(idx, 0, metric, None, 0)
            for idx in self.candidates
            for metric in self.metrics
        ]
        means_df = summarize_resamples(
            self._score_table([*self.scores, *placeholders]), ["candidate", "metric"]
        )
        return means_df.join(broadcast(self.candidate_table()), "candidate")

    def ranking(
        self, metric: str | None = None, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the summary for one metric with a ``rank`` column (1 is best). Dropped candidates rank last."""
        metric = metric or self.metrics[0]
        return (
            self.summary()
            .filter(col("metric") == metric)
            .withColumn("rank", _rank(metric, "mean", group_cols))
        )

    def leaderboard(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per candidate with a column for each metric's mean, ranked by the first metric."""
        means_df = (
            self._score_table(self.scores)
            .groupBy("candidate")
            .pivot("metric", list(self.metrics))
            .avg("estimate")
        )
        joined_df = self.candidate_table().join(
            broadcast(means_df), "candidate", "left"
        )
        return joined_df.withColumn(
            "rank", _rank(self.metrics[0], self.metrics[0], group_cols)
        )

    def show_best(
        self, n: int = 5, metric: str | None = None, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top ``n`` rows of the ranking, overall or per group."""
        return self.ranking(metric, group_cols).filter(col("rank") <= n)

    def only_best(
        self, metric: str | None = None, group_cols: Sequence[str] = ()
    ) -> TuningResult:
        """Return a copy filtered to the best candidate, overall or per group."""
        best_ids = sorted(
            row["candidate"]
            for row in self.show_best(1, metric, group_cols)
            .select("candidate")
            .collect()
        )
        return replace(
            self,
            candidates={idx: self.candidates[idx] for idx in best_ids},
            scores=[score for score in self.scores if score.candidate in best_ids],
            predictions=self.predictions.filter(sqltext.is_in("candidate", best_ids)),
        )

    def best(self, metric: str | None = None) -> Candidate:
        """Return the top-ranked candidate."""
        (best_candidate,) = self.only_best(metric).candidates.values()
        return best_candidate

    def _score_table(self, scores: Sequence[Score]) -> DataFrame:
        # Sort by candidate, resample and metric: a deterministic order gives equal scores exactly equal means.
        schema = (
            "candidate int, resample int, metric string, estimate double, n_rows bigint"
        )
        return create_local_df(
            self.spark, sorted(scores, key=lambda score: score[:3]), schema
        ).coalesce(1)


def tune(
    candidates: CandidatesLike,
    resamples: Resamples,
    metrics: Sequence[str],
    keep: Sequence[str] = (),
) -> TuningResult:
    """Refit every candidate, including preprocessing, on each split and score it on that split's assessment rows.

    ``keep`` lists input columns, such as a key, to pass through to the predictions. If ``metrics`` is empty, only
    predictions are produced. Splits with no training rows are skipped.
    """
    with closing(
        _SearchState(candidates, resamples, metrics, keep, reused=False)
    ) as search:
        search.run(list(search.candidates), range(len(resamples)))
        return search.result({})


def race(
    candidates: CandidatesLike,
    resamples: Resamples,
    metrics: Sequence[str],
    keep: Sequence[str] = (),
    burn_in: int = 3,
    alpha: float = 0.05,
) -> TuningResult:
    """Like ``tune``, but eliminate candidates early if they are significantly worse on the first metric.

    Splits are evaluated in order. After ``burn_in`` splits, and after each later one, a two-way ANOVA of the remaining
    candidates' scores determines how far a mean must be from the best to be dropped at significance level ``alpha``.
    """
    sign = 1 if metrics[0] in LOWER_IS_BETTER else -1
    with closing(
        _SearchState(candidates, resamples, metrics, keep, reused=True)
    ) as search:
        active_ids, pending_splits = list(search.candidates), list(
            range(len(resamples))
        )
        losses: dict[int, dict[int, float]] = {}
        dropped: dict[int, int] = {}
        while pending_splits:
            n_evaluated = len(losses)
            batch_size = (
                len(pending_splits)
                if len(active_ids) == 1
                else max(burn_in - n_evaluated, 1)
            )
            for score in search.run(active_ids, pending_splits[:batch_size]):
                if score.metric == metrics[0] and score.estimate is not None:
                    losses.setdefault(score.resample, {})[score.candidate] = (
                        sign * score.estimate
                    )
            pending_splits = pending_splits[batch_size:]
            if (
                len(active_ids) > 1
                and len(losses) > n_evaluated
                and len(losses) >= burn_in
            ):
                loss_matrix = np.array(
                    [
                        [losses[r].get(idx, np.nan) for r in sorted(losses)]
                        for idx in active_ids
                    ]
                )
                for idx in np.array(active_ids)[
                    _is_significantly_worse(loss_matrix, alpha)
                ].tolist():
                    dropped[idx] = len(losses)
                    candidate = search.candidates[idx]
                    _log.info(
                        "Dropped %s config %d after %d resamples.",
                        candidate.wflow_id,
                        candidate.config,
                        len(losses),
                    )
                active_ids = [idx for idx in active_ids if idx not in dropped]
        return search.result(dropped)


class FinalFit(NamedTuple):
    """A workflow fitted on all rows outside the test set, and its predictions for the test set."""

    fitted: FittedWorkflow
    predictions: DataFrame

    def metrics(
        self, metrics: Sequence[str] | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute metrics on the test set."""
        outcome = self.fitted.preprocessor.outcome
        return evaluate_predictions(
            self.predictions, outcome, self.fitted.classes, metrics, by
        )


def final_fit(workflow: Workflow, split: DataFrame) -> FinalFit:
    """Fit on the training and validation rows of a split table, and predict its test rows once."""
    fitted = workflow.fit(split.filter(col(PART) != TEST))
    return FinalFit(fitted, fitted.transform(filter_parts(split, TEST)))


def evaluate_predictions(
    predictions: DataFrame,
    outcome: str,
    classes: Sequence[str] | None,
    metrics: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics from a workflow's prediction columns. For binary outcomes, the first class is positive."""
    if classes is None:
        return evaluate(predictions, outcome, "pred", metrics=metrics, by=by)
    is_binary = len(classes) <= 2
    prob_cols = probability_columns(classes[:1] if is_binary else classes)
    labeled_df = predictions.withColumn(
        outcome, expr(f"string({sqltext.quote(outcome)})")
    )
    return evaluate(
        labeled_df,
        outcome,
        "pred_class",
        prob_cols,
        metrics,
        by,
        classes[0] if is_binary else None,
    )


class _SearchState:
    """Holds a search's trainers and its accumulated predictions and scores."""

    def __init__(
        self,
        candidates: CandidatesLike,
        resamples: Resamples,
        metrics: Sequence[str],
        keep: Sequence[str],
        reused: bool,
    ) -> None:
        if isinstance(candidates, Workflow):
            candidates = [Candidate(candidates)]
        elif isinstance(candidates, Mapping):
            candidates = [
                Candidate(workflow, name) for name, workflow in candidates.items()
            ]
        self.candidates = dict(enumerate(candidates))
        self.resamples = resamples
        self.metrics = metrics
        self.keep = keep
        workflows = [candidate.workflow for candidate in candidates]
        if (
            len(
                {
                    (workflow.preprocessor.outcome, workflow.preprocessor.event)
                    for workflow in workflows
                }
            )
            != 1
        ):
            raise ValueError(
                "Candidates that are compared must share one outcome and event."
            )
        self.outcome = workflows[0].preprocessor.outcome
        self.trainers = (
            Trainer.for_each_preprocessor(workflows, resamples, True, reused)
            if len(resamples)
            else []
        )
        self.parts: list[DataFrame] = []
        self.scores: list[Score] = []

    def close(self) -> None:
        for trainer in self.trainers:
            trainer.close()

    @property
    def classes(self) -> Sequence[str] | None:
        return self.trainers[0].data.classes if self.trainers else None

    def run(self, numbers: Sequence[int], splits: Sequence[int]) -> list[Score]:
        """Fit and score the candidates indexed by ``numbers`` on the given splits.

        Sort-based metrics are computed in batches of fits to avoid holding several copies of all predictions on disk.
        """

        def get_trainer_fits(trainer: Trainer) -> list[tuple[int, int]]:
            candidate_ids = [idx for idx in numbers if idx in trainer.workflows]
            return [
                (idx, split)
                for idx in candidate_ids
                for split in splits
                if trainer.has_rows(split)
            ]

        spark = self.resamples.frame.sparkSession
        fits = dict(
            zip(
                self.trainers,
                run_concurrently(
                    spark, [partial(get_trainer_fits, t) for t in self.trainers]
                ),
            )
        )
        n_train_rows = sum(
            trainer.data.outcome_moments(split).count
            for trainer in fits
            for _, split in fits[trainer]
        )
        sort_limit = _SORTED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        # Skip counting the held-out rows when there are few training rows.
        max_rows = (
            sort_limit
            if requires_sort(self.metrics) and n_train_rows > sort_limit
            else math.inf
        )
        results = run_concurrently(
            spark,
            [
                partial(t.assess, pairs, self.keep, max_rows)
                for t, pairs in fits.items()
            ],
        )
        parts = [part for result in results for part in result]
        self.parts += [part.frame for part in parts]
        batches = (
            batch_by_size([part.n_rows for part in parts], max_rows)
            if self.metrics
            else []
        )
        scores = []
        for batch in batches:
            with leaving_no_files(spark) if len(batches) > 1 else nullcontext():
                batch_df, group_cols = union_all(parts[idx].frame for idx in batch), [
                    "candidate",
                    "resample",
                ]
                metrics_df = evaluate_predictions(
                    batch_df, self.outcome, self.classes, self.metrics, group_cols
                )
                scores += [
                    Score(*row)
                    for row in collect_summary(
                        metrics_df, "scores of candidates on resamples"
                    )
                ]
        self.scores += scores
        return scores

    def result(self, dropped: Mapping[int, int]) -> TuningResult:
        if not self.parts:
            keep_cols = map(sqltext.quote, dict.fromkeys([*self.keep, self.outcome]))
            pred_exprs = [
                f"{sql} AS {sqltext.quote(name)}"
                for name, sql in prediction_sql(self.classes).items()
            ]
            empty_df = self.resamples.frame.filter("FALSE").withColumn(
                SCORES, lit(None).cast("array<double>")
            )
            self.parts.append(
                empty_df.selectExpr(
                    *keep_cols, "0 AS candidate", "0 AS resample", *pred_exprs
                )
            )
        return TuningResult(
            self.candidates,
            self.metrics,
            self.scores,
            union_all(self.parts),
            self.classes,
            dropped,
        )


def _rank(metric: str, values: str, group_cols: Sequence[str]) -> Column:
    best_first = (
        asc_nulls_last(values) if metric in LOWER_IS_BETTER else desc_nulls_last(values)
    )
    return row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            "dropped", best_first, "wflow_id", "config"
        )
    )


def _is_significantly_worse(losses: np.ndarray, alpha: float) -> np.ndarray:
    """Flag the rows of a candidates-by-resamples matrix whose mean loss is significantly above the minimum."""
    losses = losses[:, ~np.isnan(losses).any(axis=0)]
    n_candidates, n_resamples = losses.shape
    if n_resamples < 2:
        return np.zeros(n_candidates, dtype=bool)
    means = losses.mean(axis=1)
    dof = (n_candidates - 1) * (n_resamples - 1)
    residual_var = (
        (losses - means[:, None] - losses.mean(axis=0) + losses.mean()) ** 2
    ).sum() / dof
    return means - means.min() > student_t_quantile(1 - alpha, dof) * math.sqrt(
        2 * residual_var / n_resamples
    )
