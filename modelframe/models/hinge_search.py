"""Hinge regression by forward selection (MARS, Friedman 1991), with every observed value as a candidate knot.

Each round adds the mirrored hinge pair, alone or multiplied by an earlier hinge, that reduces the error most. Given the
linear term that the pair spans, either hinge determines the other, so a knot is scored using the hinge that points away
from its column's mean. That hinge is zero on all rows closer to the mean, and its cross-products with the model can be
computed from cumulative sums over the rows further out.

The rows are therefore stored once per column, sorted from both ends inward, in range partitions called slices. Each
round takes three passes: one to aggregate each slice, one to score every knot from those totals and the cumulative sums
within its slice, and one to refit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from modelframe.functions.solvers import independent_column_mask
from modelframe.models.design import Design
from modelframe.models.hinge import (
    Hinge,
    HingeModel,
    Term,
    pruned_hinge_model,
    term_moments,
    term_values,
)
from modelframe.models.training import (
    REGRESSION,
    Learner,
    Request,
    TrainingData,
    StatisticTask,
)
from modelframe.operators.moments import Moments
from modelframe.operators.passes import (
    BLOCK_ROWS,
    matrix_to_list_array,
    list_array_to_matrix,
    iter_indices_by_label,
    choose_task_count,
    aggregate_rows,
)
from modelframe.operators.split_rows import Arrays
from modelframe.runtime import run_concurrently, materialize, create_local_df

_MAX_SLICES = 4096
_MIN_UNEXPLAINED_FRACTION = 1e-9


class SearchRound(NamedTuple):
    """The hinge pair added in a round, the round and sign of its parent term, and the resulting RSS."""

    column: int
    knot: float
    parent_round: int | None
    parent_sign: int | None
    rss: float


@dataclass(frozen=True, eq=False)
class HingeSearchModel(HingeModel):
    """A pruned hinge model with its full search history in ``rounds``."""

    rounds: Sequence[SearchRound] = ()

    def round_table(self, spark: SparkSession) -> DataFrame:
        names = self.encoder.terms
        rows = [
            (round_no, names[result.column], *result[1:])
            for round_no, result in enumerate(self.rounds, 1)
        ]
        schema = "round_no int, variable string, knot double, parent_round int, parent_sign int, rss double"
        return create_local_df(spark, rows, schema)


@dataclass(frozen=True)
class HingeSearch(Learner):
    """Forward selection of up to ``rounds`` hinge pairs, pruned by generalized cross-validation.

    ``prod_degree`` limits the interaction degree. The search stops early after a round that explains less than
    ``least_gain`` of the total sum of squares. It finds knots and interactions that ``HingeRegression`` misses, at the
    cost of one sorted copy of the rows per column.
    """

    prod_degree: int = 2
    rounds: int = 10
    least_gain: float = 1e-3
    modes: ClassVar[frozenset[str]] = frozenset({REGRESSION})
    needs_rows: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.prod_degree not in (1, 2):
            raise ValueError("prod_degree must be 1 or 2.")

    @classmethod
    def fit_all(
        cls, data: TrainingData, requests: Sequence[Request]
    ) -> list[HingeSearchModel]:
        designs = data.designs(requests)
        problems = zip(requests, designs, data.moments(requests, designs))
        searches = [
            partial(request.learner._search, data, request.split, *args)
            for request, *args in problems
        ]
        return run_concurrently(data.frame.sparkSession, searches)

    def _search(
        self, data: TrainingData, split: int, design: Design, moments: Moments
    ) -> HingeSearchModel:
        fit = _LeastSquaresFit.of([], moments.take([-1]))
        rounds = []
        parents = {(): (None, None)}
        total_ss = fit.rss
        slices_df = _build_sorted_slices(data, split, design, moments)
        while (
            total_ss
            and len(rounds) < self.rounds
            and (best := _find_best_hinge_pair(slices_df, fit, list(parents)))
        ):
            parent, column, knot = best
            pair = {sign: (*parent, Hinge(column, knot, sign)) for sign in (1, -1)}
            terms = [*fit.terms, *pair.values()]
            new_fit = _LeastSquaresFit.of(
                terms,
                data.total(term_moments, {0: StatisticTask(split, design, terms)})[0],
            )
            gain = (fit.rss - new_fit.rss) / total_ss
            if not rounds and gain < 1e-12:
                break
            fit = new_fit
            rounds.append(SearchRound(column, knot, *parents[parent], fit.rss))
            if gain < self.least_gain:
                break
            parents |= {
                term: (len(rounds), sign)
                for sign, term in pair.items()
                if len(term) < self.prod_degree
            }
        model = pruned_hinge_model(
            design, fit.terms, fit.moments, fit.kept.tolist(), self.prod_degree
        )
        return HingeSearchModel(**vars(model), rounds=rounds)


class _LeastSquaresFit(NamedTuple):
    """A least-squares fit of the linearly independent (``kept``) terms. ``whiten`` orthonormalizes them once centered."""

    terms: Sequence[Term]
    moments: Moments
    kept: np.ndarray
    whiten: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[Term], moments: Moments) -> _LeastSquaresFit:
        kept = np.flatnonzero(
            independent_column_mask(
                moments.scatter[:-1, :-1], _MIN_UNEXPLAINED_FRACTION
            )
        )
        return cls(
            terms,
            moments,
            kept,
            np.linalg.inv(np.linalg.cholesky(moments.take(kept).scatter)),
        )

    @property
    def effects(self) -> np.ndarray:
        return self.whiten @ self.moments.scatter[self.kept, -1]

    @property
    def rss(self) -> float:
        return max(
            float(self.moments.scatter[-1, -1] - self.effects @ self.effects), 0.0
        )

    def directions(self, matrix: np.ndarray, outcome: np.ndarray) -> np.ndarray:
        """Return one row per orthonormal basis vector of the model, followed by a row of residuals."""
        mean = self.moments.mean
        basis = self.whiten @ (
            term_values(matrix, [self.terms[i] for i in self.kept])
            - mean[self.kept, None]
        )
        constant = np.full(len(outcome), self.moments.count**-0.5)
        return np.vstack([constant, basis, outcome - mean[-1] - self.effects @ basis])


class _LaneSegment(NamedTuple):
    """Consecutive distinct values of a lane and their contributions to the cumulative sums for one parent term.

    With p as the parent term and g as the fit's ``directions``, the rows of ``amounts`` are ``p * g`` and
    ``p^2 * depth``, then both multiplied by ``depth``, and finally ``p^2``.
    """

    key: tuple[int, int, int]
    values: np.ndarray
    depth: np.ndarray
    amounts: np.ndarray


def _build_sorted_slices(
    data: TrainingData, split: int, design: Design, moments: Moments
) -> DataFrame:
    """Replicate the rows for each non-constant column, then range-partition and sort them by ``lane`` and ``depth``.

    ``lane`` is twice the column index, plus 1 for values above the column's mean. ``depth`` is the negated standardized
    distance from that mean.
    """
    outcome = data.outcome
    mean = moments.mean
    scale = moments.scale()
    nonconstant_columns = np.flatnonzero(moments.deviation()[:-1] > 0)

    def replicate_rows(block_split: int, arrays: Arrays) -> Iterator[pa.RecordBatch]:
        if block_split == split:
            rows = np.column_stack(
                [design.encode(design.inputs(arrays)), arrays[outcome]]
            )
            rows = rows[~np.isnan(rows).any(axis=1)]
            for column in nonconstant_columns:
                z_score = (rows[:, column] - mean[column]) / scale[column]
                yield pa.record_batch(
                    {
                        "lane": 2 * column + (z_score > 0),
                        "depth": -abs(z_score),
                        "row": matrix_to_list_array(rows),
                    }
                )

    # Break ties by input partition to avoid skew: even a very frequent value is spread over several slices.
    sort_keys = ["lane", "depth", "origin", "row"]
    n_slices = min(
        choose_task_count(
            data.frame.sparkSession, moments.count * len(nonconstant_columns)
        ),
        _MAX_SLICES,
    )
    replicated_df = data.derive(
        replicate_rows, "lane bigint, depth double, row array<double>"
    )
    partitioned_df = replicated_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(n_slices, *sort_keys)
    return materialize(
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumn("slice", spark_partition_id())
        .drop("origin")
    )


def _runs(
    rows: pa.Table | pa.RecordBatch, fit: _LeastSquaresFit, parents: Sequence[Term]
) -> Iterator[_LaneSegment]:
    """Yield the lane segments of one slice, keyed by lane, parent index and slice."""
    for lane, indices in iter_indices_by_label(rows["lane"].to_numpy(), BLOCK_ROWS):
        matrix = list_array_to_matrix(rows["row"].take(indices))
        depth = rows["depth"].take(indices).to_numpy()
        directions = fit.directions(matrix, matrix[:, -1])
        values = matrix[:, lane // 2]
        # Rows with equal values share a candidate knot, so aggregate them before scoring it.
        group_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        values = values[group_starts]
        depth = depth[group_starts]
        for parent_index, parent in enumerate(parents):
            if all(hinge.column != lane // 2 for hinge in parent):
                weight = (
                    term_values(matrix, [parent])[0]
                    if parent
                    else np.ones(len(indices))
                )
                weight_ss = np.add.reduceat(weight**2, group_starts)
                base_sums = np.vstack(
                    [
                        np.add.reduceat(weight * directions, group_starts, axis=1),
                        weight_ss * depth,
                    ]
                )
                key = lane, parent_index, rows["slice"][0].as_py()
                yield _LaneSegment(
                    key,
                    values,
                    depth,
                    np.vstack([base_sums, base_sums * depth, weight_ss]),
                )


def _find_best_hinge_pair(
    slices_df: DataFrame, fit: _LeastSquaresFit, parents: Sequence[Term]
) -> tuple[Term, int, float] | None:
    """Return the parent, column and knot of the highest-gain pair. Near ties go to the first in that sort order."""
    totals = aggregate_rows(
        slices_df,
        lambda rows: (
            (seg.key, seg.amounts.sum(1)) for seg in _runs(rows, fit, parents)
        ),
    )
    prefix_sums, lane_totals = {}, defaultdict(float)
    for key in sorted(totals):
        prefix_sums[key] = lane_totals[key[:2]] + 0 * totals[key]
        lane_totals[key[:2]] = prefix_sums[key] + totals[key]
    linear = defaultdict(float)
    for (lane, parent_index), total in lane_totals.items():
        *direction_products, linear_ss = np.split(total[:-1], 2)[1]
        linear[lane // 2, parent_index] += np.array(
            [*(np.array(direction_products) * (-1) ** lane), linear_ss]
        )
    score_partition = partial(
        _score_knots, fit=fit, parents=parents, before=prefix_sums, linear=dict(linear)
    )
    candidates_df = slices_df.mapInArrow(
        score_partition, "gain double, parent bigint, column bigint, knot double"
    )
    best = candidates_df.orderBy(
        col("gain").cast("float").desc(), "parent", "column", "knot"
    ).first()
    return best and (parents[best["parent"]], best["column"], best["knot"])


def _score_knots(
    batches: Iterable[pa.RecordBatch],
    fit: _LeastSquaresFit,
    parents: Sequence[Term],
    before: Mapping,
    linear: Mapping,
) -> Iterator[pa.RecordBatch]:
    """Yield the best knot of each segment in a slice. ``before`` holds the prefix sums over the preceding slices."""
    running_totals = dict(before)
    for segment in (
        segment for batch in batches for segment in _runs(batch, fit, parents)
    ):
        lane, parent_index, _ = segment.key
        cumulative_sums = running_totals[segment.key][:, None] + np.cumsum(
            segment.amounts, axis=1
        )
        running_totals[segment.key] = cumulative_sums[:, -1].copy()
        gains = _hinge_pair_gains(
            segment.depth,
            cumulative_sums,
            linear[lane // 2, parent_index],
            (-1) ** lane,
        )
        best = {
            "gain": gains.max(),
            "parent": parent_index,
            "column": lane // 2,
            "knot": segment.values[gains.argmax()],
        }
        yield pa.RecordBatch.from_pylist([best])


def _hinge_pair_gains(
    depth: np.ndarray, cumulative_sums: np.ndarray, linear: np.ndarray, sign: int
) -> np.ndarray:
    """Return the RSS reduction for each candidate knot from adding the linear term and then the outward hinge.

    ``linear`` holds the linear term's dot products with the basis, the residual and itself.
    """
    base_sums, depth_sums = np.split(cumulative_sums[:-1], 2)
    hinge_products = depth * base_sums - depth_sums
    dot_basis = hinge_products[:-2]
    dot_residual = hinge_products[-2]
    dot_linear = sign * hinge_products[-1]
    hinge_ss = (
        depth**2 * cumulative_sums[-1] - 2 * depth * base_sums[-1] + depth_sums[-1]
    )
    hinge_orth_ss = hinge_ss - (dot_basis**2).sum(axis=0)
    linear_gain = 0.0
    if (
        linear_orth_ss := linear[-1] - linear[:-2] @ linear[:-2]
    ) > _MIN_UNEXPLAINED_FRACTION * linear[-1]:
        orth_dot_linear = dot_linear - linear[:-2] @ dot_basis
        linear_gain = linear[-2] ** 2 / linear_orth_ss
        hinge_orth_ss = hinge_orth_ss - orth_dot_linear**2 / linear_orth_ss
        dot_residual = dot_residual - orth_dot_linear * linear[-2] / linear_orth_ss
    # The second term of the threshold allows for rounding error in hinge_ss.
    is_independent = (
        hinge_orth_ss > _MIN_UNEXPLAINED_FRACTION * hinge_ss + 1e-12 * depth_sums[-1]
    )
    return linear_gain + dot_residual**2 / np.where(
        is_independent, hinge_orth_ss, np.inf
    )
