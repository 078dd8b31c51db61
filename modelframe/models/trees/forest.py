"""Decision tree, bagged tree and random forest learners."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelframe.functions.randomness import splitmix64
from modelframe.models.base import Model
from modelframe.models.training import (
    BINARY,
    MULTICLASS,
    REGRESSION,
    Learner,
    Request,
    TrainingData,
    group_indices_by_key,
)
from modelframe.models.trees.bagging import Bagging
from modelframe.models.trees.cells import Cells, CellTable
from modelframe.models.trees.fitted import CellScores, SingleTree, TreeEnsemble
from modelframe.models.trees.growth import NodeEntries, TreeGrower, GrowthLimits, Trees
from modelframe.models.trees.partitioned import ModelSlice, TopTrees
from modelframe.models.trees.table import ForestTable
from modelframe.operators.joins import SizedTable
from modelframe.runtime import (
    GROUP_ROWS_KEY,
    MODEL_BYTES_KEY,
    releasing_tables,
    get_size_limit,
    materialize_compressed,
    union_all,
)

_BATCH_BYTES = 1 << 29
_BYTES_PER_NODE = 32
_TREES_PER_BATCH = 25
_SLOTS_PER_PASS = 1 << 23
_WAVE_ENTRIES_PER_CORE = 1 << 23
_FIRST_WAVE_ENTRIES = 1 << 22


class TreeLearner(Learner):
    """Base class for tree learners. ``bins`` is the number of quantile bins per numeric predictor."""

    trees: int
    min_n: int
    tree_depth: int
    bins: int
    key: str | None = None

    @classmethod
    def batch_size(cls, data: TrainingData, requests: Sequence[Request]) -> int:
        if data.assessment_only:
            return len(requests)
        max_leaves = max(
            learner.trees
            * min(
                2**learner.tree_depth,
                data.outcome_moments(split).count // max(learner.min_n // 2, 1) + 1,
            )
            for split, _, learner in requests
        )
        return max(_BATCH_BYTES // (2 * _BYTES_PER_NODE * max_leaves), 1)


@dataclass(frozen=True, eq=False)
class _TreeBatch:
    """A batch of trees from one forest. ``price`` is the cost-complexity penalty per split, used for pruning."""

    forest: int
    source: int
    numbers: range
    widths: np.ndarray
    mtry: int
    limits: GrowthLimits
    price: float
    bagging: Bagging | None
    seed: int

    def parts(self) -> Iterator[_TreeBatch]:
        return (
            replace(self, numbers=self.numbers[start:][:_TREES_PER_BATCH])
            for start in self.numbers[::_TREES_PER_BATCH]
        )

    def growth(self) -> TreeGrower:
        limits = GrowthLimits(
            *(np.full(len(self.numbers), limit) for limit in self.limits)
        )
        return TreeGrower(
            self.widths,
            self.mtry,
            limits,
            splitmix64(np.array(self.numbers), self.seed),
        )

    def entries(self, cells: Cells) -> NodeEntries:
        """Return the root node entries for the cells in each tree's sample."""
        totals = cells.totals[:, None, : cells.n_fitted]
        if self.bagging is not None:
            rows = cells.rows
            sample_counts = self.bagging.draws(
                np.array(self.numbers), rows.keys, rows.copies
            )
            totals = np.add.reduceat(
                sample_counts * rows.totals[:, None], rows.firsts, axis=2
            )
        sampled_indices = np.flatnonzero(totals[0] > 0)
        tree, cell = np.divmod(sampled_indices, max(cells.n_fitted, 1))
        return NodeEntries(
            cell * len(self.widths),
            tree,
            totals.reshape(len(totals), -1).take(sampled_indices, axis=1),
        )


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Averages trees grown on bootstrap samples, with each split chosen among ``mtry`` random predictors.

    ``mtry`` defaults to the square root of the predictor count. A node needs ``min_n`` rows to be split. Each tree is
    then pruned to the smallest subtree that minimizes its squared error or Gini impurity, as a share of the outcome's
    total, plus ``cost_complexity`` per leaf. A weak split is therefore kept if it leads to strong ones.

    Tuning never collects the trees to the driver. A retained forest grows with the row count, so it is collected only
    if its measured size is small enough to broadcast. Otherwise it stays distributed as a ``ForestTable``, as it always
    does when ``as_table`` or ``key`` is set. ``key`` names a unique column by which rows are sampled, so that
    ``out_of_bag`` can identify the trees that were not trained on a row.
    """

    trees: int = 500
    mtry: int | None = None
    min_n: int = 5
    tree_depth: int = 30
    cost_complexity: float = 0.0
    bins: int = 32
    seed: int = 0
    as_table: bool = False
    key: str | None = None
    modes: ClassVar[frozenset[str]] = frozenset({REGRESSION, BINARY, MULTICLASS})
    bootstrap: ClassVar[bool] = True

    @classmethod
    def fit_all(cls, data: TrainingData, requests: Sequence[Request]) -> list[Model]:
        table = CellTable.of(data, requests)
        forests = [
            request.learner._stand(table, request, index)
            for index, request in enumerate(requests)
        ]
        binnings = [table.binnings[forest.source] for forest in forests]
        offsets = [table.center(request.split) for request in requests]
        if data.assessment_only:
            batches, batch_slices = zip(*_plan_shared_batches(forests))
            with releasing_tables(table.spark) as retain:
                wave_dfs = [
                    materialize_compressed(
                        _aggregate_cell_sums(wave.held_out_sums(batch_slices))
                    )
                    for wave in _waves(table, batches)
                ]
                sums = SizedTable.of(_aggregate_cell_sums(union_all(wave_dfs)), retain)
            return [
                CellScores(
                    binnings[index],
                    sums,
                    index,
                    data.mode,
                    offsets[index],
                    request.learner.trees,
                )
                for index, request in enumerate(requests)
            ]
        batches = [batch for forest in forests for batch in forest.parts()]
        batch_ids_by_forest = group_indices_by_key(batch.forest for batch in batches)
        tree_numbers = {
            batch_id: np.array(batch.numbers) for batch_id, batch in enumerate(batches)
        }
        requires_table = any(
            request.learner.as_table or request.learner.key for request in requests
        )
        remaining_bytes = (
            -1 if requires_table else get_size_limit(table.spark, MODEL_BYTES_KEY)
        )
        # Stored subtrees use more disk than their node table rows, so keep them only while within the model size limit.
        subtrees_by_wave, wave_dfs, top_tree_sizes = {}, [], {}
        for wave in _waves(table, batches, start_small=not requires_table):
            if remaining_bytes < 0:
                wave_dfs.append(
                    materialize_compressed(wave.node_table(None, tree_numbers))
                )
            else:
                subtrees_by_wave[wave] = wave.stored_branches()
                remaining_bytes -= subtrees_by_wave[
                    wave
                ].n_bytes + _BYTES_PER_NODE * sum(
                    len(top_tree.left) for top_tree in wave.trees.values()
                )
            top_tree_sizes |= {
                batch_id: len(top_tree.left)
                for batch_id, top_tree in wave.trees.items()
            }
        if remaining_bytes >= 0:
            trees_by_batch = {
                batch_id: trees
                for wave, subtrees in subtrees_by_wave.items()
                for batch_id, trees in wave.whole_trees(subtrees).items()
            }
            model_class = TreeEnsemble if cls.bootstrap else SingleTree
            return [
                model_class(
                    binnings[forest],
                    Trees.joined(
                        [trees_by_batch.pop(batch_id) for batch_id in batch_ids]
                    ),
                    offsets[forest],
                    data.mode,
                )
                for forest, batch_ids in batch_ids_by_forest.items()
            ]
        if subtrees_by_wave:
            wave_dfs.append(
                materialize_compressed(
                    union_all(
                        wave.node_table(subtrees, tree_numbers)
                        for wave, subtrees in subtrees_by_wave.items()
                    )
                )
            )
        nodes_df = union_all(wave_dfs)
        return [
            ForestTable(
                binnings[forest],
                nodes_df.filter(col("trunk").between(batch_ids[0], batch_ids[-1])),
                {batch_id: top_tree_sizes[batch_id] for batch_id in batch_ids},
                len(forests[forest].numbers),
                offsets[forest],
                data.mode,
                forests[forest].bagging,
            )
            for forest, batch_ids in batch_ids_by_forest.items()
        ]

    def _predictors_per_split(self, n_predictors: int) -> int:
        return self.mtry or max(math.isqrt(n_predictors), 1)

    def _leaf_rows(self) -> int:
        return 1

    def _stand(
        self, table: CellTable, request: Request, forest_index: int
    ) -> _TreeBatch:
        source = table.source_of(request)
        mode = table.data.mode
        scatter = np.diag(table.data.outcome_moments(request.split).scatter)
        total_error = scatter.sum() if mode == MULTICLASS else scatter[0]
        limits = GrowthLimits(self.tree_depth, self.min_n, self._leaf_rows(), 0.0, 0)
        widths = table.binnings[source].widths
        mtry = self._predictors_per_split(len(widths))
        bagging = (
            Bagging(self.seed, table.least_keys[source], self.key)
            if self.bootstrap
            else None
        )
        split_penalty = self.cost_complexity * total_error
        return _TreeBatch(
            forest_index,
            source,
            range(self.trees),
            widths,
            mtry,
            limits,
            split_penalty,
            bagging,
            self.seed,
        )


@dataclass(frozen=True)
class BaggedTrees(RandomForest):
    """Bootstrap trees that consider every predictor at each split. A leaf has at least a third of ``min_n`` rows."""

    trees: int = 25
    mtry: None = field(default=None, init=False, repr=False)
    min_n: int = 2

    def _predictors_per_split(self, n_predictors: int) -> int:
        return n_predictors

    def _leaf_rows(self) -> int:
        return max(round(self.min_n / 3), 1)


@dataclass(frozen=True)
class DecisionTree(BaggedTrees):
    """A single tree fitted on all rows. Each leaf predicts the mean outcome, or the class proportions, of its rows."""

    trees: int = field(default=1, init=False, repr=False)
    min_n: int = 20
    cost_complexity: float = 0.01
    bootstrap: ClassVar[bool] = False


def _plan_shared_batches(
    forests: Sequence[_TreeBatch],
) -> Iterator[tuple[_TreeBatch, tuple[int, list[ModelSlice]]]]:
    """Yield batches covering all the forests' trees, each with its source and the slice of it that each forest uses.

    A tree's number determines its sample and its nodes' candidate predictors. Unpruned forests that differ only in
    tree count and ``min_n`` therefore share the same trees, truncated at different nodes, and each is grown once.
    """

    def get_sharing_key(forest: _TreeBatch) -> tuple:
        sampling_key = (
            forest.source,
            min(forest.mtry, len(forest.widths)),
            forest.bagging,
            forest.seed,
        )
        return (
            (forest.forest,)
            if forest.price
            else (*sampling_key, forest.limits._replace(split_size=0))
        )

    for indices in group_indices_by_key(map(get_sharing_key, forests)).values():
        group = [forests[index] for index in indices]
        for batch in max(group, key=lambda forest: len(forest.numbers)).parts():
            slices = [
                ModelSlice(
                    member.forest,
                    len(member.numbers) - batch.numbers[0],
                    member.limits.split_size,
                )
                for member in group
            ]
            slices = [model_slice for model_slice in slices if model_slice.n_trees > 0]
            limits = batch.limits._replace(
                split_size=min(model_slice.split_size for model_slice in slices)
            )
            yield replace(batch, limits=limits), (batch.source, slices)


def _waves(
    table: CellTable, stands: Sequence[_TreeBatch], start_small: bool = False
) -> Iterator[TopTrees]:
    """Grow the top levels of the tree batches in waves, sized to bound per-pass histograms and shuffle volume.

    A cell is shuffled once per tree, so each wave's shuffle files must be released before the next wave begins.
    With ``start_small``, the wave size starts small and doubles until it reaches the limit.
    """
    max_rows = max(
        table.data.outcome_moments(split).count for split, _ in table.data.sources
    )
    open_nodes = max_rows // get_size_limit(table.spark, GROUP_ROWS_KEY) + 1
    slots_per_batch = max(
        min(open_nodes, 2**batch.limits.depth)
        * int(batch.widths.sum())
        * len(batch.numbers)
        for batch in stands
    )
    entries_per_batch = max(
        table.counts[batch.source][1] * len(batch.numbers) for batch in stands
    )
    max_entries = _WAVE_ENTRIES_PER_CORE * table.spark.sparkContext.defaultParallelism
    max_wave_size = max(
        min(_SLOTS_PER_PASS // slots_per_batch, max_entries // entries_per_batch), 1
    )
    pending = enumerate(stands)
    wave_size = (
        max(_FIRST_WAVE_ENTRIES // entries_per_batch, 1)
        if start_small
        else max_wave_size
    )
    while wave := dict(islice(pending, min(wave_size, max_wave_size))):
        wave_size = 2 * len(wave)
        blocks = table.blocks.labeled(batch.source for batch in wave.values())
        growers = {batch_id: batch.growth() for batch_id, batch in wave.items()}
        split_penalties = {
            batch_id: batch.price for batch_id, batch in wave.items() if batch.price
        }
        n_cells = {
            batch_id: table.counts[batch.source][0] for batch_id, batch in wave.items()
        }
        yield TopTrees(
            growers, blocks, partial(_at_roots, wave), split_penalties, n_cells=n_cells
        )


def _at_roots(
    stands: dict[int, _TreeBatch], at: int, cells: Cells
) -> tuple[Cells, NodeEntries] | None:
    return (
        (cells, stands[at].entries(cells))
        if stands[at].source == cells.source
        else None
    )


def _aggregate_cell_sums(sums_df: DataFrame) -> DataFrame:
    """Aggregate to one row per model and cell, sorted within partitions for better compression."""
    group_keys = sums_df.columns[:2]
    sum_exprs = [F.sum(name).alias(name) for name in sums_df.columns[2:]]
    return (
        sums_df.groupBy(*group_keys).agg(*sum_exprs).sortWithinPartitions(*group_keys)
    )
