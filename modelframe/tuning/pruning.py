"""Cost-complexity pruning of decision trees, with subtree selection by resampling (Breiman et al. 1984).

A penalty alpha selects the smallest subtree that minimizes squared error (relative to the root's) plus alpha per leaf.
Trees for the full dataset and for every resample are fitted in the same passes. Two aggregations then compute per-node
errors, from which all subtree errors are derived. Classification uses the squared error of the class proportions,
i.e. Gini impurity.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelframe.models.training import REGRESSION, TrainingData
from modelframe.models.trees.fitted import SingleTree
from modelframe.models.trees.growth import Trees
from modelframe.operators.passes import to_matrix
from modelframe.operators.resamples import Resamples, Split
from modelframe.operators.split_rows import Arrays
from modelframe.runtime import create_local_df
from modelframe.workflow import FittedWorkflow, Trainer, Workflow


@dataclass(frozen=True, eq=False)
class PruningPath:
    """An unpruned tree (``grown``) and its sequence of nested subtrees.

    ``node_alpha`` holds the smallest penalty at which each node's split is pruned (NaN for leaves). ``alphas`` holds 0
    and those penalties in ascending order. For each alpha, ``leaves`` and ``training_rmse`` describe the selected
    subtree, and ``held_out_rmse`` is pooled over the resample trees pruned at the same penalty.
    """

    grown: FittedWorkflow
    node_rows: np.ndarray
    node_alpha: np.ndarray
    alphas: np.ndarray
    leaves: np.ndarray
    training_rmse: np.ndarray
    held_out_rmse: np.ndarray

    def best_alpha(self, must_prune: bool = False) -> float:
        """Return the penalty with the lowest held-out error, breaking ties in favor of the largest.

        With ``must_prune``, only consider penalties that prune at least one split, if there are any.
        """
        start_idx = int(
            must_prune and len(self.alphas) > 1 and not (self.node_alpha == 0).any()
        )
        return float(
            self.alphas[start_idx:][::-1][self.held_out_rmse[start_idx:][::-1].argmin()]
        )

    def pruned(self, alpha: float) -> FittedWorkflow:
        """Return the fitted workflow with its tree pruned at ``alpha``."""
        tree = self.grown.model
        return replace(
            self.grown,
            model=replace(
                tree, trees=tree.trees.cut(self.node_alpha > alpha).grafted([])
            ),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per subtree with its penalty, leaf count and errors."""
        rows = zip(self.alphas, self.leaves, self.training_rmse, self.held_out_rmse)
        return create_local_df(
            spark,
            rows,
            "alpha double, leaves bigint, training_rmse double, cv_rmse double",
        )

    def node_table(self, spark: SparkSession, alpha: float) -> DataFrame:
        """Return one row per node, with ``kept`` flagging the nodes that remain after pruning at ``alpha``.

        The root is node 1, and the children of node k are 2k and 2k + 1.
        """
        tree = self.grown.model
        trees = tree.trees
        rules = tree.rules(leaves_only=False)
        node_ids = np.ones(len(rules), dtype=object)
        for level in trees.inner_levels():
            node_ids[trees.left[level]], node_ids[trees.left[level] + 1] = (
                2 * node_ids[level],
                2 * node_ids[level] + 1,
            )
        errors = np.append(self.held_out_rmse, np.nan)[
            np.searchsorted(self.alphas, self.node_alpha)
        ]
        is_kept = trees.cut(self.node_alpha > alpha).reachable().tolist()
        means = tree.offset + trees.value[:, 0]
        rows = zip(
            node_ids,
            map(rules.get, range(len(rules))),
            self.node_rows,
            means,
            self.node_alpha,
            errors,
            is_kept,
        )
        schema = "node bigint, rule string, n_rows bigint, mean double, alpha double, cv_rmse double, kept boolean"
        return create_local_df(spark, rows, schema)


def pruning_path(workflow: Workflow, resamples: Resamples) -> PruningPath:
    """Fit a workflow's ``DecisionTree`` without a penalty and evaluate each pruning step on the resamples."""
    all_splits = Resamples(resamples.frame, [*resamples.splits, Split("TRUE")])
    unpruned = {0: workflow.with_settings(cost_complexity=0.0)}
    with closing(
        Trainer(unpruned, all_splits, assessment_only=False, reused=False)
    ) as trainer:
        batches = trainer.fit([(0, split) for split in range(len(all_splits))])
        models = [model for batch in batches for model in batch.values()]
        if not all(isinstance(model, SingleTree) for model in models):
            raise ValueError(
                "A pruning path needs single trees that are small enough to broadcast; raise min_n."
            )
        train_stats, cv_stats = (
            _node_errors(trainer.data, models, held_out) for held_out in (False, True)
        )
        full_fit = FittedWorkflow(
            trainer.preprocessors[-1], models[-1], trainer.data.classes
        )

    trees = [model.trees for model in models]
    node_alphas = [
        compute_pruning_alphas(tree, sse / (sse[0] or 1.0))
        for tree, (_, sse) in zip(trees, train_stats)
    ]
    alphas = np.unique(np.nan_to_num(node_alphas[-1]))
    cv_sse = sum(
        _subtree_totals(*args, sse, alphas)
        for *args, (_, sse) in zip(trees, node_alphas, cv_stats)
    )
    counts, sse = train_stats[-1]
    n_leaves, train_sse = (
        _subtree_totals(trees[-1], node_alphas[-1], values, alphas)
        for values in (counts**0, sse)
    )
    n_held_out = max(sum(node_counts[0] for node_counts, _ in cv_stats), 1)
    rmse = np.sqrt(np.maximum([train_sse / counts[0], cv_sse / n_held_out], 0))
    return PruningPath(
        full_fit,
        counts.astype(int),
        node_alphas[-1],
        alphas,
        n_leaves.astype(int),
        *rmse,
    )


def compute_pruning_alphas(tree: Trees, errors: np.ndarray) -> np.ndarray:
    """Return the smallest per-leaf penalty at which each node's split is pruned (NaN for leaves).

    ``errors`` holds each node's error if it were a leaf. A split with a higher gain per leaf than its parent cannot be
    pruned before the parent. Working bottom-up, each split is therefore merged with its highest-gain descendant groups
    as long as they raise its mean gain, and each group is pruned when the penalty reaches that mean.
    """
    alpha = np.full(len(errors), np.nan)
    merged_into = np.arange(len(errors))
    heaps_by_node = {}
    internal_nodes = [node for level in tree.inner_levels() for node in level.tolist()]
    for node in reversed(internal_nodes):
        left = int(tree.left[node])
        smaller_heap, heap = sorted(
            (heaps_by_node.pop(child, []) for child in (left, left + 1)), key=len
        )
        for group in smaller_heap:
            heapq.heappush(heap, group)
        gain = max(errors[node] - errors[left] - errors[left + 1], 0.0)
        n_splits = 1
        while heap and -heap[0][0] >= gain / n_splits:
            _, group_gain, group_size, group_root = heapq.heappop(heap)
            gain, n_splits, merged_into[group_root] = (
                gain + group_gain,
                n_splits + group_size,
                node,
            )
        alpha[node], heaps_by_node[node] = gain / n_splits, heap
        heapq.heappush(heap, (-alpha[node], gain, n_splits, node))
    for node in internal_nodes:
        alpha[node] = alpha[merged_into[node]]
    return alpha


def _subtree_totals(
    tree: Trees, node_alpha: np.ndarray, values: np.ndarray, alphas: np.ndarray
) -> np.ndarray:
    """Sum the per-node ``values`` over the leaves of the subtree selected by each penalty."""
    internal_nodes = np.flatnonzero(~np.isnan(node_alpha))
    internal_nodes = internal_nodes[
        np.argsort(-node_alpha[internal_nodes], kind="stable")
    ]
    deltas = (
        values[tree.left[internal_nodes]]
        + values[tree.left[internal_nodes] + 1]
        - values[internal_nodes]
    )
    return np.cumsum([values[0], *deltas])[
        np.searchsorted(-node_alpha[internal_nodes], -alphas)
    ]


def _node_errors(
    data: TrainingData, models: Sequence[SingleTree], held_out: bool
) -> list[tuple[np.ndarray, ...]]:
    """For each resample, return every node's row count and its sum of squared errors if it were a leaf."""
    outcome = data.outcome
    n_outputs = models[0].trees.value.shape[1]
    stat_cols = ["n", "squares", *[f"sum_{i}" for i in range(n_outputs)]]

    def sum_by_leaf(split: int, columns: Arrays) -> Iterator[pa.RecordBatch]:
        model, y = models[split], columns[outcome]
        targets = (
            [y - model.offset]
            if model.mode == REGRESSION
            else [1.0 * (y == i) for i in range(n_outputs)]
        )
        (leaf_ids,) = model.trees.leaves(
            model.encoder.encode(model.encoder.inputs(columns))
        )
        unique_leaves, inverse_idx = np.unique(leaf_ids, return_inverse=True)
        row_stats = [
            np.ones(len(leaf_ids)),
            sum(target**2 for target in targets),
            *targets,
        ]
        sums = {
            name: np.bincount(inverse_idx, values)
            for name, values in zip(stat_cols, row_stats)
        }
        yield pa.record_batch(
            {"split": np.full(len(unique_leaves), split), "leaf": unique_leaves} | sums
        )

    sums_df = data.derive(
        sum_by_leaf,
        ", ".join(["split bigint, leaf bigint", *[f"{n} double" for n in stat_cols]]),
        held_out,
    )
    leaf_stats = to_matrix(sums_df.groupBy("split", "leaf").sum(*stat_cols).toArrow())
    results = []
    for split, model in enumerate(models):
        trees = model.trees
        split_stats = leaf_stats[leaf_stats[:, 0] == split]
        totals = np.zeros((len(trees.left), len(stat_cols)))
        totals[split_stats[:, 1].astype(int)] = split_stats[:, 2:]
        for level in reversed(trees.inner_levels()):
            totals[level] = totals[trees.left[level]] + totals[trees.left[level] + 1]
        counts = totals[:, 0]
        sum_y_sq = totals[:, 1]
        sum_y = totals[:, 2:]
        results.append(
            (
                counts,
                sum_y_sq
                - ((2 * sum_y - counts[:, None] * trees.value) * trees.value).sum(
                    axis=1
                ),
            )
        )
    return results
