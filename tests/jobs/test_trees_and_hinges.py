"""Tests for the tree pruning, forest persistence, rule extraction and knot search jobs."""

import numpy as np
import pandas as pd
import pytest
from modelframe.plans import hatching, ridership
from modelframe.workflow import FittedWorkflow
from tests.support import output


def test_tree_pruning_reports_correct_node_stats_and_optimal_subtrees(tables, tmp_path):
    result = tables.run(hatching.tree_pruning, tmp_path).set_index("node").sort_index()
    embryos_sql = "(SELECT *, IF(isfinite(age), age / 86400, NULL) AS age_days FROM frog_embryos WHERE isfinite(latency))"
    stats_sql = (
        "count(*) AS n, avg(latency) AS mean, count(*) * var_pop(latency) AS error"
    )
    expected = pd.concat(
        tables.sql(f"SELECT {stats_sql} FROM {embryos_sql} WHERE {rule}")
        for rule in result.rule
    )
    expected = expected.set_index(result.index)
    np.testing.assert_allclose(
        result[["n_rows", "mean_latency"]], expected[["n", "mean"]]
    )
    internal_nodes = result[result.alpha.notna()]
    assert len(result) > 100 and set(result.index) == {
        1,
        *2 * internal_nodes.index,
        *2 * internal_nodes.index + 1,
    }

    def find_optimal_subtree(node, penalty):
        """Return the cost and split nodes of the minimum cost-complexity subtree rooted at ``node``."""
        candidates = [(expected.error[node] / expected.error[1] + penalty, set())]
        if node in internal_nodes.index:
            (left_cost, left_splits), (right_cost, right_splits) = find_optimal_subtree(
                2 * node, penalty
            ), find_optimal_subtree(2 * node + 1, penalty)
            candidates.append(
                (left_cost + right_cost, {node, *left_splits, *right_splits})
            )
        return min(candidates, key=lambda candidate: candidate[0])

    for penalty in np.outer(
        np.unique(internal_nodes.alpha)[5::10], [0.9999, 1.0001]
    ).ravel():
        assert find_optimal_subtree(1, penalty)[1] == set(
            internal_nodes.index[internal_nodes.alpha > penalty]
        )
    best = internal_nodes.sort_values(
        ["cv_rmse", "alpha"], ascending=[True, False]
    ).iloc[0]
    splits = internal_nodes.index[internal_nodes.alpha > best.alpha]
    assert (
        set(result.index[result.kept]) == {1, *2 * splits, *2 * splits + 1}
        and internal_nodes.n_rows.min() >= 20
    )
    assert best.cv_rmse < 0.65 * np.sqrt(expected.error[1] / expected.n[1])
    assert (
        len(FittedWorkflow.load(str(tmp_path / "model")).model.rules())
        == len(splits) + 1
    )
    assert (
        output(tmp_path, "pruning_path").set_index("alpha").leaves[best.alpha]
        == len(splits) + 1
    )
