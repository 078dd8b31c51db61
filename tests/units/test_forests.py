"""Tests for pruning, table-backed forests and out-of-bag rows."""

import pickle
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from modelframe import models
from modelframe.models.trees.partitioned import TopTrees, _PackedEntries
from modelframe.models.trees.table import ForestTable
from modelframe.operators.resamples import Resamples, Split
from modelframe.runtime import GROUP_ROWS_KEY, MODEL_BYTES_KEY
from modelframe.tuning import pruning_path, tune
from modelframe.workflow import FittedWorkflow, Preprocessor, Workflow
from tests.support import rmse, settings, to_pandas, to_spark

REGRESSION_PREPROCESSOR = Preprocessor(outcome="y", predictors=["a", "b", "noise"])
MULTICLASS_PREPROCESSOR = Preprocessor(outcome="sector", predictors=["a", "b", "noise"])


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.integers(-6, 6, (3, 600)).astype(float)
    y = np.abs(a) + (b > 0) + rng.normal(size=600).round()
    return to_spark(
        spark,
        a=a,
        b=b,
        noise=noise,
        y=y,
        sector=np.where(y < 2, "low", np.where(y < 5, "mid", "top")),
    )


def enumerate_pruned_subtrees(trees, bins, outcome, node=0):
    """Return (sum of squared errors, split nodes) for every pruned subtree rooted at ``node``."""
    as_leaf = [(len(outcome) * outcome.var(), frozenset())]
    if trees.left[node] == node:
        return as_leaf
    right = bins[:, trees.feature[node]] > trees.threshold[node]
    children = [
        enumerate_pruned_subtrees(
            trees, bins[right == i], outcome[right == i], trees.left[node] + i
        )
        for i in (0, 1)
    ]
    return as_leaf + [
        (a + b, a_splits | b_splits | {node})
        for (a, a_splits), (b, b_splits) in product(*children)
    ]


def predict_tree(nodes, tree, bins):
    """Predict each binned row by traversing one tree in a node table."""
    tree_nodes = list(nodes[nodes.tree == tree].fillna(-1).itertuples())
    nodes_by_key = {(row.part, row.node): row for row in tree_nodes} | {
        (-1, row.trunk_node): row for row in tree_nodes
    }

    def predict_row(row, node):
        if node.left == node.node:
            return node.value
        return predict_row(
            row,
            nodes_by_key[
                node.part, node.left + int(row[node.feature] > node.threshold)
            ],
        )

    root = nodes_by_key[
        -1, min(row.trunk_node for row in tree_nodes if row.trunk_node >= 0)
    ]
    return np.array([predict_row(row, root) for row in bins])


def test_pruning_path_matches_exhaustive_subtree_search(spark, rows):
    workflow = Workflow(
        REGRESSION_PREPROCESSOR, models.DecisionTree(tree_depth=4, min_n=10)
    )
    folds = Resamples(
        rows, [Split(f"id % 3 != {fold}", f"id % 3 = {fold}") for fold in range(3)]
    )
    path = pruning_path(workflow, folds)
    pdf = to_pandas(rows, "id")
    tree = path.grown.model
    subtrees = enumerate_pruned_subtrees(
        tree.trees,
        tree.encoder.encode(pdf[["a", "b", "noise"]].to_numpy()),
        pdf.y.to_numpy(),
    )
    assert len(subtrees) > 100 and len(path.alphas) > 6
    for penalty in [*path.alphas[1:] * (1 + 1e-6), *path.alphas[1:] * (1 - 1e-6)]:
        error, splits = min(
            subtrees,
            key=lambda subtree: subtree[0] / subtrees[0][0] + penalty * len(subtree[1]),
        )
        step = np.searchsorted(path.alphas, penalty) - 1
        assert (
            splits == set(np.flatnonzero(path.node_alpha > penalty))
            and path.leaves[step] == len(splits) + 1
        )
        assert path.training_rmse[step] == pytest.approx(np.sqrt(error / len(pdf)))

    # Partitioned pruning, which is used for very large trees, must give the same result.
    penalty = path.alphas[-4] * (1 + 1e-5)
    penalized = workflow.with_settings(cost_complexity=penalty)
    with settings(spark, {GROUP_ROWS_KEY: "100"}):
        held_out = to_pandas(tune(penalized, folds, ()).predictions)
        fits = [penalized.fit(rows), penalized.with_settings(as_table=True).fit(rows)]
    assert rmse(held_out.y, held_out.pred) == pytest.approx(path.held_out_rmse[-4])
    assert (
        fits[1].model.nodes.count()
        == len(fits[0].model.trees.left)
        == 2 * path.leaves[-4] - 1
    )
    expected = to_pandas(path.pruned(penalty).transform(rows), "id").pred
    for fitted in fits:
        np.testing.assert_allclose(
            to_pandas(fitted.transform(rows), "id").pred, expected
        )


def test_pruning_keeps_low_gain_split_with_high_gain_children(spark):
    a, b, noise = np.random.default_rng(4).integers(0, 2, (3, 2000))
    df = to_spark(spark, a=a, b=b, noise=noise, y=(a ^ b) + 0.001 * noise)
    preprocessor = replace(REGRESSION_PREPROCESSOR, predictors=["a", "b"])
    trees = (
        Workflow(preprocessor, models.DecisionTree(cost_complexity=0.1))
        .fit(df)
        .model.trees
    )
    assert len(trees.left) == 7 and trees.gain[0] < 0.01 * trees.gain.sum()


def test_root_with_fewer_than_min_n_rows_is_not_split(rows):
    assert (
        len(
            Workflow(REGRESSION_PREPROCESSOR, models.DecisionTree(min_n=20))
            .fit(rows.where("id < 19"))
            .model.trees.left
        )
        == 1
    )


@pytest.mark.parametrize(
    ("roles", "depth"), [(REGRESSION_PREPROCESSOR, 30), (MULTICLASS_PREPROCESSOR, 3)]
)
def test_table_backed_forest_matches_collected_forest(
    spark, rows, tmp_path, monkeypatch, roles, depth
):
    workflow = Workflow(roles, models.RandomForest(trees=30, tree_depth=depth))
    collected = workflow.fit(rows.where("id < 500"))
    monkeypatch.delattr(TopTrees, "whole_trees")
    monkeypatch.setattr("modelframe.models.trees.table._TRUNK_NODES_AT_ONCE", 16)
    with settings(spark, {MODEL_BYTES_KEY: "0", GROUP_ROWS_KEY: "200"}):
        workflow.fit(rows.where("id < 500")).save(str(tmp_path / "forest"))
    loaded = FittedWorkflow.load(str(tmp_path / "forest"))
    assert isinstance(loaded.model, ForestTable) and loaded.model.nodes.count() == len(
        collected.model.trees.left
    )
    actual, expected = (
        to_pandas(fit.transform(rows), "id") for fit in (loaded, collected)
    )
    np.testing.assert_allclose(
        *(pdf.filter(regex="^pred$|^prob_") for pdf in (actual, expected)), atol=1e-9
    )
    np.testing.assert_allclose(
        *(
            to_pandas(fit.model.gain_importance(spark)).gain
            for fit in (loaded, collected)
        )
    )


def test_collected_forest_saves_large_arrays_as_tables(rows, tmp_path, monkeypatch):
    monkeypatch.setattr("modelframe.sources.model_store._MOST_INLINE_BYTES", 1000)
    monkeypatch.setattr("modelframe.sources.model_store._PIECE_BYTES", 5000)
    fitted = Workflow(REGRESSION_PREPROCESSOR, models.RandomForest(trees=20)).fit(rows)
    fitted.save(str(tmp_path / "forest"))
    assert (
        sum(path.stat().st_size for path in (tmp_path / "forest" / "state").iterdir())
        < 20_000
    )
    values = FittedWorkflow.load(str(tmp_path / "forest")).model.trees.value
    assert values.nbytes > 20_000 and np.array_equal(values, fitted.model.trees.value)


def test_packed_entries_round_trip_and_serialize_compactly():
    rng = np.random.default_rng(5)
    bins = np.zeros((2000, 3), dtype=np.uint8)
    tree, cell = np.nonzero(rng.random((10, len(bins))) < 0.6)
    totals = np.array([rng.integers(1, 300, len(cell)), rng.normal(size=len(cell))])
    packed = _PackedEntries.of(cell, tree, totals, len(bins))
    for actual, expected in zip(packed.entries(bins, 7), (3 * cell + 7, tree, totals)):
        np.testing.assert_array_equal(actual, expected)
    assert len(pickle.dumps(packed)) < 12 * len(cell)


def test_forest_shuffles_cells_in_bounded_waves_without_changing_predictions(
    rows, monkeypatch
):
    workflow = Workflow(REGRESSION_PREPROCESSOR, models.RandomForest(trees=60))
    resamples = Resamples(rows, [Split("id < 400", "TRUE")])
    expected = to_pandas(tune(workflow, resamples, (), ["id"]).predictions, "id")
    waves = []
    original = TopTrees.held_out_sums
    monkeypatch.setattr("modelframe.models.trees.forest._WAVE_ENTRIES_PER_CORE", 1)
    monkeypatch.setattr(
        TopTrees,
        "held_out_sums",
        lambda wave, owners: waves.append(wave) or original(wave, owners),
    )
    np.testing.assert_allclose(
        to_pandas(tune(workflow, resamples, (), ["id"]).predictions, "id").pred,
        expected.pred,
    )
    assert [list(wave.trees) for wave in waves] == [[0], [1], [2]]
