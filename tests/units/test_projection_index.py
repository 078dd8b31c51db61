"""Tests for high-dimensional approximate nearest neighbor search."""

import numpy as np
import pytest

from modelframe.functions.solvers import ConvergenceError
from modelframe.operators.projection_index import ProjectionIndex
from modelframe.steps import RebalanceVectors
from modelframe.workflow import Preprocessor
from tests.support import pairwise_squared_distances, to_pandas, to_spark


def test_estimated_recall_matches_recall_over_all_points(spark):
    rng = np.random.default_rng(8)
    points = (
        50
        + rng.normal(size=(30, 48))[rng.integers(0, 30, 3000)]
        + rng.normal(size=(3000, 48))
    )
    points[::3] = points[0]
    group = np.r_[1, 1, 2, np.zeros(2997)].astype(np.int32)
    df = to_spark(spark, group=group, point=points.tolist())
    result = ProjectionIndex(recall=0.95, leaf_rows=128, audit_rows=200).nearest(df, 5)
    distances = np.where(
        group[:, None] == group, np.sqrt(pairwise_squared_distances(points)), np.inf
    )
    kth_distances, hits = np.sort(distances)[:, 4], 0
    for row in result.table.collect():
        neighbor_distances = [neighbor.distance for neighbor in row.neighbors]
        np.testing.assert_allclose(
            neighbor_distances,
            distances[row.id, [neighbor.id for neighbor in row.neighbors]],
        )
        assert len({neighbor.id for neighbor in row.neighbors}) == min(
            5, (group == row.group).sum() - 1
        )
        hits += sum(
            distance <= kth_distances[row.id] + 1e-9 for distance in neighbor_distances
        )
    assert result.recall >= 0.95 and hits / (5 * len(points)) == pytest.approx(
        result.recall, abs=0.03
    )
    with pytest.raises(ConvergenceError):
        ProjectionIndex(leaf_rows=16, max_trees=1).nearest(df, 5)


def test_rebalancing_skips_invalid_vectors_and_singleton_classes_and_only_affects_training(
    spark,
):
    samples = [
        ("a", [0, 0]),
        ("a", [0, 1]),
        ("a", [0, 2]),
        ("a", [50, 50]),
        ("b", [9, 9]),
        ("b", [9, 10]),
    ]
    samples += [
        ("c", [50, 51]),
        ("b", [1]),
        ("b", [np.nan, 1]),
        ("b", [None, 1]),
        ("b", None),
        (None, [3, 3]),
    ]
    labels, vectors = map(list, zip(*samples))
    df = to_spark(spark, kind=labels, vector=vectors)
    preprocessor = Preprocessor(
        outcome="kind", predictors=["vector"], steps=[RebalanceVectors("id")]
    )
    fitted, train_df = preprocessor.fit_with_rows(df)
    balanced_pdf = to_pandas(train_df, "id")
    assert train_df.columns == df.columns and balanced_pdf.id.dropna().tolist() == [
        0,
        1,
        2,
        4,
        5,
    ]
    synthetic_pdf = balanced_pdf[balanced_pdf.id.isna()]
    assert synthetic_pdf.kind.tolist() == ["b", "b"] and all(
        x == 9 and 9 <= y <= 10 for x, y in synthetic_pdf.vector
    )
    assert fitted.transform(df).count() == len(samples)


def test_unclustered_points_get_exact_neighbors_with_bounded_replication(spark):
    points = np.random.default_rng(9).normal(size=(1200, 32))
    df = to_spark(
        spark, group=np.zeros(len(points), dtype=np.int32), point=points.tolist()
    )
    result = ProjectionIndex(leaf_rows=16).nearest(df, 2)
    assert result.trees == 16 and result.recall == 1
    neighbor_ids = [
        [neighbor.id for neighbor in row.neighbors]
        for row in result.table.orderBy("id").collect()
    ]
    assert (
        neighbor_ids == np.argsort(pairwise_squared_distances(points))[:, :2].tolist()
    )
