"""Tests for jobs with high-dimensional features: hashed tokens, players and embeddings."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from modelframe.plans import embeddings
from modelframe.plans.shots.preparation import PREDICTORS
from tests.support import output, pairwise_squared_distances


def test_hybrid_rebalance_balances_classes_using_approximate_nearest_neighbors(
    tables, tmp_path
):
    result = tables.run(embeddings.hybrid_rebalance, tmp_path)
    input_df = tables["embeddings"].dropna().set_index("vec_id")
    assert set(result.label.value_counts()) == {input_df.label.value_counts().max()}
    assert sorted(result.base_id[result.copy_no == 0]) == sorted(input_df.index)
    copy_stats = result.groupby(["label", "base_id"]).copy_no.agg(["max", "count"])
    assert (copy_stats["count"] == copy_stats["max"] + 1).all() and copy_stats[
        "max"
    ].groupby("label").agg(np.ptp).max() <= 1

    neighbor_ids = result.neighbor_id.fillna(result.base_id)
    base_vectors, neighbor_vectors = (
        np.vstack(input_df.embedding[ids].tolist()).astype(float)
        for ids in (result.base_id, neighbor_ids)
    )
    cross_class_penalty = np.where(
        input_df[["label"]].to_numpy() == input_df.label.to_numpy(), 0, np.inf
    )
    exact_knn_ids = input_df.index.to_numpy()[
        np.argsort(
            pairwise_squared_distances(np.vstack(input_df.embedding.tolist()))
            + cross_class_penalty
        )[:, :5]
    ]
    synthetic_df = result[result.copy_no > 0]
    assert (
        exact_knn_ids[input_df.index.get_indexer(synthetic_df.base_id)]
        == synthetic_df[["neighbor_id"]].to_numpy()
    ).any(axis=1).mean() >= 0.9

    distances = np.sqrt(
        pairwise_squared_distances(
            base_vectors
            + result[["gap"]].fillna(0).to_numpy() * (neighbor_vectors - base_vectors)
        )
    )
    row_keys = pd.MultiIndex.from_frame(result[["base_id", "copy_no"]])
    nearest_idx = row_keys.get_indexer(
        pd.MultiIndex.from_frame(result[["nearest_id", "nearest_copy_no"]])
    )
    np.testing.assert_allclose(result.distance, distances[result.index, nearest_idx])
    assert np.isclose(result.distance, distances.min(axis=1)).mean() >= 0.9
    is_tomek_link = (nearest_idx[nearest_idx] == result.index) & (
        result.label != result.label.to_numpy()[nearest_idx]
    )
    assert is_tomek_link.any() and result.kept.tolist() == (~is_tomek_link).tolist()
    assert (
        len(output(tmp_path, "training"))
        == output(tmp_path, "class_sizes").n_kept.sum()
        == result.kept.sum()
    )
