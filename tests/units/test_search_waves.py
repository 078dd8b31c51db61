"""Tests for batched ROC AUC evaluation of tuning candidates."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from modelframe.models import LogisticRegression, RandomForest
from modelframe.operators.metrics import probability_metrics
from modelframe.operators.resamples import Resamples, Split
from modelframe.runtime import leaving_no_files, get_shared_dir
from modelframe.tuning import search, tune
from modelframe.workflow import Preprocessor, Workflow, batch_by_size
from tests.support import assert_same_rows, to_pandas, to_spark


def test_batches_respect_size_limit_unless_single_item_exceeds_it():
    assert batch_by_size([2, 3, 1, 9, 0, 5], 5) == [[0, 1], [2], [3], [4, 5]]
    assert batch_by_size([], 5) == []


def test_evaluation_batches_are_bounded_and_preserve_scores_and_predictions(
    spark, monkeypatch
):
    a, b, noise = np.random.default_rng(3).normal(size=(3, 300))
    df = to_spark(spark, a=a, b=b, high=a - b + noise > 0)
    folds = Resamples(
        df, [Split(f"id % 2 != {fold}", f"id % 2 = {fold}") for fold in range(2)]
    )
    preprocessor = Preprocessor(outcome="high", event="true", predictors=["a", "b"])
    learners = [
        RandomForest(trees=2),
        RandomForest(trees=3, min_n=20),
        LogisticRegression(),
    ]
    workflows = {
        str(i): Workflow(preprocessor, learner) for i, learner in enumerate(learners)
    }
    expected = tune(workflows, folds, ["roc_auc", "accuracy"], ["id"])

    batch_sizes = []
    evaluate = search.evaluate_predictions
    monkeypatch.setattr(
        search, "_SORTED_ROWS_PER_CORE", 500 / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        search,
        "evaluate_predictions",
        lambda *args: batch_sizes.append(args[0].count()) or evaluate(*args),
    )
    actual = tune(workflows, folds, ["roc_auc", "accuracy"], ["id"])
    assert batch_sizes == [450, 450]
    assert sorted(actual.scores) == [
        pytest.approx(score) for score in sorted(expected.scores)
    ]
    assert_same_rows(to_pandas(actual.predictions), to_pandas(expected.predictions))


def test_roc_auc_temp_files_are_removed_from_shared_dir(spark):
    df = to_spark(spark, truth=["no", "yes", "no", "yes"], chance=[0.1, 0.4, 0.4, 0.9])
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.rglob("*"))
    with leaving_no_files(spark):
        (auc,) = probability_metrics(
            df, "truth", {"yes": "chance"}, ["roc_auc"]
        ).collect()
        assert set(shared_dir.rglob("*")) - existing_paths
    assert auc.estimate == 0.875 and not set(shared_dir.rglob("*")) - existing_paths
