"""Tests for tree sharing between random forest candidates during tuning."""

import numpy as np

from modelframe.models import RandomForest
from modelframe.models.trees.partitioned import TopTrees
from modelframe.operators.resamples import Resamples, Split
from modelframe.tuning import tune
from modelframe.workflow import Preprocessor, Workflow, fit_workflows
from tests.support import to_pandas, to_spark

FORESTS = [
    RandomForest(trees=27, mtry=1, min_n=60),
    RandomForest(trees=9, mtry=1, min_n=2),
    RandomForest(trees=26, mtry=1, min_n=12),
    RandomForest(trees=3, mtry=1, min_n=1000),
    RandomForest(trees=4, mtry=2, min_n=12),
    RandomForest(trees=5, mtry=1, min_n=12, cost_complexity=0.01),
]


def test_shared_trees_are_grown_once_and_predictions_match_standalone_forests(
    spark, monkeypatch, request
):
    rng = np.random.default_rng(14)
    a, b = rng.normal(size=(2, 160))
    df = to_spark(spark, a=a, b=b, high=a + b + rng.normal(size=160) > 0)
    preprocessor = Preprocessor(outcome="high", event="true", predictors=["a", "b"])
    splits = [Split("id < 100", "TRUE")]
    workflows = {
        str(i): Workflow(preprocessor, forest) for i, forest in enumerate(FORESTS)
    }
    standalone_models = [
        fitted.model
        for (fitted,) in fit_workflows(list(workflows.values()), Resamples(df, splits))
    ]
    expected = [
        model.predict(model.encoder.encode(np.column_stack([a, b])))[:, 0]
        for model in standalone_models
    ]

    batches = []
    original_sums = TopTrees.held_out_sums
    monkeypatch.setattr(
        TopTrees,
        "held_out_sums",
        lambda batch, owners: batches.append(batch) or original_sums(batch, owners),
    )

    def assert_trees_are_shared():
        batches.clear()
        actual = to_pandas(
            tune(workflows, Resamples(df, splits), (), ["id"]).predictions
        )
        np.testing.assert_allclose(
            actual.pivot(index="candidate", columns="id").prob_true,
            expected,
            atol=1e-12,
        )
        assert (
            sum(
                len(top_trees.roots)
                for batch in batches
                for top_trees in batch.trees.values()
            )
            == 27 + 4 + 5
        )

    assert_trees_are_shared()
    request.getfixturevalue("as_if_huge")
    assert_trees_are_shared()
