"""Tests for model trees and hinge search on synthetic data with known structure."""

import numpy as np
import pytest

from modelframe.models import HingeSearch
from modelframe.runtime import GROUP_ROWS_KEY
from modelframe.workflow import Preprocessor, Workflow
from tests.support import assert_best_hinge_rounds, rmse, settings, to_pandas, to_spark

PREPROCESSOR = Preprocessor(outcome="y", ids=["id"])


def test_hinge_search_finds_knot_between_deciles_and_interaction_with_weak_main_effects(
    spark,
):
    rng = np.random.default_rng(7)
    x, (a, b) = rng.permutation(400) / 400, rng.uniform(-1, 1, (2, 400))
    a[::3] = 0.1
    y = 30 * np.maximum(x - 0.8475, 0) + a * b + rng.normal(0, 0.01, 400)
    # Use small slices and Arrow batches so the running sums cross both kinds of boundary.
    with settings(
        spark,
        {GROUP_ROWS_KEY: "60", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        fitted = Workflow(PREPROCESSOR, HingeSearch(rounds=5)).fit(
            df := to_spark(spark, x=x, a=a, b=b, y=y)
        )
    rounds = to_pandas(fitted.model.round_table(spark))
    assert (rounds.variable[0], rounds.knot[0]) == (
        "x",
        pytest.approx(0.8475, abs=0.011),
    )
    assert (
        rounds.parent_round.notna().any()
        and rmse(y, to_pandas(fitted.transform(df), "id").pred) < 0.08
    )
    assert_best_hinge_rounds(rounds, {"x": x, "a": a, "b": b}, y)


@pytest.mark.parametrize("kept", ["x = 1", "y = 5", "FALSE"])
def test_hinge_search_has_no_rounds_for_constant_or_empty_input(spark, kept):
    df = to_spark(spark, x=[1.0, 1.0, 2.0], y=[4.0, 5.0, 5.0]).where(kept)
    assert (
        Workflow(PREPROCESSOR, HingeSearch()).fit(df).model.round_table(spark).isEmpty()
    )
