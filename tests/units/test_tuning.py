import logging

import numpy as np
import pytest

from modelframe import explain
from modelframe.models import DecisionTree, LinearRegression
from modelframe.operators.resamples import (
    Resamples,
    Split,
    bootstraps,
    cross_validation,
)
from modelframe.steps import ImputeMedian, NaturalSpline, PrincipalComponents
from modelframe.tuning import (
    Range,
    candidates,
    cross_workflows,
    crossing,
    default_ranges,
    race,
    regular_grid,
    spread_grid,
    tune,
)
from modelframe.workflow import Preprocessor, Workflow
from tests.support import rmse, to_pandas, to_spark


@pytest.fixture(scope="module")
def folds(spark):
    rng = np.random.default_rng(12)
    a, b, noise = rng.normal(size=(3, 900))
    df = to_spark(
        spark, a=a, b=b, noise=noise, y=np.sin(2 * a) + b + 0.1 * rng.normal(size=900)
    )
    return cross_validation(df, "id", 5, seed=1)


def on(*predictors):
    return Preprocessor(outcome="y", predictors=predictors)


def test_grids_cover_ranges_without_duplicates():
    ranges = {"depth": Range(1, 10), "rate": Range(1e-4, 1.0, log=True)}
    grid = spread_grid(ranges, 10, seed=1)
    assert sorted(params["depth"] for params in grid) == list(range(1, 11))
    np.testing.assert_allclose(
        np.diff(sorted(np.log10(params["rate"]) for params in grid)), 0.4
    )
    assert regular_grid(ranges, 2) == crossing(depth=[1, 10, 10], rate=[1e-4, 1.0])
    assert len(spread_grid({"depth": Range(1, 3)}, 10, seed=1)) == 3


def test_tunes_step_and_learner_hyperparameters_together(folds):
    workflow = Workflow(
        on("a", "b").then(NaturalSpline("a", id="curve"), NaturalSpline("b")),
        LinearRegression(),
    )
    result = tune(
        candidates(workflow, crossing(curve__deg_free=[1, 7], penalty=[0.0, 0.5])),
        folds,
        ["rmse", "rsq"],
    )
    assert (
        result.best().settings
        == result.best("rsq").settings
        == {"curve__deg_free": 7, "penalty": 0.0}
    )
    assert (
        result.resample_metrics().count() == 4 * 5 * 2
        and result.show_best(3).count() == 3
    )
    with pytest.raises(ValueError, match="exactly one"):
        workflow.with_settings(deg_free=3)


def test_race_eliminates_and_logs_underperforming_candidate(folds, caplog):
    workflows = cross_workflows(
        {"good": on("b"), "same": on("b"), "bad": on("noise")},
        {"lm": LinearRegression()},
    )
    with caplog.at_level(logging.INFO, "modelframe"):
        result = race(workflows, folds, ["rmse"])
    assert {row.wflow_id: row.n for row in result.ranking().collect()} == {
        "good_lm": 5,
        "same_lm": 5,
        "bad_lm": 3,
    }
    assert "Dropped bad_lm config 1 after 3 resamples." in caplog.messages


@pytest.mark.parametrize(
    "learner", [LinearRegression(penalty=0.01), DecisionTree(tree_depth=3)]
)
def test_bootstrap_fits_on_shared_rows_match_standalone_fits(folds, any_size, learner):
    df_with_nulls = folds.frame.selectExpr(
        "id", "IF(id % 9 = 0, NULL, a) AS a", "b", "noise", "y"
    )
    resamples = bootstraps(df_with_nulls, "id", 2, seed=1)
    workflow = Workflow(
        on("a", "b", "noise").then(
            ImputeMedian(), PrincipalComponents(["a", "noise"], 1)
        ),
        learner,
    )
    actual = to_pandas(
        tune(workflow, resamples, metrics=(), keep=["id"]).predictions.where(
            "resample = 2"
        ),
        "id",
    )
    expected = to_pandas(
        workflow.fit(resamples.analysis(2)).transform(resamples.assessment(2)), "id"
    )
    np.testing.assert_allclose(actual.pred, expected.pred)


def test_summary_excludes_empty_splits(folds):
    workflow = Workflow(on("b"), DecisionTree())
    splits = [
        Split("FALSE", "TRUE"),
        Split("TRUE", "id < 0"),
        Split("id < 500", "id >= 500"),
    ]
    assert (
        tune(workflow, Resamples(folds.frame, splits), ["mae"]).summary().first().n == 1
    )
    assert tune(workflow, Resamples(folds.frame, []), ["mae"]).summary().first().n == 0


def test_models_exceeding_memory_budget_are_fitted_in_batches(folds, monkeypatch):
    workflow = Workflow(on("a", "b"), DecisionTree())
    expected = tune(workflow, folds, ["rmse"]).summary().first()["mean"]
    monkeypatch.setattr(DecisionTree, "batch_size", lambda *_: 2)
    assert tune(workflow, folds, ["rmse"]).summary().first()["mean"] == pytest.approx(
        expected
    )


def test_permutation_importance_of_noise_predictor_is_near_zero(folds):
    fitted = Workflow(on("b", "noise"), LinearRegression()).fit(folds.frame)
    importance_df = explain.permutation_importance(
        fitted, folds.frame, "id", ["b", "noise"], "rmse", seed=1
    )
    importance = {row.predictor: row.importance for row in importance_df.collect()}
    assert importance["b"] > 0.5 and abs(importance["noise"]) < 0.01


def test_default_ranges_respect_column_count_and_overrides():
    ranges = default_ranges(
        ["trees", "mtry", "min_n"], n_columns=9, overrides={"min_n": Range(5, 6)}
    )
    assert ranges == {
        "trees": Range(1, 2000),
        "mtry": Range(1, 9),
        "min_n": Range(5, 6),
    }
    with pytest.raises(ValueError, match="no default range for mtry"):
        default_ranges(["mtry"])
    with pytest.raises(ValueError, match="not tuned"):
        default_ranges(["trees"], overrides={"tree": Range(1, 2)})
