import gc
import weakref
from dataclasses import replace

import numpy as np
import pytest

from modelframe import models
from modelframe.functions.solvers import ConvergenceError
from modelframe.workflow import Preprocessor, Workflow
from tests.support import (
    expit,
    dummy_encode,
    fit_logistic,
    rmse,
    settings,
    to_pandas,
    to_spark,
    add_intercept,
)

TRAINING, NEW = "id < 2000", "id >= 2000"
REGRESSION_PREPROCESSOR = Preprocessor(outcome="y", predictors=["a", "b", "kind"])
BINARY_PREPROCESSOR = Preprocessor(
    outcome="ring", event="inside", predictors=["a", "b", "kind"]
)
MULTICLASS_PREPROCESSOR = Preprocessor(outcome="sector", predictors=["a", "b"])


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic data with known nonlinear relationships."""
    rng = np.random.default_rng(8)
    a, b = rng.uniform(-2, 2, (2, 2600))
    kind = rng.choice(["p", "q", "r"], 2600)
    return to_spark(
        spark,
        a=a,
        b=b,
        kind=kind,
        y=3 * np.abs(a)
        + 2 * np.maximum(b, 0) * (kind == "q")
        + 0.1 * rng.normal(size=2600),
        ring=np.where(a**2 + b**2 < 2.5, "inside", "outside"),
        sector=np.where(a < 0, "west", np.where(b < 0, "south", "north")),
    )


def predictions(preprocessor, learner, df):
    return to_pandas(
        Workflow(preprocessor, learner)
        .fit(df.where(TRAINING))
        .transform(df.where(NEW)),
        "id",
    )


def test_forest_bootstraps_rows_within_single_cell(spark):
    outcomes = np.repeat(np.arange(10.0), 10)
    df = to_spark(spark, x=np.ones(100), y=outcomes)
    model = (
        Workflow(
            Preprocessor(outcome="y", predictors=["x"]), models.RandomForest(trees=400)
        )
        .fit(df)
        .model
    )
    assert model.trees.value.std() == pytest.approx(outcomes.std() / 10, rel=0.15)


def test_tree_handles_high_cardinality_predictor(spark):
    level = np.arange(2500)
    df = to_spark(spark, level=level.astype(str), y=(level == 1234) * 1.0)
    preprocessor = Preprocessor(outcome="y", predictors=["level"])
    scored = to_pandas(
        Workflow(preprocessor, models.DecisionTree(min_n=2)).fit(df).transform(df)
    )
    np.testing.assert_allclose(scored.pred, scored.y, atol=1e-12)
    with pytest.raises(ValueError, match="more than 2,000 category levels"):
        Workflow(preprocessor, models.LinearRegression()).fit(df)


def test_model_is_broadcast_once_and_scoring_survives_garbage_collection(spark, rows):
    fitted = Workflow(REGRESSION_PREPROCESSOR, models.RandomForest(trees=3)).fit(rows)
    scored = fitted.transform(rows)
    expected = to_pandas(fitted.transform(rows), "id").pred
    assert fitted.model.broadcast(spark) is fitted.model.broadcast(spark)
    model_ref = weakref.ref(fitted.model)
    del fitted
    gc.collect()
    assert model_ref() is None
    assert to_pandas(scored, "id").pred.equals(expected)


def test_forest_is_invariant_to_row_order_and_partitioning(rows):
    forest = models.RandomForest(trees=10, seed=3)
    original, shuffled = (
        predictions(BINARY_PREPROCESSOR, forest, df)
        for df in (rows, rows.orderBy("a").repartition(5))
    )
    assert original.prob_inside.equals(shuffled.prob_inside)


def test_least_squares_leaves_collinear_terms_unestimated(spark):
    df = to_spark(
        spark,
        a=[1.0, 2.0, 4.0],
        twice=[2.0, 4.0, 8.0],
        b=[0.0, 1.0, 0.0],
        y=[3.0, 10.0, 9.0],
    )
    workflow = Workflow(
        Preprocessor(outcome="y", ids=["id"]), models.LinearRegression()
    )
    coefficients = to_pandas(workflow.fit(df).model.coefficient_table(spark))
    np.testing.assert_allclose(coefficients.estimate, [1, 2, np.nan, 5])
    assert coefficients.std_error.isna().all()
    assert workflow.fit(df.where("FALSE")).transform(df).first().pred is None


def test_wide_logistic_regression_matches_newtons_method(spark, any_size):
    rng = np.random.default_rng(9)
    x = rng.normal(size=1500)
    category = np.where(rng.random(1500) < 0.4, 0, rng.integers(1, 12, 1500))
    event = rng.random(1500) < expit(x + np.sin(category))
    df = to_spark(spark, x=x, who=category.astype(str), event=event)
    workflow = Workflow(
        Preprocessor(outcome="event", event="true", ids=["id"]),
        models.WideLogisticRegression(["who"]),
    )
    matrix = add_intercept(x, dummy_encode(category))
    scored = to_pandas(workflow.fit(df).transform(df), "id")
    np.testing.assert_allclose(
        scored.prob_true, expit(matrix @ fit_logistic(matrix, event)[0]), atol=0.005
    )


def test_isolated_component_of_levels_converges_in_few_sweeps(spark):
    # Shooter s always scores on h, so the effects of s and g diverge while their shared rows stay at probability 0.5.
    isolated_component = [
        ("s", "g", True),
        ("s", "g", False),
        ("s", "h", True),
        ("t", "h", True),
        ("t", "h", False),
    ]
    main_component = [(f"a{i % 3}", f"b{i % 2}", i % 5 < 2) for i in range(900)]
    shooter, keeper, event = map(list, zip(*isolated_component, *main_component))
    df = to_spark(spark, shooter=shooter, keeper=keeper, event=event)
    learner = models.WideLogisticRegression(["shooter", "keeper"], max_sweeps=5)
    scored = to_pandas(
        Workflow(Preprocessor(outcome="event", event="true", ids=["id"]), learner)
        .fit(df)
        .transform(df),
        "id",
    )
    np.testing.assert_allclose(scored.prob_true[:5], [0.5, 0.5, 1, 0.5, 0.5], atol=0.01)
    with pytest.raises(ConvergenceError):
        Workflow(
            Preprocessor(outcome="event", event="true", ids=["id"]),
            replace(learner, max_sweeps=1),
        ).fit(df)


def test_component_too_large_for_one_task_falls_back_to_sweeps(spark, as_if_huge):
    records = [
        (a, (a + step) % 6, i <= (a + 2 * step) % 5)
        for a in range(6)
        for step in (0, 1)
        for i in range(6)
    ]
    shooter, keeper, event = map(np.array, zip(*records))
    df = to_spark(
        spark, shooter=shooter.astype(str), keeper=keeper.astype(str), event=event
    )
    learner = models.WideLogisticRegression(["shooter", "keeper"], tolerance=0.02)
    fitted = Workflow(
        Preprocessor(outcome="event", event="true", ids=["id"]), learner
    ).fit(df)
    scored = to_pandas(fitted.transform(df))
    for name in ("shooter", "keeper"):
        assert (scored.event - scored.prob_true).groupby(
            scored[name]
        ).mean().abs().max() < 0.02


def test_forest_probabilities_sum_to_one_with_two_training_rows(spark):
    df = to_spark(spark, a=[0.0, 1.0], b=[1.0, 0.0], sector=["west", "north"])
    scored = to_pandas(
        Workflow(MULTICLASS_PREPROCESSOR, models.RandomForest(trees=50))
        .fit(df)
        .transform(df)
    )
    np.testing.assert_allclose(scored.prob_north + scored.prob_west, 1)


def test_learner_rejects_unsupported_outcome_type(rows):
    with pytest.raises(ValueError, match="cannot fit a multiclass outcome"):
        Workflow(MULTICLASS_PREPROCESSOR, models.LogisticRegression()).fit(rows)


def test_mixed_model_recovers_true_variances_with_skewed_subject_sizes(spark):
    rng = np.random.default_rng(10)
    subject = np.r_[np.zeros(1500, dtype=int), np.repeat(np.arange(1, 601), 5)]
    time = rng.uniform(0, 4, 4500)
    effects = rng.normal(size=(601, 2)) * [2, 0.5]
    df = to_spark(
        spark,
        subject=subject,
        t=time,
        y=7
        + effects[subject, 0]
        + effects[subject, 1] * time
        + rng.normal(0, 0.3, 4500),
    )
    preprocessor = Preprocessor(outcome="y", predictors=["t", "subject"])
    fitted = Workflow(preprocessor, models.MixedRegression("t", "subject")).fit(df)
    estimates = dict(fitted.model.term_table(spark).collect())
    assert estimates == pytest.approx(
        {
            "intercept": 7,
            "sd_intercept": 2,
            "sd_t": 0.5,
            "correlation": 0,
            "sd_residual": 0.3,
        },
        abs=0.2,
    )
    scored = to_pandas(fitted.transform(df))
    assert rmse(scored.y, scored.pred) < 0.3


def test_weibull_model_recovers_true_parameters_from_censored_times(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=4000)
    time = np.exp(2 + 0.5 * x) * rng.weibull(2, 4000)
    df = to_spark(spark, x=x, time=np.minimum(time, 8), seen=(time < 8).astype(int))
    fitted = Workflow(
        Preprocessor(outcome="time", predictors=["x"]), models.WeibullRegression("seen")
    ).fit(df)
    estimates = dict(fitted.model.term_table(spark).collect())
    assert estimates == pytest.approx(
        {"intercept": 2, "x": 0.5, "scale": 0.5}, abs=0.03
    )
    assert to_pandas(fitted.transform(df)).pred.mean() == pytest.approx(
        time.mean(), rel=0.03
    )
