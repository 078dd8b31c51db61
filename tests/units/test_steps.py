import datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, regression
from pyspark.ml.feature import VectorAssembler

from modelframe import steps
from modelframe.functions.selectors import starts_with
from modelframe.operators.resamples import SPLIT, Resamples, Split
from modelframe.sources.tables import SchemaError
from modelframe.workflow import FittedPreprocessor, Preprocessor
from tests.support import (
    assert_same_rows,
    fit_least_squares,
    natural_spline_basis,
    to_pandas,
    to_spark,
    add_intercept,
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=240)
    level = rng.choice(["a", "A", "b.c", "d"], 240, p=[0.4, 0.3, 0.28, 0.02])
    return to_spark(
        spark,
        x=np.where(np.arange(240) % 17 == 0, np.nan, x),
        z=np.exp(x + rng.normal(size=240)),
        level=np.where(np.arange(240) == 5, "0 early only", level),
        y=2 * x + 3 * (level == "a") + rng.normal(size=240),
        label=np.where(x + rng.normal(size=240) > 1, "rare", "common"),
    )


def fit_preprocessor(df, *step_chain, predictors=("x", "z", "level"), outcome="y"):
    return Preprocessor(outcome=outcome, predictors=predictors, steps=step_chain).fit(
        df
    )


def to_labeled_pandas(df, fitted):
    return (
        to_pandas(df)[["id", *fitted.predictors]]
        .rename(columns=fitted.predictor_labels)
        .sort_index(axis=1)
    )


STEP_CHAIN = [
    steps.ImputeMedian(),
    steps.Log("z", base=2),
    steps.Derive({"coded": "level", "late": "int(id >= 200)"}),
    steps.EncodeEffects("coded"),
    steps.Indicators(),
    steps.DropConstant(),
    steps.Interact("x", starts_with("level_")),
    steps.Normalize(),
    steps.PrincipalComponents(["x", "coded"], 2),
    steps.NaturalSpline("z", 3),
]


def test_fitting_splits_jointly_matches_fitting_separately(rows):
    preprocessor = Preprocessor(
        outcome="y", predictors=["x", "z", "level"], steps=STEP_CHAIN
    )
    resamples = Resamples(rows, [Split("id < 150"), Split("id >= 100")])
    fitted_per_split, processed = preprocessor.learn(resamples)
    for split_idx, fitted in enumerate(fitted_per_split):
        standalone, expected_df = preprocessor.fit_with_rows(
            resamples.analysis(split_idx + 1)
        )
        assert_same_rows(
            to_labeled_pandas(processed.frame.where(f"{SPLIT} = {split_idx}"), fitted),
            to_labeled_pandas(expected_df, standalone),
        )
    assert set(fitted_per_split[0].predictors) != set(fitted_per_split[1].predictors)


def test_saved_preprocessor_transforms_rows_independently_of_batch(
    spark, rows, tmp_path
):
    fitted = fit_preprocessor(rows, *STEP_CHAIN)
    fitted.save(str(tmp_path / "steps"))
    loaded = FittedPreprocessor.load(str(tmp_path / "steps"))
    assert_same_rows(
        to_pandas(loaded.transform(rows.where("id < 3"))),
        to_pandas(fitted.transform(rows).where("id < 3")),
    )
    assert loaded.learned(spark).count() == fitted.learned(spark).count()
    with pytest.raises(SchemaError, match="z is missing"):
        loaded.transform(rows.drop("z", "y"))


def test_preprocessor_works_as_spark_ml_pipeline_stage(rows, tmp_path):
    preprocessor = Preprocessor(
        predictors=["x"], steps=[steps.ImputeMedian(), steps.Center(), steps.Scale()]
    )
    stages = [
        preprocessor,
        VectorAssembler(inputCols=["x"], outputCol="features"),
        regression.LinearRegression(labelCol="y"),
    ]
    Pipeline(stages=stages).fit(rows).save(str(tmp_path / "model"))
    actual = to_pandas(
        PipelineModel.load(str(tmp_path / "model")).transform(rows).drop("features")
    )
    assert (
        actual.x.agg(["mean", "std"]).tolist() == pytest.approx([0, 1])
        and actual.prediction.corr(actual.y) > 0.6
    )


def test_indicators_are_case_sensitive_and_encode_unseen_levels_as_other(spark, rows):
    fitted = fit_preprocessor(
        rows,
        steps.PoolRare("level", 0.1),
        steps.Indicators(one_hot=True),
        predictors=["level"],
    )
    assert list(fitted.predictor_labels.values()) == [
        "level_A",
        "level_a",
        "level_b.c",
        "level_other",
    ]
    actual = to_pandas(
        fitted.transform(to_spark(spark, level=["a", "unseen", None])), "id"
    ).drop(columns="id")
    np.testing.assert_array_equal(actual, [[0, 1, 0, 0], [0, 0, 0, 1], [np.nan] * 4])


def test_spline_terms_span_natural_splines_and_extrapolate_linearly(spark, rows):
    z_grid = np.linspace(-5, 80, 40)
    terms = to_pandas(
        fit_preprocessor(rows, steps.NaturalSpline("z", 4), predictors=["z"]).transform(
            to_spark(spark, z=z_grid)
        ),
        "id",
    )
    curve = natural_spline_basis(
        z_grid, to_pandas(rows).z.quantile(np.linspace(0, 1, 5))
    ) @ [1, 2, -3, 4]
    matrix = add_intercept(terms.drop(columns="id"))
    np.testing.assert_allclose(
        matrix @ fit_least_squares(matrix, curve), curve, atol=1e-9
    )


def test_effect_encoding_shrinks_rare_levels_most(spark, rows):
    fitted = fit_preprocessor(rows, steps.EncodeEffects("level"), predictors=["level"])
    frequent, rare, unseen = to_pandas(
        fitted.transform(to_spark(spark, level=["a", "0 early only", "?"])), "id"
    ).level
    means = to_pandas(rows).groupby("level").y.mean()
    assert (
        0
        < (rare - unseen) / (means["0 early only"] - unseen)
        < (frequent - unseen) / (means["a"] - unseen)
        < 1
    )


def test_feature_hashing_and_tf_idf_produce_fixed_columns(spark):
    text_df = to_spark(
        spark, name=["a", "b", "a"], text=["The cat, the CAT; a dog", "dog", None]
    )
    step_chain = [
        steps.HashIndicators("name", 4),
        steps.TokenWeights("text", 2, ["the"]),
    ]
    actual = to_pandas(
        Preprocessor(ids=["id"], steps=step_chain).fit(text_df).transform(text_df), "id"
    )
    hashed = actual.filter(like="name_hash")
    assert hashed.sum(axis=1).tolist() == [1, 1, 1] and hashed.iloc[0].equals(
        hashed.iloc[2]
    )
    np.testing.assert_allclose(
        actual[["text_cat", "text_dog"]],
        [[2 / 3, 1 / 3], [0, 1], [0, 0]] * np.log([4, 2.5]),
    )


@pytest.mark.parametrize("leaky", ["x - avg(x)", "x - avg(x) OVER ()"])
def test_derive_rejects_aggregate_and_window_expressions(rows, leaky):
    with pytest.raises(ValueError, match="one row"):
        fit_preprocessor(rows, steps.Derive({"centered": leaky}))


@pytest.mark.parametrize(
    ("step", "rule"),
    [
        (steps.Downsample("id"), lambda before, after: set(after) == {before.min()}),
        (
            steps.KeepNearMisses("id"),
            lambda before, after: set(after) == {before.min()},
        ),
        (steps.Upsample("id"), lambda before, after: set(after) == {before.max()}),
        (
            steps.Interpolate("id", method="adaptive"),
            lambda before, after: set(after) == {before.max()},
        ),
        (steps.Jitter("id"), lambda before, after: set(after) == {before.max()}),
        (
            steps.DropMutualRivals("id"),
            lambda before, after: (after < before).tolist() == [True, False],
        ),
        (steps.SampleRows("id", 50), lambda _, after: after.sum() == 50),
        (steps.SliceRows(["id"], [1, 2, 3]), lambda _, after: after.sum() == 3),
    ],
    ids=lambda value: type(value).__name__,
)
def test_row_steps_change_training_rows_only(rows, step, rule):
    fitted, train_df = Preprocessor(
        outcome="label", predictors=["y", "z"], steps=[step]
    ).fit_with_rows(rows)
    assert rule(
        to_pandas(rows).label.value_counts(), to_pandas(train_df).label.value_counts()
    )
    assert_same_rows(to_pandas(fitted.transform(rows)), to_pandas(rows))
