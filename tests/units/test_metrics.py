import numpy as np
import pytest

from modelframe.operators import curves
from modelframe.operators.metrics import evaluate
from tests.support import roc_auc, to_pandas, to_spark


def estimates(metrics_df):
    return {row.metric: row.estimate for row in metrics_df.collect()}


def test_default_metrics_depend_on_outcome_type(spark):
    df = to_spark(
        spark,
        y=[1.0, 2.0, 4.0, np.nan],
        f=[2.0, 2.0, 2.0, 1.0],
        a=list("xxyy"),
        b=list("xyyy"),
        p=[1, 0.4, 0.4, 0],
    )
    assert estimates(evaluate(df, "y", "f")) == {
        "rmse": pytest.approx(np.sqrt(5 / 3)),
        "mae": 1,
        "rsq": None,
    }
    assert estimates(evaluate(df, "a", "b", {"x": "p"})) == pytest.approx(
        {
            "accuracy": 0.75,
            "kap": 0.5,
            "roc_auc": 0.875,
            "log_loss": -np.log(0.4 * 0.6) / 4,
        }
    )


def test_undefined_metrics_are_null_for_empty_or_single_class_input(spark):
    df = to_spark(spark, a=["x", "x"], b=["x", "x"], p=[0.0, 1.0])
    metrics = ["accuracy", "kap", "mcc", "specificity", "roc_auc", "log_loss"]
    assert estimates(
        evaluate(df.where("FALSE"), "a", "b", {"x": "p"}, metrics, event="x")
    ) == dict.fromkeys(metrics)
    defined = {"accuracy": 1, "log_loss": pytest.approx(26 * np.log(2))}
    assert (
        estimates(evaluate(df, "a", "b", {"x": "p"}, metrics, event="x"))
        == dict.fromkeys(metrics) | defined
    )
    assert (
        curves.roc_curve(df, "a", {"x": "p"}).count()
        == curves.approximate_roc(df, "a", "x", "p").count()
        == 0
    )


def test_metric_raises_when_required_event_is_missing(spark):
    with pytest.raises(ValueError, match="Cannot compute sensitivity"):
        evaluate(to_spark(spark, a=["x"]), "a", "a", metrics=["sensitivity"])


def test_grouped_roc_auc_gives_ties_half_weight(spark, any_size):
    rng = np.random.default_rng(5)
    score = np.where(rng.random(900) < 0.35, 0.5, rng.random(900))
    df = to_spark(
        spark,
        n=[None, "g", "h"] * 300,
        truth=np.where(rng.random(900) < score, "x", "y"),
        p=score,
    )
    actual = to_pandas(
        evaluate(df, "truth", scores={"x": "p"}, metrics=["roc_auc"], by=["n"]), "n"
    )
    expected = [
        roc_auc(group.truth == "x", group.p)
        for _, group in to_pandas(df).groupby("n", dropna=False)
    ]
    np.testing.assert_allclose(actual.estimate, expected)


def test_approximate_roc_handles_narrow_score_range_and_ties(spark):
    rng = np.random.default_rng(6)
    event = rng.random(5000) < 0.02
    df = to_spark(
        spark,
        truth=np.where(event, "x", "y"),
        p=0.5 + 1e-9 * (event + rng.normal(size=5000)),
        tied=[0.5] * 5000,
    )
    assert curves.approximate_roc(
        df, "truth", "x", "p"
    ).first().roc_auc == pytest.approx(roc_auc(event, to_pandas(df, "id").p), abs=1e-3)
    diagonal = to_pandas(curves.approximate_roc(df, "truth", "x", "tied"), "fpr_pct")
    np.testing.assert_allclose(diagonal.sensitivity, np.arange(101) / 100, atol=1e-12)
