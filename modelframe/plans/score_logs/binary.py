"""Evaluate the score log of a binary classifier. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelframe.operators import curves
from modelframe.operators.metrics import confusion_matrix, evaluate
from modelframe.plans.outputs import publish_outputs
from modelframe.sources.tables import read_table

_CLASSES = ("class1", "class2")
_EVENT, _SCORE = "class1", "prob_class1"
_METRICS = (
    "accuracy",
    "kap",
    "mcc",
    "sensitivity",
    "specificity",
    "f_meas",
    "f_meas_second",
    "roc_auc",
    "log_loss",
)


def binary_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute nine metrics from the predicted labels and probabilities. Writes the 2x2 ``confusion`` matrix."""
    scores_df = _read_score_log(spark, data_dir).withColumn(
        "predicted", when(col("predicted").isin(*_CLASSES), col("predicted"))
    )
    report_df = evaluate(
        scores_df, "truth", "predicted", {_EVENT: _SCORE}, _METRICS, event=_EVENT
    )
    return publish_outputs(
        report_df,
        output_dir,
        lambda: {
            "confusion": confusion_matrix(scores_df, "truth", "predicted", _CLASSES)
        },
    )


def binary_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, with a point at every distinct score."""
    return curves.roc_curve(
        _read_score_log(spark, data_dir), "truth", {_EVENT: _SCORE}
    ).drop("class_label")


def binary_approximate_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point approximate ROC curve and its AUC in a single scan, for logs too large to sort."""
    return curves.approximate_roc(
        _read_score_log(spark, data_dir), "truth", _EVENT, _SCORE
    )


def binary_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity/specificity trade-off at thresholds from 5% to 95%."""
    cutoffs = [percent / 100 for percent in range(5, 100, 5)]
    sweep_df = curves.threshold_sweep(
        _read_score_log(spark, data_dir), "truth", _EVENT, _SCORE, cutoffs
    )
    return sweep_df.selectExpr("int(round(100 * cutoff)) AS cutoff_pct", "*").drop(
        "cutoff"
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binary_scores").filter(
        col("truth").isin(*_CLASSES)
    )
