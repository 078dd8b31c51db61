"""Evaluate the cross-validation score log of a four-class task runtime classifier. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, try_divide
from pyspark.sql.types import StructType

from modelframe.operators import curves, metrics
from modelframe.operators.wrangle import with_group_aggregates, with_share
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import materialize, new_work_dir
from modelframe.sources.tables import read_table
from modelframe.streaming.files import read_stream, update_table

_TABLE = "multiclass_scores"
# Maps each class label to its probability column, ordered from very fast (VF) to long (L).
_SCORE_COLUMNS = {"VF": "prob_vf", "F": "prob_f", "M": "prob_m", "L": "prob_l"}
_LABEL_METRICS = (
    "accuracy",
    "kap",
    "mcc",
    "sens_macro",
    "sens_macro_weighted",
    "sens_micro",
)


def multiclass_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true versus predicted classes, including zero-count cells."""
    matrix_df = metrics.confusion_matrix(
        _filter_valid_labels(read_table(spark, data_dir, _TABLE)),
        "obs",
        "pred",
        list(_SCORE_COLUMNS),
    )
    return matrix_df.withColumnRenamed("share", "obs_share")


def multiclass_class_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, kappa, Matthews correlation, and macro, weighted and micro averages of sensitivity.

    Writes the result of ``multiclass_class_sensitivity`` as ``classes``.
    """
    report_df = metrics.class_metrics(
        _filter_valid_labels(read_table(spark, data_dir, _TABLE)),
        "obs",
        "pred",
        _LABEL_METRICS,
    )
    return publish_outputs(
        report_df,
        output_dir,
        lambda: {"classes": multiclass_class_sensitivity(spark, data_dir)},
    )


def multiclass_class_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class row counts, weights and sensitivities underlying the three sensitivity averages."""
    totals_df = metrics.class_totals(
        _filter_valid_labels(read_table(spark, data_dir, _TABLE)), "obs", "pred"
    )
    weighted_df = with_share(totals_df, "n_true", "weight")
    return weighted_df.selectExpr(
        "class_label", "n_true", "n_correct", "weight", "recall AS sensitivity"
    )


def multiclass_probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ROC AUC, class-weighted ROC AUC and log loss."""
    metric_names = ["roc_auc_pairwise", "roc_auc_macro_weighted", "log_loss"]
    return metrics.probability_metrics(
        _read_score_log(spark, data_dir), "obs", _SCORE_COLUMNS, metric_names
    )


def multiclass_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per fold, along with its mean and standard error across folds."""
    scores_df = _filter_valid_labels(read_table(spark, data_dir, _TABLE)).filter(
        "resample IS NOT NULL"
    )
    fold_metrics_df = metrics.class_metrics(
        scores_df, "obs", "pred", ["accuracy"], by=["resample"]
    )
    summary_aggregates = {
        "n_resamples": count("*"),
        "mean_accuracy": avg("accuracy"),
        "std_err": try_divide(stddev_samp("accuracy"), sqrt(count("*"))),
    }
    accuracy_df = materialize(
        fold_metrics_df.selectExpr("resample", "n_rows", "estimate AS accuracy")
    )
    return with_group_aggregates(accuracy_df, summary_aggregates)


def multiclass_roc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a one-vs-rest ROC curve for each class and fold."""
    return curves.roc_curve(
        _read_score_log(spark, data_dir).filter("resample IS NOT NULL"),
        "obs",
        _SCORE_COLUMNS,
        ["resample"],
    )


def multiclass_gain_lift_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest gain, lift and precision for each class at every distinct score."""
    return curves.gain_curve(_read_score_log(spark, data_dir), "obs", _SCORE_COLUMNS)


def multiclass_stream_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute running recall and precision per fold and class from a stream of score log files.

    Rerunning with the same output directory processes only new files. The streaming state is just three counts per
    fold and class, so late data is never dropped.
    """
    schema = StructType.fromDDL("resample string, obs string, pred string")
    stream_df = _filter_valid_labels(
        read_stream(spark, data_dir, _TABLE, schema, files_per_batch)
    )
    totals_df = metrics.class_totals(stream_df, "obs", "pred", by=["resample"])
    return update_table(
        totals_df,
        output_dir or new_work_dir(spark, "recall"),
        "recall",
        ["resample", "class_label"],
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _TABLE).filter(col("obs").isin(*_SCORE_COLUMNS))


def _filter_valid_labels(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(
        col("obs").isin(*_SCORE_COLUMNS) & col("pred").isin(*_SCORE_COLUMNS)
    )
