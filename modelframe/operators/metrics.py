"""Performance metrics for regression, classification and class probabilities.

Each function computes a set of metrics in one aggregation, per group if ``by`` is given, and returns the grouping
columns followed by ``metric``, ``estimate`` and ``n_rows``. Rows with a missing true value or prediction are
excluded, and a metric with a zero denominator is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from modelframe.functions import sqltext
from modelframe.functions.scalar import column
from modelframe.functions.selectors import NUMERIC, get_type_kind
from modelframe.operators.curves import explode_class_scores, filter_scored_rows
from modelframe.operators.ordering import with_running_totals
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import create_local_df, union_all

# Aggregates over rows, where y is the true value and f is the prediction.
_REGRESSION_FORMULAS = {
    "rmse": "sqrt(avg((y - f) * (y - f)))",
    "mae": "avg(abs(y - f))",
    "msd": "avg(y - f)",
    "rsq": """IF(min(y) < max(y) AND min(f) < max(f),
                 try_divide(pow(covar_pop(y, f), 2), var_pop(y) * var_pop(f)), NULL)""",
}

# Aggregates over classes, where t, p and c are the true, predicted and correct row counts.
_CLASS_FORMULAS = {
    "accuracy": "try_divide(sum(c), sum(t))",
    "kap": "try_divide(sum(c) * sum(t) - sum(t * p), sum(t) * sum(t) - sum(t * p))",
    "mcc": """try_divide(sum(c) * sum(t) - sum(t * p),
                         sqrt((sum(t) * sum(t) - sum(p * p)) * (sum(t) * sum(t) - sum(t * t))))""",
    "sens_macro": "avg(try_divide(c, t))",
    "sens_macro_weighted": "try_divide(sum(t * try_divide(c, t)), sum(t))",
    "sens_micro": "try_divide(sum(c), sum(t))",
}

# Aggregates over the same counts for binary classification, where is_event marks the positive class.
_BINARY_FORMULAS = {
    "sensitivity": "max(IF(is_event, try_divide(c, t), NULL))",
    "specificity": "max(IF(is_event, NULL, try_divide(c, t)))",
    "precision": "max(IF(is_event, try_divide(c, p), NULL))",
    "f_meas": "max(IF(is_event, try_divide(2 * c, t + p), NULL))",
    "f_meas_second": "max(IF(is_event, NULL, try_divide(2 * c, t + p)))",
}

# Aggregates over ordered pairs of classes with n and m rows, where `wins` of the n * m row pairs are concordant.
_AUC_FORMULAS = {
    "roc_auc": "avg(try_divide(wins, n * m))",
    "roc_auc_pairwise": "avg(try_divide(wins, n * m))",
    "roc_auc_macro_weighted": "sum(IF(n * m > 0, try_divide(wins, (n_rows - n) * n_rows), NULL))",
}

LOWER_IS_BETTER = frozenset({"rmse", "mae", "log_loss"})
_MIN_PROBABILITY = 2.0**-52


def evaluate(
    frame: DataFrame,
    truth: str,
    estimate: str | None = None,
    scores: Mapping[str, str] | None = None,
    metrics: Sequence[str] | None = None,
    by: Sequence[str] = (),
    event: str | None = None,
) -> DataFrame:
    """Compute any combination of metrics and return them in one DataFrame.

    ``metrics`` defaults to RMSE, squared correlation and MAE for a numeric ``truth``. For classification it defaults
    to accuracy and kappa, plus log loss and ROC AUC if ``scores`` is given.
    """
    if get_type_kind(frame.schema[truth].dataType) == NUMERIC and not scores:
        return regression_metrics(
            frame, truth, estimate, metrics or ("rmse", "rsq", "mae"), by
        )
    metrics = metrics or [
        *(("accuracy", "kap") if estimate else ()),
        *(("log_loss", "roc_auc") if scores else ()),
    ]
    score_metrics = [
        name for name in metrics if name in _AUC_FORMULAS or name == "log_loss"
    ]
    label_metrics = [name for name in metrics if name not in score_metrics]
    metric_dfs = (
        [class_metrics(frame, truth, estimate, label_metrics, by, event)]
        if label_metrics
        else []
    )
    return union_all(
        metric_dfs
        + (
            [probability_metrics(frame, truth, scores, score_metrics, by)]
            if score_metrics
            else []
        )
    )


def requires_sort(metrics: Sequence[str]) -> bool:
    """Return whether any metric sorts all scores, which uses disk space proportional to the row count."""
    return any(name in _AUC_FORMULAS for name in metrics)


def regression_metrics(
    frame: DataFrame,
    truth: str,
    estimate: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rmse``, ``mae``, ``msd`` (mean of truth minus prediction) and ``rsq`` (squared correlation)."""
    predictions_df = drop_incomplete_rows(frame, [truth, estimate]).select(
        _group(by),
        column(truth).cast("double").alias("y"),
        column(estimate).cast("double").alias("f"),
    )
    return _aggregate_metrics(
        predictions_df, by, _REGRESSION_FORMULAS, metrics, "count(*)"
    )


def confusion_matrix(
    frame: DataFrame, truth: str, estimate: str, levels: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` for every pair of levels, including empty cells, and each cell's ``share`` of its true class."""
    schema = f"{sqltext.quote(truth)} string, {sqltext.quote(estimate)} string"
    cells_df = create_local_df(
        frame.sparkSession,
        [(actual, predicted) for actual in levels for predicted in levels],
        schema,
    )
    counts_df = frame.groupBy(column(truth), column(estimate)).agg(
        count("*").alias("n_rows")
    )
    class_total = F.sum("n_rows").over(Window.partitionBy(column(truth)))
    matrix_df = cells_df.join(counts_df, [truth, estimate], "left").fillna(
        0, ["n_rows"]
    )
    return matrix_df.withColumn("share", try_divide(col("n_rows"), class_total))


def class_totals(
    frame: DataFrame, truth: str, estimate: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the true, predicted and correct row counts, recall and precision per class.

    Uses a single aggregation, so it also works on streaming DataFrames.
    """
    actual = sqltext.quote(truth)
    predicted = sqltext.quote(estimate)
    indicators_sql = f"stack(2, {actual}, 1, 0, int({actual} = {predicted}), {predicted}, 0, 1, 0) AS (class_label, _t, _p, _c)"
    return (
        drop_incomplete_rows(frame, [truth, estimate])
        .select(*map(column, by), expr(indicators_sql))
        .groupBy(*map(column, by), "class_label")
        .agg(
            F.sum("_t").alias("n_true"),
            F.sum("_p").alias("n_predicted"),
            F.sum("_c").alias("n_correct"),
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_true) AS recall",
            "try_divide(n_correct, n_predicted) AS precision",
        )
    )


def class_metrics(
    frame: DataFrame,
    truth: str,
    estimate: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    event: str | None = None,
) -> DataFrame:
    """Compute classification metrics from predicted labels.

    For any number of classes: ``accuracy``, ``kap`` (Cohen's kappa), ``mcc`` (Matthews correlation) and sensitivity
    averaged three ways, ``sens_macro``, ``sens_macro_weighted`` and ``sens_micro``. For two classes and an ``event``:
    ``sensitivity``, ``specificity``, ``precision``, ``f_meas``, and ``f_meas_second`` for the negative class.
    """
    class_totals_df = class_totals(frame, truth, estimate, by).select(
        _group(by),
        (col("class_label").cast("string") == lit(event)).alias("is_event"),
        expr("double(n_true) AS t"),
        expr("double(n_predicted) AS p"),
        expr("double(n_correct) AS c"),
    )
    return _aggregate_metrics(
        class_totals_df,
        by,
        _CLASS_FORMULAS if event is None else _CLASS_FORMULAS | _BINARY_FORMULAS,
        metrics,
        "sum(t)",
    )


def probability_metrics(
    frame: DataFrame,
    truth: str,
    scores: Mapping[str, str],
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute classification metrics from predicted probabilities.

    ``scores`` maps every class to its probability column; for binary classification, the event class is enough.
    ``log_loss`` is the mean negative log probability of the true class. ROC AUC is exact and counts ties as half:
    ``roc_auc`` or ``roc_auc_pairwise`` averages over all pairs of classes (Hand and Till 2001), and
    ``roc_auc_macro_weighted`` is the one-vs-rest average, weighted by class size.
    """
    metric_dfs = []
    if auc_metrics := [name for name in metrics if name != "log_loss"]:
        metric_dfs.append(
            _aggregate_metrics(
                _count_concordant_pairs(frame, truth, scores, by),
                by,
                _AUC_FORMULAS,
                auc_metrics,
                "max(n_rows)",
            )
        )
    if "log_loss" in metrics:
        score_cols = {level: sqltext.quote(name) for level, name in scores.items()}
        true_prob_sql = sqltext.case(
            f"string({sqltext.quote(truth)})",
            score_cols,
            f"1 - {sqltext.balanced_sum(list(score_cols.values()))}",
        )
        scored_df = filter_scored_rows(frame, truth, scores).select(
            _group(by), expr(f"{true_prob_sql} AS p")
        )
        loss_sql = f"avg(-ln(greatest(p, {sqltext.literal(_MIN_PROBABILITY)})))"
        metric_dfs.append(
            _aggregate_metrics(
                scored_df, by, {"log_loss": loss_sql}, ["log_loss"], "count(*)"
            )
        )
    return union_all(metric_dfs)


def summarize_resamples(estimates_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize a metric across resamples with its ``mean``, count ``n`` and standard error of the mean ``std_err``."""
    return estimates_df.groupBy(*map(column, by)).agg(
        avg("estimate").alias("mean"),
        count("estimate").alias("n"),
        try_divide(stddev_samp("estimate"), sqrt(count("estimate"))).alias("std_err"),
    )


def _count_concordant_pairs(
    frame: DataFrame, truth: str, scores: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """For each ordered pair of classes, count the row pairs that the first class's score ranks correctly."""
    levels = list(scores)
    class_filters = (
        [f"_truth = {sqltext.literal(level)}" for level in levels]
        if len(levels) > 1
        else ["TRUE"]
    )
    indices = range(len(class_filters))
    counts_df = (
        explode_class_scores(frame, truth, scores, by)
        .groupBy(*map(column, by), "class_label", "threshold")
        .agg(
            expr("count_if(_truth = class_label) AS _own"),
            *[
                expr(
                    f"count_if(_truth != class_label AND {class_filters[j]}) AS _tied{j}"
                )
                for j in indices
            ],
        )
    )
    increments = {f"_upto{j}": col(f"_tied{j}") for j in indices}
    pair_exprs = [
        f"struct(double(sum(_tied{j})) AS m, sum(_own * (_upto{j} - _tied{j} / 2)) AS wins)"
        for j in indices
    ]
    return (
        with_running_totals(counts_df, ["threshold"], increments, [*by, "class_label"])
        .groupBy(*map(column, by), "class_label")
        .agg(
            expr("double(sum(_own)) AS _n"),
            expr(
                f"sum({sqltext.balanced_sum(['_own', *[f'_tied{j}' for j in indices]])}) AS _all"
            ),
            expr(f"array({', '.join(pair_exprs)}) AS _contests"),
        )
        .select(
            _group(by),
            col("_n").alias("n"),
            col("_all").alias("n_rows"),
            inline("_contests"),
        )
    )


def _group(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct so that their names cannot collide with those in a formula."""
    return (struct(*map(column, by)) if by else lit(0)).alias("_group")


def _aggregate_metrics(
    frame: DataFrame,
    by: Sequence[str],
    formulas: Mapping[str, str],
    metrics: Sequence[str],
    n_rows_sql: str,
) -> DataFrame:
    if unknown := [name for name in metrics if name not in formulas]:
        raise ValueError(
            f"Cannot compute {', '.join(unknown)} from these inputs; choose among {', '.join(formulas)}."
        )
    estimates_sql = ", ".join(f"'{name}', double({formulas[name]})" for name in metrics)
    return (
        frame.groupBy(*[col("_group").getField(name).alias(name) for name in by])
        .agg(
            expr(f"map({estimates_sql}) AS _estimates"),
            expr(f"coalesce(bigint({n_rows_sql}), 0) AS n_rows"),
        )
        .select(
            *map(column, by),
            explode("_estimates").alias("metric", "estimate"),
            "n_rows",
        )
    )
