"""Curves that show how well scores rank the rows of a class above the rest.

Every function takes ``scores``, which maps each class of interest to the column that holds its probability, and
returns one curve per ``class_label`` and group. Rows are first reduced to counts per distinct score, so ties form
one point and cost nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from modelframe.functions import sqltext
from modelframe.functions.scalar import column
from modelframe.operators.ordering import with_running_totals
from modelframe.operators.wrangle import to_long
from modelframe.runtime import create_local_df


def filter_scored_rows(
    frame: DataFrame, truth: str, scores: Mapping[str, str]
) -> DataFrame:
    """The rows with a truth whose probabilities all lie between 0 and 1."""
    valid = [f"{sqltext.quote(name)} BETWEEN 0 AND 1" for name in scores.values()]
    return frame.filter(" AND ".join([f"{sqltext.quote(truth)} IS NOT NULL", *valid]))


def explode_class_scores(
    frame: DataFrame, truth: str, scores: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """One row per scored row and class: the group, ``_truth``, ``class_label`` and its score as ``threshold``."""
    rows = filter_scored_rows(frame, truth, scores).withColumn(
        "_truth", column(truth).cast("string")
    )
    labels = {name: level for level, name in scores.items()}
    return to_long(rows, [*by, "_truth"], labels, "class_label", "threshold", "double")


def roc_curve(
    frame: DataFrame, truth: str, scores: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Sensitivity and specificity at every distinct score, between two end points that have no threshold.

    A curve that lacks events or non-events has no rows.
    """
    counts = _event_counts(frame, truth, scores, by)
    amounts = {"point": lit(1), "_events": col("events"), "_others": col("others")}
    ranked = with_running_totals(counts, ["threshold"], amounts, [*by, "class_label"])
    points = """stack(3,
        point = 1, 0L, double(NULL), 1D, 0D,
        TRUE, point, threshold, (_events_total - _events + events) / _events_total, (_others - others) / _others_total,
        point = point_total, point + 1, double(NULL), 0D, 1D) AS (_used, point, threshold, sensitivity, specificity)"""
    return (
        ranked.filter("_events_total > 0 AND _others_total > 0")
        .select(*map(column, by), "class_label", expr(points))
        .filter("_used")
        .drop("_used")
    )


def gain_curve(
    frame: DataFrame, truth: str, scores: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Gain (recall), lift and precision when all rows at or above each distinct score are tested."""
    counts = _event_counts(frame, truth, scores, by)
    amounts = {"n_tested": col("events") + col("others"), "n_found": col("events")}
    ranked = with_running_totals(
        counts, [desc("threshold")], amounts, [*by, "class_label"]
    )
    return ranked.filter("n_found_total > 0").selectExpr(
        *map(sqltext.quote, by),
        "class_label",
        "threshold",
        "n_tested",
        "n_found",
        "100 * n_tested / n_tested_total AS pct_tested",
        "100 * n_found / n_found_total AS pct_found",
        "(n_found / n_found_total) / (n_tested / n_tested_total) AS lift",
        "n_found / n_tested AS precision",
    )


def threshold_sweep(
    frame: DataFrame, truth: str, event: str, score: str, cutoffs: Sequence[float]
) -> DataFrame:
    """The confusion counts and rates of calling every score at or above a cut-off an event, for each cut-off.

    Rows are only counted by how many cut-offs they reach, so the scan costs the same for any number of them.
    """
    cutoffs = sorted(map(float, cutoffs))
    missed = sqltext.count_edges_below(
        "-threshold", [-cutoff for cutoff in reversed(cutoffs)]
    )
    bands = (
        explode_class_scores(frame, truth, {event: score})
        .groupBy(
            expr("_truth = class_label AS is_event"),
            expr(f"{len(cutoffs)} - {missed} AS reached"),
        )
        .count()
    )
    # An empty band makes every cut-off appear even if there are no rows.
    empty_band = create_local_df(
        frame.sparkSession,
        [(False, 0, 0)],
        "is_event boolean, reached int, count bigint",
    )
    is_event = col("is_event")
    called = col("reached") > col("position")
    cells = {
        "tp": is_event & called,
        "fn": is_event & ~called,
        "fp": ~is_event & called,
        "tn": ~is_event & ~called,
    }
    return (
        bands.union(empty_band)
        .selectExpr("*", f"posexplode({sqltext.array(cutoffs)}) AS (position, cutoff)")
        .groupBy("cutoff")
        .agg(
            *[
                F.sum(col("count") * inside.cast("int")).alias(cell)
                for cell, inside in cells.items()
            ]
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "try_divide(tp + tn, tp + fn + fp + tn) AS accuracy",
        )
    )


def approximate_roc(
    frame: DataFrame, truth: str, event: str, score: str, resolution: int = 2000
) -> DataFrame:
    """Sensitivity at every whole percent of false positives, and the ROC area, from one scan without a sort.

    Each class is replaced by ``resolution`` evenly spaced quantiles from a mergeable sketch. That moves its
    distribution function by less than ``0.75 / resolution``, which bounds the error of both rates and, doubled,
    that of the area. Tied scores stay tied. There are no rows if either class is absent.
    """
    # One text is parsed and planned much faster than thousands of constants.
    positions = ",".join(str((step + 0.5) / resolution) for step in range(resolution))
    sketch = f"percentile_approx(threshold, CAST(split('{positions}', ',') AS array<double>), {4 * resolution})"
    marks = (
        explode_class_scores(frame, truth, {event: score})
        .groupBy(expr("_truth = class_label AS is_event"))
        .agg(count("*").alias("n"), expr(sketch).alias("marks"))
        .selectExpr("is_event", "n", "explode(marks) AS mark")
        .groupBy("mark")
        .agg(
            expr("count_if(is_event) AS up"),
            expr("count_if(NOT is_event) AS across"),
            expr("max(IF(is_event, n, 0)) AS n_events"),
            expr("max(IF(is_event, 0, n)) AS n_non_events"),
        )
    )
    # From here on there are at most 2 * resolution rows.
    so_far = Window.orderBy(desc("mark"))
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    segments = marks.withColumns(
        {"top": F.sum("up").over(so_far), "right": F.sum("across").over(so_far)}
    ).withColumns(
        {
            "roc_auc": F.sum(expr("across * (top - up / 2)")).over(whole)
            / resolution**2,
            "n_events": F.max("n_events").over(whole),
            "n_non_events": F.max("n_non_events").over(whole),
        }
    )
    percents = f"sequence(int(100 * (right - across) div {resolution}), int(100 * right div {resolution}))"
    at = f"fpr_pct * {resolution} / 100"
    height = (
        f"(top - coalesce(up * try_divide(right - {at}, across), 0)) / {resolution}"
    )
    constants = [
        F.max(name).alias(name) for name in ("roc_auc", "n_events", "n_non_events")
    ]
    return (
        segments.filter("n_events > 0 AND n_non_events > 0")
        .selectExpr("*", f"explode({percents}) AS fpr_pct")
        .filter(f"{at} BETWEEN right - across AND right")
        .groupBy("fpr_pct")
        .agg(expr(f"max({height}) AS sensitivity"), *constants)
    )


def _event_counts(
    frame: DataFrame, truth: str, scores: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    return (
        explode_class_scores(frame, truth, scores, by)
        .groupBy(*map(column, by), "class_label", "threshold")
        .agg(
            expr("count_if(_truth = class_label) AS events"),
            expr("count_if(_truth != class_label) AS others"),
        )
    )
