"""Exact, linearly interpolated quantiles for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr

from modelframe.functions import sqltext
from modelframe.functions.scalar import column, is_finite
from modelframe.operators.ordering import with_running_totals
from modelframe.runtime import GROUP_ROWS_KEY, get_size_limit


def group_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Return one row with a ``quantiles`` array for each group that has a finite value.

    Values are pre-aggregated into counts, so duplicates add no cost. Spark's exact percentile holds a group's distinct
    values in one task and is used only when cardinality is known to be low; otherwise they are ranked across the
    cluster. Pass a known upper bound on the group size as ``max_rows`` to skip the cardinality check for small groups.
    """
    values = df.filter(is_finite(value_col)).select(
        *map(column, by), column(value_col).cast("double").alias("_value")
    )
    counts = values.groupBy(*map(column, by), "_value").agg(count("*").alias("_copies"))
    return _aggregate_quantiles(counts, values, probabilities, by, max_rows)


def quantiles_from_counts(
    counts: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Compute ``group_quantiles`` from a frequency table of each group's distinct ``value`` and its ``count``."""
    counts = counts.filter(is_finite("value")).withColumnsRenamed(
        {"value": "_value", "count": "_copies"}
    )
    return _aggregate_quantiles(counts, counts, probabilities, by, max_rows)


def quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float]:
    """Return the quantiles of an entire column, or an empty list if it has no finite value."""
    row = group_quantiles(df, value_col, probabilities).first()
    return list(row["quantiles"]) if row else []


def group_medians(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str = "median"
) -> DataFrame:
    """Return one row with the median for each group that has a finite value."""
    return group_quantiles(df, value_col, [0.5], by).select(
        *map(column, by), col("quantiles")[0].alias(output_col)
    )


def _aggregate_quantiles(
    counts: DataFrame,
    values: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str],
    max_rows: int | None,
) -> DataFrame:
    size_limit = get_size_limit(counts.sparkSession, GROUP_ROWS_KEY)
    if (max_rows is None or max_rows > size_limit) and _max_distinct_count(
        values, by
    ) > size_limit:
        return _quantiles_by_rank(counts, probabilities, by)
    percentile_expr = expr(
        f"percentile(_value, {sqltext.array(map(float, probabilities))}, _copies) AS quantiles"
    )
    return (
        counts.groupBy(*map(column, by))
        .agg(percentile_expr)
        .filter(col("quantiles").isNotNull())
    )


def _max_distinct_count(values: DataFrame, by: Sequence[str]) -> int:
    distinct_counts = values.groupBy(*map(column, by)).agg(
        approx_count_distinct("_value", 0.2).alias("n")
    )
    return distinct_counts.agg(F.max("n")).first()[0] or 0


def _quantiles_by_rank(
    counts: DataFrame, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    ranked_df = with_running_totals(
        counts, ["_value"], {"_through": col("_copies")}, by
    )
    # A value spans the 0-based positions from _through - _copies to _through - 1; a quantile needs at most two values.
    positions_sql = f"""inline(filter(
        transform({sqltext.array(map(float, probabilities))},
                  (p, i) -> named_struct('_index', i, '_position', p * (_through_total - 1))),
        wanted -> wanted._position > _through - _copies - 1 AND wanted._position < _through))"""
    interpolation_sql = "min(_value) + (max(_value) - min(_value)) * (_position - floor(_position)) AS _quantile"
    return (
        ranked_df.select(*map(column, by), "_value", expr(positions_sql))
        .groupBy(*map(column, by), "_index", "_position")
        .agg(expr(interpolation_sql))
        .groupBy(*map(column, by))
        .agg(
            expr(
                "sort_array(collect_list(struct(_index, _quantile)))._quantile AS quantiles"
            )
        )
    )
