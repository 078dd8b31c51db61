"""Data cleaning operators. Those that fit statistics compute them on ``training`` and apply them to ``frame``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from modelframe.functions import sqltext
from modelframe.functions.scalar import column
from modelframe.operators.joins import lookup, with_mapped_column
from modelframe.operators.ordering import with_row_numbers
from modelframe.operators.quantiles import group_medians


def is_present_sql(field: StructField) -> str:
    """Build a SQL predicate that excludes null, NaN and infinite values and is simple enough for predicate pushdown."""
    name = sqltext.quote(field.name)
    return (
        f"({name} > double('-inf') AND {name} < double('inf'))"
        if _is_float(field)
        else f"{name} IS NOT NULL"
    )


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    names = [sqltext.quote(name) for name in frame.columns]
    return frame.selectExpr(
        *[
            (
                f"IF({is_present_sql(field)}, {name}, NULL) AS {name}"
                if _is_float(field)
                else name
            )
            for field, name in zip(frame.schema, names)
        ]
    )


def drop_incomplete_rows(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``."""
    return frame.filter(
        " AND ".join(
            ["TRUE", *[is_present_sql(frame.schema[name]) for name in columns]]
        )
    )


def to_long(
    frame: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    name_col: str,
    value_col: str,
    dtype: str,
) -> DataFrame:
    """Unpivot ``columns`` into rows holding the column name (or its mapped label) and the value cast to ``dtype``."""
    labels = columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    quoted_ids = [sqltext.quote(c) for c in id_cols]
    name_col = sqltext.quote(name_col)
    value_col = sqltext.quote(value_col)
    if not labels:
        return frame.selectExpr(
            *quoted_ids,
            f"string(NULL) AS {name_col}",
            f"CAST(NULL AS {dtype}) AS {value_col}",
        ).filter("FALSE")
    pairs = ", ".join(
        f"{sqltext.literal(label)}, CAST({sqltext.quote(c)} AS {dtype})"
        for c, label in labels.items()
    )
    return frame.selectExpr(
        *quoted_ids, f"stack({len(labels)}, {pairs}) AS ({name_col}, {value_col})"
    )


def mode(frame: DataFrame, name: str, order: str) -> object:
    """Return a column's most frequent non-missing value, or None if there is none. Break ties by lowest ``order``."""
    counts = (
        drop_incomplete_rows(frame, [name])
        .groupBy(column(name))
        .agg(count("*").alias("_n"), F.min(order).alias("_at"))
    )
    top_row = counts.orderBy(desc("_n"), "_at").first()
    return top_row[0] if top_row else None


def fill_with_group_median(
    frame: DataFrame, name: str, by: str, training: DataFrame
) -> DataFrame:
    """Impute nulls with the training median of the row's group. Null keys form their own group."""
    joined_df = with_mapped_column(
        frame, group_medians(training, name, [by], "_median"), by, "_median"
    )
    return joined_df.withColumn(name, coalesce(column(name), col("_median"))).drop(
        "_median"
    )


def lump_levels(
    frame: DataFrame, name: str, top_n: int, training: DataFrame, other: str = "Other"
) -> DataFrame:
    """Keep the ``top_n`` most frequent training levels, including ties, and replace the rest with ``other``."""
    counts = (
        training.filter(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias("_n"))
    )
    min_count = counts.orderBy(desc("_n")).limit(top_n).agg(F.min("_n")).scalar()
    joined_df = with_mapped_column(
        frame, counts.filter(col("_n") >= min_count), name, "_n"
    )
    lumped_level = when(
        col("_n").isNotNull() | column(name).isNull(), column(name)
    ).otherwise(other)
    return joined_df.withColumn(name, lumped_level).drop("_n")


def with_group_aggregates(
    frame: DataFrame, aggregates: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``by`` is empty.

    Equivalent to an unbounded window aggregate, but a very large group is reduced map-side instead of being
    shuffled to a single task.
    """
    if not by:
        return frame.withColumns(
            {name: frame.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    aggregated_df = frame.groupBy(*map(column, by)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup(frame, aggregated_df, by)


def with_share(
    frame: DataFrame, amount_col: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the ``amount_col`` total, per group if ``by`` is given."""
    totals_df = with_group_aggregates(frame, {"_whole": F.sum(column(amount_col))}, by)
    return totals_df.withColumn(
        name, try_divide(column(amount_col), col("_whole"))
    ).drop("_whole")


def filter_min_rows(frame: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the column's minimum value, per group if ``by`` is given."""
    with_min_df = with_group_aggregates(frame, {"_least": F.min(column(name))}, by)
    return with_min_df.filter(column(name) == col("_least")).drop("_least")


def order_levels_by_median(
    frame: DataFrame, name: str, value_col: str, levels: Sequence[str], code_col: str
) -> DataFrame:
    """Rank the ``levels`` present in the data by ascending median of ``value_col``, breaking ties by list order."""
    medians = group_medians(
        frame.filter(column(name).isin(*levels)), value_col, [name], "_median"
    )
    window = Window.orderBy("_median", array_position(lit(list(levels)), column(name)))
    return medians.select(column(name), row_number().over(window).alias(code_col))


def level_dictionary(
    frame: DataFrame,
    columns: Sequence[str],
    seen_by: str,
    median_of: str,
    first: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``n_rows``, ``share`` and three 1-based codes for each column (``variable``) and non-null ``level``.

    ``sorted_code`` uses code point order, with the reference level from ``first`` placed first. ``seen_code``
    orders levels by their minimum ``seen_by``. ``median_code`` orders them by their median of ``median_of``, nulls
    last. There is no limit on column cardinality.
    """
    long_df = to_long(
        frame, [seen_by, median_of], columns, "variable", "level", "string"
    ).filter("level IS NOT NULL")
    keys = ["variable", "level"]
    level_stats = (
        long_df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), F.min(column(seen_by)).alias("_seen"))
        .join(group_medians(long_df, median_of, keys, "_median"), keys, "left")
    )
    reference_level_sql = sqltext.case(
        "variable",
        {name: sqltext.literal(level) for name, level in (first or {}).items()},
    )
    # Stack the three orderings so they share one distributed sort.
    sort_keys_df = with_share(level_stats, "n_rows", "share", ["variable"]).selectExpr(
        *keys,
        "n_rows",
        "share",
        f"""stack(3, 'sorted_code', NOT level <=> {reference_level_sql}, NULL, NULL,
                     'seen_code', FALSE, _seen, NULL,
                     'median_code', _median IS NULL, NULL, _median) AS (_order, _late, _seen, _median)""",
    )
    ranked_df = with_row_numbers(
        sort_keys_df,
        ["_late", "_seen", "_median", "level"],
        "_code",
        ["variable", "_order"],
    )
    code_names = ("sorted_code", "seen_code", "median_code")
    code_exprs = [
        F.max(when(col("_order") == name, col("_code"))).alias(name)
        for name in code_names
    ]
    return ranked_df.groupBy(*keys, "n_rows", "share").agg(*code_exprs)


def build_safe_column_names(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a unique, sanitized ``column_name`` for each column (``variable``) and non-null ``level``.

    ``stem`` joins the variable and level in lowercase, replacing each run of characters other than ASCII letters and
    digits with an underscore. Duplicates after the first get a ``__<n>`` suffix, which cannot collide because stems
    never contain a double underscore.
    """
    levels = (
        to_long(frame, [], columns, "variable", "level", "string")
        .filter("level IS NOT NULL")
        .distinct()
    )
    stem = lower(
        regexp_replace(concat_ws("_", "variable", "level"), "[^A-Za-z0-9]+", "_")
    )
    numbered_df = with_row_numbers(
        levels.withColumn("stem", stem), ["variable", "level"], "_number", ["stem"]
    )
    unique_name = concat_ws("__", "stem", when(col("_number") > 1, col("_number")))
    return numbered_df.select(
        "variable", "level", "stem", unique_name.alias("column_name")
    )


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
