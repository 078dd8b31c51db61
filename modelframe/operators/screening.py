"""Screen for constant and correlated features in an indicator (one-hot) matrix that is too wide to materialize.

The correlation of two indicators follows from their individual counts and their co-occurrence count. Only co-occurring
pairs of levels need to be enumerated, and their number is bounded by the row count. Two levels that never co-occur
can only be strongly correlated if one of them covers a large fraction of all rows, which few levels can.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from modelframe.functions import sqltext
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.moments import Moments, table_moments
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.runtime import materialize, create_local_df, union_all

CONSTANT = "constant"
CORRELATED = "correlated"
KEPT = "kept"

_FEATURE_TYPE = "struct<position: int, level: string>"


def screen_indicators(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    threshold: float = 0.9,
) -> DataFrame:
    """Return the mean, sample standard deviation and ``status`` of each numeric column and indicator.

    Each categorical column has an indicator for every level except its first. No two ``kept`` features have an
    absolute correlation above ``threshold``, and every ``correlated`` feature exceeds it with a kept feature. Within a
    correlated pair, the earlier column, then the earlier level, is preferred.
    """
    spark = df.sparkSession
    feature_cols = [*numeric_cols, *categorical_cols]
    complete_df = drop_incomplete_rows(df, feature_cols)
    moments = table_moments(complete_df, numeric_cols)
    if (n_rows := moments.count if numeric_cols else complete_df.count()) == 0:
        empty_stats = [(name, None, None, None, CONSTANT) for name in numeric_cols]
        return create_local_df(
            spark,
            empty_stats,
            "variable string, level string, mean double, sd double, status string",
        )
    scale = moments.scale()
    indicator_exprs = [
        f"struct({position} AS position, string({sqltext.quote(name)}) AS level)"
        for position, name in enumerate(categorical_cols, len(numeric_cols))
    ]
    zscore_exprs = [
        f"({sqltext.quote(name)} - {sqltext.literal(moments.mean[i])}) / {sqltext.literal(scale[i])} AS z{i}"
        for i, name in enumerate(numeric_cols)
    ]
    levels = _compute_level_stats(
        complete_df.selectExpr(
            f"explode(array({', '.join(indicator_exprs)})) AS feature", *zscore_exprs
        ),
        n_rows,
    )
    correlated_pairs = union_all(
        [
            _numeric_correlations(levels.frame, moments),
            _indicator_correlations(
                complete_df, indicator_exprs, levels, n_rows, threshold
            ),
        ]
    ).filter(F.abs("correlation") > threshold)
    dropped_df = _find_features_to_drop(
        correlated_pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
    )

    stddevs = moments.deviation(sample=True)
    numeric_stats = [
        ((i, None), moments.mean[i], stddevs[i] if n_rows > 1 else None)
        for i in range(len(numeric_cols))
    ]
    features = create_local_df(
        spark, numeric_stats, f"feature {_FEATURE_TYPE}, mean double, sd double"
    ).unionByName(
        levels.frame.selectExpr(
            "feature",
            "share AS mean",
            f"sqrt(share * (1 - share) * {n_rows} / {n_rows - 1}) AS sd",
        )
    )
    status = (
        when(col("dropped"), CORRELATED).when(col("sd") > 0, KEPT).otherwise(CONSTANT)
    )
    return features.join(
        dropped_df.withColumn("dropped", lit(True)), "feature", "left"
    ).select(
        lit(feature_cols)[col("feature.position")].alias("variable"),
        "feature.level",
        "mean",
        "sd",
        status.alias("status"),
    )


def _compute_level_stats(exploded_df: DataFrame, n_rows: int) -> SizedTable:
    """Compute each non-baseline level's relative frequency and its covariances with the numeric columns."""
    covariances = array(
        *[F.sum(name) / n_rows for name in exploded_df.columns[1:]]
    ).cast("array<double>")
    levels = exploded_df.groupBy("feature").agg(
        (count("*") / n_rows).alias("share"), covariances.alias("covariances")
    )
    levels = materialize(levels)
    baselines = (
        levels.groupBy("feature.position")
        .agg(F.min("feature").alias("feature"))
        .select("feature")
    )
    return SizedTable.of(levels.join(broadcast(baselines), "feature", "left_anti"))


def _indicator_stddev(proportion_col: str) -> Column:
    return sqrt(col(proportion_col) * (1 - col(proportion_col)))


def _numeric_correlations(levels: DataFrame, moments: Moments) -> DataFrame:
    """Compute the correlations of the numeric columns with each other and with every indicator."""
    corr_matrix = moments.correlation()
    numeric_pairs = [
        ((a, None), (b, None), corr_matrix[a, b])
        for a, b in combinations(range(len(corr_matrix)), 2)
    ]
    numeric_indicator_pairs = levels.select(
        "feature", "share", posexplode("covariances").alias("position", "covariance")
    ).select(
        expr("struct(position, string(NULL) AS level) AS a"),
        col("feature").alias("b"),
        (col("covariance") / _indicator_stddev("share")).alias("correlation"),
    )
    schema = f"a {_FEATURE_TYPE}, b {_FEATURE_TYPE}, correlation double"
    return numeric_indicator_pairs.unionByName(
        create_local_df(levels.sparkSession, numeric_pairs, schema)
    )


def _indicator_correlations(
    df: DataFrame,
    indicator_exprs: list[str],
    levels: SizedTable,
    n_rows: int,
    threshold: float,
) -> DataFrame:
    """Compute the correlations of all indicator pairs that could exceed the threshold."""
    frequent_levels = (
        levels.frame.filter(col("share") > threshold / (1 + threshold))
        .agg(collect_list("feature"))
        .scalar()
    )
    candidates = (
        levels.frame.withColumn("large", frequent_levels)
        .select("feature", explode("large").alias("other"))
        .filter("feature != other")
        .selectExpr(
            "least(feature, other) AS a", "greatest(feature, other) AS b", "0 AS rows"
        )
    )
    if cooccurrence_exprs := [
        f"struct({a} AS a, {b} AS b, 1 AS rows)"
        for a, b in combinations(indicator_exprs, 2)
    ]:
        candidates = candidates.unionByName(
            df.selectExpr(f"inline(array({', '.join(cooccurrence_exprs)}))")
        )
    pairs = candidates.groupBy("a", "b").agg((F.sum("rows") / n_rows).alias("both"))
    pairs = lookup(
        pairs,
        levels.narrowed(
            lambda table: table.selectExpr("feature AS a", "share AS share_a")
        ),
        ["a"],
    )
    pairs = lookup(
        pairs,
        levels.narrowed(
            lambda table: table.selectExpr("feature AS b", "share AS share_b")
        ),
        ["b"],
    )
    covariance = col("both") - col("share_a") * col("share_b")
    return pairs.select(
        "a",
        "b",
        (
            covariance / (_indicator_stddev("share_a") * _indicator_stddev("share_b"))
        ).alias("correlation"),
    )


def _find_features_to_drop(correlated_pairs: DataFrame) -> DataFrame:
    """Return the features dropped by greedy selection in feature order, given pairs with ``a`` before ``b``.

    Each iteration keeps every feature that is not paired with an earlier unresolved feature, and drops the features
    correlated with it.
    """
    unresolved = SizedTable.of(correlated_pairs)
    dropped_dfs = [unresolved.frame.select(col("b").alias("feature")).filter("FALSE")]
    while unresolved.n_rows:
        pairs = unresolved.frame
        to_drop_df = materialize(
            pairs.join(pairs.select(col("b").alias("a")), "a", "left_anti")
            .select("b")
            .distinct()
        )
        dropped_dfs.append(to_drop_df.toDF("feature"))
        unresolved = SizedTable.of(
            pairs.join(to_drop_df, "b", "left_anti").join(
                to_drop_df.toDF("a"), "a", "left_anti"
            )
        )
    return union_all(dropped_dfs)
