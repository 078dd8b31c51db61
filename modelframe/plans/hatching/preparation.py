"""Exploratory analysis, resampling and class balancing for the embryo hatching dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelframe.functions.scalar import is_finite
from modelframe.operators.balance import LabeledPoints
from modelframe.operators.profile import box_stats, histogram
from modelframe.operators.resamples import with_bootstrap_draws
from modelframe.operators.splits import (
    PART,
    assign_folds,
    quantile_strata,
    random_split,
    validation_split,
)
from modelframe.operators.wrangle import to_long
from modelframe.plans.outputs import publish_outputs
from modelframe.sources.tables import read_table
from modelframe.steps.rows import append_synthetic_rows

TABLE = "frog_embryos"
KEY = "embryo_id"
OUTCOME = "latency"
CATEGORICAL_COLUMNS = ("treatment", "reflex", "t_o_d")


def read_embryos_with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embryos with a non-null, finite hatching latency."""
    return read_table(spark, data_dir, TABLE).filter(is_finite(OUTCOME))


def latency_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency quartiles, whiskers and outlier counts per treatment and per reflex."""
    long_df = to_long(
        read_embryos_with_latency(spark, data_dir),
        [OUTCOME],
        ["treatment", "reflex"],
        "variable",
        "level",
        "string",
    )
    return box_stats(long_df, OUTCOME, ["variable", "level"])


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a latency histogram with 20 equal-width bins. The long tail is the reason to stratify splits."""
    long_df = to_long(
        read_embryos_with_latency(spark, data_dir),
        [],
        [OUTCOME],
        "variable",
        "value",
        "double",
    )
    return histogram(long_df, "value", 20, ["variable"]).drop("variable")


def stratified_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a latency-stratified train/validation/test split, a cheap alternative to cross-validation on large data.

    Assigns 20% of each latency quartile to ``test``, then 25% of each quartile of the remainder to ``validation``.
    """
    split_df = random_split(
        read_embryos_with_latency(spark, data_dir), KEY, 0.8, seed=123, strata=OUTCOME
    )
    return validation_split(split_df, KEY, 0.75, seed=853, strata=OUTCOME).select(
        KEY, OUTCOME, PART
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 123
) -> DataFrame:
    """Return each embryo's latency quartile and cross-validation fold, with folds stratified by quartile.

    ``cross_validation`` assigns the same folds for the same seed and strata, and provides the rows of each fold.
    """
    embryos_df = read_embryos_with_latency(spark, data_dir)
    stratified_df = embryos_df.select(
        KEY, quantile_strata(embryos_df, OUTCOME).alias("stratum")
    )
    return assign_folds(stratified_df, KEY, folds, seed=seed, strata=col("stratum"))


def bootstrap_resamples(
    spark: SparkSession, data_dir: str, times: int = 10, seed: int = 322
) -> DataFrame:
    """Return each embryo's draw count per bootstrap resample. Out-of-bag rows form the assessment set."""
    draws_df = with_bootstrap_draws(
        read_embryos_with_latency(spark, data_dir).select(KEY), KEY, times, seed=seed
    )
    return draws_df.selectExpr(
        KEY, "posexplode(draws) AS (position, n_draws)"
    ).selectExpr(
        "position + 1 AS resample",
        KEY,
        "n_draws",
        "IF(n_draws = 0, 'assessment', 'analysis') AS part",
    )


def mixed_type_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 123
) -> DataFrame:
    """Generate synthetic minority-class rows to balance the ``hatched`` classes among complete rows.

    Each row interpolates between a real embryo and one of its five nearest neighbors by age, and uses the mode of those
    neighbors for treatment, reflex and time of day. Writes real and synthetic rows together as ``balanced``.
    """
    embryos_df = read_table(spark, data_dir, TABLE).filter(
        col("hatched").isin("yes", "no")
    )
    points = LabeledPoints(embryos_df, KEY, "hatched", ["age"], CATEGORICAL_COLUMNS)
    synthetic_df = points.interpolate(seed=seed)
    return publish_outputs(
        synthetic_df,
        output_dir,
        lambda: {"balanced": append_synthetic_rows(points.rows, synthetic_df)},
    )
