"""Exploratory analysis of the passengers dataset: missing values, distributions and survival rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelframe.functions.scalar import cut, first_match, interval_labels
from modelframe.operators import profile
from modelframe.operators.joins import lookup
from modelframe.operators.ordering import with_ranks
from modelframe.operators.wrangle import order_levels_by_median, to_long
from modelframe.plans.passengers.cleaning import (
    HOLDOUT,
    LABELED,
    OUTCOME,
    PREDICTORS,
    TITLE_PATTERN,
    clean,
    read_holdout,
    read_labeled,
    load_passengers_with_outcome,
)
from modelframe.runtime import materialize, materialize_parquet, union_all

_BREAKDOWNS = {
    "overall": [],
    "class_gender": ["travel_class", "gender"],
    "gender": ["gender"],
    "title": ["title"],
}
_AGE_BREAKS = (0, 20, 40, 60, 80)
_HISTOGRAM_BINS = 30


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per column in the labeled and holdout tables, before and after cleaning."""
    labeled_df = read_labeled(spark, data_dir)
    holdout_df = read_holdout(spark, data_dir)
    cleaned_df = clean(labeled_df, holdout_df)
    tables = {
        (LABELED, "raw"): labeled_df,
        (HOLDOUT, "raw"): holdout_df,
        (LABELED, "clean"): cleaned_df.filter(col("source") == LABELED).select(
            OUTCOME, *PREDICTORS
        ),
        (HOLDOUT, "clean"): cleaned_df.filter(col("source") == HOLDOUT).select(
            *PREDICTORS
        ),
    }
    return union_all(
        profile.missing_summary(df).select(
            lit(source).alias("source"), lit(stage).alias("stage"), "*"
        )
        for (source, stage), df in tables.items()
    )


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw category frequencies in the labeled and holdout tables to find unseen levels and distribution shift."""
    tables = {
        LABELED: read_labeled(spark, data_dir),
        HOLDOUT: read_holdout(spark, data_dir),
    }
    tables_with_titles = {
        name: df.withColumn("title", first_match("full_name", TITLE_PATTERN))
        for name, df in tables.items()
    }
    return profile.compare_levels(
        tables_with_titles, ["pclass", "sex", "ticket", "cabin", "embarked", "title"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, moments, exact quartiles and most frequent levels for each cleaned column."""
    return profile.column_profile(
        materialize_parquet(
            clean(read_labeled(spark, data_dir)).select(OUTCOME, *PREDICTORS)
        )
    )


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates overall, by gender, by title and by class and gender, ranked within each breakdown."""
    rates_df = profile.event_rates(
        load_passengers_with_outcome(spark, data_dir), _is_survivor(), _BREAKDOWNS
    )
    return with_ranks(rates_df, "rate", "rank", ["breakdown"]).withColumnRenamed(
        "n_events", "n_survived"
    )


def age_band_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates per 20-year age band and gender, with the bands ordered by their median rate."""
    binned_df = load_passengers_with_outcome(spark, data_dir).withColumn(
        "age_band", cut("age", _AGE_BREAKS)
    )
    rates_df = materialize(
        profile.event_rates(
            binned_df, _is_survivor(), {"bands": ["age_band", "gender"]}
        ).drop("breakdown")
    )
    band_order = order_levels_by_median(
        rates_df, "age_band", "rate", interval_labels(_AGE_BREAKS), "band_order"
    )
    return lookup(rates_df, band_order, ["age_band"]).withColumnRenamed(
        "n_events", "n_survived"
    )


def outcome_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of adjusted fare and family age for survivors and non-survivors, using shared bins."""
    passengers_df = load_passengers_with_outcome(spark, data_dir)
    long_df = to_long(
        passengers_df,
        [OUTCOME],
        ["fare_adjusted", "family_age"],
        "variable",
        "value",
        "double",
    )
    return profile.histogram(
        long_df, "value", _HISTOGRAM_BINS, ["variable"], series=(OUTCOME, ["yes", "no"])
    )


def _is_survivor() -> Column:
    return col(OUTCOME) == "yes"
