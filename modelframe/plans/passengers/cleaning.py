"""Data cleaning and feature engineering for the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from modelframe.functions.scalar import first_match, if_else, recode
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.wrangle import (
    drop_incomplete_rows,
    fill_with_group_median,
    lump_levels,
    mode,
    to_long,
    nullify_non_finite,
)
from modelframe.plans.outputs import publish_outputs
from modelframe.plans.passengers.ingest import PASSENGER_SCHEMA
from modelframe.runtime import run_concurrently, materialize_parquet
from modelframe.sources.tables import read_table
from modelframe.steps import ImputeMedian, Indicators, Normalize
from modelframe.workflow import Preprocessor

KEY, OUTCOME = "passenger_id", "survived"
LABELED, HOLDOUT = "labeled", "holdout"
PREDICTORS = (
    "travel_class",
    "gender",
    "age",
    "alone",
    "port",
    "title",
    "fare_adjusted",
    "family_age",
)
CATEGORICAL_COLUMNS = ("travel_class", "gender", "alone", "port", "title")

_BASE_PREPROCESSOR = Preprocessor(outcome=OUTCOME, event="yes", predictors=PREDICTORS)
IMPUTED_PREPROCESSOR = _BASE_PREPROCESSOR.then(ImputeMedian())
STANDARDIZED_PREPROCESSOR = IMPUTED_PREPROCESSOR.then(Normalize(), Indicators())
# Imputing last also fills the indicator columns for missing or unseen categories, so every passenger can be scored.
NUMERIC_PREPROCESSOR = _BASE_PREPROCESSOR.then(Indicators(), ImputeMedian())

# A title is the first sequence of letters followed by a period, such as "Mrs.".
TITLE_PATTERN = r"(?<![A-Za-z])[A-Za-z]++\."
_NUM_TOP_TITLES = 4
_TRAVEL_CLASSES = {1: "first", 2: "second", 3: "third"}
# Years of age equivalent to one additional family member in the family_age feature.
_YEARS_PER_FAMILY_MEMBER = 70


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled passengers and validate the schema."""
    return read_table(spark, data_dir, "passengers", PASSENGER_SCHEMA)


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabeled holdout passengers and validate the schema."""
    return read_table(
        spark,
        data_dir,
        "holdout_passengers",
        PASSENGER_SCHEMA.replace("survived int, ", ""),
    )


def clean(labeled_df: DataFrame, holdout_df: DataFrame | None = None) -> DataFrame:
    """Recode categories, extract titles, impute missing values and derive family and fare features.

    The most frequent port, top titles and median ages are computed from labeled rows only. Each fare is divided by
    the number of passengers with that ticket in the same source table.
    """
    passengers_df = labeled_df.withColumn("source", lit(LABELED))
    if holdout_df is not None:
        passengers_df = passengers_df.unionByName(
            holdout_df.drop(OUTCOME).withColumn("source", lit(HOLDOUT)),
            allowMissingColumns=True,
        )
    is_labeled = col("source") == LABELED
    shared_tickets_df = (
        passengers_df.filter("ticket IS NOT NULL")
        .groupBy("source", "ticket")
        .count()
        .filter("count > 1")
    )

    def extract_titles_and_impute_ages() -> DataFrame:
        with_titles_df = nullify_non_finite(passengers_df).withColumn(
            "title", first_match("full_name", TITLE_PATTERN)
        )
        lumped_df = lump_levels(
            with_titles_df, "title", _NUM_TOP_TITLES, with_titles_df.filter(is_labeled)
        )
        return fill_with_group_median(
            lumped_df, "age", "title", lumped_df.filter(is_labeled)
        )

    imputed_df, most_frequent_port, ticket_counts = run_concurrently(
        passengers_df.sparkSession,
        [
            extract_titles_and_impute_ages,
            lambda: mode(labeled_df, "embarked", order=KEY),
            lambda: SizedTable.of(shared_tickets_df),
        ],
    )
    num_relatives = col("sib_sp").cast("long") + col("parch")
    return lookup(imputed_df, ticket_counts, ["source", "ticket"]).select(
        "source",
        KEY,
        if_else(col(OUTCOME) == 1, "yes", "no").alias(OUTCOME),
        recode("pclass", _TRAVEL_CLASSES).alias("travel_class"),
        col("sex").alias("gender"),
        "age",
        if_else(num_relatives == 0, "yes", "no").alias("alone"),
        coalesce("embarked", lit(most_frequent_port)).alias("port"),
        "title",
        (col("fare") / coalesce("count", lit(1))).alias("fare_adjusted"),
        (num_relatives + 1 + col("age") / _YEARS_PER_FAMILY_MEMBER).alias("family_age"),
    )


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled and holdout passengers and apply the same cleaning to both."""
    return clean(read_labeled(spark, data_dir), read_holdout(spark, data_dir))


def load_passengers_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned passengers with a non-null outcome."""
    return clean(read_labeled(spark, data_dir)).filter(col(OUTCOME).isNotNull())


def filter_training_rows(passengers_df: DataFrame) -> DataFrame:
    """Drop cleaned passenger rows that are missing the outcome or any categorical value."""
    return drop_incomplete_rows(passengers_df, [OUTCOME, *CATEGORICAL_COLUMNS])


def model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return imputed, standardized numeric features and category indicators, one row per passenger and feature.

    Writes the medians, means, standard deviations and category levels of the training rows as ``learned``.
    """
    passengers_df = materialize_parquet(cleaned(spark, data_dir))
    fitted = STANDARDIZED_PREPROCESSOR.fit(filter_training_rows(passengers_df))
    wide_df = fitted.transform(passengers_df)
    features_df = to_long(
        wide_df, ["source", KEY], fitted.predictor_labels, "feature", "value", "double"
    )
    return publish_outputs(
        features_df,
        output_dir,
        lambda: {"learned": fitted.learned(spark), "features": fitted},
    )
