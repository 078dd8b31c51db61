"""Exploratory analysis, train/test splitting and feature engineering for the homes dataset."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10, when

from modelframe.functions import selectors
from modelframe.functions.scalar import finite_or_null, is_positive
from modelframe.models import LinearRegression
from modelframe.operators import profile
from modelframe.operators.splits import (
    PART,
    TEST,
    TRAIN,
    quantile_strata,
    random_split,
    filter_parts,
)
from modelframe.operators.wrangle import to_long
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import create_local_df, ensure_min_partitions, union_all
from modelframe.sources.tables import read_table
from modelframe.steps import (
    Derive,
    DropDependent,
    DropIncomplete,
    KeepRows,
    Log,
    NaturalSpline,
    PrincipalComponents,
)
from modelframe.workflow import (
    Preprocessor,
    Workflow,
    fit_workflows,
    make_full_data_split,
)

KEY = "home_id"
PRICE = "sale_price"
LOG_PRICE = "log_price"

_COLUMN_ROLES = {KEY: selectors.ID, "address": selectors.ID, PRICE: selectors.OUTCOME}
_COLUMN_SELECTORS = {
    "is_numeric_predictor": selectors.NUMERIC_PREDICTORS,
    "is_size": selectors.PREDICTORS & selectors.matches("_sf$|gr_liv"),
    "is_location": selectors.PREDICTORS & selectors.ends_with("tude"),
}
_HISTOGRAM_BINS = 50
_SMOOTHER_FLEXIBILITIES = (2, 5, 20, 100)
_SMOOTHER_POINTS = 80


def read_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all homes. Duplicate records with different IDs are treated as separate homes."""
    return read_table(spark, data_dir, "homes")


def with_log_price(homes_df: DataFrame) -> DataFrame:
    """Add the log10 price outcome column, which is null for unsold homes and gifts."""
    return homes_df.withColumn(LOG_PRICE, log10(finite_or_null(PRICE)))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read homes with a positive sale price and add the log price."""
    return with_log_price(read_homes(spark, data_dir).filter(is_positive(PRICE)))


def split_by_price(sales_df: DataFrame, seed: int = 502) -> DataFrame:
    """Add ``stratum`` (the price quartile) and ``part``, assigning 80% of each quartile to ``train``."""
    stratified_df = sales_df.withColumn("stratum", quantile_strata(sales_df, PRICE))
    return random_split(stratified_df, KEY, 0.8, seed=seed, strata=col("stratum"))


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a train/test split stratified by price. Writes ``train`` and ``test`` with all source columns."""
    split_df = split_by_price(read_homes(spark, data_dir).filter(is_positive(PRICE)))
    return publish_outputs(
        split_df.select(KEY, "stratum", PART),
        output_dir,
        lambda: {
            part: filter_parts(split_df, part).drop("stratum", PART)
            for part in (TRAIN, TEST)
        },
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's kind, role, missing and distinct counts, and which of three common selectors match it."""
    homes_df = read_homes(spark, data_dir)
    selector_flags = [
        col("column_name")
        .isin(selectors.resolve_columns(selector, homes_df.schema, _COLUMN_ROLES))
        .alias(name)
        for name, selector in _COLUMN_SELECTORS.items()
    ]
    summary_df = profile.describe_columns(
        ensure_min_partitions(homes_df), _COLUMN_ROLES
    )
    return summary_df.select(
        "column_name",
        "position",
        "kind",
        "role",
        *selector_flags,
        "n_rows",
        "n_missing",
        "n_distinct",
    )


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in a single scan, with approximate quartiles and distinct counts."""
    homes_df = read_homes(spark, data_dir)
    return profile.approximate_profile(
        homes_df, [PRICE, *_measurement_columns(homes_df)]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among log price and the numeric predictors, using pairwise-complete rows."""
    homes_df = read_homes(spark, data_dir)
    numeric_cols = selectors.resolve_columns(
        selectors.NUMERIC_PREDICTORS, homes_df.schema, _COLUMN_ROLES
    )
    return profile.pairwise_correlations(
        with_log_price(homes_df), [LOG_PRICE, *numeric_cols]
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price histograms with 50 equal-width bins, on a linear scale and on a log scale to remove skew."""
    scales = {PRICE: "linear", LOG_PRICE: "log10"}
    prices_df = to_long(
        with_log_price(read_homes(spark, data_dir)),
        [],
        scales,
        "scale",
        "value",
        "double",
    )
    return profile.histogram(prices_df, "value", _HISTOGRAM_BINS, ["scale"])


def trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of price on living area for each building type, to compare slopes."""
    sales_df = (
        sales(spark, data_dir)
        .filter(is_positive("gr_liv_area"))
        .withColumn("log_area", log10("gr_liv_area"))
    )
    area_range_aggs = [
        F.min("gr_liv_area").alias("area_min"),
        F.max("gr_liv_area").alias("area_max"),
    ]
    return profile.linear_trends(
        sales_df, "log_area", LOG_PRICE, ["bldg_type"], area_range_aggs
    )


def latitude_smoother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit natural splines of log price on latitude at four degrees-of-freedom settings, from underfit to overfit."""
    sales_df = ensure_min_partitions(
        sales(spark, data_dir).select("latitude", LOG_PRICE)
    )
    preprocessor = Preprocessor(outcome=LOG_PRICE, predictors=["latitude"])
    workflows = [
        Workflow(preprocessor, LinearRegression(splines={"latitude": deg_free}))
        for deg_free in _SMOOTHER_FLEXIBILITIES
    ]
    rows = []
    for deg_free, (fitted,) in zip(
        _SMOOTHER_FLEXIBILITIES,
        fit_workflows(workflows, make_full_data_split(sales_df)),
    ):
        encoder = fitted.model.encoder
        if len(knots := encoder.splines["latitude"].knots) > 1:
            latitudes = np.linspace(knots[0], knots[-1], _SMOOTHER_POINTS)
            predictions = fitted.model.predict(encoder.encode(latitudes[:, None]))[:, 0]
            rows += [
                (deg_free, point, *pair)
                for point, pair in enumerate(zip(latitudes, predictions), 1)
            ]
    return create_local_df(
        spark, rows, "deg_free int, point int, latitude double, fitted double"
    )


def redundant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag numeric columns that are constant or linearly dependent on earlier ones. Writes ``reduced`` without them."""
    homes_df = read_homes(spark, data_dir)
    fitted = Preprocessor(
        predictors=_measurement_columns(homes_df), steps=[DropDependent()]
    ).fit(homes_df)
    rows = [
        (entry.column, position, entry.level, int(entry.value))
        for position, entry in enumerate(fitted.steps[0].learned, 1)
    ]
    status_df = create_local_df(
        spark, rows, "column_name string, position int, status string, n_rows bigint"
    )
    return publish_outputs(
        status_df, output_dir, lambda: {"reduced": fitted.transform(homes_df)}
    )


def size_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce six correlated area columns to three principal components fitted on sold homes. Writes the ``loadings``."""
    homes_df = read_homes(spark, data_dir)
    area_selector = _COLUMN_SELECTORS["is_size"]
    fitted = Preprocessor(
        predictors=area_selector, steps=[PrincipalComponents(area_selector, 3)]
    ).fit(homes_df.filter(is_positive(PRICE)))
    scores_df = fitted.transform(homes_df).select(KEY, *fitted.predictors)
    return publish_outputs(
        scores_df, output_dir, lambda: {"loadings": fitted.learned(spark)}
    )


def spline_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each home's log area and five spline terms per coordinate for use in other tools. Writes the ``knots``."""
    homes_df = read_homes(spark, data_dir)
    location_selector = _COLUMN_SELECTORS["is_location"]
    steps = [Log("gr_liv_area"), NaturalSpline(location_selector, 5)]
    preprocessor = Preprocessor(
        predictors=selectors.named("gr_liv_area") | location_selector, steps=steps
    )
    fitted = preprocessor.fit(homes_df.filter(is_positive(PRICE)))
    features_df = (
        fitted.transform(homes_df)
        .select(KEY, *fitted.predictors)
        .withColumnRenamed("gr_liv_area", "log_area")
    )
    return publish_outputs(
        features_df, output_dir, lambda: {"knots": fitted.learned(spark)}
    )


def training_only_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bedroom-to-bath ratio, dropping rows where it is undefined from the training set (sold homes) only."""
    room_cols = ["bedroom_abv_gr", "full_bath"]
    steps = [
        DropIncomplete(room_cols),
        KeepRows("full_bath > 0"),
        Derive({"bed_bath_ratio": "try_divide(bedroom_abv_gr, full_bath)"}),
    ]
    homes_df = read_homes(spark, data_dir).withColumn(
        PART, when(is_positive(PRICE), TRAIN).otherwise("new")
    )
    fitted, train_df = Preprocessor(predictors=room_cols, steps=steps).fit_with_rows(
        filter_parts(homes_df, TRAIN)
    )
    return union_all(
        [train_df, fitted.transform(filter_parts(homes_df, "new"))]
    ).select(KEY, PART, "bed_bath_ratio")


def _measurement_columns(homes_df: DataFrame) -> list[str]:
    return selectors.column_range(homes_df.schema, "year_built", "longitude")
