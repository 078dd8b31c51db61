"""Classify flower species from four measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    posexplode,
)

from modelframe.functions.scalar import column
from modelframe.models import RandomForest
from modelframe.operators.curves import gain_curve, roc_curve
from modelframe.operators.metrics import evaluate
from modelframe.operators.splits import PART, TEST, TRAIN, random_split, filter_parts
from modelframe.operators.wrangle import drop_incomplete_rows, to_long
from modelframe.plans.outputs import Output, publish_outputs
from modelframe.runtime import materialize
from modelframe.sources.tables import read_table
from modelframe.steps import DropCorrelated, Normalize
from modelframe.workflow import Preprocessor, Workflow

TABLE = "flowers"
KEY = "flower_id"
OUTCOME = "species"
MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

_PREPROCESSOR = Preprocessor(
    outcome=OUTCOME,
    predictors=MEASUREMENT_COLUMNS,
    steps=[DropCorrelated(threshold=0.9), Normalize()],
)


def decorrelate_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop highly correlated measurements and standardize the rest for all flowers, fitting on complete labeled rows.

    Writes the dropped measurements, means and standard deviations as ``learned``.
    """
    flowers = read_table(spark, data_dir, TABLE)
    train_df = drop_incomplete_rows(flowers, [OUTCOME, *MEASUREMENT_COLUMNS])
    fitted = _PREPROCESSOR.fit(train_df)
    long_df = to_long(
        fitted.transform(flowers),
        [KEY],
        fitted.predictors,
        "measure",
        "value",
        "double",
    )
    return publish_outputs(
        long_df.filter(lit(not train_df.isEmpty())),
        output_dir,
        lambda: {"learned": fitted.learned(spark)},
    )


def species_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Train a random forest on 60% of the flowers and return per-species probabilities for every flower.

    Writes accuracy, kappa, log loss and ROC AUC as ``test_metrics``, plus per-species ``test_gain`` and ``test_roc``.
    """
    flowers = drop_incomplete_rows(
        read_table(spark, data_dir, TABLE), [OUTCOME, *MEASUREMENT_COLUMNS]
    )
    split_df = random_split(flowers, KEY, 0.6, seed=seed)
    fitted = Workflow(
        _PREPROCESSOR, RandomForest(trees=100, min_n=10, bins=64, seed=seed)
    ).fit(filter_parts(split_df, TRAIN))
    scored_df = fitted.transform(split_df)

    unseen_classes = (
        flowers.filter(~col(OUTCOME).isin(*fitted.classes))
        .agg(collect_set(OUTCOME))
        .scalar()
    )
    labeled_df = scored_df.withColumn(
        "labels", concat(lit(list(fitted.classes)), unseen_classes)
    )
    class_probability = get(
        array(*map(column, fitted.scores.values())), col("position")
    )
    probabilities = labeled_df.select(
        "*", posexplode("labels").alias("position", "class_label")
    ).select(
        KEY,
        "class_label",
        PART,
        OUTCOME,
        coalesce(class_probability, lit(0.0)).alias("prob"),
        "pred_class",
    )

    def build_reports() -> dict[str, Output]:
        test_df = materialize(filter_parts(scored_df, TEST))
        return {
            "test_metrics": evaluate(test_df, OUTCOME, "pred_class", fitted.scores),
            "test_gain": gain_curve(test_df, OUTCOME, fitted.scores),
            "test_roc": roc_curve(test_df, OUTCOME, fitted.scores),
            "model": fitted,
        }

    return publish_outputs(probabilities, output_dir, build_reports)
