"""Clinical study jobs: repeated-measures models of child growth and survival analysis of censored trial data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from modelframe.functions.scalar import is_positive
from modelframe.models import MixedRegression, WeibullRegression
from modelframe.operators.metrics import regression_metrics, summarize_resamples
from modelframe.operators.resamples import cross_validation
from modelframe.operators.splits import PART, TEST, TRAIN, filter_parts
from modelframe.operators.wrangle import (
    drop_incomplete_rows,
    is_present_sql,
    to_long,
    with_group_aggregates,
)
from modelframe.plans.outputs import publish_outputs, save_and_reload
from modelframe.runtime import new_work_dir, materialize_parquet, union_all
from modelframe.sources.tables import read_table
from modelframe.workflow import Preprocessor, Workflow

__all__ = [
    "growth_mixed_model",
    "growth_visit_forecast",
    "trial_survival_cross_validation",
    "trial_weibull_survival",
]

_VISIT_PREDICTORS = ("sex", "age", "subject_id")
_GROWTH_WORKFLOW = Workflow(
    Preprocessor(outcome="distance", predictors=_VISIT_PREDICTORS),
    MixedRegression("age", "subject_id"),
)
_SURVIVAL_WORKFLOW = Workflow(
    Preprocessor(outcome="futime", predictors=["age", "rx"]),
    WeibullRegression("fustat", strata="rx"),
)
_DAYS_PER_YEAR = 365


def growth_mixed_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a mixed-effects model of jaw size by sex, with a random intercept and age slope per child.

    Writes each child's intercept and slope as ``subjects``.
    """
    model = _GROWTH_WORKFLOW.fit(read_table(spark, data_dir, "growth_visits")).model
    counts = {"n_visits": model.fixed.n_rows, "n_subjects": model.n_subjects}
    terms = model.term_table(spark).withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )
    return publish_outputs(terms, output_dir, lambda: {"subjects": model.subjects})


def growth_visit_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every visit, with and without per-child random effects, using a saved model trained on earlier visits.

    Each child's latest complete visits are labeled ``test``, and incomplete visits are labeled ``new``. Writes the
    ``model`` and the ``test_metrics`` for both predictions.
    """
    output_dir = output_dir or new_work_dir(spark, "growth-forecast")
    visits = read_table(spark, data_dir, "growth_visits")
    is_complete = expr(
        " AND ".join(
            is_present_sql(visits.schema[name])
            for name in ("distance", *_VISIT_PREDICTORS)
        )
    )
    visits = with_group_aggregates(
        visits, {"last_age": F.max(when(is_complete, col("age")))}, ["subject_id"]
    )
    part = when(
        is_complete, when(col("age") == col("last_age"), TEST).otherwise(TRAIN)
    ).otherwise("new")
    split_df = materialize_parquet(visits.withColumn(PART, part))
    fitted = save_and_reload(
        _GROWTH_WORKFLOW.fit(filter_parts(split_df, TRAIN)), output_dir
    )

    scored_df = fitted.augment(split_df.withColumnRenamed("distance", "measured"))
    prediction_labels = {"pred_population": "population", "pred": "subject"}
    test_df = to_long(
        filter_parts(scored_df, TEST),
        ["measured"],
        prediction_labels,
        "effects",
        "forecast",
        "double",
    )
    return publish_outputs(
        scored_df.select("visit_id", PART, *prediction_labels),
        output_dir,
        lambda: {
            "test_metrics": regression_metrics(
                test_df, "measured", "forecast", ["rmse"], ["effects"]
            )
        },
    )


def trial_weibull_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull regression of time to event on age, with a separate scale for each trial arm."""
    model = _SURVIVAL_WORKFLOW.fit(read_table(spark, data_dir, "trial_patients")).model
    return model.term_table(spark).withColumns(
        {
            "n_patients": lit(model.location.n_rows).cast("long"),
            "n_events": lit(model.n_events).cast("long"),
            "log_likelihood": lit(model.log_likelihood),
        }
    )


def trial_survival_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return each patient's out-of-fold Weibull median survival time, one-year survival and log-likelihood.

    Writes the mean log-likelihood as ``fold_metrics`` and ``resampled_metrics``, and a ``model`` fit on all patients.
    """
    patients = drop_incomplete_rows(
        read_table(spark, data_dir, "trial_patients"), ["age", "rx"]
    )
    patients = patients.filter(is_positive("futime") & col("fustat").isin(0, 1))
    folds = cross_validation(
        patients, "patient_id", n_folds, seed=seed, strata=col("fustat")
    )
    scored_df = union_all(
        fitted.predict(
            folds.assessment(fold),
            **fitted.model.details(),
            prob_one_year=fitted.model.survival_sql(str(_DAYS_PER_YEAR)),
            log_likelihood=fitted.model.log_likelihood_sql("futime", "fustat"),
        )
        for fold, fitted in enumerate(_SURVIVAL_WORKFLOW.fit_each(folds), 1)
    )
    prediction_cols = ("pred_median", "prob_one_year", "log_likelihood")
    scored_df = materialize_parquet(
        scored_df.select("patient_id", "fold", "futime", "fustat", *prediction_cols)
    )
    fold_metrics = scored_df.groupBy("fold").agg(
        avg("log_likelihood").alias("estimate")
    )
    reports = {
        "fold_metrics": fold_metrics,
        "resampled_metrics": summarize_resamples(fold_metrics, []),
    }
    return publish_outputs(
        scored_df,
        output_dir,
        lambda: reports | {"model": _SURVIVAL_WORKFLOW.fit(patients)},
    )
