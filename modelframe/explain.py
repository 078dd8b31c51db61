"""Explain a fitted workflow by perturbing its raw inputs and measuring the effect on its predictions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, expr, posexplode, struct, when

from modelframe.functions import sqltext
from modelframe.functions.scalar import column, equal_width_bin
from modelframe.operators.metrics import LOWER_IS_BETTER
from modelframe.operators.ordering import with_random_positions
from modelframe.operators.wrangle import (
    drop_incomplete_rows,
    to_long,
    with_group_aggregates,
)
from modelframe.runtime import materialize
from modelframe.tuning.search import evaluate_predictions
from modelframe.workflow import FittedWorkflow


def permutation_importance(
    workflow: FittedWorkflow,
    df: DataFrame,
    key: str,
    predictors: Sequence[str],
    metric: str,
    *,
    seed: int,
) -> DataFrame:
    """Measure how much a metric degrades when each predictor is permuted across rows.

    Returns ``predictor``, ``n_rows``, the metric as ``base`` and ``permuted``, and ``importance``. Joining on two
    random row numberings gives an exact permutation, and all predictors are scored in one pass.
    """

    def permute_column(name: str) -> Column:
        return when(
            F.col("predictor") == name, F.col("_donor").getField(name)
        ).otherwise(column(name))

    values_df = df.select(column(key), struct(*map(column, predictors)).alias("_donor"))
    shuffled_df = with_random_positions(values_df, [key], seed, "_from").selectExpr(
        "_from AS _to", "_donor"
    )
    permuted_df = (
        with_random_positions(df, [key], seed, "_to")
        .join(shuffled_df, "_to")
        .withColumn("predictor", explode(expr(sqltext.array([None, *predictors]))))
        .withColumns({name: permute_column(name) for name in predictors})
        .drop("_to", "_to_total", "_donor")
    )
    outcome = workflow.preprocessor.outcome
    scores_df = evaluate_predictions(
        workflow.transform(permuted_df),
        outcome,
        workflow.classes,
        [metric],
        ["predictor"],
    )
    baseline_agg = {"base": expr("max(IF(predictor IS NULL, estimate, NULL))")}
    return (
        with_group_aggregates(materialize(scores_df), baseline_agg)
        .filter("predictor IS NOT NULL")
        .select("predictor", "n_rows", "base", F.col("estimate").alias("permuted"))
        .withColumn(
            "importance",
            expr("permuted - base" if metric in LOWER_IS_BETTER else "base - permuted"),
        )
    )


def dependence_profiles(
    workflow: FittedWorkflow,
    df: DataFrame,
    variable: str,
    grid: Sequence[float],
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Score every row with ``variable`` set to each grid value (ICE curves), recomputing derived features.

    ``grid_no`` is the zero-based grid index. ``mean_prediction`` is the partial dependence: the mean per group and
    grid value.
    """
    grid_df = df.drop(variable).select(
        "*", posexplode(expr(sqltext.array(grid))).alias("grid_no", variable)
    )
    mean_agg = {"mean_prediction": avg(column(prediction_col))}
    return with_group_aggregates(
        materialize(workflow.transform(grid_df)), mean_agg, [*group_cols, "grid_no"]
    )


def shapley_values(
    workflow: FittedWorkflow,
    df: DataFrame,
    background_df: DataFrame,
    key: str,
    factors: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Compute each raw ``predictor``'s exact Shapley ``contribution`` to a linear model's ``pred``.

    Rows that cannot be scored are omitted. Predictors outside a coalition take their values from ``background_df``,
    whose mean prediction is the ``baseline``. ``factors`` maps each model input to ``{raw predictor: processed
    column}``, with one entry for a main effect and two for an interaction.
    """
    model, literal = workflow.model, sqltext.literal
    weights = dict(zip(model.terms, model.coefficients))
    effects = model.encoder.effects_sql(model.coefficients[1:])
    factor_cols = {
        name: [sqltext.quote(col) for col in factors[name].values()] for name in effects
    }
    interactions = [name for name in effects if len(factors[name]) == 2]
    exprs_to_average = list(
        {
            model.linear_sql(),
            *effects.values(),
            *(col for name in interactions for col in factor_cols[name]),
        }
    )
    means_row = (
        workflow.preprocessor.transform(background_df)
        .agg(*[avg(expr(sql)) for sql in exprs_to_average])
        .first()
    )
    means = {
        sql: f"double({literal(value)})"
        for sql, value in zip(exprs_to_average, means_row)
    }

    contributions = defaultdict(list)
    for name, effect in effects.items():
        centered_effect = f"({effect} - {means[effect]})"
        for predictor, col, other_col in zip(
            factors[name], factor_cols[name], reversed(factor_cols[name])
        ):
            if name in interactions:
                cross_term = f"{literal(weights[name])} * ({col} * {means[other_col]} - {other_col} * {means[col]})"
                contributions[predictor].append(
                    f"({centered_effect} + {cross_term}) / 2"
                )
            else:
                contributions[predictor].append(centered_effect)
    predictors = dict.fromkeys(
        predictor for input_factors in factors.values() for predictor in input_factors
    )
    labels = {f"_share_{i}": predictor for i, predictor in enumerate(predictors)}
    contribution_exprs = {
        name: sqltext.balanced_sum(contributions[predictor])
        for name, predictor in labels.items()
    }
    scored_df = workflow.predict(
        df, baseline=means[model.linear_sql()], **contribution_exprs
    )
    scored_df = materialize(
        scored_df.select(column(key), "baseline", "pred", *labels)
    ).filter("pred IS NOT NULL")
    return to_long(
        scored_df,
        [key, "baseline", "pred"],
        labels,
        "predictor",
        "contribution",
        "double",
    )


def calibration_table(
    df: DataFrame, truth_col: str, estimate_col: str, num_bins: int
) -> DataFrame:
    """Return the row count, mean prediction and mean observed value for each non-empty equal-width prediction bin."""
    pairs_df = (
        drop_incomplete_rows(df, [truth_col, estimate_col])
        .select(column(truth_col), column(estimate_col))
        .toDF("observed", "pred")
    )
    with_bounds_df = with_group_aggregates(
        pairs_df, {"low": F.min("pred"), "high": F.max("pred")}
    )
    return with_bounds_df.groupBy(
        equal_width_bin(F.col("pred"), F.col("low"), F.col("high"), num_bins).alias(
            "bin"
        )
    ).agg(
        count("*").alias("n_rows"),
        avg("pred").alias("mean_pred"),
        avg("observed").alias("mean_observed"),
    )
