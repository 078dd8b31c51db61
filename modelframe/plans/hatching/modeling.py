"""Models of embryo hatching latency after a disturbance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, row_number

from modelframe.functions import sqltext
from modelframe.models import (
    DecisionTree,
    LinearRegression,
    LogisticRegression,
    RandomForest,
)
from modelframe.operators.balance import with_downsample_counts, with_upsample_counts
from modelframe.operators.metrics import regression_metrics
from modelframe.operators.resamples import cross_validation
from modelframe.operators.splits import PART, TEST, TRAIN, random_split, filter_parts
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.plans.hatching.preparation import (
    CATEGORICAL_COLUMNS,
    KEY,
    OUTCOME,
    TABLE,
    read_embryos_with_latency,
)
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import (
    run_concurrently,
    new_work_dir,
    ensure_min_partitions,
    union_all,
)
from modelframe.sources.tables import read_table
from modelframe.steps import Derive, Downsample, Drop, Upsample
from modelframe.streaming.scoring import score_stream
from modelframe.tuning import (
    DataStack,
    evaluate_predictions,
    final_fit,
    pruning_path,
    tune,
)
from modelframe.workflow import (
    Preprocessor,
    Workflow,
    fit_workflows,
    make_full_data_split,
)

_SEED = 123
_TRAIN_FRACTION = 0.8

# Ages are recorded in seconds.
_AGE_DAYS_SQL = f"{sqltext.finite_or_null('age')} / 86400"
_PREPROCESSOR = Preprocessor(
    outcome=OUTCOME,
    predictors=[*CATEGORICAL_COLUMNS, "age"],
    ids=[KEY],
    steps=[Derive({"age_days": _AGE_DAYS_SQL}), Drop("age")],
)
_TREE_WORKFLOW = Workflow(_PREPROCESSOR, DecisionTree(cost_complexity=0.002))
_FOREST_WORKFLOW = Workflow(_PREPROCESSOR, RandomForest(trees=1000, seed=2))


def tree_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regression tree on an 80% training split and return each embryo's leaf, prediction and residual.

    Writes ``metrics`` for training and test rows, and ``test_metrics_by_reflex``.
    """
    split_df = random_split(
        read_embryos_with_latency(spark, data_dir), KEY, _TRAIN_FRACTION, seed=_SEED
    )
    fitted = _TREE_WORKFLOW.fit(filter_parts(split_df, TRAIN))
    scored_df = fitted.augment(split_df)
    return publish_outputs(
        scored_df.selectExpr(
            KEY,
            PART,
            f"{_AGE_DAYS_SQL} AS age_days",
            OUTCOME,
            "leaf",
            "pred",
            "residual",
        ),
        output_dir,
        lambda: {
            "metrics": regression_metrics(
                scored_df, OUTCOME, "pred", ["rmse", "rsq", "mae", "msd"], [PART]
            ),
            "test_metrics_by_reflex": regression_metrics(
                filter_parts(scored_df, TEST), OUTCOME, "pred", ["rmse"], ["reflex"]
            ),
            "model": fitted,
        },
    )


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree and return the SQL rule, size and mean latency of each leaf."""
    embryos_df = read_embryos_with_latency(spark, data_dir)
    fitted = _TREE_WORKFLOW.fit(embryos_df)
    rule_sql = sqltext.case(
        "leaf",
        {leaf: sqltext.literal(rule) for leaf, rule in fitted.model.rules().items()},
    )
    leaf_stats_df = (
        fitted.augment(embryos_df)
        .groupBy("leaf")
        .agg(count("*").alias("n_rows"), avg(OUTCOME).alias("mean"))
    )
    rank_window = Window.orderBy("mean", "rule")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return leaf_stats_df.withColumn("rule", expr(rule_sql)).select(
        row_number().over(rank_window).alias("leaf"),
        "rule",
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(total_window)).alias("share"),
        col("mean").alias("mean_latency"),
    )


def tree_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each node of an unpruned tree with its pruning penalty and that penalty's 10-fold cross-validation error.

    ``kept`` flags the nodes of the lowest-error pruned tree. Writes it as ``model`` and all subtrees as ``pruning_path``.
    """
    path = pruning_path(
        _TREE_WORKFLOW,
        cross_validation(
            ensure_min_partitions(read_embryos_with_latency(spark, data_dir)),
            KEY,
            10,
            seed=_SEED,
        ),
    )
    alpha = path.best_alpha(must_prune=True)
    nodes_df = path.node_table(spark, alpha).withColumnRenamed("mean", "mean_latency")
    return publish_outputs(
        nodes_df,
        output_dir,
        lambda: {"pruning_path": path.table(spark), "model": path.pruned(alpha)},
    )


def cross_validated_final_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold tree and forest predictions over 10 stratified folds, plus the final forest's test predictions.

    Writes the ``resampled_metrics``, the ``ranking`` by RMSE, the ``test_metrics`` and the final ``model``.
    """
    split_df = random_split(
        read_embryos_with_latency(spark, data_dir),
        KEY,
        _TRAIN_FRACTION,
        seed=_SEED,
        strata=OUTCOME,
    )
    folds = cross_validation(
        ensure_min_partitions(filter_parts(split_df, TRAIN)),
        KEY,
        10,
        seed=_SEED,
        strata=OUTCOME,
    )
    cv_results, final_result = run_concurrently(
        spark,
        [
            lambda: tune(
                {"tree": _TREE_WORKFLOW, "forest": _FOREST_WORKFLOW},
                folds,
                ["rmse", "rsq"],
                keep=[KEY],
            ),
            lambda: final_fit(_FOREST_WORKFLOW, split_df),
        ],
    )
    out_of_fold_df = DataStack.of(cv_results, KEY).frame.withColumns(
        {PART: lit(TRAIN), "fold": col("resample")}
    )
    test_predictions_df = final_result.predictions.select(
        KEY, PART, OUTCOME, col("pred").alias("pred_forest")
    )
    return publish_outputs(
        union_all([out_of_fold_df, test_predictions_df]).select(
            KEY, PART, "fold", OUTCOME, "pred_tree", "pred_forest"
        ),
        output_dir,
        lambda: {
            "resampled_metrics": cv_results.summary(),
            "ranking": cv_results.ranking(),
            "test_metrics": final_result.metrics(),
            "model": final_result.fitted,
        },
    )


def balanced_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict hatching probability with logistic models fitted on original, downsampled and upsampled training data.

    ``n_down`` and ``n_up`` count each row's occurrences in the resampled sets. Writes the three models' ``test_metrics``.
    """
    label_col = "hatched"
    predictors = ["treatment", "reflex", "age"]
    embryos_df = drop_incomplete_rows(
        read_table(spark, data_dir, TABLE).filter(col(label_col).isin("yes", "no")),
        predictors,
    )
    split_df = random_split(
        embryos_df.select(KEY, label_col, *predictors),
        KEY,
        _TRAIN_FRACTION,
        seed=_SEED,
        strata=label_col,
    )
    train_df = filter_parts(split_df, TRAIN)
    test_df = filter_parts(split_df, TEST)
    preprocessor = Preprocessor(outcome=label_col, event="yes", predictors=predictors)
    sampling_steps = {
        "plain": [],
        "down": [Downsample(KEY, _SEED)],
        "up": [Upsample(KEY, _SEED)],
    }
    workflows = [
        Workflow(preprocessor.then(*steps), LogisticRegression())
        for steps in sampling_steps.values()
    ]
    models = {
        name: fitted
        for name, (fitted,) in zip(
            sampling_steps, fit_workflows(workflows, make_full_data_split(train_df))
        )
    }

    downsample_counts_df = with_downsample_counts(
        train_df, KEY, label_col, "n_down", seed=_SEED
    )
    scored_df = union_all(
        [
            with_upsample_counts(
                downsample_counts_df, KEY, label_col, "n_up", seed=_SEED
            ),
            test_df,
        ]
    )
    test_prediction_dfs = []
    for name, fitted in models.items():
        scored_df = fitted.transform(scored_df).select(
            *scored_df.columns, col("prob_yes").alias(f"prob_{name}")
        )
        test_prediction_dfs.append(
            fitted.transform(test_df).withColumn("model", lit(name))
        )
    metrics = ["sensitivity", "specificity", "roc_auc"]
    return publish_outputs(
        scored_df.select(
            KEY, PART, label_col, "n_down", "n_up", *[f"prob_{name}" for name in models]
        ),
        output_dir,
        lambda: {
            "test_metrics": evaluate_predictions(
                union_all(test_prediction_dfs),
                label_col,
                ["yes", "no"],
                metrics,
                ["model"],
            )
        },
    )


def errors_by_reflex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on age and return RMSE, MAE, mean signed error and R-squared per reflex."""
    embryos_df = read_embryos_with_latency(spark, data_dir)
    fitted = Workflow(
        Preprocessor(outcome=OUTCOME, predictors=["age"]), LinearRegression()
    ).fit(embryos_df)
    metrics_df = regression_metrics(
        fitted.transform(embryos_df),
        OUTCOME,
        "pred",
        ["rmse", "mae", "msd", "rsq"],
        ["reflex"],
    )
    return metrics_df.select("reflex", "metric", "n_rows", "estimate")


def deployed_stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a tree as ``hatching_latency``, then score all embryos as a stream with the saved model.

    To process new data or resume a stopped stream, call ``score_stream`` with the same model and output directory.
    """
    output_dir = output_dir or new_work_dir(spark, "hatch-scoring")
    model_path = f"{output_dir}/hatching_latency"
    _TREE_WORKFLOW.fit(read_embryos_with_latency(spark, data_dir)).save(model_path)
    scored_df = score_stream(spark, model_path, data_dir, TABLE, output_dir)
    return scored_df.selectExpr(KEY, f"{_AGE_DAYS_SQL} AS age_days", "leaf", "pred")
