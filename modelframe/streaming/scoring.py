"""Batch and streaming scoring with a saved model, independent of the training job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelframe.sources.tables import read_table, write_table
from modelframe.streaming.files import append_to_table, merge_into_table, read_stream
from modelframe.workflow import FittedWorkflow

PREDICTIONS_TABLE = "predictions"


def score_table(
    spark: SparkSession, model_path: str, data_dir: str, table: str, output_dir: str
) -> DataFrame:
    """Score a table, then write and return the predictions along with the model's ID and predictor columns."""
    fitted = FittedWorkflow.load(model_path)
    source_df = read_table(spark, data_dir, table)
    input_df = source_df.drop(
        *set(source_df.columns).difference(fitted.preprocessor.input_schema.names)
    )
    write_table(fitted.augment(input_df), output_dir, PREDICTIONS_TABLE)
    return read_table(spark, output_dir, PREDICTIONS_TABLE)


def score_stream(
    spark: SparkSession,
    model_path: str,
    data_dir: str,
    table: str,
    output_dir: str,
    merge_key: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the files added to a table since the last call and return all predictions so far.

    If ``merge_key`` is set, predictions are deduplicated on it, so redelivered rows get a single prediction.
    """
    fitted = FittedWorkflow.load(model_path)
    scored_df = fitted.augment(
        read_stream(
            spark, data_dir, table, fitted.preprocessor.input_schema, files_per_batch
        )
    )
    if merge_key is None:
        return append_to_table(scored_df, output_dir, PREDICTIONS_TABLE)
    return merge_into_table(scored_df, output_dir, PREDICTIONS_TABLE, merge_key)
