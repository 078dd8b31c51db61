"""Helpers for writing job results, reports and models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from modelframe.runtime import run_concurrently, new_work_dir
from modelframe.sources.csv_files import write_csv
from modelframe.sources.model_store import Saveable
from modelframe.sources.tables import read_table, write_table

RESULT_NAME = "result"

_log = logging.getLogger(__name__)


class CsvOutput(NamedTuple):
    """A table to be written as CSV files instead of Parquet."""

    table: DataFrame


Output = DataFrame | CsvOutput | Saveable


def publish_outputs(
    result_df: DataFrame,
    output_dir: str | None,
    build_reports: Callable[[], Mapping[str, Output]] = dict,
) -> DataFrame:
    """Write a job's reports and models, and return its main result.

    If ``output_dir`` is set, the result is written there too. Otherwise, only the reports and models are written, to a
    new subdirectory of the shared directory. The destination path is logged.
    """
    spark = result_df.sparkSession
    outputs = dict(build_reports())
    target_dir = output_dir or new_work_dir(spark, "reports")
    if output_dir:
        outputs[RESULT_NAME] = result_df
    run_concurrently(
        spark,
        [
            partial(_write_output, output, target_dir, name)
            for name, output in outputs.items()
        ],
    )
    _log.info("Wrote %s to %s.", ", ".join(outputs), target_dir)
    return read_table(spark, target_dir, RESULT_NAME) if output_dir else result_df


def save_and_reload[Fitted: Saveable](model: Fitted, output_dir: str) -> Fitted:
    """Save and reload ``model`` so that the job scores with the exact artifact it publishes."""
    model.save(f"{output_dir}/model")
    return type(model).load(f"{output_dir}/model")


def _write_output(output: Output, folder: str, name: str) -> None:
    if isinstance(output, DataFrame):
        write_table(output, folder, name)
    elif isinstance(output, CsvOutput):
        write_csv(output.table, f"{folder}/{name}.csv")
    else:
        output.save(f"{folder}/{name}")
