"""CSV ingestion and export for passenger manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import materialize, new_work_dir
from modelframe.sources.csv_files import (
    OK,
    parse_lines,
    read_csv,
    read_lines,
    write_csv,
)
from modelframe.sources.tables import read_table

PASSENGER_SCHEMA = (
    "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, sib_sp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)


def ingest_manifest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate raw CSV lines, quarantining invalid lines instead of failing the load.

    Writes valid rows as ``passengers`` and invalid lines, with file name, line number and raw text, as ``quarantine``.
    """
    return _ingest(
        read_table(spark, data_dir, "manifest_lines"), ["line_id"], output_dir
    )


def ingest_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV files in the same way as ``ingest_manifest_lines``."""
    return _ingest(read_lines(spark, data_dir), ["file_name", "line_no"], output_dir)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passengers as CSV files and read them back."""
    passengers_df = read_table(spark, data_dir, "passengers")
    csv_dir = f"{output_dir or new_work_dir(spark, 'export')}/passengers.csv"
    write_csv(passengers_df, csv_dir)
    return read_csv(spark, csv_dir, passengers_df.schema, line_breaks_in_fields=True)


def _ingest(
    lines_df: DataFrame, key_cols: list[str], output_dir: str | None
) -> DataFrame:
    schema = StructType.fromDDL(PASSENGER_SCHEMA)
    parsed_df = materialize(parse_lines(lines_df, schema, required=["passenger_id"]))
    is_valid = col("status") == OK
    return publish_outputs(
        parsed_df.select(*key_cols, "status", *schema.names),
        output_dir,
        lambda: {
            "passengers": parsed_df.filter(is_valid).select(*schema.names),
            "quarantine": parsed_df.filter(~is_valid).select(
                "file_name", "line_no", "status", "raw_line"
            ),
        },
    )
