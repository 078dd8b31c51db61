"""Read and write named Parquet tables in a directory, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a named table, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, expected_schema: str | None = None
) -> DataFrame:
    """Read a named table, validating it against the ``expected_schema`` DDL string if provided."""
    frame = spark.read.parquet(table_path(folder, name))
    if expected_schema is not None:
        require_columns(frame.schema, StructType.fromDDL(expected_schema), name)
    return frame


def require_columns(
    actual_schema: StructType, expected_schema: StructType, input_name: str
) -> None:
    """Raise a ``SchemaError`` listing every expected column that is missing or has an incompatible type.

    All numeric types are considered compatible, and extra columns are allowed.
    """
    errors = []
    for field in expected_schema:
        if field.name not in actual_schema.names:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(
            actual_type := actual_schema[field.name].dataType, field.dataType
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Cannot use {input_name}: {'; '.join(errors)}.")


def write_table(frame: DataFrame, folder: str, name: str) -> None:
    """Write a named Parquet table for ``read_table`` to load. Fails if the table already exists."""
    frame.write.parquet(table_path(folder, name))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        isinstance(actual, NumericType) and isinstance(expected, NumericType)
    )
