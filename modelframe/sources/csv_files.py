"""CSV I/O: lossless writes, standard reads, and strict line-by-line ingestion that flags malformed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from modelframe.functions.scalar import column, finite_or_null
from modelframe.operators.joins import lookup
from modelframe.operators.ordering import with_row_numbers
from modelframe.operators.wrangle import nullify_non_finite

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Strings that are parsed as null.
_NULL_VALUES = ("", "NA")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?:,(?>{_FIELD_PATTERN}))++\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers. Quotes are doubled, whitespace is preserved and nulls are empty fields."""
    nullify_non_finite(frame).write.csv(
        folder,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    line_breaks_in_fields: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with headers, treating empty fields and ``NA`` as null.

    If no schema is given it is inferred, which costs an extra scan. Multiline parsing is opt-in because it makes
    files non-splittable. A malformed record fails the read; use ``parse_lines`` for input that may contain
    malformed records.
    """
    options = {"multiLine": True, "lineSep": "\n"} if line_breaks_in_fields else {}
    raw_df = spark.read.csv(
        folder,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue="NA",
        mode="FAILFAST",
        **options,
    )
    string_cols = [
        field.name for field in raw_df.schema if isinstance(field.dataType, StringType)
    ]
    return nullify_non_finite(
        raw_df.withColumns(
            {name: nullif(column(name), lit("")) for name in string_cols}
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a directory as one row per line: ``file_name``, 1-based ``line_no`` and ``raw_line``."""
    lines_df = spark.read.text(folder).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_order_in_block"),
        col("value").alias("raw_line"),
    )
    numbered_df = with_row_numbers(
        lines_df, ["_block", "_order_in_block"], "line_no", by=["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "raw_line")


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate each non-empty data line, adding ``status`` and the schema's typed columns.

    Fields are mapped to columns by name using each file's header. ``status`` is ``bad_shape`` for malformed
    quoting, a wrong field count or an invalid header, ``bad_value`` if a field cannot be cast to its type or a
    ``required`` field is missing, and ``ok`` otherwise. The typed columns are null unless the status is ``ok``.
    """
    headers_df = (
        lines_df.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min("raw_line").alias("raw_line"))
        .select("file_name", _fields(nullif(col("raw_line"), lit(""))).alias("names"))
        .select(
            "file_name",
            array_size("names").alias("_width"),
            array(
                *[
                    array_position("names", name).cast("int") - 1
                    for name in schema.names
                ]
            ).alias("_positions"),
        )
    )
    records_df = lookup(
        lines_df.filter((col("line_no") != 1) & (col("raw_line") != "")),
        headers_df,
        ["file_name"],
    )
    raw_values = [
        get("_fields", col("_positions")[index]) for index in range(len(schema))
    ]
    fields_df = records_df.withColumn("_fields", _fields(col("raw_line"))).withColumns(
        {
            f"_text_{index}": when(~value.isin(*_NULL_VALUES), value)
            for index, value in enumerate(raw_values)
        }
    )
    typed_df = fields_df.withColumns(
        {
            field.name: _cast_field(col(f"_text_{i}"), field)
            for i, field in enumerate(schema)
        }
    )
    invalid_flags = [
        column(name).isNull()
        & (col(f"_text_{index}").isNotNull() | lit(name in required))
        for index, name in enumerate(schema.names)
    ]
    status = when(
        array_size("_fields") == col("_width"),
        when(greatest(lit(False), *invalid_flags), BAD_VALUE).otherwise(OK),
    ).otherwise(BAD_SHAPE)
    return typed_df.withColumn("status", status).select(
        *map(column, lines_df.columns),
        "status",
        *[when(col("status") == OK, column(name)).alias(name) for name in schema.names],
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    record = concat(lit(","), line)
    return when(
        record.rlike(_RECORD_PATTERN),
        transform(regexp_extract_all(record, lit(f",({_FIELD_PATTERN})"), 1), unquote),
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        return when(raw_value.rlike(_INTEGER_PATTERN), value)
    if isinstance(field.dataType, FractionalType):
        return when(raw_value.rlike(_FLOAT_PATTERN), finite_or_null(value))
    return value
