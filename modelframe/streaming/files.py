"""A streaming file reader and three incremental table writers: append, merge and update.

Each writer processes all available data and then returns. Checkpoints are stored next to the output, so the next call
resumes with exactly the unprocessed rows, even after a crash. No writer overwrites existing output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from modelframe.functions.scalar import column
from modelframe.runtime import materialize
from modelframe.sources.tables import read_table, require_columns, table_path


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, selecting the columns in ``schema``.

    The table's schema is validated first because the Parquet reader would silently return null for missing columns.
    """
    table_schema = read_table(spark, folder, name).schema
    require_columns(table_schema, schema, name)
    reader = spark.readStream.schema(
        StructType([table_schema[field.name] for field in schema])
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file as a glob pattern. The same glob also matches a directory.
    escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", table_path(folder, name))
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def append_to_table(stream_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Append the stream to a table with exactly-once semantics and return the table."""
    _run_to_completion(
        stream_df.writeStream.format("parquet").option(
            "path", table_path(folder, name)
        ),
        folder,
        name,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        table_path(folder, name)
    )


def merge_into_table(
    stream_df: DataFrame, folder: str, name: str, key: str
) -> DataFrame:
    """Insert rows whose key is not already in the table (insert-only merge) and return the table.

    Deduplicating against the target table avoids unbounded streaming state, accepts arbitrarily late data and makes
    batch replays idempotent. Files are sorted by key so that each batch can skip files outside its key range.
    """
    path = table_path(folder, name)
    schema = stream_df.schema
    _create_table_if_missing(stream_df, path)

    def insert_new_rows(batch_df: DataFrame, _: int) -> None:
        deduped_df = materialize(batch_df.dropDuplicates([key]))
        min_key, max_key = deduped_df.agg(
            F.min(column(key)), F.max(column(key))
        ).first()
        target_df = (
            batch_df.sparkSession.read.schema(schema)
            .parquet(path)
            .filter(column(key).between(min_key, max_key))
        )
        new_df = deduped_df.join(target_df.select(column(key)), key, "left_anti")
        new_df.sortWithinPartitions(column(key)).write.parquet(path, mode="append")

    _run_to_completion(
        stream_df.writeStream.foreachBatch(insert_new_rows), folder, name
    )
    return stream_df.sparkSession.read.schema(schema).parquet(path)


def update_table(
    agg_df: DataFrame, folder: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Append a streaming aggregation's updates to a changelog table and return the latest row for each key."""
    path = table_path(folder, name)
    template_df = agg_df.withColumn("batch_no", lit(0).cast("long"))
    _create_table_if_missing(template_df, path)

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch_no", lit(batch_id).cast("long")).write.parquet(
            path, mode="append"
        )

    _run_to_completion(
        agg_df.writeStream.outputMode("update").foreachBatch(append_changes),
        folder,
        name,
    )
    value_struct = struct(
        *[column(col_name) for col_name in agg_df.columns if col_name not in keys]
    )
    changelog_df = agg_df.sparkSession.read.schema(template_df.schema).parquet(path)
    latest_df = changelog_df.groupBy(*map(column, keys)).agg(
        max_by(value_struct, "batch_no").alias("_latest")
    )
    return latest_df.select(*map(column, keys), "_latest.*")


def _create_table_if_missing(template_df: DataFrame, path: str) -> None:
    """Create an empty table with the schema of ``template_df`` if none exists at ``path``."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in template_df.schema
    ]
    template_df.sparkSession.range(0).select(*columns).write.parquet(
        path, mode="ignore"
    )


def _run_to_completion(writer: DataStreamWriter, folder: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/{name}.progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
