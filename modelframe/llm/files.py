"""Utilities for folders addressed by Hadoop paths."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# URI schemes that Arrow supports, and the Arrow equivalents of Hadoop-specific schemes.
_ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI for ``pyarrow.fs``, which treats a bare path as local to the executor."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return to_arrow_uri(fs.makeQualified(path).toUri().toASCIIString())


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent, failing fast on schemes that tasks cannot open."""
    scheme, _, rest = hadoop_uri.partition(":")
    scheme = _ARROW_SCHEME_ALIASES.get(scheme, scheme)
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {scheme} folders; use one of {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{scheme}:{rest}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def _resolve_hadoop_path(
    spark: SparkSession, path_str: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
