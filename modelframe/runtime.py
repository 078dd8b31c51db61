"""Spark runtime utilities: shared storage, size limits, materialization and shipping the package to executors."""

from __future__ import annotations

import py_compile
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES_KEY = "spark.modelframe.broadcastBytes"
GROUP_ROWS_KEY = "spark.modelframe.groupRows"
MODEL_BYTES_KEY = "spark.modelframe.modelBytes"
_DEFAULT_SIZE_LIMITS = {
    BROADCAST_BYTES_KEY: 32 << 20,
    GROUP_ROWS_KEY: 500_000,
    MODEL_BYTES_KEY: 64 << 20,
}

MAX_SUMMARY_ROWS = 1_000_000
# Parquet v2 uses delta encoding, which stores sequential numbers compactly.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_MAX_CONCURRENT_JOBS = 8
_SCOPE_PROPERTY = "modelframe.scope"
_TRANSIENT_PROPERTY = "modelframe.transient"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()


def build_session(app_name: str = "modelframe") -> SparkSession:
    """Create a SparkSession for the CLI. Master, memory and the checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured or default limit for ``BROADCAST_BYTES_KEY``, ``MODEL_BYTES_KEY`` or ``GROUP_ROWS_KEY``.

    The two byte limits cap the size of a table or model that is sent to every task.
    """
    return int(spark.conf.get(config_key, str(_DEFAULT_SIZE_LIMITS[config_key])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if configured_dir is None and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="modelframe-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    if frame.sparkSession.sparkContext.getLocalProperty(_TRANSIENT_PROPERTY):
        return materialize_compressed(frame)
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but clean up the query's shuffle files without waiting for garbage collection."""
    # A query captures the cleanup setting on creation, so it only needs to be enabled for the select.
    with releasing_shuffles(frame.sparkSession):
        frame_with_cleanup = frame.select("*")
    return materialize(frame_with_cleanup)


def materialize_parquet(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize as Parquet, which costs more up front but is much cheaper for large, frequently scanned tables."""
    scope = frame.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = new_work_dir(frame.sparkSession, f"{scope}/table" if scope else "table")
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_compressed(frame: DataFrame) -> DataFrame:
    """Like ``materialize_and_release``, but write compressed Parquet to reduce disk usage for large tables."""
    with releasing_shuffles(frame.sparkSession):
        return materialize_parquet(frame, **COMPRESSED_PARQUET_OPTIONS)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make queries created in this context clean up their shuffle files on completion. Contexts may overlap."""
    with _setup_lock:
        if (
            holds_ref := _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() != "true"
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        with _setup_lock:
            if _shuffle_cleanup_refcounts[spark] > 1:
                _shuffle_cleanup_refcounts[spark] -= holds_ref
            elif holds_ref:
                del _shuffle_cleanup_refcounts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write this context's intermediate Parquet tables to a temporary directory that is deleted on exit.

    Write results before exiting, since they may still depend on those tables. Yields a variant of
    ``materialize_compressed`` that writes to the parent scope, so its output outlives the context.
    """
    sc = spark.sparkContext
    scope = f"scope-{uuid.uuid4().hex}"
    parent_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = f"{get_shared_dir(spark).rstrip('/')}/{scope}"

    def materialize_in_parent_scope(frame: DataFrame) -> DataFrame:
        with _local_property(spark, _SCOPE_PROPERTY, parent_scope):
            return materialize_compressed(frame)

    try:
        with _local_property(spark, _SCOPE_PROPERTY, scope):
            yield materialize_in_parent_scope
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scope_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def leaving_no_files(spark: SparkSession) -> Iterator[None]:
    """Clean up this context's shuffle files, intermediate tables and ``materialize`` output.

    Collect results before exiting.
    """
    with releasing_tables(spark), releasing_shuffles(spark), _local_property(
        spark, _TRANSIENT_PROPERTY, "true"
    ):
        yield


@contextmanager
def _local_property(
    spark: SparkSession, name: str, value: str | None
) -> Iterator[None]:
    previous_value = spark.sparkContext.getLocalProperty(name)
    spark.sparkContext.setLocalProperty(name, value)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(name, previous_value)


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core; otherwise no-op."""
    min_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(min_partitions)
        if frame.rdd.getNumPartitions() < min_partitions
        else frame
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    The archive is built under the SparkFiles root directory. It contains precompiled bytecode so that workers
    do not each have to compile the source.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        staging_dir = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid.uuid4().hex}",
        )
        for source_path in package_dir.rglob("*.py"):
            compiled_path = staging_dir / source_path.relative_to(
                package_dir.parent
            ).with_suffix(".pyc")
            py_compile.compile(str(source_path), str(compiled_path), doraise=True)
        sc.addPyFile(shutil.make_archive(str(staging_dir), "zip", staging_dir))
        _shipped_app_ids.add(sc.applicationId)


def collect_summary(
    summary_df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small aggregate to the driver. Raise ``ValueError`` rather than truncate above ``limit`` rows."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as fitted coefficients, without triggering a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
