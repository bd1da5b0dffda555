"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema import Schema, to_struct_type
from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import resolve_hadoop_path
from tallyhouse.sources.tables import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files stay on executor disks until garbage collection happens to run.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_intermediate_paths: ContextVar[list[str]] = ContextVar("steps_made")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    directory = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tallyhouse/{app_id}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back to truncate lineage."""
    return write_parquet(rows, new_intermediate_path(rows.sparkSession), reader)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate and shuffle files."""
    output_path = new_intermediate_path(spark)
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS), discarding_steps(spark):
        return write_parquet(compute(), output_path)


def new_intermediate_path(spark: SparkSession) -> str:
    """Generate an intermediate result path, which an enclosing :func:`discarding_steps` deletes."""
    path = new_workspace_path(spark, "step")
    _intermediate_paths.get([]).append(path)
    return path


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within this context.

    Use this for jobs that write all their outputs before the context exits.
    """
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters, without a Python worker."""
    spark_schema = to_struct_type(schema)
    records = [dict(zip(schema, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
