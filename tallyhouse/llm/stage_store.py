"""Named checkpoints for the stages of a long pipeline, so an interrupted run can resume."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.bags import union_all
from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import (
    exists,
    resolve_hadoop_path,
    read_marker,
    write_marker,
)
from tallyhouse.sources.workspace import SHUFFLE_CLEANUP_SETTINGS, discarding_steps

FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


@dataclass(frozen=True)
class StageStore:
    """A ``folder`` with one Parquet table per completed stage. Not safe for concurrent runs.

    Each table is written to a staging path and committed by a rename. Nothing is overwritten or
    deleted; partial output from an interrupted stage remains under ``_unfinished``.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, input_dfs: Sequence[DataFrame]
    ) -> "StageStore":
        """Open or create the store for a run over the file-backed tables ``input_dfs``.

        Raises ``ValueError`` if the folder was initialized with different input files, or if the
        files have since changed, because its checkpoints would not match these inputs.
        """
        marker_path = f"{folder}/_inputs"
        digest = _compute_files_digest(input_dfs)
        stored_digest = read_marker(spark, marker_path)
        if not stored_digest:
            write_marker(spark, marker_path, digest)
        elif stored_digest != digest:
            raise ValueError(
                f"{folder} holds a run over other input files; choose a new folder"
            )
        return cls(spark, folder)

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the output of stage ``name``, calling ``compute`` only if it has no checkpoint."""
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            staging_path = f"{self.folder}/_unfinished/{name}-{uuid4().hex}"
            with default_settings(
                self.spark, SHUFFLE_CLEANUP_SETTINGS
            ), discarding_steps(self.spark):
                compute().write.parquet(staging_path)
            (filesystem, source), (_, target) = resolve_hadoop_path(
                self.spark, staging_path
            ), resolve_hadoop_path(self.spark, path)
            if not filesystem.rename(source, target):
                raise OSError(f"could not rename {staging_path} to {path}")
        return self.spark.read.parquet(path)


def _compute_files_digest(dfs: Sequence[DataFrame]) -> str:
    metadata_hash = F.xxhash64(
        *(f"_metadata.{name}" for name in FILE_METADATA_COLUMNS)
    ).alias("file")
    files_df = union_all([df.select(metadata_hash) for df in dfs]).distinct()
    file_count, digest = files_df.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{file_count} files, digest {digest}"
