"""A byte-for-byte archive of every delivered file, for audit and recovery."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.constraints import find_duplicate_keys, enforce_constraints
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.session import get_shuffle_partitions, task_code
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.raw_files import read_files, write_files
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import discarding_steps, materialize

PART_BYTES = 8 << 20
ORIGIN_SCHEMA = {
    "file_path": "string",
    "source_id": "bigint",
    "received_at": "timestamp_ntz",
}
FILES_SCHEMA = ORIGIN_SCHEMA | {"byte_count": "bigint", "sha256": "string"}
PARTS_SCHEMA = {"sha256": "string", "part": "int", "content": "binary"}


class DeliveryArchive:
    """A content-addressed file archive, stored as two tables under ``root``.

    ``files`` is the manifest, with each file's origin, size and digest. ``parts`` stores the
    deduplicated content in chunks of bounded size. The manifest is written last, so an interrupted
    load is reprocessed on retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = ParquetTable(spark, f"{root}/files", FILES_SCHEMA)
        self.parts = ParquetTable(spark, f"{root}/parts", PARTS_SCHEMA)

    def add(self, source_dir: str, deliveries: DataFrame) -> int:
        """Archive the listed files under ``source_dir`` and return the number of new files.

        ``deliveries`` must have the ``ORIGIN_SCHEMA`` columns. Raises ``ConstraintError`` if a path
        is already archived with different content or a different origin.
        """
        with discarding_steps(self.spark):
            manifest = self.files.read()
            new_files = materialize(
                self._measure(source_dir, deliveries).subtract(manifest)
            )
            new_file_count = new_files.count()
            if new_file_count:
                duplicate_paths = find_duplicate_keys(
                    new_files.union(manifest), "file_path"
                )
                enforce_constraints({"file archived differently": duplicate_paths})
                files_to_store = new_files.dropDuplicates(["sha256"]).join(
                    manifest, "sha256", "anti"
                )
                self.parts.append(
                    read_files(
                        self._spread(files_to_store),
                        source_dir,
                        _split_into_parts,
                        PARTS_SCHEMA,
                    )
                )
                self.files.append(new_files)
        return new_file_count

    def restore(self, target_dir: str) -> DataFrame:
        """Restore all archived files to a new ``target_dir`` and return their recomputed metadata.

        Raises ``ConstraintError`` if a file's content is missing or altered.
        """
        if exists(self.spark, target_dir):
            raise TallyhouseError(
                f"{target_dir} exists; files are restored to a new folder only"
            )
        manifest = self.files.read()
        parts = self.parts.read()
        enforce_constraints(
            {"file missing from the archive": manifest.join(parts, "sha256", "anti")}
        )
        file_parts = self._spread(manifest.join(parts, "sha256")).dropDuplicates(
            ["file_path", "part"]
        )
        write_files(file_parts.sortWithinPartitions("file_path", "part"), target_dir)
        restored_files = materialize(self._measure(target_dir, manifest))
        enforce_constraints(
            {"file altered in the archive": manifest.subtract(restored_files)}
        )
        return restored_files

    def _measure(self, base_dir: str, files: DataFrame) -> DataFrame:
        return read_files(
            self._spread(files.select(*ORIGIN_SCHEMA)),
            base_dir,
            _compute_size_and_digest,
            FILES_SCHEMA,
        )

    def _spread(self, files: DataFrame) -> DataFrame:
        return files.repartition(get_shuffle_partitions(self.spark), "file_path")


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``copy_of``: the first received path with the same digest, or null for the original."""
    original_path = F.min(F.struct("received_at", "file_path"))["file_path"].alias(
        "copy_of"
    )
    joined_df = lookup_join(
        files, materialize(files.groupBy("sha256").agg(original_path)), ["sha256"]
    )
    return joined_df.withColumn("copy_of", F.nullif("copy_of", "file_path"))


@task_code
def _compute_size_and_digest(file: pa.NativeFile, _: dict) -> Iterator[dict]:
    digest = hashlib.sha256()
    while chunk := file.read(PART_BYTES):
        digest.update(chunk)
    yield {"byte_count": file.size(), "sha256": digest.hexdigest()}


@task_code
def _split_into_parts(file: pa.NativeFile, row: dict) -> Iterator[dict]:
    digest = hashlib.sha256()
    for part_index in range(file.size() // PART_BYTES + 1):
        digest.update(content := file.read(PART_BYTES))
        yield {"part": part_index, "content": content}
    if digest.hexdigest() != row["sha256"]:
        raise ValueError(f"{row['file_path']} changed while it was being archived")
