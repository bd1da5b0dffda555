"""Helpers for reading and writing directory-based Parquet tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import Schema, conform_to_schema, to_struct_type
from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import exists

# By default, a file stream silently ignores files more than a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# By default, a task sorts all its rows by partition before writing, which takes many times their
# Parquet size. With concurrent writers, it buffers only one row group per partition. A task that
# exceeds this number of partitions falls back to sorting its remaining rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}


def write_parquet(
    df: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back, using the ``reader`` session if given."""
    df.write.mode("overwrite").parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def read_stream(spark: SparkSession, directory: str, schema: Schema) -> DataFrame:
    """Stream Parquet files from ``directory`` with an explicit schema."""
    return (
        spark.readStream.schema(to_struct_type(schema))
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(directory)
    )


def create_empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` as the temporary view ``name``, optionally caching it for later queries."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema, optionally partitioned by ``partition``."""

    spark: SparkSession
    path: str
    schema: Schema
    partition: Schema = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table without its partition column; the result is empty if it does not exist."""
        return self.read_with_partition().drop(*self.partition)

    def read_with_partition(self) -> DataFrame:
        """Like :meth:`read`, but include the partition column."""
        full_schema = self.schema | self.partition
        if not exists(self.spark, self.path):
            return create_empty_table(self.spark, full_schema)
        return self.spark.read.schema(to_struct_type(full_schema)).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark writes to a staging directory and then swaps in each partition directory, so
        ``df`` can safely be derived from this table.
        """
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def has_partition(self, value: object) -> bool:
        """Return whether the partition exists."""
        return exists(self.spark, self._partition_path(value))

    def empty_partition(self, value: object) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        write_parquet(
            create_empty_table(self.spark, self.schema), self._partition_path(value)
        )

    def _partition_path(self, value: object) -> str:
        (column,) = self.partition
        return f"{self.path}/{column}={value}"

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            conform_to_schema(df, self.schema | self.partition)
            .write.format("parquet")
            .mode(mode)
        )
        if self.partition:
            writer = writer.partitionBy(*self.partition).options(
                **SMALL_ROW_GROUP_OPTIONS
            )
        with default_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            writer.options(**options).save(self.path)
