"""The 13 warehouse tables: six dimensions, the fact table, the enriched table and five marts."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.bags import union_all
from tallyhouse.plans.marts import MARTS
from tallyhouse.plans.star import Dimensions
from tallyhouse.schema import (
    ANSWERS,
    DIMENSIONS,
    ENRICHED_SCHEMA,
    ENRICHED_TABLE,
    FACT_TABLE,
    SEGMENT_COLUMNS,
    fact_schema,
    to_struct_type,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import exists, read_marker, write_marker
from tallyhouse.sources.tables import ParquetTable

# Prefix of the batch partitions written by a full load, one per id range.
FULL_LOAD_BATCH = "full+"
IDS_PER_RANGE = 1 << 24
MAX_RANGES = 1 << 16

STATE_MARKER = "_full_load"
REWRITE_MARKER = "_rewrite"
UNFINISHED, COMPLETE = "unfinished", "complete"

# Control total expressions, used with the row count to reconcile two copies of a table.
CONTROL_SUMS = {
    **{dimension.table: f"length({dimension.text})" for dimension in DIMENSIONS},
    FACT_TABLE: "age",
    ENRICHED_TABLE: "hrs_work_percentile",
    **{mart.name: mart.metric for mart in MARTS},
}


class Warehouse:
    """The warehouse stored under ``root``, with dimension ids of type ``key_type``.

    The fact table is partitioned by ``batch``, so each batch is added or corrected as a unit. A
    full load is split into batches by id range, which limits how much a correction rewrites.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, key_type: str = "int"):
        self.spark = spark
        self.root = root
        schemas = {
            **{dimension.table: dimension.schema(key_type) for dimension in DIMENSIONS},
            FACT_TABLE: fact_schema(key_type),
            ENRICHED_TABLE: ENRICHED_SCHEMA,
            **{mart.name: mart.schema for mart in MARTS},
        }
        partitions = {FACT_TABLE: {"batch": "string"}}
        self.tables = {
            name: ParquetTable(
                spark, f"{root}/{name}", schema, partitions.get(name, {})
            )
            for name, schema in schemas.items()
        }
        self.fact = self.tables[FACT_TABLE]
        self._rewritten = ParquetTable(
            spark, f"{root}/rewritten", self.fact.schema, self.fact.partition
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a fully loaded warehouse, inferring the key type from its stored dimensions."""
        if read_marker(spark, f"{root}/{STATE_MARKER}") == UNFINISHED:
            raise TallyhouseError(
                f"the last full load into {root} stopped; run it again first"
            )
        for path in (f"{root}/{dimension.table}" for dimension in DIMENSIONS):
            if exists(spark, path):
                warehouse = cls(
                    spark, root, dict(spark.read.parquet(path).dtypes)["id"]
                )
                warehouse.finish_rewrite()
                return warehouse
        raise TallyhouseError(f"there is no warehouse in {root}")

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named table."""
        return self.tables[name].read()

    def dimensions(self) -> Dimensions:
        """Read the current contents of the six dimension tables."""
        return Dimensions(
            {dimension: self.read(dimension.table) for dimension in DIMENSIONS}
        )

    def persons(self) -> DataFrame:
        """Return the 13 answer columns for every stored fact."""
        return self.dimensions().as_persons(self.fact.read()).select(*ANSWERS)

    @contextmanager
    def full_load(self) -> Iterator[None]:
        """Mark the warehouse as unfinished until the block succeeds.

        Partway through a full load, old facts reference new dimensions. The marker prevents other
        jobs from using that inconsistent state.
        """
        marker_path = f"{self.root}/{STATE_MARKER}"
        write_marker(self.spark, marker_path, UNFINISHED)
        yield
        write_marker(self.spark, marker_path, COMPLETE)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables concurrently. A fact overwrite drops all existing batches."""

        def replace_table(name: str, df: DataFrame) -> None:
            if name == FACT_TABLE:
                write_marker(self.spark, f"{self.root}/{REWRITE_MARKER}", COMPLETE)
                id_range = F.expr(f"pmod(id DIV {IDS_PER_RANGE}, {MAX_RANGES})")
                df = df.withColumn(
                    "batch", F.concat_ws("", F.lit(FULL_LOAD_BATCH), id_range)
                )
            self.tables[name].replace(df)

        run_concurrently(
            self.spark, (partial(replace_table, *table) for table in tables.items())
        )

    def rewrite_batches(self, facts: DataFrame) -> None:
        """Overwrite the batch partitions present in ``facts``, with crash recovery.

        A partition overwrite deletes the old files before the new ones are in place. The new rows
        are therefore staged first, and a marker flags them as pending until all overwrites finish.
        """
        self._rewritten.replace(facts)
        write_marker(self.spark, f"{self.root}/{REWRITE_MARKER}", UNFINISHED)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit the staged batches of an unfinished :meth:`rewrite_batches`, if any."""
        marker_path = f"{self.root}/{REWRITE_MARKER}"
        if read_marker(self.spark, marker_path) == UNFINISHED:
            self.fact.replace_partitions(self._rewritten.read_with_partition())
            write_marker(self.spark, marker_path, COMPLETE)

    def extend_dimensions(self, additions: Dimensions) -> None:
        """Append rows to the dimension tables, writing no files for tables without new rows."""
        changed_tables = [
            row[0] for row in additions.entries.select("dim_table").distinct().collect()
        ]
        new_rows = additions.by_name()
        appends = (
            partial(self.tables[name].append, new_rows[name]) for name in changed_tables
        )
        run_concurrently(self.spark, appends)

    def publish_views(self, names: Iterable[str] | None = None) -> None:
        """Register the tables as temporary views in this session. Call again after they change."""
        for name in names or self.tables:
            self.read(name).createOrReplaceTempView(name)

    def register(self, database: str) -> None:
        """Register the tables in a catalog database as external tables visible to all sessions."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for name, table in self.tables.items():
            qualified_name = f"{database}.{name}"
            columns = to_struct_type(table.schema | table.partition).toDDL()
            partition_clause = (
                f"PARTITIONED BY ({', '.join(table.partition)})"
                if table.partition
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns}) "
                f"USING parquet {partition_clause} LOCATION ?",
                [qualified_name, table.path],
            )
            if table.partition:
                self.spark.sql(
                    "MSCK REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [qualified_name]
                )
            self.spark.catalog.refreshTable(qualified_name)

    def summary(self) -> DataFrame:
        """Return the ``row_count`` and control ``total`` of each stored table."""
        return summarize_tables({name: self.read(name) for name in self.tables})

    def mart_rows(self) -> DataFrame:
        """Union the five stored marts into rows of ``mart``, the segment columns and ``metric``."""
        marts = (
            self.read(mart.name).withColumns(
                {"mart": F.lit(mart.name), "metric": F.col(mart.metric).cast("double")}
            )
            for mart in MARTS
        )
        return union_all(marts).select("mart", *SEGMENT_COLUMNS, "metric")

    def label_usage(self) -> DataFrame:
        """Count the stored facts that reference each dimension label."""
        return self.dimensions().usage(self.fact.read())


def summarize_tables(
    tables: Mapping[str, DataFrame], **conditions: Column
) -> DataFrame:
    """Return each table's ``row_count``, a count per named condition, and its control ``total``."""
    names = list(tables)
    metric_dfs = (
        df.select(
            F.lit(table_index).alias("table"),
            F.lit(True).alias("row_count"),
            *(condition.alias(label) for label, condition in conditions.items()),
            F.expr(CONTROL_SUMS[name]).cast("double").alias("total"),
        )
        for table_index, (name, df) in enumerate(tables.items())
    )
    # Add one placeholder row per table so that empty tables appear in the result.
    placeholders = (
        tables[names[0]].sparkSession.range(len(names), numPartitions=1).toDF("table")
    )
    return (
        union_all([*metric_dfs, placeholders])
        .groupBy("table")
        .agg(
            F.lit(names)[F.col("table")].alias("table_name"),
            *(F.count_if(label).alias(label) for label in ("row_count", *conditions)),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        )
        .drop("table")
    )
