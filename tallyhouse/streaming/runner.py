"""Utilities for running streaming queries and replaying stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.periods import split_by_time
from tallyhouse.schema import Schema, conform_to_schema
from tallyhouse.session import default_settings, get_shuffle_partitions
from tallyhouse.sources.tables import ParquetTable, read_stream
from tallyhouse.sources.workspace import (
    discarding_steps,
    is_single_process,
    new_workspace_path,
)

BatchWriter = Callable[[DataFrame, int], None]

REPLAY_BATCHES = 3
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Deduplication has no watermark, so state is unbounded and must be kept on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchTable(ParquetTable):
    """A table partitioned by micro-batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, schema, {"batch": "bigint"})

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``batch_df``."""
        self.replace_partitions(batch_df.withColumn("batch", F.lit(batch_id)))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of the given micro-batch."""
        return (
            self.read_with_partition().filter(F.col("batch") == batch_id).drop("batch")
        )


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise
    it processes all available input and terminates.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_steps(spark):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark))
    }
    with default_settings(spark, STATE_SETTINGS | partition_settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run(spark: SparkSession, start_job: Callable[[], list[StreamingQuery]]) -> None:
    """Start a job's queries and await termination. If one fails, the others are stopped."""
    # By default, Spark launches a separate listing task for each file in a batch.
    listing_settings = {
        LISTING_TASKS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, listing_settings):
        queries = start_job()
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


def replay(
    source_df: DataFrame,
    schema: Schema,
    time_column: str,
    start_job: Callable[[DataFrame], list[StreamingQuery]],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from a stored table, one period at a time.

    The job stops after each period and resumes from its checkpoint for the next. It receives
    only the columns in ``schema``, which does not have to include ``time_column``.
    """
    spark = source_df.sparkSession
    input_path = new_workspace_path(spark, "inbox")
    for period_df in split_by_time(source_df, time_column, num_batches):
        conform_to_schema(period_df, schema).write.mode("append").parquet(input_path)
        run(spark, lambda: start_job(read_stream(spark, input_path, schema)))


def _get_state_partition_count(spark: SparkSession) -> int:
    """Use one partition per core, with room for cluster growth as checkpoints fix the count."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_single_process(spark)
        else max(num_cores, get_shuffle_partitions(spark))
    )
