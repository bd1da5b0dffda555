"""Assign consecutive row numbers without a single-partition window.

Both operators number rows within each file or partition and then add its offset. The driver
collects only one count per file or partition, less than the metadata Spark already keeps for each.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import number_array
from tallyhouse.operators.lookup import BROADCAST_BYTES, ROW_OVERHEAD_BYTES, lookup_join
from tallyhouse.session import default_settings, get_shuffle_partitions
from tallyhouse.sources.workspace import cached, create_local_table

# The low bits of monotonically_increasing_id() hold the row's index within its partition.
POSITION_BITS = 33
# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000
COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def with_row_numbers(parquet_df: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Number all rows read from one Parquet directory, including duplicates, starting at ``first``.

    Numbers are derived from each row's source file and row index, so they require no shuffle and
    are stable across task retries.
    """
    indexed_df = parquet_df.withColumns(
        {"_file": F.col("_metadata.file_name"), name: F.col("_metadata.row_index")}
    )
    offsets = _compute_partition_offsets(indexed_df, F.col("_file"), first)
    offsets_df = create_local_table(
        parquet_df.sparkSession,
        list(offsets.items()),
        {"_file": "string", "_offset": "bigint"},
    )
    can_broadcast = (
        sum(len(file_name) + ROW_OVERHEAD_BYTES for file_name in offsets)
        <= BROADCAST_BYTES
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, ["_file"], nulls_match=False, fits=can_broadcast
    )
    return joined_df.withColumn(name, F.col(name) + F.col("_offset")).drop(
        "_file", "_offset"
    )


@contextmanager
def sorted_and_numbered(
    rows: DataFrame, order: Sequence[Column], name: str
) -> Iterator[DataFrame]:
    """Yield ``rows`` sorted by ``order`` and numbered from 1. Write them inside the ``with`` block.

    ``order`` must end with a unique tie-breaker column, which spreads equal values across tasks and
    makes recomputing a lost partition deterministic.
    """
    spark = rows.sparkSession
    if get_shuffle_partitions(spark) <= MAX_ORDERED_FILES:
        sorted_df = rows.orderBy(*order)
    else:
        sorted_df = rows.repartitionByRange(
            MAX_ORDERED_FILES, *order
        ).sortWithinPartitions(*order)
    with default_settings(spark, COALESCE_PARTITIONS_SETTINGS), cached(sorted_df):
        offsets = _compute_partition_offsets(sorted_df, F.spark_partition_id(), 1)
        dense_offsets = [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
        partition_offset = number_array(dense_offsets, "bigint")[F.spark_partition_id()]
        row_index = F.monotonically_increasing_id() % (1 << POSITION_BITS)
        yield sorted_df.withColumn(name, partition_offset + row_index)


def _compute_partition_offsets(rows: DataFrame, part: Column, first: int) -> dict:
    row_counts = sorted(
        rows.select(part.alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate((count for _, count in row_counts), initial=first)
    return {part: offset for (part, _), offset in zip(row_counts, offsets)}
