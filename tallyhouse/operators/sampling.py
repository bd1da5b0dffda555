"""Stratified samples of an exact size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.bags import split_rows
from tallyhouse.operators.distribution import contains_position, ranked_histogram
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each stratum's ``n`` rows.

    Selects the rows with the smallest seeded hash of the unique ``key``, and adds ``stratum_rows``
    and ``weight``. Rows are counted per hash range: buckets below the cutoff are taken in full, and
    only the boundary bucket is sorted. There are more buckets than tasks, so that sort is small.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 4
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = materialize(df).withColumns(
        {"_ticket": key_hash, "_range": F.shiftright(key_hash, 64 - bucket_bits)}
    )
    stratum_size = F.col("group_rows")
    rows_below = F.col("rows_below")
    sample_size = F.ceil(stratum_size / downsample_factor)
    cutoffs = (
        ranked_histogram(hashed_df, strata, "_range")
        .filter(contains_position(sample_size - 1))
        .select(
            *strata,
            stratum_size.alias("stratum_rows"),
            (stratum_size / sample_size).alias("weight"),
            F.col("_range").alias("_last_range"),
            (sample_size - rows_below).alias("_open_places"),
        )
    )
    candidates = lookup_join(hashed_df, materialize(cutoffs), strata).filter(
        "_range <= _last_range"
    )
    below_cutoff_df, boundary_df = split_rows(
        materialize(candidates), F.expr("_range < _last_range")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata).orderBy("_ticket", key)
    )
    boundary_sample = (
        boundary_df.withColumn("_place", row_number)
        .filter("_place <= _open_places")
        .drop("_place")
    )
    return below_cutoff_df.unionByName(boundary_sample).select(
        *df.columns, "stratum_rows", "weight"
    )
