"""Find frequent keys (heavy hitters) without shuffling the full table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import row_fingerprint

NUM_HASH_BUCKETS = 1 << 14


def slot(keys: Sequence[str]) -> Column:
    """Hash the row's key into one of ``NUM_HASH_BUCKETS`` buckets."""
    return F.pmod(row_fingerprint(keys), F.lit(NUM_HASH_BUCKETS))


def find_hot_buckets(
    df: DataFrame, keys: Sequence[str], min_fraction: float
) -> tuple[list[int], int]:
    """Return the hash buckets with at least ``min_fraction`` of all rows, and the total row count.

    Any key that meets the threshold is in one of these buckets. Each task shuffles at most
    ``NUM_HASH_BUCKETS`` counters, and at most ``1 / min_fraction`` buckets can qualify.
    """
    counts_df = df.groupBy(slot(keys).alias("slot")).count()
    rollup_df = counts_df.rollup("slot").agg(F.sum("count").alias("size"))
    top_rows = rollup_df.orderBy(F.desc("size"), "slot").take(
        ceil(1 / min_fraction) + 1
    )
    row_count = top_rows[0].size if top_rows else 0
    return [
        row.slot for row in top_rows[1:] if row.size / row_count >= min_fraction
    ], row_count


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return exactly the keys with at least ``min_fraction`` of all rows, and their exact ``count``."""
    hot_buckets, row_count = find_hot_buckets(df, keys, min_fraction)
    candidates_df = df.filter(slot(keys).isin(hot_buckets))
    return (
        candidates_df.groupBy(*keys)
        .count()
        .filter(F.try_divide("count", F.lit(row_count)) >= min_fraction)
    )
