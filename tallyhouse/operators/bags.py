"""Split, union and deduplicate DataFrames that have no primary key.

Deduplication is always implemented as an aggregation. Map-side partial aggregation removes
duplicates before the shuffle, so a heavily repeated row reaches its reducer only once per task.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    is_match = condition.eqNullSafe(True)
    return df.filter(condition), df.filter(~is_match)


def deduplicate_by_keys(
    df: DataFrame, keys: Sequence[str], first_by: str | None = None
) -> DataFrame:
    """Return one row per combination of ``keys``, treating nulls as equal.

    Without ``first_by``, return only the key columns. Otherwise, return the full row with the
    smallest value in that unique column; Spark prunes any columns the caller does not use.
    """
    if first_by is None:
        return df.select(*keys).distinct()
    agg_exprs = [
        F.min_by(name, first_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def dedup_where(
    df: DataFrame, condition: Column, keys: Sequence[str], first_by: str | None = None
) -> DataFrame:
    """Apply :func:`deduplicate_by_keys` to rows matching ``condition``. Others are not shuffled."""
    matched_df, unmatched_df = split_rows(df, condition)
    deduped_df = deduplicate_by_keys(matched_df, keys, first_by)
    return deduped_df.unionByName(unmatched_df.select(*deduped_df.columns))


def count_duplicates(
    df: DataFrame, condition: Column, keys: Sequence[str]
) -> DataFrame:
    """Return a single-row summary of the duplicates :func:`dedup_where` removes and retains.

    ``condition`` may only reference ``keys``.
    """
    duplicate_count = F.col("copies") - 1

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    rows_before = sum_or_zero(F.col("copies"))
    rows_removed = sum_or_zero(F.when(condition, duplicate_count))
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .agg(
            rows_before.alias("rows_before"),
            rows_removed.alias("rows_removed"),
            (rows_before - rows_removed).alias("rows_remaining"),
            (sum_or_zero(duplicate_count) - rows_removed).alias("repeats_kept"),
        )
    )


def find_new_keys(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return distinct ``keys`` absent from ``existing_df``, with the minimum of each of ``min_cols``.

    A single aggregation replaces a deduplication and an anti join, and duplicates on both sides
    are combined before the shuffle.
    """
    combined_df = union_all(
        [
            df.select(*keys, *min_cols),
            existing_df.select(*keys, F.lit(True).alias("_known")),
        ]
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.max("_known").alias("_known"),
            *(F.min(name).alias(name) for name in min_cols)
        )
        .filter(F.col("_known").isNull())
        .drop("_known")
    )
