"""Exact ranks and quantiles within groups of any size.

Rows are first counted by group and value, which reduces heavily repeated values to a few rows
before the shuffle. A *ranked histogram* then records each value's ``frequency``, ``rows_below`` and
``group_rows``, from which any order statistic can be computed with a simple aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import round_half_up
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import Fold, with_running_aggregates, total
from tallyhouse.sources.workspace import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute each value's ``frequency`` per group, optionally weighted by column ``weight``."""
    frequency = F.sum(weight) if weight else F.count("*")
    return df.groupBy(*keys, value_col).agg(frequency.alias("frequency"))


def ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    **group_aggs: Fold
) -> DataFrame:
    """Return the :func:`histogram` with ``rows_below``, ``group_rows`` and any ``group_aggs``.

    Null values are counted and sort first.
    """
    counts_df = histogram(df, keys, value_col, weight)
    frequency_sum = total(F.col("frequency"))
    return with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        {"rows_below": frequency_sum},
        {"group_rows": frequency_sum, **group_aggs},
    )


def ranked_histogram_near_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: float,
    bucket_expr: Column,
) -> DataFrame:
    """Return only the part of a ranked histogram needed to compute one :func:`quantile`.

    Intended for high-cardinality values, whose full histogram would be as large as the input. The
    first pass counts rows by ``bucket_expr``, which must be non-decreasing in the value. The second
    ranks only the values in the one or two buckets that contain the quantile.
    """
    bucketed_df = df.withColumn("_band", bucket_expr)
    position = probability * (F.col("group_rows") - 1)
    target_buckets_df = (
        ranked_histogram(bucketed_df, keys, "_band")
        .filter(
            contains_position(F.floor(position)) | contains_position(F.ceil(position))
        )
        .selectExpr(*keys, "_band", "rows_below AS _skipped", "group_rows AS _size")
    )
    candidates_df = lookup_join(
        bucketed_df, materialize(target_buckets_df), [*keys, "_band"], "inner"
    )
    return ranked_histogram(
        candidates_df, [*keys, "_skipped", "_size"], value_col
    ).selectExpr(
        *keys,
        value_col,
        "frequency",
        "rows_below + _skipped AS rows_below",
        "_size AS group_rows"
    )


def contains_position(position: Column) -> Column:
    """Check whether a ranked histogram row covers the zero-based ``position`` in its group."""
    start = F.col("rows_below")
    return (start <= position) & (position < start + F.col("frequency"))


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ranked histogram to the value at the zero-based ``position``."""
    return F.max(F.when(contains_position(position), F.col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a ranked histogram to a quantile, using linear interpolation."""
    position = probability * (F.col("group_rows") - 1)
    low = value_at(value_col, F.floor(position))
    high = value_at(value_col, F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def with_percent_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    decimals: int = 2,
) -> DataFrame:
    """Add a rounded SQL ``percent_rank`` without sorting ``df``, and usually without shuffling it."""
    percent_rank = F.col("rows_below") / F.greatest(F.col("group_rows") - 1, F.lit(1))
    ranks_df = ranked_histogram(df, keys, value_col).select(
        *keys, value_col, round_half_up(percent_rank, decimals).alias(output_col)
    )
    return lookup_join(df, materialize(ranks_df), [*keys, value_col])
