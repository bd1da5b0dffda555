"""Running aggregates within groups that may be too large for one task.

A window function sorts each group in a single task. To handle skew, large groups are split into
ordered blocks instead. Each block is aggregated independently, and a second pass over one summary
row per block adds the contribution of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import materialize

MAX_GROUP_ROWS = 250_000


@dataclass(frozen=True)
class Fold:
    """An associative aggregate of ``value``; ``combine`` merges two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def of(self, column: str) -> "Fold":
        """Return the same aggregate applied to another column."""
        return Fold(F.col(column), self.aggregate, self.combine)


def total(value: Column) -> Fold:
    """Build a sum aggregate of ``value``, which is 0 for empty input."""
    return Fold(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_fold(value: Column) -> Fold:
    """Build a max aggregate of ``value``, which ignores nulls and is null for empty input."""
    return Fold(value, F.max, F.greatest)


def smallest(value: Column) -> Fold:
    """Build a min aggregate of ``value``, which ignores nulls and is null for empty input."""
    return Fold(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Fold],
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add per-group aggregates: ``before`` over preceding rows, ``overall`` over the whole group.

    ``order_by`` must be unique within a group. ``rows`` is evaluated once. A plain window is used
    if no group exceeds ``MAX_GROUP_ROWS``. Otherwise the rows are range-partitioned into blocks and
    materialized, so that both passes and any retried task see the same block boundaries.
    """
    materialized_df = materialize(rows)
    if (
        materialized_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_GROUP_ROWS)
        .isEmpty()
    ):
        return _with_window_aggregates(
            materialized_df, keys, order_by, before, overall or {}
        )
    blocks_df = materialized_df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    result_df = with_running_aggregates_by_block(
        materialize(blocks_df), keys, "_block", order_by, before, overall
    )
    return result_df.drop("_block")


def with_running_aggregates_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    before: Mapping[str, Fold],
    overall: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for materialized rows in blocks of bounded size.

    Rows are ordered by ``block_col`` first, then by ``order_by``.
    """
    overall = overall or {}
    folds = {**before, **overall}
    block_keys = [*keys, block_col]
    block_summaries = rows.groupBy(*block_keys).agg(
        *(
            fold.aggregate(fold.value).alias(f"_own_{name}")
            for name, fold in folds.items()
        )
    )
    cross_block_df = _with_window_aggregates(
        block_summaries,
        keys,
        [block_col],
        {f"_carried_{name}": fold.of(f"_own_{name}") for name, fold in before.items()},
        {name: fold.of(f"_own_{name}") for name, fold in overall.items()},
    )
    carried_cols = [f"_carried_{name}" for name in before]

    # A single struct key lets the window and the join share a shuffle, even with null keys.
    keyed_df = rows.withColumn("_place", F.struct(*block_keys))
    cross_block_df = cross_block_df.select(
        F.struct(*block_keys).alias("_place"), *carried_cols, *overall
    )
    joined_df = _with_window_aggregates(
        keyed_df, ["_place"], order_by, before, {}
    ).join(cross_block_df, "_place")
    merged_cols = {
        name: fold.combine(F.col(f"_carried_{name}"), F.col(name))
        for name, fold in before.items()
    }
    return joined_df.withColumns(merged_cols).drop("_place", *carried_cols)


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Fold],
    overall: Mapping[str, Fold],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: fold.combine(fold.aggregate(fold.value).over(frame), F.lit(None))
            for folds, frame in ((before, preceding_frame), (overall, full_frame))
            for name, fold in folds.items()
        }
    )
