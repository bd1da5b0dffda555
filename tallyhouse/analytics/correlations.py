"""Pairwise Pearson and Spearman correlations between numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.distribution import ranked_histogram
from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.operators.running import total
from tallyhouse.sources.workspace import create_local_table, materialize

MEASURE_PAIR_COLUMNS = ["measure_a", "measure_b"]


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``pearson``, ``spearman`` and the non-null row ``count`` per pair of ``measures``.

    Ranks are derived from each measure's histogram, with ties given their average rank, so the
    input is never sorted. Both coefficients are null if either measure is constant.
    """
    pairs = list(combinations(sorted(measures), 2))
    pair_structs = (
        F.struct(
            *(F.lit(x).alias(name) for x, name in zip((a, b), MEASURE_PAIR_COLUMNS)),
            _cast_to_double(a, "a"),
            _cast_to_double(b, "b"),
        )
        for a, b in pairs
    )
    joint_counts = materialize(
        df.select(F.inline(F.array(*pair_structs)))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*MEASURE_PAIR_COLUMNS, "a", "b")
        .count()
    )
    centered = materialize(_center_values_and_ranks(joint_counts))
    can_broadcast = fits_broadcast(centered)
    for side in ("a", "b"):
        side_lookup = centered.filter(F.col("side") == side).selectExpr(
            *MEASURE_PAIR_COLUMNS,
            f"value AS {side}",
            f"by_value AS value_{side}",
            f"by_rank AS rank_{side}",
        )
        joint_counts = lookup_join(
            joint_counts,
            side_lookup,
            [*MEASURE_PAIR_COLUMNS, side],
            nulls_match=False,
            fits=can_broadcast,
        )

    spearman = _cosine_similarity("rank_a", "rank_b")
    correlations = joint_counts.groupBy(*MEASURE_PAIR_COLUMNS).agg(
        F.sum("count").alias("count"),
        F.when(spearman.isNotNull(), _cosine_similarity("value_a", "value_b")).alias(
            "pearson"
        ),
        spearman.alias("spearman"),
    )
    all_pairs = create_local_table(
        df.sparkSession, pairs, dict.fromkeys(MEASURE_PAIR_COLUMNS, "string")
    )
    return all_pairs.join(correlations, MEASURE_PAIR_COLUMNS, "left").fillna(
        {"count": 0}
    )


def _cast_to_double(measure: str, alias: str) -> Column:
    return F.col(measure).cast("double").alias(alias)


def _center_values_and_ranks(joint_counts: DataFrame) -> DataFrame:
    """Mean-center the values and ranks of each measure."""
    value = F.col("value")
    frequency = F.col("frequency")
    group_size = F.col("group_rows")
    unpivoted = joint_counts.unpivot(
        [*MEASURE_PAIR_COLUMNS, "count"], ["a", "b"], "side", "value"
    )
    marginals = ranked_histogram(
        unpivoted,
        [*MEASURE_PAIR_COLUMNS, "side"],
        "value",
        weight="count",
        value_sum=total(value * frequency),
    )
    return marginals.select(
        *MEASURE_PAIR_COLUMNS,
        "side",
        value,
        (value - F.col("value_sum") / group_size).alias("by_value"),
        (F.col("rows_below") + (frequency - group_size) / 2).alias("by_rank"),
    )


def _cosine_similarity(a: str, b: str) -> Column:
    def weighted_dot(x: str, y: str) -> Column:
        return F.sum(F.col("count") * F.col(x) * F.col(y))

    return F.try_divide(
        weighted_dot(a, b), F.sqrt(weighted_dot(a, a) * weighted_dot(b, b))
    )
