"""Approximate statistics from sketches whose size is independent of the row count."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import number_array
from tallyhouse.functions.rows import row_fingerprint
from tallyhouse.plans.persons import filter_employed
from tallyhouse.schema import ANSWERS

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILE_STEPS = 500
# 2**14 registers give a standard error below 1% in at most 16 KB per sender.
HLL_REGISTER_BITS = 14


def approx_quantiles_by_sender(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of positive incomes, per sender and overall (null sender)."""
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = F.percentile_approx("income", probabilities, QUANTILE_ACCURACY).alias(
        "income"
    )
    return (
        df.filter((F.col("income") > 0) & ~F.isnan("income"))
        .rollup("source_id")
        .agg(
            F.count("*").alias("row_count"),
            quantiles,
            F.lit(list(percentiles)).alias("percentile"),
        )
        .select(
            "source_id", "row_count", F.inline(F.arrays_zip("percentile", "income"))
        )
        .select("source_id", "percentile", "row_count", "income")
    )


def with_approx_percentile(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the fraction of non-null values below each row's value, within 0.003, without a shuffle.

    A single pass computes evenly spaced quantiles. Each row is ranked by how many lie below it.
    """
    probabilities = number_array(np.arange(1, PERCENTILE_STEPS) / PERCENTILE_STEPS)
    quantiles = df.agg(
        F.percentile_approx(input_col, probabilities, QUANTILE_ACCURACY)
    ).first()[0]
    lower_bounds = np.nextafter(quantiles or [0.0], np.inf)
    splits = np.unique([-np.inf, 0.0, *lower_bounds, np.inf])
    bucket_ranks = (
        np.searchsorted(lower_bounds, splits[:-1], side="right") / PERCENTILE_STEPS
    )
    bucketizer = Bucketizer(
        splits=splits.tolist(),
        inputCol=input_col,
        outputCol=output_col,
        handleInvalid="keep",
    )
    percentile_rank = F.get(number_array(bucket_ranks), F.col(output_col).cast("int"))
    return bucketizer.transform(df).withColumn(output_col, percentile_rank)


def build_worker_sketches(staged: DataFrame) -> DataFrame:
    """Return each sender's ``employed_rows`` count and a HyperLogLog ``sketch`` of their answers."""
    sketch = F.hll_sketch_agg("worker", HLL_REGISTER_BITS)
    return (
        filter_employed(staged)
        .select("source_id", row_fingerprint(ANSWERS).alias("worker"))
        .groupBy("source_id")
        .agg(F.count("*").alias("employed_rows"), sketch.alias("sketch"))
    )


def estimate_workers_per_sender(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_workers`` for each sender."""
    return sketches.select("source_id", "employed_rows", _distinct_workers_estimate())


def estimate_workers_across_senders(
    sketches: DataFrame, source_ids: Collection[int] | None = None
) -> DataFrame:
    """Merge the given senders' sketches (all by default) and estimate ``distinct_workers``."""
    selected = (
        sketches
        if source_ids is None
        else sketches.filter(F.col("source_id").isin(*source_ids))
    )
    merged = selected.agg(
        F.sum("employed_rows").alias("employed_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return merged.filter(F.col("employed_rows") > 0).select(
        "employed_rows", _distinct_workers_estimate()
    )


def _distinct_workers_estimate() -> Column:
    return F.least(F.hll_sketch_estimate("sketch"), "employed_rows").alias(
        "distinct_workers"
    )
