"""Exact income statistics for paid workers, computed from ranked histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.distribution import histogram, quantile, ranked_histogram
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import with_running_aggregates, total
from tallyhouse.sources.workspace import materialize

PERCENTILES = (10, 25, 50, 75, 90)
WEEKS_PER_YEAR = 52
GENDERS = ("female", "male")

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Huber clipping threshold in units of scaled MAD. Gives 95% efficiency on normal data.
HUBER_THRESHOLD = 1.345


def compute_income_quantiles(
    workers: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the worker count and interpolated income quantiles (``p10``, ``p25``, ...) per group."""
    return (
        ranked_histogram(workers, keys, "income")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("workers"),
            *(
                quantile("income", percent / 100).alias(f"p{percent}")
                for percent in percentiles
            ),
        )
    )


def compute_pay_gap(workers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute female and male median hourly pay and their ratio per group."""
    hourly_pay = workers.filter(F.col("gender").isin(*GENDERS)).withColumn(
        "pay", F.col("income") / (WEEKS_PER_YEAR * F.col("hrs_work"))
    )
    medians = (
        ranked_histogram(hourly_pay, [*keys, "gender"], "pay")
        .groupBy(*keys, "gender")
        .agg(F.sum("frequency").alias("workers"), quantile("pay", 0.5).alias("median"))
    )
    pivot_exprs = [
        F.max(F.when(F.col("gender") == gender, F.col(metric))).alias(
            f"{gender}_{metric}"
        )
        for metric in ("workers", "median")
        for gender in GENDERS
    ]
    return (
        medians.groupBy(*keys)
        .agg(*pivot_exprs)
        .fillna({f"{gender}_workers": 0 for gender in GENDERS})
        .withColumn("pay_ratio", F.try_divide("female_median", "male_median"))
    )


def compute_income_inequality(workers: DataFrame) -> DataFrame:
    """Compute the Gini index and top-decile income share per sender and overall (null sender).

    In the sum of pairwise differences, an income is added once per lower income and subtracted
    once per higher income, so the sum can be computed from ranks without a self-join.
    """
    counts = histogram(workers, ["source_id"], "income").withColumn(
        "source_id", F.explode(F.array("source_id", F.lit(None)))
    )
    income = F.col("income")
    frequency = F.col("frequency")
    rows_below = F.col("rows_below")
    group_size = F.col("group_rows")
    rows_above = group_size - rows_below - frequency
    top_decile_count = F.least(
        frequency, F.greatest(F.ceil(group_size / 10) - rows_above, F.lit(0))
    )
    total_income = F.sum(income * frequency)
    return (
        ranked_histogram(counts, ["source_id"], "income", weight="frequency")
        .groupBy("source_id")
        .agg(
            F.sum(frequency).alias("workers"),
            (
                F.sum(income * frequency * (rows_below - rows_above) / group_size)
                / total_income
            ).alias("gini"),
            (F.sum(income * top_decile_count) / total_income).alias("top_tenth_share"),
        )
    )


def compute_robust_means(workers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute median income, scaled MAD (``spread``) and Huber location (``robust_mean``) per group."""
    counts = materialize(histogram(workers, keys, "income"))
    medians = (
        ranked_histogram(counts, keys, "income", weight="frequency")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("workers"),
            quantile("income", 0.5).alias("median_income"),
        )
    )
    group_cols = [*keys, "workers", "median_income"]
    deviations = lookup_join(counts, materialize(medians), keys).withColumn(
        "deviation", F.abs(F.col("income") - F.col("median_income"))
    )
    spreads = (
        ranked_histogram(deviations, group_cols, "deviation", weight="frequency")
        .groupBy(*group_cols)
        .agg((MAD_TO_SIGMA * quantile("deviation", 0.5)).alias("spread"))
    )
    return _solve_huber_location(
        lookup_join(counts, materialize(spreads), keys), [*group_cols, "spread"]
    )


def _solve_huber_location(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve the Huber estimating equation exactly, without iterating.

    The sum of clipped residuals is a non-increasing, piecewise linear function of the location,
    with breakpoints where an income enters or leaves the clipping range. Running sums over the
    breakpoints give each piece's slope and intercept, and the estimate is the function's first root.
    """
    threshold = HUBER_THRESHOLD * F.col("spread")
    centered_income = F.col("income") - F.col("median_income")
    point = F.col("point")
    inlier_delta = F.col("change")
    inlier_count = F.col("inside")
    breakpoints = (
        counts.withColumn("enters", F.explode(F.lit([1, -1])))
        .groupBy(*keys, (centered_income - F.col("enters") * threshold).alias("point"))
        .agg(F.sum(F.col("enters") * F.col("frequency")).alias("change"))
    )
    linear_pieces = with_running_aggregates(
        breakpoints,
        keys,
        ["point"],
        {"inside": total(inlier_delta), "moment": total(inlier_delta * point)},
    )
    root = F.try_divide(threshold * F.col("workers") + F.col("moment"), inlier_count)
    # The tolerance prevents rounding error from skipping a root that lies exactly on a breakpoint.
    solution = F.min_by(root, F.when(root <= point + 1e-12 * threshold, point))
    location = F.col("median_income") + F.coalesce(solution, F.lit(0.0))
    return linear_pieces.groupBy(*keys).agg(location.alias("robust_mean"))
