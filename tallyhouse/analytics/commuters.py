"""Commute stress rankings and bootstrap confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import SIGNIFICANT_DECIMALS
from tallyhouse.functions.scores import commute_stress
from tallyhouse.operators.bootstrap import bootstrap_mean


def get_most_stressed_commuters(commuters: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` commuters by stress per sender, breaking ties by lowest row id.

    Spark also applies the limit within each task, so it shuffles only ``k`` rows per task and sender.
    """
    stress = F.round(commute_stress(), SIGNIFICANT_DECIMALS)
    window = Window.partitionBy("source_id").orderBy(F.desc("commute_stress"), "row_id")
    return (
        commuters.withColumn("commute_stress", stress)
        .select(
            "source_id",
            F.row_number().over(window).alias("place"),
            "row_id",
            "commute_stress",
        )
        .filter(F.col("place") <= k)
    )


def bootstrap_stress_intervals(
    commuters: DataFrame, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Compute mean commute stress per group with a 90% bootstrap confidence interval."""
    scored = commuters.withColumn("stress", commute_stress())
    return bootstrap_mean(
        scored, keys, "stress", level=0.9, seed=seed
    ).withColumnsRenamed(
        {
            "count": "commuters",
            "mean": "mean_stress",
            "lower": "lower_90",
            "upper": "upper_90",
        }
    )
