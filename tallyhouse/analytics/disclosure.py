"""Statistical disclosure control: small-cell suppression and re-identification risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import SEGMENT_COLUMNS

MIN_GROUP_SIZE = 10
MIN_CLASS_SIZE = 5
Z_90 = 1.645

# Attributes that an outsider could know about a person.
QUASI_IDENTIFIERS = ("age", "gender", "race", "edu", "lang", "married", "birth_qrtr")


def build_income_release(
    workers: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute mean income and its 90% margin of error per segment; small segments get null metrics."""
    group_size = F.count("*")
    metrics = {
        "workers": group_size,
        "average_income": F.avg("income"),
        "margin_90": Z_90 * F.stddev_samp("income") / F.sqrt(group_size),
    }
    return workers.groupBy(*SEGMENT_COLUMNS).agg(
        (group_size < min_group_size).alias("suppressed"),
        *(
            F.when(group_size >= min_group_size, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def compute_reidentification_risk(
    persons: DataFrame,
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    k: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Count persons per sender who are unique or violate k-anonymity on ``quasi_identifiers``."""
    class_size = F.col("count")
    return (
        persons.groupBy("source_id", *quasi_identifiers)
        .count()
        .groupBy("source_id")
        .agg(
            F.sum(class_size).alias("persons"),
            F.count("*").alias("classes"),
            F.count_if(class_size == 1).alias("unique_persons"),
            F.sum(F.when(class_size < k, class_size).otherwise(0)).alias(
                "at_risk_persons"
            ),
            F.max(class_size).alias("largest_class"),
        )
    )
