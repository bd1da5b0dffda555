"""Lateness checks that compare an interview's event time (sender's clock) to its ingestion time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.clock import seconds_between

LATENESS_THRESHOLD = timedelta(days=30)


def delay_seconds() -> Column:
    """Return the ingestion delay in seconds, from ``collected_at`` to ``landed_at``."""
    return seconds_between(F.col("collected_at"), F.col("landed_at"))


def timing_error_conditions() -> dict[str, Column]:
    """Return mutually exclusive conditions for missing, future and late interview timestamps."""
    collected_at = F.col("collected_at")
    landed_at = F.col("landed_at")
    max_delay = F.make_dt_interval(secs=F.lit(int(LATENESS_THRESHOLD.total_seconds())))
    return {
        "undated": collected_at.isNull(),
        "future": collected_at > landed_at,
        "late": landed_at - collected_at > max_delay,
    }
