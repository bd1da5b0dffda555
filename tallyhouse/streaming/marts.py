"""Incremental updates to the income and hours marts from a stream of staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numeric import round_half_up
from tallyhouse.functions.person import age_group, is_paid_worker
from tallyhouse.plans.persons import normalize_missing
from tallyhouse.schema import SEGMENT_COLUMNS, SEGMENT_KEYS_SCHEMA
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.persons import deduplicate_stream
from tallyhouse.streaming.runner import BatchTable, start

SUMS_SCHEMA = {"workers": "bigint", "income": "double", "hrs_work": "double"}
MART_SCHEMA = SEGMENT_KEYS_SCHEMA | {
    "workers": "bigint",
    "average_income": "double",
    "average_hours": "double",
}


class MartStream:
    """Maintains the ``mart`` table under ``root``, with one row per segment.

    Each batch adds its new workers to the previous batch's running ``sums`` and stores the result
    under its own batch ID. A replayed batch starts from the same sums, so updates are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.sums = BatchTable(spark, f"{root}/sums", SEGMENT_KEYS_SCHEMA | SUMS_SCHEMA)
        self.mart = ParquetTable(spark, f"{root}/mart", MART_SCHEMA)

    def start(
        self, staged_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the stream, or resume it from its checkpoint."""
        workers_df = deduplicate_stream(
            normalize_missing(staged_df).filter(is_paid_worker())
        )
        return [
            start(
                workers_df,
                self._update,
                f"{self.root}/checkpoint",
                trigger_interval,
                "update",
            )
        ]

    def _update(self, workers_df: DataFrame, batch_id: int) -> None:
        increments_df = workers_df.withColumns(
            {"age_group": age_group(), "workers": F.lit(1)}
        )
        sums_df = (
            self.sums.read_batch(batch_id - 1)
            .unionByName(increments_df.select(*SEGMENT_COLUMNS, *SUMS_SCHEMA))
            .groupBy(*SEGMENT_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in SUMS_SCHEMA))
        )
        self.sums.write_batch(sums_df, batch_id)
        averages = {
            "average_income": round_half_up(F.col("income") / F.col("workers")),
            "average_hours": round_half_up(F.col("hrs_work") / F.col("workers"), 1),
        }
        self.mart.replace(self.sums.read_batch(batch_id).withColumns(averages))
