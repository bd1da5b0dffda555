"""Fieldwork monitoring: daily interview counts per source, updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import month_of
from tallyhouse.functions.lateness import timing_error_conditions
from tallyhouse.functions.rows import any_condition_true, true_condition_names
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.bags import split_rows
from tallyhouse.schema import LANDED_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.runner import BatchTable, start

DAILY_KEYS = ["source_id", "collected_on"]
DAILY_SCHEMA = {
    "source_id": "bigint",
    "collected_on": "date",
    "row_count": "bigint",
    "income_missing": "bigint",
    "last_landed_at": "timestamp_ntz",
}


class IntakeStream:
    """Maintains the ``daily`` table under ``root`` and quarantines rows with timing errors.

    Lateness is evaluated per row against its landing time rather than a watermark, so results do
    not depend on batch boundaries. The table also serves as the stream's state: each batch
    overwrites only the affected month partitions, and each row records the ``last_batch`` merged
    into it, so a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.daily = ParquetTable(
            spark,
            f"{root}/daily",
            DAILY_SCHEMA | {"last_batch": "bigint"},
            {"collected_month": "date"},
        )
        self.set_aside = BatchTable(
            spark, f"{root}/set_aside", LANDED_SCHEMA | {"reason": "string"}
        )

    def start(
        self, landed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the stream, or resume it from its checkpoint."""
        return [
            start(landed_df, self._update, f"{self.root}/checkpoint", trigger_interval)
        ]

    def read(self) -> DataFrame:
        """Return one row per source and interview date."""
        return self.daily.read().select(*DAILY_SCHEMA)

    def _update(self, landed_df: DataFrame, batch_id: int) -> None:
        invalid_df, valid_df = split_rows(
            landed_df, any_condition_true(timing_error_conditions())
        )
        quarantine_df = invalid_df.withColumn(
            "reason", true_condition_names(timing_error_conditions())[0]
        )
        run_concurrently(
            landed_df.sparkSession,
            [
                lambda: self._count(valid_df, batch_id),
                lambda: self.set_aside.write_batch(quarantine_df, batch_id),
            ],
        )

    def _count(self, valid_df: DataFrame, batch_id: int) -> None:
        interviews_df = valid_df.select(
            "source_id",
            F.col("collected_at").cast("date").alias("collected_on"),
            F.lit(1).alias("row_count"),
            is_missing("income").cast("int").alias("income_missing"),
            F.col("landed_at").alias("last_landed_at"),
            F.lit(batch_id).alias("last_batch"),
        )
        increments_df = materialize(_aggregate_daily(interviews_df))
        affected_months = [
            row[0]
            for row in increments_df.select("collected_month").distinct().collect()
        ]
        existing_df = self.daily.read_with_partition().filter(
            F.col("collected_month").isin(affected_months)
        )
        unapplied_df = increments_df.join(
            existing_df.filter(F.col("last_batch") >= batch_id), DAILY_KEYS, "anti"
        )
        merged_df = _aggregate_daily(existing_df.unionByName(unapplied_df))
        self.daily.replace_partitions(merged_df.hint("rebalance", "collected_month"))


def _aggregate_daily(df: DataFrame) -> DataFrame:
    daily_df = df.groupBy(*DAILY_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("income_missing").alias("income_missing"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.max("last_batch").alias("last_batch"),
    )
    return daily_df.withColumn("collected_month", month_of(F.col("collected_on")))
