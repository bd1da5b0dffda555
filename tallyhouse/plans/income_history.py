"""Incremental monthly updates of the income mart, with a snapshot retained for each month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.clock import month_of
from tallyhouse.functions.numeric import round_half_up
from tallyhouse.functions.person import PAID_WORKER, age_group
from tallyhouse.functions.rows import content_digest
from tallyhouse.operators.bags import find_new_keys
from tallyhouse.operators.lookup import prefilter_by_keys
from tallyhouse.plans.persons import filter_employed
from tallyhouse.schema import (
    ANSWERS,
    PERSON_SCHEMA,
    SEGMENT_COLUMNS,
    SEGMENT_KEYS_SCHEMA,
    conform_to_schema,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import (
    discarding_steps,
    create_local_table,
    new_intermediate_path,
)

MONTH_PARTITION = {"batch_month": "date"}
MONTHS_SCHEMA = MONTH_PARTITION | {"content": "string"}
TOTALS_SCHEMA = {**SEGMENT_KEYS_SCHEMA, "workers": "bigint", "income_sum": "double"}


class IncomeHistory:
    """Monthly snapshots of the income mart, stored as three tables under ``root``.

    ``workers`` holds paid workers partitioned by first-seen month, ``totals`` the running count and
    income sum per month and segment, and ``months`` the committed batches. ``months`` is written
    last, so an interrupted batch is reprocessed on retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.workers = ParquetTable(
            spark, f"{root}/workers", PERSON_SCHEMA, MONTH_PARTITION
        )
        self.totals = ParquetTable(
            spark, f"{root}/totals", TOTALS_SCHEMA, MONTH_PARTITION
        )
        self.months = ParquetTable(spark, f"{root}/months", MONTHS_SCHEMA)

    def versions(self) -> DataFrame:
        """Return the mart snapshot for each committed month."""
        average_income = round_half_up(F.col("income_sum") / F.col("workers")).alias(
            "average_income"
        )
        committed_totals = self.totals.read_with_partition().join(
            self.months.read(), "batch_month", "semi"
        )
        return committed_totals.select(
            "batch_month", *SEGMENT_COLUMNS, "workers", average_income
        )

    def add(self, staged_df: DataFrame) -> list[date]:
        """Load one batch per ``processed_at`` month in ``staged_df``; return the months added.

        A committed month is skipped if its rows are unchanged. If they differ, ``TallyhouseError``
        is raised, since its snapshot may have been published. Multiple new months are loaded in one
        pass, with the same result as loading them sequentially.
        """
        df = staged_df.withColumn("batch_month", month_of(F.col("processed_at")))
        digests_df = df.groupBy("batch_month").agg(content_digest(staged_df.columns))
        actions = [self.months.read().collect, digests_df.collect]
        stored_digests, staged_digests = map(
            dict, run_concurrently(self.spark, actions)
        )
        if changed_months := [
            month
            for month in stored_digests
            if staged_digests.get(month, stored_digests[month]) != stored_digests[month]
        ]:
            raise TallyhouseError(
                f"{min(changed_months):%Y-%m} is already stored, with other rows"
            )
        committed_months = sorted(stored_digests)
        new_months = sorted(staged_digests.keys() - stored_digests)
        if not new_months:
            return []
        if committed_months and new_months[0] < committed_months[-1]:
            raise ValueError(
                f"cannot add {new_months[0]:%Y-%m} after {committed_months[-1]:%Y-%m}"
            )

        month_col = F.col("batch_month")
        paid_workers = filter_employed(
            df.filter(month_col.isin(new_months)), PAID_WORKER
        )
        incoming_df = conform_to_schema(paid_workers, PERSON_SCHEMA | MONTH_PARTITION)
        existing_df = self.workers.read_with_partition().filter(
            month_col.isin(committed_months)
        )
        prefiltered_df = (
            prefilter_by_keys(existing_df, incoming_df, ANSWERS, bloom=True)
            if committed_months
            else existing_df
        )
        self.workers.replace_partitions(
            find_new_keys(incoming_df, prefiltered_df, ANSWERS, ["batch_month"])
        )

        new_workers = self.workers.read_with_partition().filter(
            month_col.isin(new_months)
        )
        previous_totals = self.totals.read_with_partition().filter(
            month_col.isin(committed_months[-1:])
        )
        self.totals.replace_partitions(
            _compute_running_totals(previous_totals, new_workers, new_months)
        )
        commit_records = create_local_table(
            self.spark,
            [(month, staged_digests[month]) for month in new_months],
            MONTHS_SCHEMA,
        )
        self.months.append(commit_records.coalesce(1))
        return new_months

    def replay(self, staged_df: DataFrame) -> None:
        """Call :meth:`add` for each month in order, scanning ``staged_df`` only once."""
        with discarding_steps(self.spark):
            batches = ParquetTable(
                self.spark,
                new_intermediate_path(self.spark),
                dict(staged_df.dtypes),
                MONTH_PARTITION,
            )
            batches.replace(
                staged_df.withColumn("batch_month", month_of(F.col("processed_at")))
            )
            df = batches.read_with_partition()
            for month in _collect_batch_months(df):
                self.add(df.filter(F.col("batch_month") == month).drop("batch_month"))


def _collect_batch_months(df: DataFrame) -> list[date]:
    return sorted(
        row.batch_month for row in df.select("batch_month").distinct().collect()
    )


def _compute_running_totals(
    previous_totals: DataFrame, new_workers: DataFrame, months: list[date]
) -> DataFrame:
    """Return each segment's running totals for ``months``, starting when it first has a worker."""
    increments = new_workers.withColumns(
        {"age_group": age_group(), "workers": F.lit(1), "income_sum": F.col("income")}
    )
    monthly_totals = (
        increments.select("batch_month", *TOTALS_SCHEMA)
        .unionByName(previous_totals.withColumn("batch_month", F.lit(months[0])))
        .groupBy("batch_month", *SEGMENT_COLUMNS)
        .agg(F.sum("workers").alias("workers"), F.sum("income_sum").alias("income_sum"))
    )
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS).orderBy("batch_month")
    running_totals = monthly_totals.withColumns(
        {
            "workers": F.sum("workers").over(segment_window),
            "income_sum": F.sum("income_sum").over(segment_window),
            "next_change": F.coalesce(
                F.lead("batch_month").over(segment_window), F.lit(date.max)
            ),
        }
    )
    effective_months = F.filter(
        F.lit(months),
        lambda month: (month >= F.col("batch_month")) & (month < F.col("next_change")),
    )
    return running_totals.select(
        F.explode(effective_months).alias("batch_month"), *TOTALS_SCHEMA
    )
