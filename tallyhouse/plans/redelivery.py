"""The current landing table, where each file's latest delivery supersedes all earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_of
from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.plans.staging import DELIVERY
from tallyhouse.schema import LANDED_SCHEMA
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialize


class CurrentLanding:
    """Landed rows stored at ``path``, partitioned by landing month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, LANDED_SCHEMA, {"landed_month": "date"})

    def read(self) -> DataFrame:
        """Return the unmodified rows of each file's latest delivery."""
        return self.table.read()

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a batch of complete deliveries. Idempotent; batches may arrive in any order.

        Only monthly partitions that gain or lose a delivery are rewritten. Changes are derived from
        the table's current state, so a retry also completes a run interrupted between partitions.
        """
        month = F.col("landed_month")
        stored_df = self.table.read_with_partition()
        batch_df = batch_df.withColumn("landed_month", month_of(F.col("landed_at")))
        deliveries = materialize(_compare_deliveries(stored_df, batch_df))
        is_latest = F.col("newest")
        is_stored = F.col("stored")

        changed_months = (
            deliveries.groupBy(month_of(F.col("landed_at")).alias("landed_month"))
            .agg(
                F.bool_or(is_latest != is_stored).alias("changes"),
                F.bool_or(is_latest).alias("stays"),
            )
            .filter("changes")
            .collect()
        )
        months_to_rewrite = [row.landed_month for row in changed_months if row.stays]
        if months_to_rewrite:
            superseded_keys = deliveries.filter(is_stored & ~is_latest).select(
                *DELIVERY
            )
            retained_df = lookup_join(
                stored_df.filter(month.isin(months_to_rewrite)),
                superseded_keys,
                DELIVERY,
                "anti",
            )
            self.table.replace_partitions(
                retained_df.unionByName(_filter_new_delivery_rows(batch_df, deliveries))
            )
        for row in changed_months:
            if not row.stays:
                self.table.empty_partition(row.landed_month)


def _filter_new_delivery_rows(batch_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the batch rows whose delivery is the latest for its file and not yet stored.

    The batch is shuffled only if both the new and the ignored key sets are too large to broadcast.
    """
    is_new = F.col("newest") & ~F.col("stored")
    ignored_keys = deliveries.filter(F.col("offered") & ~is_new).select(*DELIVERY)
    if fits_broadcast(ignored_keys):
        return lookup_join(batch_df, ignored_keys, DELIVERY, "anti", fits=True)
    return lookup_join(
        batch_df, deliveries.filter(is_new).select(*DELIVERY), DELIVERY, "semi"
    )


def _compare_deliveries(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Flag whether each delivery is ``stored``, in the batch (``offered``) and its file's ``newest``.

    A delivery with a null file name or landing time is never flagged as ``newest``.
    """
    combined_df = stored_df.select(*DELIVERY, F.lit(True).alias("stored")).union(
        batch_df.select(*DELIVERY, F.lit(False))
    )
    presence_flags = F.bool_or("stored").alias("stored"), F.bool_or(
        ~F.col("stored")
    ).alias("offered")
    deliveries = materialize(combined_df.groupBy(*DELIVERY).agg(*presence_flags))
    latest_per_file = deliveries.groupBy("source_file").agg(
        F.max("landed_at").alias("latest")
    )
    is_latest = F.coalesce(F.col("landed_at") == F.col("latest"), F.lit(False))
    return deliveries.join(latest_per_file, "source_file", "left").select(
        *DELIVERY, "stored", "offered", is_latest.alias("newest")
    )
