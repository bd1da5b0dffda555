"""Streaming deduplication of employed persons, and the job that maintains the person table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.person import is_employed
from tallyhouse.operators.bags import split_rows
from tallyhouse.plans.cleaning import clean, validate
from tallyhouse.schema import ANSWERS, LANDED_SCHEMA, PERSON_SCHEMA
from tallyhouse.streaming.runner import BatchTable, start


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct set of answers once, in its first micro-batch. Requires update mode.

    ``dropDuplicates`` would shuffle every copy of a preset form to one task, causing skew. An
    aggregation combines the copies before the shuffle. It emits the keys updated by the batch,
    and a key is new if its earliest and latest batch timestamps are equal.
    """
    seen_at = F.col("seen_at")
    return (
        stream_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*ANSWERS)
        .agg((F.min(seen_at) == F.max(seen_at)).alias("is_new"))
        .filter("is_new")
        .select(*ANSWERS)
    )


def deduplicate_person_stream(stream_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_stream` to employed rows and keep the rest. Requires update mode."""
    employed_df, other_df = split_rows(stream_df, is_employed())
    return deduplicate_stream(employed_df).unionByName(other_df.select(*ANSWERS))


class PersonStream:
    """Cleans and deduplicates a stream of landed rows into the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.persons = BatchTable(spark, f"{root}/persons", PERSON_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", LANDED_SCHEMA | {"reasons": "string"}
        )

    def start(
        self, landed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume one query for the person table and one for the quarantine table."""
        valid_df, invalid_df = validate(landed_df)
        checkpoint_root = f"{self.root}/checkpoints"
        persons_df = deduplicate_person_stream(clean(valid_df))
        return [
            start(
                persons_df,
                self.persons.write_batch,
                f"{checkpoint_root}/persons",
                trigger_interval,
                "update",
            ),
            start(
                invalid_df,
                self.quarantine.write_batch,
                f"{checkpoint_root}/quarantine",
                trigger_interval,
            ),
        ]
