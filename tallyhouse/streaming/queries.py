"""Named queries for the streaming jobs.

Each query replays a dataset table through its job in time order, stopping and resuming between
batches, and returns the job's persisted output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dataset import Dataset
from tallyhouse.operators.periods import split_by_time
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import ANSWERS, LANDED_SCHEMA, PERSON_SCHEMA, STAGED_SCHEMA
from tallyhouse.sources.workspace import new_workspace_path
from tallyhouse.streaming.ingest import DeliveryStream
from tallyhouse.streaming.intake import IntakeStream
from tallyhouse.streaming.marts import MartStream
from tallyhouse.streaming.persons import PersonStream
from tallyhouse.streaming.runner import REPLAY_BATCHES, replay, run
from tallyhouse.streaming.star import StarStream


def stream_clean_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean landed rows, deduplicate employed ones (no watermark) and return the person table."""
    job = PersonStream(spark, new_workspace_path(spark, "person-stream"))
    replay(Dataset(spark, sf_dir).landed(), LANDED_SCHEMA, "landed_at", job.start)
    return job.persons.read()


def stream_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load staged rows into an empty star schema and return label usage in the fact table."""
    root = new_workspace_path(spark, "star-stream")
    job = StarStream(Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint")
    replay(Dataset(spark, sf_dir).staged(), PERSON_SCHEMA, "processed_at", job.start)
    return job.warehouse.label_usage()


def stream_segment_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain paid workers' average income and hours per segment and return the final mart."""
    job = MartStream(spark, new_workspace_path(spark, "mart-stream"))
    replay(Dataset(spark, sf_dir).staged(), STAGED_SCHEMA, "processed_at", job.start)
    return job.mart.read()


def stream_daily_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final counts of interviews and unanswered incomes per sender and interview day."""
    job = IntakeStream(spark, new_workspace_path(spark, "intake-stream"))
    replay(Dataset(spark, sf_dir).landed(), LANDED_SCHEMA, "landed_at", job.start)
    return job.read()
