"""Check that streaming jobs recover from a crash between a batch write and its checkpoint commit."""

import os
import time
from datetime import date, timedelta

import pytest

from tallyhouse.errors import TallyhouseError
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import LANDED_SCHEMA, STAGED_SCHEMA
from tallyhouse.sources.tables import read_stream
from tallyhouse.streaming import queries
from tallyhouse.streaming.ingest import DeliveryStream
from tallyhouse.streaming.intake import IntakeStream
from tallyhouse.streaming.marts import MartStream
from tallyhouse.streaming.persons import PersonStream
from tallyhouse.streaming.runner import BatchTable, run
from tallyhouse.streaming.star import StarStream
from tests.support import (
    NOON,
    to_multiset,
    failing_once,
    create_landing_df,
    create_staging_df,
    write_files,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Feed two batches to a job. ``write_method`` fails after writing the second, forcing a replay."""
    input_dir = str(tmp_path / "inbox")

    def feed_batches(job, schema, first_batch, second_batch, write_method):
        def process_available():
            run(spark, lambda: job.start(read_stream(spark, input_dir, schema)))

        first_batch.write.parquet(input_dir)
        process_available()
        second_batch.write.mode("append").parquet(input_dir)
        with failing_once(*write_method, after=True):
            process_available()
        process_available()

    return feed_batches


def test_late_duplicates_are_dropped_only_for_employed_persons(spark, tmp_path, feed):
    child = {"employment": "", "hrs_work": "", "age": "4"}
    late_duplicate = {
        "landed_at": NOON + timedelta(days=900),
        "hrs_work": "4e1",
        "collected_at": None,
    }
    first_batch = create_landing_df(spark, {}, {}, child)
    second_batch = create_landing_df(
        spark, late_duplicate, child, {"age": "50"}, {"age": "?"}
    )
    job = PersonStream(spark, str(tmp_path / "job"))
    feed(job, LANDED_SCHEMA, first_batch, second_batch, (BatchTable, "write_batch"))
    assert to_multiset(job.persons.read(), "age") == {(35,): 1, (4,): 2, (50,): 1}
    assert to_multiset(job.quarantine.read(), "reasons") == {("age_invalid",): 1}


def test_star_schema_loads_incrementally_with_stable_ids(spark, tmp_path, feed):
    non_worker = {"employment": "NaN", "race": None}
    first_batch = create_staging_df(spark, {}, non_worker)
    second_batch = create_staging_df(spark, {}, non_worker, {"race": "asian"})
    job = StarStream(
        Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "checkpoint")
    )
    feed(job, STAGED_SCHEMA, first_batch, second_batch, (StarStream, "_append"))
    assert to_multiset(job.warehouse.read("dim_race")) == {
        (1, "white"): 1,
        (2, "asian"): 1,
    }
    assert to_multiset(job.warehouse.persons(), "race") == {
        ("white",): 1,
        (None,): 2,
        ("asian",): 1,
    }
    assert to_multiset(job.warehouse.fact.read(), "id") == {
        (1,): 1,
        (2,): 1,
        (3,): 1,
        (4,): 1,
    }
    with pytest.raises(TallyhouseError, match="start it empty"):
        StarStream(job.warehouse, str(tmp_path / "other")).start(second_batch)


def test_mart_counts_each_worker_once(spark, tmp_path, feed):
    first_batch = create_staging_df(spark, {}, {"race": None})
    second_batch = create_staging_df(
        spark, {}, {"income": 1.0, "hrs_work": 0.1}, {"income": float("nan")}
    )
    job = MartStream(spark, str(tmp_path / "job"))
    feed(job, STAGED_SCHEMA, first_batch, second_batch, (MartStream, "_update"))
    metrics = to_multiset(
        job.mart.read(), "race", "workers", "average_income", "average_hours"
    )
    assert metrics == {("white", 2, 30001, 20.1): 1, (None, 1, 60000, 40): 1}


def test_late_interviews_update_daily_aggregates(spark, tmp_path, feed):
    month_later = NOON + timedelta(days=30)
    first_batch = create_landing_df(
        spark, {"landed_at": month_later}, {"collected_at": None}
    )
    too_late = {"landed_at": month_later + timedelta(seconds=1)}
    second_batch = create_landing_df(
        spark, {"income": "NA"}, too_late, {"collected_at": month_later}
    )
    job = IntakeStream(spark, str(tmp_path / "job"))
    feed(job, LANDED_SCHEMA, first_batch, second_batch, (IntakeStream, "_update"))
    assert to_multiset(job.read()) == {(1, date(2025, 3, 15), 2, 1, month_later): 1}
    assert to_multiset(job.set_aside.read(), "reason") == {
        ("undated",): 1,
        ("late",): 1,
        ("future",): 1,
    }


def test_running_stream_stages_files_with_hidden_prefixes_exactly_once(spark, tmp_path):
    file_names = ["_day=1.csv", "_b.csv", ".c.csv"]
    source_dir = write_files(tmp_path / "source", {file_names[0]: "age\n1"})
    job = DeliveryStream(spark, source_dir, str(tmp_path / "job"))
    active_queries = job.start("1 second")
    try:
        for name in file_names[1:]:
            write_files(tmp_path / "source", {"unfinished": "age\n1"})
            os.rename(f"{source_dir}/unfinished", f"{source_dir}/{name}")
        deadline = time.monotonic() + 120
        while (
            job.arrivals.read().count() < len(file_names)
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        active_queries[0].processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    run(spark, job.start)
    assert to_multiset(job.staging.read(), "file_path") == {
        (name,): 1 for name in file_names
    }


def test_star_stream_reads_state_once_per_person(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    create_staging_df(spark, *({"age": age} for age in range(20, 50))).write.parquet(
        input_dir
    )
    job = StarStream(
        Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "checkpoint")
    )
    (query,) = job.start(read_stream(spark, input_dir, STAGED_SCHEMA))
    run(spark, lambda: [query])
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.customMetrics["rocksdbGetCount"]
        == job.warehouse.fact.read().count()
        == 30
    )
