"""Partitioned writes stream rows without sorting, so no task buffers all of its rows."""

import re
from contextlib import ExitStack
from datetime import timedelta

from tallyhouse.plans.corrections import merge_corrections
from tallyhouse.plans.income_history import IncomeHistory
from tallyhouse.plans.redelivery import CurrentLanding
from tallyhouse.plans.warehouse import IDS_PER_RANGE, Warehouse
from tallyhouse.schema import FACT_TABLE
from tallyhouse.session import default_settings
from tallyhouse.sources.tables import ParquetTable
from tests.support import (
    NOON,
    to_multiset,
    create_fact_df,
    create_landing_df,
    logged_events,
    create_staging_df,
    create_worker_dimensions,
)

NEXT_MONTH = NOON + timedelta(days=31)


def assert_writes_without_sorting(events):
    plans = [event.get("physicalPlanDescription", "") for event in events]
    write_inputs = [
        line
        for plan in plans
        for line in re.findall(r"WriteFiles \(\d+\).*\n(.*)", plan)
    ]
    assert write_inputs and not [
        line for line in write_inputs if re.search(r"\bSort\b", line)
    ]


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(
            default_settings(spark, {"spark.example.shared": "on"})
        )
        with default_settings(spark, {"spark.example.shared": "on"}):
            outer_stack.close()
            assert spark.conf.get("spark.example.shared", None) == "on"
    assert spark.conf.get("spark.example.shared", None) is None


def test_task_can_write_more_partitions_than_max_open_writers(spark, tmp_path):
    df = spark.range(210, numPartitions=1).selectExpr("id", "id % 70 AS part")
    table = ParquetTable(
        spark, str(tmp_path / "table"), {"id": "bigint"}, {"part": "bigint"}
    )
    table.replace(df)
    assert to_multiset(table.read_with_partition()) == to_multiset(df)


def test_corrections_are_merged_without_sorting_facts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    facts_df = create_fact_df(spark, {"id": 1}, {"id": IDS_PER_RANGE}, {"id": 2})
    corrections_df = create_fact_df(
        spark, {"id": 1, "age": 36, "created_at": NEXT_MONTH}, {"id": 3}
    )
    with logged_events(spark, tmp_path) as events:
        warehouse.replace(
            {**create_worker_dimensions(spark).by_name(), FACT_TABLE: facts_df}
        )
        merge_corrections(warehouse, corrections_df, str(tmp_path / "quarantine"))
    assert_writes_without_sorting(events)
    assert to_multiset(warehouse.fact.read(), "age") == {(35,): 3, (36,): 1}


def test_income_history_is_partitioned_by_month_without_sorting(spark, tmp_path):
    history = IncomeHistory(spark, str(tmp_path / "history"))
    with logged_events(spark, tmp_path) as events:
        history.replay(
            create_staging_df(spark, {}, {"processed_at": NEXT_MONTH, "age": 36}, {})
        )
    assert_writes_without_sorting(events)
    assert to_multiset(history.versions(), "workers") == {(1,): 1, (2,): 1}


def test_deliveries_are_applied_without_sorting(spark, tmp_path):
    current_landing = CurrentLanding(spark, str(tmp_path / "current"))
    landing_df = create_landing_df(
        spark, {}, {"landed_at": NEXT_MONTH}, {"source_file": "b.csv"}
    )
    with logged_events(spark, tmp_path) as events:
        current_landing.apply(landing_df)
    assert_writes_without_sorting(events)
    actual = to_multiset(current_landing.read(), "source_file", "landed_at")
    assert actual == {("a.csv", NEXT_MONTH): 1, ("b.csv", NOON): 1}
