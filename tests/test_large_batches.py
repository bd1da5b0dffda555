"""Test that no task buffers the stored rows when a batch has too many keys to broadcast."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import lookup as joins
from tallyhouse.plans.income_history import IncomeHistory
from tallyhouse.plans.redelivery import CurrentLanding
from tests.support import (
    NOON,
    to_multiset,
    create_landing_df,
    logged_events,
    get_physical_plan,
    create_staging_df,
)

NEXT_MONTH = NOON + timedelta(days=31)


def count_shuffled_rows(events):
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def test_large_monthly_batch_does_not_shuffle_history(spark, tmp_path, as_if_huge):
    history = IncomeHistory(spark, str(tmp_path / "history"))
    incomes = F.explode(F.sequence(F.lit(1), F.lit(5000)).cast("array<double>"))
    history.add(create_staging_df(spark, {}).withColumn("income", incomes))
    new_rows = [
        {"processed_at": NEXT_MONTH, "income": income}
        for income in (7.0, 5001.0, 5001.0)
    ]
    with logged_events(spark, tmp_path) as events:
        history.add(create_staging_df(spark, *new_rows))
    assert count_shuffled_rows(events) < 100
    assert to_multiset(history.versions(), "workers") == {(5000,): 1, (5001,): 1}


def test_undersized_bloom_filter_does_not_drop_or_duplicate_matches(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 32)
    key_exprs = [
        "nullif(id % 2000, 0) AS number",
        "nullif(string(id % 2), '0') AS text",
    ]
    history_df, batch_df = (
        spark.range(size).selectExpr("id", *key_exprs) for size in (4000, 300)
    )
    actual = to_multiset(
        joins.prefilter_by_keys(history_df, batch_df, ["number", "text"], bloom=True)
    )
    assert (
        to_multiset(history_df.filter("id % 2000 < 300"))
        <= actual
        <= to_multiset(history_df)
    )
    assert actual.total() < 1000


def test_large_load_of_new_deliveries_is_not_shuffled(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    new_rows = [{"source_file": f"{n}.csv", "landed_at": NEXT_MONTH} for n in range(20)]
    ignored_rows = [
        {"source_file": "0.csv"},
        {"source_file": None},
        {"landed_at": None},
    ]
    source_ids = F.explode(F.sequence(F.lit(1), F.lit(250)))
    landing = CurrentLanding(spark, str(tmp_path / "current"))
    with logged_events(spark, tmp_path) as events:
        landing.apply(
            create_landing_df(spark, *new_rows, *ignored_rows).withColumn(
                "source_id", source_ids
            )
        )
    assert count_shuffled_rows(events) < 250
    actual = to_multiset(landing.read(), "source_file", "landed_at")
    assert actual == {(f"{n}.csv", NEXT_MONTH): 250 for n in range(20)}


def test_many_redeliveries_are_applied_without_sorting_rows(
    spark, tmp_path, as_if_huge
):
    unchanged = {"source_file": "b.csv"}
    redelivered = {"landed_at": NEXT_MONTH}
    landing = CurrentLanding(spark, str(tmp_path / "current"))
    landing.apply(create_landing_df(spark, {}, unchanged))
    with logged_events(spark, tmp_path) as events:
        landing.apply(
            create_landing_df(
                spark, redelivered, redelivered, unchanged, {"source_file": None}
            )
        )
    plans = [event.get("physicalPlanDescription", "") for event in events]
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "hrs_work" in plan
    ]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert to_multiset(landing.read()) == to_multiset(
        create_landing_df(spark, redelivered, redelivered, unchanged)
    )


@pytest.mark.parametrize("how, kept", [("semi", range(4)), ("anti", range(4, 10))])
def test_lookup_falls_back_to_sort_merge_join_when_keys_exceed_task_memory(
    spark, as_if_huge, monkeypatch, how, kept
):
    monkeypatch.setattr(joins, "TASK_SHARE_BYTES", 1)
    result_df = joins.lookup_join(spark.range(10), spark.range(4), ["id"], how)
    assert "SortMergeJoin" in get_physical_plan(result_df)
    assert to_multiset(result_df) == {(n,): 1 for n in kept}
