from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.dataset import Dataset
from tallyhouse.errors import ConstraintError, TallyhouseError
from tallyhouse.plans import queries
from tallyhouse.plans import warehouse as layout
from tallyhouse.plans.append import append_staged, upsert_labels
from tallyhouse.plans.corrections import (
    append_keyed_facts,
    check_foreign_keys,
    check_unique_keys,
    merge_corrections,
)
from tallyhouse.plans.income_history import IncomeHistory
from tallyhouse.plans.redelivery import CurrentLanding
from tallyhouse.plans.star import get_distinct_labels
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import ANSWERS, FACT_TABLE
from tallyhouse.sources.tables import ParquetTable
from tests.support import (
    NOON,
    assert_same_rows,
    to_multiset,
    create_fact_df,
    failing_once,
    create_landing_df,
    run_sql_with_shared_terms,
    create_staging_df,
    create_worker_dimensions,
)

LATER = NOON + timedelta(microseconds=1)
LATEST = NOON + timedelta(days=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with three facts for the sample worker, one with an orphaned race_id."""
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    facts_df = create_fact_df(spark, {"id": 3}, {"id": 4}, {"id": 9, "race_id": 6})
    store.replace({**create_worker_dimensions(spark).by_name(), FACT_TABLE: facts_df})
    return store


def test_upsert_labels_continues_from_max_id_and_is_idempotent(spark, warehouse):
    staged_df = create_staging_df(
        spark, {}, {"race": "white "}, {"race": "White"}, {"race": None}
    )
    for _ in range(2):
        upsert_labels(warehouse, staged_df)
        races = to_multiset(warehouse.read("dim_race"))
        assert races == {(5, "white"): 1, (6, "White"): 1, (7, "white "): 1}


def test_append_skips_existing_workers_and_is_idempotent(spark, warehouse):
    before = to_multiset(warehouse.persons(), "race", "age")
    child = {"employment": None, "age": 4}
    batch_df = create_staging_df(
        spark, {}, {"race": "NaN"}, {"race": "new"}, {"race": "new"}, child, child
    )
    with failing_once(ParquetTable, "replace_partitions"):
        append_staged(warehouse, batch_df)
    assert append_staged(warehouse, batch_df) == 3
    assert append_staged(warehouse, batch_df.repartition(3)) == 0
    assert to_multiset(warehouse.persons(), "race", "age") == {
        **before,
        ("new", 35): 1,
        ("white", 4): 2,
    }
    assert sorted(row.id for row in warehouse.fact.read().collect()) == [
        3,
        4,
        9,
        10,
        11,
        12,
    ]


def test_append_rejects_warehouse_with_duplicate_ids(spark, warehouse):
    warehouse.replace({FACT_TABLE: create_fact_df(spark, {"id": 1}, {"id": 1})})
    with pytest.raises(ConstraintError):
        append_staged(warehouse, create_staging_df(spark, {"age": 50}))


def test_incremental_append_matches_reference_sql(spark, odd_data):
    facts_df = queries.fact_incremental_append(spark, odd_data)
    answers = ", ".join(ANSWERS)
    expected_sql = f"""
        SELECT id AS prior_id, {answers} FROM stored_answers
        UNION ALL SELECT NULL, {answers} FROM persons WHERE employment IS DISTINCT FROM 'employed'
        UNION ALL (
            SELECT NULL, {answers} FROM persons WHERE employment = 'employed'
            EXCEPT SELECT NULL, {answers} FROM stored_answers
        )"""
    assert_same_rows(
        facts_df.drop("id"), run_sql_with_shared_terms(odd_data, expected_sql)
    )
    ids = facts_df.select("id", "prior_id").collect()
    max_prior_id = max(row.prior_id or 0 for row in ids)
    assert len({row.id for row in ids}) == len(ids)
    assert all(
        row.id == row.prior_id if row.prior_id else row.id > max_prior_id for row in ids
    )


def test_append_keyed_facts_is_atomic(spark, warehouse):
    for invalid_row in ({"id": 3}, {"id": None}, {"id": 21, "lang_id": 99}):
        with pytest.raises(ConstraintError):
            append_keyed_facts(
                warehouse, create_fact_df(spark, {"id": 20}, invalid_row)
            )
    append_keyed_facts(warehouse, create_fact_df(spark, {"id": 20, "lang_id": None}))
    assert sorted(row.id for row in warehouse.fact.read().collect()) == [3, 4, 9, 20]


def test_key_checks_raise_when_enforcing(spark, small_data):
    dataset = Dataset(spark, small_data)
    pending_df = dataset.pending_facts()
    dimensions = dataset.prior_dimensions()
    with pytest.raises(ConstraintError):
        check_foreign_keys(pending_df, dimensions, enforcing=True)
    with pytest.raises(ConstraintError):
        labels = get_distinct_labels(dataset.staged_rows())
        check_unique_keys(
            dataset.prior_facts(), pending_df, dimensions, labels, enforcing=True
        )


def test_merge_applies_latest_valid_correction(spark, warehouse, tmp_path):
    correction = {"id": 3, "created_at": LATER, "income": None}
    pending_df = create_fact_df(
        spark,
        correction,
        correction,
        {"id": 3, "created_at": LATEST, "age": None, "gender_id": 99},
        {"id": 3, "income": 1.0},
        {"id": 4, "income": 2.0},
        {"id": 9, "created_at": LATEST, "income": None},
        {"id": 9, "created_at": LATEST, "income": 3.0},
        {"id": 9, "created_at": LATER, "income": 4.0},
        {"id": 1, "income": 5.0},
        {"id": None},
    )
    rejects_path = str(tmp_path / "rejects")
    for expected in ({3: "updated", 1: "inserted"}, {}):
        assert (
            dict(merge_corrections(warehouse, pending_df, rejects_path).collect())
            == expected
        )
        stored = to_multiset(warehouse.fact.read(), "id", "income")
        assert stored == {(1, 5.0): 1, (3, None): 1, (4, 60000.0): 1, (9, 60000.0): 1}
    assert to_multiset(spark.read.parquet(rejects_path), "id", "reasons") == {
        (3, "age_missing,gender_id_unknown"): 1,
        (9, "conflicting_versions"): 2,
        (None, "id_missing"): 1,
    }


def test_correction_rewrites_only_affected_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "IDS_PER_RANGE", 10)
    warehouse.replace(
        {FACT_TABLE: create_fact_df(spark, *({"id": n} for n in range(30)))}
    )
    files_before = set(Path(warehouse.fact.path).rglob("*.parquet"))
    pending_df = create_fact_df(spark, {"id": 15, "created_at": LATER, "age": 99})
    merge_corrections(warehouse, pending_df, str(tmp_path / "rejects"))
    changed_files = files_before ^ set(Path(warehouse.fact.path).rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"batch=full+1"}
    assert to_multiset(warehouse.fact.read(), "age") == {(35,): 29, (99,): 1}


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, warehouse, tmp_path
):
    pending_df = create_fact_df(spark, {"id": 3, "created_at": LATER, "age": 99})
    with failing_once(ParquetTable, "replace_partitions"):
        merge_corrections(warehouse, pending_df, str(tmp_path / "rejects"))
    warehouse.fact.empty_partition("full+0")
    assert warehouse.fact.read().isEmpty()
    facts_df = Warehouse.open(spark, warehouse.root).fact.read()
    assert to_multiset(facts_df, "id", "age") == {(3, 99): 1, (4, 35): 1, (9, 35): 1}


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_keeps_latest_delivery_per_file_regardless_of_load_order(
    spark, tmp_path, order
):
    january = {"landed_at": datetime(2025, 1, 31)}
    april = {"landed_at": datetime(2025, 4, 1)}
    loads = [
        create_landing_df(
            spark, january, january | {"age": "gone"}, {"source_file": "A.csv"}
        ),
        create_landing_df(spark, april, april),
    ]
    landing = CurrentLanding(spark, str(tmp_path / "current"))
    for index in order:
        landing.apply(loads[index])
    assert to_multiset(landing.read()) == to_multiset(
        create_landing_df(spark, april, april, {"source_file": "A.csv"})
    )


def test_retry_completes_load_interrupted_between_month_partitions(spark, tmp_path):
    landing = CurrentLanding(spark, str(tmp_path / "current"))
    landing.apply(create_landing_df(spark, {"landed_at": datetime(2025, 1, 31)}))
    with failing_once(ParquetTable, "empty_partition"):
        landing.apply(create_landing_df(spark, {}))
    landing.apply(create_landing_df(spark, {}))
    assert to_multiset(landing.read(), "landed_at") == {(NOON,): 1}


def test_incremental_income_history_matches_backfill(spark, tmp_path):
    def make_row(month, **overrides):
        return {"processed_at": datetime(2025, month, 9), **overrides}

    batches = [
        [make_row(1), make_row(1)],
        [make_row(2, employment=None)],
        [make_row(5), make_row(5, income=1.0), make_row(5, race=None)],
    ]
    incremental, backfill = (
        IncomeHistory(spark, str(tmp_path / name)) for name in "ab"
    )
    with failing_once(ParquetTable, "append"):
        incremental.add(create_staging_df(spark, *batches[0]))
    assert not to_multiset(incremental.versions())
    all_batches_df = create_staging_df(spark, *sum(batches, []))
    with patch.object(
        IncomeHistory, "add", autospec=True, side_effect=IncomeHistory.add
    ) as add_spy:
        incremental.replay(all_batches_df)
    assert add_spy.call_count == len(batches)
    assert incremental.add(all_batches_df) == []
    backfill.add(all_batches_df)
    for history in (incremental, backfill):
        assert to_multiset(
            history.versions(), "batch_month", "race", "workers", "average_income"
        ) == {
            (date(2025, 1, 1), "white", 1, 60000): 1,
            (date(2025, 2, 1), "white", 1, 60000): 1,
            (date(2025, 5, 1), "white", 2, 30001): 1,
            (date(2025, 5, 1), None, 1, 60000): 1,
        }
    with pytest.raises(ValueError, match="2025-03 after 2025-05"):
        incremental.add(create_staging_df(spark, make_row(3)))
    with pytest.raises(
        TallyhouseError, match="2025-05 is already stored, with other rows"
    ):
        incremental.add(create_staging_df(spark, make_row(5, age=50)))
