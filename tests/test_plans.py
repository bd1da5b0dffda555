"""Check the physical plan properties that determine how the main jobs scale."""

import re
from unittest.mock import patch

import pytest

from tallyhouse.analytics.queries import (
    income_category_crosstab,
    most_stressed_commuters,
)
from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import COMMUTER
from tallyhouse.plans import star
from tallyhouse.plans.cleaning import clean, validate
from tallyhouse.plans.persons import deduplicate
from tallyhouse.plans.queries import sql_score_functions
from tallyhouse.sources.workspace import materialize
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def data(spark, small_data):
    return Dataset(spark, small_data)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_only_employed_rows_are_shuffled_after_partial_aggregation(data):
    plan = get_physical_plan(deduplicate(data.staged()))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*HashAggregate", plan)


def test_worker_filters_are_pushed_down(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualNullSafe(employment,employed)" in get_physical_plan(
        data.staged_employed(COMMUTER)
    )
    for commuters_df in (data.staged_employed(COMMUTER), data.prior_employed(COMMUTER)):
        assert all(
            f"GreaterThan({measure},0.0)" in get_physical_plan(commuters_df)
            for measure in COMMUTER
        )


def test_reports_prune_unused_columns(spark, small_data):
    plan = get_physical_plan(income_category_crosstab(spark, small_data))
    assert "ReadSchema: struct<lang_id:bigint,income:double,citizen:boolean>" in plan


def test_dimension_keys_are_joined_once_without_shuffle(data):
    persons_df = materialize(deduplicate(data.staged()))
    with patch.object(star, "materialize", side_effect=materialize) as materialize_spy:
        _, facts_df = star.build_star(persons_df)
    key_lookup_plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert (
        count_shuffles(key_lookup_plan) == 0
        and key_lookup_plan.count("BroadcastHashJoin") == 7
    )
    assert "Join" not in get_physical_plan(facts_df)


def test_sql_scores_are_inlined(spark, small_data):
    assert "Python" not in get_physical_plan(sql_score_functions(spark, small_data))


def test_top_commuters_are_limited_before_shuffle(spark, small_data):
    plan = get_physical_plan(most_stressed_commuters(spark, small_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
