import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError
from tallyhouse.operators import bags, columns, running
from tallyhouse.operators.bootstrap import (
    VALUES_PER_BLOCK,
    _count_draws_before,
    bootstrap_mean,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import (
    find_duplicate_id_ranges,
    find_duplicate_keys,
    enforce_constraints,
)
from tallyhouse.operators.distribution import (
    quantile,
    ranked_histogram_near_quantile,
    ranked_histogram,
    with_percent_rank,
)
from tallyhouse.operators.frequent import find_frequent_keys
from tallyhouse.operators.lookup import lookup_join, prefilter_by_keys
from tallyhouse.operators.near_matches import build_one_edit_edges
from tallyhouse.operators.numbering import sorted_and_numbered, with_row_numbers
from tallyhouse.operators.periods import split_by_time
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.sources.workspace import create_local_table, materialize
from tests.support import (
    assert_same_rows,
    to_multiset,
    components_of,
    get_physical_plan,
)

ROW_SCHEMA = {"id": "bigint", "key": "string", "value": "double"}


@pytest.fixture
def skewed(spark):
    """600 rows with one hot key, one hot value, and nulls in both."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (7 * n, rng.choice(keys), rng.choice([None, 40.0, 40.0, rng.uniform(-9, 99)]))
        for n in range(599)
    ]
    return create_local_table(spark, [*rows, (-1, "alone", 1.0)], ROW_SCHEMA)


def test_unknown_flags_default_to_null(spark):
    df = create_local_table(
        spark, [("yes",), ("no",), ("No",), (None,)], {"flag": "string"}
    )
    assert to_multiset(columns.parse_flags(df, ["flag"])) == {
        (True,): 1,
        (False,): 1,
        (None,): 2,
    }
    assert to_multiset(columns.parse_flags(df, ["flag"], unknown=True)) == {
        (True,): 3,
        (False,): 1,
    }


def test_union_aligns_by_name(spark):
    first_df = create_local_table(spark, [(1, "x")], {"a": "int", "b": "string"})
    second_df = create_local_table(spark, [("y", 2)], {"c": "string", "a": "int"})
    assert to_multiset(bags.union_all([first_df, second_df])) == {
        (1, "x", None): 1,
        (2, None, "y"): 1,
    }


def test_split_preserves_rows_with_null_predicate(skewed):
    matched_df, unmatched_df = bags.split_rows(skewed, F.col("key") == "hot")
    assert to_multiset(matched_df) + to_multiset(unmatched_df) == to_multiset(skewed)


def test_conditional_dedup_keeps_first_rows_and_unmatched_duplicates(spark):
    rows = [
        (5, "hot", None),
        (2, "hot", None),
        (3, "hot", 1.0),
        (7, None, 1.0),
        (8, None, 1.0),
    ]
    df = create_local_table(spark, rows, ROW_SCHEMA)
    is_hot = F.col("key") == "hot"
    keys = ["key", "value"]
    deduped_df = bags.dedup_where(df, is_hot, keys, first_by="id")
    assert to_multiset(deduped_df) == Counter(rows[1:])
    assert to_multiset(
        bags.dedup_where(deduped_df, is_hot, keys, first_by="id")
    ) == to_multiset(deduped_df)
    assert to_multiset(bags.count_duplicates(df, is_hot, keys)) == {(5, 1, 4, 1): 1}
    assert to_multiset(bags.count_duplicates(df.limit(0), is_hot, keys)) == {
        (0, 0, 0, 0): 1
    }


def test_find_new_keys_is_null_safe(spark):
    incoming_df = create_local_table(
        spark, [(1, None, 1.0), (4, "a", None), (3, "a", None)], ROW_SCHEMA
    )
    existing_df = create_local_table(
        spark, [(0, None, 1.0), (0, None, 1.0), (0, "b", 2.0)], ROW_SCHEMA
    )
    assert to_multiset(
        bags.find_new_keys(incoming_df, existing_df, ["key", "value"], ["id"])
    ) == {("a", None, 3): 1}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, skewed, either_size, how):
    lookup_df = create_local_table(
        spark, [("hot", 1), (None, 2), ("z", 3)], {"key": "string", "code": "int"}
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected = skewed.join(renamed_df, F.expr("key <=> other"), how).drop("other")
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        expected
    )


def test_lookup_spreads_hot_key_across_partitions_without_broadcast(spark, as_if_huge):
    df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0L, id) AS key"
    )
    joined_df = lookup_join(df, spark.range(8000).toDF("key"), ["key"], "inner")
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id())).values()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 3000


def test_prefilter_applies_only_to_small_batches(spark, skewed, request):
    batch_df = create_local_table(
        spark, [(0, None, 40.0), (0, None, 40.0), (0, "z", None)], ROW_SCHEMA
    )
    keys = ["key", "value"]
    expected = skewed.filter("key IS NULL AND value = 40")
    assert to_multiset(prefilter_by_keys(skewed, batch_df, keys)) == to_multiset(
        expected
    )
    request.getfixturevalue("as_if_huge")
    assert prefilter_by_keys(skewed, batch_df, keys) is skewed


def test_running_aggregates_match_window_functions(skewed, either_size):
    value = F.col("value")
    preceding_aggs = {"sum": running.total(value), "top": running.max_fold(value)}
    actual = running.with_running_aggregates(
        skewed, ["key"], ["id"], preceding_aggs, {"low": running.smallest(value)}
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = {
        "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0)),
        "top": F.max(value).over(preceding_window),
        "low": F.min(value).over(group_window),
    }
    assert_same_rows(actual, skewed.withColumns(expected_columns))


def test_percent_rank_matches_window_function(skewed, either_size):
    rank = F.percent_rank().over(Window.partitionBy("key").orderBy("value"))
    actual = with_percent_rank(skewed, ["key"], "value", "rank", decimals=6)
    assert_same_rows(actual, skewed.withColumn("rank", F.round(F.round(rank, 9), 6)))


def test_quantiles_match_numpy(skewed, either_size):
    non_null_df = skewed.dropna(subset="value")
    probabilities = [0.0, 0.1, 0.5, 0.9, 1.0]
    values_by_key = defaultdict(list)
    for row in non_null_df.collect():
        values_by_key[row.key].append(row.value)
    histogram_df = ranked_histogram(non_null_df, ["key"], "value")
    quantiles = F.array(*(quantile("value", p) for p in probabilities))
    actual = dict(histogram_df.groupBy("key").agg(quantiles).collect())
    assert actual == {
        key: pytest.approx(np.quantile(x, probabilities))
        for key, x in values_by_key.items()
    }


def test_ranking_only_middle_buckets_gives_exact_median(spark, skewed, either_size):
    cross_bucket_df = create_local_table(
        spark, [(0, "two", 1.0), (0, "two", 90.0)], ROW_SCHEMA
    )
    df = skewed.dropna(subset="value").union(cross_bucket_df)
    histogram_df = ranked_histogram_near_quantile(
        df, ["key"], "value", 0.5, F.floor(F.col("value") / 7)
    )
    actual = histogram_df.groupBy("key").agg(quantile("value", 0.5).alias("median"))
    assert_same_rows(actual, df.groupBy("key").agg(F.median("value").alias("median")))


def test_row_numbers_are_gapless_and_stable(skewed, either_size, settings):
    materialized_df = materialize(skewed.drop("id").repartition(5))
    numbered_rows = to_multiset(with_row_numbers(materialized_df, "n", first=10))
    assert sorted(row[-1] for row in numbered_rows.elements()) == list(range(10, 610))
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    assert (
        to_multiset(with_row_numbers(materialized_df, "n", first=10)) == numbered_rows
    )


def test_sorted_numbering_preserves_order_after_cache_eviction(
    spark, skewed, either_size
):
    order = [F.desc_nulls_last("value"), F.col("id")]
    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    with sorted_and_numbered(skewed, order, "n") as numbered_df:
        assert to_multiset(numbered_df) == to_multiset(expected)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert to_multiset(numbered_df.select("*")) == to_multiset(expected)


def test_key_checks_find_null_and_duplicate_ids(spark):
    def create_id_df(*values):
        return create_local_table(
            spark, [(value,) for value in values], {"id": "bigint"}
        )

    unique_ids = [*range(-70, 70), 2**63 - 1, -(2**63)]
    enforce_constraints(
        {"unique": find_duplicate_id_ranges(create_id_df(*unique_ids), "id")}
    )
    invalid_df = create_id_df(*unique_ids, 63, -1, None)
    assert to_multiset(find_duplicate_keys(invalid_df, "id")) == {
        (63, 2): 1,
        (-1, 2): 1,
        (None, 1): 1,
    }
    assert to_multiset(find_duplicate_id_ranges(invalid_df, "id"), "from_id") == {
        (0,): 1,
        (-64,): 1,
        (None,): 1,
    }
    with pytest.raises(ConstraintError, match="repeated id"):
        enforce_constraints({"repeated id": find_duplicate_keys(invalid_df, "id")})


def test_frequent_keys_are_exact(skewed):
    counts = to_multiset(skewed, "key", "value")
    expected = {
        (*key, count): 1 for key, count in counts.items() if count >= 0.03 * 600
    }
    assert to_multiset(find_frequent_keys(skewed, ["key", "value"], 0.03)) == expected
    assert not to_multiset(find_frequent_keys(skewed, ["id"], 0.03))


def test_connected_components_handles_long_chains_and_stars(spark, either_size):
    nodes = random.Random(2).sample(range(-500, 10_000), 200)
    chain = list(pairwise(nodes[:120]))
    star = [(nodes[120], leaf) for leaf in nodes[121:190]]
    cycle = [*pairwise(nodes[190:]), (nodes[190], nodes[-1])]
    edges = [(1, *edge) for edge in chain + star] + [(2, *edge) for edge in cycle]
    edges_df = create_local_table(
        spark, edges, dict.fromkeys(["scope", "a", "b"], "bigint")
    )
    assert to_multiset(connected_components(edges_df)) == Counter(
        components_of(chain + star + cycle).items()
    )


def test_one_edit_edges_give_same_components_as_pairwise_comparison(spark, either_size):
    rng = random.Random(3)
    values = [None, 0, 1, 2, 3, 4]
    rows = list(
        {(rng.randrange(2), *rng.choices(values, k=4)): None for _ in range(150)}
    )
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(rows), 2)
        if a[0] == b[0] and sum(x != y for x, y in zip(a, b)) == 1
    ]
    schema = dict.fromkeys(["id", "office", *"wxyz"], "bigint")
    df = create_local_table(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    edges = list(
        to_multiset(build_one_edit_edges(df, "id", "office", "wxyz"), "a", "b")
    )
    assert set(edges) <= set(pairs)
    assert components_of(edges) == components_of(pairs)


def test_split_by_time_assigns_each_row_once_in_order(spark):
    timestamps = [None, *(datetime(2025, month, 1) for month in (1, 1, 2, 6, 7, 12))]
    df = create_local_table(
        spark, [(timestamp,) for timestamp in timestamps], {"at": "timestamp_ntz"}
    )
    periods = [
        [row.at for row in period_df.collect()]
        for period_df in split_by_time(df, "at", 3)
    ]
    assert periods == [timestamps[:4], timestamps[4:6], timestamps[6:]]


def test_stratified_sample_selects_smallest_hashes(skewed, either_size):
    stratum_window = Window.partitionBy("key")
    stratum_size = F.count("*").over(stratum_window)
    hash_rank = F.row_number().over(stratum_window.orderBy(F.xxhash64(F.lit(5), "id")))
    expected = skewed.withColumns(
        {
            "stratum_rows": stratum_size,
            "weight": stratum_size / F.ceil(stratum_size / 7),
            "in": hash_rank <= F.ceil(stratum_size / 7),
        }
    )
    sample_df = stratified_sample(skewed.repartition(4), ["key"], "id", 7, seed=5)
    assert to_multiset(sample_df) == to_multiset(expected.filter("`in`").drop("in"))


def test_bootstrap_is_deterministic_and_approximates_normal_interval(spark):
    rng = np.random.default_rng(4)
    groups = {
        "spread": rng.exponential(3, 3 * VALUES_PER_BLOCK),
        None: rng.choice([1.0, 2.0, 9.0], 400),
        "equal": np.full(3, 0.1),
        "alone": np.array([7.0]),
    }
    df = create_local_table(
        spark, [(0, key, x) for key, xs in groups.items() for x in xs], ROW_SCHEMA
    )
    result = bootstrap_mean(df, ["key"], "value", 0.9).toArrow()
    assert_same_rows(bootstrap_mean(df.repartition(5), ["key"], "value", 0.9), result)
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        values = groups[row["key"]]
        std_error = values.std() / len(values) ** 0.5
        assert (row["count"], row["mean"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert values.min() <= row["lower"] <= row["upper"] <= values.max()
        assert row["lower"] == pytest.approx(
            values.mean() - 1.645 * std_error, abs=0.3 * std_error + 1e-12
        )
        assert row["upper"] == pytest.approx(
            values.mean() + 1.645 * std_error, abs=0.3 * std_error + 1e-12
        )


def test_bootstrap_block_draw_counts_follow_multinomial_distribution():
    boundaries = np.array([0, 7, 300, 301, 1000])
    draw_counts = np.diff(
        [_count_draws_before(boundary, 1000, 4000, [1, 2]) for boundary in boundaries],
        axis=0,
    )
    probabilities = np.diff(boundaries) / 1000
    assert (draw_counts >= 0).all() and (draw_counts.sum(axis=0) == 1000).all()
    assert draw_counts.mean(axis=1) == pytest.approx(1000 * probabilities, rel=0.06)
    assert draw_counts.var(axis=1) == pytest.approx(
        1000 * probabilities * (1 - probabilities), rel=0.1
    )
