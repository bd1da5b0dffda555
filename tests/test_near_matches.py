import random
from collections import Counter

from tallyhouse.models.linkage import link_persons
from tallyhouse.operators import near_matches, row_codes
from tallyhouse.operators.near_matches import find_matching_variants
from tallyhouse.sources.workspace import create_local_table
from tests.support import logged_events, create_staging_df


def test_matches_agree_with_brute_force_comparison(spark, either_size, monkeypatch):
    monkeypatch.setattr(near_matches, "VARIANTS_PER_TURN", 1)
    monkeypatch.setattr(row_codes, "WORD_BITS", 5)
    rng = random.Random(3)
    values = [
        [None, 0.0, -0.0, 1.5, 2.0, 3.0],
        [None, "", "a", "a ", "A"],
        [None, True, False],
    ]
    schema = {"key": "bigint", "pay": "double", "label": "string", "flag": "boolean"}
    left, right = (
        [(n, *map(rng.choice, values)) for n in range(size)] for size in (60, 20)
    )
    expected = {}
    for key, *row in left:
        matches = []
        for i in range(4):
            matching_keys = [
                n for n, *x in right if x[:i] + x[i + 1 :] == row[:i] + row[i + 1 :]
            ]
            matches += (
                [(i, min(matching_keys), len(matching_keys))] if matching_keys else []
            )
        if matches:
            expected[key] = matches[-1:] if matches[-1][0] == 3 else matches

    dfs = (create_local_table(spark, rows, schema) for rows in (left, right))
    actual = find_matching_variants(*dfs, ["pay", "label", "flag"], "key").collect()
    assert sorted((row.key, sorted(row.matches)) for row in actual) == sorted(
        expected.items()
    )


def test_linkage_never_shuffles_all_variants_at_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_matches, "VARIANTS_PER_TURN", 4000)
    staged_df, stored_df = (
        create_staging_df(
            spark, *({"income": float(n), "age": age} for n in range(500))
        )
        for age in (35, 36)
    )
    with logged_events(spark, tmp_path) as events:
        link_persons(
            staged_df, stored_df.withColumnRenamed("row_id", "id")
        ).links.collect()
    shuffled_by_stage = Counter()
    for event in events:
        if metrics := event.get("Task Metrics"):
            shuffled_by_stage[event["Stage ID"]] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    assert 0 < max(shuffled_by_stage.values()) <= 4000
