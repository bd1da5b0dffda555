from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.quality import landed, queries, staged
from tallyhouse.schema import ANSWERS
from tests.support import (
    NOON,
    to_multiset,
    components_of,
    create_landing_df,
    run_sql_with_shared_terms,
    create_staging_df,
)


def test_profile_handles_missing_values_and_tied_modes(spark):
    races = ["b", "😀😀", "a", "a", "b", None, "NA", ""]
    df = create_landing_df(spark, *({"race": race, "lang": "n/a"} for race in races))
    assert set(to_multiset(landed.profile_columns(df, ["race", "lang"]))) == {
        ("race", 1, 2, 5, 3, 2, "a", 2),
        ("lang", 0, 8, 0, 0, None, None, 0),
    }


def test_duplicate_is_attributed_to_later_arrival_or_higher_source_id(spark):
    later_row = {"source_id": 0, "landed_at": NOON.replace(day=20)}
    df = create_landing_df(
        spark, {}, {"source_id": 2}, later_row, {"source_id": 3, "age": "1e99"}
    )
    assert set(to_multiset(landed.reconcile_row_counts(df))) == {
        (0, 1, 0, 1, 0, 0),
        (1, 1, 0, 0, 1, 1),
        (2, 1, 0, 1, 0, 0),
        (3, 1, 1, 0, 0, 0),
    }
    assert (3, 0, 0, 0, 0, 0, 0) in to_multiset(landed.measure_rule_impact(df))


def test_plausibility_limits_are_inclusive_and_configurable(spark):
    df = create_staging_df(
        spark, {"age": 115, "hrs_work": None}, {"age": 116}, {"age": -1}
    )
    assert set(to_multiset(staged.find_rule_violations(df), "row_id", "rule_name")) == {
        (1, "age_range"),
        (2, "age_range"),
        (2, "child_employed"),
        (2, "child_married"),
    }
    custom_rules = {"no_hours": F.col("hrs_work").isNull()}
    assert to_multiset(staged.find_rule_violations(df, custom_rules)) == {
        (0, 1, "no_hours"): 1
    }


def test_label_variants_are_grouped(spark):
    # Deliberately misspelt labels, made up for this test.
    spellings = [
        "grad",
        "grad",
        "ｇｒａｄ",
        "GRAD\u00a0",
        "a\t\n b",
        " a b",
        "café",
        "cafe\u0301",
    ]
    df = create_staging_df(spark, *({"edu": edu} for edu in [*spellings, "ab", None]))
    assert set(to_multiset(staged.find_label_variants(df, ["edu", "race"]))) == {
        ("edu", "grad", 2, "grad"),
        ("edu", "ｇｒａｄ", 1, "grad"),
        ("edu", "GRAD\u00a0", 1, "grad"),
        ("edu", "a\t\n b", 1, " a b"),
        ("edu", " a b", 1, " a b"),
        ("edu", "café", 1, "cafe\u0301"),
        ("edu", "cafe\u0301", 1, "cafe\u0301"),
    }


def test_drift_includes_categories_missing_from_source(spark):
    other_source_rows = [
        {"source_id": 2, "race": race} for race in ("white", None, None, "black")
    ]
    drift_df = staged.measure_source_drift(
        create_staging_df(spark, {}, *other_source_rows), ["race"]
    )
    assert [row.distance for row in drift_df.collect()] == pytest.approx([0.75, 0.75])
    assert to_multiset(
        staged.measure_source_drift(create_staging_df(spark, {}), ["race"])
    ) == {(1, "race", 1, None): 1}


def test_near_duplicate_clusters_match_pairwise_comparison(spark, odd_data):
    hamming_distance_sql = " + ".join(
        f"(a.{name} IS DISTINCT FROM b.{name})::INT" for name in ANSWERS
    )
    pairs = run_sql_with_shared_terms(
        odd_data,
        f"""SELECT a.row_id AS a, b.row_id AS b FROM persons a JOIN persons b USING (source_id)
        WHERE a.employment = 'employed' AND b.employment = 'employed' AND {hamming_distance_sql} = 1""",
    )
    clusters = components_of(list(zip(*pairs.to_pydict().values())))
    sizes = Counter(clusters.values())
    expected = {
        (row_id, cluster, sizes[cluster]): 1 for row_id, cluster in clusters.items()
    }
    assert max(sizes.values()) > 2
    assert to_multiset(queries.near_duplicate_clusters(spark, odd_data)) == expected
