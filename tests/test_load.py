from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintError
from tallyhouse.plain_sql import get_equivalent_sql
from tallyhouse.plans import queries
from tallyhouse.plans.cleaning import clean, validate
from tallyhouse.plans.marts import MARTS
from tallyhouse.plans.persons import deduplicate
from tallyhouse.plans.star import Dimensions, build_dimensions, build_facts
from tallyhouse.schema import ANSWERS, SEGMENT_COLUMNS, conform_to_schema
from tallyhouse.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    to_multiset,
    build_expected_landing,
    create_landing_df,
    run_sql,
    run_sql_with_shared_terms,
    build_expected_staging,
    create_staging_df,
    write_files,
)

# Synthetic source files. The first person appears three times; one copy matches only after cleaning.
HEADER = (
    "income,employment,hrs_work,race,age,gender,citizen,time_to_work,lang,married,edu,"
)
HEADER += "disability,birth_qrtr\n"
DELIVERIES = {
    "one.csv": HEADER
    + """60000,employed,40,white,35,female,yes,30,english,yes,college,no,jan thru mar
6e4,unemployed,40.0,white,35.7,female,yes,30,english,yes,college,no,jan thru mar
30000,employed,20,white,30,female,yes,NA,english,no,college,no,apr thru jun
200000,not in labor force,80,black,65,male,no,90,other,yes,grad,no,jul thru sep
0,employed,10,black,17,male,yes,15,english,no,hs or lower,no,oct thru dec
NA,NA,NaN,white,15,male,yes,NA,NA,no,NA,no,jan thru mar
NA,NA,NaN,white,15,male,yes,NA,NA,no,NA,no,jan thru mar
0,unemployed,0,asian,18,female,NA,NA,other,no,college,No,unknown
0,unemployed,0,asian,18,female,NA,NA,other,no,college,No,unknown
50000,employed,NA,white,29,female,yes,10,english,yes,grad,no,apr thru jun
100000,NA,60,NA,64,female,yes,,english,yes,NA,yes,oct thru dec
19999,employed,30,white,16,male,yes,30,english,no,hs or lower,no,jan thru mar
""",
    "two.csv": HEADER
    + """60000,employed,40,white,35,female,yes,30,english,yes,college,no,jan thru mar
refused,employed,40,white,35,female,yes,30,english,yes,college,no,jan thru mar
""",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("source"), DELIVERIES)


def test_validate_lists_all_rejection_reasons_in_order(spark):
    cases = {
        "age_missing": {"age": "NA"},
        "age_invalid": {"age": "-2147483648"},
        "income_invalid": {"income": " "},
        "age_missing,hrs_work_invalid,time_to_work_invalid": {
            "age": None,
            "hrs_work": "34f",
            "time_to_work": "1e999",
        },
    }
    valid_df, rejected_df = validate(
        create_landing_df(spark, *cases.values(), {"age": "2147483647.5"})
    )
    assert [row.reasons for row in rejected_df.collect()] == list(cases)
    assert to_multiset(clean(valid_df), "age") == {(2**31 - 1,): 1}


def test_clean_truncates_toward_zero_and_preserves_whitespace(spark):
    overrides = {
        "age": "-0.9",
        "race": " White",
        "married": " no",
        "birth_qrtr": "q1",
        "income": "0",
    }
    landing_df = create_landing_df(spark, overrides)
    assert to_multiset(clean(landing_df), *overrides) == {
        (0, " White", True, None, 0.0): 1
    }
    assert to_multiset(clean(landing_df, zero_income_as_missing=True), "income") == {
        (None,): 1
    }


def test_deduplicate_treats_nan_as_null(spark):
    duplicates = [
        {"income": float("nan"), "race": None},
        {"income": None, "race": "NaN"},
    ]
    staged_df = create_staging_df(
        spark, *duplicates, {"employment": "NaN"}, {"employment": None}
    )
    assert to_multiset(deduplicate(staged_df), "employment", "income", "race") == {
        ("employed", None, None): 1,
        (None, 60000.0, "white"): 2,
    }


def test_build_facts_rejects_duplicate_dimension_labels(spark):
    persons_df = materialize(deduplicate(create_staging_df(spark, {})))
    entries_df = build_dimensions(persons_df).entries
    duplicated_dims = Dimensions.from_entries(
        entries_df.union(entries_df.withColumn("id", F.lit(2)))
    )
    with pytest.raises(ConstraintError, match="repeated dimension id or label"):
        build_facts(persons_df, duplicated_dims)


def test_conform_to_schema_raises_on_overflow_with_ansi_disabled(spark, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        conform_to_schema(
            create_staging_df(spark, {"age": 2**31}), {"age": "int"}
        ).collect()


def build_expected_persons(data_dir):
    """Build the expected persons table, including extra CSV columns in the deduplication key."""
    staged = build_expected_staging(
        data_dir, landed_persons=build_expected_landing(data_dir, origin="extras")
    )
    is_first_row = (
        f"row_number() OVER (PARTITION BY source_file, {', '.join(ANSWERS)}) = 1"
    )
    sql = f"FROM staged_scored QUALIFY employment IS DISTINCT FROM 'employed' OR {is_first_row}"
    return run_sql_with_shared_terms(data_dir, sql, staged_persons=staged)


def run_reference_query(data_dir, persons, query):
    """Run the query's equivalent SQL against the given persons table."""
    sql = get_equivalent_sql(query).replace(
        "staged_copies WHERE row_id = original", "given"
    )
    return run_sql(data_dir, sql, given=persons)


def build_expected_marts(data_dir, persons):
    marts = {
        m.name: run_reference_query(data_dir, persons, getattr(queries, m.name))
        for m in MARTS
    }
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{m.name}' AS mart, *, {m.metric}::DOUBLE AS metric FROM {m.name}"
        for m in MARTS
    )
    return run_sql(
        data_dir,
        f"SELECT mart, {', '.join(SEGMENT_COLUMNS)}, metric FROM ({union_sql})",
        **marts,
    )


def test_fact_population_matches_reference_sql(spark, odd_data):
    facts_df = queries.fact_population(spark, odd_data)
    expected = run_sql(odd_data, get_equivalent_sql(queries.merge_dedup_employed))
    assert_same_rows(
        facts_df.withColumn("age", F.expr("bigint(age)")).select(*ANSWERS), expected
    )
    assert sorted(facts_df.toArrow()["id"].to_pylist()) == list(
        range(1, expected.num_rows + 1)
    )
