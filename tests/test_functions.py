from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import person
from tallyhouse.functions.lateness import timing_error_conditions
from tallyhouse.functions.numeric import number_array, round_half_up
from tallyhouse.functions.rows import row_fingerprint, true_condition_names
from tallyhouse.functions.scores import (
    commute_stress,
    employment_stress,
    register_score_functions,
)
from tallyhouse.functions.text import (
    MISSING_MARKERS,
    is_missing,
    is_number,
    to_sql_literals,
)
from tallyhouse.sources.workspace import create_local_table

NAN = float("nan")


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_table(spark, rows, schema).select(expression).collect()
    ]


def test_missing_markers_match_exactly(spark):
    missing = [None, *MISSING_MARKERS]
    present = [" ", "na", "none", " NA", "NA ", "NAN", "0"]
    actual = evaluate(spark, {"x": "string"}, missing + present, is_missing("x"))
    assert actual == [True] * len(missing) + [False] * len(present)


def test_is_number_accepts_only_finite_ascii_decimals(spark):
    valid = [
        "40",
        "40.0",
        "4e+01",
        "+40",
        " 40 ",
        "-9",
        ".5",
        "5.",
        "1E3",
        "007",
        "1e-999",
    ]
    invalid = [
        "34f",
        "5d",
        "0x1p3",
        "52,000",
        "Infinity",
        "1e999",
        "40\n",
        "\t40",
        "４０",
        ".",
        "e5",
    ]
    invalid += [" ", "- 4", "4 0", "1_000", None]
    actual = evaluate(spark, {"x": "string"}, valid + invalid, is_number("x"))
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_sql_literals_preserve_quotes_and_backslashes(spark):
    strings = ["it's", "a\\b", "\\'", "", "é\n"]
    assert spark.sql(f"SELECT array({to_sql_literals(strings)})").first()[0] == strings


def test_number_array_preserves_precision(spark):
    doubles = [0.1 + 0.2, 1e-300, -7.0]
    longs = [2**63 - 1, -5]
    row = (
        spark.range(1)
        .select(number_array(doubles), number_array(longs, "bigint"))
        .first()
    )
    assert tuple(row) == (doubles, longs)


def test_round_half_up_tolerates_floating_point_error(spark):
    values = [3.125, 3.1249999999999996, 57 / 200, 3.12499, -3.125, 1e300, None]
    rounded = evaluate(spark, {"x": "double"}, values, round_half_up(F.col("x"), 2))
    assert rounded == [3.13, 3.13, 0.29, 3.12, -3.13, 1e300, None]


def test_age_group_boundaries(spark):
    expected = {
        -1: "child",
        15: "child",
        16: "adolescent",
        17: "adolescent",
        18: "young_adult",
    }
    expected |= {29: "young_adult", 30: "adult", 64: "adult", 65: "senior", None: None}
    assert evaluate(spark, {"age": "bigint"}, expected, person.age_group()) == [
        *expected.values()
    ]


def test_income_category_boundaries(spark):
    expected = {-1: "very low", 29_999.5: "very low", 30_000: "low", 50_000: "mid"}
    expected |= {100_000: "high", 199_999: "high", 200_000: "very high", None: None}
    actual = evaluate(spark, {"income": "double"}, expected, person.income_category())
    assert actual == [*expected.values()]


def test_is_paid_worker_never_returns_null(spark):
    schema = {"employment": "string", "hrs_work": "double", "income": "double"}
    rows = [("employed", 1, 1), ("Employed", 1, 1), (None, 1, 1), ("employed", None, 1)]
    rows += [("employed", 1, 0), ("employed", -9, 1)]
    assert (
        evaluate(spark, schema, rows, person.is_paid_worker()) == [True] + [False] * 5
    )


COMMUTE_CASES = {
    (0, 40, "adult"): 0,
    (30, 30, "adult"): 3.125,
    (60, 60, None): 25,
    (90, 80, "senior"): 37.5,
    (90, 80, "Senior"): 25,
    (-120, -6, "adult"): -10,
    (None, 40, "adult"): None,
    (30, None, "adult"): None,
    (NAN, 40, "adult"): None,
}
EMPLOYMENT_CASES = {
    (0, 30, "adult"): 60,
    (19_999, 30, "adult"): 50,
    (20_000, 30, "adult"): 40,
    (50_000, 30, None): 30,
    (100_000, 80, "senior"): 58.5,
    (-5, -9, "adult"): 34,
    (None, 30, "adult"): None,
    (NAN, 30, "adult"): None,
    (100, None, "adult"): None,
}


@pytest.mark.parametrize(
    ("score", "sql_name", "measure", "cases"),
    [
        (commute_stress, "compute_commute_stress_score", "time_to_work", COMMUTE_CASES),
        (
            employment_stress,
            "compute_employment_stress_score",
            "income",
            EMPLOYMENT_CASES,
        ),
    ],
)
def test_scores_as_column_expressions_and_sql_functions(
    spark, score, sql_name, measure, cases
):
    register_score_functions(spark)
    expected = pytest.approx([*cases.values()])
    schema = {measure: "double", "hrs_work": "double", "age_group": "string"}
    assert evaluate(spark, schema, cases, score()) == expected
    renamed_schema = dict(zip("abc", schema.values()))
    assert (
        evaluate(spark, renamed_schema, cases, F.expr(f"{sql_name}(a, b, c)"))
        == expected
    )


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [(None, 5.0), (5.0, None), (0.0, 1.0), (-0.0, 1.0)]
    null_in_a, null_in_b, zero, negative_zero = evaluate(
        spark, {"a": "double", "b": "double"}, rows, row_fingerprint(["a", "b"])
    )
    assert null_in_a != null_in_b
    assert zero == negative_zero


def test_delay_of_exactly_thirty_days_is_not_late(spark):
    landed = datetime(2025, 3, 31)
    times = [None, datetime(2025, 3, 31, 0, 0, 0, 1), landed, datetime(2025, 3, 1)]
    times += [datetime(2025, 2, 28, 23, 59, 59, 999_999)]
    schema = {"collected_at": "timestamp_ntz", "landed_at": "timestamp_ntz"}
    actual = evaluate(
        spark,
        schema,
        [(t, landed) for t in times],
        true_condition_names(timing_error_conditions()),
    )
    assert actual == [["undated"], ["future"], [], [], ["late"]]
