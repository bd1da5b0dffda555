"""Validation, type casting and cleaning rules for raw survey answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.person import EMPLOYED, is_employed
from tallyhouse.functions.rows import any_condition_true, true_condition_names
from tallyhouse.functions.text import MISSING_MARKERS, is_missing, is_number
from tallyhouse.operators.bags import split_rows
from tallyhouse.operators.columns import (
    cast_numbers,
    fill_when,
    override_when,
    parse_flags,
    recode,
    tokens_to_null,
    zero_to_null,
)
from tallyhouse.schema import AGE_LIMIT, FLAGS, LABELS, MEASURES, PERSON_SCHEMA

NUMBER_TYPES = {name: PERSON_SCHEMA[name] for name in (*MEASURES, "age")}

# Maps the survey form's birth quarter labels to their codes.
QUARTER_CODES = {
    "jan thru mar": "q1",
    "apr thru jun": "q2",
    "jul thru sep": "q3",
    "oct thru dec": "q4",
}


def build_validation_checks() -> dict[str, Column]:
    """Return the failure conditions for raw rows, keyed by rejection reason."""
    return {
        "age_missing": is_missing("age"),
        "age_invalid": ~(is_missing("age") | is_number("age", AGE_LIMIT)),
        **{
            f"{name}_invalid": ~(is_missing(name) | is_number(name))
            for name in sorted(MEASURES)
        },
    }


def is_invalid() -> Column:
    """Return whether a raw row fails any validation check; never null."""
    return any_condition_true(build_validation_checks())


def with_rejection_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the row's failed checks."""
    return df.withColumn(
        "reasons", F.array_join(true_condition_names(build_validation_checks()), ",")
    )


def validate(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid rows and rejected rows with their ``reasons``."""
    rejected_df, valid_df = split_rows(raw_df, is_invalid())
    return valid_df, with_rejection_reasons(rejected_df)


def clean(good: DataFrame, zero_income_as_missing: bool = False) -> DataFrame:
    """Cast and clean validated rows. Non-answer columns pass through unchanged.

    Order matters: persons reclassified as employed by their hours also get the default commute.
    """
    cleaned_df = (
        good.transform(type_answers)
        .transform(employ_by_hours)
        .transform(code_birth_quarter)
        .transform(default_commute)
    )
    return (
        zero_to_null(cleaned_df, ["income"]) if zero_income_as_missing else cleaned_df
    )


def type_answers(good: DataFrame) -> DataFrame:
    """Cast the answer columns to their target types. A flag is false only for exactly ``no``."""
    return (
        good.transform(tokens_to_null, (*NUMBER_TYPES, *LABELS), MISSING_MARKERS)
        .transform(cast_numbers, NUMBER_TYPES)
        .transform(parse_flags, FLAGS, unknown=True)
    )


def employ_by_hours(typed: DataFrame) -> DataFrame:
    """Mark persons with positive working hours as employed, overriding the reported status."""
    return override_when(typed, "employment", F.col("hrs_work") > 0, EMPLOYED)


def code_birth_quarter(typed: DataFrame) -> DataFrame:
    """Map the birth quarter to its code; unrecognized labels become null."""
    return recode(typed, "birth_qrtr", QUARTER_CODES)


def default_commute(typed: DataFrame) -> DataFrame:
    """Fill missing commute times with 0 for employed persons."""
    return fill_when(typed, "time_to_work", is_employed(), 0.0)
