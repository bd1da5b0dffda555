"""Individual load steps exposed as named queries, for inspecting the effect of each rule.

None of them writes a table. The cleaning rule queries return each value before and after the rule.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.dataset import Dataset
from tallyhouse.functions import person
from tallyhouse.functions.scores import commute_stress, employment_stress
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.operators.bags import split_rows, union_all
from tallyhouse.operators.columns import nan_to_null, tokens_to_null
from tallyhouse.plans import cleaning
from tallyhouse.plans.enriched import with_peer_percentile
from tallyhouse.plans.star import get_distinct_labels
from tallyhouse.schema import ANSWERS, FLAGS, MEASURES, PERSON_SCHEMA, conform_to_schema
from tallyhouse.sources.tables import register_view
from tallyhouse.sources.workspace import materialize


def answers_without_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landed answers as strings, with missing-value markers replaced by null."""
    landed_df = Dataset(spark, sf_dir).landed()
    return tokens_to_null(landed_df, ANSWERS, MISSING_MARKERS).select(
        "source_file", *ANSWERS
    )


def typed_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three measures and the age of each valid landed row, cast to numeric types."""
    return _load_typed_rows(spark, sf_dir).select("source_file", *cleaning.NUMBER_TYPES)


def typed_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three flags of each valid landed row as booleans."""
    return _load_typed_rows(spark, sf_dir).select("source_file", *FLAGS)


def employment_by_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the employment status before and after reclassification by working hours."""
    return _compare_before_after(
        _load_typed_rows(spark, sf_dir), "employment", cleaning.employ_by_hours
    )


def coded_quarters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the birth quarter before and after it is mapped to its code."""
    return _compare_before_after(
        _load_typed_rows(spark, sf_dir), "birth_qrtr", cleaning.code_birth_quarter
    )


def defaulted_commutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the commute time before and after imputing the default for employed persons."""
    df = cleaning.employ_by_hours(_load_typed_rows(spark, sf_dir))
    return _compare_before_after(df, "time_to_work", cleaning.default_commute)


def cleaned_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid landed rows with all cleaning rules applied."""
    valid_df, _ = cleaning.validate(Dataset(spark, sf_dir).landed())
    return conform_to_schema(cleaning.clean(valid_df), PERSON_SCHEMA)


def measures_without_nan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged measures with NaN replaced by null."""
    return nan_to_null(Dataset(spark, sf_dir).staged(), MEASURES).select(
        "row_id", *MEASURES
    )


def cached_staged_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged answers, cached as the ``staged_answers`` view for interactive use."""
    answers = conform_to_schema(Dataset(spark, sf_dir).staged_rows(), PERSON_SCHEMA)
    return register_view(answers, "staged_answers", cache=True)


def dedup_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each staged row as ``compared`` for duplicates or ``passed`` through unchanged."""
    branch_dfs = split_rows(Dataset(spark, sf_dir).staged_rows(), person.is_employed())
    return union_all(
        df.select("row_id", F.lit(branch).alias("branch"))
        for branch, df in zip(("compared", "passed"), branch_dfs)
    )


def staged_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct labels used to build the six dimensions."""
    return get_distinct_labels(Dataset(spark, sf_dir).staged_rows())


def staged_label_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each staged row's keys in the prior dimensions; unmatched labels get a null key."""
    dataset = Dataset(spark, sf_dir)
    dimensions = dataset.prior_dimensions()
    keys = [dimension.key for dimension in dimensions.tables]
    return dimensions.with_keys(dataset.staged_rows()).select("row_id", *keys)


def age_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's age group."""
    return Dataset(spark, sf_dir).staged_persons().select("row_id", "age", "age_group")


def income_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's income category."""
    category = person.income_category().alias("income_category")
    return Dataset(spark, sf_dir).staged_persons().select("row_id", "income", category)


def paid_worker_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each person is a paid worker."""
    flag = person.is_paid_worker().alias("paid_worker")
    return Dataset(spark, sf_dir).staged_persons().select("row_id", flag)


def hours_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's working hours percentile within their gender and employment status."""
    persons = Dataset(spark, sf_dir).staged_persons()
    hours_df = materialize(persons.select("row_id", "gender", "employment", "hrs_work"))
    return with_peer_percentile(hours_df, "hrs_work", "hrs_work_percentile")


def paid_worker_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the paid workers used as input to the income and hours marts."""
    return (
        Dataset(spark, sf_dir)
        .staged_employed(person.PAID_WORKER)
        .select("row_id", *ANSWERS)
    )


def commuter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the commuters used as input to the two stress marts."""
    return (
        Dataset(spark, sf_dir)
        .staged_employed(person.COMMUTER)
        .select("row_id", *ANSWERS)
    )


def commute_stress_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commuter's unrounded commute stress score."""
    commuters = Dataset(spark, sf_dir).staged_employed(person.COMMUTER)
    return commuters.select("row_id", commute_stress().alias("commute_stress"))


def employment_stress_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each commuter's unrounded employment stress score."""
    commuters = Dataset(spark, sf_dir).staged_employed(person.COMMUTER)
    return commuters.select("row_id", employment_stress().alias("employment_stress"))


def _load_typed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid_df, _ = cleaning.validate(Dataset(spark, sf_dir).landed())
    return cleaning.type_answers(valid_df)


def _compare_before_after(
    rows: DataFrame, answer: str, rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    before_col = f"{answer}_before"
    return rule(rows.withColumn(before_col, F.col(answer))).select(
        "source_file", before_col, answer
    )
