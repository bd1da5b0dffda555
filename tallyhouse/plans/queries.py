"""Warehouse jobs exposed as named queries.

Each query runs its job on a dataset directory, writes to a new directory in the cluster's shared
workspace, and returns the stored result.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.dataset import PRIOR_KEY_TYPE, Dataset
from tallyhouse.errors import LoadStoppedError
from tallyhouse.functions.person import (
    COMMUTER,
    PAID_WORKER,
    age_group,
    income_category,
)
from tallyhouse.functions.scores import register_score_functions
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.periods import split_by_time
from tallyhouse.plans import marts
from tallyhouse.plans.append import append_staged, upsert_labels
from tallyhouse.plans.archive import DeliveryArchive, mark_duplicate_files
from tallyhouse.plans.corrections import merge_corrections
from tallyhouse.plans.income_history import IncomeHistory
from tallyhouse.plans.persons import deduplicate, deduplicate_keep_first, merge_staged
from tallyhouse.plans.redelivery import CurrentLanding
from tallyhouse.plans.star import LABEL_KEY, build_dimensions, build_star
from tallyhouse.plans.warehouse import FULL_LOAD_BATCH, Warehouse, summarize_tables
from tallyhouse.schema import ANSWERS, ENRICHED_TABLE, FACT_TABLE, FORM_COLUMN_ORDER
from tallyhouse.sources.jdbc import session_database
from tallyhouse.sources.tables import register_view, write_parquet
from tallyhouse.sources.workspace import (
    discarding_steps,
    materialize,
    new_workspace_path,
)

log = logging.getLogger(__name__)


def merge_dedup_employed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the staged files into the person table, deduplicating employed persons."""
    return merge_staged(
        Dataset(spark, sf_dir).staged(), new_workspace_path(spark, "persons")
    ).persons


def zero_income_as_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's income and income category, treating zero income as missing."""
    persons = deduplicate_keep_first(
        Dataset(spark, sf_dir).staged(), zero_income_as_missing=True
    )
    return persons.select(
        "row_id", "income", income_category().alias("income_category")
    )


def dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write the six dimensions, and return every label with its id."""
    warehouse = _create_warehouse(spark)
    with discarding_steps(spark):
        dimensions = build_dimensions(Dataset(spark, sf_dir).staged_rows())
        enforce_constraints(dimensions.violations())
        warehouse.replace(dimensions.by_name())
    return warehouse.dimensions().entries


def fact_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and write the star schema, and return the facts joined to their dimension labels."""
    warehouse = _create_warehouse(spark)
    with discarding_steps(spark):
        dimensions, facts = build_star(materialize(_load_persons(spark, sf_dir)))
        warehouse.replace({**dimensions.by_name(), FACT_TABLE: facts})
    return warehouse.dimensions().with_labels(warehouse.fact.read())


def dmart_income_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average income of paid workers per segment."""
    return _materialize_mart(
        marts.INCOME_MART, Dataset(spark, sf_dir).staged_employed(PAID_WORKER)
    )


def dmart_hrs_work_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average weekly hours of paid workers per segment."""
    return _materialize_mart(
        marts.HOURS_MART, Dataset(spark, sf_dir).staged_employed(PAID_WORKER)
    )


def dmart_commute_stress_score_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average commute stress score of commuters per segment."""
    return _materialize_mart(
        marts.COMMUTE_STRESS_MART, Dataset(spark, sf_dir).staged_employed(COMMUTER)
    )


def dmart_employment_stress_score_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average employment stress score of commuters per segment."""
    commuters = Dataset(spark, sf_dir).staged_employed(COMMUTER)
    return _materialize_mart(marts.EMPLOYMENT_STRESS_MART, commuters)


def dmart_children_pct_by_race(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of children among all persons of each race."""
    return _materialize_mart(marts.CHILDREN_MART, _load_persons(spark, sf_dir))


def sql_score_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both stress scores for every staged row using the registered SQL functions."""
    register_score_functions(spark)
    staged_df = (
        Dataset(spark, sf_dir).staged_rows().withColumn("age_group", age_group())
    )
    register_view(staged_df, "staged_rows")
    scores = spark.sql("""
        SELECT row_id,
               compute_commute_stress_score(time_to_work, hrs_work, age_group) AS commute_stress,
               compute_employment_stress_score(income, hrs_work, age_group) AS employment_stress
        FROM staged_rows
        """)
    return register_view(scores, "stress_scores")


def dimension_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert staged labels into the prior dimensions; return each label's current and prior id."""
    dataset = Dataset(spark, sf_dir)
    prior_dimensions = dataset.prior_dimensions()
    warehouse = _create_warehouse(spark, PRIOR_KEY_TYPE)
    warehouse.replace(prior_dimensions.by_name())
    upsert_labels(warehouse, dataset.staged_rows())
    prior_ids = prior_dimensions.entries.withColumnRenamed("id", "prior_id")
    return warehouse.dimensions().entries.join(prior_ids, LABEL_KEY, "left")


def fact_incremental_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the staged persons to the prior load, and return all facts with their answers."""
    dataset = Dataset(spark, sf_dir)
    warehouse = _load_prior_warehouse(dataset, new_workspace_path(spark, "warehouse"))
    append_staged(warehouse, dataset.staged())
    prior_id = F.when(F.col("batch").startswith(FULL_LOAD_BATCH), F.col("id")).alias(
        "prior_id"
    )
    persons = warehouse.dimensions().as_persons(warehouse.fact.read_with_partition())
    return persons.select("id", prior_id, *ANSWERS)


def fact_corrections_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the pending rows into the prior load, and return each fact with its merge outcome."""
    dataset = Dataset(spark, sf_dir)
    warehouse = _load_prior_warehouse(dataset, new_workspace_path(spark, "warehouse"))
    changes = merge_corrections(
        warehouse, dataset.pending_facts(), new_workspace_path(spark, "quarantine")
    )
    merged_df = lookup_join(warehouse.fact.read(), changes, ["id"], nulls_match=False)
    return merged_df.withColumn("outcome", F.coalesce("outcome", F.lit("kept")))


def redelivered_file_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply landed deliveries in two batches; return the rows of each file's latest delivery."""
    current_landing = CurrentLanding(
        spark, new_workspace_path(spark, "current-landing")
    )
    for batch_df in split_by_time(Dataset(spark, sf_dir).landed(), "landed_at", 2):
        current_landing.apply(batch_df)
    return current_landing.read()


def income_mart_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the staged rows into the income mart by month, and return every monthly version."""
    history = IncomeHistory(spark, new_workspace_path(spark, "income-history"))
    history.replay(Dataset(spark, sf_dir).staged())
    return history.versions()


def _load_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    return deduplicate(Dataset(spark, sf_dir).staged())


def _create_warehouse(spark: SparkSession, key_type: str = "int") -> Warehouse:
    return Warehouse(spark, new_workspace_path(spark, "warehouse"), key_type)


def _load_prior_warehouse(data: Dataset, root: str) -> Warehouse:
    warehouse = Warehouse(data.spark, root, PRIOR_KEY_TYPE)
    warehouse.replace(
        {**data.prior_dimensions().by_name(), FACT_TABLE: data.prior_facts()}
    )
    return warehouse


def _materialize_mart(mart: marts.Mart, persons: DataFrame) -> DataFrame:
    warehouse = _create_warehouse(persons.sparkSession)
    warehouse.replace({mart.name: mart.table(marts.compute_segment_metrics(persons))})
    warehouse.publish_views([mart.name])
    return mart.ordered(warehouse.read(mart.name))
