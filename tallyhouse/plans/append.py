"""Incremental batch loads into the star schema that preserve existing ids."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.person import is_employed
from tallyhouse.functions.rows import content_digest
from tallyhouse.operators.bags import split_rows, find_new_keys
from tallyhouse.operators.constraints import (
    find_duplicate_id_ranges,
    enforce_constraints,
)
from tallyhouse.operators.lookup import prefilter_by_keys
from tallyhouse.plans.persons import normalize_missing
from tallyhouse.plans.star import build_facts
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import ANSWERS, DIMENSIONS, PERSON_SCHEMA, conform_to_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import discarding_steps, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaxIds:
    """The maximum fact id, and the maximum id referenced by a fact for each dimension table."""

    fact: int
    dimensions: dict[str, int]


def get_max_ids(warehouse: Warehouse) -> MaxIds:
    """Return the maximum ids used in the fact table.

    Dangling foreign keys are included so that a new label never gets an id that orphaned facts use.
    """
    max_key_exprs = [
        F.max(dimension.key).alias(dimension.table) for dimension in DIMENSIONS
    ]
    max_ids = (
        warehouse.fact.read()
        .agg(F.max("id").alias("id"), *max_key_exprs)
        .first()
        .asDict()
    )
    max_fact_id = max_ids.pop("id") or 0
    return MaxIds(
        max_fact_id,
        {table: max_id for table, max_id in max_ids.items() if max_id is not None},
    )


def upsert_labels(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert the labels in ``df`` that are missing from the dimension tables. Idempotent."""
    with discarding_steps(warehouse.spark):
        dimensions, new_labels = warehouse.dimensions().grow(df)
        enforce_constraints(dimensions.violations())
        warehouse.extend_dimensions(new_labels)


def append_persons(
    warehouse: Warehouse,
    stored_persons: DataFrame,
    batch: str,
    max_ids: MaxIds,
    now: datetime | None = None,
) -> None:
    """Write one fact per row of a Parquet-backed person table to the partition ``batch``.

    New labels are written first, so facts never reference a missing dimension row.
    """
    dimensions, new_labels = warehouse.dimensions().grow(
        stored_persons, max_ids.dimensions
    )
    facts = build_facts(stored_persons, dimensions, max_ids.fact + 1, now)
    warehouse.extend_dimensions(new_labels)
    warehouse.fact.replace_partitions(facts.withColumn("batch", F.lit(batch)))


def append_staged(
    warehouse: Warehouse,
    staged_df: DataFrame,
    batch: str | None = None,
    now: datetime | None = None,
) -> int:
    """Append a staged batch, skipping employed persons already loaded; return the inserted count.

    A batch is applied at most once. Its name defaults to a content digest that includes row ids and
    origin, because persons who are not employed cannot be deduplicated by their answers.
    """
    batch = batch or staged_df.agg(content_digest(staged_df.columns)).first()[0]
    if not re.fullmatch(r"[\w.-]+", batch, re.ASCII):
        raise ValueError(
            f"batch name {batch!r} may only hold letters, digits, '_', '.' and '-'"
        )
    if warehouse.fact.has_partition(batch):
        log.info("batch %s is already in the warehouse", batch)
        return 0
    duplicate_ids = find_duplicate_id_ranges(warehouse.fact.read(), "id")
    with discarding_steps(warehouse.spark):
        new_persons, max_ids, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: materialize(_find_new_persons(warehouse, staged_df)),
                lambda: get_max_ids(warehouse),
                lambda: enforce_constraints(
                    {"null or repeated stored id": duplicate_ids}
                ),
            ],
        )
        append_persons(warehouse, new_persons, batch, max_ids, now)
        return new_persons.count()


def _find_new_persons(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    employed_df, non_employed_df = split_rows(
        conform_to_schema(normalize_missing(staged_df), PERSON_SCHEMA), is_employed()
    )
    existing_df = warehouse.dimensions().employed(warehouse.fact.read())
    new_employed_df = find_new_keys(
        employed_df,
        prefilter_by_keys(existing_df, employed_df, ANSWERS, bloom=True),
        ANSWERS,
    )
    return new_employed_df.unionByName(non_employed_df)
