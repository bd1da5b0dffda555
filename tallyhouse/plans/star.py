"""Star schema construction, surrogate key and label lookups, and key constraint checks."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import load_time
from tallyhouse.functions.person import is_employed_with
from tallyhouse.operators.bags import union_all, find_new_keys
from tallyhouse.operators.columns import nan_to_null
from tallyhouse.operators.constraints import (
    find_duplicate_id_ranges,
    find_duplicate_keys,
    enforce_constraints,
)
from tallyhouse.operators.lookup import lookup_join, find_oversized_partitions
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.running import with_running_aggregates, total
from tallyhouse.schema import AGE_LIMIT, DIMENSIONS, MEASURES, Dimension, fact_schema
from tallyhouse.sources.workspace import materialize

LABEL_KEY = ["dim_table", "label"]


class Dimensions:
    """Some or all of the six dimension tables, each with an ``id`` and a label column."""

    def __init__(self, tables: Mapping[Dimension, DataFrame]):
        self.tables = dict(tables)

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Dimensions":
        """Split rows of ``dim_table``, ``label`` and ``id`` into the six dimension tables."""
        dimensions = cls(
            {
                dimension: entries.filter(F.col("dim_table") == dimension.table).select(
                    "id", F.col("label").alias(dimension.text)
                )
                for dimension in DIMENSIONS
            }
        )
        dimensions.entries = entries.select(*LABEL_KEY, "id")
        return dimensions

    def by_name(self) -> dict[str, DataFrame]:
        """Return the dimension tables keyed by table name."""
        return {dimension.table: table for dimension, table in self.tables.items()}

    @cached_property
    def entries(self) -> DataFrame:
        """The union of all dimension tables, with columns ``dim_table``, ``label`` and ``id``."""
        return union_all(
            table.selectExpr(
                f"'{dim.table}' AS dim_table", f"{dim.text} AS label", "id"
            )
            for dim, table in self.tables.items()
        )

    @cached_property
    def oversized(self) -> set[str]:
        """Names of tables too large to broadcast due to free-text labels, computed in one job."""
        return find_oversized_partitions(self.entries, "dim_table")

    def with_keys(self, persons: DataFrame) -> DataFrame:
        """Add the surrogate key for each label, or null if the label is null or unmatched."""
        for dimension, table in self.tables.items():
            persons = self._join(persons, table, dimension, on=dimension.answer)
        return persons

    def with_labels(self, facts: DataFrame) -> DataFrame:
        """Add the label for each foreign key, or null if the key is null or unmatched."""
        for dimension, table in self.tables.items():
            facts = self._join(facts, table, dimension, on=dimension.key)
        return facts

    def as_persons(self, facts: DataFrame) -> DataFrame:
        """Join facts to their labels and normalize measures and age to match the person table."""
        labelled_df = nan_to_null(self.with_labels(facts), MEASURES)
        return labelled_df.withColumn("age", F.col("age").cast("bigint"))

    def employed(
        self, facts: DataFrame, positive_measures: Sequence[str] = ()
    ) -> DataFrame:
        """Filter :meth:`as_persons` to employed persons with all ``positive_measures`` above 0."""
        # These filters are pushed down to the scan. NaN passes them, so the final filter drops it.
        for measure in positive_measures:
            facts = facts.filter(F.col(measure) > 0)
        return self.as_persons(facts).filter(is_employed_with(positive_measures))

    def orphans(self, facts: DataFrame) -> DataFrame:
        """Return the non-null foreign keys in ``facts`` that have no matching dimension row."""
        key_usage = _aggregate_by_dimension_key(
            facts, self.tables, "first_fact_id", F.min, "id"
        )
        key_columns = F.create_map(
            *(F.lit(x) for dim in self.tables for x in (dim.table, dim.key))
        )
        return (
            key_usage.filter(F.col("id").isNotNull())
            .join(self.entries, ["dim_table", "id"], "anti")
            .select(
                key_columns[F.col("dim_table")].alias("key_column"),
                F.col("id").alias("orphan_id"),
                "fact_rows",
                "first_fact_id",
            )
        )

    def usage(self, facts: DataFrame) -> DataFrame:
        """Return the fact count and age sum per label; unmatched facts get a null label."""
        key_usage = _aggregate_by_dimension_key(
            facts, self.tables, "age_sum", F.sum, "age"
        )
        return (
            self.entries.join(key_usage, ["dim_table", "id"], "full")
            .select(*LABEL_KEY, "fact_rows", "age_sum")
            .fillna({"fact_rows": 0, "age_sum": 0})
        )

    def violations(self) -> dict[str, DataFrame]:
        """Return null or duplicate ids and labels as a check for ``enforce_constraints``."""
        key_columns = [F.col("id").cast("string"), F.col("label")]
        keys = self.entries.unpivot(["dim_table"], key_columns, "column", "key")
        duplicates = find_duplicate_keys(keys, "key", within=["dim_table", "column"])
        return {"null or repeated dimension id or label": duplicates}

    def grow(
        self, rows: DataFrame, max_reserved_ids: Mapping[str, int] | None = None
    ) -> tuple["Dimensions", "Dimensions"]:
        """Return the dimensions extended with the new labels in ``rows``, and the new entries alone.

        New labels are assigned ids after their dimension's maximum. ``max_reserved_ids`` maps table
        names to an additional id that the new ids must exceed.
        """
        max_ids = dict(self.entries.groupBy("dim_table").agg(F.max("id")).collect())
        for table, reserved_id in (max_reserved_ids or {}).items():
            max_ids[table] = max(reserved_id, max_ids.get(table, reserved_id))
        new_entries = _assign_surrogate_keys(
            find_new_keys(_unpivot_labels(rows), self.entries, LABEL_KEY), max_ids
        )
        flagged_entries = union_all(
            [self.entries, new_entries.withColumn("added", F.lit(True))]
        )
        all_entries = materialize(flagged_entries.hint("rebalance"))
        return self.from_entries(all_entries), self.from_entries(
            all_entries.filter("added")
        )

    def _join(
        self, rows: DataFrame, table: DataFrame, dimension: Dimension, on: str
    ) -> DataFrame:
        lookup_df = table.withColumnsRenamed(
            {"id": dimension.key, dimension.text: dimension.answer}
        )
        can_broadcast = dimension.table not in self.oversized
        return lookup_join(rows, lookup_df, [on], nulls_match=False, fits=can_broadcast)


def get_distinct_labels(rows: DataFrame) -> DataFrame:
    """Return distinct non-null (``dim_table``, ``label``) pairs for all dimensions in one scan."""
    return _unpivot_labels(rows).distinct()


def build_dimensions(rows: DataFrame) -> Dimensions:
    """Build new dimensions from the labels in ``rows``, each numbered from 1 in label order."""
    return Dimensions.from_entries(
        materialize(_assign_surrogate_keys(get_distinct_labels(rows), {}))
    )


def build_facts(
    stored_persons: DataFrame,
    dimensions: Dimensions,
    first_id: int = 1,
    now: datetime | None = None,
) -> DataFrame:
    """Build one keyed, timestamped fact for each row of a person table read from Parquet.

    Raises ``ConstraintError`` on a duplicate key, a duplicate label, an orphaned foreign key or an
    out-of-range age. The facts are materialized and then validated, so invalid data never reaches
    the warehouse and the validated rows are exactly the ones that get published.
    """
    keyed_df = dimensions.with_keys(with_row_numbers(stored_persons, "id", first_id))
    facts = materialize(
        keyed_df.withColumn("created_at", load_time(now)).select(*fact_schema())
    )
    age_out_of_range = (F.col("age") < -AGE_LIMIT) | (F.col("age") >= AGE_LIMIT)
    enforce_constraints(
        {
            **dimensions.violations(),
            "null or repeated fact id": find_duplicate_id_ranges(facts, "id"),
            "dangling dimension id": dimensions.orphans(facts),
            # Parquet statistics resolve this check without reading any rows.
            "age beyond 32 bits": facts.filter(age_out_of_range)
            .select("age")
            .distinct(),
        }
    )
    return facts


def build_star(
    stored_persons: DataFrame, now: datetime | None = None
) -> tuple[Dimensions, DataFrame]:
    """Build new dimensions and validated facts from a person table read from Parquet."""
    dimensions = build_dimensions(stored_persons)
    return dimensions, build_facts(stored_persons, dimensions, now=now)


def _unpivot_labels(rows: DataFrame) -> DataFrame:
    """Unpivot the non-null labels, deduplicating label combinations first to limit row fan-out."""
    columns = [
        F.col(dimension.answer).alias(dimension.table) for dimension in DIMENSIONS
    ]
    combinations = rows.select(*columns).distinct()
    return combinations.unpivot([], None, *LABEL_KEY).filter(F.col("label").isNotNull())


def _assign_surrogate_keys(labels: DataFrame, max_ids: Mapping[str, int]) -> DataFrame:
    first_ids = F.create_map(
        *(
            F.lit(x)
            for dim in DIMENSIONS
            for x in (dim.table, max_ids.get(dim.table, 0) + 1)
        )
    )
    numbered_df = with_running_aggregates(
        labels, ["dim_table"], ["label"], {"earlier": total(F.lit(1))}
    )
    ids = first_ids[F.col("dim_table")] + F.col("earlier")
    return numbered_df.select(*LABEL_KEY, ids.alias("id"))


def _aggregate_by_dimension_key(
    facts: DataFrame,
    dimensions: Collection[Dimension],
    name: str,
    agg_func: Callable[[str], Column],
    column: str,
) -> DataFrame:
    """Compute ``fact_rows`` and ``agg_func`` per referenced ``dim_table`` and ``id`` in one scan.

    Facts are pre-aggregated by all their foreign keys to limit row fan-out in the unpivot.
    """
    keys = [F.col(dimension.key).alias(dimension.table) for dimension in dimensions]
    return (
        facts.groupBy(*keys)
        .agg(F.count("*").alias("fact_rows"), agg_func(column).alias(name))
        .unpivot(["fact_rows", name], None, "dim_table", "id")
        .groupBy("dim_table", "id")
        .agg(F.sum("fact_rows").alias("fact_rows"), agg_func(name).alias(name))
    )
