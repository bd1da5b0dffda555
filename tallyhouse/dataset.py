"""Readers for the folder of input tables that every named query runs on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.person import age_group
from tallyhouse.plans.persons import (
    deduplicate_employed,
    deduplicate_keep_first,
    normalize_missing,
)
from tallyhouse.plans.star import Dimensions
from tallyhouse.schema import (
    CONTROL_TOTALS_SCHEMA,
    DIMENSIONS,
    LABELS,
    LANDED_SCHEMA,
    SOURCE_FILES_SCHEMA,
    STAGED_SCHEMA,
    Schema,
    fact_schema,
    to_struct_type,
)

# The prior load and its pending facts use 64-bit dimension ids.
PRIOR_KEY_TYPE = "bigint"


@dataclass(frozen=True)
class Dataset:
    """Reads the ``<name>.parquet`` tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def source_files(self) -> DataFrame:
        """Read the source files table, which has one row per file."""
        return self._read("source_files", SOURCE_FILES_SCHEMA)

    def landed(self) -> DataFrame:
        """Read the landing layer: raw string values, exactly as received."""
        return self._read("landed_persons", LANDED_SCHEMA)

    def staged(self) -> DataFrame:
        """Read the staging layer as stored: typed, with duplicates and NaN for some missing values."""
        return self._read("staged_persons", STAGED_SCHEMA)

    def staged_rows(self) -> DataFrame:
        """Return the staged rows with all missing values normalized to null."""
        return normalize_missing(self.staged())

    def staged_persons(self) -> DataFrame:
        """Deduplicate the staged rows to one per person and add ``age_group``."""
        return deduplicate_keep_first(self.staged()).withColumn(
            "age_group", age_group()
        )

    def staged_employed(self, positive_measures: Sequence[str] = ()) -> DataFrame:
        """Return the employed :meth:`staged_persons` with all ``positive_measures`` above zero."""
        employed_df = deduplicate_employed(self.staged(), positive_measures)
        return employed_df.withColumn("age_group", age_group())

    def prior_facts(self) -> DataFrame:
        """Read the prior load's fact table."""
        return self._read("prior_fact", fact_schema(PRIOR_KEY_TYPE))

    def prior_dimensions(self, *label_columns: str) -> Dimensions:
        """Read the prior load's dimensions for ``label_columns`` (all six by default)."""
        return Dimensions(
            {
                dimension: self._read(
                    f"prior_{dimension.table}", dimension.schema(PRIOR_KEY_TYPE)
                )
                for dimension in DIMENSIONS
                if dimension.answer in (label_columns or LABELS)
            }
        )

    def prior_persons(self, *label_columns: str) -> DataFrame:
        """Return the prior facts with ``age_group`` and ``label_columns`` (all by default)."""
        persons_df = self.prior_dimensions(*label_columns).as_persons(
            self.prior_facts()
        )
        return persons_df.withColumn("age_group", age_group())

    def prior_employed(
        self, positive_measures: Sequence[str], *label_columns: str
    ) -> DataFrame:
        """Return the employed :meth:`prior_persons` with all ``positive_measures`` above zero."""
        dimensions = self.prior_dimensions("employment", *label_columns)
        employed_df = dimensions.employed(self.prior_facts(), positive_measures)
        return employed_df.withColumn("age_group", age_group())

    def pending_facts(self) -> DataFrame:
        """Read the keyed, unvalidated rows waiting to be loaded into the prior fact table."""
        return self._read("pending_facts", fact_schema(PRIOR_KEY_TYPE))

    def control_totals(self) -> DataFrame:
        """Read the known population counts per margin and category."""
        return self._read("control_totals", CONTROL_TOTALS_SCHEMA)

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_struct_type(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )
