"""Quality reports on staged rows: plausibility, duplicates, label variants, drift and outliers."""

import re
import unicodedata
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.person import is_child, is_employed
from tallyhouse.functions.rows import any_condition_true, true_condition_names
from tallyhouse.operators.distribution import ranked_histogram, value_at
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.persons import filter_employed
from tallyhouse.schema import ANSWERS
from tallyhouse.session import task_code
from tallyhouse.sources.workspace import materialize


def build_plausibility_rules(
    max_age: int = 115, max_hours: float = 168, max_commute: float = 300
) -> dict[str, Column]:
    """Return the default rules by name. Each condition is true for rows that violate the rule."""
    return {
        "age_range": ~F.col("age").between(0, max_age),
        "hours_range": ~F.col("hrs_work").between(0, max_hours),
        "commute_range": ~F.col("time_to_work").between(0, max_commute),
        "child_employed": is_child() & is_employed(),
        "child_married": is_child() & F.col("married"),
    }


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per staged row and violated rule. Null answers are not violations."""
    rules = rules or build_plausibility_rules()
    violated_rule = F.explode(true_condition_names(rules)).alias("rule_name")
    return df.filter(any_condition_true(rules)).select(
        "row_id", "source_id", violated_rule
    )


def summarize_duplicate_origins(df: DataFrame) -> DataFrame:
    """Count the rows deduplication removes per staged file and find the other file it duplicates most."""
    employed_df = filter_employed(df)
    duplicate_groups_df = (
        employed_df.groupBy(*ANSWERS)
        .agg(F.min("row_id").alias("original"), F.count("*").alias("sent"))
        .filter(F.col("sent") > 1)
    )
    file_lookup_df = df.selectExpr("row_id AS original", "source_file AS origin")
    originals_df = materialize(
        duplicate_groups_df.drop("sent").join(file_lookup_df, "original")
    )
    origin_counts_df = (
        lookup_join(employed_df, originals_df, ANSWERS, "inner")
        .filter(F.col("row_id") != F.col("original"))
        .groupBy("source_file", "origin")
        .count()
    )
    count = F.col("count")
    is_same_file = F.col("origin") == F.col("source_file")
    top_origin = F.min(
        F.when(~is_same_file, F.struct((-count).alias("rarity"), "origin"))
    )
    duplicate_counts_df = origin_counts_df.groupBy("source_file").agg(
        F.sum(count).alias("copies"),
        F.sum(F.when(is_same_file, count)).alias("same_file_copies"),
        top_origin["origin"].alias("top_origin_file"),
        (-top_origin["rarity"]).alias("top_origin_copies"),
    )
    row_counts_df = df.groupBy("source_file").agg(F.count("*").alias("row_count"))
    return row_counts_df.join(duplicate_counts_df, "source_file", "left").fillna(0)


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ only in case, whitespace or Unicode form, with their canonical label.

    Spark has no Unicode normalization, so it runs in a Python UDF, once per distinct label.
    """
    labels_df = materialize(
        df.unpivot([], columns, "column_name", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", F.arrow_udf(_normalize_labels, "string")("label"))
    )
    most_frequent_label = F.min(F.struct(-F.col("row_count"), "label"))["label"]
    variant_groups_df = (
        labels_df.groupBy("column_name", "plain")
        .agg(
            most_frequent_label.alias("canonical_label"), F.count("*").alias("variants")
        )
        .filter(F.col("variants") > 1)
    )
    return labels_df.join(variant_groups_df, ["column_name", "plain"]).select(
        "column_name", "label", "row_count", "canonical_label"
    )


@task_code
def _normalize_labels(labels: pa.Array) -> pa.Array:
    normalized = (
        unicodedata.normalize("NFKC", label).lower() for label in labels.to_pylist()
    )
    return pa.array(
        [re.sub(r"[ \t\r\n]+", " ", label).strip(" ") for label in normalized],
        pa.string(),
    )


def measure_source_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each source's total variation distance from all other sources combined, per column.

    Both distributions sum to 1, so the distance equals the sum of the *positive* differences in
    proportions. Categories absent from a source contribute nothing and need no row.
    """
    category_keys = ["column_name", "category"]
    counts_df = materialize(
        df.unpivot(["source_id"], columns, *category_keys)
        .groupBy("source_id", *category_keys)
        .count()
    )
    source_totals_df = (
        counts_df.filter(F.col("column_name") == columns[0])
        .groupBy("source_id")
        .agg(F.sum("count").alias("row_count"))
    )
    category_totals_df = counts_df.groupBy(*category_keys).agg(
        F.sum("count").alias("everywhere")
    )
    total_rows = source_totals_df.agg(F.sum("row_count")).first()[0] or 0

    count = F.col("count")
    source_total = F.col("row_count")
    proportion_diff = count / source_total - F.try_divide(
        F.col("everywhere") - count, total_rows - source_total
    )
    distance = F.least(F.sum(F.greatest(proportion_diff, F.lit(0.0))), F.lit(1.0))
    return (
        lookup_join(
            lookup_join(counts_df, category_totals_df, category_keys),
            source_totals_df,
            ["source_id"],
        )
        .groupBy("source_id", "column_name", "row_count")
        .agg(F.when(source_total < total_rows, distance).alias("distance"))
    )


def find_iqr_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs below their group's ``q1`` or above its ``q3``."""
    df = materialize(df)
    group_size = F.col("group_rows")
    quartiles_df = (
        ranked_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            value_at(value_col, F.ceil(group_size / 4) - 1).alias("q1"),
            value_at(value_col, F.ceil(3 * group_size / 4) - 1).alias("q3"),
        )
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    is_outlier = (F.col(value_col) > q3 + margin) | (F.col(value_col) < q1 - margin)
    return lookup_join(df, materialize(quartiles_df), keys).filter(is_outlier)
