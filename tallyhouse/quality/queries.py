"""Data quality checks and reports, exposed as named queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dataset import Dataset
from tallyhouse.functions.person import PAID_WORKER, age_group, is_employed
from tallyhouse.operators.bags import count_duplicates
from tallyhouse.operators.frequent import find_frequent_keys
from tallyhouse.plans.cleaning import validate
from tallyhouse.plans.corrections import check_foreign_keys, check_unique_keys
from tallyhouse.plans.star import get_distinct_labels
from tallyhouse.quality import landed, staged
from tallyhouse.quality.layouts import audit_layouts
from tallyhouse.quality.near_duplicates import cluster_near_duplicates
from tallyhouse.schema import ANSWERS, LABELS, MEASURES
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import new_workspace_path

DRIFT_COLUMNS = ("employment", "race", "gender", "lang", "edu", "age_group")
FREQUENT_PATTERN_THRESHOLD = 0.001


def source_layout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each source file's header and records deviate from the 13-column layout."""
    return audit_layouts(Dataset(spark, sf_dir).source_files())


def bad_row_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine landed rows that fail type validation; return their source, numeric fields and reasons."""
    _, invalid_df = validate(Dataset(spark, sf_dir).landed())
    return write_parquet(invalid_df, new_workspace_path(spark, "quarantine")).select(
        "source_id", "source_file", "landed_at", "age", *sorted(MEASURES), "reasons"
    )


def landed_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the missing rate, cardinality, length and mode of each raw answer column."""
    return landed.profile_columns(Dataset(spark, sf_dir).landed(), ANSWERS)


def cleaning_rule_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows changed by each cleaning rule, per source."""
    return landed.measure_rule_impact(Dataset(spark, sf_dir).landed())


def unmapped_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report raw flag and quarter values that have no cleaning mapping, and their prevalence."""
    return landed.find_unmapped_values(Dataset(spark, sf_dir).landed())


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile landed row counts with the downstream layers, per source."""
    return landed.reconcile_row_counts(Dataset(spark, sf_dir).landed())


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the delay between interview and landing, per source and month."""
    return landed.summarize_arrival_delays(Dataset(spark, sf_dir).landed())


def dedup_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows removed by employed-only deduplication and the duplicates that remain."""
    return count_duplicates(
        Dataset(spark, sf_dir).staged_rows(), is_employed(), ANSWERS
    )


def plausibility_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staged rows with out-of-range or contradictory answers."""
    return staged.find_rule_violations(Dataset(spark, sf_dir).staged_rows())


def duplicate_origin_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each staged file's duplicate count and the other file with the most originals."""
    return staged.summarize_duplicate_origins(Dataset(spark, sf_dir).staged())


def label_variant_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find label variants that would create separate dimension rows, with their canonical form."""
    return staged.find_label_variants(Dataset(spark, sf_dir).staged_rows(), LABELS)


def source_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift between each source's label distributions and those of all other sources."""
    staged_df = (
        Dataset(spark, sf_dir).staged_rows().withColumn("age_group", age_group())
    )
    return staged.measure_source_drift(staged_df, DRIFT_COLUMNS)


def income_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paid workers whose income is an outlier for their education and age group."""
    workers_df = Dataset(spark, sf_dir).staged_employed(PAID_WORKER)
    keys = ["edu", "age_group"]
    return staged.find_iqr_outliers(
        workers_df.select("row_id", *keys, "income"), keys, "income"
    )


def frequent_answer_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find full answer patterns in at least 0.1% of rows, such as forms left at their defaults."""
    patterns_df = find_frequent_keys(
        Dataset(spark, sf_dir).staged_rows(), ANSWERS, FREQUENT_PATTERN_THRESHOLD
    )
    return patterns_df.withColumnRenamed("count", "estimated_rows")


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster each source's employed-person records that are transitively linked by single edits."""
    return cluster_near_duplicates(Dataset(spark, sf_dir).staged_employed())


def unique_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs and labels that would be non-unique after appending pending facts and staged labels."""
    dataset = Dataset(spark, sf_dir)
    labels = get_distinct_labels(dataset.staged_rows())
    return check_unique_keys(
        dataset.prior_facts(),
        dataset.pending_facts(),
        dataset.prior_dimensions(),
        labels,
    )


def foreign_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find foreign keys in the pending facts that have no matching dimension row."""
    dataset = Dataset(spark, sf_dir)
    return check_foreign_keys(dataset.pending_facts(), dataset.prior_dimensions())
