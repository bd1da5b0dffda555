"""Load externally prepared, keyed fact rows through validated appends and upserts by id."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import true_condition_names
from tallyhouse.operators.bags import split_rows, union_all
from tallyhouse.operators.constraints import find_duplicate_keys, enforce_constraints
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.staging import quarantine
from tallyhouse.plans.star import LABEL_KEY, Dimensions
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import FACT_TABLE, FLAGS, fact_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import materialize

REQUIRED_COLUMNS = ("id", "created_at", "age", *FLAGS)
FACT_COLUMNS = list(fact_schema())
CONTENT_COLUMNS = [name for name in FACT_COLUMNS if name not in ("id", "created_at")]


def check_unique_keys(
    facts: DataFrame,
    pending_df: DataFrame,
    dimensions: Dimensions,
    labels: DataFrame,
    enforcing: bool = False,
) -> DataFrame:
    """Return the null or duplicate keys that appending ``pending_df`` and ``labels`` would leave.

    ``labels`` must have ``dim_table`` and ``label``. If ``enforcing``, raise on any violation.
    """
    id_violations = find_duplicate_keys(
        facts.select("id").union(pending_df.select("id")), "id"
    ).select(
        F.lit(FACT_TABLE).alias("table_name"),
        F.lit("id").alias("column_name"),
        F.col("id").cast("string").alias("key_value"),
        "occurrences",
    )
    all_labels = dimensions.entries.select(*LABEL_KEY).unionByName(labels)
    label_violations = find_duplicate_keys(all_labels, "label", ["dim_table"]).select(
        "dim_table",
        F.regexp_replace("dim_table", "^dim_(.*)", "$1_text"),
        "label",
        "occurrences",
    )
    violations = id_violations.union(label_violations)
    if enforcing:
        enforce_constraints({"null or repeated key": violations})
    return violations


def check_foreign_keys(
    pending_df: DataFrame, dimensions: Dimensions, enforcing: bool = False
) -> DataFrame:
    """Return the dangling dimension ids in ``pending_df``. If ``enforcing``, raise if any exist."""
    orphans = dimensions.orphans(pending_df)
    if enforcing:
        enforce_constraints({"dangling dimension id": orphans})
    return orphans


def append_keyed_facts(warehouse: Warehouse, pending_df: DataFrame) -> None:
    """Append facts with preassigned ids. Nothing is written if any key constraint is violated."""
    ids = warehouse.fact.read().select("id").union(pending_df.select("id"))
    enforce_constraints(
        {
            "null or repeated fact id": find_duplicate_keys(ids, "id"),
            "dangling dimension id": warehouse.dimensions().orphans(pending_df),
        }
    )
    warehouse.fact.replace_partitions(
        pending_df.withColumn("batch", F.lit(f"keyed-{uuid4().hex}"))
    )


def merge_corrections(
    warehouse: Warehouse, pending_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert ``pending_df`` into the fact table by id; return each change's ``id`` and ``outcome``.

    The latest valid version of each id is used, unless different versions tie on that timestamp.
    Invalid and conflicting rows are quarantined. An existing row is replaced only by a strictly
    newer version, so the merge is idempotent. Only partitions with changed rows are rewritten, and
    any interrupted merge is completed first.
    """
    warehouse.finish_rewrite()
    reasons = F.col("reasons")
    rejected_df, valid_df = split_rows(
        _with_rejection_reasons(pending_df, warehouse.dimensions()), reasons != ""
    )
    conflicts, latest_df = split_rows(
        materialize(_get_latest_versions(valid_df)), F.col("conflict")
    )
    conflicting_versions = lookup_join(
        valid_df, conflicts.select("id", "created_at"), ["id", "created_at"], "semi"
    )
    quarantine_df = rejected_df.unionByName(
        conflicting_versions.withColumn("reasons", F.lit("conflicting_versions"))
    )

    existing_df = warehouse.fact.read_with_partition()
    changes, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(_detect_changes(existing_df, latest_df)),
            lambda: quarantine(quarantine_df, quarantine_path),
        ],
    )
    affected_batches = [
        row.batch for row in changes.select("batch").distinct().collect()
    ]
    unchanged_df = lookup_join(
        existing_df.filter(F.col("batch").isin(affected_batches)),
        changes.select("id"),
        ["id"],
        "anti",
        nulls_match=False,
    )
    warehouse.rewrite_batches(union_all([unchanged_df, changes.drop("outcome")]))
    return changes.select("id", "outcome")


def _with_rejection_reasons(pending_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    checks = {f"{name}_missing": F.col(name).isNull() for name in REQUIRED_COLUMNS}
    for dimension in dimensions.tables:
        is_orphan = F.col(dimension.key).isNotNull() & F.col(dimension.answer).isNull()
        checks[f"{dimension.key}_unknown"] = is_orphan
    reasons = F.array_join(true_condition_names(checks), ",").alias("reasons")
    return dimensions.with_labels(pending_df).select(*FACT_COLUMNS, reasons)


def _get_latest_versions(valid_df: DataFrame) -> DataFrame:
    """Return the latest version of each id, flagging ties with different content as ``conflict``.

    Conflicts are detected by comparing the min and max content at the latest timestamp. Both allow
    partial aggregation, so an id with many versions is reduced before the shuffle.
    """
    content = F.struct(*CONTENT_COLUMNS).alias("content")
    negated_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01' - created_at")
    return (
        valid_df.groupBy("id")
        .agg(
            F.max(F.struct("created_at", content)).alias("high"),
            F.min(F.struct(negated_timestamp, content)).alias("low"),
        )
        .select(
            "id",
            "high.content.*",
            "high.created_at",
            (F.col("high.content") != F.col("low.content")).alias("conflict"),
        )
    )


def _detect_changes(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    existing_versions = existing_df.select(
        "id", "batch", F.col("created_at").alias("stored_at")
    )
    is_new = F.col("batch").isNull()
    return (
        latest_df.join(existing_versions, "id", "left")
        .filter(is_new | (F.col("created_at") > F.col("stored_at")))
        .select(
            *FACT_COLUMNS,
            F.coalesce("batch", F.lit(f"merge-{uuid4().hex}")).alias("batch"),
            F.when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )
