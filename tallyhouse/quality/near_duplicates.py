"""Detection of forms resubmitted with one answer changed, which exact deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.near_matches import build_one_edit_edges
from tallyhouse.schema import ANSWERS
from tallyhouse.sources.workspace import materialize


def cluster_near_duplicates(persons: DataFrame) -> DataFrame:
    """Cluster distinct persons within each source, linked transitively by single-answer edits.

    Returns ``row_id``, ``cluster_id`` (the cluster's smallest row id) and ``cluster_size`` for
    every person with at least one near-duplicate.
    """
    materialized_df = materialize(persons.select("row_id", "source_id", *ANSWERS))
    edges = build_one_edit_edges(materialized_df, "row_id", "source_id", ANSWERS)
    members = connected_components(edges).selectExpr(
        "node AS row_id", "component AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"], nulls_match=False)
