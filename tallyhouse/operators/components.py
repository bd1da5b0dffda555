"""Connected components of a graph partitioned by ``scope``, with no edges between scopes.

Scopes with few enough edges are processed in a single task. Larger ones are first reduced by
randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into its neighbour with
the smallest hash, removing a constant fraction of nodes per iteration regardless of path length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.session import task_code
from tallyhouse.sources.workspace import materialize

MAX_TASK_EDGES = 500_000
LABELS_SCHEMA = "node bigint, component bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges (``scope``, ``a``, ``b``) with its ``component``'s minimum ID."""
    return _compute_components(materialize(edges), depth=0)


def _compute_components(edges: DataFrame, depth: int) -> DataFrame:
    oversized_df = (
        edges.groupBy("scope").count().filter(F.col("count") > MAX_TASK_EDGES)
    )
    if oversized_df.isEmpty():
        return materialize(_label_components_per_scope(edges))
    large_scopes_df = materialize(oversized_df.select("scope"))
    small_scope_edges, large_scope_edges = (
        lookup_join(edges, large_scopes_df, ["scope"], how) for how in ("anti", "semi")
    )

    merges_df = materialize(_choose_merge_targets(large_scope_edges, depth))
    contracted_labels_df = _compute_components(
        materialize(_contract_edges(large_scope_edges, merges_df)), depth + 1
    )
    contracted_labels_df = contracted_labels_df.selectExpr(
        "node AS merged_into", "component AS label"
    )
    labels_df = materialize(
        lookup_join(
            merges_df, contracted_labels_df, ["merged_into"], nulls_match=False
        ).select("node", F.coalesce("label", "merged_into").alias("label"))
    )
    min_nodes_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    components_df = lookup_join(
        labels_df, min_nodes_df, ["label"], nulls_match=False
    ).select("node", "component")
    return materialize(
        components_df.union(_label_components_per_scope(small_scope_edges))
    )


def _choose_merge_targets(edges: DataFrame, depth: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(depth), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("choice")
        )
        .groupBy("node")
        .agg(F.min_by("choice", hash_node("choice")).alias("merged_into"))
    )


def _contract_edges(edges: DataFrame, merges_df: DataFrame) -> DataFrame:
    can_broadcast = fits_broadcast(merges_df)
    for endpoint in ("a", "b"):
        targets_df = merges_df.selectExpr(
            f"node AS {endpoint}", f"merged_into AS new_{endpoint}"
        )
        edges = lookup_join(
            edges, targets_df, [endpoint], nulls_match=False, fits=can_broadcast
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr("scope", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _label_components_per_scope(edges: DataFrame) -> DataFrame:
    return edges.groupBy("scope").applyInArrow(_label_nodes, LABELS_SCHEMA)


@task_code
def _label_nodes(edges: pa.Table) -> pa.Table:
    """Run vectorized union-find: link larger roots to smaller ones, then compress paths."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    a, b = np.split(indexes, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
