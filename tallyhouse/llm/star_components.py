"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node. This is aggregated and joined back to the
edges, so no task holds a full adjacency list and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.sources.workspace import materialize


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's minimum node.

    Roots get no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_df = links_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges_df = materialize(oriented_df.filter("high > low").distinct())
    can_broadcast = fits_broadcast(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(
                materialize(_large_star(edges_df, can_broadcast)), can_broadcast
            )
        )
    return edges_df.selectExpr("high AS node", "low AS root")


def _large_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(
        edges_df, min_neighbours_df, ["low"], nulls_match=False, fits=can_broadcast
    )
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges_df,
        _find_min_neighbours(edges_df),
        ["high"],
        nulls_match=False,
        fits=can_broadcast,
    )
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_leaf AND n > 1").count() == 0
