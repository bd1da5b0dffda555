"""Exact Jaccard similarity links between a family's shingle sets, without listing all pairs.

A family is a group of candidate near-duplicate documents. Each task receives a tile of at most two
blocks of members, computes their intersection sizes with a matrix product, and emits only a
spanning forest. A small family fits in one tile. A large one is first pruned by three exact rules:

- Members similar to the pivot (the family's most central member) form the core. They are already
  connected, so they are not compared with each other.
- Members with too many shingles unique to them cannot reach the similarity threshold.
- By the triangle inequality for Jaccard distance, two members can be similar only if their
  distances to the pivot are close. This excludes members deep inside the core or far outside it.

Only the remaining non-core members (the rim) are compared with the core, in tiles. If the core is a
large enough share of the family, the rim is pruned again as a family of its own. A large rim with
no such core (flagged ``sprawls``), e.g. many small clusters sharing a template or a long chain of
revisions, is regrouped into smaller families. Any other rim is compared with itself in tiles.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import segment_ids, run_start_mask
from tallyhouse.llm.star_components import find_connected_components
from tallyhouse.operators.bags import union_all
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize, materialize_result

Regrouping = Callable[[DataFrame], DataFrame]

# Approximate shingles per block. Each member adds a fixed overhead, which caps members per block.
BLOCK_WEIGHT = 1_000_000
MEMBER_WEIGHT = 2_000
# Minimum core share of a family for its rim to be pruned again, so passes shrink geometrically.
MIN_CORE_SHARE = 0.05
# A rim self-join replicates each member once per block. Rims with more blocks may be regrouped.
SPRAWL_BLOCKS = 16
DISTANCE_ROUNDING = 1e-9
MAX_MATRIX_CELLS = 1 << 22
MEMBER_COLUMNS = ("family", "doc_id", "member", "centrality", "shingles", "size")
LINKS_SCHEMA = "a bigint, b bigint"


def find_verified_links(
    members: DataFrame, min_percent: int, regroupings: Sequence[Regrouping] = ()
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as the similarity graph.

    ``members`` is a materialized table with columns ``family``, ``doc_id``, ``member`` (a hash that
    identifies the row), ``centrality``, ``shingles`` and ``size`` (the shingle count). Each function
    in ``regroupings`` reassigns such rows to new families without separating similar members. They
    are applied in order, each to the rims still flagged ``sprawls`` after the previous one.
    """
    link_dfs = []
    while True:
        large_families_df = materialize(_find_large_families(members))
        small_family_members_df = lookup_join(
            members, large_families_df, ["family"], "anti", nulls_match=False
        )
        link_dfs.append(
            _link_tiles(
                small_family_members_df.withColumn("tile", F.lit(0)), min_percent
            )
        )
        if large_families_df.isEmpty():
            return union_all(link_dfs)

        large_family_members_df = lookup_join(
            members, large_families_df, ["family"], "inner", nulls_match=False
        )
        pruned_df = materialize(
            _mark_core(
                _prune_unmatchable_members(large_family_members_df, min_percent),
                min_percent,
            )
        )
        family_stats_df = materialize(
            _summarize_families(pruned_df, can_regroup=bool(regroupings))
        )
        enriched_df = lookup_join(
            pruned_df, family_stats_df, ["family"], nulls_match=False
        )
        link_dfs.append(
            pruned_df.filter("is_core").selectExpr("doc_id AS a", "pivot_id AS b")
        )
        link_dfs.append(
            _link_tiles(
                _replicate_to_tiles(
                    _filter_boundary_candidates(enriched_df, min_percent)
                ),
                min_percent,
            )
        )
        needs_regrouping, needs_pruning = family_stats_df.agg(
            F.max("sprawls"), F.max("thin_again")
        ).first()
        if needs_regrouping:
            regroup, *remaining_regroupings = regroupings
            rims_df = enriched_df.filter("sprawls AND NOT is_core").select(
                *MEMBER_COLUMNS
            )
            link_dfs.append(
                find_verified_links(
                    materialize(regroup(rims_df)), min_percent, remaining_regroupings
                )
            )
        if not needs_pruning:
            return union_all(link_dfs)
        members = materialize(
            enriched_df.filter("thin_again AND NOT is_core").select(*MEMBER_COLUMNS)
        )


def by_rare_shingles(members: DataFrame, min_percent: int) -> DataFrame:
    """Split families into components connected by rare shingles, using positional filtering.

    Shingles are ranked by descending frequency in the family. The overlap of two sets cannot exceed
    the rank, in either set, of their last shared shingle. A shingle thus links them only if it comes
    late in both, which separates sets that share only a template but never separates similar sets.
    """

    def passes_positional_filter(other_size_col: str) -> Column:
        return F.expr(
            f"100 * place >= {min_percent} * (size + {other_size_col} - place)"
        )

    def compute_components() -> DataFrame:
        join_keys = ["family", "shingle"]
        exploded_df = members.select(
            "family", "member", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles_df = materialize(
            exploded_df.groupBy(*join_keys).count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("member").orderBy(
            F.desc("count"), "shingle"
        )
        rare_shingles_df = materialize(
            lookup_join(
                exploded_df, shared_shingles_df, join_keys, "inner", nulls_match=False
            )
            .withColumn("place", F.row_number().over(frequency_window).cast("bigint"))
            .filter(passes_positional_filter("place"))
            .select(*join_keys, F.col("member").alias("a"), "size", "place")
        )
        # In the smaller set of a similar pair, the shingle also passes for a set of equal size.
        smaller_sets = rare_shingles_df.filter(
            passes_positional_filter("size")
        ).groupBy(*join_keys)
        representatives_df = materialize(
            smaller_sets.agg(F.min("a").alias("b"), F.min("size").alias("least_size"))
        )
        candidates_df = lookup_join(
            rare_shingles_df, representatives_df, join_keys, "inner", nulls_match=False
        )
        links_df = candidates_df.filter(passes_positional_filter("least_size"))
        return find_connected_components(links_df).withColumnRenamed("node", "member")

    roots_df = materialize_result(members.sparkSession, compute_components)
    joined_df = lookup_join(members, roots_df, ["member"], nulls_match=False)
    return joined_df.withColumn("family", F.coalesce("root", "member")).drop("root")


def build_spanning_links(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return a two-row array of non-root IDs and their roots, the minimum ID of each component."""
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids).tolist():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier] = False
            roots[frontier] = ids[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.stack([ids, roots])[:, ids != roots]


def _member_weight() -> Column:
    return F.col("size") + MEMBER_WEIGHT


def _find_large_families(members: DataFrame) -> DataFrame:
    families_df = members.groupBy("family").agg(
        F.sum(_member_weight()).alias("weight"),
        F.max(F.struct("centrality", "member"))["member"].alias("pivot"),
        F.min("size").alias("least_size"),
    )
    return families_df.filter(F.col("weight") > BLOCK_WEIGHT)


def _prune_unmatchable_members(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep the pivot and the members whose Jaccard similarity upper bound meets the threshold."""
    unique_counts_df = materialize(
        members.select("family", "member", F.explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.count("*").alias("holders"), F.min("member").alias("member"))
        .filter("holders = 1")
        .groupBy("member")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    min_union = F.col("size") + F.greatest(F.col("least_size") - max_overlap, F.lit(0))
    joined_df = lookup_join(members, unique_counts_df, ["member"], nulls_match=False)
    may_be_similar = 100 * max_overlap >= min_percent * min_union
    return joined_df.filter(may_be_similar | (F.col("member") == F.col("pivot")))


def _mark_core(members: DataFrame, min_percent: int) -> DataFrame:
    pivots_df = members.filter("member = pivot").selectExpr(
        "family",
        "doc_id AS pivot_id",
        "shingles AS pivot_shingles",
        "size AS pivot_size",
    )
    overlap = F.array_size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "bigint"
    )
    with_pivot_df = lookup_join(
        members, materialize(pivots_df), ["family"], nulls_match=False
    )
    return with_pivot_df.withColumn("shared", overlap).selectExpr(
        *MEMBER_COLUMNS,
        "pivot_id",
        f"100 * shared >= {min_percent} * (size + pivot_size - shared) AS is_core",
        "1 - shared / (size + pivot_size - shared) AS distance",
    )


def _summarize_families(members: DataFrame, can_regroup: bool) -> DataFrame:
    """Compute each family's core and rim distance bounds, and flag rims to prune or regroup."""
    core_weight, rim_weight = (
        F.sum(_member_weight() * F.expr(f"int({predicate})"))
        for predicate in ("is_core", "NOT is_core")
    )
    has_large_core = core_weight >= MIN_CORE_SHARE * (core_weight + rim_weight)
    return members.groupBy("family").agg(
        F.expr("max(distance) FILTER (WHERE is_core) AS core_end"),
        F.expr("min(distance) FILTER (WHERE NOT is_core) AS rim_start"),
        ((rim_weight > BLOCK_WEIGHT) & has_large_core).alias("thin_again"),
        (
            (rim_weight > SPRAWL_BLOCKS * BLOCK_WEIGHT)
            & ~has_large_core
            & F.lit(can_regroup)
        ).alias("sprawls"),
    )


def _filter_boundary_candidates(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep candidates for a core-to-rim link, plus the entire rim if it gets no further pass."""
    rim_gap_sql = "IF(thin_again OR sprawls, distance - core_end, 0)"
    distance_gap = F.expr(f"IF(is_core, rim_start - distance, {rim_gap_sql})")
    return members.filter(distance_gap <= 1 - min_percent / 100 + DISTANCE_ROUNDING)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that contains its block. Core block IDs are negative."""
    block_counts_df = members.groupBy("family").agg(
        *(
            F.ceil(
                F.sum(F.when(predicate, _member_weight()).otherwise(0)) / BLOCK_WEIGHT
            ).alias(name)
            for name, predicate in (
                ("core_blocks", F.col("is_core")),
                ("rim_blocks", ~F.col("is_core")),
            )
        )
    )
    own_block_sql = (
        "IF(is_core, -1 - pmod(member, core_blocks), pmod(member, rim_blocks))"
    )
    last_block_sql = "IF((thin_again OR sprawls) AND NOT is_core, -1, rim_blocks - 1)"
    other_blocks_sql = (
        f"explode(sequence(IF(is_core, 0, -core_blocks), {last_block_sql}))"
    )
    return (
        lookup_join(
            members,
            materialize(block_counts_df.filter("rim_blocks > 0")),
            ["family"],
            "inner",
        )
        .selectExpr("*", f"{own_block_sql} AS own", f"{other_blocks_sql} AS other")
        .withColumn(
            "tile", F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
        )
    )


def _link_tiles(members: DataFrame, min_percent: int) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy()
        overlaps = _count_shared_shingles(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes
        )
        is_similar = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
        return pa.table(
            list(build_spanning_links(tile["doc_id"].to_numpy(), is_similar)),
            ["a", "b"],
        )

    tiles = members.select("family", "tile", "doc_id", "size", "shingles").groupBy(
        "family", "tile"
    )
    return tiles.applyInArrow(link_tile, LINKS_SCHEMA)


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = segment_ids(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)))
    num_columns = is_run_start[is_shared].sum()
    chunk_width = max(MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
