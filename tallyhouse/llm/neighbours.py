"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Every vector is indexed in one cell of each hash table. A query probes its nearest cells, and the
candidates in them are scored exactly. The number of probes needed depends on the data, so it is
tuned: brute-force search provides ground truth for a bounded sample of queries, and the probe
count is raised until that sample reaches ``target_recall``.

Tables are probed in rounds, so that a shuffle holds only a few copies of the vectors. A query's
k-th best score is its threshold in the next round, and lower scores are pruned before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.cross_polytope import CrossPolytopes
from tallyhouse.operators.lookup import fits_broadcast, lookup_join
from tallyhouse.sources.tables import create_empty_table
from tallyhouse.sources.workspace import materialize, materialize_result

# Cells with more vectors or queries than this are split into tiles of about this many of each.
TILE_ROWS = 4096
TABLES_PER_TURN = 2
MAX_MATRIX_CELLS = 1 << 21
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings for finding the top ``neighbours`` vectors per query.

    The index has ``tables`` hash tables, whose cells hold at most ``cell_rows`` vectors on average.
    The probe count is tuned on ``sample_queries`` queries.
    """

    neighbours: int = 20
    tables: int = 8
    cell_rows: int = 1024
    target_recall: float = 0.96
    sample_queries: int = 256
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision. Ranks start at 1, and ties go to the smaller id. A query never
    matches its own id. Rows are dropped if their id or vector is null, or if the vector is zero or
    has a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids are merged,
    keeping the best score. The result is empty if either input is empty.
    """
    return materialize_result(
        vectors.sparkSession, lambda: _search(vectors, queries, config)
    )


def _search(vectors: DataFrame, queries: DataFrame, config: SearchConfig) -> DataFrame:
    # Ties go to smaller ids, so only the first neighbours + 1 duplicates of a vector can rank.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = _filter_valid_vectors(vectors).withColumn("copy", duplicate_rank)
    rows = materialize(
        ranked.filter(F.col("copy") <= config.neighbours + 1).drop("copy")
    )
    queries = materialize(_filter_valid_vectors(queries))
    size_aggs = [F.count("*"), F.max(F.array_size("embedding"))]
    (num_rows, dimension), (num_queries, query_dimension) = (
        df.agg(*size_aggs).first() for df in (rows, queries)
    )
    if not num_rows or not num_queries:
        return create_empty_table(vectors.sparkSession, RESULT_SCHEMA)

    dimension = max(dimension, query_dimension)
    index = CrossPolytopes.draw(
        dimension, config.tables, num_rows // config.cell_rows, config.seed
    )
    num_probes = _tune_probe_count(rows, queries, index, config)
    indexed_rows = _with_cells(rows, index, 1)

    # Retry queries that have too few neighbours with more probes, up to a scan of all cells.
    results = create_empty_table(vectors.sparkSession, RESULT_SCHEMA)
    while True:
        matches = _probe_tables(
            indexed_rows, _with_cells(queries, index, num_probes), index, config
        )
        if num_probes >= index.cells_per_table:
            return results.union(matches)
        completed_ids = matches.filter(F.col("rank") == config.neighbours).select(
            "query_id"
        )
        queries = materialize(
            queries.join(completed_ids, F.col("vec_id") == F.col("query_id"), "anti")
        )
        if queries.isEmpty():
            return results.union(matches)
        results = results.union(matches.join(completed_ids, "query_id", "semi"))
        num_probes = min(4 * num_probes, index.cells_per_table)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.distinct()


def _tune_probe_count(
    rows: DataFrame, queries: DataFrame, index: CrossPolytopes, config: SearchConfig
) -> int:
    """Return the fewest probes per table that reach the target recall on a sample of queries."""
    shuffled = queries.orderBy(F.xxhash64("vec_id", "embedding"))
    sample = shuffled.limit(config.sample_queries).toArrow()
    dimension = index.dimension

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(
                sample, batch, dimension, config.neighbours
            ).to_batches()

    ground_truth = materialize(
        _rank_matches(
            rows.mapInArrow(search_brute_force, MATCHES_SCHEMA), config.neighbours
        )
    )
    # The broadcast holds at most sample_queries * neighbours rows.
    pairs = (
        rows.join(F.broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if len(pairs) < config.neighbours * len(pc.unique(sample["vec_id"])):
        return index.cells_per_table
    neighbour_cells = index.probes(_to_embedding_matrix(pairs, dimension), 1)
    pair_query_idx = pc.index_in(
        pairs["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    num_probes = 16
    while True:
        num_probes = min(4 * num_probes, index.cells_per_table)
        first_hit_counts = np.zeros(num_probes)
        for query_idx, vector in enumerate(_to_embedding_matrix(sample, dimension)):
            hits = (
                index.probes(vector[None], num_probes)
                == neighbour_cells[pair_query_idx == query_idx]
            ).any(axis=1)
            first_hit_counts += np.bincount(
                hits.argmax(axis=1)[hits.any(axis=1)], minlength=num_probes
            )
        meets_recall = np.cumsum(first_hit_counts) >= config.target_recall * len(pairs)
        if meets_recall[-1] or num_probes == index.cells_per_table:
            return min(num_probes, int((~meets_recall).sum()) + 1)


def _with_cells(rows: DataFrame, index: CrossPolytopes, num_probes: int) -> DataFrame:
    """Add a ``cells`` column with each row's ``num_probes`` nearest cells in every hash table."""
    chunk_size = max(MAX_MATRIX_CELLS // (2 * index.dimension * num_probes), 1)

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            cells = index.probes(
                _to_embedding_matrix(chunk, index.dimension), num_probes
            )
            offsets = np.arange(len(chunk) + 1) * cells[0].size
            yield chunk.append_column("cells", to_list_array(offsets, cells.ravel()))

    schema = rows.withColumn("cells", F.lit(None).cast("array<bigint>")).schema
    return materialize(rows.mapInArrow(add_cells, schema))


def _probe_tables(
    indexed_rows: DataFrame,
    indexed_queries: DataFrame,
    index: CrossPolytopes,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's nearest neighbours among the vectors that share a cell with it."""
    cell_entries = indexed_rows.selectExpr(
        "explode(cells) AS cell", "1 AS rows", "0 AS queries"
    ).union(indexed_queries.selectExpr("explode(cells)", "0", "1"))
    salt_aggs = (
        F.ceil(F.sum(side) / TILE_ROWS).alias(side) for side in ("rows", "queries")
    )
    salt_counts = materialize(
        cell_entries.groupBy("cell").agg(*salt_aggs).filter("rows > 0 AND queries > 0")
    )
    can_broadcast = fits_broadcast(salt_counts)

    def group_by_tile(
        df: DataFrame, round_idx: int, salt_col: str, replica_col: str
    ) -> GroupedData:
        exploded = df.withColumn("cell", F.explode("cells")).drop("cells")
        round_rows = exploded.filter(
            f"cell DIV {TABLES_PER_TURN * index.cells_per_table} = {round_idx}"
        )
        return (
            lookup_join(
                round_rows,
                salt_counts,
                ["cell"],
                "inner",
                nulls_match=False,
                fits=can_broadcast,
            )
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .groupBy("cell", "rows", "queries")
        )

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        min_scores = queries["floor"].to_numpy()
        return _find_top_matches(
            queries, rows, index.dimension, config.neighbours, min_scores
        )

    top_matches = create_empty_table(indexed_rows.sparkSession, RESULT_SCHEMA)
    round_queries = indexed_queries.withColumn("floor", F.lit(None).cast("double"))
    for round_idx in range(-(-config.tables // TABLES_PER_TURN)):
        if round_idx:
            kth_matches = top_matches.filter(F.col("rank") == config.neighbours)
            min_scores = kth_matches.selectExpr("query_id AS vec_id", "score AS floor")
            round_queries = lookup_join(
                indexed_queries, min_scores, ["vec_id"], nulls_match=False
            )
        query_tiles = group_by_tile(round_queries, round_idx, "queries", "rows")
        row_tiles = group_by_tile(indexed_rows, round_idx, "rows", "queries")
        matches = query_tiles.cogroup(row_tiles).applyInArrow(
            search_tile, MATCHES_SCHEMA
        )
        top_matches = materialize(
            _rank_matches(matches.union(top_matches.drop("rank")), config.neighbours)
        )
    return top_matches


def _rank_matches(matches: DataFrame, neighbours: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= neighbours)
    )


def _find_top_matches(
    queries: pa.Table,
    rows: pa.Table,
    dimension: int,
    neighbours: int,
    min_scores: ArrayLike = np.nan,
) -> pa.Table:
    """Return each query's top matches in ``rows``, with ties, down to its minimum score unless NaN.

    A matrix product selects the candidates. Its rounding depends on a vector's position, so they
    are rescored in a fixed summation order; identical vectors then tie exactly across tiles.
    """
    query_ids, row_ids = (table["vec_id"].to_numpy() for table in (queries, rows))
    query_matrix = _to_embedding_matrix(queries, dimension)
    row_matrix = _to_embedding_matrix(rows, dimension)
    min_scores = np.broadcast_to(min_scores, len(query_ids))
    matches = [(query_ids[:0], row_ids[:0], np.empty(0))]
    num_duplicate_ids = len(row_ids) - run_start_mask(np.sort(row_ids)).sum()
    k = min(neighbours + num_duplicate_ids, len(row_ids))
    tolerance = 4 * dimension * np.finfo(float).eps * np.abs(row_matrix).max(initial=0)
    chunk_size = max(MAX_MATRIX_CELLS // max(len(row_ids), 1), 1)
    for start in range(0, len(query_ids) if k else 0, chunk_size):
        chunk_ids = query_ids[start : start + chunk_size]
        chunk = query_matrix[start : start + chunk_size]
        ids_differ = chunk_ids[:, None] != row_ids
        scores = np.where(ids_differ, chunk @ row_matrix.T, -np.inf)
        thresholds = np.fmax(
            np.partition(scores, -k, axis=1)[:, -k],
            min_scores[start : start + chunk_size],
        )
        thresholds -= tolerance * np.abs(chunk).sum(axis=1)
        query_idx, row_idx = np.nonzero(ids_differ & ~(scores < thresholds[:, None]))
        exact_scores = np.zeros(len(query_idx))
        for query_component, row_component in zip(chunk.T.copy(), row_matrix.T.copy()):
            exact_scores += query_component[query_idx] * row_component[row_idx]
        matches.append((chunk_ids[query_idx], row_ids[row_idx], exact_scores))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Convert the embeddings to a zero-padded float64 matrix with one row per vector."""
    sizes = pc.list_value_length(rows["embedding"]).to_numpy()
    values = pc.list_flatten(rows["embedding"]).to_numpy().astype(float)
    if len(values) == len(sizes) * dimension:
        return values.reshape(len(sizes), dimension)
    matrix = np.zeros((len(sizes), dimension))
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = values
    return matrix
