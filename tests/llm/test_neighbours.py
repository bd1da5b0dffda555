from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import neighbours as module
from tallyhouse.llm.cross_polytope import CrossPolytopes, rotate
from tallyhouse.llm.neighbours import SearchConfig, find_nearest_neighbours
from tallyhouse.llm.queries import embedding_neighbours
from tallyhouse.sources.workspace import create_local_table
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, get_dataset_dir


def make_vector_table(spark, rows):
    schema = {"vec_id": "bigint", "embedding": "array<double>"}
    return with_conflicting_columns(create_local_table(spark, rows, schema))


def compute_recall(results, vectors, k):
    """Verify scores and ranking, then return recall@k against a brute-force search."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        actual_ids = [row.vec_id for row in query_rows]
        assert query_id not in actual_ids and [
            row.score for row in query_rows
        ] == pytest.approx(scores[actual_ids], 1e-12)
        hits += len(set(actual_ids) & set(expected_ids))
    return hits / len(results)


def test_pseudo_rotation_is_orthogonal():
    signs = CrossPolytopes.draw(16, 1, 1, seed=0).signs[0, 0]
    rotation = rotate(np.eye(16, dtype=np.float32), signs)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-5)


def test_probes_start_at_query_cell_and_can_cover_all_cells():
    index = CrossPolytopes.draw(5, tables=2, min_cells=90, seed=0)
    vectors = np.random.default_rng(0).normal(size=(10, 5))
    probes = index.probes(vectors, index.cells_per_table)
    assert (probes[:, :, :1] == index.probes(3 * vectors, 1)).all()
    assert sorted(probes[0].ravel()) == list(range(2 * index.cells_per_table))


def test_query_recall_is_at_least_90_percent(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    rows = sorted(
        read_sample_rows(dataset_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(embedding_neighbours(spark, dataset_dir).collect(), vectors, 20)
        >= 0.9
    )


def test_maintains_recall_with_varying_norms_and_skewed_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_ROWS", 8)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 6)) * rng.lognormal(size=(900, 1))
    vectors[::3] = 20 * vectors[0]
    vectors_df = make_vector_table(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(neighbours=5, tables=3, cell_rows=16)
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    ).collect()
    assert compute_recall(results, vectors, 5) >= 0.9


def test_batching_hash_tables_does_not_change_results(spark, monkeypatch):
    # Small integer components make many scores tie with the pruning threshold.
    vectors = np.random.default_rng(0).integers(-2, 3, size=(600, 8)).astype(float)
    vectors_df = make_vector_table(spark, list(enumerate(vectors.tolist())))
    config = SearchConfig(neighbours=5, tables=3, cell_rows=16)

    def run_search(tables_per_batch):
        monkeypatch.setattr(module, "TABLES_PER_TURN", tables_per_batch)
        return to_multiset(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 5 = 0"), config
            )
        )

    assert run_search(1) == run_search(3)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
    ]
    vectors_df = make_vector_table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert to_multiset(result_df) == Counter(
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    )


def test_empty_or_single_vector_input_returns_no_rows(spark):
    empty_df = make_vector_table(spark, [])
    single_df = make_vector_table(spark, [(0, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, empty_df).count()
        == find_nearest_neighbours(single_df, single_df).count()
        == 0
    )
