import random
from functools import partial

import numpy as np
import pytest

from tallyhouse.llm import set_links
from tallyhouse.llm.set_links import (
    MEMBER_COLUMNS,
    by_rare_shingles,
    find_verified_links,
    build_spanning_links,
)
from tallyhouse.sources.workspace import create_local_table


@pytest.fixture(autouse=True)
def blocks_of_twenty(monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 20 * (set_links.MEMBER_WEIGHT + 100))


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of members passed to each ``_link_tiles`` call."""
    counts = []
    original_link_tiles = set_links._link_tiles

    def link_tiles_spy(members_df, min_percent):
        counts.append(members_df.count())
        return original_link_tiles(members_df, min_percent)

    monkeypatch.setattr(set_links, "_link_tiles", link_tiles_spy)
    return counts


def make_similar_sets(start, count):
    """Return ``count`` random 98-element subsets of the 100 integers beginning at ``start``."""
    rng = random.Random(start)
    return [set(rng.sample(range(start, start + 100), 98)) for _ in range(count)]


def assert_connected_like_all_pairs(spark, sets, regroupings=()):
    """Assert that verified links yield the same connected components as an all-pairs comparison.

    The sets form one candidate group, in descending order of centrality. Return the component count.
    """
    rows = [
        (0, i, i, -i, sorted(shingles), len(shingles))
        for i, shingles in enumerate(sets)
    ]
    schema = dict.fromkeys(MEMBER_COLUMNS, "bigint") | {"shingles": "array<bigint>"}
    linked = np.zeros((len(sets), len(sets)), bool)
    for a, b in find_verified_links(
        create_local_table(spark, rows, schema), 80, regroupings
    ).collect():
        linked[a, b] = linked[b, a] = True
    similar = np.array(
        [[100 * len(x & y) >= 80 * len(x | y) for x in sets] for y in sets]
    )
    actual, expected = (
        build_spanning_links(np.arange(len(sets)), x) for x in (linked, similar)
    )
    assert actual.tolist() == expected.tolist()
    return len(sets) - expected.shape[1]


def test_dense_clusters_in_one_candidate_group_skip_tiled_comparison(spark, tiled):
    assert (
        assert_connected_like_all_pairs(
            spark, make_similar_sets(0, 150) + make_similar_sets(20, 150)
        )
        == 2
    )
    assert sum(tiled) == 0


def test_link_at_exact_similarity_threshold_connects_clusters(spark):
    # The two clusters are connected only through the 80- and 64-element sets.
    bridge = [set(range(size)) for size in (100, 80, 64)]
    second_cluster = [set(range(60)) - {n} for n in range(60)]
    chain = [set(range(start, start + 100)) for start in range(1000, 2000, 11)]
    assert (
        assert_connected_like_all_pairs(
            spark, bridge + make_similar_sets(0, 60) + second_cluster + chain
        )
        == 2
    )


def test_pairs_sharing_a_template_use_at_most_one_tile_each(spark, tiled):
    # Each pair shares exactly 80 of 100 shingles; only one shared shingle is outside the template.
    template = set(range(79))
    sets = [template | set(range(-400, 0))]
    for base in range(100, 30_100, 100):
        sets += [
            template | {base, *range(start, start + 10)}
            for start in (base + 10, base + 20)
        ]
    regroupings = [partial(by_rare_shingles, min_percent=80)]
    assert assert_connected_like_all_pairs(spark, sets, regroupings) == 301
    assert sum(tiled) <= len(sets)
