import random
import re
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates as module
from tallyhouse.llm import set_links
from tallyhouse.llm.minhash import SIGNATURE_DTYPE, MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.star_components import find_connected_components
from tallyhouse.plain_sql import get_equivalent_sql
from tallyhouse.sources.workspace import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sliding_windows,
    words,
)
from tests.support import assert_same_rows, to_multiset, components_of, run_sql


def shingle_set(text, width=5):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(tokens, width)) or ({tuple(tokens)} if tokens else set())


def brute_force_clusters(doc_ids, texts):
    rows = list(zip(doc_ids, map(shingle_set, texts)))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(rows, 2)
        if None not in (a, b) and x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = components_of(edges)
    return Counter(
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in rows
    )


def apply_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def test_query_matches_equivalent_sql(spark, odd_data):
    expected = run_sql(odd_data, get_equivalent_sql(near_duplicate_groups))
    assert_same_rows(near_duplicate_groups(spark, odd_data), expected)


def test_edge_cases_and_borderline_pairs_match_brute_force(spark):
    tokens = [f"w{n}" for n in range(104)]
    borderline = [" ".join(part) for part in (tokens, tokens[:84], tokens[21:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *borderline,
        "ONE",
        "École",
        "école",
        "one",
        "one",
        "la " * 9,
    ]
    doc_ids = [*range(len(texts) - 3), None, 3, 3]
    actual = to_multiset(near_duplicates(documents(spark, texts, doc_ids)))
    assert actual == brute_force_clusters(doc_ids, texts)
    assert (19, 80, 18, False) in actual and (20, 79, 20, True) in actual


def test_candidate_group_split_across_tasks_matches_brute_force(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(module, "MAX_BUCKET_MEMBERS", 4)
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 10 * set_links.MEMBER_WEIGHT)
    texts = [apply_edits(generate_prose(1, 150), n % 9, n) for n in range(70)]
    texts += [apply_edits(text, 2, 100 + n) for n, text in enumerate(texts[:40])]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    expected = brute_force_clusters(doc_ids, texts)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 60
    assert to_multiset(near_duplicates(documents(spark, texts, doc_ids))) == expected


def test_revision_chain_is_verified_per_bucket(spark, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 20 * set_links.MEMBER_WEIGHT)
    monkeypatch.setattr(set_links, "SPRAWL_BLOCKS", 2)
    monkeypatch.setattr(
        module, "_by_bucket", by_bucket_spy := Mock(wraps=module._by_bucket)
    )
    # An 11-word shift stays just above the similarity threshold; a 12-word shift falls just below.
    starts = accumulate([11, 11, 11, 12] * 20)
    texts = [" ".join(f"w{n}" for n in range(start, start + 104)) for start in starts]
    expected = brute_force_clusters(range(len(texts)), texts)
    assert sum(is_kept for *_, is_kept in expected) == 21
    assert to_multiset(near_duplicates(documents(spark, texts))) == expected
    assert by_bucket_spy.called


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first_text = generate_prose(1, 100)
    second_text = generate_prose(2, 100)
    texts = [
        first_text,
        apply_edits(first_text, 1, 0),
        second_text,
        second_text,
        None,
        None,
        first_text,
    ]
    docs_df = documents(spark, texts, [4, 2, 7, 7, 8, 9, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        (n, "clash") for n in (2, 7, 8, 9, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    texts = [generate_prose(1, 500), apply_edits(generate_prose(1, 500), 20, 0)]
    rows = (
        documents(spark, texts).select(MinHash().sketch("text")["signature"]).collect()
    )
    signature_x, signature_y = (np.frombuffer(row[0], SIGNATURE_DTYPE) for row in rows)
    x, y = map(shingle_set, texts)
    assert (signature_x == signature_y).mean() == pytest.approx(
        len(x & y) / len(x | y), abs=0.1
    )


def test_finds_connected_components_of_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2100)),
        (7000, 7000),
    ]
    edges_df = create_local_table(
        spark, [*edges, *edges, (None, 1)], {"a": "bigint", "b": "bigint"}
    )
    expected = Counter(
        pair for pair in components_of(edges).items() if pair[0] != pair[1]
    )
    assert to_multiset(find_connected_components(edges_df)) == expected
