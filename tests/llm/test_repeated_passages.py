import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import repeated_passages as module
from tallyhouse.llm.queries import passage_removals
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.plain_sql import get_equivalent_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sliding_windows,
    words,
)
from tests.support import assert_same_rows, to_multiset, run_sql


def assert_equals_brute_force(spark, doc_ids, texts, window_size):
    min_doc_ids = {}
    for doc_id, text in zip(doc_ids, texts):
        for window in (
            sliding_windows(words(text), window_size) if doc_id is not None else ()
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, doc_words in zip(doc_ids, map(words, texts)):
        removed_positions = {
            start + offset
            for start, window in enumerate(sliding_windows(doc_words, window_size))
            if doc_id is not None and min_doc_ids[window] < doc_id
            for offset in range(window_size)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        )
        expected[doc_id, len(doc_words), len(removed_positions), kept_text] += 1
    cleaned_df = remove_repeated_passages(documents(spark, texts, doc_ids), window_size)
    assert (
        to_multiset(cleaned_df, "doc_id", "n_words", "n_removed", "kept_text")
        == expected
    )


def test_passage_removals_matches_equivalent_sql(spark, odd_data):
    expected = run_sql(odd_data, get_equivalent_sql(passage_removals))
    assert_same_rows(passage_removals(spark, odd_data), expected)


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_prose(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        f"{passage} {passage}",
        passage,
        "short",
        passage,
    ]
    texts += [passage.replace(" ", "\n\t"), passage.upper()]
    assert_equals_brute_force(
        spark, [*range(18), None, 20, 20, 20, None, 21, 22], texts, 13
    )


def test_detects_overlapping_passages_across_multiple_automata(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(module, "AUTOMATON_BYTES", 100)
    rng = random.Random(0)
    vocabulary = ["a", "ab", "b", "é"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(80)]
    assert_equals_brute_force(spark, rng.choices(range(-100, 100), k=80), texts, 5)


def test_removed_spans_use_word_offsets(spark):
    docs_df = documents(spark, ["a b c d", "x a b c d y b c d"])
    second_doc = remove_repeated_passages(docs_df, 3).filter("doc_id = 1").first()
    assert [tuple(span) for span in second_doc.removed] == [(1, 5), (6, 9)]


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    batch = pa.record_batch({"doc_id": range(1000), "text": ["a b c"] * 1000})
    bucket_sizes = pc.list_value_length(
        module._bucket_windows(batch, 3, buckets=20)["doc_id"]
    ).to_numpy()
    assert bucket_sizes.max() < 2 * bucket_sizes.mean() and len(bucket_sizes) == 20


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
