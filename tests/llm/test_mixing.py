from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tallyhouse.llm.queries import MIXTURE, source_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import to_multiset


def compute_redistributed_targets(source_sizes):
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(source_names)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(plan_df, docs):
    rows = plan_df.collect()
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        source_sizes[source] += len(words(text))
    expected = Counter(
        (doc_id, len(words(text)), source_sizes[source])
        for doc_id, text, source in docs
    )
    assert Counter(row[:3] for row in rows) == expected
    for row in rows:
        rows_by_source[row.source].append(row)
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        deviation = abs(sum(row.taken for row in source_rows) - target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}


def test_source_mixture_meets_all_targets(spark, odd_data):
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_sample_rows(odd_data, "documents")
    ]
    assert_meets_targets(source_mixture(spark, odd_data), docs)


def test_meets_targets_with_edge_cases_and_skewed_source(spark, as_if_huge):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b",
        *(generate_prose(n, 300 + n) for n in range(200)),
    ]
    doc_ids = [None, *range(1, 9), 9, 9, *range(11, 211)]
    sources = [
        "empty",
        "empty",
        *(["hot", "Z", "hot", "é", None, "😀", "\uffff"] * 30)[:209],
    ]
    plan_df = plan_mixture(documents(spark, texts, doc_ids, sources), MIXTURE)
    assert_meets_targets(plan_df, list(zip(doc_ids, texts, sources)))


def test_mixed_rows_match_plan_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [generate_prose(n, 20) for n in range(90)], sources=["a", "b", None] * 30
    )
    config = MixtureConfig({"a": 5, None: 1}, scale=0.7)
    mixed_df = mix_documents(docs_df.repartition(5), config)
    planned_copies = {
        (row.doc_id,): row.copies for row in plan_mixture(docs_df, config).collect()
    }
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id") == +Counter(planned_copies)
    assert to_multiset(mixed_df, "source") == pytest.approx(
        {("a",): 52.5, (None,): 10.5}, abs=0.5
    )


def test_samples_documents_in_proportion_to_quality(spark):
    def measure(text):
        return F.struct(F.lit(1).alias("size"), text.cast("double").alias("quality"))

    docs_df = documents(spark, ["0.2", "0.8"] * 5000)
    sample_counts = to_multiset(
        mix_documents(docs_df, MixtureConfig([1], scale=0.05, measure=measure)), "text"
    )
    assert sample_counts.total() == 500 and sample_counts["0.8",] == pytest.approx(
        400, abs=30
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(documents(spark, []), MIXTURE).count() == 0
