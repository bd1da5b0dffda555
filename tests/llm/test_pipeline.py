from collections import Counter
from itertools import pairwise

import corpus_pipeline
from tallyhouse.llm.corpus import DOCUMENT_COLUMNS
from tallyhouse.llm.tokens import tokenize_to_pieces
from tallyhouse.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, failing_once


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(docs_df.columns) == DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        results.append(docs_df.collect())
    return results


def test_each_stage_applies_its_transformation(spark, odd_data):
    quality = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(odd_data, "labels")
    }
    long_docs = [
        doc
        for doc in read_sample_rows(odd_data, "documents")
        if len(doc["text"] or "") > 2000
    ]
    good_texts, bad_texts = (
        [d["text"] for d in long_docs if quality.get(d["doc_id"]) == k] for k in (1, 0)
    )
    # This password is fake test data.
    text_with_secret = f"{good_texts[1]} password=made-up-1234 end."
    texts = [
        good_texts[0],
        f"{good_texts[0]} More.",
        text_with_secret,
        bad_texts[0],
        good_texts[2],
        good_texts[2],
        good_texts[3],
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [0, 1, 2, 3, 4, 4, None, *range(10, 19)]
    docs_df = documents(spark, texts, doc_ids, [None] * len(texts))
    results = collect_stage_results(spark, docs_df, odd_data)
    filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in rows) for rows in results[:4]
    )

    assert filtered >= Counter([0, 1, 2, 4, 4, None]) and 3 not in filtered
    assert deduplicated == redacted == filtered - Counter([1, 4])
    redacted_doc = next(row for row in results[2] if row.doc_id == 2)
    assert redacted_doc.text.endswith(
        " [REDACTED] end."
    ) and redacted_doc.n_chars == len(redacted_doc.text)
    assert set(mixed.values()) == {1, 2} and set(mixed) <= set(redacted)
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed


def test_all_stages_handle_empty_input(spark, small_data):
    assert collect_stage_results(spark, documents(spark, []), small_data) == [[]] * 5


def test_run_retains_only_result_and_ledger(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    assert corpus_pipeline.run(spark, small_data).filter("piece = 0").count() > 100
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*/*")) == [
        "ledger",
        "step",
    ]


def test_interrupted_build_resumes_and_writes_all_tokens(
    spark, small_data, tmp_path, capsys
):
    argv = ["--corpus", small_data, "--output", str(tmp_path)]
    with failing_once(corpus_pipeline, "mix_documents"):
        corpus_pipeline.main(argv)
    checkpoint_files = set(tmp_path.glob("secret_scan/*"))
    corpus_pipeline.main(argv)
    assert checkpoint_files and checkpoint_files == set(tmp_path.glob("secret_scan/*"))

    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert capsys.readouterr().out.splitlines()[-1] == f"sequences\t{len(sequences)}"
    assert max(len(row.ids) for row in sequences) <= 4 * 1024
    pieces = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 1024]))
    )
    mixed_df = spark.read.parquet(str(tmp_path / "source_mixing"))
    assert pieces == to_multiset(tokenize_to_pieces(mixed_df, 1024, 2), "doc_id", "ids")
