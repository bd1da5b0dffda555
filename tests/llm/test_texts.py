import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import held_out, sample_labelled_docs
from tallyhouse.llm.texts import TextBatch, WordSpans, iter_chunks, map_texts
from tests.llm.support import documents, make_label_table, words
from tests.support import to_multiset

texts = st.lists(st.text(" \t\n\v\f\r\x00\x1c\u00a0abé😀", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    spans = WordSpans(TextBatch(pa.array(["cut off", *batch], pa.string())[1:]))
    expected = [word for text in batch for word in words(text)]
    assert spans.counts.tolist() == [len(words(text)) for text in batch]
    hashes = spans.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(WordSpans(TextBatch(pa.array(variants))).hashes())) == 100


def test_chunks_cover_all_strings_without_splitting_them():
    strings = pa.array(["abc", "", "x" * 50, "de", "f"])
    chunks = [
        strings[chunk_slice].to_pylist() for chunk_slice in iter_chunks(strings, 4)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == strings.to_pylist()


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    identity_col = map_texts(
        lambda batch: pa.array(batch.strings.to_pylist()), "string", "text"
    )
    assert invalid_df.select(identity_col).first()[0] == "a\ufffdb"


def test_holdout_selects_one_fifth_of_ids_by_hash(spark):
    doc_ids = [*range(-5, 50), None]
    expected = [
        (n, n is not None and zlib.crc32(str(n).encode()) % 5 == 0) for n in doc_ids
    ]
    assert set(
        to_multiset(documents(spark, [""] * 56, doc_ids).select("doc_id", held_out()))
    ) == set(expected)


def test_labelled_sample_is_capped_and_ignores_invalid_rows(spark):
    docs_df = documents(spark, list("abcdefgh"), [1, 1, 2, 3, 4, 5, None, 6])
    labels = [(1, 1), (1, 0), (2, 0), (3, 0), (4, 0), (5, None), (None, 1), (99, 1)]
    sample = sample_labelled_docs(
        docs_df, make_label_table(spark, labels), per_class=2
    ).collect()
    assert [(row.doc_id, row.text) for row in sample if row.label] == [(1, "a")]
    assert len(sample) == 3
