"""Deduplicate passages across documents using Aho-Corasick automata.

1. *Find candidates.* Fingerprint every sliding window of words. A window is repeated if its
   fingerprint also occurs in a document with a smaller id, called its ``witness``.
2. *Extract phrases.* A run of repeated windows is a passage, covered by a few window-length
   phrases. These are extracted from the witnesses, so only text that occurs earlier is removed.
3. *Match and remove.* Hash-partition the documents into shards. Each shard compiles its documents'
   phrases into an automaton, scans every full text with it, and removes the matches.

Phrases are shuffled to the shards that need them, so each text is scanned by one shard's automaton
regardless of the shard count, and even a passage shared by a third of the corpus is not a hot key.
"""

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.arrays import to_list_array, mix64, concat_ranges, run_start_mask
from tallyhouse.llm.texts import (
    TextBatch,
    WordSpans,
    iter_chunks,
    select_id_and_text,
    hash_windows,
)
from tallyhouse.operators.lookup import prefilter_by_keys
from tallyhouse.schema import to_struct_type
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize, materialize_result

# Target bytes of input text per fingerprint bucket and per shard.
BUCKET_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
# Phrases beyond this size go into another automaton. Each uses about 80 bytes per character.
AUTOMATON_BYTES = 1 << 20

BUCKETED_WINDOWS_SCHEMA = (
    "bucket bigint, fingerprint array<bigint>, doc_id array<bigint>, start array<int>"
)
REPEATED_WINDOWS_SCHEMA = "doc_id bigint, start int, witness bigint, witness_start int"
PHRASES_SCHEMA = "witness bigint, witness_start int, phrase binary"
RESULT_SCHEMA = {
    "doc_id": "bigint",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start: bigint, end: bigint>>",
    "kept_text": "string",
}


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    For each row of the materialized table ``docs``, returns ``doc_id``, ``n_words``, ``n_removed``,
    the ``removed`` word ranges (zero-based, end-exclusive), and ``kept_text``: the remaining words
    joined by single spaces. Windows are matched against the original input, without truncation.

    Null text is treated as empty. Repeats within one text, or between rows with the same id, do not
    count. Rows with a null id neither lose words nor cause removals elsewhere. Other columns are
    ignored, and empty input gives an empty result. A 64-bit fingerprint collision may leave a
    duplicate in place, but never causes an incorrect removal.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // BUCKET_BYTES + 1, get_shuffle_partitions(spark))
    num_shards = max(total_bytes // SHARD_BYTES + 1, get_shuffle_partitions(spark))

    def build_phrases() -> DataFrame:
        texts_with_id = texts.where("doc_id IS NOT NULL")
        repeated_windows = materialize(
            _find_repeated_windows(texts_with_id, window_words, num_buckets)
        )
        phrase_refs = _select_covering_windows(
            repeated_windows, texts_with_id, window_words
        ).select(_shard_id(F.col("doc_id"), num_shards), "witness", "witness_start")
        return _extract_phrases(
            materialize(phrase_refs.distinct()), texts_with_id, window_words
        )

    schema = to_struct_type(RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_shard(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_remove_phrases(shard, phrases), arrow_schema)

    sharded_texts = texts.select(
        "*", _shard_id(F.coalesce("doc_id", F.xxhash64("text")), num_shards)
    )
    phrases_by_shard = materialize_result(spark, build_phrases).groupBy("shard")
    return (
        sharded_texts.groupBy("shard")
        .cogroup(phrases_by_shard)
        .applyInArrow(deduplicate_shard, schema)
    )


def _shard_id(doc_id: Column, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(num_shards)).alias("shard")


def _find_repeated_windows(
    texts: DataFrame, window_words: int, buckets: int
) -> DataFrame:
    """Return each window whose fingerprint occurs in an earlier document, with one occurrence."""

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield _bucket_windows(batch[chunk], window_words, buckets)

    def find_repeats(bucket: pa.Table) -> pa.Table:
        fingerprint, doc_id, start = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("fingerprint", "doc_id", "start")
        )
        repeat_idx, witness_idx = _match_first_occurrences(fingerprint, doc_id)
        columns = [
            doc_id[repeat_idx],
            start[repeat_idx],
            doc_id[witness_idx],
            start[witness_idx],
        ]
        return pa.table(columns, ["doc_id", "start", "witness", "witness_start"])

    return (
        texts.mapInArrow(bucket_batches, BUCKETED_WINDOWS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_repeats, REPEATED_WINDOWS_SCHEMA)
    )


def _bucket_windows(
    batch: pa.RecordBatch, window_words: int, buckets: int
) -> pa.RecordBatch:
    """Fingerprint a batch's windows and return one row of arrays per hash bucket."""
    words = WordSpans(TextBatch(batch["text"]))
    window_starts, window_counts = words.window_starts(window_words)
    fingerprint = hash_windows(words.hashes(), window_words)[window_starts]
    doc_id = np.repeat(batch["doc_id"].to_numpy(), window_counts)
    start = concat_ranges(0, window_counts).astype(np.int32)

    # To avoid skew, salt windows that have a witness in this batch by doc_id, and copy the witness
    # to the salted key. Only one document per batch then sends a frequent window to its own bucket.
    repeat_idx, witness_idx = _match_first_occurrences(fingerprint, doc_id)
    fingerprint[repeat_idx] = mix64(
        fingerprint[repeat_idx] + doc_id[repeat_idx].view(np.uint64)
    )
    fingerprint = np.concatenate([fingerprint, fingerprint[repeat_idx]])
    doc_id, start = (
        np.concatenate([values, values[witness_idx]]) for values in (doc_id, start)
    )

    sorted_keys = np.sort(
        (fingerprint % buckets).view(np.int64) << 32 | np.arange(len(fingerprint))
    )
    bucket = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    bucket_starts = np.flatnonzero(run_start_mask(bucket))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket[bucket_starts],
            "fingerprint": to_list_array(offsets, fingerprint[order].view(np.int64)),
            "doc_id": to_list_array(offsets, doc_id[order]),
            "start": to_list_array(offsets, start[order]),
        }
    )


def _match_first_occurrences(
    fingerprint: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated windows and, for each, of a match with the smallest id."""
    order = np.argsort(fingerprint)
    is_first = run_start_mask(fingerprint[order])
    is_shared = ~is_first
    is_shared[:-1] |= is_shared[1:]
    order = order[is_shared]
    is_first = is_first[is_shared]

    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    is_repeat = (
        doc_id[order] > np.minimum.reduceat(doc_id[order], group_starts)[group_ids]
    )
    witness_idx = np.minimum.reduceat(
        np.where(is_repeat, len(doc_id), order), group_starts
    )
    return order[is_repeat], witness_idx[group_ids[is_repeat]]


def _select_covering_windows(
    repeated_windows: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Select each passage's first and last windows, and every ``window_words``-th one in between.

    Passages from rows with the same id cannot be distinguished, so all their windows are kept.
    """
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    start = F.col("start")
    is_interior = F.lead(start).over(window_spec) - F.lag(start).over(window_spec) == 2
    flagged = repeated_windows.withColumn(
        "needed", ~is_interior.eqNullSafe(True) | (start % window_words == 0)
    )
    return flagged.join(duplicate_ids, "doc_id", "left").where("needed OR count > 1")


def _extract_phrases(
    phrase_refs: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Return ``shard``, ``witness`` and ``phrase``, extracting each referenced window only once."""

    def slice_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in iter_chunks(full_batch["text"])
        ):
            starts = batch["starts"]
            phrases = [
                (
                    b" ".join(words[start : start + window_words])
                    if start + window_words <= len(words)
                    else None
                )
                for words, doc_starts in zip(
                    _split_words(batch["text"]), starts.to_pylist()
                )
                for start in doc_starts
            ]
            witness = np.repeat(
                batch["witness"].to_numpy(), pc.list_value_length(starts)
            )
            columns = [witness, starts.flatten(), pa.array(phrases, pa.binary())]
            yield pa.record_batch(columns, ["witness", "witness_start", "phrase"])

    starts_agg = F.collect_set("witness_start").alias("starts")
    starts = materialize(phrase_refs.groupBy("witness").agg(starts_agg))
    witness_texts = prefilter_by_keys(
        texts.withColumnRenamed("doc_id", "witness"), starts, ["witness"]
    )
    phrases = (
        witness_texts.join(starts, "witness")
        .mapInArrow(slice_phrases, PHRASES_SCHEMA)
        .dropna()
    )
    return phrase_refs.join(phrases, ["witness", "witness_start"]).select(
        "shard", "witness", "phrase"
    )


def _remove_phrases(shard: pa.Table, phrases: pa.Table) -> list[dict]:
    """Scan a shard's texts for its phrases and remove matches that have an earlier witness.

    Texts and phrases are normalized to one space around each word and one character per UTF-8 byte.
    """
    doc_ids = shard["doc_id"].to_pylist()
    texts = [
        b" ".join([b"", *words, b""]).decode("latin-1")
        for words in _split_words(shard["text"])
    ]
    spans_by_doc = [[] for _ in doc_ids]
    phrases = phrases.group_by("phrase", use_threads=False).aggregate(
        [("witness", "min")]
    )
    for chunk in (
        iter_chunks(phrases["phrase"], AUTOMATON_BYTES) if len(phrases) else ()
    ):
        automaton = ahocorasick.Automaton()
        chunk_phrases = phrases[chunk].to_pydict()
        for phrase, witness in zip(
            chunk_phrases["phrase"], chunk_phrases["witness_min"]
        ):
            automaton.add_word(
                f" {phrase.decode('latin-1')} ", (len(phrase) + 1, witness)
            )
        automaton.make_automaton()
        for doc_id, text, spans in zip(doc_ids, texts, spans_by_doc):
            for end, (length, witness) in automaton.iter(text):
                if doc_id is not None and witness < doc_id:
                    spans.append((end - length, end))
    return [
        {"doc_id": doc_id, **_remove_spans(*args)}
        for doc_id, *args in zip(doc_ids, texts, spans_by_doc)
    ]


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> dict:
    """Remove ``spans`` and return the result fields. Each span starts and ends at a space."""
    boundaries = [0]
    for start, end in sorted(spans):
        if len(boundaries) > 1 and start <= boundaries[-1]:
            boundaries[-1] = end
        else:
            boundaries += [start, end]
    segments = [
        text[start:end] for start, end in pairwise([*boundaries, len(text) - 1])
    ]
    word_offsets = np.cumsum([segment.count(" ") for segment in segments]).tolist()
    removed = list(zip(word_offsets[::2], word_offsets[1::2]))
    return {
        "n_words": word_offsets[-1],
        "n_removed": sum(end - start for start, end in removed),
        "removed": removed,
        "kept_text": "".join(segments[::2])[1:].encode("latin-1"),
    }


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.split() for text in texts.cast(pa.large_binary()).to_pylist())
