"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    segment_bounds,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from tallyhouse.llm.texts import (
    TextBatch,
    iter_chunks,
    select_id_and_text,
    map_batches,
    release_memory,
    to_string_array,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

# The token cache resets after this much text. Until then, each distinct word is encoded once.
TOKEN_CACHE_BYTES = 32 << 20
# Limit the text per tokenizer call, because the library keeps a lot of metadata for every token.
ENCODE_CALL_BYTES = 4 << 10


def tokenize_to_pieces(
    docs: DataFrame,
    max_tokens: int,
    eos_token_id: int,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split into pieces of ``max_tokens``.

    Only a document's first piece may be shorter. Each output row has the ``doc_id``, the ``piece``
    index, the piece's ``start`` and ``length`` within the document, and its token ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only ``eos_token_id``. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.

    ``tokenizer_path`` points to a ``tokenizers`` library file and defaults to ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. The file is broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))
    wordwise = _is_plain_byte_level_bpe(json.loads(tokenizer_json.value))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cache = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json.value)
            cache = cache or _TokenCache(tokenizer)
            for chunk, ids in _encode_rows(tokenizer, batch, wordwise, cache):
                yield _split_into_pieces(chunk["doc_id"], ids, max_tokens, eos_token_id)

    return map_batches(select_id_and_text(docs), tokenize_batches, PIECES_SCHEMA)


class _TokenCache:
    """Caches token ids per unit for up to ``TOKEN_CACHE_BYTES`` of text, without retaining the text."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.units = self.ids = None
        self.bytes_left = 0

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text, calling the tokenizer only for uncached units."""
        units, bounds = _split_into_units(texts)
        if self.bytes_left <= 0:
            self.units, self.bytes_left = pa.array([" "], units.type), TOKEN_CACHE_BYTES
            self.ids = _encode_units(self.tokenizer, self.units)
        self.bytes_left -= len(texts.data)
        dict_encoded = units.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids = self.ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(ids.offsets.to_numpy()[bounds], ids.values)

    def _learn(self, distinct_units: pa.Array) -> np.ndarray:
        """Return the cache index of each of ``distinct_units``, adding any that are missing."""
        # Look up the cached units in the incoming ones, not the reverse, to keep the hash table small.
        match_indices = (
            pc.index_in(self.units, value_set=distinct_units).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_units), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if len(new_units := distinct_units.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.units) + np.arange(
                len(new_units)
            )
            self.ids = pa.concat_arrays(
                [self.ids, _encode_units(self.tokenizer, new_units)]
            )
            self.units = pa.concat_arrays([self.units, new_units])
        return cache_indices


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never cross :func:`_split_into_units` boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"]["type"] == "BPE"
        and not any(map(config.get, ("normalizer", "truncation", "padding")))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" .,\n")
            for token in config["added_tokens"]
        )
    )


def _encode_rows(
    tokenizer: Tokenizer,
    batch: pa.RecordBatch,
    wordwise: bool,
    cache: _TokenCache | None = None,
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each chunk of ``batch`` with its token ids. Batches may share a ``cache``."""
    cache = cache or _TokenCache(tokenizer)
    for chunk in (batch[rows] for rows in iter_chunks(batch["text"])):
        release_memory()
        if wordwise:
            yield chunk, cache.encode(TextBatch(chunk["text"]))
        else:
            ids = [_encode_text(tokenizer, text) for text in chunk["text"].to_pylist()]
            yield chunk, pa.array(ids, pa.list_(pa.uint32()))


def _split_into_units(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts into units that tokenize independently; return the units and each text's bounds.

    A unit starts at a space before a visible character, or at a period, comma or newline after a
    letter. Bytes 0xC2 and 0xE1 to 0xE3 do not count as visible; they may start multi-byte whitespace.
    """
    data = texts.data
    is_visible = (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_delimiter = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    is_unit_start = np.zeros(len(data) + 1, bool)
    is_unit_start[:-2] = (data[:-1] == 32) & is_visible[1:]
    is_unit_start[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    is_unit_start[texts.bounds] = True
    offsets = np.flatnonzero(is_unit_start)
    return to_string_array(data, offsets), np.searchsorted(offsets, texts.bounds)


def _encode_units(tokenizer: Tokenizer, units: pa.Array) -> pa.ListArray:
    """Return the token ids of each unit.

    Plain words (a space followed by letters) are concatenated and encoded in batches. Only a word's
    first token contains a space, which is used to split the ids back into words.
    """
    is_plain = np.asarray(pc.match_substring_regex(units, r"^ \pL+$"))
    words = units.filter(is_plain)
    chunks = (
        "".join(words[rows].to_pylist())
        for rows in iter_chunks(words, ENCODE_CALL_BYTES)
    )
    ids = np.fromiter(
        chain.from_iterable(_encode_text(tokenizer, text) for text in chunks), np.uint32
    )
    space_prefix = tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
    distinct_ids = np.flatnonzero(np.bincount(ids)).tolist()
    word_start_ids = [
        token
        for token in distinct_ids
        if tokenizer.id_to_token(token).startswith(space_prefix)
    ]
    word_tokens = to_list_array(
        np.append(np.flatnonzero(np.isin(ids, word_start_ids)), len(ids)), ids
    )

    other_tokens = [
        _encode_text(tokenizer, unit) for unit in units.filter(~is_plain).to_pylist()
    ]
    indices = (
        np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain)) - 1
    )
    return pa.concat_arrays(
        [word_tokens, pa.array(other_tokens, word_tokens.type)]
    ).take(indices)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_lengths = pc.list_value_length(ids).to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_token_id
    ).astype(ID_TYPE)
    piece_counts = -(-doc_lengths // max_tokens)
    doc_index = segment_ids(piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    packed_ids = to_string_array(tokens, segment_bounds(end - start) * ID_TYPE.itemsize)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": packed_ids.cast(pa.binary()),
        }
    )
