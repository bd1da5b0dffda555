import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.packing_plan import plan_packing
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.tokens import DEFAULT_TOKENIZER, tokenize_to_pieces
from tallyhouse.sources.workspace import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_with_eos(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def count_contiguous_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(database=None, deadline=None, max_examples=30)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_packing_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for configuration, count in plan_packing(histogram, 40).items():
        assert 0 < sum(configuration) <= 40 and count > 0
        for length in configuration:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_linear_program_outperforms_greedy_packing():
    # Best-fit decreasing needs 11,000 sequences for this input; the optimum is 9,000.
    plan = plan_packing({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert sum(plan.values()) < 9100


fragments = st.sampled_from(
    [
        *" \n\t.,'\u00a0\u2003\u3000\x85\x1caZé1😀",
        "'s",
        "'ll",
        " the",
        "  ",
        "<|endoftext|>",
    ]
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(fragments).map("".join) | st.text(), min_size=1, max_size=5))
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    ((_, token_ids),) = tokens._encode_rows(tokenizer, batch, wordwise=True)
    assert token_ids.to_pylist() == [
        encode_with_eos(tokenizer, text)[:-1] for text in texts
    ]


def test_packed_pieces_covers_all_tokens_with_near_optimal_packing(
    spark, odd_data, tokenizer
):
    expected = Counter()
    for doc in read_sample_rows(odd_data, "documents"):
        token_ids = np.array(encode_with_eos(tokenizer, doc["text"]), "<u4")
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc["doc_id"],
                piece,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    rows = packed_pieces(spark, odd_data).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert count_contiguous_sequences(rows, 1024) <= 1.005 * ceil(
        sum(r.length for r in rows) / 1024
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(9), 9, 9, None]
    pieces_df = tokenize_to_pieces(
        documents(spark, texts, doc_ids), 64, 2, get_tokenizer_path(name)
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed_df.drop("ids").collect(), key=lambda row: row.piece):
        sequence = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += sequence[row.offset : row.offset + row.length].tolist()
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in zip(doc_ids, texts):
        expected[doc_id] += encode_with_eos(reference_tokenizer, text)
    assert restored == expected


def test_packing_handles_duplicate_pieces_and_column_name_collisions(spark, as_if_huge):
    lengths = [3] * 300 + random.Random(0).choices(range(1, 11), k=300)
    schema = {"length": "int", "offset": "string", "row": "string", "rank": "string"}
    packed_df = pack_pieces(
        create_local_table(spark, [(n, "a", None, "b") for n in lengths], schema), 10
    )
    assert packed_df.columns == [*schema, "sequence_id"]
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_contiguous_sequences(rows, 10) < 1.1 * sum(lengths) / 10


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(create_local_table(spark, [(length,)], {"length": "int"}), 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_to_pieces(documents(spark, []), 8, 2), 8).count() == 0
