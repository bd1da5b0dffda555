"""Text batches stored as flat UTF-8 buffers, and Spark helpers for processing them.

Throughout the package, words are delimited by ASCII whitespace, null text is treated as empty, and
invalid UTF-8 bytes are replaced with U+FFFD.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    segment_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    duplicate_mask,
    slice_by_budget,
    sums,
)

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

# Categories used for byte counts. A non-ASCII character is counted by its leading byte.
BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "wide": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "space": b" \t\v\f\r",
    "newline": b"\n",
    "period": b".",
    "exclamation": b"!?",
    "pause": b",;:",
    "symbol": b"#*$%&|<>",
}


class TextBatch:
    """Non-null strings stored as a byte buffer ``data``, with string offsets in ``bounds``."""

    def __init__(self, strings: pa.Array):
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        # Some Arrow kernels mishandle string arrays whose offsets do not start at zero.
        self.strings = to_string_array(self.data, self.bounds)

    def __len__(self) -> int:
        return len(self.strings)

    def count_kinds(self) -> dict[str, np.ndarray]:
        """Count each text's bytes by category, plus ``other`` bytes and ``visible`` characters."""
        num_kinds = len(BYTE_KINDS) + 1
        byte_to_kind = np.full(256, num_kinds - 1, np.uint8)
        for kind, byte_values in enumerate(BYTE_KINDS.values()):
            byte_to_kind[list(byte_values)] = kind
        flat_indices = np.repeat(np.arange(len(self)) * num_kinds, np.diff(self.bounds))
        flat_indices += np.frombuffer(
            self.data.tobytes().translate(byte_to_kind.tobytes()), np.uint8
        )
        histogram = np.bincount(flat_indices, minlength=len(self) * num_kinds).reshape(
            -1, num_kinds
        )
        counts = dict(zip([*BYTE_KINDS, "other"], histogram.T))
        non_visible = counts["continuation"] + counts["space"] + counts["newline"]
        return counts | {"visible": np.diff(self.bounds) - non_visible}


class WordSpans:
    """Word byte offsets (``starts``, ``ends``) in a batch, and each text's word ``bounds``."""

    def __init__(self, texts: TextBatch):
        self.data = data = texts.data
        self.solid = is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = (end - start).view(np.uint64)
            return mix64(
                (uint64_view[start] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_RATIO
            )

        hashes = hash_block(self.starts, self.ends)
        long_word_ids = np.flatnonzero(self.ends - self.starts > 8)
        tail_block_counts = (
            self.ends[long_word_ids] - self.starts[long_word_ids] - 1
        ) // 8
        word_ids = np.repeat(long_word_ids, tail_block_counts)
        tail_hashes = hash_block(
            self.starts[word_ids] + 8 * concat_ranges(1, tail_block_counts),
            self.ends[word_ids],
        )
        hashes[long_word_ids] = mix64(
            hashes[long_word_ids] + sums(tail_hashes, segment_bounds(tail_block_counts))
        )
        return hashes

    def own_hashes(self) -> np.ndarray:
        """Return :meth:`hashes` salted by text index, so words match only within the same text."""
        return mix64(self.hashes() + segment_ids(self.counts).view(np.uint64))

    def window_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def count_repeated(self, salted_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Count the words in each text covered by n-grams that repeat within that text."""
        starts, _ = self.window_starts(ngram_size)
        duplicate_starts = starts[
            duplicate_mask(hash_windows(salted_hashes, ngram_size)[starts])
        ]
        covered = np.zeros(len(salted_hashes), bool)
        for offset in range(ngram_size):
            covered[duplicate_starts + offset] = True
        return sums(covered, self.bounds)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a contiguous UTF-8 buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_chunks(strings: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` bytes each. A longer string is never split."""
    return slice_by_budget(pc.binary_length(strings).to_numpy(), chunk_bytes)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitize_text` output to avoid column name clashes."""
    return docs_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def map_texts(
    func: Callable[[TextBatch], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to size-bounded text batches and return a column of ``return_type``."""

    def process_batch(strings: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(TextBatch(strings[chunk])) for chunk in iter_chunks(strings)]
        )
        release_memory()
        return values

    return F.arrow_udf(process_batch, return_type)(sanitize_text(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a size is already configured.

    By default a batch can reach 64 MB, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release unused memory at the end of each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks. Without this, the Arrow and system allocators would each
    retain their peak allocation, and neither can reuse memory held by the other.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
