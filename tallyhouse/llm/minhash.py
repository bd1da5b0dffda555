"""Shingle sets and MinHash signatures of texts."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    segment_bounds,
    to_list_array,
    mix64,
    concat_ranges,
    to_struct_array,
    run_start_mask,
    slice_by_budget,
    sums,
)
from tallyhouse.llm.texts import TextBatch, WordSpans, map_texts, hash_windows

# Shingles per chunk, sized to stay in the CPU cache while all hash functions are applied.
CACHED_SHINGLES = 1 << 15
SIGNATURE_DTYPE = np.dtype("<u2")
SIGNATURE_MISS_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) parameters for text similarity.

    A text's shingle set contains the 64-bit hashes of its distinct n-grams of ``shingle_words``
    words, after ASCII lowercasing. A shorter text has one shingle, and a text without words has
    none. Two texts are similar if their Jaccard similarity is at least ``min_percent`` percent.

    The signature has ``bands * rows`` MinHash values. A pair with similarity ``s`` shares no band
    with probability ``(1 - s ** rows) ** bands``: by default 1e-7 at 0.8 and 3e-16 at 0.9.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def shingles(self, text: Column | str) -> Column:
        """Return each text's distinct shingle hashes as an array."""

        def compute_shingles(texts: TextBatch) -> pa.Array:
            shingles, bounds = self._sets(texts)
            return to_list_array(bounds, shingles.view(np.int64))

        return map_texts(compute_shingles, "array<bigint>", text)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct with the shingle set's size, 128-bit digest and MinHash signature."""
        schema = "struct<n_shingles: bigint, digest_a: bigint, digest_b: bigint, signature: binary>"
        return map_texts(self._sketch, schema, text)

    def band_keys(self, signature: Column | str) -> Column:
        """Return an array with one hash per LSH band of the signature."""
        band_bytes = self.rows * SIGNATURE_DTYPE.itemsize
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bands - 1)),
            lambda band: F.xxhash64(
                band, F.substring(signature, band * band_bytes + 1, band_bytes)
            ),
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values required of a candidate pair.

        A similar pair falls below this with probability at most ``SIGNATURE_MISS_RATE``.
        """
        n_hashes = self.bands * self.rows
        threshold = self.min_percent / 100
        pmf = (
            comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        return sum(
            cumulative_prob <= SIGNATURE_MISS_RATE
            for cumulative_prob in accumulate(pmf)
        )

    def _sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(TextBatch(pc.ascii_lower(texts.strings)))
        # Zero-pad each text so that a short one still fills a single window.
        padded_bounds = segment_bounds(words.counts + self.shingle_words - 1)
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        shingles = hash_windows(padded_hashes, self.shingle_words)[
            concat_ranges(padded_bounds[:-1], shingle_counts)
        ]

        bounds = segment_bounds(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[bounds[:-1][shingle_counts > 0]] = True
        return shingles[distinct_mask], segment_bounds(sums(distinct_mask, bounds))

    def _sketch(self, texts: TextBatch) -> pa.Array:
        shingles, bounds = self._sets(texts)
        signatures = mix64(self._minima(shingles, bounds)).astype(SIGNATURE_DTYPE)
        return to_struct_array(
            n_shingles=np.diff(bounds),
            digest_a=sums(shingles, bounds).view(np.int64),
            digest_b=sums(mix64(shingles), bounds).view(np.int64),
            signature=pa.array([row.tobytes() for row in signatures], pa.binary()),
        )

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each shingle set's minimum under every multiply-add hash ``a * x + b``."""
        n_hashes = self.bands * self.rows
        coefficients = np.random.PCG64(self.seed).random_raw((2, n_hashes))
        min_hashes = np.zeros((len(bounds) - 1, n_hashes), np.uint64)
        non_empty = np.flatnonzero(np.diff(bounds))
        for chunk in (
            slice_by_budget(np.diff(bounds)[non_empty], CACHED_SHINGLES)
            if len(non_empty)
            else ()
        ):
            set_indices = non_empty[chunk]
            chunk_shingles = shingles[
                bounds[set_indices[0]] : bounds[set_indices[-1] + 1]
            ]
            starts = bounds[set_indices] - bounds[set_indices[0]]
            hashes = np.empty_like(chunk_shingles)
            chunk_minima = np.empty((n_hashes, len(set_indices)), np.uint64)
            for multiplier, addend, row in zip(
                coefficients[0] | 1, coefficients[1], chunk_minima
            ):
                np.multiply(chunk_shingles, multiplier, out=hashes)
                hashes += addend
                np.minimum.reduceat(hashes, starts, out=row)
            min_hashes[set_indices] = chunk_minima.T
        return min_hashes
