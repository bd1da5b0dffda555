"""A support vector machine with the gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share short character subsequences. A subsequence's weight decays
with each skipped character, so a word with an insertion or deletion stays close to the original.
The model is trained on Nystroem features: a word's kernel values against a few hundred landmark
words. The landmark coefficients are then collapsed into one weight per subsequence, so the cost of
scoring a word is independent of the number of landmarks.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.texts import TextBatch, iter_chunks

# Chunk size in bytes for expanding words into subsequences.
EXPANSION_BYTES = 1 << 13
# Each occurrence is packed into one integer sort key: word index, subsequence hash and gap count.
CODE_BITS = 44
GAP_BITS = 4
NEWTON_STEPS = 30


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity over subsequences of ``length`` characters, including word boundaries.

    Each skipped character multiplies an occurrence's weight by ``decay``. Occurrences that skip
    more than ``max_gaps`` characters are excluded, which keeps the cost linear in word length.
    """

    length: int = 4
    decay: float = 0.7
    max_gaps: int = 2

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unit vectors as COO arrays (word index, subsequence hash, value) in word order."""
        chunk_features = [
            (chunk.start, *self._expand(words[chunk]))
            for chunk in iter_chunks(words, EXPANSION_BYTES)
        ]
        reindexed = [
            (word_ids + offset, codes, values)
            for offset, word_ids, codes, values in chunk_features
        ]
        return tuple(map(np.concatenate, zip(*reindexed)))

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_ids, landmark_codes, landmark_values = self.features(landmarks)
        order = np.argsort(landmark_codes)
        landmark_ids = landmark_ids[order]
        landmark_codes = landmark_codes[order]
        landmark_values = landmark_values[order]
        kernel = np.empty((len(words), len(landmarks)), np.float32)
        for chunk in iter_chunks(words, EXPANSION_BYTES):
            word_ids, word_codes, word_values = self._expand(words[chunk])
            match_starts = np.searchsorted(landmark_codes, word_codes)
            match_counts = (
                np.searchsorted(landmark_codes, word_codes, "right") - match_starts
            )
            word_entries = segment_ids(match_counts)
            landmark_entries = concat_ranges(match_starts, match_counts)
            flat_indices = (
                word_ids[word_entries] * len(landmarks) + landmark_ids[landmark_entries]
            )
            kernel[chunk].flat = np.bincount(
                flat_indices,
                word_values[word_entries] * landmark_values[landmark_entries],
                kernel[chunk].size,
            )
        return kernel

    def _expand(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padded_lengths = pc.utf8_length(words).to_numpy() + 2
        code_points = np.frombuffer(
            TextBatch(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_ids = segment_ids(padded_lengths)
        ends = np.cumsum(padded_lengths)
        symbols = np.ones(len(word_ids), np.uint64)
        symbols[concat_ranges(ends - padded_lengths + 1, padded_lengths - 2)] = (
            code_points
        )
        symbols = mix64(symbols)
        remaining_chars = ends[word_ids] - np.arange(len(word_ids))

        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(remaining_chars > offsets[-1])
            codes = symbols[starts]
            for offset in offsets:
                codes = codes * GOLDEN_RATIO + symbols[starts + offset]
            packed_keys = (
                word_ids[starts].view(np.uint64) << CODE_BITS | codes >> 64 - CODE_BITS
            )
            occurrences.append(packed_keys << GAP_BITS | offsets[-1] + 1 - self.length)
        sorted_occurrences = np.sort(np.concatenate(occurrences))

        run_starts = np.flatnonzero(run_start_mask(sorted_occurrences >> GAP_BITS))
        gaps = (sorted_occurrences & (1 << GAP_BITS) - 1).view(np.int64)
        values = np.add.reduceat(
            (self.decay ** np.arange(self.max_gaps + 1))[gaps], run_starts
        )
        packed_keys = (sorted_occurrences[run_starts] >> GAP_BITS).view(np.int64)
        word_ids = packed_keys >> CODE_BITS
        codes = packed_keys & (1 << CODE_BITS) - 1
        return (
            word_ids,
            codes,
            values / np.sqrt(np.bincount(word_ids, values**2))[word_ids],
        )


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, stored as a ``bias`` and ``weights`` for the subsequence hashes ``codes``."""

    kernel: SubsequenceKernel
    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelMachine":
        """Fit a classifier on ``words`` with +1/-1 ``labels``, weighted by ``sample_weights``."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(float)
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype("f4")
        solution = _solve_svm(
            kernel.matrix(words, landmarks) @ whitening, labels, sample_weights
        )
        landmark_ids, codes, values = kernel.features(landmarks)
        codes, code_indices = np.unique(codes, return_inverse=True)
        weights = np.bincount(
            code_indices, values * (whitening @ solution[:-1])[landmark_ids]
        )
        return cls(kernel, codes, weights, float(solution[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's signed distance from the decision boundary, in units of the margin."""
        margins = np.full(len(words), self.bias)
        vocabulary = pa.array(self.codes)
        weights = np.append(self.weights, 0)
        for chunk in iter_chunks(words, 16 * EXPANSION_BYTES):
            word_ids, codes, values = self.kernel.features(words[chunk])
            code_indices = pc.index_in(codes, vocabulary).fill_null(-1).to_numpy()
            margins[chunk] += np.bincount(
                word_ids, values * weights[code_indices], chunk.stop - chunk.start
            )
        return margins


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimize regularized squared hinge loss by damped Newton steps; return weights, then bias."""
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])

    def hinge_loss(solution: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (design_matrix @ solution.astype(design_matrix.dtype)), 0
        )

    def objective(solution: np.ndarray) -> float:
        return solution @ solution + sample_weights @ hinge_loss(solution) ** 2

    solution = np.append(np.zeros(features.shape[1]), -1.0)
    for _ in range(NEWTON_STEPS):
        violates_margin = hinge_loss(solution) > 0
        sqrt_weights = np.sqrt(sample_weights[violates_margin])
        weighted_rows = design_matrix[violates_margin] * sqrt_weights[:, None]
        hessian = np.eye(len(solution)) + weighted_rows.T @ weighted_rows
        newton_solution = np.linalg.solve(
            hessian, (labels[violates_margin] * sqrt_weights) @ weighted_rows
        )
        candidate = min(
            (solution + (newton_solution - solution) / 2**n for n in range(8)),
            key=objective,
        )
        if objective(candidate) > (1 - 1e-4) * objective(solution):
            break
        solution = candidate
    return solution
