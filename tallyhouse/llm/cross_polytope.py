"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

A vector is rotated and hashed to the nearest signed coordinate axis. The rotation is three rounds
of random sign flips and a fast Hadamard transform. Each table combines several such hashes into
the id of a cell (hash bucket).
"""

from dataclasses import dataclass

import numpy as np

ROTATION_PASSES = 3


@dataclass(frozen=True)
class CrossPolytopes:
    """LSH tables that each combine cross-polytope hashes with the dimensions given by ``axes``."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, tables: int, min_cells: int, seed: int
    ) -> "CrossPolytopes":
        """Create random tables with one full polytope plus enough axes to reach ``min_cells``."""
        padded_dim = 1 << (dimension - 1).bit_length()
        polytope_dims = [padded_dim]
        num_cells = 2 * padded_dim
        while num_cells < min_cells:
            polytope_dims.append(min(padded_dim, -(-min_cells // (2 * num_cells))))
            num_cells *= 2 * polytope_dims[-1]
        shape = (tables, len(polytope_dims), ROTATION_PASSES, padded_dim)
        bits = np.random.PCG64(seed).random_raw(shape) >> 63
        return cls(1 - 2 * bits.astype(np.float32), tuple(polytope_dims))

    @property
    def dimension(self) -> int:
        """The length to which vectors are padded."""
        return self.signs.shape[-1]

    @property
    def cells_per_table(self) -> int:
        """The number of cells in one table."""
        return int(np.prod([2 * dim for dim in self.axes]))

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells per vector and table, its own cell first.

        Cell ids are unique across tables. Each cell is scored by the sum of the rotated vector's
        projections onto the cell's axes.
        """
        unit_vectors = np.zeros((self.dimension, len(vectors)), np.float32)
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        table_probes = []
        for table_id, rotations in enumerate(self.signs):
            cell_ids = np.full((len(vectors), 1), table_id)
            scores = np.zeros((len(vectors), 1))
            for signs, dim in zip(rotations, self.axes):
                rotated = rotate(unit_vectors, signs)[:dim].T
                vertices, projections = _top_k(
                    np.hstack([rotated, -rotated]), num_probes
                )
                candidate_scores = scores[:, :, None] + projections[:, None, :]
                top_indices, scores = _top_k(
                    candidate_scores.reshape(len(vectors), -1), num_probes
                )
                prefix_indices, vertex_indices = np.divmod(
                    top_indices, projections.shape[1]
                )
                cell_ids = np.take_along_axis(cell_ids, prefix_indices, 1) * (2 * dim)
                cell_ids += np.take_along_axis(vertices, vertex_indices, 1)
            table_probes.append(cell_ids)
        return np.stack(table_probes, axis=1)


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors whose length is a power of two, in O(d log d) time each."""
    dim = len(vectors)
    for sign_flips in signs:
        vectors = vectors * (sign_flips / dim**0.5)[:, None]
        for level in range(dim.bit_length() - 1):
            low, high = vectors.reshape(dim >> level + 1, 2, -1).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
    return vectors


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, 1)
