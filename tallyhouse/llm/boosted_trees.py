"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from math import ceil

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, where node ``i`` has children ``2i+1``, ``2i+2``.

    A sample goes right if the feature indexed by ``features`` exceeds the value in ``thresholds``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return logistic(
            self.base + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Trains a :class:`TreeEnsemble` with Newton steps on the logistic loss."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    feature_share: float = 0.7
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to a feature matrix. With no samples, the model always predicts 0.5."""
        num_internal_nodes = 2**self.depth - 1
        ensemble = TreeEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((self.trees, num_internal_nodes), np.int64),
            np.full((self.trees, num_internal_nodes), np.inf),
            np.zeros((self.trees, num_internal_nodes + 1)),
        )
        if not len(samples):
            return ensemble
        edges = np.stack([self._bin_edges(values) for values in samples.T])
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], axis=1
        )
        margins = np.full(len(samples), ensemble.base)
        rng = np.random.default_rng(self.seed)
        for tree_id in range(self.trees):
            probs = logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            feature_subset = rng.permutation(len(edges))[
                : ceil(self.feature_share * len(edges))
            ]
            node_ids = np.zeros(len(samples), np.int64)
            for level in range(self.depth):
                subset_indices, split_bins = self._splits(
                    binned[:, feature_subset], node_ids, 2**level, residuals, hessians
                )
                split_features = feature_subset[subset_indices]
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                ensemble.features[tree_id, level_nodes] = split_features
                ensemble.thresholds[tree_id, level_nodes] = edges[
                    split_features, split_bins
                ]
                node_ids = 2 * node_ids + (
                    binned[np.arange(len(samples)), split_features[node_ids]]
                    > split_bins[node_ids]
                )
            residual_sums, hessian_sums = (
                np.bincount(node_ids, weights, num_internal_nodes + 1)
                for weights in (residuals, hessians)
            )
            ensemble.leaves[tree_id] = (
                self.learning_rate * residual_sums / (hessian_sums + self.ridge)
            )
            margins += ensemble.leaves[tree_id, node_ids]
        return ensemble

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return quantile bin upper edges, each halfway to the next value; the last is infinite."""
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[
            (np.arange(1, self.bins + 1) * len(values) - 1) // self.bins
        ]
        return (
            quantiles
            + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
        ) / 2

    def _splits(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's highest-gain split as a feature and the bin to split after."""
        num_features = binned.shape[1]
        histogram_indices = (
            (node_ids[:, None] * num_features + np.arange(num_features)) * self.bins
            + binned
        ).ravel()
        cum_residuals, cum_hessians = (
            np.bincount(
                histogram_indices,
                np.repeat(weights, num_features),
                num_nodes * num_features * self.bins,
            )
            .reshape(num_nodes, num_features, self.bins)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        left_gains = cum_residuals**2 / (cum_hessians + self.ridge)
        right_gains = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
            cum_hessians[..., -1:] - cum_hessians + self.ridge
        )
        gains = left_gains + right_gains
        best_features = gains.max(axis=2).argmax(axis=1)
        bin_gains = gains[np.arange(num_nodes), best_features]
        # Empty bins make adjacent splits tie. Pick the middle one to leave a margin on both sides.
        cum_ties = (bin_gains == bin_gains.max(axis=1, keepdims=True)).cumsum(axis=1)
        return best_features, (2 * cum_ties >= cum_ties[:, -1:]).argmax(axis=1)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))
