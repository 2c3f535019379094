"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite if a class is missing. Empty input gives 0."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over samples and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trains a ``TreeEnsemble`` with logistic loss."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    min_leaf_rows: int = 4
    l2: float = 1.0
    feature_share: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit the ensemble, subsampling features per tree to avoid overfitting to one feature on small datasets."""
        n_features = samples.shape[1]
        n_internal = 2**self.depth - 1
        bin_edges = np.full((n_features, self.n_bins), np.inf)
        if len(samples):
            bin_edges[:, :-1] = np.quantile(
                samples, np.arange(1, self.n_bins) / self.n_bins, axis=0
            ).T
        bins = np.array(
            [
                np.searchsorted(upper_edges, column)
                for upper_edges, column in zip(bin_edges, samples.T)
            ]
        )
        split_features, split_bins = np.zeros((2, self.n_trees, n_internal), np.int64)
        leaves = np.zeros((self.n_trees, n_internal + 1))
        margins = np.full(len(samples), log_odds(labels))
        rng = np.random.default_rng(0)
        for tree in range(self.n_trees):
            feature_subset = rng.permutation(n_features)[
                : max(1, round(self.feature_share * n_features))
            ]
            probabilities = sigmoid(margins)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for n_nodes in 2 ** np.arange(self.depth):
                best_features, best_bins = self._best_splits(
                    bins[feature_subset], nodes, n_nodes, gradients, hessians
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                split_features[tree, level], split_bins[tree, level] = (
                    feature_subset[best_features],
                    best_bins,
                )
                nodes = 2 * nodes + (
                    bins[feature_subset[best_features][nodes], np.arange(len(samples))]
                    > best_bins[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, weights, n_internal + 1)
                for weights in (gradients, hessians)
            )
            leaves[tree] = self.learning_rate * grad_sums / (hess_sums + self.l2)
            margins += leaves[tree, nodes]
        return TreeEnsemble(
            log_odds(labels),
            split_features,
            bin_edges[split_features, split_bins],
            leaves,
        )

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best feature and highest left-child bin per node in a level (the last bin if no gain)."""
        flat_bins = nodes * self.n_bins + bins

        def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
            histograms = np.array(
                [
                    np.bincount(indices, weights, n_nodes * self.n_bins)
                    for indices in flat_bins
                ]
            )
            left_sums = (
                histograms.reshape(len(bins), n_nodes, self.n_bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.stack([left_sums, left_sums[..., -1:] - left_sums])

        grad_sums, hess_sums, row_counts = map(
            compute_child_sums, (gradients, hessians, None)
        )
        parent_scores = grad_sums.sum(axis=0) ** 2 / (hess_sums.sum(axis=0) + self.l2)
        gains = (grad_sums**2 / (hess_sums + self.l2)).sum(axis=0) - parent_scores
        gains = np.where(
            row_counts.min(axis=0) >= self.min_leaf_rows, gains, 0.0
        ).reshape(n_nodes, -1)
        best_features, best_bins = np.divmod(gains.argmax(axis=1), self.n_bins)
        return best_features, np.where(
            gains.max(axis=1) > 0, best_bins, self.n_bins - 1
        )
