"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per array row. Node i has children 2i+1 and 2i+2.

    Attributes:
        base: the initial log odds, before any tree is applied.
        features: the split feature of each internal node.
        thresholds: the value above which a row goes right; infinite where a node does not split.
        leaves: each leaf's contribution to the log odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, evaluating all rows and trees one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                rows, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples a ``feature_share`` fraction of the features."""

    n_trees: int = 120
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 64
    min_leaf_rows: int = 2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimize log loss with Newton steps. Empty input gives a model that predicts 0.5."""
        n_internal = 2**self.depth - 1
        n_features = rows.shape[1]
        model = BoostedTrees(
            base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.n_trees, n_internal), dtype=np.intp),
            thresholds=np.full((self.n_trees, n_internal), np.inf),
            leaves=np.zeros((self.n_trees, n_internal + 1)),
        )
        if len(rows) == 0:
            return model
        edges = np.stack([self._bin_edges(values) for values in rows.T])
        bins = np.stack(list(map(np.searchsorted, edges, rows.T))).astype(np.int16)
        rng = np.random.default_rng(self.seed)
        logits = np.full(len(rows), model.base)
        for tree in range(self.n_trees):
            sampled_features = rng.permutation(n_features)[
                : max(int(n_features * self.feature_share), 1)
            ]
            probs = sigmoid(logits)
            gradients, hessians = probs - labels, probs * (1 - probs)
            sampled_bins, nodes = bins[sampled_features], np.zeros(
                len(rows), dtype=np.intp
            )
            for level in range(self.depth):
                best_features, split_bins = self._best_splits(
                    sampled_bins, nodes, 2**level, gradients, hessians
                )
                features = sampled_features[best_features]
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, level_slice] = features
                model.thresholds[tree, level_slice] = edges[features, split_bins]
                nodes = 2 * nodes + (
                    bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, values, n_internal + 1)
                for values in (gradients, hessians)
            )
            model.leaves[tree] = -self.learning_rate * grad_sums / (hess_sums + self.l2)
            logits += model.leaves[tree, nodes]
        return model

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each midway between two distinct values."""
        distinct = np.append(np.unique(values).astype(np.float64), np.inf)
        quantiles = np.quantile(values, np.linspace(0, 1, self.n_bins), method="lower")
        indices = np.searchsorted(distinct, quantiles)
        return (distinct[indices] + distinct[indices + 1]) / 2

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        *derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and last left bin (the final bin if no split gains)."""
        flat_bins = bins + nodes * self.n_bins
        histograms = [
            [
                np.bincount(feature_bins, weights, n_nodes * self.n_bins)
                for feature_bins in flat_bins
            ]
            for weights in (None, *derivatives)
        ]
        left = np.reshape(histograms, (3, len(bins), n_nodes, self.n_bins)).cumsum(
            axis=-1
        )
        total = left[..., -1:]

        def leaf_score(stats: np.ndarray) -> np.ndarray:
            return stats[1] ** 2 / (stats[2] + self.l2)

        gains = leaf_score(left) + leaf_score(total - left) - leaf_score(total)
        gains[np.minimum(left[0], total[0] - left[0]) < self.min_leaf_rows] = 0
        gains = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.n_bins)
        return features, np.where(gains.max(axis=1) > 1e-9, split_bins, self.n_bins - 1)
