"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from askhouse.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node n has children 2n+1 and 2n+2. A sample goes to the right child if its feature value
    exceeds the threshold. Nodes that don't split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss, using quantile bin edges as candidate splits."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_gain: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train the ensemble. With no training samples, the model always predicts 0.5."""
        n_internal = 2**self.depth - 1
        forest = Forest(
            prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.trees, n_internal), np.int64),
            thresholds=np.full((self.trees, n_internal), np.inf),
            leaves=np.zeros((self.trees, n_internal + 1)),
        )
        edges = np.stack([self._bin_edges(values) for values in samples.T])
        binned = np.stack(
            [np.searchsorted(*feature) for feature in zip(edges, samples.T)]
        )
        margins = np.full(len(labels), forest.prior)
        for tree in range(self.trees):
            predictions = sigmoid(margins)
            gradients, hessians = predictions - labels, predictions * (1 - predictions)
            node = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                feature, split_bin = self._best_splits(
                    binned, node, 2**level, gradients, hessians
                )
                forest.features[tree, level_nodes] = feature
                forest.thresholds[tree, level_nodes] = edges[feature, split_bin]
                node = 2 * node + (
                    binned[feature[node], np.arange(len(node))] > split_bin[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, v, n_internal + 1) for v in (gradients, hessians)
            )
            forest.leaves[tree] = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge: the midpoint of a quantile and the next larger value."""
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[
            np.arange(1, self.bins + 1) * len(values) // self.bins
        ]
        next_indices = np.minimum(
            np.searchsorted(sorted_values, quantiles, "right"), len(values)
        )
        return (quantiles + sorted_values[next_indices]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        hist_indices = binned + node * self.bins

        def build_cumulative_hist(values: np.ndarray) -> np.ndarray:
            hist = np.stack(
                [np.bincount(row, values, n_nodes * self.bins) for row in hist_indices]
            )
            return hist.reshape(-1, n_nodes, self.bins).swapaxes(0, 1).cumsum(axis=2)

        grad_sum = build_cumulative_hist(gradients)
        hess_sum = build_cumulative_hist(hessians)
        left_score = grad_sum**2 / (hess_sum + self.l2)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + self.l2
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )
