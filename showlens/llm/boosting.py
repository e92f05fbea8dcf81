"""Histogram gradient-boosted trees for binary classification, stored in three flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A node with no useful split has an infinite threshold, which sends every sample left.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities, traversing all trees for all samples one level at a time."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin + self.leaf_values[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees minimising log loss for labels in [0, 1]. With no samples, the model gives 0.5."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    num_trees = settings.trees if len(samples) else 0
    num_leaves = 2**settings.depth
    model = BoostedTrees(
        base_margin=float(np.log(prior / (1 - prior))),
        features=np.zeros((num_trees, num_leaves - 1), np.intp),
        thresholds=np.zeros((num_trees, num_leaves - 1)),
        leaf_values=np.zeros((num_trees, num_leaves)),
    )
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [limits.searchsorted(column) for limits, column in zip(edges, samples.T)]
    )
    margins = np.full(len(samples), model.base_margin)
    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(settings.depth):
            width = 2**level
            features, bins = _find_best_splits(
                binned, nodes, width, gradients, hessians, settings
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[features, bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > bins[nodes]
            )
        hessian_sums = np.bincount(nodes, hessians, num_leaves) + settings.l2_penalty
        newton_steps = -np.bincount(nodes, gradients, num_leaves) / hessian_sums
        model.leaf_values[tree] = settings.learning_rate * newton_steps
        margins += model.leaf_values[tree, nodes]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile = np.cumsum(counts[:-1]) * (NUM_BINS - 1) // max(len(values), 1)
    cut_indices = np.flatnonzero(np.diff(quantile, prepend=-1))
    edges = (distinct[cut_indices].astype(np.float64) + distinct[cut_indices + 1]) / 2
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node of a level: the feature and the last bin sent left."""
    histograms = [
        [
            np.bincount(indices, weights, width * NUM_BINS)
            for weights in (gradients, hessians, None)
        ]
        for indices in binned + nodes * NUM_BINS
    ]
    # Axes: statistic, node, feature, bin.
    left = (
        np.reshape(histograms, (-1, 3, width, NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2_penalty)

    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        width, -1
    )
    features, bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
