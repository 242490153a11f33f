"""Histogram-based gradient-boosted decision trees for binary classification.

Feature matrices have one row per feature and one column per example.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_SHRINKAGE = 0.2
_L2_PENALTY = 1.0
_MAX_STEP = 3.0
_FEATURE_FRACTION = 0.3
_EXAMPLES_PER_TREE = 12_000


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in 1-indexed heap order: node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each example."""
        n_examples = matrix.shape[1]
        values = matrix.ravel()
        example_indices = np.arange(n_examples)
        node = np.ones(n_examples, np.int64)
        row_offsets = self.features * n_examples
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                values[row_offsets[node] + example_indices] > self.thresholds[node]
            )
        return self.leaves[node - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log-odds of the positive class."""

    trees: tuple[Tree, ...]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each example."""
        return sum(tree.predict(matrix) for tree in self.trees)


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    rounds: int = 140,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Fit a tree ensemble, minimizing log loss with Newton boosting.

    Each tree uses a random feature subset and a gradient-based sample that favours poorly predicted
    examples. Inverse probability weighting corrects for the sampling bias.
    """
    rng = np.random.default_rng(seed)
    edges = np.array([_bin_edges(row) for row in matrix])
    binned = np.array(
        [np.searchsorted(row_edges, row) for row_edges, row in zip(edges, matrix)],
        np.uint8,
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(rounds):
        probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
        gradient, hessian = probability - labels, probability * (1 - probability)
        importance = np.abs(gradient) + np.abs(gradient).mean() + 1e-12
        sample_prob = np.minimum(1, importance * _EXAMPLES_PER_TREE / importance.sum())
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        feature_subset = rng.permutation(len(matrix))[
            : int(np.ceil(_FEATURE_FRACTION * len(matrix)))
        ]
        weighted_derivatives = (
            values[sample_indices] / sample_prob[sample_indices]
            for values in (gradient, hessian)
        )
        features, bins, leaves = _grow_tree(
            binned[np.ix_(feature_subset, sample_indices)], *weighted_derivatives, depth
        )
        trees.append(
            Tree(
                feature_subset[features], edges[feature_subset[features], bins], leaves
            )
        )
        log_odds += trees[-1].predict(matrix)
    return BoostedTrees(tuple(trees))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the inclusive upper bin edges. The last edge is infinity."""
    distinct = np.unique(values)
    if len(distinct) >= _NUM_BINS:
        distinct = np.unique(
            np.sort(values)[np.arange(_NUM_BINS - 1) * len(values) // (_NUM_BINS - 1)]
        )
    return np.pad(distinct, (0, _NUM_BINS - len(distinct)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. A node with no split gain routes all examples to its left child."""
    n_features, n_examples = binned.shape
    features = np.zeros(2**depth, np.int64)
    bins = np.full(2**depth, _NUM_BINS - 1)
    bin_offsets = binned + _NUM_BINS * np.arange(n_features)[:, None]
    weights = [np.tile(values, n_features) for values in (gradient, hessian)]
    node = np.zeros(n_examples, np.int64)
    for n_nodes in 2 ** np.arange(depth):
        hist_size, hist_indices = (
            n_nodes * n_features * _NUM_BINS,
            (bin_offsets + node * n_features * _NUM_BINS).ravel(),
        )
        left_g, left_h = (
            np.bincount(hist_indices, values, hist_size)
            .reshape(n_nodes, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in weights
        )
        total_g = left_g[..., -1:]
        total_h = left_h[..., -1:]
        gain = _structure_score(left_g, left_h) + _structure_score(
            total_g - left_g, total_h - left_h
        )
        gain = (gain - _structure_score(total_g, total_h)).reshape(n_nodes, -1)
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
        split_bin[gain.max(axis=1) < 1e-6] = _NUM_BINS - 1
        features[n_nodes : 2 * n_nodes], bins[n_nodes : 2 * n_nodes] = (
            split_feature,
            split_bin,
        )
        node = 2 * node + (
            binned[split_feature[node], np.arange(n_examples)] > split_bin[node]
        )
    leaf_g, leaf_h = (
        np.bincount(node, values, 2**depth) for values in (gradient, hessian)
    )
    return (
        features,
        bins,
        -_SHRINKAGE * np.clip(leaf_g / (leaf_h + _L2_PENALTY), -_MAX_STEP, _MAX_STEP),
    )


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)
