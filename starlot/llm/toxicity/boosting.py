"""Gradient-boosted trees with isotonic calibration, trained on an in-memory sample.

The sample is only a few megabytes, so fitting every tree of every fold locally is faster than
scheduling the cluster jobs for just a few of them.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 40
TREE_DEPTH = 3
LEARNING_RATE = 0.3
NUM_BINS = 64
# Shrinks the values of leaves with few training examples.
L2_PENALTY = 1.0
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def value(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.ones(len(features), np.int64)
        for _ in range(TREE_DEPTH):
            node = 2 * node + (
                features[rows, self.feature[node]] > self.threshold[node]
            )
        return self.leaf_value[node - len(self.leaf_value)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble that predicts log odds as a prior plus the sum of its tree outputs."""

    prior: float
    trees: tuple[Tree, ...]

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.prior + sum(tree.value(features) for tree in self.trees)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic calibration curve that maps margins to probabilities."""

    trees: BoostedTrees
    margins: np.ndarray
    probabilities: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(features), self.margins, self.probabilities)


def fit_calibrated_trees(features: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
    """Fit trees on all rows and calibrate them on out-of-fold margins.

    A synthetic negative at the highest margin prevents a few rows from producing high scores.
    If the labels do not include both classes, every predicted probability is zero.
    """
    if len(np.unique(labels)) < 2:
        return CalibratedTrees(fit_trees(features, labels), np.zeros(1), np.zeros(1))
    fold_ids = np.arange(len(labels)) % CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        holdout = fold_ids == fold
        margins[holdout] = fit_trees(features[~holdout], labels[~holdout]).margin(
            features[holdout]
        )
    curve = fit_isotonic(np.append(margins, margins.max()), np.append(labels, 0))
    return CalibratedTrees(fit_trees(features, labels), *curve)


def fit_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [col_edges.searchsorted(col) for col_edges, col in zip(edges, features.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), prior), []
    for _ in range(NUM_TREES):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(_fit_tree(bins, edges, labels - probs, probs * (1 - probs)))
        margins += trees[-1].value(features)
    return BoostedTrees(prior, tuple(trees))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its breakpoints."""
    uniques, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for score, n_pos, n_rows in zip(
        uniques, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = score
        while pools and pools[-1][2] * n_rows >= n_pos * pools[-1][3]:
            low, _, prev_n_pos, prev_n_rows = pools.pop()
            n_pos, n_rows = n_pos + prev_n_pos, n_rows + prev_n_rows
        pools.append((low, score, n_pos, n_rows))
    points = {
        bound: n_pos / n_rows
        for low, high, n_pos, n_rows in pools
        for bound in (low, high)
    }
    return np.array(list(points)), np.array(list(points.values()))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS` ascending edges at midpoints between values, padded with infinity."""
    uniques = np.unique(values)
    midpoints = (uniques[1:] + uniques[:-1]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(int)
        ]
    return np.append(midpoints, np.full(NUM_BINS - len(midpoints), np.inf))


def _fit_tree(
    bins: np.ndarray, edges: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> Tree:
    n_leaves = 1 << TREE_DEPTH
    feature = np.zeros(n_leaves, np.int64)
    threshold = np.zeros(n_leaves)
    rows, node = np.arange(len(residual)), np.zeros(len(residual), np.int64)
    for n_nodes in (1 << level for level in range(TREE_DEPTH)):
        left_grad, left_hess = (
            _cumulative_histogram(bins, node, n_nodes, x) for x in (residual, hessian)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + L2_PENALTY) + right_grad**2 / (
            right_hess + L2_PENALTY
        )
        best_feature, best_bin = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
        )
        feature[n_nodes : 2 * n_nodes] = best_feature
        threshold[n_nodes : 2 * n_nodes] = edges[best_feature, best_bin]
        node = 2 * node + (bins[best_feature[node], rows] > best_bin[node])
    step = np.bincount(node, residual, n_leaves) / (
        np.bincount(node, hessian, n_leaves) + L2_PENALTY
    )
    return Tree(feature, threshold, LEARNING_RATE * step)


def _cumulative_histogram(
    bins: np.ndarray, node: np.ndarray, n_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Sum the values by node, feature and bin, then take the cumulative sum over bins."""
    sums = [
        np.bincount(node * NUM_BINS + bin_ids, values, n_nodes * NUM_BINS)
        for bin_ids in bins
    ]
    return np.stack([hist.reshape(n_nodes, NUM_BINS) for hist in sums], axis=1).cumsum(
        axis=2
    )
