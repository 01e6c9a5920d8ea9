"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 256
FEATURE_FRACTION = (
    0.15  # Used as the learning rate; FEATURE_SHARE controls feature subsampling.
)
FEATURE_SHARE = 0.5
MIN_LEAF_ROWS = 2
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``. A sample goes to the right child if its
    feature value exceeds the threshold. A node with no split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row, vectorised over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 120,
    depth: int = 4,
    prior: float = 0.5
) -> Forest:
    """Fit trees to 0/1 labels using Newton boosting on the logistic loss.

    ``prior`` is the prior probability of class 1 and has the weight of one training row.
    """
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    forest = Forest(
        base=float(np.log(base_rate / (1 - base_rate))),
        features=np.zeros((trees, 2**depth - 1), np.int64),
        thresholds=np.full((trees, 2**depth - 1), np.inf),
        leaves=np.zeros((trees, 2**depth)),
    )
    if not len(labels):
        return forest

    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)], np.uint8)
    margins = np.full(len(labels), forest.base)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        sampled_features = rng.permutation(len(edges))[
            : int(np.ceil(FEATURE_SHARE * len(edges)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            best, split_bin = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, gradients, hessians
            )
            feature, level = sampled_features[best], slice(
                num_nodes - 1, 2 * num_nodes - 1
            )
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
        )
        forest.leaves[tree] = -FEATURE_FRACTION * grad_sums / (hess_sums + L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute the upper edges of quantile bins, each midway between two observed values."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, BINS + 1) / BINS, method="inverted_cdf"
    )
    return (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = np.array(
        [
            [
                np.bincount(cells, weights, num_nodes * BINS)
                for weights in (gradients, hessians, None)
            ]
            for cells in (nodes * BINS + column for column in binned)
        ]
    )
    # Axes after the transpose: statistic (gradient, hessian, row count), node, feature, bin.
    left = (
        histograms.reshape(len(binned), 3, num_nodes, BINS)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return np.square(sums[0]) / (sums[1] + L2_PENALTY)

    gains = compute_score(left) + compute_score(right) - compute_score(parent)
    gains = np.where(np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS, gains, 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), BINS)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
