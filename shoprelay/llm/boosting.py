"""Gradient-boosted trees for binary classification, stored as arrays for scoring on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS, _RIDGE = 32, 30.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree whose node i has the children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value of each row, given a matrix of shape (n_features, n_rows)."""
        n_rows = feature_matrix.shape[1]
        values = feature_matrix.ravel()
        rows = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.int64)
        offsets = self.features * n_rows
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes + 1 + (values[offsets[nodes] + rows] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose leaf values sum to the log odds."""

    trees: list[Tree]

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of each row, given a matrix of shape (n_features, n_rows)."""
        return sum(tree.predict(feature_matrix) for tree in self.trees)

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.5,
        rows_per_tree: int = 6000,
        seed: int = 0,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting of the logistic loss on quantile-binned features.

        Each tree is trained on an importance sample that favours rows with large gradients.
        """
        rng = np.random.default_rng(seed)
        bin_edges = np.quantile(
            feature_matrix, np.arange(_N_BINS - 1) / (_N_BINS - 1), 1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(bin_edges, feature_matrix)
            ]
        )
        trees, scores = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-scores))
            residuals, hessians = labels - probs, probs * (1 - probs)
            importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
            sample_probs = np.minimum(rows_per_tree * importance / importance.sum(), 1)
            rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted = (
                values[rows] / sample_probs[rows] for values in (residuals, hessians)
            )
            trees.append(
                _grow_tree(bins[:, rows], bin_edges, *weighted, depth, learning_rate)
            )
            scores += trees[-1].predict(feature_matrix)
        return cls(trees)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree one level at a time, choosing the split with the highest gain for each node."""
    rows, nodes = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64)
    features, thresholds = [], []
    for n_nodes in (2**level for level in range(depth)):
        hist_indices = nodes * _N_BINS + bins
        g, h = (
            np.array(
                [
                    np.bincount(indices, values, n_nodes * _N_BINS)
                    for indices in hist_indices
                ]
            )
            .reshape(len(bins), n_nodes, _N_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = g**2 / (h + _RIDGE) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _RIDGE
        )
        best_split = (
            gains[..., :-1].transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1)
        )
        split_feature, split_bin = np.divmod(best_split, _N_BINS - 1)
        features.append(split_feature)
        thresholds.append(bin_edges[split_feature, split_bin])
        nodes = 2 * nodes + (bins[split_feature[nodes], rows] > split_bin[nodes])
    g, h = (np.bincount(nodes, values, 2**depth) for values in (residuals, hessians))
    leaves = learning_rate * g / (h + _RIDGE)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
