"""Gradient-boosted trees: fitted on a bounded sample, applied as a column expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Tree:
    """A perfect binary tree in level order. A row goes right if its feature exceeds the threshold."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        features = np.array(self.features)
        thresholds = np.array(self.cuts)
        nodes = np.zeros(len(rows), int)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])
            )
        return np.array(self.leaves)[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to log odds, calibrated by ``slope`` and ``intercept``."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        count: int = 40,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit ``count`` trees, each taking a Newton step on the logistic loss."""
        trees = []
        margins = np.zeros(len(rows))
        bins = _FeatureBins(rows)
        for _ in range(count):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    bins, probs - labels, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += trees[-1].values(rows)
        return cls(trees)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a model calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        num_positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
        )
        design = np.column_stack([self._margins(rows), np.ones(len(rows))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                2
            )
            weights -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return BoostedTrees(self.trees, *weights.tolist())

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self._margins(rows) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Evaluate ``predict`` on an array column, looping over the trees embedded as a literal."""
        num_internal_nodes = len(self.trees[0].features)

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            levels = F.array_repeat(F.lit(0), num_internal_nodes.bit_length())
            return tree.leaves[
                F.aggregate(levels, F.lit(0), descend) - num_internal_nodes
            ]

        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.values(rows) for tree in self.trees)


class _FeatureBins:
    """Training rows with one histogram bin per distinct feature value, to avoid per-node sorting."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.values, bin_indices = zip(
            *(np.unique(feature, return_inverse=True) for feature in rows.T)
        )
        self.width = max(1, *map(len, self.values))
        self.codes = np.column_stack(bin_indices) + self.width * np.arange(
            len(bin_indices)
        )

    def best_split(
        self, row_indices: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, float]:
        """Return the highest-gain feature and threshold. If no gain is positive, all rows go left."""
        codes = self.codes[row_indices].ravel()
        num_features = len(self.values)

        def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                codes, np.repeat(weights, num_features), num_features * self.width
            )
            return histogram.reshape(num_features, self.width).cumsum(axis=1)

        weights = (
            np.ones(len(row_indices)),
            gradients[row_indices],
            hessians[row_indices],
        )
        left_count, left_grad, left_hess = map(build_cumulative_histogram, weights)
        right_score = (left_grad[:, -1:] - left_grad) ** 2 / (
            left_hess[:, -1:] - left_hess + _L2_PENALTY
        )
        split_score = left_grad**2 / (left_hess + _L2_PENALTY) + right_score
        gains = np.where(
            (left_count > 0) & (left_count < len(row_indices)),
            split_score - split_score[:, -1:],
            0,
        )
        if gains.max() <= 0:
            return 0, float(np.finfo(np.float32).max)
        feature, left_bin = np.unravel_index(gains.argmax(), gains.shape)
        right_bin = np.searchsorted(
            left_count[feature], left_count[feature, left_bin], side="right"
        )
        return int(feature), float(self.values[feature][[left_bin, right_bin]].mean())


def _grow_tree(
    bins: _FeatureBins,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    features, thresholds, rows_by_node = [], [], [np.arange(len(gradients))]
    for node in range((1 << depth) - 1):
        row_indices = rows_by_node[node]
        feature, threshold = bins.best_split(row_indices, gradients, hessians)
        goes_right = bins.rows[row_indices, feature] > threshold
        features.append(feature)
        thresholds.append(threshold)
        rows_by_node += [row_indices[~goes_right], row_indices[goes_right]]
    newton_steps = (
        gradients[row_indices].sum() / (hessians[row_indices].sum() + _L2_PENALTY)
        for row_indices in rows_by_node[len(thresholds) :]
    )
    return Tree(
        features,
        thresholds,
        [round(-learning_rate * float(step), 4) for step in newton_steps],
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
