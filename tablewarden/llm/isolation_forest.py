"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate than inliers.

Splits are sampled uniformly along the sides of a node's bounding box (Guha et al., 2016), so features must be on the
same scale. Rare but tiny deviations then have little effect, while large ones count even if unseen during training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass
class IsolationForest:
    """A fitted forest. Each array row stores a complete binary tree in which node `i` has children `2i` and `2i + 1`.

    A leaf above the last level routes all points to its leftmost descendant, where `path_length` stores its value.
    """

    feature: np.ndarray
    split: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    path_length: np.ndarray
    points_per_tree: int

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. A point with average path length scores 0.5."""
        total_length = sum(
            self._path_lengths(tree, points) for tree in range(len(self.feature))
        )
        avg_length = average_path_length(self.points_per_tree)
        return (
            2 ** (-total_length / len(self.feature) / avg_length)
            if avg_length
            else np.full(len(points), 0.5)
        )

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length in one tree.

        A point outside a node's bounding box would have extended it, so its path ends there if the split falls in the gap.
        """
        lower = self.lowest[tree]
        upper = self.highest[tree]
        row_indices = np.arange(len(points))
        extent_sums = (upper - lower).sum(axis=1)
        node = np.ones(len(points), np.intp)
        survival_prob = np.ones(len(points))
        expected_length = np.zeros(len(points))
        for depth in range(1, _max_tree_depth(self.points_per_tree) + 1):
            box_distance = np.abs(points - points.clip(lower[node], upper[node])).sum(
                axis=1
            )
            isolation_prob = (
                survival_prob
                * box_distance
                / np.maximum(box_distance + extent_sums[node], np.finfo(float).tiny)
            )
            expected_length = expected_length + isolation_prob * depth
            survival_prob = survival_prob - isolation_prob
            node = 2 * node + (
                points[row_indices, self.feature[tree, node]] > self.split[tree, node]
            )
        return expected_length + survival_prob * self.path_length[tree, node]


def fit_isolation_forest(
    sample: np.ndarray, trees: int, points_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on an independent random subsample of `sample`."""
    rng = np.random.default_rng(seed)
    points_per_tree = min(points_per_tree, len(sample))
    max_depth = _max_tree_depth(points_per_tree)
    shape = (trees, 2 ** (max_depth + 1))
    lower, upper = (
        np.full((*shape, sample.shape[1]), bound) for bound in (-np.inf, np.inf)
    )
    features = np.zeros(shape, np.intp)
    splits = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)
    for tree in range(trees):
        stack = [
            (1, 0, sample[rng.choice(len(sample), points_per_tree, replace=False)])
        ]
        while stack:
            node, depth, points = stack.pop()
            extents = (
                np.ptp(points, axis=0)
                if depth < max_depth and len(points)
                else np.zeros(1)
            )
            if not extents.any():
                path_lengths[tree, node << (max_depth - depth)] = (
                    depth + average_path_length(len(points))
                )
                continue
            feature = rng.choice(len(extents), p=extents / extents.sum())
            values = points[:, feature]
            split = rng.uniform(values.min(), values.max())
            features[tree, node], splits[tree, node] = feature, split
            lower[tree, node], upper[tree, node] = points.min(axis=0), points.max(
                axis=0
            )
            stack.append((2 * node, depth + 1, points[values <= split]))
            stack.append((2 * node + 1, depth + 1, points[values > split]))
    return IsolationForest(
        features, splits, lower, upper, path_lengths, points_per_tree
    )


def average_path_length(n_points: int) -> float:
    """Return the expected depth of a point in a fully grown random tree of `n_points` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


def _max_tree_depth(n_points: int) -> int:
    return max(n_points - 1, 0).bit_length()
