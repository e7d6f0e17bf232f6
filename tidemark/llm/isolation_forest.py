"""An isolation forest (Liu, Ting and Zhou, 2008): outliers take few random splits to isolate.

Split features are sampled in proportion to their range (Guha et al., 2016), so a rare but very
small deviation in one feature does not make a point an outlier. Features must have similar scales.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(size: int) -> float:
    """Return the mean number of additional splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class IsolationForest:
    """Stores one tree per row in heap layout: node ``n`` has children ``2n`` and ``2n + 1``.

    Traversal continues left past a leaf, so ``path_lengths`` is always read at the bottom level.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    depth: int
    sample_size: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        depth = math.ceil(math.log2(max(sample_size, 2)))
        shape = (n_trees, 2 << depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            depth,
            sample_size,
        )
        for tree in range(n_trees):
            subsample = points[rng.choice(len(points), sample_size, replace=False)]
            forest._split(tree, 1, subsample, rng)
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        trees = zip(self.features, self.cuts, self.path_lengths, strict=True)
        for features, thresholds, lengths in trees:
            nodes = np.ones(len(points), np.intp)
            for _ in range(self.depth):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += lengths[nodes]
        return 2 ** (
            -total_length / len(self.cuts) / expected_path_length(self.sample_size)
        )

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        mins = points.min(axis=0, initial=np.inf)
        maxs = points.max(axis=0, initial=-np.inf)
        ranges = np.maximum(maxs - mins, 0)
        if level == self.depth or not ranges.any():
            bottom_node = node << (self.depth - level)
            self.path_lengths[tree, bottom_node] = level + expected_path_length(
                len(points)
            )
            return
        feature = self.features[tree, node] = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        threshold = self.cuts[tree, node] = rng.uniform(mins[feature], maxs[feature])
        go_right = points[:, feature] > threshold
        self._split(tree, 2 * node, points[~go_right], rng)
        self._split(tree, 2 * node + 1, points[go_right], rng)
