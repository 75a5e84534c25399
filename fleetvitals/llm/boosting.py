"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat NumPy node arrays.

Trees are grown level by level on histograms of binned features, with Newton steps on the logistic loss (Chen and
Guestrin, KDD 2016). Every tree is stored as a complete binary heap, so scoring needs no pointers and no branches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetvitals.llm.learning import sigmoid

_MAX_BINS = 64
_LEAF_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3
_NODES_PER_BATCH = 2**15


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree.

    Node ``n`` routes a sample to ``2n + 1`` if its ``feature`` exceeds ``threshold``, otherwise to ``2n``. The root is
    node 1, and the children of the last split level map to ``leaf`` in order, starting at index 0.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``features``, traversing all trees at once, one level per step."""
        n_trees, n_leaves = self.leaf.shape
        result = np.full(len(features), self.bias)
        tree_offsets = np.arange(n_trees) * n_leaves
        batch_size = max(1, _NODES_PER_BATCH // max(n_trees, 1))
        for start in range(0, len(features), batch_size):
            batch = np.ascontiguousarray(
                features[start : start + batch_size], np.float32
            )
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.ones((len(batch), n_trees), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                flat_idx = tree_offsets + node
                node += node + (
                    batch.take(row_offsets + self.feature.take(flat_idx))
                    > self.threshold.take(flat_idx)
                )
            result[start : start + batch_size] += self.leaf.take(
                tree_offsets - n_leaves + node
            ).sum(axis=1)
        return result


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.3,
    rows_per_tree: int = 10_000,
    feature_share: float = 1.0,
    seed: int = 0,
) -> BoostedTrees:
    """Fit boolean ``labels``. Each feature's constraint is 1 (non-decreasing odds), -1 (non-increasing) or 0 (none).

    Each tree uses a random ``feature_share`` of the features and at most about ``rows_per_tree`` rows, sampled by
    residual magnitude and reweighted by inverse probability. With no training rows, the model predicts log odds of 0.
    """
    features = np.asarray(features, np.float32)
    shape = (trees if len(labels) else 0, 2**depth)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = BoostedTrees(
        bias,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf, np.float32),
        np.zeros(shape),
    )
    bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
    binned = np.column_stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, features.T)]
    )

    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), bias)
    for tree_idx in range(shape[0]):
        predicted = sigmoid(log_odds)
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        importance = np.abs(residual) + 0.5 * np.abs(residual).mean() + 1e-12
        sample_prob = np.minimum(1, rows_per_tree * importance / importance.sum())
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        feature_mask = rng.permutation(len(monotone_constraints)) < feature_share * len(
            monotone_constraints
        )
        feature, split_bin, leaf = _grow_tree(
            binned[sample_idx],
            (residual / sample_prob)[sample_idx],
            (hessian / sample_prob)[sample_idx],
            np.array(monotone_constraints),
            feature_mask,
            depth,
        )
        new_tree = BoostedTrees(
            0.0, feature[None], bin_edges[feature, split_bin][None], rate * leaf[None]
        )
        model.feature[tree_idx], model.threshold[tree_idx], model.leaf[tree_idx] = (
            new_tree.feature,
            new_tree.threshold,
            new_tree.leaf,
        )
        log_odds += new_tree.log_odds(features)
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles of the distinct values and in their widest gaps, padded with infinity."""
    values = np.unique(column)
    edges = values[:-1] + np.diff(values) / 2
    if len(edges) >= _MAX_BINS:
        widest_gaps = np.argsort(np.diff(values))[-_MAX_BINS // 4 :]
        edges = edges[
            np.union1d(
                np.linspace(
                    0, len(edges) - 1, _MAX_BINS - 1 - len(widest_gaps), dtype=int
                ),
                widest_gaps,
            )
        ]
    return np.pad(edges, (0, _MAX_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    feature_mask: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each node's split feature and split bin (the last bin routed left), plus the leaf values.

    A split on a constrained feature must keep its child values in order, and their midpoint bounds all descendant
    values on either side.
    """
    n_rows, n_features = binned.shape
    feature = np.zeros(2**depth, np.intp)
    split_bin = np.full(2**depth, _MAX_BINS - 1)
    flat_bins = binned + np.arange(n_features) * _MAX_BINS
    node = np.zeros(n_rows, np.intp)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    for level in range(depth):
        n_nodes = 2**level
        hist_idx = (flat_bins + node[:, None] * n_features * _MAX_BINS).ravel()
        histograms = np.array(
            [
                np.bincount(
                    hist_idx,
                    np.repeat(stat, n_features),
                    n_nodes * n_features * _MAX_BINS,
                )
                for stat in (residual, hessian)
            ]
        )
        left_sums = histograms.reshape(2, n_nodes, n_features, _MAX_BINS).cumsum(
            axis=-1
        )
        left_value, left_gain = _newton_step(*left_sums, lower, upper)
        right_value, right_gain = _newton_step(
            *(left_sums[..., -1:] - left_sums), lower, upper
        )
        allowed = feature_mask[:, None] & (
            constraints[:, None] * (right_value - left_value) >= 0
        )
        gain = np.where(
            allowed, left_gain + right_gain - left_gain[..., -1:], 0
        ).reshape(n_nodes, -1)

        should_split = gain.max(axis=1) > _MIN_SPLIT_GAIN
        best_feature, best_bin = np.divmod(
            np.where(should_split, gain.argmax(axis=1), _MAX_BINS - 1), _MAX_BINS
        )
        feature[n_nodes : 2 * n_nodes], split_bin[n_nodes : 2 * n_nodes] = (
            best_feature,
            best_bin,
        )
        child_values = np.column_stack(
            [
                side[np.arange(n_nodes), best_feature, best_bin]
                for side in (left_value, right_value)
            ]
        )
        midpoint = child_values.mean(axis=1, keepdims=True)
        bound_sign = np.outer(constraints[best_feature] * should_split, [-1, 1])
        lower = np.where(bound_sign > 0, midpoint, lower[:, None]).ravel()
        upper = np.where(bound_sign < 0, midpoint, upper[:, None]).ravel()
        node = 2 * node + (
            binned[np.arange(n_rows), best_feature[node]] > best_bin[node]
        )
    return feature, split_bin, child_values.ravel()


def _newton_step(
    residual: np.ndarray, hessian: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within each node's bounds and the resulting loss reduction."""
    value = np.clip(
        residual / (hessian + _LEAF_REGULARIZATION),
        lower[:, None, None],
        upper[:, None, None],
    )
    return value, value * residual - value**2 * (hessian + _LEAF_REGULARIZATION) / 2
