from __future__ import annotations

import numpy as np
import pytest

from fleetvitals.llm.boosting import fit_trees


@pytest.fixture
def points():
    return np.random.default_rng(8).uniform(-1, 1, (4000, 3))


def test_learns_feature_interactions_from_weighted_samples(points):
    labels = (points[:, 0] > 0.2) ^ (points[:, 1] > -0.3)
    model = fit_trees(points[:3000], labels[:3000], [0, 0, 0], rows_per_tree=500)
    assert np.mean((model.log_odds(points[3000:]) > 0) == labels[3000:]) > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data(points):
    labels = (
        points[:, 0]
        - points[:, 1]
        + np.sin(9 * points[:, 0])
        + np.sin(7 * points[:, 1] * points[:, 2])
        > 0
    )

    def compute_slopes(model, feature: int) -> np.ndarray:
        sweeps = np.repeat(points[:100, None], 60, axis=1)
        sweeps[:, :, feature] = np.linspace(-1.1, 1.1, 60)
        return np.diff(model.log_odds(sweeps.reshape(-1, 3)).reshape(100, 60))

    assert compute_slopes(fit_trees(points, labels, [0, 0, 0]), 0).min() < -0.1
    constrained_model = fit_trees(points, labels, [1, -1, 0])
    for feature, direction in enumerate([1, -1]):
        assert (direction * compute_slopes(constrained_model, feature)).min() >= -1e-12
        assert (direction * compute_slopes(constrained_model, feature)).max() > 0.1


def test_vectorised_scores_match_tree_traversal(points):
    model = fit_trees(points, points.sum(axis=1) > 0, [0, 0, 0], trees=5, depth=3)

    def traverse_tree(tree: int, row: np.ndarray) -> float:
        node = 1
        while node < 8:
            node = 2 * node + (
                np.float32(row[model.feature[tree, node]]) > model.threshold[tree, node]
            )
        return model.leaf[tree, node - 8]

    assert model.log_odds(points[:50]) == pytest.approx(
        [
            model.bias + sum(traverse_tree(tree, row) for tree in range(5))
            for row in points[:50]
        ]
    )


def test_empty_or_single_class_data_gives_constant_predictions(points):
    assert set(
        fit_trees(points[:0], np.zeros(0, bool), [0, 0, 0]).log_odds(points)
    ) == {0}
    assert (
        fit_trees(np.ones((9, 3)), np.ones(9, bool), [1, 0, 0]).log_odds(points).min()
        > 0
    )
