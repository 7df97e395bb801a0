"""Brute-force reference implementations of the models, written independently to validate the library."""

from typing import NamedTuple

import numpy as np

from faultline.plans.inputs_sql import FEATURE_LIST, HOLD_OUT, REQUESTS
from tests.comparison import query_duckdb


class Rows(NamedTuple):
    ids: np.ndarray
    codes: np.ndarray
    points: np.ndarray


def _rows(sql, data_dir):
    ids, codes, points = zip(*query_duckdb(sql, data_dir).fetchall())
    return Rows(np.array(ids), np.array(codes, dtype=object), np.array(points))


def load_split_rows(data_dir, split, table="complete"):
    """Load one subset of the shared holdout split. Features are unscaled unless ``table`` is 'scaled'."""
    select_sql = f"SELECT sample_id, trouble_codes, [{FEATURE_LIST}] FROM {table} WHERE split = '{split}' ORDER BY 1"
    return _rows(f"WITH {HOLD_OUT} {select_sql}", data_dir)


def load_valid_request_rows(data_dir):
    return _rows(
        f"WITH {REQUESTS} SELECT request_id, status, [{FEATURE_LIST}] FROM valid_requests",
        data_dir,
    )


def weighted_gini_impurity(counts):
    """Return the Gini impurity multiplied by the row count, given class counts along the last axis."""
    return counts.sum(axis=-1) - (counts**2).sum(axis=-1) / counts.sum(axis=-1)


def find_best_split(points, one_hot, features):
    """Return (gain, feature, threshold) for the exact split with the largest Gini gain, or None if there is no split."""
    best_split = None
    for feature in features:
        order = np.argsort(points[:, feature])
        values = points[order, feature]
        left_counts = np.cumsum(one_hot[order], axis=0)
        candidates = np.flatnonzero(np.diff(values) > 0)
        if len(candidates):
            gains = (
                weighted_gini_impurity(left_counts[-1])
                - weighted_gini_impurity(left_counts[candidates])
                - weighted_gini_impurity(left_counts[-1] - left_counts[candidates])
            )
            split_index = candidates[gains.argmax()]
            if best_split is None or gains.max() > best_split[0]:
                best_split = (
                    gains.max(),
                    feature,
                    (values[split_index] + values[split_index + 1]) / 2,
                )
    return best_split


class ExactTree:
    """A recursive decision tree that uses Gini impurity and exact thresholds."""

    def __init__(self, points, codes, tried=None, rng=None):
        self.classes, class_indices = np.unique(codes, return_inverse=True)
        self.decreases = np.zeros(points.shape[1])
        self.tried = tried
        self.random = rng or np.random.default_rng(0)
        self.root = self._grow(points, np.eye(len(self.classes))[class_indices])

    def _grow(self, points, one_hot):
        counts = one_hot.sum(axis=0)
        features = self.random.permutation(points.shape[1])
        if counts.max() < counts.sum():
            split = find_best_split(
                points, one_hot, features[: self.tried]
            ) or find_best_split(points, one_hot, features)
            if split:
                gain, feature, threshold = split
                self.decreases[feature] += gain
                left = points[:, feature] <= threshold
                return (
                    counts.argmax(),
                    feature,
                    threshold,
                    [self._grow(points[s], one_hot[s]) for s in (left, ~left)],
                )
        return counts.argmax(), None, None, None

    def predict(self, points, max_depth=10**6):
        def predict_one(point):
            node, depth = self.root, 0
            while node[3] and depth < max_depth:
                node = node[3][int(point[node[1]] > node[2])]
                depth = depth + 1
            return self.classes[node[0]]

        return np.array([predict_one(point) for point in points], dtype=object)


def forest_importance(points, codes, trees):
    rng, importances = np.random.default_rng(5), []
    for _ in range(trees):
        bootstrap_indices = rng.integers(len(points), size=len(points))
        gains = ExactTree(
            points[bootstrap_indices], codes[bootstrap_indices], 3, rng
        ).decreases
        importances.append(gains / gains.sum())
    return np.mean(importances, axis=0)


def verify_svm_lower_bound(points, labels, bound, max_iter=2_000_000):
    """Return whether the SVM objective (C = 1) is provably at least ``bound``, using pairwise dual ascent (SMO)."""
    alphas = np.zeros(len(points))
    weights = np.zeros(points.shape[1])
    for _ in range(max_iter):
        if alphas.sum() - weights @ weights / 2 >= bound:
            return True
        gradient = labels - points @ weights
        max_step_up = np.where(labels > 0, 1 - alphas, alphas)
        i = np.where(max_step_up > 1e-12, gradient, -np.inf).argmax()
        violations = np.where(
            1 - max_step_up > 1e-12, np.maximum(gradient[i] - gradient, 0), 0
        )
        if violations.max() < 1e-9:
            return False
        j = (
            violations**2 / np.maximum(((points - points[i]) ** 2).sum(axis=1), 1e-12)
        ).argmax()
        diff = points[i] - points[j]
        step = min(
            (gradient[i] - gradient[j]) / max(diff @ diff, 1e-12),
            max_step_up[i],
            1 - max_step_up[j],
        )
        alphas[i] += labels[i] * step
        alphas[j] -= labels[j] * step
        weights += step * diff
    return False
