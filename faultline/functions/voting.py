"""Serialize fitted trees as flat arrays and compute class votes directly from their byte buffers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from faultline.functions.gini import TreeFragment

# Nodes are sorted by path, so a right child follows its sibling. A leaf is its own left child and never branches right.
# Each node stores only its left child and its rule index, the latter in the smallest dtype. Identical splits share a
# rule, as do pure leaves of the same class. Leaf rule ``i`` has its labels and votes at ``first[i]:first[i + 1]``.
PACKED_TREE = {
    "left": "<i4",
    "rule": "u1",
    "feature": "<u2",
    "threshold": "<f8",
    "first": "<i4",
    "label": "<i4",
    "votes": "<i8",
}

# Class probabilities are summed in fixed point with this unit, so that tree order cannot affect ties.
_VOTE_UNIT = 2.0**-40


def quantize_votes(probabilities: np.ndarray) -> np.ndarray:
    """Convert class probabilities to fixed-point integers."""
    return np.rint(probabilities / _VOTE_UNIT).astype(np.int64)


def _split_rules(tree: TreeFragment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate splits into rules. Return each split's rule index and each rule's feature and threshold."""
    thresholds = np.unique(tree.threshold)
    keys = tree.feature * len(thresholds) + np.searchsorted(thresholds, tree.threshold)
    _, unique_idx, rule = np.unique(keys, return_index=True, return_inverse=True)
    return rule, tree.feature[unique_idx], tree.threshold[unique_idx]


def _leaf_rules(
    tree: TreeFragment, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf entry's rule index, each rule's class count, and the labels and votes of those classes."""
    n_labels = tree.label.max() + 1
    is_impure = np.bincount(leaves)[leaves] > 1
    _, rule = np.unique(
        np.where(is_impure, n_labels + leaves, tree.label), return_inverse=True
    )
    _, unique_idx = np.unique(rule * n_labels + tree.label, return_index=True)
    votes = quantize_votes(
        tree.weight[unique_idx] / np.bincount(leaves, tree.weight)[leaves[unique_idx]]
    )
    return rule, np.bincount(rule[unique_idx]), tree.label[unique_idx], votes


def pack_tree(tree: TreeFragment) -> dict[str, bytes]:
    """Serialize a complete tree into the arrays defined by `PACKED_TREE`."""
    paths = np.union1d(tree.split_path, tree.leaf_path)
    splits = np.searchsorted(paths, tree.split_path)
    leaves = np.searchsorted(paths, tree.leaf_path)
    (split_rule, feature, threshold), (leaf_rule, sizes, label, votes) = _split_rules(
        tree
    ), _leaf_rules(tree, leaves)
    feature = np.append(np.zeros_like(sizes), feature)
    threshold = np.append(np.full(len(sizes), np.inf), threshold)
    left = np.arange(len(paths), dtype=np.int32)
    rule = np.empty(len(paths), np.min_scalar_type(len(feature)))
    left[splits] = np.searchsorted(paths, 2 * tree.split_path)
    rule[leaves], rule[splits] = leaf_rule, len(sizes) + split_rule
    arrays = (
        left,
        rule.view(np.uint8),
        feature,
        threshold,
        np.append(0, np.cumsum(sizes)),
        label,
        votes,
    )
    return {
        name: values.astype(dtype).tobytes()
        for (name, dtype), values in zip(PACKED_TREE.items(), arrays)
    }


def count_votes(
    trees: Iterable[Sequence[bytes]], points: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum the votes of packed trees per point and class. Cost scales with tree depth, not node count."""
    totals = np.zeros(len(points) * n_classes, dtype=np.int64)
    rows = np.arange(len(points))
    values = points.ravel()
    offsets = rows * points.shape[1]
    for tree in trees:
        left, rules, feature, threshold, first, label, votes = map(
            np.frombuffer, tree, PACKED_TREE.values()
        )
        rules = rules.view(np.min_scalar_type(len(feature)))
        nodes = np.zeros_like(rows)
        prev_nodes = None
        while not np.array_equal(nodes, prev_nodes):
            rule = rules.take(nodes).astype(np.intp)
            goes_right = values.take(offsets + feature.take(rule)) > threshold.take(
                rule
            )
            nodes, prev_nodes = (
                np.add(left.take(nodes), goes_right, dtype=np.int64),
                nodes,
            )
        starts = rows * n_classes
        entry = first.take(rule)
        end = first.take(rule + 1)
        while len(starts):
            np.add.at(totals, starts + label.take(entry), votes.take(entry))
            pending = np.flatnonzero(entry + 1 < end)
            starts = starts[pending]
            entry = entry[pending] + 1
            end = end[pending]
    return totals.reshape(-1, n_classes)
