"""Gini splits on binned features (Breiman et al., 1984), vectorised over all nodes of a tree level.

A node is identified by its path: the root is 1, and the children of ``p`` are ``2p`` and ``2p + 1``.
"""

from __future__ import annotations

from collections.abc import Container, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from faultline.functions.matrices import run_starts, splitmix64_mix

ROOT = 1
BIN_BITS = 10
# Below this total weight, sums of squared weights fit in 64 bits.
_SMALL_WEIGHT_LIMIT = 1 << 31
# With at least this many rows per class, building a dense histogram is cheaper than sorting the rows.
_COUNTED_ROWS_PER_CLASS = 48
# Smaller nodes are grown together, in batches of about this many (row, candidate feature) pairs.
_SORT_THRESHOLD_ENTRIES = 1 << 16
# Larger nodes are scanned in batches of this many rows, so that temporary arrays stay small and fit in the CPU cache.
_ROWS_PER_BATCH = 1 << 16
_ROW_FRACTION = 0.5 / _ROWS_PER_BATCH
# A sample of this many rows is usually enough to detect an impure node without a full scan.
_PROBE_ROWS = 256
# Masking whole columns is cheaper than indexing rows while a node holds at least 1 / _MASKING_RATIO of all rows.
_MASKING_RATIO = 16


class BinEdges(NamedTuple):
    """The minimum and maximum training value for each feature (rows) and bin (columns)."""

    low: np.ndarray
    high: np.ndarray

    def threshold(
        self, feature: np.ndarray, last_left: np.ndarray, first_right: np.ndarray
    ) -> np.ndarray:
        """Return the midpoint between two bins. Rows at or below it go to the left child."""
        left_max = self.high[feature, last_left]
        right_min = self.low[feature, first_right]
        midpoint = left_max / 2 + right_min / 2
        return np.where(midpoint < right_min, midpoint, left_max)


class Splits(NamedTuple):
    """The best split of each splittable node. ``gain`` is the Gini impurity decrease times the node's weight."""

    node: np.ndarray
    slot: np.ndarray
    last_left: np.ndarray
    first_right: np.ndarray
    gain: np.ndarray


class TreeFragment(NamedTuple):
    """A connected part of a tree: its splits and the class weights of each leaf."""

    split_path: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf_path: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def record_type(n_features: int) -> np.dtype:
    """Return the dtype of a packed training row: one bin per feature, a class index and a frequency weight."""
    return np.dtype(
        [("bins", "<u2", (n_features,)), ("label", "<u4"), ("weight", "<i8")]
    )


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each value array."""
    index_bits = len(keys).bit_length()
    if keys.max() < 1 << (63 - index_bits):
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        packed = keys << index_bits | np.arange(len(keys))
        packed.sort()
        keys, order = packed >> index_bits, packed & ((1 << index_bits) - 1)
    else:
        order = np.argsort(keys)
        keys = keys[order]
    starts = run_starts(keys)
    return keys.take(starts), *(
        np.add.reduceat(values.take(order), starts) for values in value_arrays
    )


def _left_right_sums(
    group_keys: np.ndarray, *value_arrays: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each value array's inclusive prefix sums and exclusive suffix sums within runs of equal keys.

    The sums use exact integer arithmetic, so the result for one run is independent of the other runs.
    """
    starts = run_starts(group_keys)
    lengths = np.diff(starts, append=len(group_keys))
    sums = []
    for values in value_arrays:
        cumulative = np.cumsum(values)
        start_sum = cumulative[starts] - values[starts]
        end_sum = cumulative[starts + lengths - 1]
        sums.append(
            (
                cumulative - np.repeat(start_sum, lengths),
                np.repeat(end_sum, lengths) - cumulative,
            )
        )
    return sums


def find_best_splits(
    node_slot: np.ndarray,
    n_slots: int,
    label: np.ndarray,
    bins: np.ndarray,
    weight: np.ndarray,
) -> Splits:
    """Find each node's best split from weighted entries, where ``node_slot`` is ``node * n_slots + feature slot``.

    A child's purity is its sum of squared class weights divided by its total weight. Moving a histogram cell to the
    left child changes one squared term on each side, so cumulative sums give the purity of every candidate split
    for any number of classes. Ties are broken by lowest slot, then lowest bin.
    """
    label_bits = int(label.max()).bit_length()
    cell_keys, weight = sum_by_key(
        (node_slot << label_bits | label) << BIN_BITS | bins, weight
    )
    weight = weight if weight.sum() < _SMALL_WEIGHT_LIMIT else weight.astype(object)
    ((class_left, class_right),) = _left_right_sums(cell_keys >> BIN_BITS, weight)
    left_increase = weight * (2 * class_left - weight)
    right_decrease = weight * (2 * class_right + weight)

    bin_mask = (1 << BIN_BITS) - 1
    node_slot_bin = (cell_keys >> (BIN_BITS + label_bits) << BIN_BITS) | (
        cell_keys & bin_mask
    )
    bin_keys, *bin_sums = sum_by_key(
        node_slot_bin, weight, left_increase, right_decrease
    )
    child_sums = np.array(
        _left_right_sums(bin_keys >> BIN_BITS, *bin_sums), dtype=np.float64
    )
    (n_left, n_right), (squares_left, squares_rest), (_, squares_right) = child_sums

    valid = np.flatnonzero(n_right > 0)
    purity = squares_left[valid] / n_left[valid] + np.minimum(
        squares_right[valid] / n_right[valid], n_right[valid]
    )
    node, slot = np.divmod(bin_keys[valid] >> BIN_BITS, n_slots)
    max_purity = np.full(node.max(initial=-1) + 1, -np.inf)
    np.maximum.at(max_purity, node, purity)
    best = np.flatnonzero(purity == max_purity[node])
    best = best[run_starts(node[best])]
    split_idx = valid[best]
    gain = purity[best] - (squares_left[split_idx] + squares_rest[split_idx]) / (
        n_left[split_idx] + n_right[split_idx]
    )
    gain[gain < 1e-12 * purity[best]] = 0
    return Splits(
        node[best],
        slot[best],
        bin_keys[split_idx] & bin_mask,
        bin_keys[split_idx + 1] & bin_mask,
        gain,
    )


class _ActiveRows(NamedTuple):
    """Rows not yet in a leaf: each row's offset into the flattened bins, class, weight and node index in the level."""

    offset: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    node: np.ndarray

    def in_nodes(self, node_mask: np.ndarray) -> _ActiveRows:
        indices = np.flatnonzero(node_mask[self.node])
        return _ActiveRows(*(values.take(indices) for values in self))


def _split_level(
    bins: np.ndarray,
    rows: _ActiveRows,
    should_split: np.ndarray,
    feature_sets: list[np.ndarray],
) -> Splits:
    """Find a split for each node of a level, using the first of its feature sets that yields one.

    The result has an entry for every node. Its ``slot`` is the feature index itself, or -1 if the node is not split.
    """
    n_nodes = len(should_split)
    level_splits = Splits(
        np.arange(n_nodes), *np.full((3, n_nodes), -1), np.zeros(n_nodes)
    )
    for features in feature_sets:
        is_pending = should_split & (level_splits.slot < 0)
        n_slots = features.shape[1]
        if not (n_slots and is_pending.any()):
            break
        rows = rows.in_nodes(is_pending)
        node_slot = (rows.node * n_slots + np.arange(n_slots)[:, None]).ravel()
        values = bins.take(features.T.take(rows.node, axis=1) + rows.offset).ravel()
        best = find_best_splits(
            node_slot,
            n_slots,
            np.tile(rows.label, n_slots),
            values,
            np.tile(rows.weight, n_slots),
        )
        for level_field, best_field in zip(
            level_splits, best._replace(slot=features[best.node, best.slot])
        ):
            level_field[best.node] = best_field
    return level_splits


def feature_permutations(
    tree_key: np.uint64, paths: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a pseudorandom feature permutation per node, determined only by the tree key and the node's path."""
    node_keys = splitmix64_mix(splitmix64_mix(paths.astype(np.uint64)) + tree_key)
    return np.argsort(
        splitmix64_mix(node_keys[:, None] + np.arange(n_features, dtype=np.uint64)),
        axis=1,
    )


def _in_steps(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


class BinnedRows(NamedTuple):
    """Weighted training rows in columnar form. ``codes`` holds ``bin * n_classes + label``, one row per feature."""

    codes: np.ndarray
    weight: np.ndarray
    n_classes: int

    @staticmethod
    def code_type(n_classes: int) -> np.dtype:
        """Return the smallest dtype that can hold every code."""
        return np.min_scalar_type(n_classes << BIN_BITS)

    def take(self, rows: np.ndarray) -> BinnedRows:
        """Select the rows at the given indices."""
        return BinnedRows(
            self.codes.take(rows, axis=1), self.weight.take(rows), self.n_classes
        )

    def class_totals(self) -> BinnedRows:
        """Aggregate the weights to one row per class, which is sufficient for a leaf of any size."""
        labels, weight = sum_by_key(
            self.codes[0].astype(np.int64) % self.n_classes,
            self.weight.astype(np.int64),
        )
        return BinnedRows(
            np.tile(labels.astype(self.codes.dtype), (len(self.codes), 1)),
            weight,
            self.n_classes,
        )

    def is_large(self, rows: np.ndarray) -> bool:
        """Check whether a node has enough rows to justify its own dense histogram."""
        return len(rows) >= _COUNTED_ROWS_PER_CLASS * self.n_classes

    def histogram(
        self, rows: np.ndarray, features: np.ndarray, count_rows: bool = False
    ) -> np.ndarray:
        """Build a node's sparse histogram, with one column per non-empty cell: key, weight and optional row count.

        The cell key is ``(slot << BIN_BITS | bin) * n_classes + label``, where ``slot`` is an index into ``features``.
        """
        if len(rows) > _ROWS_PER_BATCH:
            batch_histograms = [
                self.histogram(batch, features, count_rows) for batch in _in_steps(rows)
            ]
            return np.array(sum_by_key(*np.concatenate(batch_histograms, axis=1)))
        rows = rows.astype(np.intp, copy=False)
        weight = self.weight.take(rows).astype(np.float64)
        parts = []
        use_bincount = self.is_large(rows) and (
            not count_rows or weight.sum() < _SMALL_WEIGHT_LIMIT
        )
        if use_bincount and count_rows:
            # Add an exactly representable fraction per row, so one sum encodes both a cell's weight and its row count.
            weight += _ROW_FRACTION
        for slot, feature in enumerate(features):
            codes = self.codes[feature].take(rows).astype(np.int64)
            if use_bincount:
                totals = np.bincount(codes, weight)
                present_codes = np.flatnonzero(totals > 0)
                totals = totals.take(present_codes)
                sums = (
                    [totals, (totals - np.floor(totals)) / _ROW_FRACTION]
                    if count_rows
                    else [totals]
                )
            else:
                present_codes, *sums = sum_by_key(
                    codes, weight, *([np.ones_like(codes)] if count_rows else [])
                )
            parts.append(
                np.array(
                    [present_codes + (slot * self.n_classes << BIN_BITS), *sums],
                    dtype=np.int64,
                )
            )
        return np.concatenate(parts, axis=1)

    def split(
        self, rows: np.ndarray, feature: int, first_right: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition a node's row indices in place and return the slices for its left and right children."""
        n_left, right_parts = 0, []
        for batch in _in_steps(rows):
            goes_right = self.codes[feature].take(batch) >= first_right * self.n_classes
            right_parts.append(batch.compress(goes_right))
            left_rows = batch.compress(~goes_right)
            rows[n_left : n_left + len(left_rows)] = left_rows
            n_left += len(left_rows)
        return rows[:n_left], np.concatenate(right_parts, out=rows[n_left:])

    def ends(
        self, splits: Mapping[int, tuple[int, int]], allowed_paths: Container[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows with positive weight through ``splits`` and yield the path and row indices of each leaf reached.

        ``splits`` maps a path to its feature and first right bin. Only children in ``allowed_paths`` are visited.
        """
        stack = [(ROOT, self.weight > 0)]
        while stack:
            path, rows = stack.pop()
            if rows.dtype == bool and (
                path not in splits
                or np.count_nonzero(rows) * _MASKING_RATIO < len(rows)
            ):
                rows = np.flatnonzero(rows)
            if not len(rows):
                continue
            if path not in splits:
                yield path, rows
                continue
            (feature, first_right), is_mask = splits[path], rows.dtype == bool
            codes = self.codes[feature] if is_mask else self.codes[feature].take(rows)
            goes_right = codes >= first_right * self.n_classes
            for child, child_mask in (
                (2 * path, ~goes_right),
                (2 * path + 1, goes_right),
            ):
                if child in allowed_paths:
                    stack.append(
                        (
                            child,
                            rows & child_mask if is_mask else rows.compress(child_mask),
                        )
                    )


def find_histogram_splits(
    histograms: list[np.ndarray], n_slots: int, n_classes: int
) -> Splits:
    """Run `find_best_splits` on per-node histograms built by `BinnedRows.histogram`."""
    node = np.repeat(
        np.arange(len(histograms)), [histogram.shape[1] for histogram in histograms]
    )
    cell_keys, weight, *_ = np.concatenate(histograms, axis=1)
    slot_bin, label = np.divmod(cell_keys, n_classes)
    return find_best_splits(
        node * n_slots + (slot_bin >> BIN_BITS),
        n_slots,
        label,
        slot_bin & ((1 << BIN_BITS) - 1),
        weight,
    )


def grow_subtree(
    cells: BinnedRows,
    root: int,
    edges: BinEdges,
    max_depth: int,
    tried: int,
    tree_key: np.uint64,
) -> TreeFragment:
    """Grow the subtree under ``root`` until its leaves are pure, cannot be split, or reach ``max_depth``.

    Each node evaluates the first ``tried`` features from `feature_permutations` and falls back to the rest only if
    those yield no split. Large nodes are split using histograms, so only the rows of small nodes are ever sorted.
    All nodes share one array of row indices.
    """
    n_rows = len(cells.weight)
    level, small_nodes, fragments = (
        {root: np.arange(n_rows, dtype=np.min_scalar_type(n_rows))},
        {},
        [],
    )
    labels = cells.codes[0] % cells.n_classes
    empty = np.empty(0, dtype=np.int64)

    def is_impure(rows: np.ndarray) -> bool:
        sample = rows[:: len(rows) // _PROBE_ROWS + 1]
        return any(
            (labels.take(batch) != labels[rows[0]]).any()
            for batch in (sample, *_in_steps(rows))
        )

    while level:
        small_nodes |= {
            path: rows for path, rows in level.items() if not cells.is_large(rows)
        }
        unsplit, level = {
            path: rows for path, rows in level.items() if cells.is_large(rows)
        }, {}
        impure_paths = [
            path
            for path, rows in unsplit.items()
            if not path >> max_depth and is_impure(rows)
        ]
        for feature_slice in (slice(tried), slice(tried, None)):
            paths = np.array(
                [path for path in impure_paths if path in unsplit], dtype=np.int64
            )
            subsets = feature_permutations(tree_key, paths, len(cells.codes))[
                :, feature_slice
            ]
            if not subsets.size:
                break
            histograms = [
                cells.histogram(unsplit[path], features)
                for path, features in zip(paths.tolist(), subsets)
            ]
            splits = find_histogram_splits(
                histograms, subsets.shape[1], cells.n_classes
            )
            paths, split_features = (
                paths[splits.node],
                subsets[splits.node, splits.slot],
            )
            threshold = edges.threshold(
                split_features, splits.last_left, splits.first_right
            )
            fragments.append(
                (paths, split_features, threshold, splits.gain, *[empty] * 3)
            )
            for path, feature, first_right in zip(
                paths.tolist(), split_features, splits.first_right.tolist()
            ):
                level[2 * path], level[2 * path + 1] = cells.split(
                    unsplit.pop(path), feature, first_right
                )
        for path, rows in unsplit.items():
            sums = (
                np.bincount(labels.take(idx), cells.weight.take(idx), cells.n_classes)
                for idx in _in_steps(rows)
            )
            weight = sum(sums).astype(np.int64)
            leaf_labels = np.flatnonzero(weight)
            fragments.append(
                (
                    *[empty] * 4,
                    np.full(len(leaf_labels), path),
                    leaf_labels,
                    weight[leaf_labels],
                )
            )

    paths, sizes = np.array(list(small_nodes)), np.array(
        [len(rows) for rows in small_nodes.values()]
    )
    for batch in np.split(
        np.arange(len(small_nodes)),
        run_starts(np.cumsum(sizes) * tried // _SORT_THRESHOLD_ENTRIES),
    )[1:]:
        batch_rows = cells.take(
            np.concatenate([small_nodes[path] for path in paths[batch].tolist()])
        )
        fragments += _grow_by_sorting(
            batch_rows, paths[batch], sizes[batch], edges, max_depth, tried, tree_key
        )
    return TreeFragment(*map(np.concatenate, zip(*fragments)))


def _grow_by_sorting(
    cells: BinnedRows,
    paths: np.ndarray,
    sizes: np.ndarray,
    edges: BinEdges,
    max_depth: int,
    tried: int,
    tree_key: np.uint64,
) -> list[tuple]:
    """Grow the subtrees under ``paths`` from rows stored contiguously by node. Return one fragment tuple per level."""
    bins, labels = np.divmod(cells.codes.T, cells.n_classes)
    bins = bins.ravel()
    n_features = len(cells.codes)
    node = np.repeat(np.arange(len(paths)), sizes)
    rows = _ActiveRows(
        np.arange(len(node)) * n_features,
        labels[:, 0].astype(np.int64),
        cells.weight.astype(np.int64),
        node,
    )
    levels, n_labels = [], int(rows.label.max()) + 1
    while len(paths):
        class_keys, class_weight = sum_by_key(
            rows.node * n_labels + rows.label, rows.weight
        )
        class_node, class_label = np.divmod(class_keys, n_labels)
        should_split = (np.bincount(class_node) > 1) & (paths < 1 << max_depth)
        permutations = feature_permutations(tree_key, paths, n_features)
        _, feature, last_left, first_right, gain = _split_level(
            bins, rows, should_split, np.hsplit(permutations, [tried])
        )

        is_split = feature >= 0
        threshold = edges.threshold(
            feature[is_split], last_left[is_split], first_right[is_split]
        )
        in_leaf = ~is_split[class_node]
        splits = paths[is_split], feature[is_split], threshold, gain[is_split]
        levels.append(
            (
                *splits,
                paths[class_node[in_leaf]],
                class_label[in_leaf],
                class_weight[in_leaf],
            )
        )

        rows = rows.in_nodes(is_split)
        goes_right = bins.take(rows.offset + feature[rows.node]) > last_left[rows.node]
        rows = rows._replace(node=(2 * np.cumsum(is_split) - 2)[rows.node] + goes_right)
        paths = (2 * paths[is_split, None] + [0, 1]).ravel()
    return levels


class SplitRouter(NamedTuple):
    """Splits sorted by path, with the indices of their two children (-1 if the child is not a split)."""

    path: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, fragment: TreeFragment) -> SplitRouter:
        """Index the splits of a fragment, or of several merged fragments that form one tree."""
        order = np.argsort(fragment.split_path)
        path = fragment.split_path[order]
        child_paths = (2 * path[:, None] + [0, 1]).ravel()
        children = np.searchsorted(path, child_paths)
        children[np.append(path, 0)[children] != child_paths] = -1
        return cls(path, fragment.feature[order], fragment.threshold[order], children)

    def descend(self, points: np.ndarray, root: int = ROOT) -> np.ndarray:
        """Route each point through the splits and return the path of its terminal node."""
        paths = np.full(len(points), root)
        rows = np.arange(len(points) if len(self.path) else 0)
        nodes = np.zeros_like(rows)
        values = points.ravel()
        while len(rows):
            branches = 2 * nodes + (
                values[rows * points.shape[1] + self.feature[nodes]]
                > self.threshold[nodes]
            )
            nodes = self.children[branches]
            if (done := nodes < 0).any():
                paths[rows[done]] = 2 * self.path[branches[done] >> 1] + (
                    branches[done] & 1
                )
                rows, nodes = rows[~done], nodes[~done]
        return paths


def leaf_class_probabilities(
    fragment: TreeFragment, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given each point's leaf path, return (row index, class, probability) arrays covering every class in its leaf."""
    order = np.argsort(fragment.leaf_path, kind="stable")
    starts = run_starts(fragment.leaf_path[order])
    leaf = np.searchsorted(fragment.leaf_path[order[starts]], paths)
    sizes = np.diff(starts, append=len(order))[leaf]
    rows = np.repeat(np.arange(len(paths)), sizes)
    entries = order[
        np.arange(len(rows))
        + np.repeat(starts[leaf] - (np.cumsum(sizes) - sizes), sizes)
    ]
    weight = fragment.weight[entries]
    return rows, fragment.label[entries], weight / np.bincount(rows, weight)[rows]
