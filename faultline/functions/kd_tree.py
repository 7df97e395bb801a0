"""A k-d tree (Friedman, Bentley and Finkel, 1977), vectorised over batches of points.

The same structure partitions the training table into cells for Spark, and each cell into leaves within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faultline.functions.matrices import run_starts

# Distances that are equal when rounded to this many decimals are tied. Ties are broken by lowest id.
TIE_DECIMALS = 9
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_FLOAT_MARGIN = 1e-13
_LEAF_ROWS = 384
# Candidates are prefiltered in float32. This tolerance, relative to the squared norms, covers the rounding error.
_PREFILTER_MARGIN = 4e-6
_MAX_PREFILTER_VALUE = 1e30
# These limits bound a search's memory use regardless of query count or skew.
_QUERIES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 17
_CANDIDATES_PER_MERGE = 1 << 18
_DISTANCES_PER_BATCH = 1 << 12


class KdTree(NamedTuple):
    """Tree nodes stored as parallel arrays. Leaves have axis -1, and a node's right child is at ``left + 1``."""

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int, min_rows: int) -> KdTree:
        """Split nodes with more than ``leaf_size`` points, unless a child would have fewer than ``min_rows``."""
        queue = [np.ascontiguousarray(points.T)]
        nodes = []
        for index, coords in enumerate(queue):
            axis, threshold = (
                _choose_split(coords.T.copy(), min_rows)
                if coords.shape[1] > leaf_size
                else (-1, 0.0)
            )
            nodes.append(
                (axis, threshold, len(queue), coords.min(axis=1), coords.max(axis=1))
            )
            if axis >= 0:
                goes_right = coords[axis] > threshold
                queue += [
                    coords.compress(~goes_right, axis=1),
                    coords.compress(goes_right, axis=1),
                ]
            queue[index] = None
        return cls(*map(np.array, zip(*nodes)))

    def enclosing(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> KdTree:
        """Return a copy with the given leaf bounding boxes and the internal nodes' boxes refitted to enclose them."""
        lows, highs = self.low.copy(), self.high.copy()
        lows[leaves], highs[leaves] = low, high
        for node in np.flatnonzero(self.axis >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return self._replace(low=lows, high=highs)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        nodes = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.axis[nodes[rows]] >= 0]):
            parents = nodes[rows]
            nodes[rows] = self.left[parents] + (
                points[rows, self.axis[parents]] > self.threshold[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose search sphere intersects its bounding box.

        ``radius_sq`` is each point's `squared_search_radius`. The caller may shrink it in place between leaves.
        """
        stack = [(0, np.arange(len(points)), np.ascontiguousarray(points.T))]
        while stack:
            node, rows, coords = stack.pop()
            delta = np.clip(coords, self.low[node, :, None], self.high[node, :, None])
            delta -= coords
            in_range = np.flatnonzero(
                ~(np.einsum("ij,ij->j", delta, delta) > radius_sq.take(rows))
            )
            if len(in_range) and self.axis[node] < 0:
                yield node, rows.take(in_range)
            elif len(in_range):
                subset = rows.take(in_range), coords.take(in_range, axis=1)
                stack += [(self.left[node] + 1, *subset), (self.left[node], *subset)]


def _choose_split(points: np.ndarray, min_rows: int) -> tuple[int, float]:
    """Return the axis and threshold of the most balanced split, trying axes in order of decreasing spread.

    Both sides must have at least ``min_rows`` points. The axis is -1 if no split qualifies.
    """
    for axis in np.argsort(-np.abs(points - points.mean(axis=0)).mean(axis=0)):
        values = points[:, axis]
        median = np.partition(values, len(values) // 2)[len(values) // 2]
        thresholds = [median, np.nextafter(median, -np.inf)]
        min_child_sizes = [
            min(n_left := np.count_nonzero(values <= t), len(values) - n_left)
            for t in thresholds
        ]
        if max(min_child_sizes) >= min_rows:
            return axis, thresholds[np.argmax(min_child_sizes)]
    return -1, 0.0


def squared_search_radius(radius: np.ndarray) -> np.ndarray:
    """Return the squared radius, padded to include any point that could tie with one at exactly ``radius``."""
    return (radius + _TIE_MARGIN) ** 2 * (1 + _FLOAT_MARGIN)


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    starts = run_starts(leaves[order])
    return zip(leaves[order[starts]], np.split(rows[order], starts[1:]))


class NeighbourMatches(NamedTuple):
    """Parallel arrays of query row, neighbour position and distance, ordered by row and then by distance."""

    row: np.ndarray
    position: np.ndarray
    distance: np.ndarray


def top_k_indices(
    rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest candidates, ordered by row and then by distance."""
    order = np.lexsort((ids, distances.round(TIE_DECIMALS), rows))
    exceeds_k = np.zeros(len(order), dtype=bool)
    exceeds_k[k:] = rows[order[k:]] == rows[order[:-k]]
    return order[~exceeds_k]


def _squared_norm_lower_bounds(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points) * (1 - _PREFILTER_MARGIN)


def _to_prefilter_precision(*columns: np.ndarray) -> np.ndarray:
    """Stack the columns as float32. Values that could overflow become NaN, which always passes the prefilter."""
    values = np.column_stack(columns)
    return np.where(np.abs(values) < _MAX_PREFILTER_VALUE, values, np.nan).astype(
        np.float32
    )


class PointIndex:
    """Index for exact k-nearest-neighbour search over points that fit in one task's memory."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.points = points
        self.ids = ids
        self.k = min(k, len(points))
        self.tree = KdTree.build(points, _LEAF_ROWS, self.k)
        self.members = dict(
            _group_by_leaf(np.arange(len(points)), self.tree.home(points))
        )
        self.lifted = {}
        for leaf, members in self.members.items():
            coords = points.take(members, axis=0)
            # Augment the points so that one matrix product gives lower bounds on all squared distances to them.
            self.lifted[leaf] = _to_prefilter_precision(
                -2 * coords, _squared_norm_lower_bounds(coords), np.ones(len(coords))
            )

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray | float = np.inf
    ) -> NeighbourMatches:
        """Find up to ``k`` nearest neighbours of each query within ``radius``."""
        radius = np.broadcast_to(radius, len(queries))
        results = []
        for start in range(0, max(len(queries), 1), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            matches = self._search(
                np.ascontiguousarray(queries[batch]), radius[batch].astype(np.float64)
            )
            results.append(matches._replace(row=matches.row + start))
        return NeighbourMatches(*map(np.concatenate, zip(*results)))

    def _search(self, queries: np.ndarray, radius: np.ndarray) -> NeighbourMatches:
        lifted_queries = _to_prefilter_precision(
            queries, np.ones(len(queries)), _squared_norm_lower_bounds(queries)
        )
        unbounded = np.flatnonzero(radius == np.inf)
        for leaf, rows in self._in_steps(
            _group_by_leaf(unbounded, self.tree.home(queries[unbounded]))
        ):
            closest = np.argpartition(
                lifted_queries[rows] @ self.lifted[leaf].T, self.k - 1, axis=1
            )[:, : self.k]
            radius[rows] = self._distances(
                queries[rows, None], self.members[leaf][closest]
            ).max(axis=1)

        radius_sq = squared_search_radius(radius)
        candidates = [np.empty((2, 0), dtype=np.int64)]
        n_new = 0
        for leaf, rows in self._in_steps(self.tree.within(queries, radius_sq)):
            limit = _to_prefilter_precision(
                radius_sq.take(rows) * (1 + _PREFILTER_MARGIN)
            ).T
            out_of_range = (
                self.lifted[leaf] @ lifted_queries.take(rows, axis=0).T > limit
            )
            member_idx, query_idx = np.divmod(np.flatnonzero(~out_of_range), len(rows))
            candidates.append(
                np.array([rows.take(query_idx), self.members[leaf].take(member_idx)])
            )
            if (n_new := n_new + len(member_idx)) > _CANDIDATES_PER_MERGE:
                candidates = [
                    np.array(
                        self._narrow(queries, radius_sq, *np.hstack(candidates))[:2]
                    )
                ]
                n_new = 0
        rows, positions, distances = self._narrow(
            queries, radius_sq, *np.hstack(candidates)
        )
        top_k = top_k_indices(rows, self.ids[positions], distances, self.k)
        return NeighbourMatches(rows[top_k], positions[top_k], distances[top_k])

    def _in_steps(
        self, leaf_groups: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for leaf, rows in leaf_groups:
            batch_size = max(_PAIRS_PER_BATCH // len(self.members[leaf]), 1)
            for start in range(0, len(rows), batch_size):
                yield leaf, rows[start : start + batch_size]

    def _distances(self, queries: np.ndarray, positions: np.ndarray) -> np.ndarray:
        delta = self.points.take(positions, axis=0)
        delta -= queries
        return np.sqrt(np.einsum("...j,...j->...", delta, delta))

    def _narrow(
        self,
        queries: np.ndarray,
        radius_sq: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
    ) -> NeighbourMatches:
        """Shrink each row's ``radius_sq`` in place to its ``k``-th nearest candidate and prune those beyond it."""
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _DISTANCES_PER_BATCH):
            batch = slice(start, start + _DISTANCES_PER_BATCH)
            distances[batch] = self._distances(
                queries.take(rows[batch], axis=0), positions[batch]
            )
        # Non-negative floats sort like their bit patterns, so a single integer sort ranks the distances of all rows.
        rounded_up = np.where(
            distances < _MAX_PREFILTER_VALUE,
            distances * (1 + _PREFILTER_MARGIN),
            np.inf,
        ).astype(np.float32)
        sorted_keys = np.sort(rows << 32 | rounded_up.view(np.uint32))
        counts = np.bincount(rows)
        rows_with_k = np.flatnonzero(counts >= self.k)
        kth = (
            sorted_keys[(np.cumsum(counts) - counts)[rows_with_k] + self.k - 1]
            .astype(np.uint32)
            .view(np.float32)
        )
        radius_sq[rows_with_k] = np.minimum(
            radius_sq[rows_with_k], squared_search_radius(kth.astype(np.float64))
        )
        indices = np.flatnonzero(~(distances**2 > radius_sq.take(rows)))
        if len(indices) > 2 * self.k * len(queries):
            indices = indices[
                top_k_indices(
                    rows[indices],
                    self.ids[positions[indices]],
                    distances[indices],
                    self.k,
                )
            ]
        return NeighbourMatches(rows[indices], positions[indices], distances[indices])
