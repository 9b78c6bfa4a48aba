"""Bounding box utilities and a bounding volume hierarchy for batched range queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum number of (query, box) pairs that a search processes at a time.
SEARCH_CHUNK = 1 << 14


def squared_box_distances(
    low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray
) -> np.ndarray:
    """Compute squared distances between boxes, a lower bound for any pair of points with one in each box."""
    total = 0.0
    for axis in range(len(low_a)):
        gap = low_a[axis] - high_b[axis]
        np.maximum(gap, low_b[axis] - high_a[axis], out=gap)
        total += np.square(gap.clip(0.0, np.inf, out=gap), out=gap)
    return total


def partition_into_leaves(points: np.ndarray, leaf_size: int = 8) -> np.ndarray:
    """Return ``(slot, leaf)`` point indices from median splits on the widest axis; some indices repeat as padding."""
    num_points = points.shape[1]
    depth = max(0, round(np.log2(num_points / leaf_size)))
    num_slots = -(-num_points >> depth) << depth
    order = (np.arange(num_slots) * num_points // num_slots)[None, :]
    for _ in range(depth):
        node_points = points.take(order, axis=1)
        split_coords = node_points[
            np.ptp(node_points, axis=2).argmax(axis=0), np.arange(len(order))
        ]
        half = order.shape[1] // 2
        order = np.take_along_axis(
            order, split_coords.argpartition(half, axis=1), axis=1
        ).reshape(-1, half)
    return np.ascontiguousarray(np.sort(order, axis=1).T)


class BoxTree:
    """A binary tree over a spatially ordered sequence of bounding boxes.

    Each box may store the range of the labels it contains. A labeled query then skips boxes
    that contain only its own label.
    """

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        label_range: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.low = _build_tree_levels(low, np.minimum)
        self.high = _build_tree_levels(high, np.maximum)
        if label_range is not None:
            self.lowest_label = _build_tree_levels(label_range[0], np.minimum)
            self.highest_label = _build_tree_levels(label_range[1], np.maximum)

    def nearby(
        self, points: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an approximate nearest box for each point by greedily descending into the nearer child."""
        node = np.zeros(points.shape[1], dtype=np.int64)
        for level in range(1, len(self.low)):
            left = 2 * node
            right = np.minimum(2 * node + 1, self.low[level].shape[1] - 1)
            left_sq_dist = self._gaps(level, left, points, points, labels)
            right_sq_dist = self._gaps(level, right, points, points, labels)
            node = np.where(
                (right_sq_dist < left_sq_dist) | np.isnan(left_sq_dist), right, left
            )
        return node

    def within(
        self,
        low: np.ndarray,
        high: np.ndarray,
        sq_radius: np.ndarray,
        labels: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in chunks, every (query, box) index pair where the box is within the query's radius."""
        all_queries = np.arange(low.shape[1])
        stack = [(0, all_queries, np.zeros_like(all_queries))]
        while stack:
            level, query, node = stack.pop()
            if len(query) > SEARCH_CHUNK:
                half = len(query) // 2
                stack += [
                    (level, query[half:], node[half:]),
                    (level, query[:half], node[:half]),
                ]
                continue
            query_low = _take_columns(low, query)
            query_high = query_low if high is low else _take_columns(high, query)
            sq_dists = self._gaps(
                level,
                node,
                query_low,
                query_high,
                None if labels is None else labels[query],
            )
            in_range = np.flatnonzero(sq_dists <= sq_radius[query])
            query, node = query[in_range], node[in_range]
            if level + 1 == len(self.low):
                yield query, node
            elif len(query):
                has_right_child = 2 * node + 1 < self.low[level + 1].shape[1]
                stack.append(
                    (
                        level + 1,
                        np.append(query, query[has_right_child]),
                        np.append(2 * node, 2 * node[has_right_child] + 1),
                    )
                )

    def _gaps(
        self,
        level: int,
        node: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        labels: np.ndarray | None,
    ):
        """Return squared distances to nodes at one level, or NaN where a node contains only the query's own label."""
        sq_dists = squared_box_distances(
            low,
            high,
            _take_columns(self.low[level], node),
            _take_columns(self.high[level], node),
        )
        if labels is not None:
            sq_dists[
                (self.lowest_label[level][node] == labels)
                & (self.highest_label[level][node] == labels)
            ] = np.nan
        return sq_dists


def _take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select columns without bounds checking, which is twice as fast as indexing."""
    return matrix.take(indices, axis=1, mode="clip")


def _build_tree_levels(values: np.ndarray, reducer: np.ufunc) -> list[np.ndarray]:
    """Reduce adjacent pairs until one value remains, and return the levels from root to leaves."""
    levels = [np.ascontiguousarray(values)]
    while levels[-1].shape[-1] > 1:
        levels.append(
            reducer.reduceat(levels[-1], np.arange(0, levels[-1].shape[-1], 2), axis=-1)
        )
    return levels[::-1]
