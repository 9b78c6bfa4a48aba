"""Exact nearest-neighbor search over a single task's points."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from pointshoal.kernels.arrays import min_per_key, squared_distances
from pointshoal.kernels.boxes import (
    BoxTree,
    partition_into_leaves,
    squared_box_distances,
)

# Use brute force with fewer targets than this. Otherwise index them in a tree, or in blocks in high dimensions.
INDEX_MIN_TARGETS = 1024
TREE_MAX_DIMS = 3
BLOCK_TARGETS = 384
# A block's bounding box is tested only along the axes with the highest variance.
BOX_TEST_AXES = 6
# Batch sizes for queries and score matrix entries, chosen to fit in the CPU cache.
QUERY_CHUNK = 1 << 14
SCAN_CHUNK_ELEMENTS = 1 << 16
# Up to this many coordinate differences, a matrix product is not worth the overhead.
SMALL_SCAN_THRESHOLD = 1 << 13
# Up to this many targets, the score matrix is contiguous along the query axis.
FEW_TARGETS_THRESHOLD = 64
SMALLEST = sys.float_info.min
EPSILON = sys.float_info.epsilon
LARGEST = sys.float_info.max
SINGLE_SMALLEST = 2.0**-126
SINGLE_EPSILON = 2.0**-23

Labels = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray]


def approx_squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice, ``(target, query)`` distances from one matrix product, and error bounds."""
    origin, dims = targets[:, :1], len(targets)
    weights = np.vstack(
        [
            -2 * (targets - origin),
            np.ones(targets.shape[1]),
            squared_distances(targets, origin),
        ]
    ).T
    batch_size = max(16, SCAN_CHUNK_ELEMENTS // max(targets.shape[1], 8))
    for start in range(0, queries.shape[1], batch_size):
        batch = slice(start, start + batch_size)
        augmented = np.ones((dims + 2, queries[:, batch].shape[1]))
        shifted = np.subtract(queries[:, batch], origin, out=augmented[:dims])
        augmented[dims] = np.einsum("ij,ij->j", shifted, shifted)
        scores = (
            weights @ augmented
            if targets.shape[1] <= FEW_TARGETS_THRESHOLD
            else (augmented.T @ weights.T).T
        )
        yield batch, scores, 8 * (dims + 3) * EPSILON * (
            augmented[dims] + weights[:, -1].max()
        ) + SMALLEST


def brute_force_nearest(
    queries: np.ndarray, targets: np.ndarray, labels: Labels | None = None
) -> Matches:
    """Return each query's nearest target and the squared distance to it, breaking ties by lowest index.

    Targets are ranked with a matrix product; queries whose result could be affected by rounding error are
    recomputed exactly. If ``labels`` is given as ``(query_labels, target_labels)``, only targets with a
    different label are considered, and a query with no such target gets -1.
    """

    def find_exact_nearest(batch):
        sq_dists = np.minimum(
            squared_distances(queries[:, batch, None], targets), LARGEST
        )
        if labels is not None:
            np.putmask(sq_dists, labels[0][batch, None] == labels[1], np.inf)
        best = sq_dists.argmin(axis=1)
        return np.where(sq_dists[np.arange(len(best)), best] < np.inf, best, -1)

    if queries.shape[1] * targets.size <= SMALL_SCAN_THRESHOLD:
        nearest = find_exact_nearest(slice(None))
    else:
        nearest = np.empty(queries.shape[1], dtype=np.int64)
        for batch, scores, error in approx_squared_distances(queries, targets):
            if labels is not None:
                np.putmask(scores.T, labels[0][batch, None] == labels[1], np.inf)
            nearest[batch], is_unambiguous = _argmin_with_tolerance(scores, error)
            ambiguous = batch.start + np.flatnonzero(~is_unambiguous)
            if len(ambiguous):
                nearest[ambiguous] = find_exact_nearest(ambiguous)
    return nearest, np.where(
        nearest < 0, np.inf, squared_distances(queries, targets.take(nearest, axis=1))
    )


def _argmin_with_tolerance(
    scores: np.ndarray, error: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's argmin and whether all other scores exceed the minimum by more than ``error``.

    Matrices with few rows use a separate path because NumPy is only fast along long axes.
    """
    if len(scores) <= FEW_TARGETS_THRESHOLD:
        threshold = scores.min(axis=0) + error
        within_error = (scores <= threshold).view(np.uint8)
        best = (within_error * np.arange(len(scores), dtype=np.uint8)[:, None]).max(
            axis=0
        )
        return best, (within_error.sum(axis=0, dtype=np.uint8) == 1) & np.isfinite(
            threshold
        )
    best = scores.argmin(axis=0)
    column = np.arange(len(error))
    threshold = scores[best, column] + error
    scores[best, column] = np.inf
    return best, scores[scores.argmin(axis=0), column] > threshold


class NeighborIndex:
    """A spatial index over fixed targets that gives the same results as ``brute_force_nearest`` without a full scan."""

    def __init__(self, targets: np.ndarray):
        self.targets = np.ascontiguousarray(targets)

    def nearest(
        self,
        queries: np.ndarray,
        labels: Labels | None = None,
        label_limits: np.ndarray | None = None,
    ) -> Matches:
        """Return each query's nearest target and the squared distance to it.

        If ``label_limits`` is given, only the closest pair for each query label is required, and only up to
        that label's squared distance limit. Other queries may then get -1 and a lower bound on the
        squared distance to their nearest target.
        """
        queries = np.ascontiguousarray(queries)
        with np.errstate(over="ignore", invalid="ignore"):
            if self.targets.shape[1] < INDEX_MIN_TARGETS:
                return brute_force_nearest(queries, self.targets, labels)
            best = _NearestCandidates(
                queries.shape[1], self.targets.shape[1], labels, label_limits
            )
            if len(queries) <= TREE_MAX_DIMS:
                self._search_tree(queries, labels, best)
            else:
                self._search_blocks(queries, labels, best)
            return np.where(best.found == best.missing, -1, best.found), best.radius

    @cached_property
    def _leaves(self) -> tuple[np.ndarray, np.ndarray]:
        indices = partition_into_leaves(self.targets)
        return indices, self.targets.take(indices, axis=1)

    @cached_property
    def _blocks(self) -> list[_TargetBlock]:
        return [
            _TargetBlock(self.targets, indices)
            for indices in partition_into_leaves(self.targets, BLOCK_TARGETS).T
        ]

    def _search_tree(
        self, queries: np.ndarray, labels: Labels | None, best: _NearestCandidates
    ) -> None:
        """Initialize the search radius from one nearby leaf, then scan every leaf within that radius."""
        leaf_indices, leaf_points = self._leaves
        query_labels, leaf_labels = (
            (None, None) if labels is None else (labels[0], labels[1][leaf_indices])
        )
        label_range = (
            None
            if labels is None
            else (leaf_labels.min(axis=0), leaf_labels.max(axis=0))
        )
        tree = BoxTree(leaf_points.min(axis=1), leaf_points.max(axis=1), label_range)

        def scan_leaves(query, leaf):
            sq_dists = squared_distances(
                queries.take(query, axis=1), leaf_points.take(leaf, axis=2)
            )
            if labels is not None:
                np.putmask(
                    sq_dists,
                    leaf_labels.take(leaf, axis=1) == query_labels[query],
                    np.nan,
                )
            min_sq_dist = np.fmin.reduce(sq_dists, axis=0)
            nearest = np.where(
                sq_dists == min_sq_dist, leaf_indices.take(leaf, axis=1), best.missing
            ).min(axis=0)
            best.offer(query, nearest, min_sq_dist)

        for start in range(0, queries.shape[1], QUERY_CHUNK):
            batch = slice(start, start + QUERY_CHUNK)
            leaf = tree.nearby(
                queries[:, batch], None if labels is None else query_labels[batch]
            )
            scan_leaves(start + np.arange(len(leaf)), leaf)
        best.share()
        for query, leaf in tree.within(queries, queries, best.radius, query_labels):
            scan_leaves(query, leaf)

    def _search_blocks(
        self, queries: np.ndarray, labels: Labels | None, best: _NearestCandidates
    ) -> None:
        """Scan the block with the nearest mean, then every other block within the search radius."""
        blocks = self._blocks
        means = np.stack([block.mean for block in blocks], axis=1)

        def scan_block(block, query):
            if len(query):
                scan_labels = (
                    None
                    if labels is None
                    else (labels[0][query], labels[1][block.positions])
                )
                nearest, sq_dist = brute_force_nearest(
                    queries.take(query, axis=1), block.points, scan_labels
                )
                best.offer(
                    query,
                    np.where(nearest < 0, best.missing, block.positions[nearest]),
                    sq_dist,
                )

        box_sq_dists = squared_box_distances(
            queries, queries, self.targets.min(axis=1), self.targets.max(axis=1)
        )
        in_range = np.flatnonzero(box_sq_dists <= best.radius)
        for start in range(0, len(in_range), QUERY_CHUNK):
            query = in_range[start : start + QUERY_CHUNK]
            points = queries.take(query, axis=1)
            rows, (nearest_block, _) = np.ascontiguousarray(
                points.T
            ), brute_force_nearest(points, means)
            variance = ((points - means.mean(axis=1)[:, None]) ** 2).mean(
                axis=1
            ) + means.var(axis=1)
            axes = variance.argsort()[-BOX_TEST_AXES:]
            projected = points[axes]
            for is_first_pass in (True, False):
                for block_id, block in enumerate(blocks):
                    sq_radius = best.radius[query]
                    should_scan = (nearest_block == block_id) == is_first_pass
                    if not is_first_pass:
                        should_scan &= (
                            squared_box_distances(
                                projected, projected, block.low[axes], block.high[axes]
                            )
                            <= sq_radius
                        )
                    if (
                        labels is not None
                        and np.ptp(block_labels := labels[1][block.positions]) == 0
                    ):
                        should_scan &= labels[0][query] != block_labels[0]
                    candidates = np.flatnonzero(should_scan)
                    scan_block(
                        block,
                        query[
                            candidates[
                                block.may_reach(rows[candidates], sq_radius[candidates])
                            ]
                        ],
                    )
                best.share()


class _TargetBlock:
    """A block of a few hundred nearby targets, with a fast prefilter that prunes most queries."""

    def __init__(self, targets: np.ndarray, indices: np.ndarray):
        self.positions = np.unique(indices)
        self.points = targets.take(self.positions, axis=1)
        self.mean, self.low, self.high = (
            self.points.mean(axis=1),
            self.points.min(axis=1),
            self.points.max(axis=1),
        )
        centered = self.points - self.mean[:, None]
        self.weights = np.vstack([-2 * centered, (centered**2).sum(axis=0)]).T.astype(
            np.float32
        )

    def may_reach(self, query_rows: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
        """Prefilter queries (one per row) in single precision; False guarantees that no target is within the radius."""
        if not np.isfinite(sq_radius).any():
            return np.ones(len(query_rows), dtype=bool)
        centered = query_rows - self.mean
        sq_norms = np.einsum("ij,ij->i", centered, centered)
        augmented = np.ones((len(query_rows), len(self.mean) + 1), dtype=np.float32)
        min_scores = np.empty(len(query_rows))
        augmented[:, :-1] = centered
        for start in range(0, len(query_rows), 512):
            min_scores[start : start + 512] = (
                self.weights @ augmented[start : start + 512].T
            ).min(axis=0)
        error = (
            8
            * (len(self.mean) + 3)
            * SINGLE_EPSILON
            * (sq_norms + self.weights[:, -1].max())
            + SINGLE_SMALLEST
        )
        return ~(min_scores + sq_norms - error > sq_radius) | ~np.isfinite(min_scores)


class _NearestCandidates:
    """Tracks each query's nearest target so far and the squared search radius for finding a closer one."""

    def __init__(
        self,
        num_queries: int,
        num_targets: int,
        labels: Labels | None,
        label_limits: np.ndarray | None,
    ):
        self.missing = num_targets
        self.found = np.full(num_queries, self.missing)
        self.sharing = None if label_limits is None else labels[0]
        self.radius = (
            np.full(num_queries, np.inf)
            if label_limits is None
            else label_limits[self.sharing]
        )

    def offer(self, query: np.ndarray, target: np.ndarray, sq_dist: np.ndarray) -> None:
        self.found[query[sq_dist < self.radius[query]]] = self.missing
        np.fmin.at(self.radius, query, sq_dist)
        is_nearest = sq_dist == self.radius[query]
        np.minimum.at(self.found, query[is_nearest], target[is_nearest])

    def share(self) -> None:
        """Shrink each query's radius to the minimum for its label, if only each label's closest pair is required."""
        if self.sharing is not None:
            label_radius = min_per_key(
                self.sharing, self.radius, self.sharing.max(initial=0) + 1, np.inf
            )[self.sharing]
            self.found[label_radius < self.radius] = self.missing
            self.radius[:] = label_radius
