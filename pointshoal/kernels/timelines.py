"""Nearest-center search over time, where each center is active for an interval of steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pointshoal.kernels.arrays import squared_distances
from pointshoal.kernels.boxes import BoxTree, partition_into_leaves
from pointshoal.kernels.neighbors import NeighborIndex

# Time is an extra axis of the search tree, scaled so that a single step exceeds any search radius.
STEP_LENGTH = 1e200
# Minimum relative and absolute padding added to a radius to absorb floating-point rounding error.
ROUNDING_SHARE, ROUNDING_LENGTH = 1e-9, 1e-150
# Candidates are pruned whenever more than this many new ones have accumulated.
MAX_PENDING_CANDIDATES = 1 << 20
# Approximate number of points that share one search for nearby centers, and the number of such groups per block.
POINTS_PER_GROUP = 128
GROUPS_PER_BLOCK = 16
# A block with more candidate centers per point than this falls back to a per-point search.
DENSE_BLOCK_THRESHOLD = 2


def find_nearest_intervals(
    point: np.ndarray,
    sq_dist: np.ndarray,
    tiebreaker: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Find the subintervals in which each candidate, valid over ``[start, stop)``, is the nearest to its point.

    Returns the candidate indices, starts and stops, sorted by point and start.
    """
    candidate = np.lexsort((tiebreaker, sq_dist, point))
    segment = point[candidate]
    start = start[candidate]
    stop = stop[candidate]
    spans = [np.empty((3, 0), dtype=np.int64)]
    while len(candidate):
        is_best = np.r_[True, segment[1:] != segment[:-1]]
        best = np.flatnonzero(is_best)[is_best.cumsum() - 1]
        spans.append([candidate[is_best], start[is_best], stop[is_best]])
        before = np.array([candidate, best, start, np.minimum(stop, start[best])])[
            :, start < start[best]
        ]
        after = np.array([candidate, ~best, np.maximum(start, stop[best]), stop])[
            :, stop > stop[best]
        ]
        candidate, segment, start, stop = np.hstack([before, after])
    spans = np.hstack(spans)
    return spans[:, np.lexsort((spans[1], point[spans[0]]))]


class CenterTimeline:
    """Spatiotemporal index of one or more centers, each active over the step interval ``[born, died)``.

    ``gap`` estimates the distance from a center to its successor. It is only a search hint.
    """

    def __init__(
        self, coords: np.ndarray, born: np.ndarray, died: np.ndarray, gap: np.ndarray
    ):
        self.places = coords
        self.born = born
        self.died = died
        self.gap = gap
        order = partition_into_leaves(coords, 1).T.ravel()
        self._order = order[np.sort(np.unique(order, return_index=True)[1])]
        corners = np.vstack([coords, (died - 1) * STEP_LENGTH])[:, self._order]
        self._tree = BoxTree(corners, corners)
        start_order = born.argsort()
        self._births = np.r_[born[start_order], died.max()]
        self._covered = np.maximum.accumulate(died[start_order])

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return (point, center, start, stop) for every span in which a center is the nearest to a point.

        Ties go to the lowest center index. Each radius search resolves a point's steps until no active center is left
        within the radius. The next search extends to the last center's successor and skips all expired centers.
        """
        point, since = np.arange(points.shape[1]), np.full(
            points.shape[1], self._births[0]
        )
        radius = np.sqrt(
            NeighborIndex(self.places[:, self.born == self._births[0]]).nearest(points)[
                1
            ]
        )
        slack, results = np.zeros(len(point)), [np.empty((4, 0), dtype=np.int64)]
        while len(point):
            slack = np.maximum(slack, radius * ROUNDING_SHARE + ROUNDING_LENGTH)
            with np.errstate(over="ignore"):
                spans = row, _, start, stop = self._within(
                    points[:, point], since, (radius + slack) ** 2
                )
            offsets = np.r_[0, (stop - start).cumsum()]
            row, center, start, stop = spans[
                :, since[row] + offsets[1:] - offsets[row.searchsorted(row)] == stop
            ]
            results.append([point[row], center, start, stop])

            is_last, slack = np.diff(row, append=-1) != 0, 4 * slack
            row, center = row[is_last], center[is_last]
            since[row], slack[row] = self._next_covered(stop[is_last]), self.gap[center]
            radius[row] = np.sqrt(
                squared_distances(points[:, point[row]], self.places[:, center])
            )
            point, since, radius, slack = (
                arr[since < self._births[-1]] for arr in (point, since, radius, slack)
            )
        return np.hstack(results)

    def nearest_by_block(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the point indices of each spatial block, together with the ``nearest`` spans for those points.

        Only the midpoint of each group is queried. A member's nearest center is at most the group's diameter farther
        from the midpoint than the midpoint's own nearest center, which leaves few candidate centers per block.
        """
        groups = partition_into_leaves(points, POINTS_PER_GROUP)
        block_ids = np.empty(points.shape[1], dtype=np.int64)
        block_ids[groups], members = np.arange(
            groups.shape[1]
        ) // GROUPS_PER_BLOCK, points.take(groups, axis=1)
        midpoints = members.min(axis=1) / 2 + members.max(axis=1) / 2
        group, center, start, stop = self.nearest(midpoints)
        with np.errstate(over="ignore"):
            diameter = 2 * np.sqrt(
                squared_distances(members, midpoints[:, None]).max(axis=0)
            )
            radius = (
                np.sqrt(squared_distances(midpoints[:, group], self.places[:, center]))
                + diameter[group]
            )
            sq_radius = (radius * (1 + ROUNDING_SHARE) + ROUNDING_LENGTH) ** 2
        low, high = (
            np.vstack([midpoints[:, group], time])
            for time in (start * STEP_LENGTH, start + np.inf)
        )
        for block in np.unique(block_ids):
            rows = np.flatnonzero(block_ids == block)
            span_ids = np.flatnonzero(group // GROUPS_PER_BLOCK == block)
            nearby = np.zeros(len(self.born), dtype=bool)
            with np.errstate(over="ignore"):
                for span, slot in self._tree.within(
                    low[:, span_ids], high[:, span_ids], sq_radius[span_ids]
                ):
                    matches = self._order[slot]
                    nearby[matches[self.born[matches] < stop[span_ids[span]]]] = True
                xs, nearby = points.take(rows, axis=1), np.flatnonzero(nearby)
                spans = (
                    self.nearest(xs)
                    if len(nearby) > DENSE_BLOCK_THRESHOLD * len(rows)
                    else self._sweep(xs, nearby)
                )
            yield rows, spans

    def _sweep(self, points: np.ndarray, centers: np.ndarray) -> np.ndarray:
        """Compute nearest-center spans by sweeping over the start and stop steps of a small set of centers.

        A point is reassigned only if its center expires or a new center is at least as close.
        """
        coords = self.places.take(centers, axis=1)
        born = self.born[centers]
        died = self.died[centers]
        steps = np.unique(np.r_[born, died]).tolist()
        assignments = []
        best_sq_dist = np.full(points.shape[1], np.inf)
        valid_until = np.full(points.shape[1], steps[0])
        for step in steps:
            is_stale = valid_until <= step
            for new_center in (born == step).nonzero()[0] if assignments else ():
                is_stale |= (
                    squared_distances(points, coords[:, new_center]) <= best_sq_dist
                )
            if len(rows := is_stale.nonzero()[0]) and len(
                active := ((born <= step) & (died > step)).nonzero()[0]
            ):
                sq_dists = squared_distances(
                    points.take(rows, axis=1), coords.take(active, axis=1)[:, :, None]
                )
                nearest = active[sq_dists.argmin(axis=0)]
                best_sq_dist[rows], valid_until[rows] = (
                    sq_dists.min(axis=0),
                    died[nearest],
                )
                assignments.append((rows, nearest, step))
        next_step = np.full(points.shape[1], steps[-1])
        spans = []
        for rows, nearest, step in reversed(assignments):
            spans.append(
                (
                    rows,
                    centers[nearest],
                    np.full(len(rows), step),
                    np.minimum(next_step[rows], died[nearest]),
                )
            )
            next_step[rows] = step
        return np.array([np.concatenate(parts) for parts in zip(*spans)])

    def _within(
        self, points: np.ndarray, since: np.ndarray, sq_radius: np.ndarray
    ) -> np.ndarray:
        def keep_nearest(candidates: list) -> np.ndarray:
            point, center, start, stop = np.hstack(candidates)
            sq_dist = squared_distances(points[:, point], self.places[:, center])
            candidate, start, stop = find_nearest_intervals(
                point, sq_dist, center, start, stop
            )
            return np.array([point[candidate], center[candidate], start, stop])

        low, high = (
            np.vstack([points, time])
            for time in (since * STEP_LENGTH, np.full(len(since), np.inf))
        )
        candidates, n_pending = [np.empty((4, 0), dtype=np.int64)], 0
        for point, slot in self._tree.within(low, high, sq_radius):
            center = self._order[slot]
            batch = np.array(
                [
                    point,
                    center,
                    np.maximum(self.born[center], since[point]),
                    self.died[center],
                ]
            )
            candidates.append(batch[:, batch[2] < batch[3]])
            if (n_pending := n_pending + len(point)) > MAX_PENDING_CANDIDATES:
                candidates, n_pending = [keep_nearest(candidates)], 0
        return keep_nearest(candidates)

    def _next_covered(self, step: np.ndarray) -> np.ndarray:
        """Return the first step at or after each given step with an active center, or else the end of the timeline."""
        n_started = self._births[:-1].searchsorted(step, side="right")
        return np.where(
            self._covered[n_started - 1] > step, step, self._births[n_started]
        )
