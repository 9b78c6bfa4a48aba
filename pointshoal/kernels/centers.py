"""Kernels for centers and representatives: per-center aggregation, farthest-first traversal and midpoint merges."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pointshoal.kernels.arrays import (
    first_occurrence_indices,
    squared_distances,
    sums_per_key,
)
from pointshoal.kernels.neighbors import (
    LARGEST,
    NeighborIndex,
    approx_squared_distances,
)


def center_sums(
    points: np.ndarray, labels: np.ndarray, sq_dist: np.ndarray, num_centers: int
) -> np.ndarray:
    """Return one column per center with its point count, sum of squared errors and per-dimension coordinate sums."""
    return np.vstack(
        [
            np.bincount(labels, minlength=num_centers),
            sums_per_key(labels, [sq_dist, *points], num_centers),
        ]
    )


def nearest_center_sums(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Assign each point to its nearest center and return the resulting ``center_sums``."""
    return center_sums(
        points, *NeighborIndex(centers).nearest(points), centers.shape[1]
    )


def update_centers(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the cluster means, keeping the old value where a cluster is empty, has zero error or its sum overflows."""
    return np.divide(
        sums[2:],
        sums[0],
        out=centers.copy(),
        where=(sums[1] > 0) & np.isfinite(sums[2:]),
    )


def assignment_margins(
    points: np.ndarray,
    labels: np.ndarray,
    sq_dist: np.ndarray,
    centers: np.ndarray,
    max_speeds: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on how long each point's assignment stays valid, given each center's maximum speed."""
    margins = np.empty(len(labels))
    assigned_dist = np.sqrt(sq_dist)
    assigned_speed = max_speeds[labels]
    for batch, scores, error in approx_squared_distances(points, centers):
        scores -= error
        scores[labels[batch], np.arange(scores.shape[1])] = np.inf
        slack = np.sqrt(np.fmax(scores, 0.0, out=scores), out=scores)
        slack -= assigned_dist[batch]
        slack /= max_speeds[:, None] + assigned_speed[batch]
        margins[batch] = slack.min(axis=0)
    return np.fmax(margins, -np.inf)


def group_means(
    points: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
):
    """Return each group's total weight and mean, and each point's offset from its group mean.

    Labels must be contiguous from 0. Using a group member as the reference point keeps offsets precise far from
    the origin, and exactly 0 when all of a group's points are identical.
    """
    total_weights = np.bincount(labels, weights)
    reference = np.empty((len(points), len(total_weights)))
    reference[:, labels] = points
    offsets = points - reference.take(labels, axis=1)
    mean_offsets = (
        sums_per_key(
            labels,
            offsets if weights is None else offsets * weights,
            len(total_weights),
        )
        / total_weights
    )
    return (
        total_weights,
        reference + mean_offsets,
        offsets - mean_offsets.take(labels, axis=1),
    )


def farthest_first_traversal(
    points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``count`` distinct points: the first point, then repeatedly the farthest from those selected.

    Returns their indices and each one's squared distance to the nearest earlier selection (NaN for the first).
    """
    selected, selected_sq_dists = [0], [np.nan]
    min_sq_dist = np.full(points.shape[1], np.inf)
    while len(selected) < count:
        min_sq_dist = np.minimum(
            min_sq_dist, squared_distances(points, points[:, selected[-1]])
        )
        if min_sq_dist.max() == 0:
            break
        selected.append(min_sq_dist.argmax())
        selected_sq_dists.append(min_sq_dist.max())
    return np.array(selected), np.array(selected_sq_dists)


class Merge(NamedTuple):
    kept: int
    absorbed: int
    sq_dist: float
    midpoint: np.ndarray


def midpoint_merges(centers: np.ndarray, skip_zero: bool = False) -> Iterator[Merge]:
    """Replace the two closest centers with their midpoint, keeping the lower index, until no pair remains.

    With ``skip_zero``, identical centers are not paired. A heap holds each center (or the first of each set of
    duplicates) with its nearest neighbor. An entry whose neighbor has moved or been removed is refreshed lazily
    when popped, so a merge costs about two scans and no distance matrix is stored.
    """
    centers, active = centers.copy(), np.arange(centers.shape[1])
    if len(active) < 2:
        return
    first_indices = first_occurrence_indices(centers) if skip_zero else active
    neighbor, neighbor_sq_dist = NeighborIndex(centers).nearest(
        centers, (first_indices, first_indices)
    )
    candidates = np.flatnonzero((first_indices == active) & (neighbor >= 0)).tolist()
    heap = sorted(
        (
            neighbor_sq_dist[center_id],
            *sorted((center_id, int(neighbor[center_id]))),
            center_id,
            0,
        )
        for center_id in candidates
    )
    updated_at = np.zeros(len(active))
    step = 0

    def find_duplicates(column: int) -> Sequence[int]:
        return (
            np.flatnonzero((centers == centers[:, [column]]).all(axis=0))
            if skip_zero
            else [column]
        )

    while heap:
        sq_dist, kept, absorbed, center_id, pushed_at = heapq.heappop(heap)
        if updated_at[center_id] > pushed_at:
            continue
        to_refresh = [center_id]
        if updated_at[kept + absorbed - center_id] <= pushed_at:
            step += 1
            kept_col, absorbed_col = active.searchsorted((kept, absorbed))
            to_refresh = [
                kept,
                *(
                    int(active[duplicate])
                    for endpoint in (kept_col, absorbed_col)
                    for duplicate in find_duplicates(endpoint)[1:2]
                ),
            ]
            midpoint = centers[:, kept_col] / 2 + centers[:, absorbed_col] / 2
            yield Merge(kept, absorbed, sq_dist, midpoint)
            updated_at[kept], updated_at[absorbed] = (
                step if sq_dist > 0 or skip_zero else updated_at[kept]
            ), np.inf
            centers[:, kept_col] = midpoint
            centers[:, absorbed_col:-1], active[absorbed_col:-1] = (
                centers[:, absorbed_col + 1 :],
                active[absorbed_col + 1 :],
            )
            centers, active = centers[:, :-1], active[:-1]
        for center_id, column in zip(to_refresh, active.searchsorted(to_refresh)):
            sq_dists = np.minimum(
                squared_distances(centers, centers[:, column]), LARGEST
            )
            sq_dists[find_duplicates(column)] = np.inf
            if sq_dists[nearest := sq_dists.argmin()] < np.inf:
                heapq.heappush(
                    heap,
                    (
                        sq_dists[nearest],
                        *sorted((center_id, int(active[nearest]))),
                        center_id,
                        step,
                    ),
                )
