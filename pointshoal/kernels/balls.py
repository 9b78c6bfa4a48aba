"""Ball tree search. In high dimensions, bounding balls can prune distant point sets that bounding boxes cannot."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pointshoal.kernels.arrays import squared_distances
from pointshoal.kernels.boxes import SEARCH_CHUNK, squared_box_distances

ROUNDING_TOLERANCE = 1e-9
BALL_GROUP_SIZE = 8


class BoundingBalls(NamedTuple):
    """The bounding ball, bounding box and squared search radius (``reach``) of each point set in a sequence."""

    middle: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray
    reach: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray, reach: np.ndarray) -> BoundingBalls:
        return cls(points, np.zeros(len(reach)), points, points, reach)

    def take(self, indices: np.ndarray) -> BoundingBalls:
        return BoundingBalls(*(field.take(indices, axis=-1) for field in self))

    def joined(self, group_size: int) -> BoundingBalls:
        """Return the parent balls that enclose each group of ``group_size`` consecutive balls."""
        starts = np.arange(0, len(self.radius), group_size)
        parent = np.arange(len(self.radius)) // group_size
        center = np.add.reduceat(
            self.middle / np.bincount(parent)[parent], starts, axis=1
        )
        radius = (
            np.sqrt(squared_distances(self.middle, center[:, parent])) + self.radius
        )
        radius, high, reach = (
            np.maximum.reduceat(field, starts, axis=-1)
            for field in (radius, self.high, self.reach)
        )
        return BoundingBalls(
            center, radius, np.minimum.reduceat(self.low, starts, axis=1), high, reach
        )

    def may_meet(self, other: BoundingBalls) -> np.ndarray:
        """Compare sets elementwise; return False where neither can have a point within the other's search radius."""
        center_dist = np.sqrt(squared_distances(self.middle, other.middle)) * (
            1 - ROUNDING_TOLERANCE
        )
        ball_dist = np.where(
            np.isfinite(center_dist), center_dist - self.radius - other.radius, 0
        ).clip(0)
        min_sq_dist = np.fmax(
            ball_dist**2,
            squared_box_distances(self.low, self.high, other.low, other.high),
        )
        return min_sq_dist <= np.maximum(self.reach, other.reach)


def iter_candidate_pairs(
    left: BoundingBalls, right: BoundingBalls
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, all index pairs that may be within search radius, given two spatially ordered sequences.

    Uses a dual-tree traversal that descends the right tree first, while the left sets are still grouped.
    """
    left_levels = [left, left.joined(BALL_GROUP_SIZE), left.joined(BALL_GROUP_SIZE**2)]
    right_levels = [right]
    while len(right_levels[-1].radius) > 1:
        right_levels.append(right_levels[-1].joined(2))
    left_roots = np.arange(len(left_levels[-1].radius))
    stack = [
        (
            len(left_levels) - 1,
            len(right_levels) - 1,
            left_roots,
            np.zeros_like(left_roots),
        )
    ]
    while stack:
        left_level, right_level, left_idx, right_idx = stack.pop()
        if len(left_idx) > SEARCH_CHUNK:
            stack += [
                (left_level, right_level, *half)
                for half in zip(
                    np.array_split(left_idx, 2), np.array_split(right_idx, 2)
                )
            ]
            continue
        in_bounds = (left_idx < len(left_levels[left_level].radius)) & (
            right_idx < len(right_levels[right_level].radius)
        )
        left_idx, right_idx = left_idx[in_bounds], right_idx[in_bounds]
        is_candidate = (
            left_levels[left_level]
            .take(left_idx)
            .may_meet(right_levels[right_level].take(right_idx))
        )
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
        if right_level:
            stack.append(
                (
                    left_level,
                    right_level - 1,
                    left_idx.repeat(2),
                    (2 * right_idx[:, None] + np.arange(2)).ravel(),
                )
            )
        elif left_level:
            stack.append(
                (
                    left_level - 1,
                    0,
                    (
                        BALL_GROUP_SIZE * left_idx[:, None] + np.arange(BALL_GROUP_SIZE)
                    ).ravel(),
                    right_idx.repeat(BALL_GROUP_SIZE),
                )
            )
        else:
            yield left_idx, right_idx
