"""Batched midpoint merges for low-dimensional data, with exactly the same result as sequential merging.

Each stage performs all merges within a radius. Centers linked within that radius form connected components, which
are processed independently. If a midpoint falls within the radius of another component, the two components are
combined and their merges are recomputed.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from pointshoal.kernels.arrays import first_occurrence_indices, squared_distances
from pointshoal.kernels.centers import Merge, midpoint_merges
from pointshoal.kernels.forests import find_roots, build_spanning_forest
from pointshoal.kernels.neighbors import (
    TREE_MAX_DIMS,
    NeighborIndex,
    brute_force_nearest,
)

# Fall back to sequential merging with fewer centers than this, or when the squared radius is out of range.
MIN_STAGE_CENTERS = 128
MIN_SQ_REACH, MAX_SQ_REACH = 1e-300, 1e300
# The radius is the median nearest-neighbor distance of RADIUS_PROBES sampled centers.
# Its square grows by at most a factor of MAX_GROWTH per stage.
RADIUS_PROBES = 32
MAX_GROWTH = 16
# Shrink the radius while a cell exceeds its size threshold, or while a component does and enough pairs remain.
DENSE_CELL_THRESHOLD = 12
LARGE_COMPONENT_THRESHOLD = 64
MIN_PAIR_FRACTION = 1 / 16
# Components are padded to these sizes. Larger components are merged sequentially.
COMPONENT_SIZE_BUCKETS = (2, 3, 4, 6, 9, 14, 22)
CELL_MARGIN = 1.001
# Beyond this many cells from the origin, the cell index is only reliable if the cell width is a power of two.
MAX_CELL_INDEX = 2.0**40


def ordered_merges(centers: np.ndarray, skip_zero: bool = False) -> Iterator[Merge]:
    """Yield the same merges as ``midpoint_merges``, avoiding a full scan per merge in low dimensions."""
    if len(centers) > TREE_MAX_DIMS or centers.shape[1] < MIN_STAGE_CENTERS:
        yield from midpoint_merges(centers, skip_zero)
    else:
        for stage in iter_merge_stages(centers, skip_zero):
            yield from map(Merge, *(stage[name] for name in Merge._fields))


def iter_merge_stages(
    centers: np.ndarray, skip_zero: bool = False
) -> Iterator[np.ndarray]:
    """Yield all merges in order, as one structured array per stage that includes the fields of ``Merge``.

    ``link`` is a merge's position in the cascade triggered by the pair ``low`` and ``high`` at squared distance
    ``lead``. Within a stage, a merge depends only on merges from an earlier iteration (``turn``).
    """
    centers, active, sq_radius = centers.copy(), np.arange(centers.shape[1]), np.inf
    while len(active) > 1:
        with np.errstate(over="ignore", invalid="ignore"):
            first_indices = (
                first_occurrence_indices(centers)
                if skip_zero or sq_radius == np.inf
                else np.arange(len(active))
            )
            merges, sq_radius = _run_stage(
                centers, first_indices, sq_radius * MAX_GROWTH, skip_zero
            )
        merges = merges[
            np.lexsort([merges[name] for name in ("link", "high", "low", "lead")])
        ]
        updated, last_merge = np.unique(merges["kept"][::-1], return_index=True)
        centers[:, updated] = merges["midpoint"][::-1][last_merge].T
        remaining = np.delete(np.arange(len(active)), merges["absorbed"])
        for name in ("low", "high", "kept", "absorbed"):
            merges[name] = active[merges[name]]
        if len(merges):
            yield merges
        if sq_radius == np.inf:
            return
        centers = centers.take(remaining, axis=1)
        active = active[remaining]


class _GridIndex:
    """A uniform grid index with cells at least as wide as the radius. Only occupied rows and columns are numbered."""

    def __init__(self, points: np.ndarray, sq_radius: float):
        self.points = points
        self.sq_reach = sq_radius
        self.side = np.sqrt(sq_radius) * CELL_MARGIN
        if np.abs(points).max(initial=0.0) > MAX_CELL_INDEX * self.side:
            self.side = np.ldexp(1.0, np.frexp(self.side)[1])
        self.lines, ranks = zip(
            *(np.unique(coords // self.side, return_inverse=True) for coords in points)
        )
        self.strides = np.cumprod([1, *(len(line) + 3 for line in self.lines[:-1])])
        keys = self.strides @ np.array(ranks)
        self.order = keys.argsort()
        self.keys = keys[self.order]

    def is_crowded(self) -> bool:
        return (
            self.keys[DENSE_CELL_THRESHOLD:] == self.keys[:-DENSE_CELL_THRESHOLD]
        ).any()

    def pairs(self) -> np.ndarray:
        """Return the indices of all point pairs within the radius."""
        pairs = self._around(self.points, self.order, self.keys)
        return pairs[:, pairs[0] < pairs[1]]

    def near(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of all (query, point) pairs within the radius."""
        keys = self.strides @ np.array(
            [
                line.searchsorted(coords)
                for line, coords in zip(self.lines, queries // self.side)
            ]
        )
        order = keys.argsort()
        return self._around(queries, order, keys[order])

    def _around(
        self, queries: np.ndarray, order: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        matches = []
        for offset in map(
            sum,
            itertools.product(*((-stride, 0, stride) for stride in self.strides[1:])),
        ):
            start = self.keys.searchsorted(keys + (offset - 1))
            count = self.keys.searchsorted(keys + (offset + 2)) - start
            query_idx = order.repeat(count)
            point_idx = self.order[
                np.arange(len(query_idx))
                + (start + count - count.cumsum()).repeat(count)
            ]
            in_range = (
                squared_distances(
                    queries.take(query_idx, axis=1), self.points.take(point_idx, axis=1)
                )
                <= self.sq_reach
            )
            matches.append([query_idx[in_range], point_idx[in_range]])
        return np.hstack(matches)


def _run_stage(
    centers: np.ndarray,
    first_indices: np.ndarray,
    max_sq_radius: float,
    skip_zero: bool,
) -> tuple[np.ndarray, float]:
    """Return one stage's unordered merges and its squared radius, which is infinite for the final stage."""
    indices = np.arange(len(first_indices))
    distinct = indices[first_indices == indices]
    duplicates = indices[first_indices != indices]
    if (
        grid_and_pairs := _find_close_pairs(
            centers.take(distinct, axis=1), max_sq_radius
        )
    ) is None:
        return (
            _merges_to_records(
                midpoint_merges(centers, skip_zero), indices, len(centers)
            ),
            np.inf,
        )
    grid, pairs = grid_and_pairs
    component = _connected_components(
        len(first_indices),
        np.hstack([distinct[pairs], [duplicates, first_indices[duplicates]]]),
    )
    merges = _allocate_records(0, len(centers))
    pending = indices
    while len(pending):
        new_merges = _merge_within_components(
            centers, pending, component[pending], grid.sq_reach, skip_zero
        )
        merges = np.concatenate([merges, new_merges])
        midpoints = np.ascontiguousarray(new_merges["midpoint"].T)
        near_center, center_idx = grid.near(midpoints)
        near_merge, merge_idx = _GridIndex(
            np.ascontiguousarray(merges["midpoint"].T), grid.sq_reach
        ).near(midpoints)
        conflicts = component[
            np.array(
                [
                    new_merges["kept"][np.r_[near_center, near_merge]],
                    np.r_[distinct[center_idx], merges["kept"][merge_idx]],
                ]
            )
        ]
        conflicts = conflicts[:, conflicts[0] != conflicts[1]]
        is_stale = np.isin(component, conflicts)
        component = _connected_components(len(first_indices), conflicts)[component]
        merges = merges[~is_stale[merges["kept"]]]
        pending = indices[is_stale]
    return merges, grid.sq_reach


def _find_close_pairs(
    points: np.ndarray, max_sq_radius: float
) -> tuple[_GridIndex, np.ndarray] | None:
    """Choose a radius that pairs many of the distinct points but keeps components small; return its grid and pairs."""
    indices = np.arange(points.shape[1])
    if len(indices) < MIN_STAGE_CENTERS:
        return None
    sample_idx = indices[:: len(indices) // RADIUS_PROBES]
    sq_radius = min(
        max_sq_radius,
        np.median(
            brute_force_nearest(points[:, sample_idx], points, (sample_idx, indices))[1]
        ),
    )
    while (
        MIN_SQ_REACH < sq_radius < MAX_SQ_REACH
        and (grid := _GridIndex(points, sq_radius)).is_crowded()
    ):
        sq_radius /= 4
    if not MIN_SQ_REACH < sq_radius < MAX_SQ_REACH:
        return None
    if not (pairs := grid.pairs()).size:
        if (
            sq_radius := NeighborIndex(points)
            .nearest(points, (indices, indices))[1]
            .min()
        ) >= MAX_SQ_REACH:
            return None
        pairs = (grid := _GridIndex(points, sq_radius)).pairs()
    sq_dist = squared_distances(
        points.take(pairs[0], axis=1), points.take(pairs[1], axis=1)
    )
    num_pairs, closest_pairs = len(sq_dist), pairs
    while num_pairs > MIN_PAIR_FRACTION * len(indices):
        if (
            np.bincount(_connected_components(len(indices), closest_pairs)).max()
            <= LARGE_COMPONENT_THRESHOLD
        ):
            break
        num_pairs //= 2
        grid.sq_reach = np.partition(sq_dist, num_pairs)[num_pairs]
        closest_pairs = pairs[:, sq_dist <= grid.sq_reach]
    return (grid, closest_pairs) if grid.sq_reach > MIN_SQ_REACH else None


def _connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    return find_roots(build_spanning_forest(num_nodes, *edges)[0])


def _merge_within_components(
    centers: np.ndarray,
    members: np.ndarray,
    component: np.ndarray,
    sq_radius: float,
    skip_zero: bool,
) -> np.ndarray:
    """Merge centers independently in each component until no pair is within the radius."""
    sizes = np.bincount(component)
    has_neighbor = sizes[component] > 1
    members = (
        np.sort(component[has_neighbor] * centers.shape[1] + members[has_neighbor])
        % centers.shape[1]
    )
    sizes = sizes[sizes > 1]
    starts = sizes.cumsum() - sizes
    buckets = np.searchsorted(COMPONENT_SIZE_BUCKETS, sizes)
    batches = [_allocate_records(0, len(centers))]
    for bucket, width in enumerate(COMPONENT_SIZE_BUCKETS):
        if (in_bucket := buckets == bucket).any():
            padded = members.take(
                starts[in_bucket, None] + np.arange(width), mode="clip"
            )
            coords = np.where(
                np.arange(width) < sizes[in_bucket, None],
                centers.take(padded, axis=1),
                np.nan,
            )
            batches += _merge_vectorized(coords, padded, sq_radius, skip_zero)
    for start, size in zip(
        starts[buckets == len(COMPONENT_SIZE_BUCKETS)],
        sizes[buckets == len(COMPONENT_SIZE_BUCKETS)],
    ):
        indices = members[start : start + size]
        batches.append(
            _merges_to_records(
                _merge_with_heap(centers.take(indices, axis=1), sq_radius, skip_zero),
                indices,
                len(centers),
            )
        )
    return np.concatenate(batches)


def _merge_vectorized(
    coords: np.ndarray, members: np.ndarray, sq_radius: float, skip_zero: bool
) -> Iterator[np.ndarray]:
    """Merge the closest pair in each row of ``members`` on every iteration. Empty slots have NaN coordinates."""
    first, second = np.triu_indices(members.shape[1], 1)
    cascade_sq_dist, cascade_pair, cascade_step = np.full(
        len(members), -1.0
    ), *np.zeros((2, len(members)), dtype=np.int64)
    for iteration in range(members.shape[1] - 1):
        pair_sq_dists = squared_distances(
            coords.take(first, axis=2), coords.take(second, axis=2)
        )
        pair_sq_dists[
            ~(pair_sq_dists > 0) if skip_zero else np.isnan(pair_sq_dists)
        ] = np.inf
        pair = pair_sq_dists.argmin(axis=1)
        sq_dist = pair_sq_dists[np.arange(len(pair)), pair]
        if not len(active := np.flatnonzero(sq_dist <= sq_radius)):
            return
        coords = coords.take(active, axis=1)
        row = np.arange(len(active))
        members = members[active]
        pair = pair[active]
        sq_dist = sq_dist[active]
        starts_cascade = (sq_dist > cascade_sq_dist[active]) | (
            (sq_dist == cascade_sq_dist[active]) & (pair > cascade_pair[active])
        )
        cascade_sq_dist = np.where(starts_cascade, sq_dist, cascade_sq_dist[active])
        cascade_pair = np.where(starts_cascade, pair, cascade_pair[active])
        cascade_step = np.where(starts_cascade, 0, cascade_step[active] + 1)
        kept = first[pair]
        absorbed = second[pair]
        midpoint = coords[:, row, kept] / 2 + coords[:, row, absorbed] / 2
        coords[:, row, kept], coords[:, row, absorbed] = midpoint, np.nan
        merges = _allocate_records(len(row), len(coords))
        for name, slot in {
            "kept": kept,
            "absorbed": absorbed,
            "low": first[cascade_pair],
        }.items():
            merges[name] = members[row, slot]
        merges["high"], merges["sq_dist"], merges["midpoint"] = (
            members[row, second[cascade_pair]],
            sq_dist,
            midpoint.T,
        )
        merges["lead"], merges["link"], merges["turn"] = (
            cascade_sq_dist,
            cascade_step,
            iteration,
        )
        yield merges


def _merge_with_heap(
    centers: np.ndarray, sq_radius: float, skip_zero: bool
) -> Iterator[Merge]:
    """Yield the merges of a large component (e.g. ties on a lattice) using a heap of all pairs within the radius."""
    grid = _GridIndex(centers, sq_radius)
    if grid.is_crowded():
        yield from itertools.takewhile(
            lambda merge: merge.sq_dist <= sq_radius,
            midpoint_merges(centers, skip_zero),
        )
        return
    low, high = grid.pairs()
    sq_dists = squared_distances(centers[:, low], centers[:, high])
    pairs = zip(sq_dists.tolist(), low.tolist(), high.tolist())
    heap = sorted((*pair, 0) for pair in pairs if pair[0] > 0 or not skip_zero)
    coords = centers.T.tolist()
    cell_width = float(grid.side)
    updated_at = [0] * centers.shape[1]
    step = 0
    center_cells = [tuple(value // cell_width for value in point) for point in coords]
    cell_members = defaultdict(list)
    for center_id, center_cell in enumerate(center_cells):
        cell_members[center_cell].append(center_id)
    while heap:
        sq_dist, kept, absorbed, pushed_at = heapq.heappop(heap)
        if updated_at[kept] > pushed_at or updated_at[absorbed] > pushed_at:
            continue
        updated_at[kept] = updated_at[absorbed] = step = step + 1
        coords[kept] = midpoint = [
            a / 2 + b / 2 for a, b in zip(coords[kept], coords[absorbed])
        ]
        yield Merge(kept, absorbed, sq_dist, np.array(midpoint))
        for endpoint in (kept, absorbed):
            cell_members[center_cells[endpoint]].remove(endpoint)
        center_cells[kept] = tuple(value // cell_width for value in midpoint)
        for cell in itertools.product(
            *((index - 1, index, index + 1) for index in center_cells[kept])
        ):
            for neighbor in cell_members.get(cell, ()):
                # Avoid ``sum``: its compensated summation would round differently from all other distances.
                sq_dist = 0.0
                for a, b in zip(midpoint, coords[neighbor]):
                    sq_dist += (a - b) * (a - b)
                if sq_dist <= sq_radius and (sq_dist > 0 or not skip_zero):
                    heapq.heappush(
                        heap, (sq_dist, min(kept, neighbor), max(kept, neighbor), step)
                    )
        cell_members[center_cells[kept]].append(kept)


def _merges_to_records(
    merges: Iterator[Merge], members: np.ndarray, dims: int
) -> np.ndarray:
    rows = []
    cascade = (-1.0, 0, 0)
    cascade_step = 0
    members = members.tolist()
    for iteration, (kept, absorbed, sq_dist, midpoint) in enumerate(merges):
        pair = (sq_dist, members[kept], members[absorbed])
        cascade, cascade_step = (
            (pair, 0) if pair > cascade else (cascade, cascade_step + 1)
        )
        rows.append((*cascade, cascade_step, iteration, *pair, midpoint))
    return np.array(rows, dtype=_allocate_records(0, dims).dtype)


def _allocate_records(count: int, dims: int) -> np.ndarray:
    cascade_fields = [
        ("lead", "f8"),
        ("low", "i8"),
        ("high", "i8"),
        ("link", "i8"),
        ("turn", "i8"),
    ]
    merge_fields = [
        ("sq_dist", "f8"),
        ("kept", "i8"),
        ("absorbed", "i8"),
        ("midpoint", "f8", (dims,)),
    ]
    return np.empty(count, cascade_fields + merge_fields)
