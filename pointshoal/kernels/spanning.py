"""Euclidean minimum spanning tree (MST) of the points within a single task.

Edges are ordered by squared length, then lower point index, then higher point index, which makes the MST unique.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from pointshoal.kernels.arrays import (
    first_occurrence_indices,
    min_per_key,
    squared_distances,
)
from pointshoal.kernels.boxes import BoxTree, partition_into_leaves
from pointshoal.kernels.forests import find_roots, boruvka_step, build_spanning_forest
from pointshoal.kernels.neighbors import LARGEST, NeighborIndex

# Cone pruning ("shielding"): a neighbor rules out edges to all farther points within 60 degrees of its direction,
# since the path through the neighbor has two shorter edges. Directions are stored as 32 sectors in a bitmask,
# and a neighbor shields its own sector and four on either side: 56.25 degrees at most.
SECTORS = 32
SHIELDED_SECTORS = 4
ALL_SECTORS = np.uint32(0xFFFFFFFF)
# Pruning is repeated on points with unshielded sectors while enough remain and their count drops fast enough.
SHIELDING_MIN_POINTS = 512
SHIELDING_MIN_GAIN = 0.25
# A leaf with more neighboring leaves than this falls back to the general nearest-neighbor search.
CROWDED_LEAVES = 40
# Squared neighbor search radius, in units of the area per point.
SQUARED_SPACINGS = 10
LEAF_PAIR_CHUNK = 512
# Batch size for computing candidate edge lengths and adding edges to the forest.
EDGE_CHUNK = 1 << 18
ROUNDING_ALLOWANCE = 1e-9
MATRIX_COORDINATES = 900

Pairs = tuple[np.ndarray, np.ndarray]


class Edges(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    sq_dist: np.ndarray

    def take(self, indexer) -> Edges:
        return Edges(self.left[indexer], self.right[indexer], self.sq_dist[indexer])


def build_sorted_edges(points: np.ndarray, pairs: list[Pairs]) -> Edges:
    """Deduplicate the index pairs, compute their squared lengths and return them as sorted edges."""
    size = points.shape[1]
    keys = np.sort(
        np.concatenate(
            [np.minimum(a, b) * np.int64(size) + np.maximum(a, b) for a, b in pairs]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    sq_dist = np.empty(len(keys))
    for start in range(0, len(keys), EDGE_CHUNK):
        left, right = np.divmod(keys[start : start + EDGE_CHUNK], size)
        sq_dist[start : start + EDGE_CHUNK] = squared_distances(
            points.take(left, axis=1), points.take(right, axis=1)
        )
    order = sq_dist.argsort(kind="stable")
    return Edges(*np.divmod(keys[order], size), sq_dist[order])


def minimum_spanning_edges(points: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Return the sorted MST edges and a boundary mask.

    A point outside the bounding box can only connect to the points in the mask.
    """
    if points.size <= MATRIX_COORDINATES:
        return _mst_from_distance_matrix(points), np.ones(points.shape[1], dtype=bool)
    first_idx = first_occurrence_indices(points)
    indices = np.arange(len(first_idx))
    pairs = [(first_idx[first_idx != indices], indices[first_idx != indices])]
    active = indices[first_idx == indices].astype(np.int32)
    covered = np.zeros(len(first_idx), dtype=np.uint32)
    covered_inside = np.zeros_like(covered)
    while len(points) == 2 and len(active) >= SHIELDING_MIN_POINTS:
        a, b, sector_masks, inside_masks = _find_local_candidate_edges(
            points.take(active, axis=1)
        )
        pairs.append((active[a], active[b]))
        covered[active] |= sector_masks
        covered_inside[active] |= inside_masks
        prev_count = len(active)
        active = active[covered[active] != ALL_SECTORS]
        if len(active) > (1 - SHIELDING_MIN_GAIN) * prev_count:
            break
    active_points = points.take(active, axis=1)
    index = NeighborIndex(active_points)

    def search(queries, root, limits):
        return index.nearest(
            active_points.take(queries, axis=1), (root[queries], root), limits
        )

    tree = _boruvka_mst(active_points, search, [], np.zeros(len(active)))
    edges = build_sorted_edges(
        points, [*pairs, (active[tree.left], active[tree.right])]
    )
    pairs.clear()
    if len(edges.left) >= len(first_idx):
        edges = _minimum_spanning_forest(len(first_idx), edges)
    return edges, (covered_inside != ALL_SECTORS) & (first_idx == indices)


def bridging_edges(
    points: np.ndarray, in_second: np.ndarray, subtree_edges: Pairs
) -> Edges:
    """Return the edges between two point sets in the MST of their union, given the edges of each set's MST."""
    sides = [np.flatnonzero(~in_second), np.flatnonzero(in_second)]
    indexes = [NeighborIndex(points.take(side, axis=1)) for side in sides]

    def search_other_side(queries, root, limits):
        neighbors = np.empty_like(queries)
        sq_dist = np.empty(len(queries))
        for side, index, opposite in zip(
            sides, indexes, (in_second[queries], ~in_second[queries])
        ):
            if len(rows := queries[opposite]):
                target, sq_dist[opposite] = index.nearest(
                    points.take(rows, axis=1), (root[rows], root[side]), limits
                )
                neighbors[opposite] = np.where(target < 0, -1, side[target])
        return neighbors, sq_dist

    seed_pair, lower_bound = _find_facing_points(points, in_second)
    tree = _boruvka_mst(
        points, search_other_side, [subtree_edges, seed_pair], lower_bound
    )
    return tree.take(in_second[tree.left] != in_second[tree.right])


def single_linkage_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Label each point with the lowest index in its single-linkage cluster, using at most ``k`` clusters."""
    size = points.shape[1]
    if size <= k:
        return np.arange(size)
    forest_edges = minimum_spanning_edges(points)[0].take(slice(size - k))
    root = find_roots(
        build_spanning_forest(size, forest_edges.left, forest_edges.right)[0]
    )
    return min_per_key(root, np.arange(size), size, size)[root]


def _minimum_spanning_forest(size: int, edges: Edges) -> Edges:
    """Filter sorted edges to those that join two components, contracting the components after each chunk."""
    root, selected = np.arange(size), []
    for start in range(0, len(edges.left), EDGE_CHUNK):
        chunk = edges.take(slice(start, start + EDGE_CHUNK))
        parent, added = build_spanning_forest(size, root[chunk.left], root[chunk.right])
        selected.append(start + np.sort(added[added >= 0]))
        root = find_roots(parent)[root]
    return edges.take(np.concatenate(selected))


def _mst_from_distance_matrix(points: np.ndarray) -> Edges:
    """Run Boruvka's algorithm on the full distance matrix, which is faster than searching for a few hundred points."""
    sq_dists = np.minimum(
        squared_distances(points[:, :, None], points[:, None, :]), LARGEST
    )
    indices = root = np.arange(points.shape[1])
    selected = [(indices[:0], indices[:0])]
    while (root != root[0]).any():
        np.putmask(sq_dists, root[:, None] == root, np.inf)
        nearest = sq_dists.argmin(axis=1)
        order = np.lexsort(
            (
                np.maximum(indices, nearest),
                np.minimum(indices, nearest),
                sq_dists[indices, nearest],
            )
        )
        root, _, _, added = boruvka_step(
            root, root[order], root[nearest[order]], waiting=indices[:0]
        )
        selected.append((order[added], nearest[order[added]]))
    return build_sorted_edges(points, selected)


def _find_facing_points(
    points: np.ndarray, in_second: np.ndarray
) -> tuple[Pairs, np.ndarray]:
    """Project two point sets onto the line between their means.

    Returns each set's extreme point toward the other, and a lower bound on each point's squared distance to the
    other set.
    """
    shifted = points - points[:, :1]
    direction = shifted @ np.where(
        in_second, 1 / in_second.sum(), -1 / (~in_second).sum()
    )
    projection = (
        (direction / (np.linalg.norm(direction) or 1.0))
        @ shifted
        * np.where(in_second, 1, -1)
    )
    extremes = np.array(
        [
            np.where(in_second == side, projection, np.inf).argmin()
            for side in (False, True)
        ]
    )
    gap = (
        projection
        + projection[extremes][1 - in_second]
        - ROUNDING_ALLOWANCE * np.abs(shifted).max()
    )
    return (extremes[:1], extremes[1:]), np.fmax(gap, 0.0) ** 2


def _boruvka_mst(
    points: np.ndarray,
    search: Callable,
    known_pairs: list[Pairs],
    lower_bound: np.ndarray,
) -> Edges:
    """Run Boruvka's algorithm over the known edges and the cross-component edges returned by ``search``.

    A point is queried only if its previous nearest neighbor has merged into its component and its ``lower_bound``
    does not exceed the component's lightest known edge. The largest component is never queried.
    """
    size = points.shape[1]
    root, nearest = np.arange(size), np.arange(size)
    empty_pairs = (root[:0], root[:0])
    selected = [empty_pairs]
    edges = build_sorted_edges(points, [empty_pairs, *known_pairs])
    while (root != root[0]).any():
        largest = np.bincount(root).argmax()
        endpoint_roots = root[np.append(edges.left, edges.right)]
        limits = min_per_key(
            endpoint_roots, np.append(edges.sq_dist, edges.sq_dist), size, np.inf
        )
        queries = np.flatnonzero(
            (root[nearest] == root) & (lower_bound <= limits[root]) & (root != largest)
        )
        neighbors, lower_bound[queries] = search(queries, root.astype(np.int32), limits)
        queries = queries[neighbors >= 0]
        neighbors = neighbors[neighbors >= 0]
        nearest[queries] = neighbors
        edges = build_sorted_edges(
            points, [(edges.left, edges.right), (queries, neighbors)]
        )
        root, _, _, added = boruvka_step(
            root, root[edges.left], root[edges.right], np.array([largest])
        )
        selected.append((edges.left[added], edges.right[added]))
        edges = edges.take(root[edges.left] != root[edges.right])
    return build_sorted_edges(points, selected)


def _find_local_candidate_edges(points: np.ndarray):
    """Scan the neighbors of each 2D point within a radius that adapts to the local density.

    Returns the endpoints of candidate MST edges, each point's bitmask of shielded sectors, and the same bitmask
    restricted to neighbors closer than the border of the bounding box.
    """
    indices = partition_into_leaves(points)
    members = points.take(indices, axis=1)
    low = members.min(axis=1)
    high = members.max(axis=1)
    tree = BoxTree(low, high)
    sq_radius = (high - low).prod(axis=0) / len(indices) * SQUARED_SPACINGS
    sq_margin = (
        np.minimum(
            points - low.min(axis=1)[:, None], high.max(axis=1)[:, None] - points
        ).min(axis=0)
        ** 2
    )
    occupied = np.zeros((2, points.shape[1] * SECTORS), dtype=bool)
    nearest_in_octant = np.full(8 * points.shape[1], np.inf)
    pairs = [np.empty((2, 0), dtype=np.int32)]
    for leaf, other in _iter_neighboring_leaves(tree, low, high, sq_radius):
        sq_dist = squared_distances(
            members.take(leaf, axis=2)[:, :, None], members.take(other, axis=2)[:, None]
        )
        in_radius = np.flatnonzero((sq_dist > 0) & (sq_dist <= sq_radius[leaf]))
        matrices = np.broadcast_arrays(
            indices.take(leaf, axis=1)[:, None], indices.take(other, axis=1), sq_dist
        )
        a, b, sq_dist = (matrix.ravel()[in_radius] for matrix in matrices)
        dx, dy = (axis[b] - axis[a] for axis in points)
        slot = a * SECTORS + (
            (np.arctan2(dy, dx) * (SECTORS / (2 * np.pi)) + SECTORS).astype(np.int64)
            & (SECTORS - 1)
        )
        occupied[0, slot] = occupied[1, slot[sq_dist < sq_margin[a]]] = True
        octant = slot // (SECTORS // 8)
        np.minimum.at(nearest_in_octant, octant, sq_dist)
        candidates = np.flatnonzero(sq_dist == nearest_in_octant[octant])
        pairs.append(np.array([a[candidates], b[candidates]], dtype=np.int32))
    masks = np.packbits(occupied, axis=1, bitorder="little").view("<u4")
    for _ in range(SHIELDED_SECTORS):
        masks = (
            masks
            | masks << 1
            | masks >> 1
            | masks << (SECTORS - 1)
            | masks >> (SECTORS - 1)
        )
    return *np.concatenate(pairs, axis=1), *masks


def _iter_neighboring_leaves(
    tree: BoxTree, low: np.ndarray, high: np.ndarray, sq_radius: np.ndarray
):
    """Yield cache-sized chunks of (leaf, leaf within its radius) pairs, skipping leaves with too many neighbors."""
    counts = np.zeros(len(sq_radius), dtype=np.int64)
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for leaf, other in tree.within(low, high, sq_radius):
        counts += np.bincount(leaf, minlength=len(counts))
        pairs.append(
            np.stack([leaf, other]).compress(counts[leaf] <= CROWDED_LEAVES, axis=1)
        )
    leaf, other = np.concatenate(pairs, axis=1)
    order = leaf.argsort()
    order = order[counts[leaf[order]] <= CROWDED_LEAVES]
    for start in range(0, len(order), LEAF_PAIR_CHUNK):
        yield leaf[order[start : start + LEAF_PAIR_CHUNK]], other[
            order[start : start + LEAF_PAIR_CHUNK]
        ]
