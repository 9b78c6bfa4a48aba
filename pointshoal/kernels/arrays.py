"""Array utilities shared by the other kernels."""

from __future__ import annotations

import numpy as np


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute squared distances, summing in coordinate order so that results match Spark's bit for bit."""
    total = (a[0] - b[0]) ** 2
    for axis in range(1, len(a)):
        total += (a[axis] - b[axis]) ** 2
    return total


def min_per_key(
    keys: np.ndarray, values: np.ndarray, size: int, default: float
) -> np.ndarray:
    """Return the minimum value for each key from 0 to ``size - 1``."""
    minimums = np.full(size, default, dtype=values.dtype)
    np.minimum.at(minimums, keys, values)
    return minimums


def sums_per_key(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum each row by key, for keys from 0 to ``size - 1``."""
    return np.array([np.bincount(keys, row, size) for row in rows], dtype=np.float64)


def first_occurrence_indices(points: np.ndarray) -> np.ndarray:
    """Return, for each point, the index of the first point with the same coordinates."""
    order = np.lexsort(points)
    sorted_points = points.take(order, axis=1)
    is_group_start = np.ones(len(order), dtype=bool)
    is_group_start[1:] = (sorted_points[:, 1:] != sorted_points[:, :-1]).any(axis=0)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][is_group_start.cumsum() - 1]
    return first_indices


def distinct_points(points: np.ndarray) -> np.ndarray:
    """Deduplicate points, keeping first occurrences in input order."""
    return points.take(np.unique(first_occurrence_indices(points)), axis=1)


def keyed_uniform_hash(keys: np.ndarray, seed: list[int]) -> np.ndarray:
    """Hash each column of 64-bit ``keys`` to a number in (0, 1] that depends only on the seed and that column."""
    hashes = np.zeros(keys.shape[1], dtype=np.uint64)
    hash_params = np.random.default_rng(seed).integers(
        1 << 64, size=(len(keys), 3), dtype=np.uint64
    ) | np.uint64(1)
    for bits, (offset, *multipliers) in zip(keys.view(np.uint64), hash_params):
        hashes = (hashes ^ bits) + offset
        for multiplier in multipliers:
            hashes = (hashes ^ hashes >> 32) * multiplier
    return ((hashes >> 11) + 1) / float(1 << 53)
