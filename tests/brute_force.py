"""Brute-force reference implementations on arrays of shape ``(points, dimensions)``, ordered by ID."""

import hashlib
import itertools
import math
import re

import numpy as np

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def digest(key, seed=42):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def sample_mask(keys, fraction, seed=42):
    return np.array(
        [int(digest(key, seed)[:8], 16) < fraction * 2**32 for key in keys], dtype=bool
    )


def fields(line, dims=2):
    """Return the trimmed coordinate fields of a line, or None if it is malformed."""
    trimmed = [
        field.strip("".join(map(chr, range(33)))) for field in line.split(",")[:dims]
    ]
    is_valid = len(trimmed) == dims and all(
        NUMBER_PATTERN.fullmatch(field) and math.isfinite(float(field))
        for field in trimmed
    )
    return trimmed if is_valid else None


def sq_dists(points, others):
    return sum(
        (points[:, None, axis] - others[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def nearest(points, centers):
    sq_dist_matrix = sq_dists(points, centers)
    return sq_dist_matrix.argmin(axis=1), sq_dist_matrix.min(axis=1)


def compute_cluster_costs(points, centers):
    """Return each center's point count and sum of squared errors."""
    labels, sq_dist = nearest(points, centers)
    return np.bincount(labels, minlength=len(centers)), np.bincount(
        labels, sq_dist, len(centers)
    )


def report(points, labels):
    """Return one row per cluster with its label, size, centroid and sum of squared errors."""
    groups = [(label, points[labels == label]) for label in np.unique(labels)]
    return [
        (
            label,
            len(members),
            *members.mean(axis=0),
            ((members - members.mean(axis=0)) ** 2).sum(),
        )
        for label, members in groups
    ]


def spanning_tree(points):
    """Return the minimum spanning tree (Prim's algorithm) as sorted (squared length, low index, high index) edges."""
    unvisited, edges = np.arange(1, len(points)), []
    min_sq_dist, parent, current = (
        np.full(len(unvisited), np.inf),
        np.zeros_like(unvisited),
        0,
    )
    while len(unvisited):
        sq_dist = sq_dists(points[unvisited], points[[current]])[:, 0]
        improved = (sq_dist < min_sq_dist) | (
            (sq_dist == min_sq_dist) & (current < parent)
        )
        min_sq_dist[improved], parent[improved] = sq_dist[improved], current
        tied = np.flatnonzero(min_sq_dist == min_sq_dist.min())
        edge, row = min(
            ((min_sq_dist[row], *sorted((parent[row], unvisited[row]))), row)
            for row in tied
        )
        edges.append(edge)
        current = unvisited[row]
        unvisited, min_sq_dist, parent = (
            np.delete(column, row) for column in (unvisited, min_sq_dist, parent)
        )
    return sorted(edges)


def connected_components(num_vertices, edges):
    """Label each vertex with the lowest index in its connected component."""
    components = np.arange(num_vertices)
    for _, a, b in edges:
        low, high = sorted((components[a], components[b]))
        components[components == high] = low
    return components


def renumber_labels(labels):
    return np.unique(labels, return_inverse=True)[1]


def single_linkage(points, k):
    return renumber_labels(
        connected_components(
            len(points), spanning_tree(points)[: max(len(points) - k, 0)]
        )
    )


def farthest_first(points, count):
    """Run a farthest-first traversal and return (index, distance to the nearest previously selected point) tuples."""
    selected = [(0, None)]
    while len(selected) < count:
        _, sq_dist = nearest(points, points[[index for index, _ in selected]])
        if sq_dist.max() == 0:
            break
        selected.append((sq_dist.argmax(), math.sqrt(sq_dist.max())))
    return selected


def representatives(points, labels, n_reps=5, shrink=0.2):
    """Return the representatives' labels, indices into ``points`` and coordinates after shrinking."""
    rep_indices, shrunk_coords = [], []
    for label in np.unique(labels):
        members = np.flatnonzero(labels == label)
        selected = [
            members[index] for index, _ in farthest_first(points[members], n_reps)
        ]
        mean = sum(points[selected]) / len(selected)
        rep_indices += selected
        shrunk_coords += list(mean + (1 - shrink) * (points[selected] - mean))
    return labels[rep_indices], np.array(rep_indices), np.array(shrunk_coords)


def representative_labels(points, sample, k=5, n_reps=5):
    labels, _, reps = representatives(sample, single_linkage(sample, k), n_reps)
    nearest_rep, sq_dist = nearest(points, reps)
    return labels[nearest_rep], sq_dist


def init_centers_by_hash(ids, points, k):
    sorted_points = (
        tuple(points[row])
        for row in sorted(range(len(ids)), key=lambda row: digest(ids[row]))
    )
    return np.array(list(dict.fromkeys(sorted_points))[:k])


def lloyd_step(points, centers):
    labels, _ = nearest(points, centers)
    return np.array(
        [
            points[labels == c].mean(axis=0) if (labels == c).any() else center
            for c, center in enumerate(centers)
        ]
    )


def lloyd(points, centers, max_iter, tolerance=0.0):
    for _ in range(max_iter):
        previous_centers = centers
        centers = lloyd_step(points, centers)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= tolerance:
            break
    return centers


def merge(ids, centers, k, skip_zero=False):
    """Repeatedly merge the closest pair of centers into their midpoint.

    Returns the remaining centers by ID, a mapping from original to merged IDs, and the merge history as
    (retained ID, absorbed ID, distance, *midpoint) tuples.
    """
    active, merged_into, history = dict(zip(ids, centers)), dict(zip(ids, ids)), []
    while len(active) > k and not (
        skip_zero and len(set(map(tuple, active.values()))) == 1
    ):
        pairs = itertools.combinations(sorted(active), 2)
        pairs = (
            (a, b) for a, b in pairs if not skip_zero or any(active[a] != active[b])
        )
        sq_dist, a, b = min((sum((active[a] - active[b]) ** 2), a, b) for a, b in pairs)
        active[a] = (active[a] + active.pop(b)) / 2
        merged_into = {
            key: a if target == b else target for key, target in merged_into.items()
        }
        history.append((a, b, math.sqrt(sq_dist), *active[a]))
    return active, merged_into, history


def merge_thousands(ids, centers, k, skip_zero=False):
    """Compute the same result as ``merge``, caching each center's nearest-neighbor distance between steps."""
    ids, centers = np.array(ids, dtype=np.int64), np.array(centers, dtype=float)
    ids, centers = np.sort(ids), centers[ids.argsort()]
    merged_into, history = np.arange(len(ids)), []

    def sq_dists_from(index):
        is_candidate = (
            (centers != centers[index]).any(axis=1) if skip_zero else ids != ids[index]
        )
        return np.where(
            is_candidate & (ids[merged_into] == ids),
            sq_dists(centers, centers[[index]])[:, 0],
            np.inf,
        )

    min_sq_dist = np.array([sq_dists_from(i).min() for i in range(len(ids))])
    while len(ids) - len(history) > k and min_sq_dist.min() < np.inf:
        a = min_sq_dist.argmin()
        b, distance = sq_dists_from(a).argmin(), math.sqrt(min_sq_dist[a])
        affected = np.flatnonzero(
            (min_sq_dist < np.inf)
            & (min_sq_dist == np.minimum(sq_dists_from(a), sq_dists_from(b)))
        )
        centers[a], merged_into[merged_into == b] = (centers[a] + centers[b]) / 2, a
        min_sq_dist[affected] = [
            np.inf if i == b else sq_dists_from(i).min() for i in affected
        ]
        min_sq_dist = np.minimum(min_sq_dist, sq_dists_from(a))
        history.append((ids[a], ids[b], distance, *centers[a]))
    return (
        {ids[i]: centers[i] for i in np.unique(merged_into)},
        dict(zip(ids, ids[merged_into])),
        history,
    )


def silhouette_scores(points, labels, power):
    """Return each point's silhouette score, using pairwise distances raised to ``power``."""
    dense_labels, scores = renumber_labels(labels), []
    sizes = np.bincount(dense_labels)
    for point, cluster in zip(points, dense_labels):
        totals = np.bincount(
            dense_labels, sq_dists(points, point[None])[:, 0] ** (power / 2)
        )
        a = totals[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(totals / sizes, cluster).min(initial=np.inf)
        scores.append(
            (b - a) / max(a, b)
            if sizes[cluster] > 1 and 0 < max(a, b) < np.inf
            else 0.0
        )
    return np.array(scores)


def best_kmeans_cost(points, k, trials=5):
    """Approximate the optimal k-means cost with the lowest cost over ``trials`` k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(trials):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k and (weights := nearest(points, centers)[1]).any():
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(nearest(points, lloyd(points, centers, 20))[1].sum())
    return min(costs)
