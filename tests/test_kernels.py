"""Test task-local kernels against brute force on generated point sets with many distance ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal.kernels.balls import BoundingBalls, iter_candidate_pairs
from pointshoal.kernels.centers import farthest_first_traversal, midpoint_merges
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.kernels.spanning import bridging_edges, minimum_spanning_edges
from tests import brute_force

POINT_GENERATORS = {
    "cloud": lambda rng, size: rng.normal(size=size),
    "lattice": lambda rng, size: rng.integers(
        0, 2 + round(size[0] ** (1 / size[1])), size
    )
    * 0.1,
    "heavy tails": lambda rng, size: rng.standard_cauchy(size) ** 3,
    "far from the origin": lambda rng, size: 1e9 + rng.random(size),
    "line": lambda rng, size: np.outer(
        rng.integers(0, size[0], size[0]), rng.integers(0, 3, size[1])
    )
    * 1.0,
    "clumps": lambda rng, size: rng.normal(size=size) * 1e-3
    + rng.choice(rng.normal(size=(7, size[1])), size[0]),
}
hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@st.composite
def point_sets(draw, counts=(2, 3, 40, 700, 2200)):
    size = draw(st.sampled_from(counts)), draw(st.sampled_from([1, 2, 2, 2, 3, 8]))
    return POINT_GENERATORS[draw(st.sampled_from(list(POINT_GENERATORS)))](
        np.random.default_rng(draw(st.integers(0, 999))), size
    )


@hypothesis_settings
@given(point_sets())
def test_finds_nearest_neighbor_with_different_label(points):
    labels = np.arange(len(points)) % 7
    sq_dist_matrix = np.where(
        labels[:, None] == labels, np.inf, brute_force.sq_dists(points, points)
    )
    nearest_idx, sq_dist = NeighborIndex(points.T).nearest(points.T, (labels, labels))
    assert (
        nearest_idx.tolist() == sq_dist_matrix.argmin(axis=1).tolist()
        and sq_dist.tolist() == sq_dist_matrix.min(axis=1).tolist()
    )


@hypothesis_settings
@given(point_sets())
def test_spanning_tree_and_bridging_edges_match_brute_force(points):
    tree = brute_force.spanning_tree(points)
    edges, _ = minimum_spanning_edges(points.T)
    assert list(zip(edges.sq_dist, edges.left, edges.right)) == tree

    in_upper_half = points[:, 0].argsort(kind="stable").argsort() >= len(points) // 2
    local_edges = []
    on_boundary = np.zeros(len(points), dtype=bool)
    for side_idx in (np.flatnonzero(~in_upper_half), np.flatnonzero(in_upper_half)):
        edges, on_boundary[side_idx] = minimum_spanning_edges(points[side_idx].T)
        local_edges.append((side_idx[edges.left], side_idx[edges.right]))
    crossing_edges = [
        (sq_dist, a, b)
        for sq_dist, a, b in tree
        if in_upper_half[a] != in_upper_half[b]
    ]
    bridges = bridging_edges(points.T, in_upper_half, tuple(np.hstack(local_edges)))
    assert list(zip(bridges.sq_dist, bridges.left, bridges.right)) == crossing_edges
    assert all(
        on_boundary[a] and on_boundary[b]
        for sq_dist, a, b in crossing_edges
        if sq_dist > 0
    )


@hypothesis_settings
@given(point_sets(counts=(1, 2, 9, 40)))
def test_midpoint_merges(points):
    merges = [
        (m.kept, m.absorbed, np.sqrt(m.sq_dist), *m.midpoint)
        for m in midpoint_merges(points.T)
    ]
    assert merges == brute_force.merge(range(len(points)), points, 1)[2]


def test_midpoint_merges_terminate_when_distances_overflow():
    centers = np.array(
        [[1.7e308, 1.6e308, -1.7e308, 0.0], [1.7e308, 1.7e308, 0.0, 1e200]]
    )
    with np.errstate(over="ignore"):
        assert np.isfinite([merge.midpoint for merge in midpoint_merges(centers)]).all()


@hypothesis_settings
@given(point_sets(counts=(1, 2, 9, 40)))
def test_farthest_first_traversal(points):
    assert farthest_first_traversal(points.T, 8)[0].tolist() == [
        row for row, _ in brute_force.farthest_first(points, 8)
    ]


def test_ball_tree_finds_all_pairs_in_range_with_near_linear_overlap_checks(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    check_counts = []
    may_meet = BoundingBalls.may_meet

    def spy_may_meet(left, right):
        check_counts[-1] += len(left.radius)
        return may_meet(left, right)

    monkeypatch.setattr(BoundingBalls, "may_meet", spy_may_meet)
    for size in (2_000, 20_000):
        curve = (
            np.repeat(rng.normal(size=(16, size // 100)), 100, axis=1).cumsum(axis=1)
            / 100
        )
        point_balls = BoundingBalls.of_points(
            curve + rng.normal(size=curve.shape) / 20, rng.random(size)
        )
        chunk_balls = point_balls.joined(125)._replace(reach=rng.random(size // 125))
        check_counts.append(0)
        candidate_pairs = np.concatenate(
            list(iter_candidate_pairs(point_balls, chunk_balls)), axis=1
        )
        for chunk_idx in (0, 7, size // 125 - 1):
            sq_dist = brute_force.nearest(
                point_balls.middle.T, point_balls.middle.T[125 * chunk_idx :][:125]
            )[1]
            in_range_idx = np.flatnonzero(
                sq_dist <= np.maximum(point_balls.reach, chunk_balls.reach[chunk_idx])
            )
            assert set(in_range_idx) <= set(
                candidate_pairs[0, candidate_pairs[1] == chunk_idx]
            )
    assert check_counts[1] < 13 * check_counts[0] and check_counts[1] < 4 * 20_000
