import tracemalloc

import numpy as np
import pytest

from pointshoal.kernels import spanning
from pointshoal.operators.density import density_clusters
from pointshoal.operators.points import filter_finite_points
from pointshoal.plans.scratch import materialize
from pointshoal.queries import linkage
from tests import brute_force
from tests.support import assert_rows, make_df, load, make_points_df, stage_meter


def brute_force_dbscan(ids, points, radius, min_points):
    with np.errstate(over="ignore"):
        sq_dist = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    is_neighbor = sq_dist <= radius**2
    core_mask = is_neighbor.sum(axis=1) >= min_points
    labels = np.where(core_mask, np.arange(len(ids)), len(ids))
    while not np.array_equal(
        labels,
        new_labels := np.where(is_neighbor & core_mask[:, None], labels, len(ids)).min(
            axis=1
        ),
    ):
        labels = new_labels
    labels = np.where(
        (is_neighbor & core_mask).any(axis=1),
        labels[np.where(core_mask, sq_dist, np.inf).argmin(axis=1)],
        -1,
    )
    return [
        (
            (point_id, "noise", None, None)
            if label < 0
            else (
                point_id,
                "core" if is_core else "border",
                ids[label],
                (labels == label).sum(),
            )
        )
        for point_id, label, is_core in zip(ids, labels, core_mask)
    ]


def test_roles_and_clusters_match_brute_force_dbscan(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    assert_rows(
        linkage.density_clustering(spark, data_dir),
        brute_force_dbscan(ids, points, 3, 10),
    )


@pytest.mark.parametrize(
    ("radius", "min_points", "broadcast_rows"),
    [(3, 7, 20), (1, 3, 100_000), (2.9, 1, 100_000)],
)
def test_handles_ties_duplicates_and_outliers(
    spark, limits, radius, min_points, broadcast_rows
):
    limits(task_rows=600, broadcast_rows=broadcast_rows)
    grid = np.random.default_rng(0).integers(-30, 30, (700, 2))
    points = np.vstack(
        [grid, [(5, 5)] * 300, [(1e300, y) for y in range(4)], [(2.0**54, 0)] * 2]
    )
    expected = brute_force_dbscan(np.arange(len(points)), points, radius, min_points)
    assert_rows(
        density_clusters(make_points_df(spark, points), radius, min_points), expected
    )


def test_large_core_avoids_excessive_rescans(spark, limits):
    limits(task_rows=20_000, broadcast_rows=2_000)
    core = np.mgrid[:200, :200].reshape(2, -1).T / 2
    border = [(-3, 50), (102.5, 7)]
    noise = [(-20, 0), (500, 500)]
    points_df = materialize(make_points_df(spark, np.vstack([core, border, noise])))
    with stage_meter(spark) as sum_metric:
        counts = (
            density_clusters(points_df, 3, 10)
            .groupBy("role", "cluster_id", "cluster_size")
            .count()
            .collect()
        )
    assert_rows(
        counts,
        [
            ("core", 0, 40_002, 40_000),
            ("border", 0, 40_002, 2),
            ("noise", None, None, 2),
        ],
    )
    assert sum_metric("inputRecords") < 19 * len(core)


def test_counts_every_duplicate_row_in_skewed_data_with_many_clusters(spark, limits):
    limits(task_rows=20, broadcast_rows=2)
    rows = [(0, 0.0, 0.0)] * 50 + [
        (1, 1.0, 0.0),
        (2, 2.0, 0.0),
        (3, None, 0.0),
        (4, 9.0, 9.0),
    ]
    rows += [(5, 20.0, 0.0), (6, 30.0, 0.0)] * 3
    points_df = filter_finite_points(
        make_df(spark, rows, "point_id long, x double, y double")
    )
    expected = [(0, "core", 0, 52)] * 50 + [
        (1, "core", 0, 52),
        (2, "border", 0, 52),
        (4, "noise", None, None),
    ]
    assert_rows(
        density_clusters(points_df, 1, 3),
        expected + [(5, "core", 5, 3), (6, "core", 6, 3)] * 3,
    )


@pytest.mark.parametrize("places", [[], [(0, 0), (1, 0)]], ids=["no points", "no core"])
def test_all_points_are_noise_without_core_points(spark, places):
    expected = [(point_id, "noise", None, None) for point_id in range(len(places))]
    assert_rows(density_clusters(make_points_df(spark, places), 3, 10), expected)


def test_spanning_tree_peak_memory_is_bounded_for_full_tile():
    points = np.random.default_rng(1).random((2, 250_000))
    tracemalloc.start()
    try:
        edges, _ = spanning.minimum_spanning_edges(points)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(edges.left) == 249_999 and peak_bytes < 120e6


def test_chunked_spanning_tree_matches_brute_force(monkeypatch):
    monkeypatch.setattr(spanning, "EDGE_CHUNK", 100)
    points = np.random.default_rng(2).integers(0, 50, (800, 2)) * 1.0
    edges, _ = spanning.minimum_spanning_edges(points.T)
    assert list(zip(edges.sq_dist, edges.left, edges.right)) == list(
        map(tuple, brute_force.spanning_tree(points))
    )
