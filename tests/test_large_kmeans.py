"""Test that k-means with too many centers to broadcast matches the broadcast implementation and brute force."""

import numpy as np
import pytest

from pointshoal.functions.geometry import XY
from pointshoal.jobs.refinement import refine_centers
from pointshoal.operators import tiled_lloyd
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.silhouette import model_silhouettes
from pointshoal.operators.start_tables import kmeans_parallel_init_table
from pointshoal.queries.kmeans import kmeans_codebook
from tests import brute_force
from tests.odd_tables import make_edge_case_points
from tests.support import assert_rows, make_df, load, make_points_df, shuffle_meter

RNG = np.random.default_rng(5)
# Round to multiples of 1/8 so floating-point sums are exact in any order and ties are preserved.
POINTS = (
    np.vstack(
        [
            make_edge_case_points(600),
            RNG.normal(size=(900, 2)) * 20,
            np.full((700, 2), 3.0),
        ]
    )
    * 8
).round() / 8


def make_centers_df(spark, centers, coords=XY):
    return make_points_df(spark, centers, coords).withColumnRenamed(
        "point_id", "cluster_id"
    )


@pytest.mark.parametrize(
    ("start", "ids"),
    [("digest", True), ("random", True), ("random", False), ("spread", True)],
)
def test_model_above_broadcast_limit_matches_broadcast_model(spark, limits, start, ids):
    points_df = make_points_df(spark, POINTS).select(*["point_id"] * ids, *XY)
    expected_df = kmeans(points_df, [90], start=start, max_iter=2)
    limits(task_rows=100, broadcast_rows=50)
    actual_df = kmeans(points_df, [90], start=start, max_iter=2)
    assert actual_df.dtypes == expected_df.dtypes and not actual_df.isLocal()
    assert_rows(actual_df, expected_df)


def test_iterations_stop_at_convergence_in_five_dimensions(spark, limits):
    limits(task_rows=16 * 20, broadcast_rows=10)
    expected = RNG.normal(size=(20, 5)) * 50
    coords = list("abcde")
    points = expected[RNG.integers(18, size=300)] + RNG.normal(size=(300, 5))
    points_df = make_points_df(spark, points, coords)
    initial_df = make_centers_df(spark, expected, coords)
    num_iterations = 0
    for updated_df in tiled_lloyd.tiled_iterations(
        points_df, initial_df, coords, 9, tolerance=1e-9
    ):
        stats = brute_force.compute_cluster_costs(points, expected)
        expected = brute_force.lloyd_step(points, expected)
        num_iterations = num_iterations + 1
        assert_rows(updated_df, zip(range(20), *stats, *expected.T))
    assert num_iterations == 2


def test_later_iterations_shuffle_only_centers_and_boundary_points(spark, monkeypatch):
    monkeypatch.setattr(tiled_lloyd, "TILE_CENTERS", 1000)
    points_df = spark.range(300_000, numPartitions=4).selectExpr(
        "rand(1) AS x", "rand(2) AS y"
    )
    initial_df = make_centers_df(spark, RNG.random((3000, 2)))
    iterations = tiled_lloyd.tiled_iterations(
        points_df, initial_df, XY, 2, tolerance=None
    )
    next(iterations)
    with shuffle_meter(spark) as sum_shuffle_writes:
        (updated_df,) = iterations
    assert (
        updated_df.groupBy().sum("n").first()[0] == 300_000
        and 0 < sum_shuffle_writes("Bytes") < 300_000 * 16 / 2
    )


def test_resumes_refinement_of_large_saved_model(spark, limits, tmp_path):
    points_df = make_points_df(spark, POINTS)
    centers_df = make_centers_df(spark, POINTS[:40])
    expected = refine_centers(points_df, centers_df, f"{tmp_path}/shared", 2).collect()
    limits(task_rows=60, broadcast_rows=20)
    refine_centers(points_df, centers_df, f"{tmp_path}/tiled", 1)
    assert_rows(refine_centers(points_df, centers_df, f"{tmp_path}/tiled", 2), expected)


def test_tiled_parallel_init_finds_outlier_clusters_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("pointshoal.operators.start_tables.TILE_CANDIDATES", 100)
    outliers = np.repeat(RNG.normal(size=(12, 2)) * 5000, 3, axis=0) + RNG.normal(
        size=(36, 2)
    )
    points = np.vstack([POINTS, outliers])
    baseline, repartitioned = (
        kmeans_parallel_init_table(
            make_points_df(spark, points, partitions=count), 100, XY, 1
        ).collect()
        for count in (1, 5)
    )
    centers = np.array([(row.x, row.y) for row in baseline])
    assert (
        sorted(baseline) == sorted(repartitioned)
        and len(np.unique(centers, axis=0)) == 100
    )
    assert brute_force.nearest(points, centers)[
        1
    ].sum() < 2.5 * brute_force.best_kmeans_cost(points, 100, trials=1)


def test_rebuilds_tiles_with_too_many_centers_after_tiled_parallel_init(
    spark, monkeypatch
):
    layouts, make_layout = [], tiled_lloyd._Layout
    monkeypatch.setattr("pointshoal.operators.kmeans.MAX_SHARED_K", 10)
    monkeypatch.setattr(tiled_lloyd, "TILE_SLACK", 1)
    monkeypatch.setattr(tiled_lloyd, "group_rows", lambda *_: 8)
    monkeypatch.setattr(
        tiled_lloyd,
        "_Layout",
        lambda *args: layouts.append(make_layout(*args)) or layouts[-1],
    )
    points_df = make_points_df(spark, POINTS)
    initial_centers = np.array(
        [
            row[1:]
            for row in sorted(
                kmeans_parallel_init_table(points_df, 64, XY, 1).collect()
            )
        ]
    )
    expected = sorted(map(tuple, brute_force.lloyd(POINTS, initial_centers, 2)))
    assert_rows(kmeans(points_df, [64], max_iter=2).select(*XY), expected)
    assert len(layouts) == 2


def test_codebook(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    centers = brute_force.lloyd(
        points,
        brute_force.init_centers_by_hash(ids, points, len(points) // 16 + 1),
        3,
        1e-4,
    )
    sizes, sse = brute_force.compute_cluster_costs(points, centers)
    assert_rows(
        kmeans_codebook(spark, data_dir),
        [(*row, sse.sum()) for row in zip(range(len(sizes)), *centers.T, sizes, sse)],
    )


def test_silhouettes_for_models_above_broadcast_limit(spark, limits):
    limits(task_rows=250_000, broadcast_rows=8)
    rows, expected = [], []
    for model_id, centers in enumerate(
        [POINTS[600:603], np.vstack([POINTS[700:720], [[1e12, 0.0]]])]
    ):
        labels, _ = brute_force.nearest(POINTS, centers)
        score = brute_force.silhouette_scores(POINTS, labels, power=2).mean()
        for cluster_id, center in enumerate(centers.tolist()):
            rows.append((model_id, cluster_id, *center))
            expected.append(
                (*rows[-1], (labels == cluster_id).sum(), score, len(POINTS))
            )
    models_df = make_df(spark, rows, "model int, cluster_id long, x double, y double")
    assert_rows(model_silhouettes(make_points_df(spark, POINTS), models_df), expected)
