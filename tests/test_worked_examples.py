"""Test cases small enough to verify by hand."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from pointshoal.operators import merging, metrics, neighbors, representatives
from pointshoal.operators.agreement import rand_indices
from pointshoal.operators.kmeans import INIT_METHODS, kmeans
from pointshoal.operators.linkage import single_linkage
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.overclustering import overcluster_and_merge
from pointshoal.operators.points import (
    assemble_features,
    sample_points,
    vectors_to_columns,
)
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    representative_clustering,
)
from pointshoal.sources.tables import SCHEMAS
from tests.odd_tables import make_edge_case_points
from tests.support import assert_rows, make_df, make_points_df

BOX = [(0, 0), (4, 0), (0, 3), (4, 3), (2, 1), (1, 2)]
TWO_BOXES = BOX + [(x + 20, y + 10) for x, y in BOX]
CHAIN = [(0, 0), (2, 0), (5, 0), (9.5, 0)]


def make_centers_df(spark, coords):
    return make_points_df(spark, coords).withColumnRenamed("point_id", "cluster_id")


def test_representative_clustering_end_to_end_on_two_boxes(spark):
    labeled, model = representative_clustering(
        make_points_df(spark, TWO_BOXES), RepresentativeSettings(k=2, fraction=1)
    )
    shrunk_reps = [(0.4, 0.28), (3.6, 2.68), (3.6, 0.28), (0.4, 2.68), (2.0, 1.08)]
    assert_rows(
        model,
        [
            (c, rank, x + 20 * c, y + 10 * c)
            for c in (0, 1)
            for rank, (x, y) in enumerate(shrunk_reps)
        ],
    )
    expected_report = [
        (0, 6, 11 / 6, 1.5, 79 / 3, 158 / 3),
        (1, 6, 131 / 6, 11.5, 79 / 3, 158 / 3),
    ]
    assert_rows(metrics.cluster_report(labeled), expected_report)


def test_representative_clustering_separates_concentric_rings(spark):
    angles = np.linspace(0, 2 * math.pi, 200, endpoint=False)
    rings = make_points_df(
        spark,
        [
            (radius * math.cos(a), radius * math.sin(a))
            for radius in (1, 5)
            for a in angles
        ],
    )
    labeled, _ = representative_clustering(
        rings, RepresentativeSettings(k=2, fraction=1)
    )
    assert_rows(
        labeled.select("point_id", "cluster_id"),
        [(point_id, point_id // 200) for point_id in range(400)],
    )


def test_selects_and_shrinks_representatives_of_small_and_vertical_clusters(spark):
    rows = [(0, 1, 0.0, 0.0), (1, 1, 0.0, 2.0), (2, 1, 0.0, 2.0), (3, 2, 3.0, 4.0)]
    reps = representatives.select_representatives(
        make_df(spark, rows, SCHEMAS["labeled_points"])
    )
    shrunk_reps = representatives.shrink_representatives(reps).select(
        "point_id", "x", "y"
    )
    assert_rows(shrunk_reps, [(0, 0.0, 0.2), (1, 0.0, 1.8), (3, 3.0, 4.0)])


@pytest.mark.parametrize("padding", [0, 100, 2000], ids=["expression", "scan", "tree"])
def test_nearest_join_breaks_ties_by_lowest_id_and_has_no_distance_limit(
    spark, padding
):
    rows = [(7, 0.0, 0.0), (3, 2.0, 0.0)] + [
        (10 + n, -50.0 - n, 9.0) for n in range(padding)
    ]
    points = make_points_df(spark, [(1, 0), (2e7 + 2, 0), (1e200, 0)])
    labeled = nearest_join(
        points, make_df(spark, rows, "cluster_id long, x double, y double")
    )
    assert_rows(
        labeled.select("point_id", "cluster_id", "sq_dist"),
        [(0, 3, 1.0), (1, 3, 4e14), (2, 3, math.inf)],
    )


def test_merged_centers_are_unweighted_midpoints(spark):
    labeled = make_points_df(spark, CHAIN).selectExpr("*", "point_id AS cluster_id")
    _, centers, mapping = merging.agglomerate(labeled, 2)
    assert_rows(centers, [(0, 3.0, 0.0), (3, 9.5, 0.0)])
    assert_rows(mapping, [(1, 0), (2, 0)])
    assert_rows(
        metrics.nearest_center_cost(make_points_df(spark, [*CHAIN, (7, 0)]), centers),
        [(5, 2, 20.25)],
    )


def test_closest_pair_with_and_without_duplicate_locations(spark):
    centers = make_centers_df(spark, [(0, 0), (0, 0), (3, 4)])
    assert_rows(
        neighbors.closest_pairs(centers), [(False, 0, 1, 0.0), (True, 0, 2, 5.0)]
    )


@pytest.mark.parametrize("start", INIT_METHODS)
def test_three_distinct_locations_produce_three_centers(spark, start):
    points = make_points_df(spark, [(0.1 * (n % 3), 0) for n in range(300)])
    report = overcluster_and_merge(points, start=start).report(points)
    assert_rows(report.select("n", "total_sse"), [(100, 0.0)] * 6, tolerance=0)


@pytest.mark.parametrize("start", INIT_METHODS)
def test_kmeans_is_independent_of_partitioning(spark, start):
    single_partition, multi_partition = (
        kmeans(
            make_points_df(spark, make_edge_case_points(500), partitions=n),
            [6],
            start=start,
        )
        for n in (1, 7)
    )
    assert_rows(single_partition, multi_partition)


def test_single_linkage_stops_merging_duplicates_at_k_clusters(spark):
    labels = single_linkage(make_points_df(spark, [(1, 1)] * 4), 3).select(
        "point_id", "cluster_id"
    )
    assert_rows(labels, [(0, 0), (1, 0), (2, 1), (3, 2)])


def test_sse_is_numerically_stable_far_from_origin(spark):
    labeled = make_points_df(spark, [(x + 1e9, y - 1e9) for x, y in BOX]).selectExpr(
        "*", "1 AS cluster_id"
    )
    assert_rows(metrics.labeled_sse(labeled), [(1, 6, 79 / 3)], tolerance=1e-6)


@pytest.mark.parametrize(
    "cells, rand, adjusted",
    [
        ([(1, 1, 5)], 1.0, 1.0),
        ([(1, 1, 1)], None, 1.0),
        ([(a, b, 10**12) for a in (1, 2) for b in (1, 2)], 0.5, 0.0),
    ],
    ids=["one cluster", "one point", "trillions of points"],
)
def test_rand_indices(spark, cells, rand, adjusted):
    assert_rows(
        rand_indices(make_df(spark, cells, "a long, b long, n long"), "a", "b"),
        [(rand, adjusted)],
    )


@pytest.mark.parametrize("bad", [None, math.nan, math.inf])
def test_strict_validation_fails_on_null_or_non_finite_value(spark, bad):
    df = make_df(spark, [(1.0, 2.0), (3.0, bad)], "x double, y double")
    assert_rows(assemble_features(df, ["x", "y"]), [([1.0, 2.0],)])
    with pytest.raises(SparkRuntimeException, match="Not a finite point"):
        assemble_features(df, ["x", "y"], strict=True).count()
    with pytest.raises(SparkRuntimeException, match="bad_value"):
        vectors_to_columns(
            df.selectExpr("array(x, y) AS v"), "v", 2, strict=True
        ).count()


@pytest.mark.parametrize(
    "call",
    [
        lambda points: sample_points(points, 0),
        lambda points: single_linkage(points, 0),
        lambda points: kmeans(points, [0]),
        lambda points: kmeans(points, [2], max_iter=0),
        lambda points: kmeans(points, [2], start="best"),
        lambda points: merging.merge_centers(points, 0),
        lambda points: representatives.scattered_points(points, 0),
        lambda points: nearest_join(points, points, how="outer"),
        lambda points: RepresentativeSettings(fraction=math.nan),
    ],
)
def test_invalid_arguments_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call(make_points_df(spark, BOX))


def test_kmeans_returns_input_points_when_k_exceeds_point_count(spark):
    assert_rows(
        kmeans(make_points_df(spark, BOX), [10**6]).select("x", "y"),
        {tuple(map(float, point)) for point in BOX},
    )
