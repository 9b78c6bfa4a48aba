"""Plans for groups and models that exceed the size limits match the brute-force results."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, element_at, expr, inline, lit

from pointshoal.operators import kmeans, linkage, merging, neighbors, relabeling
from pointshoal.operators.ensembles import score_models, with_labels
from pointshoal.operators.lloyd import lloyd_iterations
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    fit_representatives,
    representative_clustering_by_group,
    with_settings,
)
from pointshoal.operators.representatives import scattered_points
from pointshoal.operators.silhouette import silhouette_by_cluster
from pointshoal.operators.spanning_tree import spanning_tree
from pointshoal.operators.summaries import weighted_summary
from pointshoal.plans.blocks import Blocks, cached_blocks
from tests import brute_force
from tests.odd_tables import make_edge_case_points
from tests.support import assert_rows, make_df, make_points_df, stage_meter

RNG = np.random.default_rng(7)
DATASETS = {
    "copies and ties": np.array(make_edge_case_points(900)),
    "tiles with inner points": np.vstack(
        [RNG.normal(size=(5000, 2)) * 9, RNG.integers(0, 40, size=(3000, 2))]
    ),
    "one line": np.outer(RNG.permutation(600), [1.0, 2.0]),
    "five dimensions": RNG.integers(0, 4, size=(300, 5))
    + 20.0 * RNG.integers(0, 3, size=(300, 1)),
    "clumps and strays in eight dimensions": RNG.standard_t(2, size=(900, 8))
    + 30.0 * np.eye(8)[np.arange(900) % 3],
}
GROUPS = {
    1: np.array(make_edge_case_points(600, 1)),
    2: np.array(make_edge_case_points(250, 2)),
    3: np.array(make_edge_case_points(20, 3)),
}


def make_grouped_df(spark, groups=None, id_col="point_id"):
    rows = [
        (g, i, *point)
        for g, points in (groups or GROUPS).items()
        for i, point in enumerate(points.tolist())
    ]
    return make_df(spark, rows, f"g long, {id_col} long, x double, y double")


@pytest.mark.parametrize("shape", DATASETS)
def test_spanning_tree(spark, limits, shape):
    points = DATASETS[shape]
    coord_cols = [f"c{axis}" for axis in range(points.shape[1])]
    limits(task_rows=len(points) // 7 if len(coord_cols) == 2 else 400)
    expected = [
        (a, b, math.sqrt(sq_dist))
        for sq_dist, a, b in brute_force.spanning_tree(points)
    ]
    assert_rows(
        spanning_tree(make_points_df(spark, points, coord_cols), coord_cols), expected
    )


def test_grouped_spanning_trees_when_cross_tile_rows_exceed_task_limit(
    spark, limits, monkeypatch
):
    limits(task_rows=16 * 40, broadcast_rows=50)
    monkeypatch.setattr("pointshoal.plans.joins.task_rows", lambda spark: 10)
    monkeypatch.setattr("pointshoal.operators.candidate_edges.SECTION_PIECES", 16)
    points = np.random.default_rng(0).normal(size=(500, 6)).round(1)
    coord_cols = list("abcdef")
    groups = {1: range(300), 2: range(300, 490), 3: range(490, 500)}
    group = expr("1 + int(point_id >= 300) + int(point_id >= 490)")
    expected = [
        (g, ids[a], ids[b], math.sqrt(sq_dist))
        for g, ids in groups.items()
        for sq_dist, a, b in brute_force.spanning_tree(points[ids])
    ]
    assert_rows(
        spanning_tree(
            make_points_df(spark, points, coord_cols).withColumn("g", group),
            coord_cols,
            ["g"],
        ),
        expected,
    )


def test_single_linkage_when_boundary_points_exceed_task_limit(spark, limits):
    limits(task_rows=40, broadcast_rows=20)
    ks = {1: 500, 2: 4, 3: 2}
    points_df = make_grouped_df(spark).withColumn(
        "k", element_at(lit(list(ks.values())), col("g").cast("int"))
    )
    expected = [
        (g, *row)
        for g, points in GROUPS.items()
        for row in enumerate(brute_force.single_linkage(points, ks[g]))
    ]
    assert_rows(
        linkage.single_linkage(points_df, "k", by=["g"]).select(
            "g", "point_id", "cluster_id"
        ),
        expected,
    )


@pytest.mark.parametrize("key", [["point_id"], []])
def test_nearest_join_of_two_large_tables(spark, limits, key):
    limits(task_rows=30, broadcast_rows=10)
    points = np.array(make_edge_case_points(700, 8)) + 0.5
    targets = GROUPS[1]
    model_df = make_points_df(spark, targets).withColumnRenamed(
        "point_id", "cluster_id"
    )
    result_df = nearest_join(make_points_df(spark, points), model_df, key=key)
    assert_rows(
        result_df,
        zip(itertools.count(), *points.T, *brute_force.nearest(points, targets)),
    )


def test_cross_tile_lookups_do_not_rescan_all_points(spark, limits):
    limits(task_rows=200, broadcast_rows=100)
    rng = np.random.default_rng(0)
    points = rng.random((6_000, 2))
    targets = rng.random((800, 2))
    model_df = make_points_df(spark, targets).withColumnRenamed(
        "point_id", "cluster_id"
    )
    with stage_meter(spark) as sum_metric:
        result_df = nearest_join(
            make_points_df(spark, points), model_df, key=["point_id"]
        )
        assert_rows(
            result_df,
            zip(itertools.count(), *points.T, *brute_force.nearest(points, targets)),
        )
    assert sum_metric("inputRecords") < 3.5 * len(points)


@pytest.mark.parametrize("ids", [[], [None, None, 1, 1, 2]])
def test_same_tile_matches_preserve_null_and_duplicate_ids(spark, limits, ids):
    limits(task_rows=30, broadcast_rows=10)
    targets = np.random.default_rng(0).random((100, 2))
    model_df = make_points_df(spark, targets).withColumnRenamed(
        "point_id", "cluster_id"
    )
    rows = [(point_id, *targets[7].tolist()) for point_id in ids]
    result_df = nearest_join(
        make_df(spark, rows, "point_id long, x double, y double"),
        model_df.union(model_df),
        key=["point_id"],
    )
    assert_rows(result_df, [(*row, 7, 0.0) for row in rows])


def test_nearest_neighbors_in_large_and_small_groups(spark, limits):
    limits(task_rows=50, broadcast_rows=10)
    expected = [(4, 0, None, None)]
    for g, points in GROUPS.items():
        sq_dists = brute_force.sq_dists(points, points) + np.diag(
            np.full(len(points), np.inf)
        )
        expected += [
            (g, *row)
            for row in zip(
                itertools.count(), sq_dists.argmin(axis=1), sq_dists.min(axis=1)
            )
        ]
    assert_rows(
        neighbors.nearest_neighbors(
            make_grouped_df(spark, GROUPS | {4: np.ones((1, 2))}), by=["g"]
        ),
        expected,
    )


def test_farthest_first_in_large_groups(spark, limits):
    limits(task_rows=100, broadcast_rows=1)
    expected = [
        (g, rank, idx, *points[idx], distance)
        for g, points in GROUPS.items()
        for rank, (idx, distance) in enumerate(brute_force.farthest_first(points, 30))
    ]
    assert_rows(scattered_points(make_grouped_df(spark), 30, by=["g"]), expected)


def test_representative_clustering_of_large_groups(spark, limits):
    limits(task_rows=300)
    labels = {
        g: brute_force.representative_labels(points, points)[0]
        for g, points in GROUPS.items()
    }
    expected = [
        (g, *row)
        for g, points in GROUPS.items()
        for row in brute_force.report(points, labels[g])
    ]
    assert_rows(
        representative_clustering_by_group(
            make_grouped_df(spark), RepresentativeSettings(), ["g"]
        ),
        expected,
    )


def test_fit_representatives_when_sample_exceeds_task_limit(spark, limits):
    limits(task_rows=200)
    points = np.unique(GROUPS[1] + 0.0, axis=0)
    model_df = fit_representatives(
        with_settings(
            make_points_df(spark, points).drop("point_id"), RepresentativeSettings()
        )
    )
    labels, _, reps = brute_force.representatives(
        points, brute_force.single_linkage(points, 5)
    )
    assert_rows(model_df.drop("rep_rank"), zip(labels, *reps.T))


def test_kmeans_in_many_large_groups(spark, limits, monkeypatch):
    limits(task_rows=100)
    monkeypatch.setattr("pointshoal.plans.groups.FEW_GROUPS", 1)
    expected = []
    for (g, points), k in itertools.product(GROUPS.items(), [2, 6]):
        centers = brute_force.lloyd(
            points, brute_force.init_centers_by_hash(range(len(points)), points, k), 3
        )
        expected += [
            (g, k, *row)
            for row in zip(
                range(k),
                *centers.T,
                *brute_force.compute_cluster_costs(points, centers),
            )
        ]
    assert_rows(
        kmeans.kmeans_by_group(make_grouped_df(spark), [2, 6], ["g"], iterations=3),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", [100, 100_000])
def test_pruning_does_not_change_lloyd_iterations(spark, limits, broadcast_rows):
    limits(task_rows=250_000, broadcast_rows=broadcast_rows)
    points = np.random.default_rng(3).normal(size=(20_000, 2)).round(2)
    expected = [points[:7], points[7:10]]
    with cached_blocks(make_points_df(spark, points), ["x", "y"]) as blocks:
        for step in lloyd_iterations(
            blocks, [centers.T for centers in expected], 15, tolerance=None
        ):
            counts, sse = brute_force.compute_cluster_costs(
                points, expected[step.model]
            )
            expected[step.model] = brute_force.lloyd_step(points, expected[step.model])
            assert step.counts.tolist() == counts.tolist() and np.allclose(
                step.errors, sse, rtol=1e-9
            )
            assert np.allclose(step.centers.T, expected[step.model], rtol=1e-9)


def test_lloyd_iterations_tolerate_cache_rebuilt_in_different_order(spark, limits):
    limits(task_rows=250_000, broadcast_rows=100)
    points = np.random.default_rng(3).normal(size=(20_000, 2))

    def generate_shuffled_blocks(_):
        shuffled = np.split(np.random.default_rng().permutation(points), 40)
        yield pa.record_batch({"points": [block.T.tobytes() for block in shuffled]})

    blocks = Blocks(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_shuffled_blocks, "points binary"
        ),
        "xy",
        len(points),
    )
    expected = brute_force.lloyd(points, points[:5], 10)
    for step in lloyd_iterations(blocks, [expected.T], 6, tolerance=None):
        spark.catalog.clearCache()
        expected = brute_force.lloyd_step(points, expected)
        assert np.allclose(step.centers.T, expected, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("k", [1, 30])
def test_merging_when_centers_exceed_task_limit(spark, limits, k):
    limits(task_rows=8 * 24)
    groups = {
        1: np.array(make_edge_case_points(40, 1)),
        2: np.random.default_rng(0).random((36, 2)),
        3: GROUPS[3],
    }
    expected = []
    for g, centers in groups.items():
        active, survivors, history = brute_force.merge(range(len(centers)), centers, k)
        expected += [
            (g, key, None, None, None, key, *center) for key, center in active.items()
        ]
        expected += [
            (g, b, step, a, dist, survivors[b], *mid)
            for step, (a, b, dist, *mid) in enumerate(history, 1)
        ]
    assert_rows(
        merging.merge_centers(
            make_grouped_df(spark, groups, "cluster_id"), k, by=["g"]
        ),
        expected,
    )


def test_merge_log_too_long_to_collect(spark, limits):
    limits(task_rows=7, broadcast_rows=10)
    rng = random.Random(0)
    merge_log = [(3 * step, rng.randrange(25), rng.randrange(25)) for step in range(33)]
    labels = list(range(30))
    for _, from_id, to_id in merge_log:
        labels = [to_id if label == from_id else label for label in labels]
    mapping = relabeling.resolve_merge_log(
        make_df(spark, merge_log, "merge_id long, from_id long, to_id long")
    )
    assert_rows(
        relabeling.relabel(
            spark.range(30).withColumn("cluster_id", col("id")), mapping
        ),
        enumerate(labels),
    )


def test_models_too_large_to_broadcast_together(spark, limits):
    limits(task_rows=1000, broadcast_rows=10)
    points = GROUPS[2]
    centers = {1: GROUPS[1][:8], 2: GROUPS[1][8:16]}
    points_df = make_points_df(spark, points)
    models_df = make_grouped_df(spark, centers, "cluster_id").withColumnRenamed(
        "g", "model"
    )
    labels = [
        (i, g, label)
        for g in centers
        for i, label in enumerate(brute_force.nearest(points, centers[g])[0])
    ]
    assert_rows(
        with_labels(points_df, models_df).select("point_id", inline("labels")), labels
    )
    scores = [
        (g, *row)
        for g in centers
        for row in zip(range(8), *brute_force.compute_cluster_costs(points, centers[g]))
    ]
    assert_rows(
        score_models(points_df, models_df).select("model", "cluster_id", "n", "sse"),
        scores,
    )


def test_silhouette_with_many_clusters(spark, limits):
    limits(task_rows=20, broadcast_rows=10)
    points = GROUPS[2]
    labels = np.arange(len(points)) // 4
    scores = brute_force.silhouette_scores(points, labels, power=2)
    expected = [
        (c, (labels == c).sum(), scores[labels == c].mean(), scores.mean())
        for c in np.unique(labels)
    ]
    labeled_df = make_points_df(spark, points).withColumn(
        "cluster_id", expr("point_id div 4")
    )
    assert_rows(silhouette_by_cluster(labeled_df), expected)


def test_multilevel_summary_preserves_outlier_cluster(spark, limits):
    limits(task_rows=100)
    points = np.vstack(
        [np.random.default_rng(1).normal(size=(9000, 2)), [[1e4, 1e4]] * 2]
    )
    summary = weighted_summary(make_points_df(spark, points), 100).toPandas()
    assert len(summary) <= 100 and summary.weight.sum() == len(points)
    assert summary[summary.x == 1e4].weight.tolist() == [2]
    centers = np.array([[0.0, 0.0], [1e4, 1e4]])
    cost = (
        summary.weight @ brute_force.nearest(summary[["x", "y"]].to_numpy(), centers)[1]
    )
    assert cost == pytest.approx(
        brute_force.nearest(points, centers)[1].sum(), rel=0.08
    )
