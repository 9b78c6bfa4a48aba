from collections import Counter

import numpy as np

from pointshoal.functions.geometry import XY
from pointshoal.operators.starts import sample_random_rows
from pointshoal.queries import merging
from tests import brute_force
from tests.support import assert_rows, load, load_lines, make_points_df


def centers_to_arrays(centers_by_id):
    return np.array(list(centers_by_id)), np.array(list(centers_by_id.values()))


def test_overcluster_merge_job_from_files(spark, data_dir):
    _, points = load_lines(data_dir)
    rows = sorted(merging.overcluster_merge_job(spark, data_dir).collect())
    fitted = np.array(
        [(row.center_x, row.center_y) for row in rows if row.stage == "fitted"]
    )
    (sample,) = sample_random_rows(
        make_points_df(spark, points).drop("point_id"), [25], XY, seed=42
    )
    assert len(sample) == 25 and len(fitted) == len(
        {(row["x"], row["y"]) for row in sample.to_pylist()}
    )
    assert fitted.tolist() == sorted(fitted.tolist())
    assert np.abs(brute_force.lloyd_step(points, fitted) - fitted).max() < 0.01
    expected = []
    stages = {
        "fitted": dict(enumerate(fitted)),
        "merged": brute_force.merge(range(len(fitted)), fitted, 5)[0],
    }
    for stage, centers in stages.items():
        counts, sse = brute_force.compute_cluster_costs(
            points, centers_to_arrays(centers)[1]
        )
        totals = (sse.sum(), rows[0].rounds, len(points))
        expected += [
            (stage, key, *centers[key], *scores, *totals)
            for key, *scores in zip(centers, counts, sse)
        ]
    assert_rows(rows, expected)


def test_propagated_and_nearest_labels(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    fitted = brute_force.lloyd(
        points, brute_force.init_centers_by_hash(ids, points, 25), 1000, 1e-4
    )
    active, survivors, _ = brute_force.merge(range(25), fitted, 5)
    cluster_ids, centers = centers_to_arrays(active)
    fine_labels, (nearest_idx, sq_dist) = brute_force.nearest(points, fitted)[
        0
    ], brute_force.nearest(points, centers)
    expected = zip(
        ids,
        fine_labels,
        map(survivors.get, fine_labels),
        cluster_ids[nearest_idx],
        sq_dist,
    )
    assert_rows(merging.overcluster_merge_labels(spark, data_dir), expected)


def test_merge_closest_history(spark, data_dir):
    expected = [
        (set_id, step, *merge)
        for set_id, (ids, centers, _) in load(
            data_dir, "set_centers", "cluster_id"
        ).groups("set_id")
        for step, merge in enumerate(brute_force.merge(ids, centers, 1)[2], start=1)
    ]
    assert_rows(merging.merge_closest_history(spark, data_dir), expected)


def test_agglomerate(spark, data_dir):
    labeled = load(data_dir, "labeled_points", required="cluster_id")
    centroids = dict(
        sorted(
            (key, cluster.at.mean(axis=0))
            for key, cluster in labeled.groups("cluster_id")
        )
    )
    active, survivors, _ = brute_force.merge(*centers_to_arrays(centroids), 5)
    assignments = zip(labeled.ids, labeled.column("cluster_id"))
    expected = [
        (point_id, old_id, survivors[old_id], *active[survivors[old_id]])
        for point_id, old_id in assignments
    ]
    assert_rows(merging.agglomerate(spark, data_dir), expected)


def test_agglomerate_by_group(spark, data_dir):
    points = {
        set_id: group.at
        for set_id, group in load(data_dir, "set_points").groups("set_id")
    }
    expected = []
    for set_id, (ids, centers, _) in load(data_dir, "set_centers", "cluster_id").groups(
        "set_id"
    ):
        active, survivors, _ = brute_force.merge(ids, centers, 5)
        counts, sse = brute_force.compute_cluster_costs(
            points.get(set_id, np.empty((0, 2))), centers_to_arrays(active)[1]
        )
        n_merged = Counter(survivors.values())
        expected += [
            (set_id, key, *active[key], n_merged[key], count, float(e))
            for key, count, e in zip(active, counts, sse)
        ]
    assert_rows(merging.agglomerate_by_group(spark, data_dir), expected)


def test_level_costs(spark, data_dir):
    points, (ids, centers, _) = load(data_dir, "points").at, load(
        data_dir, "centers", "cluster_id"
    )
    initial_labels = ids[brute_force.nearest(points, centers)[0]]
    expected = []
    for level in range(len(ids), 0, -1):
        active, survivors, history = brute_force.merge(ids, centers, level)
        nearest_idx, sq_dist = brute_force.nearest(points, centers_to_arrays(active)[1])
        mismatches = (
            centers_to_arrays(active)[0][nearest_idx]
            != [survivors[label] for label in initial_labels]
        ).sum()
        expected.append(
            (level, history[-1][2] if history else None, sq_dist.sum(), mismatches)
        )
    assert_rows(merging.merge_level_costs(spark, data_dir), expected)


def test_saved_model_job(spark, data_dir):
    labeled, (ids, centers, _) = load(data_dir, "labeled_points"), load(
        data_dir, "centers", "cluster_id"
    )
    active, survivors, _ = brute_force.merge(ids, centers, 5, skip_zero=True)
    nearest_idx, sq_dist = brute_force.nearest(labeled.at, centers_to_arrays(active)[1])
    expected = [
        (
            point_id,
            old_id,
            survivors.get(old_id, old_id),
            *active.get(survivors.get(old_id), (None, None)),
            *nearest,
            sq_dist.sum(),
        )
        for point_id, old_id, *nearest in zip(
            labeled.ids,
            labeled.column("cluster_id"),
            centers_to_arrays(active)[0][nearest_idx],
            sq_dist,
        )
    ]
    assert_rows(merging.merge_saved_model_job(spark, data_dir), expected)


def test_median_linkage_of_all_points(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    expected = [
        (step, *merge)
        for step, merge in enumerate(
            brute_force.merge_thousands(ids, points, 1)[2], start=1
        )
    ]
    assert_rows(merging.median_linkage_history(spark, data_dir), expected)
