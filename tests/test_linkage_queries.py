import math

import numpy as np

from pointshoal.queries import linkage
from tests import brute_force
from tests.support import assert_rows, load


def test_single_linkage(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    assert_rows(
        linkage.single_linkage(spark, data_dir),
        zip(ids, brute_force.single_linkage(points, 5)),
    )


def test_spanning_tree(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    expected = [
        (ids[a], ids[b], math.sqrt(sq_dist))
        for sq_dist, a, b in brute_force.spanning_tree(points)
    ]
    assert_rows(linkage.spanning_tree_edges(spark, data_dir), expected)


def test_single_linkage_by_group_uses_last_valid_k(spark, data_dir):
    expected = []
    for set_id, (ids, points, rows) in load(
        data_dir, "set_points", required="set_id"
    ).groups("set_id"):
        k = [5, *(row["k"] for row in rows if (row["k"] or 0) >= 1)][-1]
        expected += [
            (point_id, set_id, label)
            for point_id, label in zip(ids, brute_force.single_linkage(points, k))
        ]
    assert_rows(linkage.single_linkage_by_group(spark, data_dir), expected)


def test_single_linkage_levels(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    edges = brute_force.spanning_tree(points)
    expected = []
    for k in range(2, 11):
        roots, sizes = np.unique(
            brute_force.connected_components(len(ids), edges[: 1 - k]),
            return_counts=True,
        )
        expected += [
            (k, ids[root], size, math.sqrt(edges[1 - k][0]))
            for root, size in zip(roots, sizes)
        ]
    assert_rows(linkage.single_linkage_levels(spark, data_dir), expected)


def test_single_linkage_by_distance(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    roots = brute_force.connected_components(
        len(ids), [edge for edge in brute_force.spanning_tree(points) if edge[0] <= 1]
    )
    assert_rows(
        linkage.single_linkage_by_distance(spark, data_dir),
        zip(ids, ids[roots], np.bincount(roots)[roots]),
    )


def test_two_stage_linkage(spark, data_dir):
    points = load(data_dir, "points")
    subcluster_ids = np.zeros_like(points.ids)
    for _, source in points.groups("source_id"):
        labels = brute_force.single_linkage(source.at, 25)
        subcluster_ids[np.searchsorted(points.ids, source.ids)] = source.ids[
            np.unique(labels, return_index=True)[1]
        ][labels]
    rep_indices = np.sort(brute_force.representatives(points.at, subcluster_ids)[1])
    cluster_ids = subcluster_ids.copy()
    for _, a, b in brute_force.spanning_tree(points.at[rep_indices]):
        if len(np.unique(cluster_ids)) > 5:
            low_id, high_id = sorted(cluster_ids[rep_indices[[a, b]]])
            cluster_ids[cluster_ids == high_id] = low_id
    assert_rows(
        linkage.two_stage_linkage(spark, data_dir),
        zip(points.ids, subcluster_ids, brute_force.renumber_labels(cluster_ids)),
    )
