import math

import numpy as np
import pytest

from pointshoal.queries import evaluation
from tests import brute_force
from tests.support import assert_rows, load


def test_approx_silhouette_is_close_to_exact(spark, data_dir):
    labeled = load(data_dir, "labeled_points", required="cluster_id")
    labels = labeled.column("cluster_id")
    scores = brute_force.silhouette_scores(labeled.at, labels, power=1)
    expected = [
        (label, (labels == label).sum(), scores[labels == label].mean())
        for label in np.unique(labels)
    ]
    assert_rows(evaluation.approx_silhouette(spark, data_dir), expected, tolerance=0.01)


def test_distance_quantiles_are_within_rank_error_bound(spark, data_dir):
    ids, centers, _ = load(data_dir, "centers", "cluster_id")
    nearest_idx, sq_dist = brute_force.nearest(load(data_dir, "points").at, centers)
    rows = evaluation.approx_distance_quantiles(spark, data_dir).collect()
    assert {row.cluster_id for row in rows} == set(ids[nearest_idx])
    for row in rows:
        distances = np.sort(np.sqrt(sq_dist[ids[nearest_idx] == row.cluster_id]))
        assert (row.n, row.max_distance) == (len(distances), distances[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.clip(
                [
                    math.floor((quantile - 0.002) * row.n),
                    math.ceil((quantile + 0.002) * row.n),
                ],
                1,
                row.n,
            )
            assert distances[ranks[0] - 1] <= estimate <= distances[ranks[1] - 1]


def test_weighted_summary_preserves_total_weight_and_cost(spark, data_dir):
    points = load(data_dir, "points").at
    summary = (
        evaluation.approx_weighted_summary(spark, data_dir)
        .toPandas()
        .sort_values(["x", "y"])
    )
    summary_points = summary[["x", "y"]].to_numpy()
    assert (
        summary.summary_id.tolist()
        == list(range(len(np.unique(summary_points, axis=0))))
        and len(summary) <= 5000
    )
    assert summary.weight.sum() == len(points) and summary.weight.min() >= 1
    for k in (1, 5, 25):
        centers = brute_force.lloyd(points, points[:: len(points) // k][:k], 10)
        cost = summary.weight @ brute_force.nearest(summary_points, centers)[1]
        assert cost == pytest.approx(
            brute_force.nearest(points, centers)[1].sum(), rel=0.02
        )
