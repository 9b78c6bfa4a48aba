"""Test that the approximate minimum spanning tree avoids unnecessary spanning forest computations."""

import numpy as np

from pointshoal.kernels.spanning import minimum_spanning_edges
from pointshoal.operators import approximate_tree
from pointshoal.operators.forests import minimum_forest
from pointshoal.operators.points import vector_coords
from tests import brute_force
from tests.support import make_points_df


def test_forests_are_built_from_deduplicated_edges_only_after_probe_check_passes(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(2400, 16))
    coords = vector_coords(16)
    duplicate_counts = []
    excesses = []
    excess_at_probes = approximate_tree._excess_at_probes

    def spy_excess_at_probes(*args):
        excesses.append(excess_at_probes(*args))
        return excesses[-1]

    def spy_minimum_forest(edges_df):
        duplicate_counts.append(edges_df.count() - edges_df.distinct().count())
        return minimum_forest(edges_df)

    monkeypatch.setattr(approximate_tree, "minimum_forest", spy_minimum_forest)
    monkeypatch.setattr(approximate_tree, "_excess_at_probes", spy_excess_at_probes)
    tree = approximate_tree.approximate_spanning_tree(
        make_points_df(spark, points, coords), coords, tile_rows=80
    ).toPandas()
    assert duplicate_counts == [0] * (
        1 + sum(excess <= 0.02 for excess in excesses)
    ) and len(duplicate_counts) < len(excesses)
    assert len(tree) == len(points) - 1
    assert not brute_force.connected_components(
        len(points), zip(tree.distance, tree.left_id, tree.right_id)
    ).any()
    assert (
        tree.distance.sum()
        <= 1.05 * np.sqrt(minimum_spanning_edges(points.T)[0].sq_dist).sum()
    )
