import numpy as np

from pointshoal.operators.approximate_nearest import approximate_nearest_join
from pointshoal.operators.approximate_tree import approximate_spanning_tree
from pointshoal.operators.points import vector_coords
from tests import brute_force
from tests.support import assert_rows, make_points_df

COORD_COLS = vector_coords(16)


def test_approximate_join_meets_accuracy_targets_and_is_independent_of_row_limits(
    spark, limits
):
    rng = np.random.default_rng(0)
    vectors = np.sin(rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 16)) / 2)
    points_df = make_points_df(spark, vectors[:2000], COORD_COLS)
    targets_df = make_points_df(spark, vectors[2000:], COORD_COLS)
    targets_df = targets_df.withColumnRenamed("point_id", "target_id")
    matches = approximate_nearest_join(
        points_df, targets_df, ["target_id"], COORD_COLS, tile_targets=128
    ).toPandas()
    matches = matches.sort_values("point_id")
    assert np.allclose(
        matches.sq_dist,
        ((vectors[:2000] - vectors[2000:][matches.target_id]) ** 2).sum(axis=1),
    )
    ratios = np.sqrt(
        matches.sq_dist / brute_force.nearest(vectors[:2000], vectors[2000:])[1]
    )
    assert (
        np.mean(ratios <= 1.1) >= 0.95
        and np.mean(ratios <= 2) >= 0.99
        and ratios.max() > 1.001
    )

    limits(task_rows=1600, broadcast_rows=50)
    rerun_df = approximate_nearest_join(
        points_df.repartition(5),
        targets_df,
        ["target_id"],
        COORD_COLS,
        tile_targets=128,
    )
    assert_rows(rerun_df, matches.itertuples(index=False))


def test_approximate_tree_is_independent_of_row_limits(spark, limits):
    vectors = np.sin(
        np.outer(np.random.default_rng(0).normal(size=600), np.arange(1, 17)) / 9
    )
    points_df = make_points_df(
        spark,
        vectors + np.random.default_rng(1).normal(size=vectors.shape) / 30,
        COORD_COLS,
    )
    tree = approximate_spanning_tree(points_df, COORD_COLS, tile_rows=100).collect()
    limits(task_rows=1600, broadcast_rows=50)
    assert len(tree) == 599
    assert_rows(
        approximate_spanning_tree(points_df.repartition(5), COORD_COLS, tile_rows=100),
        tree,
    )
