"""Random k-means initialization treats every row as a separate candidate, with or without an ID column."""

from collections import Counter

import numpy as np
import pytest

from pointshoal.functions.geometry import XY
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.starts import sample_random_rows
from pointshoal.plans.selection import rows_at_ranks, with_rank
from tests import brute_force
from tests.support import assert_rows, make_points_df, shuffle_meter

UNIFORM_POINTS = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
DUPLICATE_LOCATIONS = np.array([(x, y) for x in (-0.03, 0.03) for y in (-0.03, 0.03)])
N_DUPLICATES = 450_000
with_and_without_ids = pytest.mark.parametrize("columns", [("point_id", *XY), XY])


def crowded(spark):
    ids = spark.range(
        len(UNIFORM_POINTS),
        len(UNIFORM_POINTS) + len(DUPLICATE_LOCATIONS) * N_DUPLICATES,
    )
    duplicate_points = ids.selectExpr(
        "id", "if(id % 2 = 0, -0.03D, 0.03D)", "if(id % 4 < 2, -0.03D, 0.03D)"
    )
    return make_points_df(spark, UNIFORM_POINTS).union(duplicate_points)


def cost(centers):
    return (
        brute_force.nearest(UNIFORM_POINTS, centers)[1].sum()
        + N_DUPLICATES * brute_force.nearest(DUPLICATE_LOCATIONS, centers)[1].sum()
    )


@with_and_without_ids
def test_heavily_duplicated_locations_get_dedicated_centers(spark, columns):
    models = kmeans(crowded(spark).select(*columns), [5, 10, 25]).toPandas()
    for k, model in models.groupby("k"):
        reference_centers = np.vstack(
            [
                DUPLICATE_LOCATIONS,
                brute_force.lloyd(
                    UNIFORM_POINTS, UNIFORM_POINTS[: k - len(DUPLICATE_LOCATIONS)], 20
                ),
            ]
        )
        assert len(model) == k and cost(model[list(XY)].to_numpy()) <= 1.5 * cost(
            reference_centers
        )


@with_and_without_ids
def test_rows_are_sampled_uniformly_without_replacement(spark, columns):
    coords = [(0, 0)] * 14 + [(1, 0)] * 4 + [(2, 0), (3, 0)]
    *samples, full_sample = sample_random_rows(
        make_points_df(spark, coords).select(*columns), [5] * 60 + [99], XY, seed=1
    )
    assert sorted(full_sample["x"].to_pylist()) == [x for x, _ in coords]
    counts = Counter(x for sample in samples for x in sample["x"].to_pylist())
    assert [counts[x] for x in range(4)] == pytest.approx([210, 60, 15, 15], abs=20)


@with_and_without_ids
@pytest.mark.parametrize("start", ["spread", "random"])
def test_initialization_is_independent_of_partitioning(spark, columns, start):
    coords = np.round(UNIFORM_POINTS, 1)
    dfs = (
        make_points_df(spark, coords, partitions=n_partitions).select(*columns)
        for n_partitions in (1, 7)
    )
    assert_rows(*(kmeans(df, [3, 8], start=start, max_iter=1) for df in dfs))


@pytest.mark.parametrize("broadcast_rows", [40, 100_000])
def test_rank_selection_matches_full_sort_with_duplicate_points(
    spark, limits, broadcast_rows
):
    limits(task_rows=250_000, broadcast_rows=broadcast_rows)
    points = make_points_df(
        spark, np.vstack([UNIFORM_POINTS.round(2), np.zeros((1500, 2))])
    ).drop("point_id")
    sorted_rows = [
        row[1:]
        for row in sorted(with_rank(points, "rank").select("rank", *XY).collect())
    ]
    ranks = np.array([4499, 0, 7, 7, 1200, 2300, 3400])
    assert [
        tuple(row.values()) for row in rows_at_ranks(points, ranks).to_pylist()
    ] == [sorted_rows[n] for n in ranks]


def test_sampling_without_ids_shuffles_few_rows(spark):
    points = spark.range(2_000_000, numPartitions=4).selectExpr(
        "sin(id) AS x", "double(id) AS y"
    )
    with shuffle_meter(spark) as get_shuffle_metric:
        (sample,) = sample_random_rows(points, [25], XY, seed=1)
    assert (
        len(set(sample["y"].to_pylist())) == 25
        and 0 < get_shuffle_metric("Records") < 60_000
    )
