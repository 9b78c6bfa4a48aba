"""When tiles or groups exceed the broadcast limit, tiling and search results are unchanged and collects stay within it."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from pointshoal.functions.geometry import XY
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.groups import Groups
from pointshoal.plans.tiling import Tiling
from tests import brute_force
from tests.odd_tables import make_edge_case_points
from tests.support import assert_rows, make_points_df

TARGETS = np.vstack(
    [make_edge_case_points(500, 1), np.random.default_rng(0).normal(size=(700, 2)) * 20]
)
POINTS = np.vstack(
    [
        np.array(make_edge_case_points(400, 8)) + 0.5,
        np.random.default_rng(1).normal(size=(400, 2)) * 40,
    ]
)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size of each table collected with toArrow, counting a row of tile splits once per split."""
    sizes, df_class = [], type(spark.range(1))
    original_to_arrow = df_class.toArrow

    def collect_and_record_size(df) -> pa.Table:
        table = original_to_arrow(df)
        sizes.append(
            sum(map(len, table["axis"])) if "axis" in table.column_names else len(table)
        )
        return table

    monkeypatch.setattr(df_class, "toArrow", collect_and_record_size)
    monkeypatch.setattr("pointshoal.plans.tiling.MAX_HALVINGS", 3)
    monkeypatch.setattr("pointshoal.plans.directory.DISTRICT_TILES", 4)
    return sizes


def test_joined_and_broadcast_splits_produce_same_tiles(spark, limits, collected):
    points = make_points_df(spark, TARGETS)
    expected = Tiling(Groups(points), XY, tile_rows=10).place(points).collect()
    assert max(collected) == 128
    limits(task_rows=100, broadcast_rows=5)
    collected.clear()
    assert_rows(Tiling(Groups(points), XY, tile_rows=10).place(points), expected)
    assert max(collected) <= 5


def test_nearest_join_with_two_joined_directory_levels(spark, limits, collected):
    limits(task_rows=20, broadcast_rows=8)
    model = make_points_df(spark, TARGETS).withColumnRenamed("point_id", "cluster_id")
    result = nearest_join(make_points_df(spark, POINTS), model, key=["point_id"])
    assert_rows(
        result, zip(itertools.count(), *POINTS.T, *brute_force.nearest(POINTS, TARGETS))
    )
    # A size check fetches one row more than the limit.
    assert max(collected) <= 8 + 1


def test_nearest_join_when_large_group_count_exceeds_broadcast_limit(
    spark, limits, collected, monkeypatch
):
    limits(task_rows=60, broadcast_rows=3)
    monkeypatch.setattr("pointshoal.plans.directory.DISTRICT_TILES", 64)
    model = make_points_df(spark, TARGETS).withColumn(
        "g", expr("if(point_id < 10, 6, point_id % 6)")
    )
    points = make_points_df(spark, POINTS).withColumn("g", col("point_id") % 8)
    groups = np.where(np.arange(len(TARGETS)) < 10, 6, np.arange(len(TARGETS)) % 6)
    sq_dists = np.where(
        groups == np.arange(len(POINTS))[:, None] % 8,
        brute_force.sq_dists(POINTS, TARGETS),
        np.inf,
    )
    expected = [
        (n, row.argmin(), row.min()) if n % 8 < 7 else (n, None, None)
        for n, row in enumerate(sq_dists)
    ]
    model = model.withColumnRenamed("point_id", "cluster_id")
    result = nearest_join(points, model, by=["g"], key=["point_id"], how="left")
    assert_rows(result.select("point_id", "cluster_id", "sq_dist"), expected)
    assert max(collected) <= 3 + 1
