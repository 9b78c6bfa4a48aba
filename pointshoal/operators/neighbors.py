"""Proximity queries within one table: nearest neighbors, closest pairs and inter-cluster distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    width_bucket,
)

from pointshoal.functions.geometry import XY, quoted, squared_distance_sql
from pointshoal.kernels.boxes import squared_box_distances
from pointshoal.kernels.neighbors import brute_force_nearest
from pointshoal.operators.candidate_edges import candidate_edges
from pointshoal.operators.forests import EDGE_ORDER
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.spanning_tree import build_linked_tree, tree_edges
from pointshoal.plans.groups import Groups, first_per_group
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.pairs import cluster_pairs
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.plans.tasks import Columns, apply_per_chunk, values

# Maximum number of grid cells per cluster along each of its first two axes.
GRID_CELLS = 20


def nearest_neighbors(
    points_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``point_id`` with its nearest ``neighbor_id`` and ``sq_dist``, both null in single-point groups.

    A point's nearest neighbor is the other endpoint of its shortest edge in the minimum spanning tree.
    """
    both_directions = expr(
        "inline(array(struct(left_id AS point_id, right_id AS neighbor_id),"
        " struct(right_id AS point_id, left_id AS neighbor_id)))"
    )
    edges_df = (
        build_linked_tree(Groups(points_df, by), coords)
        .links()
        .select(*by, both_directions, "sq_dist")
    )
    nearest_df = first_per_group(
        edges_df, [*by, "point_id"], ["sq_dist", "neighbor_id"]
    ).select(*edges_df.columns)
    group_sizes_df = points_df.groupBy(*by).agg(
        F.min("point_id").alias("point_id"), count(lit(1)).alias("n")
    )
    return nearest_df.unionByName(
        group_sizes_df.filter("n = 1").drop("n"), allowMissingColumns=True
    )


def closest_pairs(
    centers_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Find each group's closest pair of centers, both overall and excluding zero distances (``skip_zero``).

    Both pairs are minimum spanning tree edges, so only a few candidate pairs per center are generated.
    """
    edges_df = candidate_edges(
        Groups(centers_df.withColumn("point_id", col("cluster_id")), by), coords
    )
    candidates_df = edges_df.withColumn(
        "skip_zero", explode(lit([False, True]))
    ).filter("sq_dist > 0 OR NOT skip_zero")
    return tree_edges(
        first_per_group(candidates_df, [*by, "skip_zero"], EDGE_ORDER),
        [*by, "skip_zero"],
    )


def pairwise_distances(
    centers_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``distance`` between every pair of centers in each group, with ``left_id`` < ``right_id``."""
    left_coords, right_coords = (
        [f"{side}.{quoted(name)}" for name in coords] for side in ("left", "right")
    )
    return cluster_pairs(centers_df.select(*by, "cluster_id", *coords), by).select(
        *by,
        col("left.cluster_id").alias("left_id"),
        col("right.cluster_id").alias("right_id"),
        sqrt(expr(squared_distance_sql(left_coords, right_coords))).alias("distance"),
    )


def cluster_gaps(labeled_df: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Compute the single-linkage distance and the closest two points for every pair of clusters.

    Per-cell bounding boxes identify the grid cells of one cluster that could contain its closest point to
    the other. The nearest-neighbor search then runs only for the points in those cells.
    """
    locations_df = labeled_df.groupBy("cluster_id", *coords).agg(
        F.min("point_id").alias("point_id")
    )
    locations_df = _with_grid_cell(materialize(locations_df), coords)
    cells_df = locations_df.groupBy("cluster_id", "cell").agg(
        array(*map(F.min, coords)).alias("low"),
        array(*map(F.max, coords)).alias("high"),
        array(*(min_by(name, "point_id") for name in coords)).alias("member"),
    )
    cluster_cells_df = cells_df.groupBy("cluster_id").agg(
        collect_list(struct("cell", "low", "high", "member")).alias("cells")
    )
    pairs_df = cluster_pairs(materialize(cluster_cells_df), block_rows=8)
    candidate_cells_df = materialize(
        apply_per_chunk(
            pairs_df,
            [],
            _find_candidate_cells,
            "cluster_id long, right_id long, cell long",
            rows=1,
        )
    )

    queries_df = lookup_join(
        locations_df, candidate_cells_df, ["cluster_id", "cell"]
    ).select("cluster_id", "right_id", "point_id", *coords)
    matched_df = nearest_join(
        queries_df.toDF("left_id", "right_id", "left_point_id", *coords),
        locations_df.select("cluster_id", "point_id", *coords).toDF(
            "right_id", "right_point_id", *coords
        ),
        ["right_point_id"],
        coords=coords,
        by=["right_id"],
        key=["left_point_id"],
    )
    closest_df = first_per_group(
        matched_df.drop(*coords), ["left_id", "right_id"], ["sq_dist", "left_point_id"]
    )
    return closest_df.select(
        "left_id",
        "right_id",
        "left_point_id",
        "right_point_id",
        sqrt("sq_dist").alias("distance"),
    )


def _with_grid_cell(locations_df: DataFrame, coords: Sequence[str]) -> DataFrame:
    """Bucket points on a grid spanning two standard deviations around the cluster mean, plus overflow cells."""
    axes = coords[:2]
    axis_stats = [
        struct(avg(name).alias("mean"), stddev_pop(name).alias("spread"))
        for name in axes
    ]
    stats_df = inline_or_materialize(
        locations_df.groupBy("cluster_id").agg(array(*axis_stats).alias("_scale"))
    )
    cell = lit(0)
    for axis, name in enumerate(axes):
        mean = col("_scale")[axis]["mean"]
        stddev = col("_scale")[axis]["spread"]
        bucket = width_bucket(
            col(name), mean - 2 * stddev, mean + 2 * stddev, lit(GRID_CELLS - 2)
        )
        cell = cell * GRID_CELLS + coalesce(bucket, lit(0))
    return lookup_join(locations_df, stats_df, ["cluster_id"]).select(
        *locations_df.columns, cell.alias("cell")
    )


def _find_candidate_cells(pair: pa.Table) -> Columns:
    """Return the left cluster's cells whose bounding box is no farther from a right box than the closest sampled pair."""
    left, right = (
        pa.Table.from_struct_array(pair[side][0]["cells"].values)
        for side in ("left", "right")
    )
    left_low, left_high, left_samples = (
        np.stack(values(left, field), axis=1) for field in ("low", "high", "member")
    )
    right_low, right_high, right_samples = (
        np.stack(values(right, field), axis=1) for field in ("low", "high", "member")
    )
    upper_bound = brute_force_nearest(left_samples, right_samples)[1].min()
    is_candidate = (
        squared_box_distances(
            left_low[:, :, None], left_high[:, :, None], right_low, right_high
        ).min(axis=1)
        <= upper_bound
    )
    left_id, right_id = (
        np.full(is_candidate.sum(), pair[side][0]["cluster_id"].as_py())
        for side in ("left", "right")
    )
    return {
        "cluster_id": left_id,
        "right_id": right_id,
        "cell": values(left, "cell")[is_candidate],
    }
