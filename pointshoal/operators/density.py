"""Exact 2D density-based clustering (DBSCAN; Ester et al., 1996) without enumerating all neighbor pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    when,
)

from pointshoal.functions.geometry import XY, prefix_coords, squared_distance
from pointshoal.operators.linkage import cluster_connected_points
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_with_metrics
from pointshoal.plans.sizing import fits_broadcast, task_rows

CELL_COLUMNS = prefix_coords("_cell", XY)
OTHER_COLUMNS = prefix_coords("_other", XY)
# Search slightly beyond the radius so that floating-point rounding cannot exclude a neighbor.
RADIUS_MARGIN = 1.001


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Assign each ``point_id`` a ``role`` and, unless it is noise, a ``cluster_id`` and ``cluster_size``.

    A point is ``core`` if at least ``min_points`` points, including itself, lie within ``radius``. Each connected
    component of core points forms a cluster, identified by their minimum id. A ``border`` point joins the cluster of
    its nearest core neighbor, with ties broken by lowest id. All other points are ``noise``.
    """
    if not 0 < radius < math.inf or min_points < 1:
        raise ValueError(
            f"Need a finite radius above 0 and at least 1 point, not {radius} and {min_points}."
        )
    location_counts = points.groupBy(*XY).agg(
        F.min("point_id").alias("point_id"), count(lit(1)).alias("n")
    )
    locations, metrics = materialize_with_metrics(
        location_counts, crowded=count_if(col("n") > task_rows(points.sparkSession))
    )
    non_core = materialize(_find_non_core_locations(locations, radius, min_points))
    core = materialize(
        lookup_join(locations, non_core, ["point_id"], "left_anti", salt=False)
    )
    components = cluster_connected_points(core, col("sq_dist") <= radius**2).select(
        "point_id", "cluster_id"
    )
    core = materialize(core.join(components, "point_id"))

    border = materialize(_find_border_locations(non_core, core, radius))
    members = (
        core.withColumn("role", lit("core"))
        .union(border.withColumn("role", lit("border")))
        .drop("point_id")
    )
    sizes = materialize(
        members.groupBy("cluster_id").agg(F.sum("n").alias("cluster_size"))
    )
    members = lookup_join(members, sizes, ["cluster_id"])
    members = members if fits_broadcast(sizes) else materialize(members)
    labeled = lookup_join(points, members, XY, "left", salt=metrics["crowded"] > 0)
    return labeled.select(
        "point_id",
        coalesce("role", lit("noise")).alias("role"),
        "cluster_id",
        "cluster_size",
    )


def _find_non_core_locations(
    locations: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Return the locations that are not core.

    All points in a fine grid cell are mutual neighbors, so only those in cells with fewer than ``min_points`` need to
    query the surrounding coarse cells. This bounds the join fan-out per location, regardless of density.
    """
    fine_cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    cell_keys = list(CELL_COLUMNS.values())
    sparse_cells = (
        _with_grid_cell(locations, fine_cell_size)
        .groupBy(*cell_keys)
        .agg(F.sum("n").alias("n"))
        .filter(col("n") < min_points)
    )
    candidates = lookup_join(
        _with_grid_cell(locations, fine_cell_size),
        materialize(sparse_cells.drop("n")),
        cell_keys,
        "left_semi",
    )

    neighbors = (
        _with_grid_cell(locations, _coarse_cell_size(radius))
        .drop("point_id")
        .withColumnsRenamed(OTHER_COLUMNS | {"n": "_near"})
    )
    pairs = lookup_join(
        neighbors,
        materialize(_explode_to_neighbor_cells(candidates, radius)),
        cell_keys,
    )
    grouped_pairs = pairs.filter(
        squared_distance(XY, OTHER_COLUMNS.values()) <= radius**2
    ).groupBy(*locations.columns)
    return (
        grouped_pairs.agg(F.sum("_near").alias("_near"))
        .filter(col("_near") < min_points)
        .drop("_near")
    )


def _find_border_locations(
    non_core: DataFrame, core: DataFrame, radius: float
) -> DataFrame:
    """Return the non-core locations that have a core neighbor, labeled with the cluster of the nearest one.

    Any such neighbor lies in a surrounding coarse cell, so all other core locations are pruned before the search.
    """
    cell_keys = list(CELL_COLUMNS.values())
    neighbor_cells = materialize(
        _explode_to_neighbor_cells(non_core, radius).select(*cell_keys).distinct()
    )
    nearby_core = lookup_join(
        _with_grid_cell(core, _coarse_cell_size(radius)),
        neighbor_cells,
        cell_keys,
        "left_semi",
    )
    targets = materialize(
        nearby_core.select(col("point_id").alias("_core_id"), "cluster_id", *XY)
    )
    matched = nearest_join(
        non_core, targets, ["_core_id", "cluster_id"], key=["point_id"]
    )
    return matched.filter(col("sq_dist") <= radius**2).select(*core.columns)


def _coarse_cell_size(radius: float) -> float:
    return 2.0 ** math.ceil(math.log2(radius * RADIUS_MARGIN))


def _explode_to_neighbor_cells(locations: DataFrame, radius: float) -> DataFrame:
    """Explode each location into one row per coarse cell that could contain one of its neighbors."""
    for coord_col, cell_col in CELL_COLUMNS.items():
        neighbor_cells = (
            _round_down(
                col(coord_col) + offset * radius * RADIUS_MARGIN,
                _coarse_cell_size(radius),
            )
            for offset in (-1, 0, 1)
        )
        locations = locations.withColumn(
            cell_col, explode(array_distinct(array(*neighbor_cells)))
        )
    return locations


def _with_grid_cell(locations: DataFrame, cell_size: float) -> DataFrame:
    return locations.withColumns(
        {
            cell_col: _round_down(col(coord_col), cell_size)
            for coord_col, cell_col in CELL_COLUMNS.items()
        }
    )


def _round_down(value: Column, step: float) -> Column:
    """Round down to a multiple of ``step``, which is exact when ``step`` is a power of two.

    Values too large for ``floor`` are already multiples of the step.
    """
    return when(F.abs(value) < step * 2**53, floor(value / step) * step).otherwise(
        value
    )
