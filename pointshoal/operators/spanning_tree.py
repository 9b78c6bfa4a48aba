"""Compute exact Euclidean minimum spanning trees for point tables of any size.

In 2D, a local tree is built for each tile. Only a tile's boundary points (about 1%) can link to other tiles,
so the links connecting interior points to the boundary are final. The minimum spanning forest of the boundary
points' candidate edges then completes the tree. In higher dimensions, every point is treated as a boundary point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, sqrt

from pointshoal.functions.geometry import XY
from pointshoal.kernels.forests import find_roots, build_spanning_forest
from pointshoal.kernels.spanning import minimum_spanning_edges
from pointshoal.operators.candidate_edges import candidate_edges, link_columns
from pointshoal.operators.forests import EDGE_COLUMNS, EDGE_SCHEMA, minimum_forest
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_with_metrics
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    values,
)
from pointshoal.plans.tiling import TILE_COL, UNSPLIT, Tiling


@dataclass(frozen=True)
class LinkedTree:
    """A spanning tree for each group, stored as a two-level forest of parent links.

    ``within`` has one row per point. Its links stay inside a tile and lead to root points, which are their
    own parents. ``across`` links those roots. ``tiled_points`` is 0 if the tree is not tiled.
    """

    within: DataFrame
    across: DataFrame
    by: Sequence[str]
    tiled_points: int = 0

    @classmethod
    def of(
        cls, points: DataFrame, forest: DataFrame, by: Sequence[str] = ()
    ) -> LinkedTree:
        """Create an untiled tree from a single forest that contains all links."""
        self_links = points.select(*by, "point_id", col("point_id").alias("parent_id"))
        return cls(self_links, materialize(forest), by)

    def links(self) -> DataFrame:
        """Return all links that represent a tree edge."""
        if not self.tiled_points:
            return self.across
        return self.across.union(
            self.within.filter("sq_dist IS NOT NULL").select(*self.across.columns)
        )


def spanning_tree(
    points: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum spanning tree of each group as ``left_id``, ``right_id`` and ``distance``.

    Edges are ordered by squared distance, with ties broken by lower id and then higher id, so the tree is unique.
    """
    return tree_edges(build_linked_tree(Groups(points, by), coords).links(), by)


def tree_edges(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert parent links to an edge list with distances."""
    return links.select(*by, "left_id", "right_id", sqrt("sq_dist").alias("distance"))


def build_linked_tree(groups: Groups, coords: Sequence[str]) -> LinkedTree:
    """Build each group's minimum spanning tree as a ``LinkedTree``, which can be cut into clusters."""
    by = groups.by
    if len(coords) != 2:
        return LinkedTree.of(
            groups.df, minimum_forest(candidate_edges(groups, coords), by), by
        )

    schema = f"{EDGE_SCHEMA}, on_rim boolean, {double_columns_schema(coords)}"
    linked = Tiling(groups, coords).per_tile(
        lambda rows: _link_to_boundary(rows, coords), schema
    )
    tile_links, metrics = materialize_with_metrics(linked, rim=count_if("on_rim"))
    boundary_points = Groups(
        tile_links.filter("on_rim").select(*by, "point_id", *coords), by, metrics["rim"]
    )
    remaining_edges = tile_links.filter("on_rim AND sq_dist IS NOT NULL").select(
        *by, *EDGE_COLUMNS
    )
    across = minimum_forest(
        candidate_edges(boundary_points, coords).unionByName(remaining_edges), by
    )
    across, metrics = materialize_with_metrics(
        across, split_locations=count_if(col("sq_dist") == 0)
    )
    within = tile_links.withColumns(
        {
            "parent_id": expr("if(on_rim, point_id, parent_id)"),
            "sq_dist": expr("if(on_rim, NULL, sq_dist)"),
        }
    )
    if metrics["split_locations"]:
        within = _relink_duplicates(within, across, by)
    return LinkedTree(
        within.select(*by, TILE_COL, *EDGE_COLUMNS), across, by, groups.rows
    )


def _link_to_boundary(rows: pa.Table, coords: Sequence[str]) -> Columns:
    """Link a tile's interior points toward its boundary, then connect the boundary points using the remaining edges."""
    rows = rows.sort_by("point_id")
    ids = values(rows, "point_id")
    points = to_coordinate_array(rows, coords)
    edges, on_boundary = minimum_spanning_edges(points)
    on_boundary &= rows[TILE_COL][0].as_py() != UNSPLIT
    parent, edge_idx = build_spanning_forest(
        len(rows), edges.left, edges.right, anchored=on_boundary
    )
    roots = find_roots(parent)
    boundary_parent, boundary_edge_idx = build_spanning_forest(
        len(rows), roots[edges.left], roots[edges.right]
    )
    parent[on_boundary], edge_idx[on_boundary] = (
        boundary_parent[on_boundary],
        boundary_edge_idx[on_boundary],
    )
    boundary_coords = {
        name: pa.array(column, mask=~on_boundary)
        for name, column in zip(coords, points)
    }
    return (
        {"point_id": ids, "parent_id": ids[parent], "on_rim": on_boundary}
        | link_columns(ids, edges, edge_idx)
        | boundary_coords
    )


def _relink_duplicates(
    within: DataFrame, across: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Pair duplicate points that span tiles with the lowest id at their location, replacing the tile-local lowest id."""
    join_keys = [*by, "sq_dist", "left_id"]
    canonical_ids = (
        across.filter("sq_dist = 0")
        .select(*by, "sq_dist", "right_id", "left_id")
        .toDF(*join_keys, "first_id")
    )
    return lookup_join(within, canonical_ids, join_keys, "left").withColumn(
        "left_id", coalesce("first_id", "left_id")
    )
