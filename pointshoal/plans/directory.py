"""Hierarchical spatial index for finding the tiles near a point, for any number of tiles.

Consecutively numbered tiles are spatially close and are grouped into parent nodes (districts), recursively. Only the
first level with few enough bounding boxes is broadcast. A point near a district is then joined to its child boxes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from pointshoal.kernels.boxes import BoxTree, squared_box_distances
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import broadcast_rows, collect_if_small
from pointshoal.plans.tasks import Columns, to_coordinate_array, values
from pointshoal.plans.tiling import TILE_COL, UNSPLIT, Tiling, apply_cogrouped

NEARBY_TILES_COL = "_nearby"
DISTRICT_TILES = 1024


class TileDirectory:
    """An index over the bounding ``boxes`` (corners ``low`` and ``high``) of the rows assigned to each tile."""

    def __init__(self, tiled_df: DataFrame, tiling: Tiling):
        spark = tiled_df.sparkSession
        self.by = tiling.by
        self.coords = tiling.coords
        point_boxes = tiled_df.filter(col(TILE_COL) != UNSPLIT).withColumns(
            dict.fromkeys(("low", "high"), array(*self.coords))
        )
        self.boxes = self._enclosing(point_boxes)
        if tiling.count > broadcast_rows(spark):
            self.boxes = materialize(self.boxes)
        self._joined, level, num_nodes = [], self.boxes, tiling.count
        while (top_level := collect_if_small(level)) is None and num_nodes > 1:
            self._joined.append(
                level.withColumn(
                    "_district", expr(f"int({TILE_COL} div {DISTRICT_TILES})")
                )
            )
            level = materialize(
                self._enclosing(self._joined[-1].withColumn(TILE_COL, col("_district")))
            )
            num_nodes = math.ceil(num_nodes / DISTRICT_TILES)
        # If there are too many groups to broadcast even one box per group, every search starts from district 0.
        self._top = (
            None if top_level is None else spark.sparkContext.broadcast(top_level)
        )

    def finder(
        self, to_nearest: bool = False
    ) -> Callable[[pa.Table, np.ndarray], pa.Array]:
        """Return the first search step, run in a task, which maps one group's tiled rows and radii to ``NEARBY_TILES_COL``.

        An empty list means no other tile is within the row's squared radius. With ``to_nearest``, a tile is also
        pruned if a closer row is guaranteed to exist.
        """
        by = self.by
        coords = self.coords
        top_broadcast = self._top
        is_leaf_level = not self._joined

        def find_nearby(rows: pa.Table, sq_radius: np.ndarray) -> pa.Array:
            if top_broadcast is None:
                query_indices = np.flatnonzero(sq_radius >= 0)
                return _to_list_array(
                    len(rows),
                    query_indices,
                    np.zeros(len(query_indices), dtype=np.int32),
                )
            boxes = top_broadcast.value
            for key in by:
                boxes = boxes.filter(pc.equal(boxes[key], rows[key][0]))
            return _boxes_within_radius(
                boxes, rows, coords, sq_radius, to_nearest, is_leaf_level
            )

        return find_nearby

    def visits(
        self, df: DataFrame, sq_radius_col: str, to_nearest: bool = False
    ) -> DataFrame:
        """Explode ``NEARBY_TILES_COL`` into one row per other tile within the radius. A null radius is unbounded."""
        for level in reversed(self._joined):
            df = self._narrow(df, level, sq_radius_col, to_nearest)
        return df.withColumn(TILE_COL, explode(NEARBY_TILES_COL)).drop(NEARBY_TILES_COL)

    def _narrow(
        self, df: DataFrame, level: DataFrame, sq_radius_col: str, to_nearest: bool
    ) -> DataFrame:
        coords = self.coords
        is_leaf_level = level is self._joined[0]

        def search_district(rows: pa.Table, boxes: pa.Table) -> Columns:
            nearby_ids = _boxes_within_radius(
                boxes,
                rows,
                coords,
                rows[sq_radius_col].fill_null(np.inf).to_numpy(),
                to_nearest,
                is_leaf_level,
            )
            return dict(zip(rows.column_names, rows.columns)) | {
                NEARBY_TILES_COL: nearby_ids
            }

        exploded = df.withColumn("_district", explode(NEARBY_TILES_COL)).drop(
            NEARBY_TILES_COL
        )
        return materialize(
            apply_cogrouped(
                exploded,
                level,
                [*self.by, "_district"],
                search_district,
                df.schema.toDDL(),
            )
        )

    def _enclosing(self, boxes: DataFrame) -> DataFrame:
        corners = (
            array(
                *(agg_func(col(corner)[axis]) for axis in range(len(self.coords)))
            ).alias(corner)
            for corner, agg_func in (("low", F.min), ("high", F.max))
        )
        return boxes.groupBy(*self.by, TILE_COL).agg(*corners)


def _boxes_within_radius(
    boxes: pa.Table,
    rows: pa.Table,
    coords: Sequence[str],
    sq_radius: np.ndarray,
    to_nearest: bool,
    is_leaf_level: bool,
) -> pa.Array:
    row_indices, box_ids = np.empty((2, 0), dtype=np.int32)
    if len(boxes) and len(query_indices := np.flatnonzero(sq_radius >= 0)):
        boxes, points, sq_radius = (
            boxes.sort_by(TILE_COL),
            to_coordinate_array(rows, coords)[:, query_indices],
            sq_radius[query_indices],
        )
        low, high = (
            np.stack(values(boxes, corner), axis=1) for corner in ("low", "high")
        )
        tree = BoxTree(low, high)
        if to_nearest:
            # Every box contains a row, so the farthest corner of a nearby box bounds the radius. Swapping
            # a box's corners makes the box distance equal the distance to its farthest corner.
            nearby_indices = tree.nearby(points)
            sq_radius = np.minimum(
                sq_radius,
                squared_box_distances(
                    points, points, high[:, nearby_indices], low[:, nearby_indices]
                ),
            )
        row_indices, box_indices = np.concatenate(
            [(row_indices, box_ids), *tree.within(points, points, sq_radius)], axis=1
        )
        row_indices = query_indices[row_indices]
        box_ids = values(boxes, TILE_COL)[box_indices]
    is_other_tile = (
        box_ids != values(rows, TILE_COL)[row_indices] if is_leaf_level else slice(None)
    )
    return _to_list_array(len(rows), row_indices[is_other_tile], box_ids[is_other_tile])


def _to_list_array(
    num_rows: int, row_indices: np.ndarray, elements: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.bincount(row_indices, minlength=num_rows).cumsum()],
        elements[row_indices.argsort()],
    )
