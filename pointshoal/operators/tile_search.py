"""Nearest-neighbor search over tiled targets: search a point's own tile, then any tile that could contain a closer one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from pointshoal.functions.geometry import quoted
from pointshoal.kernels.arrays import first_occurrence_indices
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.plans.directory import NEARBY_TILES_COL, TileDirectory
from pointshoal.plans.groups import first_per_group
from pointshoal.plans.tasks import Columns, to_coordinate_array, values
from pointshoal.plans.tiling import TILE_COL, UNSPLIT, apply_cogrouped


@dataclass(frozen=True)
class SearchSpec:
    """Search settings: the columns to copy from the nearest target, and the point column identifying a target to exclude."""

    carry: tuple[str, ...]
    coords: tuple[str, ...]
    excluding: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            [*(f"{quoted(name)} long" for name in self.carry), "sq_dist double"]
        )

    def in_tie_order(self, targets: pa.Table) -> pa.Table:
        """Sort targets in tie-breaking order and, unless ``excluding`` is set, deduplicate them by location."""
        if self.carry:
            targets = targets.sort_by([(name, "ascending") for name in self.carry])
        if self.excluding or not len(targets):
            return targets
        return targets.take(
            np.unique(
                first_occurrence_indices(to_coordinate_array(targets, self.coords))
            )
        )

    def match(
        self, points: pa.Table, targets: pa.Table, index: NeighborIndex
    ) -> dict[str, pa.Array]:
        """Return the ``carry`` columns and ``sq_dist`` of each point's nearest target, or nulls for unmatched points."""
        nearest_idx = np.full(len(points), -1)
        sq_dist = np.zeros(len(points))
        if len(targets):
            labels = (
                (values(points, self.excluding), values(targets, self.carry[0]))
                if self.excluding
                else None
            )
            nearest_idx, sq_dist = index.nearest(
                to_coordinate_array(points, self.coords), labels
            )
        take_indices = pa.array(nearest_idx, mask=nearest_idx < 0)
        target_columns = {
            name: targets[name].take(take_indices).cast(pa.int64()).combine_chunks()
            for name in self.carry
        }
        return target_columns | {"sq_dist": pa.array(sq_dist, mask=nearest_idx < 0)}

    def match_tile(self, points: pa.Table, targets: pa.Table) -> dict[str, pa.Array]:
        """Run ``match`` against unsorted targets, building a single-use index."""
        targets = self.in_tie_order(targets)
        return self.match(points, targets, self.index(targets))

    def index(self, targets: pa.Table) -> NeighborIndex:
        return NeighborIndex(to_coordinate_array(targets, self.coords))

    def open_radius(
        self, points: pa.Table, targets: pa.Table, sq_dist: pa.Array
    ) -> np.ndarray:
        """Return each point's remaining squared search radius, or -1 if it ends inside the bounding box of the tile's targets."""
        sq_radius = sq_dist.fill_null(np.inf).to_numpy()
        point_coords = to_coordinate_array(points, self.coords)
        target_coords = to_coordinate_array(targets, self.coords)
        low = target_coords.min(axis=1, initial=np.inf)[:, None]
        high = target_coords.max(axis=1, initial=-np.inf)[:, None]
        boundary_dist = (
            np.minimum(point_coords - low, high - point_coords).min(axis=0).clip(0)
        )
        return np.where(
            (boundary_dist**2 > sq_radius) | (values(points, TILE_COL) == UNSPLIT),
            -1.0,
            sq_radius,
        )


def search_tiles(
    points: DataFrame,
    targets: DataFrame,
    on: Sequence[str],
    spec: SearchSpec,
    num_tasks: int,
    directory: TileDirectory | None = None,
) -> DataFrame:
    """Match points within their tile. Given a directory, also list tiles that may hold a closer target in ``NEARBY_TILES_COL``."""
    find_nearby_tiles = directory and directory.finder(
        to_nearest=spec.excluding is None
    )

    def search_tile(rows: pa.Table, candidates: pa.Table) -> Columns:
        match = spec.match_tile(rows, candidates)
        if find_nearby_tiles:
            match[NEARBY_TILES_COL] = find_nearby_tiles(
                rows, spec.open_radius(rows, candidates, match["sq_dist"])
            )
        return dict(zip(rows.column_names, rows.columns)) | match

    match_schema = (
        f"{spec.schema}, {NEARBY_TILES_COL} array<int>"
        if find_nearby_tiles
        else spec.schema
    )
    return apply_cogrouped(
        points,
        targets,
        on,
        search_tile,
        f"{points.schema.toDDL()}, {match_schema}",
        num_tasks,
    )


def search_nearby_tiles(
    unresolved: DataFrame,
    key: Sequence[str],
    targets: DataFrame,
    directory: TileDirectory,
    spec: SearchSpec,
    num_tasks: int,
) -> DataFrame:
    """Search the tiles in ``NEARBY_TILES_COL`` for points already matched in their own tile, and keep each point's best match."""
    probes = directory.visits(
        unresolved, "sq_dist", to_nearest=spec.excluding is None
    ).drop(*spec.carry, "sq_dist")
    matches = search_tiles(
        probes, targets, [*directory.by, TILE_COL], spec, num_tasks
    ).unionByName(unresolved.drop(NEARBY_TILES_COL))
    matches = matches.withColumn("_unmatched", isnull("sq_dist"))
    return first_per_group(
        matches, [*directory.by, *key], ["_unmatched", "sq_dist", *spec.carry]
    ).drop("_unmatched")
