"""Distributed rounds of midpoint merges for groups with too many centers to fit in one task.

Each round takes centers annotated with their group's completed (``_done``) and remaining (``_allowed``) merge counts.
It returns the group's next merges, identical to those from merging one pair at a time. The number of merges found per
round depends on the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    when,
    zip_with,
)

from pointshoal.functions.geometry import squared_distance_to_box
from pointshoal.kernels.cascades import iter_merge_stages, ordered_merges
from pointshoal.kernels.centers import Merge
from pointshoal.kernels.forests import find_roots
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.neighbors import nearest_neighbors
from pointshoal.plans.directory import NEARBY_TILES_COL, TileDirectory
from pointshoal.plans.groups import SIZE_COL, Groups
from pointshoal.plans.joins import lookup_join, with_group_values
from pointshoal.plans.numbering import (
    top_rows,
    with_row_number_in_group,
    with_row_number,
)
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize, task_count
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_chunk,
    apply_per_group,
    values,
)
from pointshoal.plans.tiling import TASK_COL, TILE_COL, Tiling, repartition_round_robin

MERGE_SCHEMA = (
    "cluster_id long, step int, kept_id long, distance double, survivor_id long"
)
# Each merge may scan its whole group, so a task that merges on its own has a lower row limit for centers than for points.
TASK_ROWS_PER_CENTER = 8
# Tile size as a fraction of a task's centers, and halo width as a fraction of the smallest tile's length.
TILE_FRACTION = 0.25
HALO_FRACTION = 0.25
# Tiles grow until a task reaches its row limit for points, provided every group keeps at least this many tiles.
MIN_TILES = 16
# For large tiles, limit the halo to a depth of roughly this many centers.
HALO_DEPTH = 40
# A halo that would exceed task capacity drops its outer rings. Ring radii grow geometrically by RING_RATIO.
HALO_RINGS = 128
RING_RATIO = 1.125
# Tiles must agree on this inner fraction of the halo. The outer part is a buffer against boundary errors.
CHECKED_FRACTION = 0.6
ROUNDING_FACTOR = 0.999
MAX_HALO = 1e150
# How a center is absorbed: the pair that triggers the cascade, the merge's position in it, and the absorbing center.
# The triggering pair is usually the merged pair itself, so its ids are XORed with the merge's ids to compress well.
MERGE_OUTCOME_COLUMNS = ("_sq_dist", "_low", "_high", "_link", "kept_id")


def build_merge_columns(
    rows: pa.Table, coords: Sequence[str], merges: Iterable[Merge]
) -> dict:
    """Apply merges to centers sorted by id and return the ``MERGE_SCHEMA``, ``_sq_dist`` and coordinate columns."""
    ids = values(rows, "cluster_id")
    positions = to_coordinate_array(rows, coords)
    parent = np.arange(len(ids))
    step = np.zeros(len(ids), dtype=np.int32)
    sq_dist = np.zeros(len(ids))
    for step_number, merge in enumerate(merges, start=rows["_done"][0].as_py() + 1):
        parent[merge.absorbed], step[merge.absorbed], sq_dist[merge.absorbed] = (
            merge.kept,
            step_number,
            merge.sq_dist,
        )
        positions[:, merge.kept] = positions[:, merge.absorbed] = merge.midpoint
    merge_columns = {
        "step": step,
        "kept_id": ids[parent],
        "distance": np.sqrt(sq_dist),
        "_sq_dist": sq_dist,
    }
    merge_columns = {
        name: pa.array(column, mask=step == 0) for name, column in merge_columns.items()
    }
    return (
        {"cluster_id": ids, "survivor_id": ids[find_roots(parent)]}
        | merge_columns
        | dict(zip(coords, positions))
    )


@dataclass(frozen=True)
class MergeRounds:
    """The three strategies for running a merge round.

    A batch holds up to ``limit`` centers, while a region can hold up to a task's row limit for points.
    """

    coords: Sequence[str]
    by: Sequence[str]
    limit: int
    skip_zero: bool

    def on_shared_spots(self, centers: DataFrame) -> DataFrame:
        """Merge centers with identical coordinates, however many: the lowest id absorbs the rest in ascending order."""
        location_keys = [*self.by, *self.coords]
        locations = centers.groupBy(*location_keys).agg(
            F.min("cluster_id").alias("kept_id"), count(lit(1)).alias("_n")
        )
        merges = lookup_join(
            centers, materialize(locations.filter("_n > 1").drop("_n")), location_keys
        )
        merges = materialize(merges.filter("cluster_id != kept_id"))
        return self._in_order(merges, ["kept_id", "cluster_id"], lit(0.0))

    def by_regions(self, centers: DataFrame) -> DataFrame:
        """Merge all tiles in parallel, each with a halo of nearby centers, and keep the merges before the first conflict.

        A merge with a smaller distance than an earlier one always involves the newest midpoint. Merges therefore form
        cascades within one cluster, and the pairs that trigger them define a global order across tiles. If tiles agree
        on the outcome of every center in the checked part of their halos, and clusters stay small relative to that
        part, then any two nearby clusters were processed in the same task and the merge history is exact.
        """
        by = self.by
        coords = self.coords
        skip_zero = self.skip_zero
        keys = [*self.by, TILE_COL]
        groups = Groups(centers, by)
        n_tasks = task_count(centers.sparkSession, 2 * groups.rows)
        regions = repartition_round_robin(self._regions(groups), keys, n_tasks)
        schema = "cluster_id long, _done int, _allowed long, _home boolean, _shared boolean, _horizon double"
        schema += f", _sq_dist double, _low long, _high long, _link int, kept_id long, _own double, {double_columns_schema(coords)}"
        outcomes = apply_per_group(
            regions,
            [TASK_COL, *keys],
            lambda rows: _merge_region(rows, coords, skip_zero),
            schema,
        )
        outcomes = materialize(outcomes.drop(TASK_COL, TILE_COL))
        has_conflict = struct(*map(F.min, MERGE_OUTCOME_COLUMNS)) != struct(
            *map(F.max, MERGE_OUTCOME_COLUMNS)
        )
        conflicts = (
            outcomes.filter("_shared")
            .groupBy(*by, "cluster_id")
            .agg(when(has_conflict, F.min("_sq_dist")))
        )
        cutoffs = outcomes.select(*by, "_horizon").union(conflicts.drop("cluster_id"))
        min_cutoff = inline_or_materialize(
            cutoffs.groupBy(*by).agg(F.min("_horizon").alias("_doubt"))
        )
        valid_merges = with_group_values(
            outcomes.filter("_home"), min_cutoff, by
        ).filter("_sq_dist < _doubt")
        valid_merges = valid_merges.select(
            *by,
            "cluster_id",
            "_done",
            "_allowed",
            *MERGE_OUTCOME_COLUMNS,
            "_own",
            *coords,
        )
        sort_keys = [
            "_sq_dist",
            expr("_low ^ kept_id"),
            expr("_high ^ cluster_id"),
            "_link",
        ]
        return self._in_order(
            valid_merges, sort_keys, sqrt(coalesce("_own", "_sq_dist"))
        )

    def by_closest_batch(self, centers: DataFrame) -> DataFrame:
        """Merge the centers with the smallest nearest-neighbor distances in one task per group.

        This always finds a merge if one is possible. Centers outside the batch are farther from every neighbor, so
        the batch's merges are exact until a midpoint moves closer to one of those centers.
        """
        by = self.by
        coords = self.coords
        skip_zero = self.skip_zero
        keys = [*self.by, "cluster_id"]
        # With skip_zero, duplicate centers cannot merge with each other, so they share their location's nearest neighbor.
        keyed_centers = centers.withColumn("point_id", col("cluster_id"))
        keyed_centers, locations = (
            self._with_first_on_spot(centers)
            if skip_zero
            else (keyed_centers, keyed_centers)
        )
        neighbors = lookup_join(
            keyed_centers,
            materialize(nearest_neighbors(locations, coords, by)),
            [*by, "point_id"],
            salt=skip_zero,
        )
        pair_ids = least("cluster_id", "neighbor_id").alias("low"), greatest(
            "cluster_id", "neighbor_id"
        ).alias("high")
        neighbors = neighbors.filter("sq_dist IS NOT NULL").select(
            *centers.columns, struct("sq_dist", *pair_ids).alias("_pair")
        )
        batch = materialize(
            top_rows(materialize(neighbors), by, ["_pair"], self.limit, "_place")
        )

        def merge_batch(rows: pa.Table) -> Columns:
            max_pair = max(tuple(pair.values()) for pair in rows["_pair"].to_pylist())
            rows = rows.sort_by("cluster_id")
            ids = values(rows, "cluster_id")
            max_merges = rows["_allowed"][0].as_py()
            merges = itertools.islice(
                ordered_merges(to_coordinate_array(rows, coords), skip_zero), max_merges
            )
            bounded_merges = itertools.takewhile(
                lambda m: (m.sq_dist, ids[m.kept], ids[m.absorbed]) <= max_pair, merges
            )
            return build_merge_columns(rows, coords, bounded_merges)

        candidates = apply_per_group(
            batch,
            by,
            merge_batch,
            f"{MERGE_SCHEMA}, {double_columns_schema(coords)}, _sq_dist double",
        )
        candidates = materialize(candidates)
        other_centers = materialize(centers.join(batch, keys, "left_anti"))
        checked = nearest_join(
            candidates.filter("step IS NOT NULL"),
            other_centers,
            [],
            coords=coords,
            by=by,
            how="left",
        )
        step_window = Window.partitionBy(*by).orderBy("step")
        min_outside_sq_dist = F.min("sq_dist").over(
            step_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        checked = checked.withColumn(
            "_doubts",
            count_if(col("_sq_dist") >= min_outside_sq_dist).over(step_window),
        )
        return self._as_merges(checked.filter("_doubts = 0"))

    def _regions(self, groups: Groups) -> DataFrame:
        """Return the centers in each tile and its halo.

        ``_gap`` is a halo center's distance to the tile, and ``_checked`` is the halo width that is checked for
        conflicts. ``_shared`` marks centers that may appear in more than one region.
        """
        by = self.by
        coords = self.coords
        keys = [*self.by, TILE_COL]
        centers = groups.df
        min_group_size = (
            groups.sizes.agg(F.min(SIZE_COL)).first()[0] if by else groups.rows
        )
        capacity = min(
            max(self.limit, min_group_size / (MIN_TILES * TILE_FRACTION)),
            self.limit * TASK_ROWS_PER_CENTER,
        )
        halo_fraction = min(
            HALO_FRACTION, HALO_DEPTH / (capacity * TILE_FRACTION) ** (1 / len(coords))
        )
        tiling = Tiling(
            groups, coords, tie="cluster_id", tile_rows=int(capacity * TILE_FRACTION)
        )
        tiled_centers = materialize(tiling.place(centers))
        directory = TileDirectory(tiled_centers, tiling)
        boxes = inline_or_materialize(directory.boxes, tiling.count)
        find_nearby_tiles = directory.finder()
        tile_length = array_max(zip_with("high", "low", lambda high, low: high - low))
        halo_widths = boxes.groupBy(*by).agg(
            least(F.min(tile_length) * halo_fraction, lit(MAX_HALO)).alias("_halo")
        )
        home_centers = (
            with_group_values(tiled_centers, inline_or_materialize(halo_widths), by)
            .filter("_halo > 0")
            .withColumn("_sq_halo", col("_halo") ** 2)
        )

        def add_nearby_tiles(rows: pa.Table) -> Columns:
            return dict(zip(rows.column_names, rows.columns)) | {
                NEARBY_TILES_COL: find_nearby_tiles(rows, values(rows, "_sq_halo"))
            }

        schema = (
            f"{home_centers.drop(*by).schema.toDDL()}, {NEARBY_TILES_COL} array<int>"
        )
        with_nearby_tiles = materialize(
            apply_per_chunk(home_centers, by, add_nearby_tiles, schema)
        )
        halo_centers = lookup_join(
            directory.visits(with_nearby_tiles, "_sq_halo"), boxes, keys, salt=False
        )
        halo_centers = halo_centers.select(
            *home_centers.columns,
            sqrt(squared_distance_to_box(coords, "low", "high")).alias("_gap"),
        )
        ring = greatest(
            HALO_RINGS + ceil(log(RING_RATIO, col("_gap") / col("_halo"))), lit(0)
        )
        members = with_nearby_tiles.withColumn(
            "_shared", size(NEARBY_TILES_COL) > 0
        ).drop(NEARBY_TILES_COL)
        members = members.unionByName(
            halo_centers.withColumn("_shared", lit(True)), allowMissingColumns=True
        )
        members = members.withColumn("_ring", ring)

        cumulative_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("_ring")
        )
        ring_counts = (
            members.groupBy(*keys, "_ring")
            .count()
            .withColumn("_load", cumulative_count)
        )
        max_ring = F.min(
            when(col("_load") > capacity, col("_ring") - 1).otherwise(HALO_RINGS)
        ).alias("_rings")
        trimmed = with_group_values(
            members, inline_or_materialize(ring_counts.groupBy(*by).agg(max_ring)), by
        ).filter("_ring <= _rings")
        trimmed_halo_width = col("_halo") * RING_RATIO ** (col("_rings") - HALO_RINGS)
        return trimmed.withColumn(
            "_checked", CHECKED_FRACTION * trimmed_halo_width
        ).drop("_halo", "_sq_halo", "_ring", "_rings")

    def _with_first_on_spot(self, centers: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the centers and their distinct locations, both with the location's lowest id as ``point_id``."""
        location_keys = [*self.by, *self.coords]
        locations = materialize(
            centers.groupBy(*location_keys).agg(F.min("cluster_id").alias("point_id"))
        )
        return lookup_join(centers, locations, location_keys), locations

    def _in_order(
        self, merges: DataFrame, sort_keys: Sequence[str | Column], distance: Column
    ) -> DataFrame:
        numbered = with_row_number(merges, [*self.by, *sort_keys], "_overall")
        numbered = with_row_number_in_group(
            numbered, self.by, "_overall", "_place"
        ).filter("_place < _allowed")
        return self._as_merges(
            numbered.withColumns(
                {"step": expr("int(_done + _place + 1)"), "distance": distance}
            )
        )

    def _as_merges(self, df: DataFrame) -> DataFrame:
        survivor_id = col("kept_id").alias("survivor_id")
        return df.select(
            *self.by,
            "cluster_id",
            "step",
            "kept_id",
            "distance",
            survivor_id,
            *self.coords,
        )


def _merge_region(rows: pa.Table, coords: Sequence[str], skip_zero: bool) -> Columns:
    """Merge one region and return ``MERGE_OUTCOME_COLUMNS`` for the checked centers and the centers they absorb.

    Outcomes are valid up to the squared distance ``_horizon``. Below it, two of the widest clusters plus the merge
    distance between them still fit in the checked part of the halo. For merges after the first in a cascade, ``_own``
    holds the merge's own squared distance.
    """
    rows = rows.sort_by("cluster_id")
    ids = values(rows, "cluster_id")
    positions = to_coordinate_array(rows, coords)
    checked_width = rows["_checked"][0].as_py()
    low = positions.copy()
    high = positions.copy()
    parent = np.arange(len(ids))
    trigger_sq_dist = np.full(len(ids), np.inf)
    merge_sq_dist = np.zeros(len(ids))
    low_xor, high_xor, cascade_idx = np.zeros((3, len(ids)), dtype=np.int64)
    usable_width = horizon = checked_width * ROUNDING_FACTOR
    for merges in iter_merge_stages(positions, skip_zero):
        horizons = np.minimum.accumulate(
            np.r_[horizon, usable_width - 2 * _expand_bounding_boxes(merges, low, high)]
        )
        trigger_distances = np.sqrt(merges["lead"])
        merges = merges[trigger_distances < horizons[1:]]
        horizon = horizons[len(merges)]
        absorbed_idx = merges["absorbed"]
        (
            parent[absorbed_idx],
            positions[:, absorbed_idx],
            merge_sq_dist[absorbed_idx],
        ) = (merges["kept"], merges["midpoint"].T, merges["sq_dist"])
        trigger_sq_dist[absorbed_idx], cascade_idx[absorbed_idx] = (
            merges["lead"],
            merges["link"],
        )
        low_xor[absorbed_idx], high_xor[absorbed_idx] = (
            ids[merges["low"]] ^ ids[merges["kept"]],
            ids[merges["high"]] ^ ids[absorbed_idx],
        )
        if len(merges) < len(trigger_distances):
            horizon = min(horizon, trigger_distances[len(merges)] * ROUNDING_FACTOR)
            break
    is_checked = rows["_gap"].fill_null(0.0).to_numpy() <= checked_width
    columns = dict(
        zip(
            MERGE_OUTCOME_COLUMNS,
            (trigger_sq_dist, low_xor, high_xor, cascade_idx, ids[parent]),
        )
    )
    columns |= {
        name: pa.array(axis, mask=np.array(rows["_gap"].is_valid()))
        for name, axis in zip(coords, positions)
    }
    columns |= {
        name: rows[name] for name in ("cluster_id", "_done", "_allowed", "_shared")
    }
    columns |= {
        "_home": rows["_gap"].is_null(),
        "_horizon": np.full(len(ids), horizon**2),
    }
    outcomes = pa.table(
        columns | {"_own": pa.array(merge_sq_dist, mask=cascade_idx == 0)}
    ).filter(is_checked | is_checked[parent])
    return dict(zip(outcomes.column_names, outcomes.columns))


def _expand_bounding_boxes(
    merges: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Expand the cluster bounding boxes in place for one stage of merges and return each merged box's diagonal."""
    diagonals = np.empty(len(merges))
    turn_order = merges["turn"].argsort()
    for merge_idx in np.split(turn_order, np.bincount(merges["turn"]).cumsum()[:-1]):
        kept_idx = merges["kept"][merge_idx]
        absorbed_idx = merges["absorbed"][merge_idx]
        low[:, kept_idx] = merged_low = np.minimum(
            low[:, kept_idx], low[:, absorbed_idx]
        )
        high[:, kept_idx] = merged_high = np.maximum(
            high[:, kept_idx], high[:, absorbed_idx]
        )
        diagonals[merge_idx] = np.linalg.norm(merged_high - merged_low, axis=0)
    return diagonals
