"""Lloyd's k-means iterations for models too large to fit in a single task.

The centers stay in a DataFrame. Space is split into tiles of a few thousand centers, and the points are partitioned by
tile once and cached. Each iteration shuffles the centers to their tiles, where points whose nearest center is certain
are aggregated locally. Only the few boundary points search other tiles. The result matches the standard algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sqrt,
    when,
)

from pointshoal.functions.geometry import is_finite, prefix_coords, squared_distance
from pointshoal.kernels.arrays import first_occurrence_indices
from pointshoal.kernels.centers import center_sums
from pointshoal.operators.tile_search import SearchSpec, search_nearby_tiles
from pointshoal.plans.blocks import unpack_points
from pointshoal.plans.directory import NEARBY_TILES_COL, TileDirectory
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_step,
    release,
)
from pointshoal.plans.sizing import group_rows, task_count
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_chunk,
)
from pointshoal.plans.tiling import (
    TILE_COL,
    UNSPLIT,
    Tiling,
    repartition_round_robin,
    apply_copartitioned,
)

# Smaller tiles have more boundary points; larger ones cost more to replicate to every task that holds their points.
TILE_CENTERS = 4096
# Tiles start with at most 1 / TILE_SLACK of the per-task row limit, which leaves headroom for centers to move in.
TILE_SLACK = 4


def tiled_iterations(
    points: DataFrame,
    start: DataFrame,
    coords: Sequence[str],
    max_iter: int,
    tolerance: float | None,
) -> Iterator[DataFrame]:
    """Iterate from the ``start`` centers until none moves more than ``tolerance``, at most ``max_iter`` times.

    Yields one DataFrame per iteration: each ``cluster_id`` with the count ``n`` and squared error ``sse`` of its assigned
    points, and its updated coordinates. Each result is deleted once the next is ready. Ties go to the lower id.
    """
    centers = materialize(start.select("cluster_id", *coords))
    layout = None
    try:
        for _ in range(max_iter if known_row_count(centers) else 0):
            tiled_centers = layout and layout.place(centers)
            if layout is None or layout.is_crowded(tiled_centers):
                if layout is not None:
                    layout.blocks.unpersist()
                    release(tiled_centers)
                layout = _Layout(points, centers, coords)
                tiled_centers = layout.place(centers)
            previous_centers, step = centers, partial(layout.iterate, tiled_centers)
            centers, metrics = materialize_step(
                points.sparkSession, step, farthest=sqrt(F.max("_sq_step"))
            )
            release(previous_centers, tiled_centers)
            yield centers.drop("_sq_step")
            if tolerance is not None and metrics["farthest"] <= tolerance:
                return
    finally:
        if layout is not None:
            layout.blocks.unpersist()


class _Layout:
    """A tiling built from a set of centers, with the points cached as blocks partitioned by tile.

    The cache keeps its lineage, so Spark can recompute the blocks if an executor is lost.
    """

    def __init__(self, points: DataFrame, centers: DataFrame, coords: Sequence[str]):
        spark = points.sparkSession
        self.coords = tuple(coords)
        self.limit = group_rows(spark, len(coords))
        tile_rows = max(1, min(TILE_CENTERS, self.limit // TILE_SLACK))
        self.tiling = Tiling(
            Groups(centers), coords, tie="cluster_id", tile_rows=tile_rows
        )
        self.tasks = task_count(spark, points.count() + known_row_count(centers))

        tiled_points = self.tiling.place(
            points.select(*coords, lit(0).alias("cluster_id"))
        ).drop("cluster_id")
        tiles = spark.range(UNSPLIT, self.tiling.count).select(
            col("id").cast("int").alias(TILE_COL)
        )
        tiled_points, tiles, self.keys = salt_hot_keys(tiled_points, tiles, [TILE_COL])
        self.shares = materialize(tiles)

        def pack_block(chunk: pa.Table) -> Columns:
            return {"points": [to_coordinate_array(chunk, coords).tobytes()]}

        self.blocks = repartition_round_robin(
            apply_per_chunk(tiled_points, self.keys, pack_block, "points binary"),
            self.keys,
            self.tasks,
        ).persist()
        # Populate the cache now: query plans can only rely on its partitioning once it is materialized.
        self.blocks.count()

    def place(self, centers: DataFrame) -> DataFrame:
        return materialize(
            self.tiling.place(centers.select("cluster_id", *self.coords))
        )

    def is_crowded(self, tiled_centers: DataFrame) -> bool:
        """Return whether any tile now holds more centers than fit in one task."""
        oversized_tiles = (
            tiled_centers.groupBy(TILE_COL).count().filter(col("count") > self.limit)
        )
        return (
            known_row_count(tiled_centers) > self.limit
            and not oversized_tiles.isEmpty()
        )

    def iterate(self, tiled_centers: DataFrame) -> DataFrame:
        """Run one iteration. A center is unchanged if it has no points, zero squared error, or a sum that overflows."""
        coords = self.coords
        search = SearchSpec(("cluster_id",), self.coords)
        directory = TileDirectory(tiled_centers, self.tiling)
        local_sums = materialize(
            self.sums_at_home(tiled_centers, directory).withColumn(
                "_row", monotonically_increasing_id()
            )
        )
        boundary = search_nearby_tiles(
            local_sums.filter(isnotnull(NEARBY_TILES_COL)),
            ["_row"],
            tiled_centers,
            directory,
            search,
            self.tasks,
        )
        boundary = boundary.withColumns(
            {name: col(name) * col("n") for name in ("sq_dist", *coords)}
        )

        total_cols = prefix_coords("_total", coords)
        updated_cols = prefix_coords("_moved", coords)
        sum_exprs = (
            F.sum(name).alias(total_col)
            for name, total_col in {"n": "n", "sq_dist": "sse", **total_cols}.items()
        )
        cluster_sums = (
            local_sums.filter(isnull(NEARBY_TILES_COL))
            .drop(NEARBY_TILES_COL)
            .unionByName(boundary)
            .groupBy("cluster_id")
            .agg(*sum_exprs)
        )
        scored = tiled_centers.join(cluster_sums, "cluster_id", "left").fillna(
            0, ["n", "sse"]
        )
        for name, total_col in total_cols.items():
            mean = when(
                (col("sse") > 0) & is_finite(col(total_col)), col(total_col) / col("n")
            )
            scored = scored.withColumn(updated_cols[name], mean.otherwise(col(name)))
        sq_step = squared_distance(coords, updated_cols.values()).alias("_sq_step")
        return scored.select(
            "cluster_id",
            "n",
            "sse",
            *(col(updated_cols[name]).alias(name) for name in coords),
            sq_step,
        )

    def sums_at_home(
        self, tiled_centers: DataFrame, directory: TileDirectory
    ) -> DataFrame:
        """Return per-center sums of interior points, plus distinct boundary points with a count and ``NEARBY_TILES_COL``."""
        coords = self.coords
        search = SearchSpec(("cluster_id",), self.coords)
        find_nearby_tiles = directory.finder(to_nearest=True)

        def aggregate_tile(blocks: pa.Table, centers: pa.Table) -> Columns:
            coord_array = unpack_points(blocks, len(coords))
            points = pa.table(
                dict(zip(coords, coord_array))
                | {TILE_COL: pa.repeat(blocks[TILE_COL][0], coord_array.shape[1])}
            )
            match = search.match_tile(points, centers)
            nearby_tiles = find_nearby_tiles(
                points, search.open_radius(points, centers, match["sq_dist"])
            )
            is_interior = nearby_tiles.value_lengths().to_numpy() == 0

            cluster_ids, labels = np.unique(
                match["cluster_id"].filter(is_interior).to_numpy(), return_inverse=True
            )
            n, *sums = center_sums(
                coord_array[:, is_interior],
                labels,
                match["sq_dist"].filter(is_interior).to_numpy(),
                len(cluster_ids),
            )
            interior_sums = pa.table(
                {"cluster_id": cluster_ids, "n": n.astype(np.int64)}
                | dict(zip(("sq_dist", *coords), sums))
            )
            first_indices, counts = np.unique(
                first_occurrence_indices(coord_array[:, ~is_interior]),
                return_counts=True,
            )
            boundary = pa.table(
                dict(zip(points.column_names, points.columns))
                | match
                | {NEARBY_TILES_COL: nearby_tiles}
            )
            boundary = boundary.take(
                np.flatnonzero(~is_interior)[first_indices]
            ).append_column("n", pa.array(counts))
            return pa.concat_tables(
                [boundary, interior_sums], promote_options="default"
            )

        partitioned_centers = repartition_round_robin(
            lookup_join(tiled_centers, self.shares, [TILE_COL], salt=False),
            self.keys,
            self.tasks,
        )
        schema = f"{TILE_COL} int, {double_columns_schema(coords)}, n long, {search.schema}, {NEARBY_TILES_COL} array<int>"
        return apply_copartitioned(
            self.blocks, partitioned_centers, self.keys, aggregate_tile, schema
        )
