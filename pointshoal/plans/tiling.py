"""K-d tree spatial partitioning into tiles with roughly equal point counts, regardless of density.

Splits are sample medians, computed by tasks in coarse-to-fine passes. A pass with few splits is broadcast, while one
with many is kept as a table and joined. Points that lie on a split are assigned by a tie-breaker column, so even
points with identical coordinates are spread across tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointshoal.functions.draws import fast_uniform_hash
from pointshoal.plans.groups import SIZE_COL, Groups
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.numbering import with_running_total
from pointshoal.plans.scratch import materialize, materialize_with_metrics
from pointshoal.plans.sizing import (
    broadcast_rows,
    collect_if_small,
    group_rows,
    task_count,
)
from pointshoal.plans.tasks import (
    Columns,
    TableFunction,
    to_coordinate_array,
    apply_per_group,
    to_arrow,
    values,
)

TILE_COL = "_tile"
TASK_COL = "_task"
SPLIT_DEPTH_COL = "_halvings"
# Tile ID for groups that are small enough not to be split.
UNSPLIT = -1
# Tiles grow beyond the requested size rather than exceed this count, which keeps tile IDs well within int range.
MAX_TILES = 1 << 26
# Maximum split depth per pass; deeper tilings require additional passes.
MAX_HALVINGS = 10
SAMPLE_PER_TILE = 128
MIN_TILE_ROWS = 1024
SPLITS_SCHEMA = "axis array<int>, position array<double>, tie array<long>"

CogroupFunction = Callable[[pa.Table, pa.Table], Columns]


def default_tile_rows(groups: Groups, dims: int) -> int:
    """Return the per-task row limit, reduced if an ungrouped table would otherwise leave cores idle."""
    spark = groups.df.sparkSession
    limit = group_rows(spark, dims)
    if groups.by or groups.rows <= limit // 16:
        return limit
    return min(
        limit,
        max(
            MIN_TILE_ROWS,
            math.ceil(groups.rows / spark.sparkContext.defaultParallelism),
        ),
    )


def repartition_round_robin(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``TASK_COL``, derived from the keys. Tiles are assigned round-robin to avoid hash collisions."""
    key_hash = F.hash(lit(0), *(key for key in keys if key != TILE_COL))
    task_id = shiftright(key_hash, 1) + col(TILE_COL) if TILE_COL in keys else key_hash
    return df.withColumn(TASK_COL, task_id).repartitionById(num_partitions, TASK_COL)


def apply_cogrouped(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    func: CogroupFunction,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cogroup both DataFrames and apply ``func`` per key. Each key's lookup rows must fit in a task's memory.

    Hot keys are salted across several tasks, each of which receives all lookup rows for that key.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, on)
    # toDF gives each side distinct column IDs; otherwise the cogroup is ambiguous when both derive from one table.
    return apply_copartitioned(
        *(
            repartition_round_robin(side.toDF(*side.columns), keys, num_partitions)
            for side in (df, lookup_df)
        ),
        keys,
        func,
        schema,
    )


def apply_copartitioned(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    func: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Like ``apply_cogrouped``, but for inputs that are already co-partitioned and need no further shuffle."""
    output_schema = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_to_cogroup(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return (
            to_arrow(func(rows, lookup_rows), arrow_schema)
            if len(rows)
            else arrow_schema.empty_table()
        )

    return (
        df.groupBy(TASK_COL, *keys)
        .cogroup(lookup_df.groupBy(TASK_COL, *keys))
        .applyInArrow(apply_to_cogroup, output_schema)
    )


class Tiling:
    """A spatial partitioning of each group with more than ``tile_rows`` points into non-overlapping tiles.

    ``tie`` names an integer tie-breaker column that distinguishes points with identical coordinates.
    ``axes`` is a matrix whose rows replace the coordinate axes as the split directions.
    """

    def __init__(
        self,
        groups: Groups,
        coords: Sequence[str],
        *,
        tie: str = "point_id",
        tile_rows: int | None = None,
        seed: int = 0,
        axes: np.ndarray | None = None,
    ):
        self.groups = groups
        self.by = groups.by
        self.coords = list(coords)
        self.tie = tie
        self.axes = axes
        tile_rows = max(
            tile_rows or default_tile_rows(groups, len(coords)),
            math.ceil(groups.rows / MAX_TILES),
        )
        self.count, self._halvings, self._roots = _plan_root_tiles(groups, tile_rows)
        self._passes: list[tuple[int, Broadcast | DataFrame]] = []
        for remaining_passes in reversed(
            range(math.ceil(self._halvings / MAX_HALVINGS))
        ):
            self._add_pass(
                tile_rows, MAX_HALVINGS * remaining_passes, seed + remaining_passes
            )

    @classmethod
    def turned(
        cls, groups: Groups, coords: Sequence[str], tile_rows: int, seed: int
    ) -> Tiling:
        """Build a tiling along randomly rotated axes, so points separated by one seed may share a tile with another."""
        axes = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(coords), len(coords)))
        )[0]
        return cls(groups, coords, tile_rows=tile_rows, seed=seed, axes=axes)

    def place(self, df: DataFrame) -> DataFrame:
        """Add a tile ID column. ``df`` must contain the tiling's grouping keys, coordinates and tie-breaker column."""
        return self._place(df).drop(SPLIT_DEPTH_COL)

    def per_tile(self, func: TableFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each tile and each unsplit group."""
        tiled_df = self.place(self.groups.df.select(*self.by, self.tie, *self.coords))
        keys = [*self.by, TILE_COL]
        partitioned_df = repartition_round_robin(
            tiled_df, keys, task_count(tiled_df.sparkSession, self.groups.rows)
        )
        return apply_per_group(partitioned_df, [TASK_COL, *keys], func, schema).drop(
            TASK_COL
        )

    def _place(self, df: DataFrame) -> DataFrame:
        if self._roots is None:
            df = df.withColumns(
                {
                    TILE_COL: lit(0 if self.count else UNSPLIT),
                    SPLIT_DEPTH_COL: lit(self._halvings),
                }
            )
        else:
            joined_df = lookup_join(df, self._roots, self.by, "left")
            df = joined_df.select(
                *df.columns,
                coalesce(TILE_COL, lit(UNSPLIT)).alias(TILE_COL),
                SPLIT_DEPTH_COL,
            )
        for remaining_depth, splits in self._passes:
            df = self._descend(df, remaining_depth, splits)
        return df

    def _descend(
        self, df: DataFrame, remaining_depth: int, splits: Broadcast | DataFrame
    ) -> DataFrame:
        coords = self.coords
        tie = self.tie
        axes = self.axes

        def compute_tile_ids(rows: pa.Table, split_trees: pa.Table) -> pa.Array:
            subtile = _find_subtile(
                split_trees,
                values(rows, TILE_COL),
                _project_onto_axes(axes, to_coordinate_array(rows, coords)),
                values(rows, tie),
            )
            return pa.array(
                values(rows, TILE_COL) + (subtile << remaining_depth), pa.int32()
            )

        def update_tile_ids(rows: pa.Table, split_trees: pa.Table) -> Columns:
            return dict(zip(rows.column_names, rows.columns)) | {
                TILE_COL: compute_tile_ids(rows, split_trees)
            }

        @arrow_udf("int")
        def find_tile(*columns: pa.Array) -> pa.Array:
            return compute_tile_ids(
                pa.table(list(columns), names=[TILE_COL, tie, *coords]), splits.value
            )

        if isinstance(splits, DataFrame):
            return apply_cogrouped(
                df, splits, [TILE_COL], update_tile_ids, df.schema.toDDL()
            )
        return df.withColumn(TILE_COL, find_tile(TILE_COL, tie, *coords))

    def _add_pass(self, tile_rows: int, remaining_depth: int, seed: int) -> None:
        """Split each tile until ``remaining_depth`` levels are left. A partly split tile uses its first subtile's ID."""
        coords = self.coords
        tie = self.tie
        axes = self.axes
        spark = self.groups.df.sparkSession

        def find_splits(rows: pa.Table) -> Columns:
            num_subtiles = 1 << min(
                rows[SPLIT_DEPTH_COL][0].as_py() - remaining_depth, MAX_HALVINGS
            )
            splits = _median_splits(
                _project_onto_axes(axes, to_coordinate_array(rows, coords)),
                values(rows, tie),
                num_subtiles,
            )
            return {name: [node_values] for name, node_values in splits.items()}

        sample_fraction = SAMPLE_PER_TILE / (tile_rows << remaining_depth)
        sample_df = self._place(
            self.groups.df.select(*self.by, tie, *coords).where(
                fast_uniform_hash(seed, tie) <= sample_fraction
            )
        )
        splits_df = apply_per_group(
            sample_df.where(col(SPLIT_DEPTH_COL) > remaining_depth),
            [TILE_COL],
            find_splits,
            SPLITS_SCHEMA,
        )
        if self.count >> remaining_depth <= broadcast_rows(spark):
            self._passes.append(
                (
                    remaining_depth,
                    spark.sparkContext.broadcast(splits_df.toArrow().sort_by(TILE_COL)),
                )
            )
        else:
            self._passes.append((remaining_depth, materialize(splits_df)))


def _plan_root_tiles(
    groups: Groups, tile_rows: int
) -> tuple[int, int, DataFrame | None]:
    """Return the tile count, the maximum split depth, and each large group's first tile ID and split depth."""
    if groups.all_within(tile_rows):
        return 0, 0, None
    max_depth = ((groups.largest - 1) // tile_rows).bit_length()
    if not groups.by:
        return 1 << max_depth, max_depth, None
    depth_expr = f"length(bin(({SIZE_COL} - 1) div {tile_rows}))"
    large_groups = groups.sizes.where(col(SIZE_COL) > tile_rows)
    large_groups = large_groups.select(
        *groups.by,
        expr(depth_expr).alias(SPLIT_DEPTH_COL),
        expr(f"1 << {depth_expr}").alias("_tiles"),
    )
    if (collected := collect_if_small(large_groups)) is not None:
        tile_counts = values(collected, "_tiles")
        roots = collected.append_column(
            TILE_COL, pa.array(tile_counts.cumsum() - tile_counts, pa.int32())
        )
        return (
            int(tile_counts.sum()),
            max_depth,
            groups.df.sparkSession.createDataFrame(roots),
        )
    roots = with_running_total(large_groups, groups.by, "_tiles", TILE_COL).withColumn(
        TILE_COL, col(TILE_COL).cast("int")
    )
    roots, metrics = materialize_with_metrics(roots, tiles=F.sum("_tiles"))
    return metrics["tiles"], max_depth, roots


def _find_subtile(
    split_trees: pa.Table,
    tile_ids: np.ndarray,
    points: np.ndarray,
    tie_breakers: np.ndarray,
) -> np.ndarray:
    """Return each point's subtile index by traversing its tile's split tree. Tiles without a tree are not split."""
    if not len(split_trees):
        return np.zeros_like(tile_ids)
    axis, position, tie = (
        split_trees[name].combine_chunks().flatten().to_numpy()
        for name in ("axis", "position", "tie")
    )
    sizes = split_trees["axis"].combine_chunks().value_lengths().to_numpy()
    tree_idx = np.minimum(
        values(split_trees, TILE_COL).searchsorted(tile_ids), len(split_trees) - 1
    )
    offsets = (sizes.cumsum() - sizes)[tree_idx]
    num_subtiles = np.where(
        values(split_trees, TILE_COL)[tree_idx] == tile_ids, sizes[tree_idx], 1
    )
    node = np.ones_like(offsets)
    point_idx = np.arange(len(tile_ids))
    while (active := node < num_subtiles).any():
        split_idx = offsets + node * active
        value = points[axis[split_idx], point_idx]
        go_right = (value > position[split_idx]) | (
            (value == position[split_idx]) & (tie_breakers >= tie[split_idx])
        )
        node = np.where(active, 2 * node + go_right, node)
    return node - num_subtiles


def _project_onto_axes(axes: np.ndarray | None, points: np.ndarray) -> np.ndarray:
    return (
        points
        if axes is None
        else sum(axis[:, None] * row for axis, row in zip(axes.T, points))
    )


def _median_splits(
    points: np.ndarray, tie_breakers: np.ndarray, num_subtiles: int
) -> dict[str, np.ndarray]:
    """Build a k-d tree of median splits along the highest-variance axes, stored in 1-indexed binary heap layout."""
    axis = np.zeros(num_subtiles, dtype=np.int32)
    position = np.zeros(num_subtiles)
    tie = np.zeros(num_subtiles, dtype=np.int64)
    indices_by_node = {1: np.arange(len(tie_breakers))}
    for node in range(1, num_subtiles):
        indices = indices_by_node.pop(node)
        mid = len(indices) // 2
        if len(indices):
            axis[node] = points[:, indices].var(axis=1).argmax()
            indices = indices[
                np.lexsort((tie_breakers[indices], points[axis[node], indices]))
            ]
            position[node], tie[node] = (
                points[axis[node], indices[mid]],
                tie_breakers[indices[mid]],
            )
        indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
            indices[:mid],
            indices[mid:],
        )
    return {"axis": axis, "position": position, "tie": tie}
