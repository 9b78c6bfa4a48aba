"""Nearest-neighbor join that scales from a few centers to two arbitrarily large tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pointshoal.functions.geometry import XY, double_sql, quoted, squared_distance_sql
from pointshoal.operators.tile_search import (
    SearchSpec,
    search_nearby_tiles,
    search_tiles,
)
from pointshoal.plans.directory import NEARBY_TILES_COL, TileDirectory
from pointshoal.plans.groups import Groups, first_per_group
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_with_metrics,
)
from pointshoal.plans.sizing import (
    collect_if_small,
    group_rows,
    inline_or_materialize,
    task_count,
)
from pointshoal.plans.tasks import to_coordinate_array, values
from pointshoal.plans.tiling import TILE_COL, Tiling

# Above these target coordinate counts, the generated method is too large for the JVM to compile.
MAX_LITERAL_COORDINATES = 64
MAX_JOINED_COORDINATES = 24


def nearest_join(
    points_df: DataFrame,
    targets_df: DataFrame,
    carry: Sequence[str] = ("cluster_id",),
    *,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    excluding: str | None = None,
    key: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each point to its nearest target, adding the target's integer ``carry`` columns and ``sq_dist``.

    Ties are broken by the lowest ``carry`` values. A small target table is inlined as a column expression or
    broadcast, so the points are not shuffled. For a large one, both sides are partitioned into spatial tiles.

    Args:
        by: grouping columns; a point only matches targets in the same group.
        excluding: a column of the points; targets whose first ``carry`` value equals it are skipped.
        key: columns that uniquely identify a point within its group. They save one write in a large join.
        how: ``inner`` drops unmatched points; ``left`` keeps them, with nulls.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A nearest join is 'inner' or 'left', not {how!r}.")
    spec = SearchSpec(tuple(carry), tuple(coords), excluding)
    points_df, targets_df = points_df.drop(*carry, "sq_dist"), targets_df.select(
        *by, *carry, *coords
    )
    groups = Groups(targets_df, by)
    if not by and (target_table := collect_if_small(targets_df)) is not None:
        matched_df = _join_small(points_df, spec.in_tie_order(target_table), spec)
    elif (
        by
        and excluding is None
        and groups.largest * len(coords) <= MAX_JOINED_COORDINATES
    ):
        matched_df = _join_wide(points_df, groups, spec)
    elif key:
        matched_df = _join_tiles(points_df, groups, key, spec)
    else:
        keyed_df = materialize(
            points_df.withColumn("_row", monotonically_increasing_id())
        )
        matched_df = _join_tiles(keyed_df, groups, ["_row"], spec).drop("_row")
    matched_df = matched_df.withColumns(
        {name: col(name).cast(targets_df.schema[name].dataType) for name in carry}
    )
    return matched_df if how == "left" else matched_df.filter("sq_dist IS NOT NULL")


def _unpack_match(points_df: DataFrame, match: Column) -> DataFrame:
    """Expand a struct into columns with a generator, so that downstream filters don't re-evaluate it."""
    return points_df.select("*", inline(array(match)))


def _join_small(
    points_df: DataFrame, target_table: pa.Table, spec: SearchSpec
) -> DataFrame:
    if not len(target_table):
        return _unpack_match(points_df, lit(None).cast(StructType.fromDDL(spec.schema)))
    if (
        spec.excluding is None
        and len(target_table) * len(spec.coords) <= MAX_LITERAL_COORDINATES
    ):
        return _join_literals(points_df, target_table, spec)
    broadcast_targets = points_df.sparkSession.sparkContext.broadcast(target_table)
    input_cols = [*spec.coords, *filter(None, [spec.excluding])]

    @arrow_udf(spec.schema)
    def nearest_target(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        index = spec.index(broadcast_targets.value)
        for batch in batches:
            batch_table = pa.table(
                list(batch) if len(input_cols) > 1 else [batch], names=input_cols
            )
            yield pa.record_batch(
                spec.match(batch_table, broadcast_targets.value, index)
            ).to_struct_array()

    return _unpack_match(points_df, nearest_target(*input_cols))


def _join_literals(
    points_df: DataFrame, target_table: pa.Table, spec: SearchSpec
) -> DataFrame:
    target_coords = [
        list(map(double_sql, row))
        for row in to_coordinate_array(target_table, spec.coords).T
    ]
    carry_exprs = {
        name: [f"{value}L" for value in values(target_table, name)]
        for name in spec.carry
    }
    return _pick_nearest(
        points_df, points_df.columns, target_coords, carry_exprs, spec.coords
    )


def _join_wide(points_df: DataFrame, targets: Groups, spec: SearchSpec) -> DataFrame:
    """Pivot each group's targets into one wide row, padded by repeating the last, and join it to the points."""
    by = targets.by
    width = max(1, targets.largest)
    fields = [*spec.carry, *spec.coords]
    target_lists_df = targets.df.groupBy(*by).agg(
        sort_array(collect_list(struct(*fields))).alias("_targets")
    )
    slot_aliases = [
        {name: f"_target_{slot}_{i}" for i, name in enumerate(fields)}
        for slot in range(width)
    ]
    wide_cols = [
        expr(f"_targets[least({slot}, size(_targets) - 1)].{quoted(name)} AS {alias}")
        for slot, aliases in enumerate(slot_aliases)
        for name, alias in aliases.items()
    ]
    joined_df = lookup_join(
        points_df,
        inline_or_materialize(
            target_lists_df.select(*by, *wide_cols), known_row_count(targets.sizes)
        ),
        by,
        "left",
    )
    target_coords = [
        [aliases[name] for name in spec.coords] for aliases in slot_aliases
    ]
    carry_exprs = {
        name: [aliases[name] for aliases in slot_aliases] for name in spec.carry
    }
    return _pick_nearest(
        joined_df, points_df.columns, target_coords, carry_exprs, spec.coords
    )


def _pick_nearest(
    df: DataFrame,
    keep_cols: list[str],
    target_coords: list[list[str]],
    carry_exprs: dict[str, list[str]],
    coords: Sequence[str],
) -> DataFrame:
    """Select the nearest of the targets given as SQL expressions. Coalescing avoids null checks in codegen."""
    point_coords = [f"coalesce({quoted(name)}, 0D)" for name in coords]
    distances_df = df.withColumn(
        "_all",
        expr(
            f"array({', '.join(squared_distance_sql(point_coords, target) for target in target_coords)})"
        ),
    )
    best_match = expr(
        "struct(int(array_position(_all, array_min(_all))) AS _position, array_min(_all) AS sq_dist)"
    )
    match_exprs = [
        f"array({', '.join(candidates)})[_position - 1] AS {quoted(name)}"
        for name, candidates in carry_exprs.items()
    ]
    return _unpack_match(distances_df, best_match).selectExpr(
        *map(quoted, keep_cols), *match_exprs, "sq_dist"
    )


def _join_tiles(
    points_df: DataFrame, targets: Groups, key: Sequence[str], spec: SearchSpec
) -> DataFrame:
    """Search each point's own tile, then only tiles whose bounding box is no farther than the best match so far."""
    spark = points_df.sparkSession
    by = targets.by
    output_cols = [*points_df.columns, *spec.carry, "sq_dist"]
    if by and targets.all_within(group_rows(spark, len(spec.coords))):
        return search_tiles(
            points_df, targets.df, by, spec, _search_partition_count(points_df, targets)
        ).select(*output_cols)

    deduped_df = targets.df
    if spec.excluding is None:
        location_key = [*by, *spec.coords]
        deduped_df = (
            first_per_group(deduped_df, location_key, spec.carry)
            if spec.carry
            else deduped_df.distinct()
        )
    groups = Groups.materialized(
        deduped_df.withColumn("_tie", xxhash64(*spec.carry, *spec.coords)), by
    )
    tiling = Tiling(groups, spec.coords, tie="_tie")
    if not tiling.count and by:
        return search_tiles(
            points_df, groups.df, by, spec, _search_partition_count(points_df, groups)
        ).select(*output_cols)
    if not tiling.count and (target_table := collect_if_small(groups.df)) is not None:
        return _join_small(points_df, spec.in_tie_order(target_table), spec)

    num_partitions = _search_partition_count(points_df, groups)
    tiled_targets_df = materialize(tiling.place(groups.df).drop("_tie"))
    points_df = tiling.place(points_df.withColumn("_tie", xxhash64(*key))).drop("_tie")
    directory = TileDirectory(tiled_targets_df, tiling)
    searched_df = search_tiles(
        points_df, tiled_targets_df, [*by, TILE_COL], spec, num_partitions, directory
    )
    is_unresolved = size(NEARBY_TILES_COL) > 0
    first_pass_df, metrics = materialize_with_metrics(
        searched_df, unsure=count_if(is_unresolved)
    )
    if not metrics["unsure"]:
        return first_pass_df.select(*output_cols)

    unresolved_df = first_pass_df.filter(is_unresolved)
    # The nearby-tile search reads these points three times, so materialize them if they are a small fraction of the rows.
    if metrics["unsure"] <= metrics["rows"] / 4:
        unresolved_df = materialize(unresolved_df)
    second_pass_df = search_nearby_tiles(
        unresolved_df, key, tiled_targets_df, directory, spec, num_partitions
    )
    return (
        first_pass_df.filter(~is_unresolved)
        .select(*output_cols)
        .unionByName(second_pass_df.select(*output_cols))
    )


def _search_partition_count(points_df: DataFrame, targets: Groups) -> int:
    """Return the partition count for the rows of both sides. A materialized side is counted without a scan."""
    spark = points_df.sparkSession
    return max(
        task_count(spark, targets.rows + Groups(points_df).rows),
        spark.sparkContext.defaultParallelism,
    )
