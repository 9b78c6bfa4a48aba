"""Agglomerative clustering of centers by repeatedly merging the closest pair into its midpoint.

The midpoint ignores cluster sizes (median linkage), so a later merge can have a smaller distance than an earlier
one. A merge tree is therefore cut by cluster count, never by distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.kernels.cascades import ordered_merges
from pointshoal.operators.forests import link_to_roots, replace_by_parent
from pointshoal.operators.merge_rounds import (
    MERGE_SCHEMA,
    TASK_ROWS_PER_CENTER,
    MergeRounds,
    build_merge_columns,
)
from pointshoal.operators.metrics import cluster_centroids
from pointshoal.plans.groups import SIZE_COL, Groups, union_all
from pointshoal.plans.joins import lookup_join, with_group_values
from pointshoal.plans.numbering import with_row_number_in_group, with_row_number
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_step,
    release,
)
from pointshoal.plans.sizing import inline_or_materialize, task_rows
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_group,
)

ALL_STEPS = np.iinfo(np.int32).max
# With more dimensions or fewer centers per task than these limits, a useful halo would be larger than its tile.
MAX_REGION_DIMS = 3
MIN_REGION_CENTERS = 512
# A region round must merge at least this fraction of a task's centers to outperform a batch round.
MIN_REGION_GAIN = 0.125
UNMERGED_EXPRS = (
    "int(NULL) AS step",
    "bigint(NULL) AS kept_id",
    "double(NULL) AS distance",
    "cluster_id AS survivor_id",
)


def index_centers(
    centers: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based indexes in coordinate order: ``local_id`` within each group and ``global_id`` across groups."""
    numbered = with_row_number(centers, [*by, *coords, "cluster_id"], "global_id")
    return with_row_number_in_group(numbered, by, "global_id", "local_id")


def merge_centers(
    centers: DataFrame,
    k: int = 1,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    max_steps: int | None = None,
    *,
    skip_zero: bool = False,
) -> DataFrame:
    """Merge each group's centers until at most ``k`` remain or ``max_steps`` merges have been made.

    Returns one row per center, with the ``survivor_id`` of its final cluster. An absorbed center's row describes its
    merge: the 1-based ``step``, the ``kept_id`` (the lower id of the pair), the ``distance``, and the midpoint as its
    coordinates. A surviving center has nulls in the merge columns and its final position as its coordinates.

    With ``skip_zero``, centers with identical coordinates never merge with each other, and merging stops early if all
    remaining centers coincide. A group too large for one task is split into regions that are merged in parallel. When
    that makes little progress, such as when each merge determines the next across the whole group, the algorithm
    falls back to single-task batch rounds and retries regions with exponential backoff.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    step_limit = ALL_STEPS if max_steps is None else max_steps
    center_limit = max(2, task_rows(centers.sparkSession) // TASK_ROWS_PER_CENTER)
    rounds = MergeRounds(coords, by, center_limit, skip_zero)
    schema = f"{MERGE_SCHEMA}, {double_columns_schema(coords)}"

    def merge_in_task(rows: pa.Table) -> Columns:
        rows = rows.sort_by("cluster_id")
        n_steps = max(min(len(rows) - k, step_limit - rows["_done"][0].as_py()), 0)
        return build_merge_columns(
            rows,
            coords,
            itertools.islice(
                ordered_merges(to_coordinate_array(rows, coords), skip_zero), n_steps
            ),
        )

    groups = Groups(
        centers.select(*by, "cluster_id", *coords, lit(0).alias("_done")), by
    )
    parts = []
    region_strategy = (
        rounds.by_regions
        if len(coords) <= MAX_REGION_DIMS and center_limit >= MIN_REGION_CENTERS
        else None
    )
    pending_strategies = [] if skip_zero else [rounds.on_shared_spots]
    n_fallbacks = 0
    if groups.all_within(center_limit):
        return apply_per_group(groups.split(center_limit)[0], by, merge_in_task, schema)
    groups = Groups.materialized(
        groups.df.withColumn("cluster_id", col("cluster_id").cast("long")), by
    )
    while True:
        small_groups, large_groups = groups.split(center_limit)
        if small_groups is not None:
            parts.append(
                materialize(apply_per_group(small_groups, by, merge_in_task, schema))
            )
        if large_groups is None:
            break
        allowed_merges = least(col(SIZE_COL) - k, step_limit - col("_done")).cast(
            "long"
        )
        large_df = (
            large_groups.with_sizes()
            .withColumn("_allowed", allowed_merges)
            .drop(SIZE_COL)
        )
        active = large_df.filter("_allowed > 0")
        finished = large_df.filter("_allowed <= 0")
        if not finished.isEmpty():
            parts.append(
                materialize(
                    finished.select(
                        *by, "cluster_id", *map(expr, UNMERGED_EXPRS), *coords
                    )
                )
            )
            if known_row_count(parts[-1]) == large_groups.rows:
                break
        strategy = (
            pending_strategies.pop()
            if pending_strategies
            else region_strategy or rounds.by_closest_batch
        )
        previous_df = groups.df
        round_merges, _ = materialize_step(
            centers.sparkSession, partial(strategy, active)
        )
        parts.append(round_merges)
        build_remaining = partial(
            _remaining_centers,
            active,
            round_merges,
            coords,
            by,
            exhaustive=strategy == rounds.by_closest_batch,
        )
        groups = Groups(materialize_step(centers.sparkSession, build_remaining)[0], by)
        release(previous_df)
        if (
            strategy == region_strategy
            and known_row_count(round_merges) < MIN_REGION_GAIN * center_limit
        ):
            pending_strategies = [rounds.by_closest_batch] * 2**n_fallbacks
            n_fallbacks = n_fallbacks + 1
    merged = union_all(parts)
    if k == 1 and max_steps is None and not skip_zero:
        # Each group has exactly one survivor, so there is no need to follow parent links.
        survivors = inline_or_materialize(
            merged.filter("step IS NULL").select(*by, "survivor_id")
        )
        return with_group_values(merged.drop("survivor_id"), survivors, by).select(
            *merged.columns
        )
    links = merged.select(
        *by, col("cluster_id").alias("point_id"), col("survivor_id").alias("parent_id")
    )
    return replace_by_parent(
        merged, "survivor_id", materialize(link_to_roots(links, by)), by
    ).select(*merged.columns)


def merge_history(
    centers: DataFrame,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    *,
    skip_zero: bool = False,
) -> DataFrame:
    """Return each group's full merge tree, one row per ``step``, which can be cut at any number of clusters."""
    merges = merge_centers(centers, 1, coords, by, skip_zero=skip_zero).filter(
        "step IS NOT NULL"
    )
    history = merges.select(
        *by,
        "step",
        "kept_id",
        col("cluster_id").alias("absorbed_id"),
        "distance",
        *coords,
    )
    return history.withColumnsRenamed(prefix_coords("center", coords))


def surviving_centers(
    merged: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return the centers remaining after ``merge_centers``, with ``n_merged`` counting the input centers in each."""
    final_coords = [
        F.max(when(isnull("step"), col(name))).alias(name) for name in coords
    ]
    clusters = merged.groupBy(*by, col("survivor_id").alias("cluster_id"))
    return clusters.agg(*final_coords, count(lit(1)).alias("n_merged"))


def agglomerate(
    labeled: DataFrame,
    k: int,
    coords: Sequence[str] = XY,
    *,
    centers: DataFrame | None = None,
    skip_zero: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reduce a labeling to ``k`` clusters by merging its centroids, or the given ``centers`` without recomputing them.

    Returns the points with ``old_cluster_id``, their new ``cluster_id`` and its center; the merged
    centers; and the mapping from each absorbed ``from_id`` to its surviving ``to_id``. Given centers are included even
    if they have no members. A label with no matching center is left unchanged and gets a null center.
    """
    initial_centers = inline_or_materialize(
        cluster_centroids(labeled.dropna(subset=["cluster_id"]), coords)
        if centers is None
        else centers
    )
    merged = inline_or_materialize(
        merge_centers(initial_centers, k, coords, skip_zero=skip_zero),
        known_row_count(initial_centers),
    )
    survivors = merged.filter("step IS NULL").select("cluster_id", *coords)
    mapping = merged.select(
        col("cluster_id").alias("from_id"), col("survivor_id").alias("to_id")
    )
    target_centers = survivors.withColumnsRenamed(prefix_coords("center", coords))
    label_lookup = inline_or_materialize(
        lookup_join(
            mapping.toDF("old_cluster_id", "cluster_id"), target_centers, ["cluster_id"]
        ),
        known_row_count(initial_centers),
    )
    relabeled = lookup_join(
        labeled.withColumnRenamed("cluster_id", "old_cluster_id"),
        label_lookup,
        ["old_cluster_id"],
        "left",
    )
    relabeled = relabeled.withColumn(
        "cluster_id", coalesce("cluster_id", "old_cluster_id")
    )
    return relabeled, survivors, mapping.filter("from_id != to_id")


def _remaining_centers(
    centers: DataFrame,
    made: DataFrame,
    coords: Sequence[str],
    by: Sequence[str],
    exhaustive: bool,
) -> DataFrame:
    """Return the centers remaining after applying a round's merges (``made``).

    If an ``exhaustive`` round found no merges for a group, that group is marked as finished.
    """
    keys = [*by, "cluster_id"]
    midpoint_cols = prefix_coords("_moved", coords)
    midpoints = made.groupBy(*by, "kept_id").agg(
        *(max_by(name, "step") for name in coords)
    )
    remaining = centers.join(made, keys, "left_anti").join(
        midpoints.toDF(*keys, *midpoint_cols.values()), keys, "left"
    )
    remaining = remaining.withColumns(
        {
            name: coalesce(midpoint_col, name)
            for name, midpoint_col in midpoint_cols.items()
        }
    )
    remaining = with_group_values(
        remaining,
        inline_or_materialize(made.groupBy(*by).agg(F.max("step").alias("_last"))),
        by,
    )
    completed_steps = coalesce("_last", lit(ALL_STEPS) if exhaustive else "_done")
    return remaining.select(*keys, *coords, completed_steps.alias("_done"))
