"""The full single-linkage dendrogram as a table of the two clusters merged at each step and their sizes.

All steps are computed in parallel. The links of a spanning tree form a rooted forest, in which a cluster is identified
by its topmost point. A link merges the cluster rooted at its own point with the one rooted at the nearest ancestor
whose link is merged later. Pointer jumping finds these ancestors for all links at once, along with the size and minimum
id of each subtree.

Pointer jumping takes many passes, so in 2D each tile first resolves the merges that do not involve its boundary, which
covers all but a few percent. Each cluster that then merges with the boundary enters the forest as one weighted leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from pointshoal.functions.geometry import XY
from pointshoal.kernels.forests import merge_links_in_order
from pointshoal.operators.forests import EDGE_COLUMNS, EDGE_ORDER, EDGE_SCHEMA
from pointshoal.operators.spanning_tree import LinkedTree, build_linked_tree
from pointshoal.plans.doubling import (
    UPWARD,
    ascend_links,
    aggregate_along_paths,
    jump_tables,
)
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import known_row_count, materialize, materialize_step
from pointshoal.plans.sizing import task_count, task_rows
from pointshoal.plans.tasks import Columns, apply_per_group, values
from pointshoal.plans.tiling import TASK_COL, TILE_COL, UNSPLIT, repartition_round_robin

SIDES = ("kept_id", "absorbed_id", "kept_size", "absorbed_size")
ALONE = ("1L AS n", "point_id AS first")


def linkage_history(points: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Return the n - 1 merges of exact single linkage, materialized. The result is empty for fewer than two points.

    Each ``step``, starting at 1, merges two clusters identified by their minimum point ids: ``kept_id`` (the lower) and
    ``absorbed_id``, with ``kept_size`` and ``absorbed_size`` points. ``left_id`` and ``right_id`` are their closest
    members, ``distance`` apart. Distance ties are broken by these two ids.
    """
    return materialize_step(
        points.sparkSession,
        lambda: _history_from_tree(build_linked_tree(Groups(points), coords)),
    )[0]


def history_from_links(links: DataFrame) -> DataFrame:
    """Compute the ``linkage_history`` of a forest of links. The number of rounds is logarithmic in its depth."""
    return _format_history(
        _merges_by_pointer_jumping(
            links.selectExpr(*EDGE_COLUMNS, *ALONE, "false AS leaf")
        )
    )


def history_levels(history: DataFrame, max_k: int) -> DataFrame:
    """For each ``k`` from 2 to ``max_k``, return every cluster's ``first_point_id``, size ``n`` and the level's ``gap``.

    Only the last merges of the history are needed, not the points. A cluster is listed for every k from the level at
    which it is merged up to the level at which it was created.
    """
    spark = history.sparkSession
    n_points = Groups(history).rows + 1
    finest_k = min(max_k, n_points)
    bucket_size = task_rows(spark)
    last_merges = materialize(
        history.withColumn("k", n_points + 1 - col("step")).filter(col("k") <= finest_k)
    )
    merge_inputs = last_merges.selectExpr(
        "stack(2, kept_id, kept_size, absorbed_id, absorbed_size) AS (first_point_id, n)",
        "k",
    )
    merge_outputs = last_merges.selectExpr(
        "kept_id AS first_point_id", "kept_size + absorbed_size AS n", "k - 1 AS finest"
    )
    clusters = merge_inputs.join(merge_outputs, ["first_point_id", "n"], "left").fillna(
        {"finest": finest_k}
    )
    # A single cluster can span all levels, so split its range into buckets and repartition to avoid skew.
    buckets = clusters.withColumn(
        "k", explode(sequence("k", "finest", lit(bucket_size)))
    )
    buckets = buckets.repartition(
        task_count(spark, finest_k * finest_k // 2), "first_point_id", "k"
    )
    levels = buckets.withColumn(
        "k", explode(sequence("k", least("finest", col("k") + bucket_size - 1)))
    )
    return lookup_join(levels, last_merges, ["k"], salt=False).selectExpr(
        "int(k) AS k", "first_point_id", "n", "distance AS gap"
    )


def _history_from_tree(tree: LinkedTree) -> DataFrame:
    if not tree.tiled_points:
        return history_from_links(tree.links())
    spark = tree.within.sparkSession
    tiles = repartition_round_robin(
        tree.within, [TILE_COL], task_count(spark, tree.tiled_points)
    )
    schema = ", ".join(
        [EDGE_SCHEMA, *(f"{name} long" for name in ("n", "first", *SIDES))]
    )
    merges = materialize(
        apply_per_group(tiles, [TASK_COL, TILE_COL], _compute_tile_merges, schema).drop(
            TASK_COL, TILE_COL
        )
    )
    resolved, leaves = merges.filter("n IS NULL").select(
        *EDGE_ORDER, *SIDES
    ), merges.filter("n IS NOT NULL")
    if known_row_count(tree.across):
        links = tree.across.selectExpr(*EDGE_COLUMNS, *ALONE, "false AS leaf")
        links = links.union(
            leaves.selectExpr(*EDGE_COLUMNS, "n", "first", "true AS leaf")
        )
        resolved = resolved.union(
            materialize_step(
                spark,
                lambda: _merges_by_pointer_jumping(links).select(*resolved.columns),
            )[0]
        )
    numbered = with_row_number(resolved, EDGE_ORDER, "step").withColumn(
        "step", col("step") + 1
    )
    cluster_ids = {
        "kept_id": coalesce("kept_id", "left_id"),
        "absorbed_id": coalesce("absorbed_id", "right_id"),
    }
    return _format_history(numbered.withColumns(cluster_ids))


def _format_history(merges: DataFrame) -> DataFrame:
    return merges.select(
        "step", *SIDES, "left_id", "right_id", sqrt("sq_dist").alias("distance")
    )


def _compute_tile_merges(rows: pa.Table) -> Columns:
    """Return the ``SIDES`` columns for each link in a tile.

    A link that merges a cluster with the tile boundary instead yields that cluster as a leaf under the boundary point.
    To keep rows small, ``kept_id`` is null where it equals ``left_id``, and ``absorbed_id`` where it equals ``right_id``.
    """
    rows = rows.sort_by("point_id")
    ids = values(rows, "point_id")
    n_links = len(rows) - rows["sq_dist"].null_count
    order = (
        pc.sort_indices(rows, [(name, "ascending") for name in EDGE_ORDER])
        .to_numpy()[:n_links]
        .astype(np.int64)
    )
    parent = ids.searchsorted(values(rows, "parent_id"))
    pairs = rows.select(EDGE_ORDER).take(order)
    cluster_root, lower, n_lower, upper, n_upper = merge_links_in_order(parent, order)
    joins_boundary = (parent[cluster_root] == cluster_root) & (
        rows[TILE_COL][0].as_py() != UNSPLIT
    )
    leaves = {
        "point_id": ids[order],
        "parent_id": ids[cluster_root],
        "n": n_lower,
        "first": ids[lower],
    }
    cluster_ids = ids[np.sort([lower, upper], axis=0)]
    sizes = np.where(lower < upper, [n_lower, n_upper], [n_upper, n_lower])
    null_masks = [
        *(
            joins_boundary
            | (cluster_ids == [values(pairs, "left_id"), values(pairs, "right_id")])
        ),
        joins_boundary,
        joins_boundary,
    ]
    columns = {
        name: pa.array(column, mask=mask)
        for name, column, mask in zip(SIDES, [*cluster_ids, *sizes], null_masks)
    }
    columns |= {
        name: pa.array(column, mask=~joins_boundary) for name, column in leaves.items()
    }
    return columns | dict(zip(EDGE_ORDER, pairs.columns))


def _merges_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Compute each link's ``step`` and ``SIDES``. A ``leaf`` may represent ``n`` points with minimum id ``first``."""
    spark = links.sparkSession
    steps = with_row_number(links, EDGE_ORDER, "step").withColumn(
        "step", col("step") + 1
    )
    merges, _ = materialize_step(spark, lambda: _find_merge_roots(steps))
    node_stats = steps.selectExpr("point_id AS below", "n", "first")
    merges_with_lower, _ = materialize_step(
        spark, lambda: _with_lower_clusters(merges, node_stats)
    )
    kept = least("lower", "upper")
    absorbed = greatest("lower", "upper")
    side_columns = dict(
        zip(SIDES, (kept["first"], absorbed["first"], kept["n"], absorbed["n"]))
    )
    return (
        _with_both_clusters(merges_with_lower)
        .withColumns(side_columns)
        .join(steps.select("step", *EDGE_ORDER), "step")
    )


def _find_merge_roots(steps: DataFrame) -> DataFrame:
    """Return each ``step`` with the roots of the two clusters it merges, ``below`` and ``above``."""
    jumps = jump_tables(
        steps.filter("NOT leaf")
        .select("point_id", "parent_id", "step")
        .toDF(*UPWARD, "latest")
    )
    parents = steps.select("step", "point_id", col("parent_id").alias("below"))
    return ascend_links(parents, jumps, col("latest") < col("step")).toDF(
        "step", *UPWARD
    )


def _with_lower_clusters(merges: DataFrame, own: DataFrame) -> DataFrame:
    """Add the size ``n`` and minimum id ``first`` of the lower cluster, which is complete by the time it is merged."""
    return merges.join(
        aggregate_along_paths(
            own, jump_tables(merges.select(*UPWARD)), UPWARD, n=F.sum, first=F.min
        ),
        "below",
    )


def _with_both_clusters(merges: DataFrame) -> DataFrame:
    """Return each step's ``lower`` and ``upper`` cluster. The upper one is ``above`` plus all earlier merges into it.

    A single point can absorb most of the table, so merges are pre-aggregated in buckets of steps to avoid skew.
    """
    keys = ["above", "stretch"]
    preceding_rows = (Window.unboundedPreceding, -1)
    merges = merges.withColumn(
        "stretch", expr(f"step div {task_rows(merges.sparkSession)}")
    )
    bucket_window = (
        Window.partitionBy("above").orderBy("stretch").rowsBetween(*preceding_rows)
    )
    step_window = Window.partitionBy(*keys).orderBy("step").rowsBetween(*preceding_rows)
    bucket_totals = merges.groupBy(*keys).agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    prior_totals = bucket_totals.select(
        *keys, F.min("first").over(bucket_window), F.sum("n").over(bucket_window)
    ).toDF(*keys, "lowest", "joined")
    upper_min_id = least("above", "lowest", F.min("first").over(step_window))
    upper_size = 1 + zeroifnull("joined") + zeroifnull(F.sum("n").over(step_window))
    return merges.join(prior_totals, keys).select(
        "step",
        struct("first", "n").alias("lower"),
        struct(upper_min_id.alias("first"), upper_size.alias("n")).alias("upper"),
    )
