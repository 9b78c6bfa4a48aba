"""Build a model's full merge tree as a table of clusters, so levels and memberships can be queried with filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pointshoal.functions.geometry import XY
from pointshoal.operators.merging import merge_centers
from pointshoal.plans.doubling import (
    DOWNWARD,
    UPWARD,
    aggregate_along_paths,
    jump_tables,
)
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_row_number_in_group, with_running_total
from pointshoal.plans.scratch import known_row_count, materialize, materialize_step


def merge_tree(centers: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Return every cluster that exists while merging n centers down to one.

    The result is materialized and has 2n - 1 rows, or none if there are no centers. Each cluster has a ``cluster_id``
    and coordinates, and exists for the steps in ``[born, died)``. ``born`` is 0 for input centers and ``died`` is n for
    the root. ``distance`` is the distance of the merge that created the cluster, and ``gap`` is the distance of the
    merge that ends it. With the input centers numbered in dendrogram leaf order (kept side first), a cluster contains
    ``n_leaves`` consecutive leaves starting at ``first_leaf``.

    Subtree sizes and leaf offsets are summed by pointer doubling, so even a chain-shaped tree needs few rounds.
    """
    return materialize_step(
        centers.sparkSession, lambda: _build_tree_nodes(centers, coords)
    )[0]


def _build_tree_nodes(centers: DataFrame, coords: Sequence[str]) -> DataFrame:
    centers = materialize(
        centers.select(col("cluster_id").cast("long"), *coords, expr("1L AS n_leaves"))
    )
    merges = materialize(merge_centers(centers, 1, coords).filter("step IS NOT NULL"))
    jumps = jump_tables(merges.select("cluster_id", "kept_id").toDF(*UPWARD))

    subtree_sizes = aggregate_along_paths(
        centers.selectExpr("cluster_id", "n_leaves AS _absorbed"),
        jumps,
        UPWARD,
        _absorbed=F.sum,
    )
    running_totals = with_running_total(
        merges.join(subtree_sizes, "cluster_id"),
        ["kept_id", "step"],
        "_absorbed",
        "_overall",
    )
    running_totals = with_row_number_in_group(
        materialize(running_totals), ["kept_id"], "_overall", "_earlier"
    )
    merges = materialize(running_totals.withColumn("_kept", col("_earlier") + 1))
    leaf_offsets = aggregate_along_paths(
        merges.selectExpr("cluster_id", "_kept AS first_leaf"),
        jumps,
        DOWNWARD,
        first_leaf=F.sum,
    )

    internal_nodes = merges.withColumns(
        {"cluster_id": col("kept_id"), "n_leaves": expr("_kept + _absorbed")}
    )
    internal_nodes = internal_nodes.select(
        *centers.columns, col("step").alias("born"), "distance"
    )
    end_steps = merges.selectExpr(
        "stack(2, kept_id, _kept, cluster_id, _absorbed)", "step", "distance"
    )
    clusters = lookup_join(
        centers.unionByName(internal_nodes, allowMissingColumns=True),
        leaf_offsets,
        ["cluster_id"],
        "left",
    )
    clusters = clusters.join(
        end_steps.toDF("cluster_id", "n_leaves", "died", "gap"),
        ["cluster_id", "n_leaves"],
        "left",
    )
    clusters = clusters.fillna(
        {"born": 0, "died": known_row_count(centers), "first_leaf": 0}
    )
    return clusters.select(
        "cluster_id",
        *coords,
        "born",
        "died",
        "distance",
        "gap",
        "first_leaf",
        "n_leaves",
    )
