"""Two-stage single linkage: cluster each source independently, then merge the partial clusters across sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from pointshoal.functions.geometry import XY
from pointshoal.operators.candidate_edges import candidate_edges
from pointshoal.operators.forests import minimum_forest, replace_by_parent
from pointshoal.operators.linkage import cut_tree, single_linkage
from pointshoal.operators.representatives import scattered_points
from pointshoal.operators.spanning_tree import LinkedTree
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize


def two_stage_linkage(
    points: DataFrame,
    source: str,
    k: int = 5,
    partial_k: int = 25,
    n_reps: int = 5,
    coords: Sequence[str] = XY,
) -> DataFrame:
    """Cluster each source into ``partial_k`` partial clusters, then merge them using their representatives.

    Null is treated as a separate source. Returns ``point_id``, ``partial_id`` (the lowest id in its partial cluster)
    and ``cluster_id``, which numbers the ``k`` final clusters in order of their lowest id.
    """
    null_safe_source = coalesce(
        concat(lit("="), col(source).cast("string")), lit("none")
    )
    partial_clusters = single_linkage(
        points.withColumn("_source", null_safe_source),
        partial_k,
        coords,
        ["_source"],
        keep_coords=True,
    )
    partial_clusters = materialize(
        partial_clusters.select(
            "point_id", col("first_point_id").alias("partial_id"), *coords
        )
    )

    reps = Groups.materialized(
        scattered_points(partial_clusters, n_reps, coords, ["partial_id"])
    )
    rep_to_partial = reps.df.select("point_id", col("partial_id").alias("parent_id"))
    edges = materialize(candidate_edges(reps, coords))
    for endpoint_col in ("point_id", "parent_id"):
        edges = replace_by_parent(edges, endpoint_col, rep_to_partial, [])
    tree = LinkedTree.of(
        reps.df.filter("point_id = partial_id"),
        minimum_forest(edges.filter("point_id != parent_id")),
    )

    clusters = materialize(
        cut_tree(tree, k).select(col("point_id").alias("partial_id"), "cluster_id")
    )
    return lookup_join(partial_clusters, clusters, ["partial_id"]).select(
        "point_id", "partial_id", "cluster_id"
    )
