"""Queries for single-linkage clustering and linkage distances between points and clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, sqrt, when

from pointshoal.operators import linkage, neighbors, two_stage
from pointshoal.operators.dendrogram import linkage_history
from pointshoal.operators.density import density_clusters
from pointshoal.operators.spanning_tree import spanning_tree
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import known_row_count, materialize
from pointshoal.queries.sql_fragments import SQ_DIST, finite_rows_sql
from pointshoal.sources.tables import read_finite_rows

DEFAULT_K = 5


def single_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the full point table into five clusters using exact single linkage."""
    return linkage.single_linkage(
        read_finite_rows(spark, data_dir, "points"), DEFAULT_K
    ).select("point_id", "cluster_id")


def single_linkage_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run single linkage on each point set, using its last valid k by point ID, or ``DEFAULT_K`` if it has none."""
    points = read_finite_rows(spark, data_dir, "set_points", "set_id")
    last_valid_k = max_by("k", when(col("k") >= 1, col("point_id")))
    k_by_set = materialize(
        points.groupBy("set_id").agg(coalesce(last_valid_k, lit(DEFAULT_K)).alias("k"))
    )
    clustered = linkage.single_linkage(
        lookup_join(points.drop("k"), k_by_set, ["set_id"]), "k", by=["set_id"]
    )
    return clustered.select("point_id", "set_id", "cluster_id")


def spanning_tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point table's minimum spanning tree, which can be cut into single-linkage clusters for any k."""
    return spanning_tree(read_finite_rows(spark, data_dir, "points"))


def single_linkage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster sizes and the minimum inter-cluster distance for each k from 2 to 10."""
    return linkage.single_linkage_levels(
        read_finite_rows(spark, data_dir, "points"), max_k=10
    )


def single_linkage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dendrogram: the two clusters merged at each step, their sizes and their closest pair of points."""
    return linkage_history(read_finite_rows(spark, data_dir, "points"))


def single_linkage_min_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five single-linkage clusters with at least 1% of the points each, so outliers do not count toward k."""
    points = read_finite_rows(spark, data_dir, "points")
    history = linkage_history(points)
    return linkage.cut_history(
        points,
        history,
        DEFAULT_K,
        min_size=math.ceil((known_row_count(history) + 1) / 100),
    )


def single_linkage_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run single linkage with a distance threshold of 1, for when the number of clusters is unknown."""
    return linkage.single_linkage_by_distance(
        read_finite_rows(spark, data_dir, "points"), max_step=1.0
    )


def density_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of any shape, requiring 10 points within a radius of 3. Outliers are marked as noise."""
    return density_clusters(
        read_finite_rows(spark, data_dir, "points"), radius=3.0, min_points=10
    )


def two_stage_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each source independently, then merge the partial clusters into five."""
    return two_stage.two_stage_linkage(
        read_finite_rows(spark, data_dir, "points"), "source_id", DEFAULT_K
    )


def cluster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum distance and the closest pair of points for each pair of labeled clusters."""
    return neighbors.cluster_gaps(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


CLUSTER_GAPS_SQL = f"""
SELECT left_id, right_id, best.left_point_id, best.right_point_id, sqrt(best.sq_dist) AS distance
FROM (
    SELECT p.cluster_id AS left_id, m.cluster_id AS right_id,
           min({{'sq_dist': {SQ_DIST}, 'left_point_id': p.point_id, 'right_point_id': m.point_id}}) AS best
    FROM {finite_rows_sql("labeled_points")} p JOIN {finite_rows_sql("labeled_points")} m ON p.cluster_id < m.cluster_id
    GROUP BY ALL
)
"""


def nearest_neighbor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest neighbor and its distance, to help detect outliers that distort single linkage."""
    nearest = neighbors.nearest_neighbors(read_finite_rows(spark, data_dir, "points"))
    return nearest.select("point_id", "neighbor_id", sqrt("sq_dist").alias("distance"))


NEAREST_NEIGHBOR_DISTANCES_SQL = f"""
SELECT point_id, best.neighbor_id, sqrt(best.sq_dist) AS distance
FROM (
    SELECT point_id, (
        SELECT min({{'sq_dist': {SQ_DIST}, 'neighbor_id': m.point_id}})
        FROM {finite_rows_sql("points")} m WHERE m.point_id != p.point_id
    ) AS best
    FROM {finite_rows_sql("points")} p
)
"""
