"""Queries that index, compare and merge centers, plus the over-cluster-and-merge job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.jobs.clustering import run_overcluster_merge
from pointshoal.jobs.reduction import run_model_merge
from pointshoal.operators import merge_levels, merging, neighbors, relabeling
from pointshoal.operators.metrics import center_costs
from pointshoal.operators.overclustering import overcluster_and_merge
from pointshoal.plans.scratch import materialize, scratch_path
from pointshoal.queries.files import export_point_files
from pointshoal.queries.kmeans import fit_codebook
from pointshoal.queries.sql_fragments import (
    SQ_DIST,
    cluster_assignments_sql,
    finite_rows_sql,
    merged_centers_sql,
)
from pointshoal.sources.models import save_model
from pointshoal.sources.tables import read_finite_rows, read_table, save_table

SET_KEY_COLS = ["set_id"]


def overcluster_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 25 centers to the point files, merge them down to five, and report the scores of both stages."""
    output_dir = scratch_path(spark, "overcluster_merge")
    return run_overcluster_merge(
        spark, export_point_files(spark, data_dir), output_dir, strict=False
    )


def overcluster_merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-cluster and merge deterministically, returning each point's remapped label and nearest merged center."""
    points = read_finite_rows(spark, data_dir, "points")
    labeled = overcluster_and_merge(points, start="digest").label(points)
    return labeled.select(
        "point_id",
        "fine_id",
        "merged_id",
        col("cluster_id").alias("nearest_id"),
        "sq_dist",
    )


def index_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the saved centers, both within each set and across all sets."""
    indexed = merging.index_centers(
        read_finite_rows(spark, data_dir, "set_centers"), by=SET_KEY_COLS
    )
    return indexed.select(*SET_KEY_COLS, "cluster_id", "local_id", "global_id")


INDEX_CENTERS_SQL = f"""
SELECT set_id, cluster_id,
       row_number() OVER (PARTITION BY set_id ORDER BY x, y, cluster_id) - 1 AS local_id,
       row_number() OVER (ORDER BY set_id, x, y, cluster_id) - 1 AS global_id
FROM {finite_rows_sql("set_centers")}
"""


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise distances between the centers of each set."""
    return neighbors.pairwise_distances(
        read_finite_rows(spark, data_dir, "set_centers"), by=SET_KEY_COLS
    )


PAIRWISE_DISTANCES_SQL = f"""
SELECT set_id, p.cluster_id AS left_id, m.cluster_id AS right_id, sqrt({SQ_DIST}) AS distance
FROM {finite_rows_sql("set_centers")} p JOIN {finite_rows_sql("set_centers")} m USING (set_id)
WHERE p.cluster_id < m.cluster_id
"""


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of centers in each set, both including and excluding zero-distance pairs."""
    return neighbors.closest_pairs(
        read_finite_rows(spark, data_dir, "set_centers"), by=SET_KEY_COLS
    )


CLOSEST_PAIR_SQL = f"""
SELECT set_id, skip_zero, left_id, right_id, distance
FROM (SELECT *, unnest([false, true]) AS skip_zero FROM ({PAIRWISE_DISTANCES_SQL}))
WHERE distance > 0 OR NOT skip_zero
QUALIFY row_number() OVER (PARTITION BY set_id, skip_zero ORDER BY distance, left_id, right_id) = 1
"""


def merge_closest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the closest pair of centers in each set and return the remaining centers."""
    merged = merging.merge_centers(
        read_finite_rows(spark, data_dir, "set_centers"), by=SET_KEY_COLS, max_steps=1
    )
    return merged.filter("step IS NULL").select(*SET_KEY_COLS, "cluster_id", *XY)


MERGE_CLOSEST_SQL = f"""
SELECT c.set_id, coalesce(left_id, c.cluster_id) AS cluster_id, avg(x) AS x, avg(y) AS y
FROM {finite_rows_sql("set_centers")} c
LEFT JOIN ({CLOSEST_PAIR_SQL}) pair ON pair.set_id = c.set_id AND right_id = c.cluster_id AND NOT skip_zero
GROUP BY 1, 2
"""


def merge_closest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dendrogram of each set, which can be cut at any k."""
    return merging.merge_history(
        read_finite_rows(spark, data_dir, "set_centers"), by=SET_KEY_COLS
    )


def agglomerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labeled points into five clusters, saving the merged centers and the id mapping."""
    relabeled, centers, mapping = merging.agglomerate(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id"), 5
    )
    output_dir = scratch_path(spark, "agglomerate")
    save_model(centers, f"{output_dir}/centers")
    save_table(mapping.hint("rebalance"), f"{output_dir}/mapping")
    return relabeled.select(
        "point_id", "old_cluster_id", "cluster_id", "center_x", "center_y"
    )


AGGLOMERATE_SQL = f"""
WITH labeled AS {finite_rows_sql("labeled_points", "cluster_id")},
means AS (SELECT cluster_id, avg(x) AS x, avg(y) AS y FROM labeled GROUP BY cluster_id),
carried AS (SELECT *, unnest(members) AS old_cluster_id FROM {merged_centers_sql("means", 5)})
SELECT point_id, old_cluster_id, c.cluster_id, c.x AS center_x, c.y AS center_y
FROM labeled p JOIN carried c ON p.cluster_id = old_cluster_id
"""


def merge_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved centers down to five, skipping zero-distance pairs, and remap the labeled points."""
    centers, labeled = (
        read_finite_rows(spark, data_dir, name)
        for name in ("centers", "labeled_points")
    )
    labels = run_model_merge(centers, labeled, 5, scratch_path(spark, "merged_model"))
    mapping_cols = ("old_cluster_id", "cluster_id", "center_x", "center_y")
    return labels.select(
        "point_id", *mapping_cols, "nearest_id", "sq_dist", "total_sse"
    )


MERGE_SAVED_MODEL_JOB_SQL = f"""
WITH merged AS MATERIALIZED {merged_centers_sql(finite_rows_sql("centers"), 5, skip_zero=True)},
labeled AS (SELECT point_id, cluster_id AS old_cluster_id, x, y FROM {finite_rows_sql("labeled_points")}),
carried AS (SELECT *, unnest(members) AS old_cluster_id FROM merged)
SELECT point_id, old_cluster_id, coalesce(c.cluster_id, old_cluster_id) AS cluster_id, c.x AS center_x, c.y AS center_y,
       scored.cluster_id AS nearest_id, sq_dist, sum(sq_dist) OVER () AS total_sse
FROM {cluster_assignments_sql("labeled", "merged")} scored LEFT JOIN carried c USING (old_cluster_id)
"""


def median_linkage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full median-linkage dendrogram of the point table, starting from singleton clusters."""
    return merging.merge_history(
        read_finite_rows(spark, data_dir, "points").withColumnRenamed(
            "point_id", "cluster_id"
        )
    )


def agglomerate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each set's saved centers down to five, and score the set's points against them."""
    merged = merging.merge_centers(
        read_finite_rows(spark, data_dir, "set_centers"), 5, by=SET_KEY_COLS
    )
    centers = materialize(merging.surviving_centers(merged, by=SET_KEY_COLS))
    scored = center_costs(
        read_finite_rows(spark, data_dir, "set_points", *SET_KEY_COLS),
        centers,
        by=SET_KEY_COLS,
    )
    return scored.withColumnsRenamed(prefix_coords("center", XY))


def merge_level_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and label mismatches at each merge level of the saved centers, to help choose k."""
    return merge_levels.merge_level_costs(
        *(read_finite_rows(spark, data_dir, name) for name in ("points", "centers"))
    )


def codebook_level_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost at each codebook size, from one center per 16 points down to a single center."""
    points = read_finite_rows(spark, data_dir, "points")
    return merge_levels.merge_level_costs(points, fit_codebook(points))


def relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled point's cluster id before and after applying the merge log."""
    labeled = read_table(spark, data_dir, "labeled_points")
    labels = labeled.select(
        "point_id", col("cluster_id").alias("old_cluster_id"), "cluster_id"
    )
    return relabeling.relabel(
        labels,
        relabeling.resolve_merge_log(read_table(spark, data_dir, "cluster_merges")),
    )


RELABEL_SQL = """
WITH RECURSIVE entries AS (
    SELECT row_number() OVER (ORDER BY merge_id) AS step, from_id, to_id FROM cluster_merges
), history(step, first_id, current_id) AS (
    SELECT DISTINCT 0::BIGINT, from_id, from_id FROM entries
    UNION ALL
    SELECT e.step, first_id, if(current_id = from_id, to_id, current_id)
    FROM history h JOIN entries e ON e.step = h.step + 1
)
SELECT point_id, p.cluster_id AS old_cluster_id, coalesce(last_id, p.cluster_id) AS cluster_id
FROM labeled_points p
LEFT JOIN (SELECT first_id, arg_max(current_id, step) AS last_id FROM history GROUP BY 1) ON first_id = p.cluster_id
"""
