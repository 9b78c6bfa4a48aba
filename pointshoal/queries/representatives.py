"""Queries for representative clustering, from individual steps to the end-to-end job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.jobs.clustering import run_representative_clustering
from pointshoal.jobs.runs import process_runs, read_run_outcomes
from pointshoal.operators import representative_clustering as clustering
from pointshoal.operators import representatives, tuning
from pointshoal.operators.metrics import center_costs
from pointshoal.plans.scratch import scratch_path
from pointshoal.queries.files import export_point_files
from pointshoal.queries.sql_fragments import SQ_DIST, finite_rows_sql
from pointshoal.sources.models import load_model, save_model
from pointshoal.sources.tables import read_finite_rows, read_table, save_table

SETTINGS = clustering.RepresentativeSettings()

INTRA_CLUSTER_DISTANCES = f"""(
    SELECT cluster_id, point_id, p.x, p.y, sqrt(min({SQ_DIST})) AS distance
    FROM {finite_rows_sql("labeled_points")} p JOIN {finite_rows_sql("representatives")} m USING (cluster_id)
    GROUP BY ALL
)"""


def representative_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a sample of the point files, select and shrink representatives, then label and score all points."""
    output_dir = scratch_path(spark, "representative_clustering")
    return run_representative_clustering(
        spark, export_point_files(spark, data_dir), output_dir, strict=False
    )


def representative_clustering_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each submitted run. Queue processing is stopped after the first batch and resumed."""
    requests, lines = (
        read_table(spark, data_dir, name) for name in ("run_requests", "point_lines")
    )
    output_dir = scratch_path(spark, "runs")
    process_runs(requests, lines, output_dir, batch_size=6, max_batches=1)
    process_runs(requests, lines, output_dir)
    return read_run_outcomes(spark, output_dir)


def representative_clustering_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run representative clustering on a sample of the typed point table, and write a label for every point."""
    labeled, _ = clustering.representative_clustering(
        read_finite_rows(spark, data_dir, "points"), SETTINGS
    )
    return save_table(
        labeled.select("point_id", "cluster_id", "sq_dist"),
        scratch_path(spark, "labels"),
    )


def representative_clustering_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run representative clustering on each point set independently, and report each set's clusters."""
    points = read_finite_rows(spark, data_dir, "set_points", "set_id")
    report = clustering.representative_clustering_by_group(points, SETTINGS, ["set_id"])
    return report.withColumnsRenamed(prefix_coords("center", XY))


def seed_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the initial representative of each labeled cluster."""
    return representatives.seed_representatives(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


SEED_REPRESENTATIVES_SQL = f"""
SELECT cluster_id, point_id, x, y FROM {finite_rows_sql("labeled_points", "cluster_id")}
QUALIFY point_id = min(point_id) OVER (PARTITION BY cluster_id)
"""


def select_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five well-scattered points from each labeled cluster."""
    return representatives.select_representatives(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


def shrink_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each labeled cluster's representatives 20% of the way toward their mean."""
    return representatives.shrink_representatives(
        select_representatives(spark, data_dir)
    ).drop("distance")


def shrink_representatives_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the shrunk representatives as a model, reload it, and count the points assigned to each representative."""
    model_path = scratch_path(spark, "representative_model")
    save_model(shrink_representatives(spark, data_dir), model_path)
    points = read_finite_rows(spark, data_dir, "points")
    scored = center_costs(
        points, load_model(spark, model_path), ids=["cluster_id", "rep_rank"]
    )
    return scored.drop("sse").withColumnsRenamed(
        prefix_coords("rep", XY) | {"n": "n_attracted"}
    )


def distance_to_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeled point's distance to the nearest saved representative of its own cluster."""
    labeled, reps = (
        read_finite_rows(spark, data_dir, name, "cluster_id")
        for name in ("labeled_points", "representatives")
    )
    return representatives.distance_to_representatives(labeled, reps).select(
        "point_id", "cluster_id", "distance"
    )


DISTANCE_TO_REPRESENTATIVES_SQL = (
    f"SELECT point_id, cluster_id, distance FROM {INTRA_CLUSTER_DISTANCES}"
)


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point in each cluster that is farthest from the cluster's nearest saved representative."""
    labeled, reps = (
        read_finite_rows(spark, data_dir, name, "cluster_id")
        for name in ("labeled_points", "representatives")
    )
    return representatives.farthest_points(labeled, reps)


FARTHEST_POINTS_SQL = f"""
SELECT * FROM {INTRA_CLUSTER_DISTANCES} QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, point_id) = 1
"""


def representative_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 16 combinations of representative count and shrink factor against held-out labels."""
    labeled = read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    return tuning.sweep_representative_settings(
        labeled, rep_counts=[2, 5, 10, 20], shrink_percents=[10, 20, 40, 70]
    )


def sample_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of representative clustering across five sampling seeds."""
    return tuning.sample_stability(
        read_finite_rows(spark, data_dir, "points"), range(42, 47), SETTINGS
    )


def farthest_first_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 25 centers from all points by farthest-first traversal, and count the points assigned to each."""
    points = read_finite_rows(spark, data_dir, "points")
    centers = representatives.scattered_points(points, 25).withColumnRenamed(
        "rank", "center_rank"
    )
    return center_costs(points, centers, ids=["center_rank"]).drop("sse")
