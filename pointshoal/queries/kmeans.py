"""Queries that fit k-means models and help to choose k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.jobs.clustering import run_comparison, run_cost_curve
from pointshoal.jobs.refinement import refine_centers
from pointshoal.operators import kmeans as fitting
from pointshoal.operators.ensembles import score_models
from pointshoal.operators.points import sample_points
from pointshoal.operators.tuning import best_of_restarts, choose_k
from pointshoal.plans.scratch import materialize, scratch_path
from pointshoal.queries.files import export_point_files
from pointshoal.sources.models import load_model, save_model
from pointshoal.sources.tables import read_finite_rows

K_VALUES = range(2, 11)
POINTS_PER_CENTER = 16
CENTER_COLS = prefix_coords("center", XY)


def kmeans_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=5 on the full point table using k-means|| initialization."""
    points = read_finite_rows(spark, data_dir, "points")
    scored = score_models(points, fitting.kmeans(points, [5]))
    return scored.select(
        "cluster_id", *XY, "n", "sse", "cost", "n_points"
    ).withColumnsRenamed(CENTER_COLS)


def kmeans_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means to convergence on the full point table, initialized from 25 random points with duplicates removed."""
    points = read_finite_rows(spark, data_dir, "points")
    scored = score_models(
        points, fitting.kmeans(points, [25], start="random", seed=42, max_iter=1000)
    )
    return scored.select(
        "cluster_id", *XY, "n", "sse", "cost", "iterations"
    ).withColumnsRenamed(CENTER_COLS)


def kmeans_random_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=5 from five random initializations and flag the best attempt."""
    attempts = best_of_restarts(
        read_finite_rows(spark, data_dir, "points"), k=5, attempts=5
    )
    attempt = (col("model") + 1).alias("attempt")
    report = attempts.select(
        attempt,
        "cluster_id",
        *XY,
        "n",
        "cost",
        "iterations",
        "is_best",
        "n_points",
        "start_ids",
    )
    return report.withColumnsRenamed(CENTER_COLS | {"iterations": "rounds"})


def fit_codebook(points: DataFrame) -> DataFrame:
    """Fit one center per 16 points using three k-means iterations and deterministic initialization."""
    return fitting.kmeans(
        points,
        [points.count() // POINTS_PER_CENTER + 1],
        start="digest",
        seed=42,
        max_iter=3,
    )


def kmeans_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the point table to one weighted center per 16 points. The model size grows with the table."""
    points = read_finite_rows(spark, data_dir, "points")
    model = fit_codebook(points)
    return (
        score_models(points, model)
        .select("cluster_id", *XY, "n", "sse", "cost")
        .withColumnsRenamed(CENTER_COLS)
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with k=25, then reload it and assign each point to a cluster."""
    points = read_finite_rows(spark, data_dir, "points").select("point_id", *XY)
    model_path = scratch_path(spark, "kmeans_model")
    save_model(fitting.kmeans(points, [25]), model_path)
    return fitting.kmeans_predict(points, load_model(spark, model_path))


def kmeans_warm_start_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 checkpointed iterations warm-started from the saved centers, stopping after 10 and then resuming."""
    points, centers = (
        read_finite_rows(spark, data_dir, name) for name in ("points", "centers")
    )
    checkpoint_dir = scratch_path(spark, "refinement")
    refine_centers(points, centers, checkpoint_dir, iterations=10)
    return refine_centers(points, centers, checkpoint_dir, iterations=20)


def kmeans_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deterministic k-means model with k=5 for each point set."""
    models = fitting.kmeans_by_group(
        read_finite_rows(spark, data_dir, "set_points", "set_id"), [5], ["set_id"]
    )
    return models.drop("k").withColumnsRenamed(CENTER_COLS)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost on a 1% sample of the typed point table for each k from 2 to 10."""
    sample = materialize(
        sample_points(read_finite_rows(spark, data_dir, "points"), 0.01).select(
            "point_id", *XY
        )
    )
    return (
        score_models(sample, fitting.kmeans(sample, K_VALUES))
        .select("k", "cost")
        .distinct()
    )


def cost_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost curve job on the point files, fitting k-means on a 1% sample for each k from 2 to 10."""
    return run_cost_curve(
        spark,
        export_point_files(spark, data_dir),
        scratch_path(spark, "cost_curve"),
        strict=False,
    )


def choose_k_and_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the point files: choose k by the elbow method, run both algorithms, and keep the better result."""
    return run_comparison(
        spark,
        export_point_files(spark, data_dir),
        scratch_path(spark, "comparison"),
        strict=False,
    )


def cost_curve_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point set's k-means cost curve for k from 2 to 10."""
    models = fitting.kmeans_by_group(
        read_finite_rows(spark, data_dir, "set_points", "set_id"), K_VALUES, ["set_id"]
    )
    return models.groupBy("set_id", "k").agg(
        count("sse").cast("int").alias("n_centers"), F.sum("sse").alias("cost")
    )


def choose_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for k from 2 to 10 and flag the one with the highest silhouette score."""
    scored = choose_k(read_finite_rows(spark, data_dir, "points"), K_VALUES)
    return scored.select(
        "k", "cluster_id", *XY, "n", "silhouette", "chosen", "n_points"
    ).withColumnsRenamed(CENTER_COLS)
