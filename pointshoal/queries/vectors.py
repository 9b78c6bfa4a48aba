"""Queries on high-dimensional data: ``feature_vectors`` (16 dimensions) and ``embeddings`` (64 dimensions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sqrt

from pointshoal.jobs.reduction import run_projection
from pointshoal.operators import points as preparation
from pointshoal.operators.approximate_nearest import approximate_nearest_join
from pointshoal.operators.approximate_tree import approximate_spanning_tree
from pointshoal.operators.ensembles import score_models
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.linkage import single_linkage
from pointshoal.operators.metrics import cluster_centroids, vector_cluster_report
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.overclustering import overcluster_and_merge
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    representative_clustering,
)
from pointshoal.plans.scratch import scratch_path
from pointshoal.sources.tables import read_table
from pointshoal.sources.text import write_vector_lines

DIMS = 16
EMBEDDING_DIMS = 64
COORD_COLS = preparation.vector_coords(DIMS)


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = preparation.vectors_to_columns(
        read_table(spark, data_dir, "feature_vectors"), "features", DIMS
    )
    return vectors.withColumnRenamed("vector_id", "point_id")


def _select_with_vector_id(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(col("point_id").alias("vector_id"), *columns)


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's validation status, with valid vectors cast to doubles."""
    validated = preparation.validate_vectors(
        read_table(spark, data_dir, "feature_vectors"), "features", DIMS
    )
    return validated.select("vector_id", "status", "n_dims", "features")


VALIDATE_VECTORS_SQL = f"""
SELECT vector_id,
       CASE WHEN features IS NULL THEN 'missing'
            WHEN len(features) != {DIMS} THEN 'wrong_length'
            WHEN len(list_filter(features, lambda v: isfinite(v))) != {DIMS} THEN 'bad_value'
            ELSE 'ok' END AS status,
       len(features)::INT AS n_dims, CASE WHEN status = 'ok' THEN features::DOUBLE[] END AS features
FROM feature_vectors
"""


def embedding_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-dimension centroid, size and sum of squared errors for each embedding label."""
    labeled = read_table(spark, data_dir, "embeddings").dropna(subset=["label"])
    return vector_cluster_report(
        preparation.filter_valid_vectors(labeled, "embedding", EMBEDDING_DIMS),
        "label",
        "embedding",
    )


EMBEDDING_CLUSTER_REPORT_SQL = f"""
WITH entries AS (
    SELECT label, generate_subscripts(embedding, 1)::INT - 1 AS dim, unnest(embedding)::DOUBLE AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = {EMBEDDING_DIMS}
      AND len(list_filter(embedding, lambda e: isfinite(e))) = {EMBEDDING_DIMS}
)
SELECT label, dim, avg(v) AS center, count(*) AS n,
       sum(count(*) * var_pop(v)) OVER (PARTITION BY label) AS sse, sum(count(*) * var_pop(v)) OVER () AS total_sse
FROM entries GROUP BY label, dim
"""


def project_vector_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project vector text files onto their top two principal components as point files, dropping malformed lines."""
    input_dir = scratch_path(spark, "vector_files")
    write_vector_lines(
        read_table(spark, data_dir, "feature_vectors"),
        "vector_id",
        "features",
        input_dir,
    )
    return run_projection(
        spark, input_dir, scratch_path(spark, "projection"), DIMS, strict=False
    )


def vector_single_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all vectors into five clusters using exact single linkage."""
    return _select_with_vector_id(
        single_linkage(_read_vectors(spark, data_dir), 5, COORD_COLS), "cluster_id"
    )


def vector_representative_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run representative clustering on a 2% sample, and label every vector."""
    settings = RepresentativeSettings(fraction=0.02)
    labeled, _ = representative_clustering(
        _read_vectors(spark, data_dir), settings, COORD_COLS
    )
    return _select_with_vector_id(labeled, "cluster_id", "sq_dist")


def vector_overcluster_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 25 centers, merge them down to five, and label every vector."""
    vectors = _read_vectors(spark, data_dir)
    labeled = overcluster_and_merge(vectors, 5, COORD_COLS, start="digest").label(
        vectors
    )
    return _select_with_vector_id(labeled, "fine_id", "cluster_id", "sq_dist")


def vector_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all vectors for each k from 2 to 10, and return the centers and costs."""
    vectors = _read_vectors(spark, data_dir)
    scored = score_models(
        vectors, kmeans(vectors, range(2, 11), COORD_COLS), COORD_COLS
    )
    report = scored.select(
        "k", "cluster_id", array(*COORD_COLS).alias("center"), "n", "cost", "n_points"
    )
    return report.withColumnRenamed("n_points", "n_vectors")


def vector_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vector by the nearest centroid of a hand-labeled class, and flag mismatches with its hand label."""
    vectors = _read_vectors(spark, data_dir)
    centroids = cluster_centroids(
        vectors.dropna(subset=["hand_label"]), COORD_COLS, ["hand_label"]
    )
    labeled = nearest_join(
        vectors,
        centroids.withColumnRenamed("hand_label", "predicted"),
        ["predicted"],
        coords=COORD_COLS,
    )
    flagged = labeled.withColumn("agrees", col("predicted") == col("hand_label"))
    return _select_with_vector_id(flagged, "predicted", "sq_dist", "agrees")


VECTOR_NEAREST_CENTROID_SQL = f"""
WITH entries AS (
    SELECT vector_id, hand_label, generate_subscripts(features, 1) AS dim, unnest(features)::DOUBLE AS v
    FROM feature_vectors
    WHERE len(features) = {DIMS} AND len(list_filter(features, lambda e: isfinite(e))) = {DIMS}
), classes AS (
    SELECT hand_label AS predicted, dim, avg(v) AS mean FROM entries WHERE hand_label IS NOT NULL GROUP BY ALL
)
SELECT vector_id, predicted, sum((v - mean) ** 2) AS sq_dist, predicted = hand_label AS agrees
FROM entries JOIN classes USING (dim)
GROUP BY vector_id, hand_label, predicted
QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY sq_dist, predicted) = 1
"""


def approx_vector_nearest_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabeled vector by its approximate nearest labeled neighbor.

    With high probability, the match is at most 10% farther away than the exact nearest neighbor.
    """
    vectors = _read_vectors(spark, data_dir)
    column_mapping = {"point_id": "neighbor_id", "hand_label": "predicted"}
    labeled = vectors.filter("hand_label IS NOT NULL").withColumnsRenamed(
        column_mapping
    )
    unlabeled = vectors.filter("hand_label IS NULL").drop("hand_label")
    matched = approximate_nearest_join(
        unlabeled, labeled, list(column_mapping.values()), COORD_COLS
    )
    return _select_with_vector_id(
        matched.withColumn("distance", sqrt("sq_dist")),
        "neighbor_id",
        "predicted",
        "distance",
    )


def approx_vector_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate minimum spanning tree of all vectors, for tables too large for the exact algorithm."""
    return approximate_spanning_tree(_read_vectors(spark, data_dir), COORD_COLS)
