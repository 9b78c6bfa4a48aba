"""Queries that evaluate the quality of cluster assignments and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.operators import agreement, maps, metrics, silhouette
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.summaries import weighted_summary
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import materialize
from pointshoal.queries.sql_fragments import (
    SQ_DIST,
    cluster_assignments_sql,
    centroids_sql,
    finite_rows_sql,
)
from pointshoal.sources.tables import read_finite_rows

LABELED = finite_rows_sql("labeled_points", "cluster_id")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid of each labeled cluster."""
    clusters = metrics.cluster_centroids(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )
    return clusters.drop("sse").withColumnsRenamed(prefix_coords("center", XY))


CLUSTER_CENTROIDS_SQL = (
    f"SELECT cluster_id, n, center_x, center_y FROM {centroids_sql(LABELED)}"
)


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled cluster's size, centroid and sum of squared errors (SSE), plus the total SSE."""
    return metrics.cluster_report(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


CLUSTER_REPORT_SQL = (
    f"SELECT *, sum(sse) OVER () AS total_sse FROM {centroids_sql(LABELED)}"
)


def labeled_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total within-cluster sum of squared errors of the labeled points as a single row."""
    return metrics.labeled_sse(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


LABELED_SSE_SQL = f"""
SELECT count(*) AS n_clusters, sum(n)::BIGINT AS n_points, sum(sse) AS total_sse FROM {centroids_sql(LABELED)}
"""


def squared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled point's squared distance to the saved center of its cluster."""
    labeled, centers = (
        read_finite_rows(spark, data_dir, name)
        for name in ("labeled_points", "centers")
    )
    return metrics.squared_errors(labeled, centers).select(
        "point_id", "cluster_id", "sq_dist"
    )


SQUARED_ERRORS_SQL = f"""
SELECT point_id, cluster_id, {SQ_DIST} AS sq_dist FROM {LABELED} p JOIN {finite_rows_sql("centers")} m USING (cluster_id)
"""


def nearest_center_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of each point set against its own saved centers."""
    points, centers = (
        read_finite_rows(spark, data_dir, name, "set_id")
        for name in ("set_points", "set_centers")
    )
    return metrics.nearest_center_cost(points, centers, by=["set_id"])


NEAREST_CENTER_COST_SQL = f"""
SELECT set_id, count(*) AS n_points, max(n_centers) AS n_centers, sum(sq_dist) AS cost
FROM (
    SELECT set_id, count(m.x) AS n_centers, min({SQ_DIST}) AS sq_dist
    FROM {finite_rows_sql("set_points", "set_id")} p LEFT JOIN {finite_rows_sql("set_centers")} m USING (set_id)
    GROUP BY set_id, point_id
)
GROUP BY set_id
"""


def compare_labelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table and adjusted Rand index of the saved center and representative models."""
    points = read_finite_rows(spark, data_dir, "points")
    for table_name, label_col in (
        ("centers", "center_cluster"),
        ("representatives", "rep_cluster"),
    ):
        model = read_finite_rows(spark, data_dir, table_name).withColumnRenamed(
            "cluster_id", label_col
        )
        points = nearest_join(points, model, [label_col]).drop("sq_dist")
    return agreement.compare_labelings(points, "center_cluster", "rep_cluster")


COMPARE_LABELINGS_SQL = f"""
WITH cells AS (
    SELECT c.cluster_id AS center_cluster, r.cluster_id AS rep_cluster, count(*) AS n
    FROM {cluster_assignments_sql(finite_rows_sql("points"), "centers")} c
    JOIN {cluster_assignments_sql(finite_rows_sql("points"), "representatives")} r USING (point_id)
    GROUP BY ALL
), pairs AS (
    SELECT sum(n * (n - 1)) / 2 AS s, sum(n * (in_center - 1)) / 2 AS a, sum(n * (in_rep - 1)) / 2 AS b,
           a * b / nullif(sum(n) * (sum(n) - 1) / 2, 0) AS e
    FROM (
        SELECT n, sum(n) OVER (PARTITION BY center_cluster) AS in_center,
               sum(n) OVER (PARTITION BY rep_cluster) AS in_rep
        FROM cells
    )
)
SELECT *, (SELECT coalesce((s - e) / nullif((a + b) / 2 - e, 0), 1) FROM pairs) AS adjusted_rand FROM cells
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points more than three root-mean-square distances from the centroid of their assigned cluster."""
    labeled = nearest_join(
        read_finite_rows(spark, data_dir, "points"),
        read_finite_rows(spark, data_dir, "representatives"),
    )
    return metrics.cluster_outliers(labeled).select(
        "point_id", "cluster_id", "sq_dist", "mean_sq_dist"
    )


CLUSTER_OUTLIERS_SQL = f"""
WITH labeled AS {cluster_assignments_sql(finite_rows_sql("points"), "representatives")}
SELECT * FROM (
    SELECT point_id, cluster_id, (x - center_x) ** 2 + (y - center_y) ** 2 AS sq_dist, sse / n AS mean_sq_dist
    FROM labeled JOIN {centroids_sql("labeled")} USING (cluster_id)
)
WHERE sq_dist > 9 * mean_sq_dist AND mean_sq_dist > 0
"""


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeled cluster's exact silhouette score using squared Euclidean distance."""
    return silhouette.silhouette_by_cluster(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


SILHOUETTE_BY_CLUSTER_SQL = f"""
WITH clusters AS (SELECT cluster_id, n, center_x AS x, center_y AS y, sse FROM {centroids_sql(LABELED)}),
distances AS (
    SELECT cluster_id,
           (SELECT (m.n * ({SQ_DIST}) + m.sse) / nullif(m.n - 1, 0)
            FROM clusters m WHERE m.cluster_id = p.cluster_id) AS a,
           (SELECT min({SQ_DIST} + m.sse / m.n) FROM clusters m WHERE m.cluster_id != p.cluster_id) AS b
    FROM {LABELED} p
), scores AS (
    SELECT cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score FROM distances
)
SELECT cluster_id, count(*) AS n, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY cluster_id
"""


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labeled cluster's standard silhouette score using Euclidean distance."""
    return silhouette.approximate_silhouette(
        read_finite_rows(spark, data_dir, "labeled_points", "cluster_id")
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of the distances to each cluster's saved center."""
    labeled = nearest_join(
        read_finite_rows(spark, data_dir, "points"),
        read_finite_rows(spark, data_dir, "centers"),
    )
    return metrics.distance_quantiles(labeled)


def approx_weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of at most 5,000 weighted points that approximates the k-means cost of the full table."""
    summary = materialize(
        weighted_summary(read_finite_rows(spark, data_dir, "points"), 5000)
    )
    return with_row_number(summary, XY, "summary_id").select(
        "summary_id", *XY, "weight"
    )


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin labeled points into grids of up to 1,024 x 1,024 cells, with each cell's count, dominant cluster and purity."""
    return maps.cluster_map(read_finite_rows(spark, data_dir, "labeled_points"))


CLUSTER_MAP_SQL = f"""
WITH frame AS (
    SELECT min(x) AS min_x, min(y) AS min_y, coalesce(nullif(greatest(max(x) - min(x), max(y) - min(y)), 0), 1) AS side
    FROM {finite_rows_sql("labeled_points")}
), counts AS (
    SELECT zoom::INT AS zoom, min_x, min_y, side / 2 ** zoom AS cell_size, cluster_id AS label,
           least(floor((x - min_x) / cell_size), 2 ** zoom - 1)::INT AS cell_x,
           least(floor((y - min_y) / cell_size), 2 ** zoom - 1)::INT AS cell_y, count(*) AS members
    FROM {finite_rows_sql("labeled_points")}, frame, range(11) AS zooms(zoom) GROUP BY ALL
)
SELECT zoom, cell_x, cell_y, sum(members)::BIGINT AS n, count(label) AS n_clusters,
       first(label ORDER BY members DESC, label) FILTER (label IS NOT NULL) AS cluster_id,
       max(members) FILTER (label IS NOT NULL) / sum(members) AS purity, min_x, min_y, cell_size
FROM counts GROUP BY ALL
"""
