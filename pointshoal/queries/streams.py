"""Queries that replay a stored table through a streaming job, stopping and restarting the job mid-replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.plans.scratch import scratch_path
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.queries.sql_fragments import (
    PARSED_LINES,
    cluster_assignments_sql,
    centroids_sql,
    finite_rows_sql,
)
from pointshoal.sources.tables import read_finite_rows, read_table
from pointshoal.streaming import files, kmeans, refit, sampling, scoring
from pointshoal.streaming.feed import replay_messages


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 2,
) -> str:
    """Replay the entire stored feed through a streaming query, and return its output directory."""
    output_dir = scratch_path(spark, "stream")
    replay_messages(
        read_table(spark, data_dir, "point_feed"),
        f"{output_dir}/inbox",
        lambda feed: start_query(feed, output_dir),
        num_batches,
    )
    return output_dir


def stream_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest point files as they arrive, and summarize the loaded and quarantined rows per file."""
    output_dir = scratch_path(spark, "stream")
    files.replay_files(
        read_table(spark, data_dir, "point_lines"), f"{output_dir}/inbox", output_dir
    )
    return files.summarize_ingest(spark, output_dir)


STREAM_POINT_FILES_SQL = f"""
SELECT file_name, count(*) - count(reason) AS n_points, count(reason) AS n_bad,
       avg(x) FILTER (reason IS NULL) AS mean_x, avg(y) FILTER (reason IS NULL) AS mean_y
FROM {PARSED_LINES} GROUP BY file_name
"""


def stream_assign_to_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages and assign each to the cluster of its nearest saved representative."""
    model = inline_or_materialize(read_finite_rows(spark, data_dir, "representatives"))
    output_dir = _replay_feed(
        spark, data_dir, lambda feed, path: scoring.start_labeling(feed, model, path)
    )
    return scoring.read_labels(spark, output_dir)


STREAM_ASSIGN_TO_REPRESENTATIVES_SQL = f"""
SELECT message_id, point_id, cluster_id, sq_dist FROM {cluster_assignments_sql(finite_rows_sql("point_feed"), "representatives")}
"""


def stream_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, centroid and sum of squared errors, updated as messages arrive."""
    model = inline_or_materialize(read_finite_rows(spark, data_dir, "representatives"))
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda feed, path: scoring.start_cluster_report(feed, model, path),
    )
    return scoring.read_cluster_report(spark, output_dir)


STREAM_CLUSTER_REPORT_SQL = f"SELECT * FROM {centroids_sql(cluster_assignments_sql(finite_rows_sql('point_feed'), 'representatives'))}"


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved center's daily cost and drift (its distance to the mean of that day's assigned points)."""
    centers = inline_or_materialize(read_finite_rows(spark, data_dir, "centers"))
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda feed, path: scoring.start_daily_cost(feed, centers, path),
    )
    return scoring.read_daily_cost(spark, output_dir)


STREAM_DAILY_COST_SQL = f"""
SELECT observed_at::DATE AS day, cluster_id, count(*) AS n, sum(sq_dist) AS cost,
       sqrt(avg(p.x - m.x) ** 2 + avg(p.y - m.y) ** 2) AS drift
FROM {cluster_assignments_sql(finite_rows_sql("point_feed"), "centers")} p JOIN centers m USING (cluster_id)
WHERE observed_at >= arrived_at - INTERVAL 24 HOURS
GROUP BY ALL
"""


def stream_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deterministic uniform sample of 1,000 messages that can be read at any time."""
    return sampling.read_sample(
        spark, _replay_feed(spark, data_dir, sampling.start_sample)
    )


STREAM_SAMPLE_SQL = f"""
SELECT message_id, (row_number() OVER (ORDER BY md5('42:' || message_id), message_id))::INT AS sample_rank, x, y
FROM {finite_rows_sql("point_feed")}
QUALIFY sample_rank <= 1000
"""


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means from the saved centers, with one update per arrival date, and return the final centers."""
    centers = inline_or_materialize(read_finite_rows(spark, data_dir, "centers"))
    output_dir = _replay_feed(
        spark, data_dir, lambda feed, path: kmeans.start_kmeans(feed, centers, path)
    )
    return kmeans.read_model(spark, centers, output_dir).withColumnsRenamed(
        prefix_coords("center", XY)
    )


def stream_refit_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated message with its cluster and the model version used, refitting the model on drift."""
    model = inline_or_materialize(read_finite_rows(spark, data_dir, "representatives"))
    policy = refit.DriftPolicy()
    output_dir = _replay_feed(
        spark,
        data_dir,
        lambda feed, path: refit.start_refitting(feed, model, path, policy),
        4,
    )
    return refit.read_refit_labels(spark, output_dir)
