"""Queries that prepare the typed point table and label it with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointshoal.functions.draws import is_sampled
from pointshoal.functions.geometry import XY
from pointshoal.jobs.scoring import (
    create_labeled_table,
    upsert_positions,
    read_labeled_table,
)
from pointshoal.operators import points as preparation
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.scratch import scratch_path
from pointshoal.queries.sql_fragments import (
    SQ_DIST,
    cluster_assignments_sql,
    finite_rows_sql,
)
from pointshoal.sources.tables import read_finite_rows, read_table
from pointshoal.streaming.feed import split_by_arrival


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid point's coordinates into an unscaled feature vector."""
    return preparation.assemble_features(read_table(spark, data_dir, "points"), XY)


ASSEMBLE_FEATURES_SQL = (
    f"SELECT point_id, source_id, [x, y] AS features FROM {finite_rows_sql('points')}"
)


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample, flagging the rows that are also in the nested 0.2% sample."""
    sample = preparation.sample_points(
        read_finite_rows(spark, data_dir, "points"), 0.01, seed=42
    )
    return sample.select(
        "point_id",
        *XY,
        is_sampled(col("point_id"), 0.002, seed=42).alias("in_small_sample"),
    )


SAMPLE_POINTS_SQL = f"""
SELECT point_id, x, y, draw < 0.002 AS in_small_sample
FROM (SELECT *, ('0x' || md5('42:' || point_id)[:8])::BIGINT / 2 ** 32 AS draw FROM {finite_rows_sql("points")})
WHERE draw < 0.01
"""


def assign_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest saved center."""
    labeled = nearest_join(
        read_finite_rows(spark, data_dir, "points"),
        read_finite_rows(spark, data_dir, "centers"),
    )
    return labeled.select("point_id", "cluster_id", "sq_dist")


ASSIGN_TO_CENTERS_SQL = f"SELECT point_id, cluster_id, sq_dist FROM {cluster_assignments_sql(finite_rows_sql('points'), 'centers')}"


def assign_to_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the cluster of its nearest saved representative."""
    labeled = nearest_join(
        read_finite_rows(spark, data_dir, "points"),
        read_finite_rows(spark, data_dir, "representatives"),
    )
    return labeled.select("point_id", "cluster_id", "sq_dist")


ASSIGN_TO_REPRESENTATIVES_SQL = f"""
SELECT point_id, cluster_id, sq_dist FROM {cluster_assignments_sql(finite_rows_sql("points"), "representatives")}
"""


def label_by_nearest_labeled_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the cluster of its nearest labeled point (1-nearest-neighbor classification)."""
    labeled = read_finite_rows(
        spark, data_dir, "labeled_points", "cluster_id"
    ).withColumnRenamed("point_id", "neighbor_id")
    points = read_finite_rows(spark, data_dir, "points").select("point_id", *XY)
    matched = nearest_join(
        points, labeled, ["cluster_id", "neighbor_id"], key=["point_id"]
    )
    return matched.select("point_id", "neighbor_id", "cluster_id", "sq_dist")


LABEL_BY_NEAREST_LABELED_POINT_SQL = f"""
SELECT point_id, best.neighbor_id, best.cluster_id, best.sq_dist
FROM (
    SELECT point_id, (
        SELECT min({{'sq_dist': {SQ_DIST}, 'cluster_id': m.cluster_id, 'neighbor_id': m.point_id}})
        FROM {finite_rows_sql("labeled_points", "cluster_id")} m
    ) AS best
    FROM {finite_rows_sql("points")} p
)
WHERE best IS NOT NULL
"""


def upsert_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the labeled table, upsert the feed's new and updated points in two loads, and return the result.

    The last load is submitted twice; the upsert is idempotent, so the retry is a no-op.
    """
    model = read_finite_rows(spark, data_dir, "representatives")
    table_path = scratch_path(spark, "labeled_table")
    create_labeled_table(read_finite_rows(spark, data_dir, "points"), model, table_path)
    loads = list(
        enumerate(
            split_by_arrival(read_table(spark, data_dir, "point_feed"), 2), start=1
        )
    )
    for load_id, messages in [*loads, loads[-1]]:
        upsert_positions(messages, model, table_path, load_id)
    return read_labeled_table(spark, table_path)


UPSERT_POINT_LABELS_SQL = f"""
WITH latest AS (
    SELECT * FROM {finite_rows_sql("point_feed", "point_id")}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY observed_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT point_id, coalesce(fed.x, stored.x) AS x, coalesce(fed.y, stored.y) AS y,
       coalesce(fed.cluster_id, stored.cluster_id) AS cluster_id, stored.cluster_id AS old_cluster_id,
       CASE WHEN stored.x IS NULL THEN 'inserted' WHEN fed.x IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM {cluster_assignments_sql(finite_rows_sql("points"), "representatives")} AS "stored"
FULL JOIN {cluster_assignments_sql("latest", "representatives")} AS fed USING (point_id)
"""
