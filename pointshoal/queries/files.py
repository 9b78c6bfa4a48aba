"""Queries on raw point files, stored in the ``point_lines`` table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.jobs import ingest
from pointshoal.jobs.scoring import score_files
from pointshoal.plans.scratch import scratch_path
from pointshoal.queries.sql_fragments import (
    VALID_LINE_POINTS,
    PARSED_LINES,
    cluster_assignments_sql,
)
from pointshoal.sources import text
from pointshoal.sources.tables import read_finite_rows, read_table

PARTS_PER_CORE = 16
MIN_PART_LINES = 1 << 14


def export_point_files(spark: SparkSession, data_dir: str) -> str:
    """Export the stored lines as text part files sized to keep all cores busy, and return the output directory."""
    lines = read_table(spark, data_dir, "point_lines")
    output_dir = scratch_path(spark, "point_files")
    target_part_lines = lines.count() // (
        PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    text.write_lines(
        lines,
        output_dir,
        part_lines=min(max(target_part_lines, MIN_PART_LINES), text.LINES_PER_PART),
    )
    return output_dir


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points from all text files, dropping invalid lines."""
    return text.read_points(spark, export_point_files(spark, data_dir), strict=False)


READ_POINTS_SQL = f"SELECT file_name, x, y FROM {VALID_LINE_POINTS}"


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file passes strict validation, along with its first invalid line, if any."""
    return ingest.validate_files(read_table(spark, data_dir, "point_lines"))


VALIDATE_POINT_FILES_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, count(reason) = 0 AS passes,
       min(x) FILTER (reason IS NULL) AS min_x, max(x) FILTER (reason IS NULL) AS max_x,
       min(y) FILTER (reason IS NULL) AS min_y, max(y) FILTER (reason IS NULL) AS max_y
FROM {PARSED_LINES} GROUP BY file_name
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned files, quarantine the invalid lines, and return those with their location and rejection reason."""
    output_dir = scratch_path(spark, "cleaned")
    return ingest.quarantine_invalid_lines(
        read_table(spark, data_dir, "point_lines"),
        f"{output_dir}/files",
        f"{output_dir}/quarantine",
    )


QUARANTINE_BAD_LINES_SQL = f"SELECT file_name, line_no, line_text, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"


def load_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a typed table with stable, consecutive IDs. The load is idempotent, so the rerun is a no-op."""
    lines = read_table(spark, data_dir, "point_lines")
    table_path = scratch_path(spark, "point_table")
    ingest.load_points(lines, table_path)
    return ingest.load_points(lines, table_path)


LOAD_POINT_TABLE_SQL = f"SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS point_id, * FROM {VALID_LINE_POINTS}"


def score_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label points using the saved representatives, write them by cluster, and return each file's cluster distribution."""
    input_dir = export_point_files(spark, data_dir)
    model = read_finite_rows(spark, data_dir, "representatives")
    return score_files(
        spark, input_dir, model, scratch_path(spark, "scored_files"), strict=False
    )


SCORE_POINT_FILES_SQL = f"""
SELECT file_name, cluster_id, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share, sum(sq_dist) AS cost
FROM {cluster_assignments_sql(VALID_LINE_POINTS, "representatives")} GROUP BY file_name, cluster_id
"""
