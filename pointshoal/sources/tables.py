"""Parquet I/O for input tables, stored as ``<data_dir>/<name>.parquet``, and for result tables."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import XY
from pointshoal.operators.points import filter_finite_points, vector_coords

SCHEMAS = {
    "point_lines": "file_name string, line_no long, line_text string",
    "points": "point_id long, source_id long, x double, y double",
    "point_feed": (
        "message_id long, point_id long, x double, y double, observed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "labeled_points": "point_id long, cluster_id long, x double, y double",
    "set_points": "point_id long, set_id long, x double, y double, k int",
    "set_centers": "set_id long, cluster_id long, x double, y double",
    "feature_vectors": "vector_id long, features array<float>, hand_label int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "centers": "cluster_id long, x double, y double",
    "representatives": "cluster_id long, rep_rank long, x double, y double",
    "cluster_merges": "merge_id long, from_id long, to_id long",
    "run_requests": "run_id long, n_reps int, k int, fraction double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_finite_rows(
    spark: SparkSession, data_dir: str, table_name: str, *required_cols: str
) -> DataFrame:
    """Read a table, keeping rows with finite ``x`` and ``y`` and no nulls in ``required_cols``."""
    df = filter_finite_points(read_table(spark, data_dir, table_name))
    return df.dropna(subset=required_cols) if required_cols else df


def read_point_table(
    spark: SparkSession, path: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a Parquet table's finite points and coordinate columns: ``x`` and ``y`` if present, else ``v0`` onward."""
    df = spark.read.parquet(path)
    columns = set(df.columns)
    vector_cols = tuple(
        itertools.takewhile(lambda name: name in columns, vector_coords(len(columns)))
    )
    if not (coords := XY if columns.issuperset(XY) else vector_cols):
        raise ValueError(
            f"The table at {path} holds no points: it has neither x and y nor v0."
        )
    return filter_finite_points(df, coords), coords


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
