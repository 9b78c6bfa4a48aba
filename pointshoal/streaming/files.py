"""Incremental ingestion of point files as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, ceil, col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.draws import fast_uniform_hash
from pointshoal.plans.tasks import double_columns_schema
from pointshoal.sources.text import (
    get_coord_cols,
    parse_lines,
    stream_lines,
    write_lines,
)
from pointshoal.streaming.feed import BYTES_PER_BATCH, append_to_tables, read_sink

INGEST_SCHEMA = (
    "file_name string, {coords}, line_text string, reason string, table string"
)


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    *,
    dims: int = 2,
) -> StreamingQuery:
    """Append each new file's points to the ``points`` table and its malformed lines to ``quarantine``, exactly once.

    Both tables are partitions of one sink, so each file is parsed once and committed to both atomically. All runs and
    readers of the same output must use the same ``dims``.
    """
    is_valid = isnull("reason")
    lines = parse_lines(stream_lines(spark, folder, bytes_per_batch), dims).select(
        "file_name",
        *(when(is_valid, col(name)).alias(name) for name in get_coord_cols(dims)),
        when(~is_valid, col("line_text")).alias("line_text"),
        "reason",
        when(is_valid, "points").otherwise("quarantine").alias("table"),
    )
    return append_to_tables(lines, output, every)


def read_loaded_points(spark: SparkSession, output: str, dims: int = 2) -> DataFrame:
    """Read the ingested points with their ``file_name``."""
    return (
        _read_ingest_sink(spark, output, dims)
        .filter("table = 'points'")
        .select("file_name", *get_coord_cols(dims))
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines with their ``file_name`` and ``reason``."""
    return (
        _read_ingest_sink(spark, output)
        .filter("table = 'quarantine'")
        .select("file_name", "line_text", "reason")
    )


def replay_files(
    lines: DataFrame, folder: str, output: str, deliveries: int = 2
) -> None:
    """Backfill from a DataFrame of lines by writing whole files in batches and running the ingest after each."""
    delivery_bucket = ceil(fast_uniform_hash(0, "file_name") * deliveries)
    for bucket in range(1, deliveries + 1):
        write_lines(lines.filter(delivery_bucket == bucket), folder, append=True)
        start_file_ingest(lines.sparkSession, folder, output).awaitTermination()


def summarize_ingest(spark: SparkSession, output: str, dims: int = 2) -> DataFrame:
    """Return ``n_points``, ``n_bad`` and the mean coordinates for each ingested file."""
    points = read_loaded_points(spark, output, dims)
    quarantine = read_quarantine(spark, output)
    by_file = points.unionByName(quarantine, allowMissingColumns=True).groupBy(
        "file_name"
    )
    means = (avg(name).alias(f"mean_{name}") for name in get_coord_cols(dims))
    return by_file.agg(
        count_if(isnull("reason")).alias("n_points"),
        count("reason").alias("n_bad"),
        *means,
    )


def _read_ingest_sink(spark: SparkSession, output: str, dims: int = 2) -> DataFrame:
    return read_sink(
        spark,
        f"{output}/tables",
        INGEST_SCHEMA.format(coords=double_columns_schema(get_coord_cols(dims))),
    )
