"""Size limits and the size checks used to choose an execution strategy."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointshoal.plans.scratch import known_row_count, materialize

TASK_ROWS_CONF = "spark.pointshoal.taskRows"
BROADCAST_ROWS_CONF = "spark.pointshoal.broadcastRows"
# Inlining larger tables into the query plan slows down planning.
MAX_INLINE_ROWS = 5_000
MIN_TASK_ROWS = 256
TASK_WAVES = 4
WAVE_TASK_ROWS = 25_000
MAX_TASKS = 100_000


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of points from one group that a task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for collecting or broadcasting a model or lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "100000"))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for a compute-heavy stage that Spark would over-coalesce based on byte size.

    Small inputs get up to one task per core. Larger inputs get several per core to balance skewed groups.
    """
    cores = spark.sparkContext.defaultParallelism
    single_wave_tasks = min(cores, math.ceil(num_rows / MIN_TASK_ROWS))
    multi_wave_tasks = min(TASK_WAVES * cores, num_rows // WAVE_TASK_ROWS)
    return min(
        max(1, single_wave_tasks, multi_wave_tasks, num_rows // task_rows(spark)),
        MAX_TASKS,
    )


def group_rows(spark: SparkSession, dims: int) -> int:
    """Return the per-task row limit for neighbor searches, whose cost is superlinear in high dimensions."""
    return max(2, task_rows(spark) if dims <= 3 else task_rows(spark) // 16)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast. Inline and materialized inputs are not scanned."""
    limit = broadcast_rows(df.sparkSession)
    row_count = known_row_count(df)
    return (
        row_count <= limit
        if row_count is not None
        else df.isLocal() or df.select().offset(limit).isEmpty()
    )


def collect_if_small(df: DataFrame, limit: int | None = None) -> pa.Table | None:
    """Collect all rows as an Arrow table, or return None if they exceed ``limit`` (default: the broadcast limit)."""
    limit = broadcast_rows(df.sparkSession) if limit is None else limit
    if (known_row_count(df) or 0) > limit:
        return None
    rows = df.limit(limit + 1).toArrow()
    return rows if len(rows) <= limit else None


def collect_model(df: DataFrame) -> pa.Table:
    """Collect a model that every task needs in full, raising ValueError if it exceeds the broadcast limit."""
    rows = collect_if_small(df)
    if rows is None:
        limit = broadcast_rows(df.sparkSession)
        raise ValueError(
            f"The model has more than {limit} rows, the limit set by {BROADCAST_ROWS_CONF}."
        )
    return rows


def inline_or_materialize(df: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Evaluate a typically small result for reuse: inline it if small, otherwise materialize it to shared storage.

    A large result is computed twice unless ``expected_rows`` indicates that it is too large to inline.
    """
    if df.isLocal():
        return df
    limit = min(MAX_INLINE_ROWS, broadcast_rows(df.sparkSession))
    rows = collect_if_small(df, limit) if (expected_rows or 0) <= limit else None
    return (
        materialize(df)
        if rows is None
        else df.sparkSession.createDataFrame(rows, df.schema)
    )
