"""Blocked self-join of a model's clusters, for reports that have one row per pair of clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pointshoal.plans.groups import SIZE_COL, Groups
from pointshoal.plans.sizing import task_count


def cluster_pairs(
    clusters: DataFrame, by: Sequence[str] = (), block_rows: int = 512
) -> DataFrame:
    """Return each unordered pair of a group's clusters once, as the structs ``left`` and ``right``, lower id first.

    Each group is hashed into blocks of about ``block_rows`` rows, and every pair of blocks gets its own
    join key, so the pairs of a large group are generated by many tasks.
    """
    groups = Groups(clusters, by)
    num_blocks = greatest(ceil(col(SIZE_COL) / block_rows), lit(1))
    replicated = groups.with_sizes().select(
        *by,
        struct(*(name for name in clusters.columns if name not in by)).alias("cluster"),
        pmod(xxhash64("cluster_id"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    join_keys = [*by, "_left_block", "_right_block"]
    num_partitions = task_count(
        clusters.sparkSession, groups.rows + 1024 * (groups.largest // block_rows) ** 2
    )
    left = replicated.toDF(*by, "left", "_left_block", "_right_block").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF(*by, "right", "_right_block", "_left_block").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right, join_keys)
        .filter("left.cluster_id < right.cluster_id")
        .select(*by, "left", "right")
    )
