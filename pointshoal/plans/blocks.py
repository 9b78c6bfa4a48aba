"""Points cached as binary blocks, for iterative algorithms that scan them many times.

A block loads into NumPy with a single memory copy, whereas rows would be converted again on every pass. The
cache keeps its lineage, so Spark can recompute the blocks if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from pointshoal.plans.tasks import Columns, to_coordinate_array, apply_per_chunk, values

BLOCK_COORDINATES = 1 << 16


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of blocks with the group keys and the binary columns ``points`` and, optionally, ``ids``."""

    df: DataFrame
    coords: Sequence[str]
    points: int


@contextmanager
def cached_blocks(
    points: DataFrame,
    coords: Sequence[str],
    by: Sequence[str] = (),
    ids: str | None = None,
) -> Iterator[Blocks]:
    """Pack and cache the points for the duration of a ``with`` statement. ``ids`` names an integer column."""

    def pack_block(chunk: pa.Table) -> Columns:
        packed_ids = values(chunk, ids).astype(np.int64).tobytes() if ids else None
        return {
            "size": [len(chunk)],
            "points": [to_coordinate_array(chunk, coords).tobytes()],
            "ids": [packed_ids],
        }

    projected = points.select(*by, *coords, *filter(None, [ids]))
    block_rows = max(1, BLOCK_COORDINATES // len(coords))
    cached_dfs = [
        apply_per_chunk(
            projected,
            by,
            pack_block,
            "size long, points binary, ids binary",
            block_rows,
        ).persist()
    ]
    try:
        partition_stats = (
            cached_dfs[0]
            .groupBy(spark_partition_id())
            .agg(count("size"), F.sum("size"))
            .collect()
        )
        usable_cores = min(
            points.sparkSession.sparkContext.defaultParallelism,
            sum(row[1] for row in partition_stats),
        )
        if 2 * len(partition_stats) <= usable_cores > 0:
            cached_dfs.append(cached_dfs[0].repartition(usable_cores).persist())
        yield Blocks(
            cached_dfs[-1], tuple(coords), sum(row[2] for row in partition_stats)
        )
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def unpack_points(blocks: pa.Table, dims: int) -> np.ndarray:
    """Deserialize the blocks' points into one array of shape ``(dims, n)``."""
    arrays = [
        np.frombuffer(block.as_buffer()).reshape(dims, -1) for block in blocks["points"]
    ]
    return np.concatenate([np.empty((dims, 0)), *arrays], axis=1)


def unpack_ids(blocks: pa.Table) -> np.ndarray:
    """Deserialize the blocks' point ids into one array."""
    return np.concatenate(
        [np.frombuffer(block.as_buffer(), dtype=np.int64) for block in blocks["ids"]]
    )
