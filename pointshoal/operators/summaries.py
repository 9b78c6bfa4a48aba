"""Summarize a point table as a few thousand weighted means that represent all points, including outliers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pointshoal.functions.geometry import XY
from pointshoal.kernels.arrays import sums_per_key
from pointshoal.kernels.centers import group_means
from pointshoal.plans.groups import Groups, union_all
from pointshoal.plans.sizing import task_rows
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_chunk,
    apply_per_group,
    values,
)

# Partial summaries use a higher resolution than the final one, so they introduce little additional error.
PARTIAL_DETAIL = 2
MIN_REDUCTION = 4


def weighted_summary(
    points: DataFrame,
    size: int,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    *,
    power: int = 2,
) -> DataFrame:
    """Reduce each group to at most ``size`` distinct means, each with its point count as ``weight``.

    Splitting favors the cells with the largest sum of distances to their mean, each raised to ``power``. With
    ``power=2`` that sum is exactly the error in the k-means cost, so a small, distant cluster that sampling
    would miss gets its own cell. Each partition is summarized locally, and only summaries are shuffled.
    """
    schema = f"{double_columns_schema(coords)}, weight long"
    chunk_rows = max(
        task_rows(points.sparkSession), MIN_REDUCTION * PARTIAL_DETAIL * size
    )
    pending = points.select(*by, *coords, lit(1).alias("weight"))
    summaries = []
    while True:
        partial_summary = apply_per_chunk(
            pending,
            by,
            lambda chunk: _split_cells(chunk, coords, PARTIAL_DETAIL * size, power),
            schema,
            chunk_rows,
        )
        small_groups, large_groups = Groups.materialized(partial_summary, by).split(
            chunk_rows
        )
        if small_groups is not None:
            summaries.append(
                apply_per_group(
                    small_groups,
                    by,
                    lambda rows: _split_cells(rows, coords, size, power),
                    schema,
                )
            )
        if large_groups is None:
            return (
                union_all(summaries)
                .groupBy(*by, *coords)
                .agg(F.sum("weight").alias("weight"))
            )
        pending = large_groups.df.repartitionByRange(
            max(1, large_groups.rows // chunk_rows), *by, *coords
        )


def _split_cells(
    rows: pa.Table, coords: Sequence[str], size: int, power: int
) -> Columns:
    """Split high-error cells at their mean along the axis of greatest spread until there are ``size`` or none can be split."""
    points = to_coordinate_array(rows, coords)
    weights = values(rows, "weight").astype(np.float64)
    cell_ids = np.zeros(len(rows), dtype=np.int64)
    row_idx = np.arange(len(rows))
    n_cells = 0
    while True:
        cell_weights, means, offsets = group_means(points, cell_ids, weights)
        if len(cell_weights) in (n_cells, size):
            return dict(zip(coords, means)) | {"weight": cell_weights.astype(np.int64)}
        n_cells = len(cell_weights)
        spread = sums_per_key(cell_ids, weights * np.abs(offsets) ** power, n_cells)
        error = spread.sum(axis=0)
        should_split = np.zeros(n_cells, dtype=bool)
        should_split[np.argsort(-error, kind="stable")[: size - n_cells]] = True
        should_split &= error >= min(error.mean(), error.max()) / 2
        child_ids = 2 * cell_ids + (
            should_split[cell_ids]
            & (offsets[spread.argmax(axis=0)[cell_ids], row_idx] > 0)
        )
        cell_ids = (np.cumsum(np.bincount(child_ids) > 0) - 1)[child_ids]
