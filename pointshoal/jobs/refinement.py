"""Resumable k-means that starts from saved centers and records every iteration."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.operators.kmeans import MAX_SHARED_K
from pointshoal.operators.lloyd import lloyd_iterations
from pointshoal.operators.tiled_lloyd import tiled_iterations
from pointshoal.plans.blocks import cached_blocks
from pointshoal.plans.sizing import broadcast_rows, collect_if_small
from pointshoal.plans.tasks import (
    to_coordinate_array,
    double_columns_schema,
    inline_rows,
)
from pointshoal.sources.versions import Versions


def refine_centers(
    points: DataFrame,
    centers: DataFrame,
    history_path: str,
    iterations: int,
    coords: Sequence[str] = XY,
    *,
    save_every: int = 5,
) -> DataFrame:
    """Run k-means until ``history_path`` holds ``iterations`` iterations, resuming from the last one saved.

    Returns all saved iterations: for each ``round_no`` and center, the count ``n`` and squared error ``sse`` of
    its assigned points, and its updated position. Models too large to broadcast are saved after every iteration.
    """
    spark = points.sparkSession
    center_cols = list(prefix_coords("center", coords).values())
    schema = f"round_no int, cluster_id long, n long, sse double, {double_columns_schema(center_cols)}"
    history = Versions(spark, history_path)
    n_completed = history.last_number() or 0
    if n_completed:
        centers = (
            history.latest()
            .filter(col("round_no") == n_completed)
            .withColumnsRenamed(dict(zip(center_cols, coords)))
        )
    local_centers = collect_if_small(centers, min(MAX_SHARED_K, broadcast_rows(spark)))
    if n_completed < iterations and local_centers is None:
        rounds = tiled_iterations(
            points, centers, coords, iterations - n_completed, tolerance=None
        )
        for round_no, updated_centers in enumerate(rounds, start=n_completed + 1):
            round_df = updated_centers.select(lit(round_no).alias("round_no"), "*")
            history.save(
                round_no, round_df.withColumnsRenamed(dict(zip(coords, center_cols)))
            )
    elif n_completed < iterations:
        local_centers = local_centers.sort_by("cluster_id")
        cluster_ids = local_centers["cluster_id"].to_pylist()
        with cached_blocks(points, coords) as blocks:
            steps = lloyd_iterations(
                blocks,
                [to_coordinate_array(local_centers, coords)],
                iterations - n_completed,
                tolerance=None,
            )
            while step_batch := list(itertools.islice(steps, save_every)):
                rows = [
                    (n_completed + step.number, *center)
                    for step in step_batch
                    for center in zip(
                        cluster_ids, step.counts, step.errors, *step.centers
                    )
                ]
                history.save(
                    n_completed + step_batch[-1].number,
                    inline_rows(spark, rows, schema).coalesce(1),
                )
    return history.all() or inline_rows(spark, [], schema)
