"""Initial k-means centers as DataFrames, for models too large to collect. Ids start at 0 and follow sampling order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, lit, log

from pointshoal.functions.draws import sampling_digest, fast_uniform_hash
from pointshoal.kernels.arrays import squared_distances
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.starts import (
    SAMPLING_PASSES,
    sampling_ids,
    with_sampling_priority,
)
from pointshoal.plans.groups import Groups
from pointshoal.plans.numbering import top_rows
from pointshoal.plans.scratch import materialize, materialize_step, release
from pointshoal.plans.selection import with_rank
from pointshoal.plans.sizing import task_count
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_group,
    values,
)
from pointshoal.plans.tiling import (
    TASK_COL,
    TILE_COL,
    UNSPLIT,
    Tiling,
    repartition_round_robin,
)

TILE_CANDIDATES = 2048


def digest_init_table(
    points: DataFrame, k: int, coords: Sequence[str], seed: int
) -> DataFrame:
    """Return the same centers as ``digest_init``, as a DataFrame."""
    return _top_locations_by_priority(
        points.withColumn("_clock", sampling_digest(col("point_id"), seed)), k, coords
    )


def random_init_table(
    points: DataFrame, k: int, coords: Sequence[str], seed: int, sample_idx: int
) -> DataFrame:
    """Return the distinct locations of one ``sample_random_rows`` sample, sorting only rows that can be in the top k."""
    population = sampling_ids(points)
    # Oversample by ten standard deviations so that the filter almost certainly keeps at least k rows.
    fraction = (k + 10 * math.sqrt(k) + 100) / max(1, Groups(population).rows)
    candidates = with_sampling_priority(population, seed, sample_idx).filter(
        -expm1(-col("_clock")) <= fraction
    )
    sampled = top_rows(materialize(candidates), [], ["_clock", "point_id"], k, "_place")
    if "point_id" not in points.columns:
        sampled = sampled.join(
            with_rank(points.select(*coords), "point_id"), "point_id"
        )
    return _top_locations_by_priority(sampled, k, coords)


def kmeans_parallel_init_table(
    points: DataFrame, k: int, coords: Sequence[str], seed: int
) -> DataFrame:
    """Choose well-spread centers with scalable k-means++ (k-means||), reducing the candidates in parallel by tile.

    Each tile runs k-means++ on its weighted candidates, with exponential waiting times at a rate equal to its cost.
    The k earliest picks across all tiles then match a single k-means++ run in which distances are tile-local.
    """
    location_counts = materialize(
        points.groupBy(*coords).agg(count(lit(1)).alias("_rows"))
    )

    def extend_candidates(existing: DataFrame | None, step: int) -> DataFrame:
        eligible = location_counts.withColumn("sq_dist", lit(1.0))
        if existing is not None:
            eligible = nearest_join(
                location_counts, existing, [], coords=coords, key=coords
            ).filter("sq_dist > 0")
        priority = (
            -log(fast_uniform_hash(seed, lit(step), *coords))
            / col("_rows")
            / col("sq_dist")
        )
        sampled = top_rows(
            materialize(eligible.select(*coords, priority.alias("_clock"))),
            [],
            ["_clock", *coords],
            k,
            "_place",
        )
        sampled = sampled.select(
            (col("_place") + step * k).alias("cluster_id"), *coords
        )
        return sampled if existing is None else existing.union(sampled)

    candidates = None
    for step in range(SAMPLING_PASSES):
        previous = candidates
        candidates, _ = materialize_step(
            points.sparkSession, partial(extend_candidates, previous, step)
        )
        release(*filter(None, [previous]))
    by_candidate = nearest_join(
        location_counts, candidates, coords=coords, key=coords
    ).groupBy("cluster_id")
    weighted = Groups.materialized(
        candidates.join(by_candidate.agg(F.sum("_rows").alias("_rows")), "cluster_id")
    )

    tiled = Tiling(weighted, coords, tie="cluster_id", tile_rows=TILE_CANDIDATES).place(
        weighted.df
    )
    repartitioned = repartition_round_robin(
        tiled, [TILE_COL], task_count(points.sparkSession, weighted.rows)
    )
    schema = f"_clock double, {double_columns_schema(coords)}"
    picks = apply_per_group(
        repartitioned,
        [TASK_COL, TILE_COL],
        lambda rows: _kmeans_pp_priorities(rows, coords, seed),
        schema,
    )
    return _top_locations_by_priority(picks, k, coords)


def _top_locations_by_priority(
    df: DataFrame, k: int, coords: Sequence[str]
) -> DataFrame:
    locations = df.groupBy(*coords).agg(F.min("_clock").alias("_clock"))
    return top_rows(locations, [], ["_clock", *coords], k, "cluster_id").select(
        "cluster_id", *coords
    )


def _kmeans_pp_priorities(rows: pa.Table, coords: Sequence[str], seed: int) -> Columns:
    """Return a tile's candidates with their k-means++ selection times as priorities. The first pick has priority 0."""
    rows = rows.sort_by("cluster_id")
    points = to_coordinate_array(rows, coords)
    weights = values(rows, "_rows")
    rng = np.random.default_rng([seed, rows[TILE_COL][0].as_py() - UNSPLIT])
    priorities, min_sq_dist = np.full((2, len(rows)), np.inf)
    pick = (rng.exponential(size=len(rows)) / weights).argmin()
    elapsed = 0.0
    with np.errstate(divide="ignore", over="ignore"):
        while elapsed < np.inf:
            priorities[pick], min_sq_dist = elapsed, np.minimum(
                min_sq_dist, squared_distances(points, points[:, pick])
            )
            wait_times = rng.exponential(size=len(rows)) / weights / min_sq_dist
            pick, elapsed = wait_times.argmin(), elapsed + wait_times.min()
    return {"_clock": priorities} | dict(zip(coords, points))
