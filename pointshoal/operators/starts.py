"""Initialization methods for k-means. Each returns the same centers regardless of how the input is partitioned.

Sampling is per row and keyed by ``point_id``, so a location is weighted by the number of times it occurs.
Without that column, random initialization samples ranks and then looks up the matching rows, which shuffles only counts.
In the same case, k-means|| initialization aggregates the rows into counts per location.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log

from pointshoal.functions.draws import sampling_digest, fast_uniform_hash
from pointshoal.kernels.arrays import (
    distinct_points,
    first_occurrence_indices,
    keyed_uniform_hash,
    squared_distances,
    sums_per_key,
)
from pointshoal.kernels.centers import nearest_center_sums
from pointshoal.kernels.neighbors import NeighborIndex, brute_force_nearest
from pointshoal.plans.blocks import Blocks, cached_blocks, unpack_ids, unpack_points
from pointshoal.plans.groups import Groups, union_all
from pointshoal.plans.selection import rows_at_ranks
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_chunk,
    sum_over_chunks,
    values,
)

SAMPLING_PASSES = 4
CANDIDATES_PER_CENTER = 4
MIN_CANDIDATES = 40
REDUCTION_TRIALS = 5
REDUCTION_ITERATIONS = 8


def digest_init(
    points: DataFrame, k: int, coords: Sequence[str], seed: int
) -> np.ndarray:
    """Return the first ``k`` distinct locations ordered by point digest, or all of them if there are fewer.

    A top-k scan avoids a shuffle. It is repeated only if duplicates leave too few distinct locations in its result.
    """
    remaining, limit = points, 4 * k
    centers = np.empty((len(coords), 0))
    while True:
        batch = (
            remaining.orderBy(sampling_digest(col("point_id"), seed))
            .limit(limit)
            .select(*coords)
            .toArrow()
        )
        centers = distinct_points(
            np.hstack([centers, to_coordinate_array(batch, coords)])
        )
        if centers.shape[1] >= k or len(batch) < limit:
            return centers[:, :k]
        remaining = remaining.join(
            broadcast(points.sparkSession.createDataFrame(batch)),
            list(coords),
            "left_anti",
        )


def sample_random_rows(
    points: DataFrame, ks: Sequence[int], coords: Sequence[str], seed: int
) -> list[pa.Table]:
    """For each k, independently sample k rows without replacement (all rows if there are fewer), in sampling order."""
    population = sampling_ids(
        points.select("point_id", *coords) if "point_id" in points.columns else points
    )
    samples = (
        with_sampling_priority(population, seed, sample_idx)
        .orderBy("_clock", "point_id")
        .limit(k)
        for sample_idx, k in enumerate(ks)
    )
    sampled = union_all(samples).toArrow().sort_by("_clock")
    rows = (
        sampled
        if "point_id" in points.columns
        else rows_at_ranks(points.select(*coords), values(sampled, "point_id"))
    )
    return [
        rows.filter(values(sampled, "_draw") == sample_idx)
        for sample_idx in range(len(ks))
    ]


def sampling_ids(points: DataFrame) -> DataFrame:
    """Return ``points`` if it has a ``point_id`` column, otherwise a DataFrame of zero-based ranks under that name."""
    return (
        points
        if "point_id" in points.columns
        else points.sparkSession.range(Groups(points).rows).toDF("point_id")
    )


def with_sampling_priority(
    population: DataFrame, seed: int, sample_idx: int
) -> DataFrame:
    """Add the sample index ``_draw`` and an exponentially distributed priority ``_clock`` (lowest is sampled first)."""
    return population.withColumn("_draw", lit(sample_idx)).withColumn(
        "_clock", -log(fast_uniform_hash(seed, "_draw", "point_id"))
    )


def kmeans_parallel_init(
    points: DataFrame, blocks: Blocks, ks: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Choose well-spread centers for each k with scalable k-means++ (Bahmani et al., 2012), sharing passes across ``ks``.

    A few passes sample candidates in proportion to their squared distance from earlier ones, so that small, distant
    clusters are found. The candidates, weighted by the number of points assigned to them, are then reduced to k.
    """
    sample_size = max(MIN_CANDIDATES, CANDIDATES_PER_CENTER * max(ks))
    coords = blocks.coords
    use_counts = "point_id" not in points.columns
    candidates = np.empty((len(coords), 0))
    if not blocks.points:
        return [candidates] * len(ks)
    with (
        cached_blocks(points.groupBy(*coords).count(), coords, ids="count")
        if use_counts
        else nullcontext(blocks)
    ) as population:
        for step in range(SAMPLING_PASSES):
            candidates = np.hstack(
                [
                    candidates,
                    _sample_locations(
                        population, use_counts, sample_size, [seed, step], candidates
                    ),
                ]
            )

    def count_assigned_points(block: pa.Table) -> np.ndarray:
        return nearest_center_sums(unpack_points(block, len(candidates)), candidates)[0]

    weights = sum_over_chunks(
        blocks.df, count_assigned_points, candidates.shape[1:], rows=1
    )
    initial_centers = []
    for k in ks:
        trials = [
            _reduce_candidates(
                candidates, weights, k, np.random.default_rng([seed, k, trial])
            )
            for trial in range(REDUCTION_TRIALS)
        ]
        initial_centers.append(
            min(
                trials,
                key=lambda centers: weights
                @ brute_force_nearest(candidates, centers)[1],
            )
        )
    return initial_centers


def _sample_locations(
    population: Blocks,
    use_counts: bool,
    sample_size: int,
    seed: list[int],
    existing: np.ndarray,
) -> np.ndarray:
    """Sample distinct locations using exponential priorities weighted by squared distance to the ``existing`` candidates.

    The blocks contain rows with their ids or, if ``use_counts`` is set, distinct locations with their row counts.
    """
    coords = population.coords

    def sample_block(block: pa.Table) -> Columns:
        points = unpack_points(block, len(coords))
        ids_or_counts = unpack_ids(block)
        keys, rate = (
            (points, ids_or_counts)
            if use_counts
            else (ids_or_counts[None], np.ones(len(ids_or_counts)))
        )
        if existing.size:
            rate = rate * NeighborIndex(existing).nearest(points)[1]
        points = points[:, rate > 0]
        priorities = -np.log(keyed_uniform_hash(keys, seed)[rate > 0]) / rate[rate > 0]
        order = priorities.argsort()
        selected = order[
            np.unique(first_occurrence_indices(points[:, order]))[:sample_size]
        ]
        return {"_clock": priorities[selected]} | dict(zip(coords, points[:, selected]))

    sampled = apply_per_chunk(
        population.df,
        [],
        sample_block,
        f"_clock double, {double_columns_schema(coords)}",
        rows=1,
    )
    if not use_counts:
        sampled = sampled.groupBy(*coords).agg(F.min("_clock").alias("_clock"))
    return to_coordinate_array(
        sampled.orderBy("_clock", *coords).limit(sample_size).toArrow(), coords
    )


def _reduce_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce the weighted candidates to at most ``k`` centers with greedy k-means++ and a few Lloyd iterations."""
    if points.shape[1] <= k:
        return points
    scaled = points / np.abs(points).max()
    picks = [rng.choice(len(weights), p=weights / weights.sum())]
    cost = weights * squared_distances(scaled, scaled[:, picks[0]])
    while len(picks) < k and cost.any():
        trial_indices = rng.choice(len(weights), size=4, p=cost / cost.sum())
        trial_costs = np.minimum(
            cost, weights * squared_distances(scaled[:, trial_indices, None], scaled)
        )
        best = trial_costs.sum(axis=1).argmin()
        picks = [*picks, trial_indices[best]]
        cost = trial_costs[best]
    centers = points[:, picks]
    for _ in range(REDUCTION_ITERATIONS):
        cluster_weights, *coord_sums = sums_per_key(
            brute_force_nearest(points, centers)[0],
            [weights, *(points * weights)],
            len(picks),
        )
        centers = np.divide(
            coord_sums, cluster_weights, out=centers.copy(), where=cluster_weights > 0
        )
    return centers
