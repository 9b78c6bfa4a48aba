"""Lloyd's k-means iterations for several models at once, using far fewer full scans than iterations.

When the centers move only slightly, only points near a cluster boundary can be reassigned. Each pass
therefore also prunes the points: it pre-aggregates the stable ones and retains the eighth closest to a
boundary. Later iterations read only those boundary points, and prune them further, until a center has
drifted far enough that a pruned point could be reassigned. The result matches the standard algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from pointshoal.kernels.arrays import squared_distances
from pointshoal.kernels.centers import (
    assignment_margins,
    center_sums,
    update_centers,
    nearest_center_sums,
)
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.plans.blocks import Blocks, unpack_points
from pointshoal.plans.sizing import broadcast_rows, task_count
from pointshoal.plans.tasks import Columns, apply_per_chunk, values

ZONE_RATIO = 8
MIN_PRUNING_POINTS = 2048
# Even a stationary center gets a drift allowance of this fraction of the largest center shift.
MIN_DRIFT_RATE = 0.1

ArraysByModel = dict[int, np.ndarray]


class Iteration(NamedTuple):
    """The result of one iteration of one model: each center's point count, squared error and updated position."""

    model: int
    number: int
    counts: np.ndarray
    errors: np.ndarray
    centers: np.ndarray


def lloyd_iterations(
    blocks: Blocks,
    initial_centers: Sequence[np.ndarray],
    max_iter: int,
    tolerance: float | None,
) -> Iterator[Iteration]:
    """Iterate each model until no center moves more than ``tolerance``, or ``max_iter`` is reached."""
    centers = {
        model: model_centers
        for model, model_centers in enumerate(initial_centers)
        if model_centers.size
    }
    drift_rates = {
        model: np.ones(model_centers.shape[1])
        for model, model_centers in centers.items()
    }
    zero_sums = {
        model: np.zeros((len(model_centers) + 2, model_centers.shape[1]))
        for model, model_centers in centers.items()
    }
    zones = [
        _SafeZone(
            _BoundaryPoints(blocks.df, np.inf),
            blocks.points,
            dict(centers),
            dict(drift_rates),
            zero_sums,
        )
    ]
    try:
        for iteration in range(1, max_iter + 1):
            if not centers:
                return
            while not all(zone.holds_for(centers) for zone in zones[1:]):
                zones.pop().border.release()
            while (result := zones[-1].measure(centers, drift_rates)) is None:
                zones.pop().border.release()
            sums, inner_zone = result
            zones += [inner_zone] if inner_zone else []
            for model, model_sums in sums.items():
                new_centers = update_centers(centers[model], model_sums)
                yield Iteration(
                    model,
                    iteration,
                    model_sums[0].astype(np.int64),
                    model_sums[1],
                    new_centers,
                )
                shifts = np.sqrt(squared_distances(new_centers, centers[model]))
                centers[model], drift_rates[model] = new_centers, shifts + (
                    MIN_DRIFT_RATE * shifts.max() or 1.0
                )
                if tolerance is not None and shifts.max() <= tolerance:
                    del centers[model], drift_rates[model]
    finally:
        for zone in reversed(zones[1:]):
            zone.border.release()


class _BoundaryPoints(NamedTuple):
    """Points with an assignment margin below ``horizon``, as a cached DataFrame of blocks or, if few, an array.

    The points are selected per chunk, so a cache that Spark recomputes after losing an executor may
    contain different points. The checksum detects this.
    """

    points: DataFrame | np.ndarray
    horizon: float
    checksum: int | None = None

    def release(self) -> None:
        if isinstance(self.points, DataFrame):
            self.points.unpersist()


@dataclass
class _SafeZone:
    """Boundary points (``border``) and the sums of all pruned points (``settled``) for a snapshot of the centers.

    Pruned points keep their assignment while every center drifts less than ``border.horizon`` times its rate in ``paces``.
    """

    border: _BoundaryPoints
    size: int
    centers: ArraysByModel
    paces: ArraysByModel
    settled: ArraysByModel

    def holds_for(self, centers: ArraysByModel) -> bool:
        drift = max(
            (np.sqrt(squared_distances(c, self.centers[m])) / self.paces[m]).max()
            for m, c in centers.items()
        )
        return drift == 0 or drift < self.border.horizon

    def measure(
        self, centers: ArraysByModel, drift_rates: ArraysByModel
    ) -> tuple[ArraysByModel, _SafeZone | None] | None:
        """Return the per-center sums of all points and the next smaller zone, or None on a checksum mismatch."""
        centers, drift_rates, points = (
            dict(centers),
            dict(drift_rates),
            self.border.points,
        )
        pruned_sums = {
            model: _recenter_errors(
                self.settled[model], self.centers[model], centers[model]
            )
            for model in centers
        }
        if isinstance(points, DataFrame):
            sums, boundary, checksum = _prune_blocks(
                points, self.size, centers, drift_rates
            )
            if self.border.checksum not in (None, checksum):
                boundary.release()
                return None
        elif self.size >= MIN_PRUNING_POINTS:
            sums, boundary = _prune_points(points, centers, drift_rates)
        else:
            return {
                model: pruned_sums[model] + nearest_center_sums(points, centers[model])
                for model in centers
            }, None
        end_offsets = np.cumsum(
            [model_centers.shape[1] for model_centers in centers.values()]
        )
        stacked_sums = {
            model: pruned_sums[model] + model_sums
            for model, model_sums in zip(
                centers, np.split(sums, end_offsets[:-1], axis=2)
            )
        }
        total_sums, stable_sums = (
            {model: pair[i] for model, pair in stacked_sums.items()} for i in (0, 1)
        )
        return total_sums, _SafeZone(
            boundary, self.size // ZONE_RATIO, centers, drift_rates, stable_sums
        )


def _recenter_errors(
    sums: np.ndarray, old_centers: np.ndarray, new_centers: np.ndarray
) -> np.ndarray:
    """Return ``sums`` with the squared errors recomputed relative to ``new_centers``."""
    counts = sums[0]
    sse = sums[1]
    coord_sums = sums[2:]
    sse = (
        sse
        + counts * squared_distances(old_centers, new_centers)
        + 2
        * ((old_centers - new_centers) * (coord_sums - counts * old_centers)).sum(
            axis=0
        )
    )
    return np.vstack(
        [counts, np.where(np.isnan(sse), np.inf, np.maximum(sse, 0)), coord_sums]
    )


def _prune_points(
    points: np.ndarray, centers: ArraysByModel, drift_rates: ArraysByModel
) -> tuple[np.ndarray, _BoundaryPoints]:
    """Return the per-center sums of all points stacked with those of the stable points, and the boundary points."""
    nearest = {
        model: NeighborIndex(centers[model]).nearest(points) for model in centers
    }
    margins = [
        assignment_margins(points, *nearest[model], centers[model], drift_rates[model])
        for model in centers
    ]
    min_margins = np.min(margins, axis=0)
    threshold = (
        np.partition(min_margins, len(min_margins) // ZONE_RATIO)[
            len(min_margins) // ZONE_RATIO
        ]
        if len(min_margins)
        else np.inf
    )
    is_boundary = min_margins < threshold
    split_sums = []
    for model, (labels, sq_dist) in nearest.items():
        num_centers = centers[model].shape[1]
        split_sums.append(
            np.split(
                center_sums(
                    points, labels + num_centers * is_boundary, sq_dist, 2 * num_centers
                ),
                2,
                axis=1,
            )
        )
    stable_sums, boundary_sums = np.concatenate(split_sums, axis=2)
    return np.stack([stable_sums + boundary_sums, stable_sums]), _BoundaryPoints(
        points.compress(is_boundary, axis=1), threshold
    )


def _prune_blocks(
    blocks: DataFrame,
    num_points: int,
    centers: ArraysByModel,
    drift_rates: ArraysByModel,
) -> tuple[np.ndarray, _BoundaryPoints, int]:
    """Run ``_prune_points`` in one Spark pass and also return the input checksum. Only small boundary sets are collected."""
    spark = blocks.sparkSession
    dims = len(next(iter(centers.values())))
    shape = (
        2,
        dims + 2,
        sum(model_centers.shape[1] for model_centers in centers.values()),
    )

    def prune_chunk(rows: pa.Table) -> Columns:
        points = unpack_points(rows, dims)
        sums, boundary = _prune_points(points, centers, drift_rates)
        checksums = {"read": [_checksum(points)], "kept": [_checksum(boundary.points)]}
        return {
            "sums": [sums.ravel()],
            "horizon": [boundary.horizon],
            "points": [boundary.points.tobytes()],
        } | checksums

    schema = "sums array<double>, horizon double, points binary, read long, kept long"
    chunk_results = apply_per_chunk(
        blocks.select("points").coalesce(task_count(spark, num_points)),
        [],
        prune_chunk,
        schema,
        ZONE_RATIO,
    )
    if num_points // ZONE_RATIO <= broadcast_rows(spark):
        rows = chunk_results.toArrow()
        sums, points = sum(
            values(rows, "sums"), np.zeros(np.prod(shape))
        ), unpack_points(rows, dims)
    else:
        exploded = chunk_results.persist().select(
            posexplode("sums").alias("position", "sums"), "horizon", "read", "kept"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("sums", "read", "kept"))
        rows = (
            exploded.groupBy("position")
            .agg(*sum_exprs, F.min("horizon").alias("horizon"))
            .toArrow()
            .sort_by("position")
        )
        sums, points, rows = values(rows, "sums"), chunk_results, rows[:1]
    input_checksum, boundary_checksum = (
        values(rows, name).sum(dtype=np.uint32) for name in ("read", "kept")
    )
    return (
        sums.reshape(shape),
        _BoundaryPoints(
            points, values(rows, "horizon").min(initial=np.inf), boundary_checksum
        ),
        input_checksum,
    )


def _checksum(points: np.ndarray) -> int:
    """Return a 32-bit checksum of the coordinates' bits. Per-chunk checksums can be summed in any order."""
    return int(points.ravel().view(np.uint32).sum(dtype=np.uint32))
