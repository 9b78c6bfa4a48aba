"""Linear-cost approximate nearest-neighbor join for high-dimensional vectors, where bounding boxes prune poorly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull, xxhash64

from pointshoal.functions.draws import fast_uniform_hash
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.groups import Groups, first_per_group, union_all
from pointshoal.plans.scratch import materialize, materialize_step, release
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.plans.tasks import Columns, to_coordinate_array, apply_per_chunk, values
from pointshoal.plans.tiling import TILE_COL, Tiling

NUM_PROBES = 1000
TARGETS_PER_TILE = 4096
TILINGS_PER_ROUND = 3
MAX_TILINGS = 24
# Maps a multiple of the exact nearest distance to the fraction of probes that must be matched within it. The margins
# above 95% and 99% allow for the sampling error of the probes.
QUALITY_THRESHOLDS = MappingProxyType({1.1: 0.975, 2.0: 0.998})


def approximate_nearest_join(
    points: DataFrame,
    targets: DataFrame,
    carry: Sequence[str],
    coords: Sequence[str],
    tile_targets: int = TARGETS_PER_TILE,
    quality: Mapping[float, float] = QUALITY_THRESHOLDS,
) -> DataFrame:
    """Match each ``point_id`` to an approximate nearest target, with its integer ``carry`` columns and true ``sq_dist``.

    Targets are partitioned into tiles several times, along randomly rotated axes. A point searches only its own tile
    in each tiling, so replication does not grow with the tile count. Tilings are added until ``NUM_PROBES`` sampled
    points meet the ``quality`` thresholds, falling back to the exact join after ``MAX_TILINGS``. The result does not
    depend on any sizing configuration.
    """
    deduplicated = first_per_group(targets.select(*carry, *coords), coords, carry)
    locations = Groups.materialized(
        deduplicated.withColumn("point_id", xxhash64(*carry, *coords))
    )
    points = points.select("point_id", *coords)
    if locations.rows > tile_targets:
        points, previous_matches = materialize(points), []
        probes = exact_probe_distances(points, locations.df, coords)
        for base_seed in range(0, MAX_TILINGS, TILINGS_PER_ROUND):
            tilings = [
                Tiling.turned(locations, coords, tile_targets, base_seed + offset)
                for offset in range(TILINGS_PER_ROUND)
            ]
            matches, _ = materialize_step(
                points.sparkSession,
                partial(_refine_matches, previous_matches, points, tilings, carry),
            )
            release(*previous_matches)
            previous_matches = [matches]
            if matches.filter(
                "sq_dist IS NULL"
            ).isEmpty() and _meets_quality_thresholds(matches, probes, quality):
                return matches
    return nearest_join(
        points, locations.df, carry, coords=coords, key=["point_id"]
    ).drop(*coords)


def exact_probe_distances(
    points: DataFrame, targets: DataFrame, coords: Sequence[str]
) -> DataFrame:
    """Sample up to ``NUM_PROBES`` points and compute their ``exact`` squared distance to the nearest target.

    The result is keyed by ``probe_id``. A target with the same id as the probe is excluded.
    """
    probes = (
        points.orderBy(fast_uniform_hash(-1, "point_id")).limit(NUM_PROBES).toArrow()
    )
    probe_ids = values(probes, "point_id")
    probe_coords = to_coordinate_array(probes, coords)

    def find_nearest_in_chunk(chunk: pa.Table) -> Columns:
        _, sq_dist = NeighborIndex(to_coordinate_array(chunk, coords)).nearest(
            probe_coords, (probe_ids, values(chunk, "point_id"))
        )
        return {"probe_id": probe_ids, "exact": sq_dist}

    chunk_distances = apply_per_chunk(
        targets, [], find_nearest_in_chunk, "probe_id long, exact double"
    )
    return inline_or_materialize(
        chunk_distances.groupBy("probe_id").agg(F.min("exact").alias("exact"))
    )


def _refine_matches(
    found: list[DataFrame],
    points: DataFrame,
    tilings: list[Tiling],
    carry: Sequence[str],
) -> DataFrame:
    def assign_cells(df: DataFrame) -> DataFrame:
        tiled_dfs = (
            tiling.place(df).withColumn(
                "cell", col(TILE_COL) * len(tilings) + tiling_index
            )
            for tiling_index, tiling in enumerate(tilings)
        )
        return union_all(tiled_dfs).drop(TILE_COL)

    targets = materialize(assign_cells(tilings[0].groups.df))
    coords = tilings[0].coords
    candidates = nearest_join(
        assign_cells(points),
        targets,
        carry,
        coords=coords,
        by=["cell"],
        key=["point_id"],
        how="left",
    )
    candidates = union_all([*found, candidates.drop("cell", *coords)]).withColumn(
        "unmatched", isnull("sq_dist")
    )
    return first_per_group(
        candidates, ["point_id"], ["unmatched", "sq_dist", *carry]
    ).select("point_id", *carry, "sq_dist")


def _meets_quality_thresholds(
    matches: DataFrame, probes: DataFrame, quality: Mapping[float, float]
) -> bool:
    probe_matches = matches.join(broadcast(probes), col("point_id") == col("probe_id"))
    threshold_checks = (
        count_if(col("sq_dist") <= factor**2 * col("exact"))
        >= min_fraction * count("exact")
        for factor, min_fraction in quality.items()
    )
    return all(probe_matches.agg(*threshold_checks).first())
