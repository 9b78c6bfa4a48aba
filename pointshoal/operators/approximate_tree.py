"""Linear-cost approximate minimum spanning tree for high-dimensional vectors, where bounding boxes prune poorly."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, explode, lit, sqrt

from pointshoal.functions.draws import fast_uniform_hash
from pointshoal.operators.approximate_nearest import exact_probe_distances
from pointshoal.operators.candidate_edges import pairs_to_edges, local_tree_pairs
from pointshoal.operators.forests import EDGE_ORDER, PAIR_SCHEMA, minimum_forest
from pointshoal.operators.points import deduplicate_locations
from pointshoal.operators.spanning_tree import spanning_tree, tree_edges
from pointshoal.plans.groups import Groups, union_all
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_step,
    release,
)
from pointshoal.plans.tiling import Tiling

MAX_PASSES = 12
# Approximate number of points per tile that are sampled into the next coarser level.
COARSE_PER_TILE = 16
MIN_TILE_ROWS = 4 * COARSE_PER_TILE


def approximate_spanning_tree(
    points: DataFrame,
    coords: Sequence[str],
    tolerance: float = 0.02,
    tile_rows: int = 4096,
) -> DataFrame:
    """Build a spanning tree whose length exceeds the minimum by at most about ``tolerance``.

    Returns ``left_id``, ``right_id`` and the true ``distance`` for each edge.

    Candidate edges come from the exact trees within tiles. Each tiling uses randomly rotated axes, so neighbors split
    by one tiling share a tile in another. The tree of a sparse sample supplies the long edges between distant groups.
    Tilings are added until the forest is connected, the last two shortened it by less than the tolerance, and its
    edges at the sampled probe points are within the tolerance of the exact nearest-neighbor distances. Falls back to
    the exact tree after ``MAX_PASSES`` passes of two tilings each.

    Each task holds a tile of about ``tile_rows`` points. The result depends on that size, but not on session config.
    """
    if tile_rows < MIN_TILE_ROWS:
        raise ValueError(f"Tiles need at least {MIN_TILE_ROWS} rows, not {tile_rows}.")
    locations, duplicate_pairs = deduplicate_locations(points, coords)
    probes = exact_probe_distances(locations.df, locations.df, coords)
    seeds = itertools.count()
    edges, sample = [], locations
    while sample.rows > tile_rows:
        sample = Groups.materialized(
            sample.df.filter(
                fast_uniform_hash(next(seeds), "point_id")
                <= COARSE_PER_TILE / tile_rows
            )
        )
        trees = (
            _build_tile_trees(sample, coords, tile_rows, next(seeds))
            for _ in range(1 + 2 * (sample.rows > tile_rows))
        )
        edges.append(materialize(union_all(trees)))
    previous_length = math.inf
    for _ in range(MAX_PASSES):
        new_edges = materialize(
            union_all(
                _build_tile_trees(locations, coords, tile_rows, next(seeds))
                for _ in range(2)
            )
        )
        # A point's shortest edge is always in the forest, so the probe check can run before the forest is built.
        if _excess_at_probes(union_all([*edges, new_edges]), probes) > tolerance:
            edges, previous_length = [*edges, new_edges], None
            continue
        if previous_length is None:
            forest, previous_length = _reduce_to_spanning_forest(edges)
            edges = [forest]
        forest, length = _reduce_to_spanning_forest([*edges, new_edges])
        converged = (
            locations.rows <= tile_rows or length >= (1 - tolerance) * previous_length
        )
        if converged and known_row_count(forest) >= locations.rows - 1:
            return tree_edges(forest.unionByName(duplicate_pairs))
        edges, previous_length = [forest], length
    return spanning_tree(points, coords)


def _build_tile_trees(
    locations: Groups, coords: Sequence[str], tile_rows: int, seed: int
) -> DataFrame:
    tiling = Tiling.turned(locations, coords, tile_rows, seed)
    return tiling.per_tile(
        lambda rows: local_tree_pairs(rows, coords), PAIR_SCHEMA
    ).select(*EDGE_ORDER)


def _reduce_to_spanning_forest(edges: list[DataFrame]) -> tuple[DataFrame, float]:
    """Return the minimum spanning forest of the materialized pairs and its total length, releasing the inputs.

    Pairs are deduplicated first because most are found by several tilings.
    """

    def build_forest() -> DataFrame:
        return minimum_forest(pairs_to_edges(union_all(edges).distinct())).select(
            *EDGE_ORDER
        )

    total_length = coalesce(F.sum(sqrt("sq_dist")), lit(0.0))
    forest, metrics = materialize_step(
        edges[0].sparkSession, build_forest, length=total_length
    )
    release(*edges)
    return forest, metrics["length"]


def _excess_at_probes(edges: DataFrame, probes: DataFrame) -> float:
    """Return the relative excess length of the probes' shortest edges over their exact nearest-neighbor distances."""
    endpoints = edges.select(
        explode(array("left_id", "right_id")).alias("probe_id"), "sq_dist"
    )
    shortest_edges = (
        endpoints.join(broadcast(probes), "probe_id")
        .groupBy(*probes.columns)
        .agg(F.min("sq_dist").alias("found"))
    )
    finite_edges = shortest_edges.filter(col("exact") < float("inf"))
    approx_length, exact_length = finite_edges.agg(
        F.sum(sqrt("found")), F.sum(sqrt("exact"))
    ).first()
    return approx_length / exact_length - 1 if exact_length else 0.0
