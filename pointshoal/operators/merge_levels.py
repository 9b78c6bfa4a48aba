"""Score points against every level of a model's merge tree to help choose where to stop merging.

For a small model, every task replays the merges one by one. For a large model, a point's nearest center changes only a
few times across all levels, so only those changes are computed. Their score deltas are summed by step, and a cumulative
sum gives the score of each level. The work scales with the number of points rather than points times levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from pointshoal.functions.geometry import XY
from pointshoal.kernels.arrays import min_per_key, squared_distances
from pointshoal.kernels.centers import Merge, midpoint_merges
from pointshoal.kernels.neighbors import (
    EPSILON,
    TREE_MAX_DIMS,
    NeighborIndex,
    brute_force_nearest,
)
from pointshoal.kernels.timelines import CenterTimeline, find_nearest_intervals
from pointshoal.operators.merge_tree import merge_tree
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.directory import NEARBY_TILES_COL, TileDirectory
from pointshoal.plans.groups import Groups, union_all
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_running_total
from pointshoal.plans.scratch import (
    known_row_count,
    materialize,
    materialize_step,
    release,
)
from pointshoal.plans.sizing import (
    broadcast_rows,
    collect_if_small,
    inline_or_materialize,
    task_count,
    task_rows,
)
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    inline_rows,
    apply_per_chunk,
    apply_per_group,
    values,
)
from pointshoal.plans.tiling import (
    TILE_COL,
    UNSPLIT,
    Tiling,
    repartition_round_robin,
    default_tile_rows,
    apply_copartitioned,
    apply_cogrouped,
)

LEVEL_SCHEMA = "n_centers int, merge_distance double, cost double, n_disagree long"
CHANGE_SCHEMA = "step int, cost double, n_disagree long"
SPAN_SCHEMA = (
    "_tie long, cluster_id long, start long, stop long, cost double, n_disagree long"
)
SCORES = ("cost", "n_disagree")
# Up to this many centers, replaying all merges is faster than searching for nearest-center changes.
REPLAYED_CENTERS = 2048
# Re-tile once any tile is down to this fraction of its clusters, before its points need a large search radius.
LEFT_SHARE = 1 / 64
# At or above this many points per center, replicate clusters to the points' tiles so points are shuffled only once.
POINTS_PER_CENTER = 4
# A cluster's search radius, as a multiple of the largest merge distance up to the end of its lifetime.
MERGES_IN_REACH = 3
# Number of epochs per halving of the center count. The largest merge distance is recorded once per epoch.
ERAS_PER_HALVING = 16
ROUNDING_ALLOWANCE = 1e-9


def merge_level_costs(
    points: DataFrame, centers: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Score every level of a model's merge tree, from ``n_centers`` down to 1. The model can be of any size.

    ``cost`` is the sum of squared distances to the nearest center at that level. ``n_disagree`` counts the
    points whose label, propagated through the merges, differs from their nearest center.
    """
    broadcast_limit = broadcast_rows(points.sparkSession)
    model = collect_if_small(
        centers,
        (
            min(broadcast_limit, REPLAYED_CENTERS)
            if len(coords) <= TREE_MAX_DIMS
            else broadcast_limit
        ),
    )
    return (
        score_merge_tree(points, merge_tree(centers, coords), coords)
        if model is None
        else _replay_merges(points, model, coords)
    )


def score_merge_tree(
    points: DataFrame, tree: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Compute ``merge_level_costs`` from a materialized ``merge_tree``.

    When points far outnumber centers, each tile of points receives its nearby clusters and scores all levels at once.
    Any remaining points are cogrouped with the clusters by tile, one range of steps at a time, until the rest of the
    tree is small enough to broadcast.
    """
    spark = points.sparkSession
    n_centers, first_nonzero_step = tree.agg(
        F.max("died"), F.min(when(col("distance") > 0, col("born")))
    ).first()
    if n_centers is None:
        return inline_rows(spark, [], LEVEL_SCHEMA)
    # Zero-distance merges of duplicate centers come first and do not affect the scores.
    start_step = (first_nonzero_step or n_centers) - 1
    distinct_centers = tree.filter(f"born <= {start_step} AND died > {start_step}")
    labeled = nearest_join(
        points.select(*coords),
        distinct_centers,
        ["cluster_id", "first_leaf"],
        coords=coords,
    )
    points = materialize(
        labeled.drop("cluster_id").withColumn("_tie", monotonically_increasing_id())
    )

    deltas = []
    unscored = Groups(points.drop("sq_dist"), rows=known_row_count(points))
    if unscored.rows >= POINTS_PER_CENTER * n_centers:
        score_fn = partial(
            _score_levels_by_tile, points, tree, start_step, n_centers, coords
        )
        scored, metrics = materialize_step(spark, score_fn, left=F.count("_tie"))
        deltas.append(scored.filter("step IS NOT NULL").select("step", *SCORES))
        unscored = Groups(
            scored.filter("step IS NULL").select(*unscored.df.columns),
            rows=metrics["left"],
        )
        release(points)
    if unscored.rows or not deltas:
        deltas += _in_stretches(unscored, tree, start_step, coords)

    by_step = union_all(deltas).groupBy(
        when(col("step") > start_step, col("step")).otherwise(0).alias("born")
    )
    levels = tree.filter("born > 0 OR first_leaf = 0").select("born", "distance")
    levels = levels.join(
        by_step.agg(*(F.sum(name).alias(name) for name in SCORES)), "born", "left"
    ).fillna(0, SCORES)
    for name in SCORES:
        levels = with_running_total(materialize(levels), ["born"], name, "_earlier")
        levels = levels.withColumn(name, col("_earlier") + col(name)).drop("_earlier")
    return levels.selectExpr(
        f"int({n_centers} - born) AS n_centers", "distance AS merge_distance", *SCORES
    )


def _tree_from_step(tree: DataFrame, step: int) -> DataFrame:
    return tree.filter(col("died") > step).withColumn(
        "born", greatest("born", lit(step))
    )


def _score_levels_by_tile(
    points: DataFrame, tree: DataFrame, start: int, count: int, coords: Sequence[str]
) -> DataFrame:
    """Return the score deltas for all steps from ``start`` onward, plus any unscored points with a null ``step``.

    A tile's bounding box covers the ball from each point to its initial nearest center, and the tile receives every
    cluster whose search radius overlaps that box. A point's nearest cluster is therefore exact whenever it lies within
    that step's search radius of the ball. A point is left unscored if this check fails at any step, or if its tile has
    more clusters than fit in a task.
    """
    spark = points.sparkSession
    groups = Groups(points)
    epoch_starts, search_radii = _search_radii_by_epoch(tree, count)
    tile_rows = min(default_tile_rows(groups, len(coords)), groups.rows - 1)
    tiling = Tiling(groups, coords, tie="_tie", tile_rows=tile_rows)
    tiled_points = materialize(tiling.place(points))
    radius = sqrt("sq_dist") * (1 + ROUNDING_ALLOWANCE)
    corners = tiled_points.withColumn(
        "_side", explode(array(lit(-1), lit(1)))
    ).withColumns(
        {
            name: col(name) + col("_side") * (radius + F.abs(name) * (4 * EPSILON))
            for name in coords
        }
    )
    directory = TileDirectory(corners, tiling)
    find_nearby_tiles = directory.finder()

    def get_search_radius(step: np.ndarray) -> np.ndarray:
        return search_radii[epoch_starts.searchsorted(step, side="right") - 1]

    def add_nearby_tiles(rows: pa.Table) -> Columns:
        sq_radius = (
            get_search_radius(values(rows, "died") - 1) * (1 + ROUNDING_ALLOWANCE)
        ) ** 2
        return dict(zip(rows.column_names, rows.columns)) | {
            "_sq_radius": sq_radius,
            NEARBY_TILES_COL: find_nearby_tiles(rows, sq_radius),
        }

    def score_tile(tile_points: pa.Table, tile_clusters: pa.Table) -> Columns:
        parts = []
        for block, intervals in _nearest_intervals_by_block(
            tile_points, tile_clusters, coords
        ):
            point_idx = values(intervals, "row")
            starts = values(intervals, "start")
            in_radius = np.sqrt(values(intervals, "cost")) <= np.sqrt(
                values(block, "sq_dist")
            )[point_idx] + get_search_radius(starts)
            is_exact = (
                np.bincount(
                    point_idx,
                    (values(intervals, "stop") - starts) * in_radius,
                    len(block),
                )
                == count - start
            )
            parts += [
                block.filter(~is_exact),
                pa.table(
                    _intervals_to_deltas(
                        intervals
                        if is_exact.all()
                        else intervals.filter(is_exact[point_idx])
                    )
                ),
            ]
        return pa.concat_tables(parts, promote_options="default").combine_chunks()

    clusters = (
        _tree_from_step(tree, start).drop("distance").withColumn(TILE_COL, lit(UNSPLIT))
    )
    with_nearby_tiles = apply_per_chunk(
        clusters,
        [],
        add_nearby_tiles,
        f"{clusters.schema.toDDL()}, _sq_radius double, {NEARBY_TILES_COL} array<int>",
    )
    replicas = directory.visits(with_nearby_tiles, "_sq_radius").drop("_sq_radius")
    oversized_tiles = inline_or_materialize(
        replicas.groupBy(TILE_COL)
        .count()
        .filter(col("count") > task_rows(spark))
        .select(TILE_COL)
    )
    replicas = lookup_join(
        replicas, oversized_tiles, [TILE_COL], "left_anti", salt=False
    )
    copartitioned = (
        repartition_round_robin(df, [TILE_COL], task_count(spark, groups.rows))
        for df in (tiled_points, replicas)
    )
    return apply_copartitioned(
        *copartitioned,
        [TILE_COL],
        score_tile,
        f"{points.drop('sq_dist').schema.toDDL()}, {CHANGE_SCHEMA}",
    )


def _search_radii_by_epoch(
    tree: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the steps into a few hundred epochs and return their first steps and non-decreasing search radii."""
    epoch = floor(log2(count - col("born")) * ERAS_PER_HALVING)
    epoch_stats = tree.groupBy(epoch).agg(
        F.min("born").alias("born"), F.max(zeroifnull("distance")).alias("distance")
    )
    epoch_stats = epoch_stats.toArrow().sort_by("born")
    return values(epoch_stats, "born"), MERGES_IN_REACH * np.maximum.accumulate(
        values(epoch_stats, "distance")
    )


def _in_stretches(
    points: Groups, tree: DataFrame, step: int, coords: Sequence[str]
) -> list[DataFrame]:
    """Compute score deltas from ``step`` onward, one range of steps at a time, for points at any location."""
    spark, deltas = tree.sparkSession, []
    while (remaining_tree := collect_if_small(_tree_from_step(tree, step))) is None:
        range_deltas, metrics = materialize_step(
            spark, partial(_in_tiles, points, tree, step, coords), stop=F.max("step")
        )
        deltas = [*deltas, range_deltas]
        step = metrics["stop"]
    broadcast_tree = spark.sparkContext.broadcast(remaining_tree)
    final_deltas = apply_per_chunk(
        points.df,
        [],
        lambda rows: _intervals_to_deltas(
            _nearest_intervals(rows, broadcast_tree.value, coords)
        ),
        CHANGE_SCHEMA,
    )
    return [*deltas, final_deltas]


def _in_tiles(
    points: Groups, tree: DataFrame, start: int, coords: Sequence[str]
) -> DataFrame:
    """Compute score deltas from ``start`` up to the highest step in the result, where the totals return to zero."""
    spark = tree.sparkSession
    clusters = Groups.materialized(
        _tree_from_step(tree, start).withColumn("_tie", xxhash64("cluster_id", "died"))
    )
    tiling = Tiling(clusters, coords, tie="_tie")
    tiled_clusters = materialize(tiling.place(clusters.df))
    retile_step = percentile_approx(
        "died", 1 - LEFT_SHARE if tiling.count else 1.0
    ).alias("step")
    stop = (
        tiled_clusters.groupBy(TILE_COL).agg(retile_step).agg(F.min("step")).first()[0]
    )
    tiled_clusters = tiled_clusters.filter(col("born") < stop).withColumn(
        "died", least("died", lit(stop))
    )
    directory = TileDirectory(tiled_clusters, tiling)
    find_nearby_tiles = directory.finder()
    n_tasks = task_count(spark, clusters.rows + points.rows)

    def search_home_tile(tile_points: pa.Table, tile_clusters: pa.Table) -> Columns:
        """Return deltas for points that cannot have a closer cluster in another tile, plus the unresolved points."""
        intervals = _nearest_intervals(tile_points, tile_clusters, coords)
        point_idx = values(intervals, "row")
        lengths = values(intervals, "stop") - values(intervals, "start")
        max_sq_dist = -min_per_key(
            point_idx, -values(intervals, "cost"), len(tile_points), 0.0
        )
        sq_radius = np.where(
            np.bincount(point_idx, lengths, len(tile_points)) == stop - start,
            max_sq_dist,
            np.inf,
        )
        nearby_tiles = find_nearby_tiles(tile_points, sq_radius)
        is_unresolved = nearby_tiles.value_lengths().to_numpy() > 0
        unresolved_rows = (
            tile_points.append_column("_sq_radius", [sq_radius])
            .append_column(NEARBY_TILES_COL, nearby_tiles)
            .filter(is_unresolved)
        )
        return pa.concat_tables(
            [
                unresolved_rows,
                pa.table(
                    _intervals_to_deltas(intervals.filter(~is_unresolved[point_idx]))
                ),
            ],
            promote_options="default",
        )

    tiled_points = tiling.place(points.df)
    schema = f"{tiled_points.schema.toDDL()}, _sq_radius double, {NEARBY_TILES_COL} array<int>, {CHANGE_SCHEMA}"
    home_results = materialize(
        apply_cogrouped(
            tiled_points, tiled_clusters, [TILE_COL], search_home_tile, schema, n_tasks
        )
    )
    unresolved = home_results.filter("step IS NULL").drop("step", *SCORES)
    replicas = directory.visits(unresolved, "_sq_radius").unionByName(
        unresolved.drop(NEARBY_TILES_COL)
    )
    candidates = materialize(
        apply_cogrouped(
            replicas,
            tiled_clusters,
            [TILE_COL],
            partial(_nearest_intervals, coords=coords),
            SPAN_SCHEMA,
            n_tasks,
        )
    )
    bucketed = candidates.withColumn(
        "_bunch", pmod(xxhash64("_tie"), task_count(spark, known_row_count(candidates)))
    )
    cross_tile_deltas = apply_per_group(
        bucketed, ["_bunch"], _best_candidate_deltas, CHANGE_SCHEMA
    ).drop("_bunch")
    stop_marker = inline_rows(spark, [(stop, 0.0, 0)], CHANGE_SCHEMA)
    return union_all(
        [
            home_results.filter("step IS NOT NULL").select("step", *SCORES),
            cross_tile_deltas,
            stop_marker,
        ]
    )


def _nearest_intervals(
    points: pa.Table, clusters: pa.Table, coords: Sequence[str]
) -> pa.Table:
    """Return the nearest cluster and scores for each point (``row``) and interval of steps."""
    clusters = clusters.sort_by("cluster_id")
    intervals = np.empty((4, 0), dtype=np.int64)
    if len(clusters):
        intervals = _build_timeline(clusters, coords).nearest(
            to_coordinate_array(points, coords)
        )
    return _score_intervals(points, clusters, intervals, coords)


def _nearest_intervals_by_block(
    points: pa.Table, clusters: pa.Table, coords: Sequence[str]
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield blocks of a few thousand points, each with its ``_nearest_intervals``."""
    if not len(clusters):
        yield points, _nearest_intervals(points, clusters, coords)
        return
    points = points.combine_chunks()
    clusters = clusters.sort_by("cluster_id").combine_chunks()
    for point_idx, intervals in _build_timeline(clusters, coords).nearest_by_block(
        to_coordinate_array(points, coords)
    ):
        block = points.take(point_idx)
        yield block, _score_intervals(block, clusters, intervals, coords)


def _build_timeline(clusters: pa.Table, coords: Sequence[str]) -> CenterTimeline:
    lifetimes = values(clusters, "born"), values(clusters, "died")
    return CenterTimeline(
        to_coordinate_array(clusters, coords),
        *lifetimes,
        clusters["gap"].fill_null(0.0).to_numpy(),
    )


def _score_intervals(
    points: pa.Table, clusters: pa.Table, intervals: np.ndarray, coords: Sequence[str]
) -> pa.Table:
    point_coords = to_coordinate_array(points, coords)
    cluster_coords = to_coordinate_array(clusters, coords)
    point_idx, cluster_idx, start, stop = intervals
    leaf_offset = (
        values(points, "first_leaf")[point_idx]
        - values(clusters, "first_leaf")[cluster_idx]
    )
    return pa.table(
        {
            "row": point_idx,
            "_tie": values(points, "_tie")[point_idx],
            "cluster_id": values(clusters, "cluster_id")[cluster_idx],
            "start": start,
            "stop": stop,
            "cost": squared_distances(
                point_coords.take(point_idx, axis=1),
                cluster_coords.take(cluster_idx, axis=1),
            ),
            "n_disagree": (
                (leaf_offset < 0)
                | (leaf_offset >= values(clusters, "n_leaves")[cluster_idx])
            ).astype(np.int64),
        }
    )


def _best_candidate_deltas(offers: pa.Table) -> Columns:
    best_idx, start, stop = find_nearest_intervals(
        *(
            values(offers, key)
            for key in ("_tie", "cost", "cluster_id", "start", "stop")
        )
    )
    return _intervals_to_deltas(
        offers.select(SCORES)
        .take(best_idx)
        .append_column("start", [start])
        .append_column("stop", [stop])
    )


def _intervals_to_deltas(intervals: pa.Table) -> dict[str, np.ndarray]:
    """Convert intervals to per-step deltas by adding their scores at ``start`` and subtracting them at ``stop``."""
    endpoints = pa.array(
        np.r_[values(intervals, "start"), values(intervals, "stop")]
    ).dictionary_encode()
    steps = endpoints.dictionary.to_numpy()
    step_idx = endpoints.indices.to_numpy()
    cost, n_disagree = (
        np.bincount(step_idx, np.r_[values(intervals, name), -values(intervals, name)])
        for name in SCORES
    )
    return {
        "step": steps,
        "cost": cost.astype(np.float64),
        "n_disagree": n_disagree.astype(np.int64),
    }


def _replay_merges(
    points: DataFrame, model: pa.Table, coords: Sequence[str]
) -> DataFrame:
    """Score all levels by replaying the merges in a single pass over the points, without shuffling them."""
    initial_centers = to_coordinate_array(model.sort_by("cluster_id"), coords)
    merges = list(midpoint_merges(initial_centers))
    distances = [None, *(float(np.sqrt(merge.sq_dist)) for merge in merges)]
    levels = [
        (count, distance, 0.0, 0)
        for count, distance in zip(range(initial_centers.shape[1], 0, -1), distances)
    ]

    def score_chunk(rows: pa.Table) -> Columns:
        costs, disagreements = zip(
            *_level_scores(
                to_coordinate_array(rows, coords), initial_centers.copy(), merges
            )
        )
        counts = np.arange(len(costs), 0, -1)
        return {
            "n_centers": counts,
            "merge_distance": distances,
            "cost": costs,
            "n_disagree": disagreements,
        }

    scores = inline_rows(points.sparkSession, levels, LEVEL_SCHEMA)
    if levels:
        scores = scores.union(
            apply_per_chunk(points.select(*coords), [], score_chunk, LEVEL_SCHEMA)
        )
    totals = (F.sum(name).alias(name) for name in SCORES)
    return scores.groupBy("n_centers", "merge_distance").agg(*totals)


def _level_scores(
    points: np.ndarray, centers: np.ndarray, merges: list[Merge]
) -> Iterable[tuple[float, int]]:
    """Yield the cost and disagreement count of each level.

    Only points assigned to the two merged centers need a new search. The rest are just compared with the midpoint.
    """
    nearest, sq_dist = NeighborIndex(centers).nearest(points)
    labels = nearest.copy()
    active_idx = np.arange(centers.shape[1])
    yield sq_dist.sum(), 0
    for kept_idx, absorbed_idx, _, midpoint in merges:
        centers[:, kept_idx], active_idx = (
            midpoint,
            active_idx[active_idx != absorbed_idx],
        )
        labels[labels == absorbed_idx] = kept_idx
        affected_idx = np.flatnonzero((nearest == kept_idx) | (nearest == absorbed_idx))
        midpoint_sq_dist = squared_distances(points, midpoint)
        is_closer = (midpoint_sq_dist < sq_dist) | (
            (midpoint_sq_dist == sq_dist) & (kept_idx < nearest)
        )
        nearest[is_closer], sq_dist[is_closer] = kept_idx, midpoint_sq_dist[is_closer]
        match_idx, sq_dist[affected_idx] = brute_force_nearest(
            points.take(affected_idx, axis=1), centers[:, active_idx]
        )
        nearest[affected_idx] = active_idx[match_idx]
        yield sq_dist.sum(), np.count_nonzero(nearest != labels)
