"""Generate a few candidate edges per point that contain the minimum spanning tree (MST), in any dimension.

An edge of the global MST is also in the MST of any subset that contains both endpoints. The global MST is therefore
covered by the per-tile MSTs plus the edges added by halo points, which are points replicated to another tile.

The endpoints of an MST edge cannot be connected by a path of shorter edges. A point is therefore replicated only to
fragments (``piece``) that lie within the longest edge on its path to them: either its ``reach`` to the hubs of its own
fragment, or the ``detour`` between the two fragments' hubs. Nearby points search a ball tree for these fragments in
batches, so each point is tested individually against only a few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from pointshoal.kernels.balls import (
    BALL_GROUP_SIZE,
    BoundingBalls,
    iter_candidate_pairs,
)
from pointshoal.kernels.boxes import partition_into_leaves
from pointshoal.kernels.forests import build_spanning_forest
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.kernels.spanning import Edges, bridging_edges, minimum_spanning_edges
from pointshoal.operators.forests import EDGE_ORDER, PAIR_SCHEMA
from pointshoal.operators.piece_pairs import (
    ENVELOPE_SCHEMA,
    PAIR_COLUMNS,
    find_close_fragments,
    build_envelope,
)
from pointshoal.operators.points import deduplicate_locations
from pointshoal.plans.groups import Groups, union_all
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import task_count, task_rows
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
    default_tile_rows,
    apply_cogrouped,
)

# Processing cost of points along tile boundaries, relative to points that fill an area.
RIM_POINT_COST = 3
# A tile's few longest edges are treated as gaps if they are over WIDE_GAP_FACTOR times as long as all the others.
MAX_FRAGMENTS = 5
WIDE_GAP_FACTOR = 2
# Maximum number of destination fragment envelopes held by one task.
SECTION_PIECES = 1 << 16
ENVELOPE_TYPE = f"struct<{ENVELOPE_SCHEMA}, middle array<double>, extent double>"
MEMBER_SCHEMA = (
    f"piece int, point_id long, {PAIR_SCHEMA}, reach double, outline {ENVELOPE_TYPE}"
)


def candidate_edges(groups: Groups, coords: Sequence[str]) -> DataFrame:
    """Return an edge table that contains the MST of each group."""
    planar_limit = task_rows(groups.df.sparkSession) // RIM_POINT_COST
    pairs = groups.by_size(
        default_tile_rows(groups, len(coords)) if len(coords) > 2 else planar_limit,
        light=lambda df: apply_per_group(
            df, groups.by, lambda group: local_tree_pairs(group, coords), PAIR_SCHEMA
        ),
        heavy=lambda large_groups: _distributed_candidate_pairs(
            large_groups.df, coords, groups.by
        ),
    )
    return pairs_to_edges(pairs, groups.by)


def pairs_to_edges(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert point pairs to an edge table, using each pair's own ids as the endpoints."""
    return pairs.select(
        *by,
        col("right_id").alias("point_id"),
        col("left_id").alias("parent_id"),
        *EDGE_ORDER,
    )


def local_tree_pairs(rows: pa.Table, coords: Sequence[str]) -> Columns:
    """Return the point pairs that form the MST of the rows in a single task."""
    rows = rows.sort_by("point_id")
    return pair_columns(
        values(rows, "point_id"),
        minimum_spanning_edges(to_coordinate_array(rows, coords))[0],
    )


def pair_columns(ids: np.ndarray, edges: Edges) -> dict[str, np.ndarray]:
    """Convert edges between array indices to pairs of point ids."""
    return {
        "sq_dist": edges.sq_dist,
        "left_id": ids[edges.left],
        "right_id": ids[edges.right],
    }


def link_columns(
    ids: np.ndarray, edges: Edges, edge_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the point pair represented by each point's parent link, or nulls for a root."""
    masked_indices = pa.array(edge_indices, mask=edge_indices < 0)
    return {
        name: pa.array(column).take(masked_indices)
        for name, column in pair_columns(ids, edges).items()
    }


def _distributed_candidate_pairs(
    points: DataFrame, coords: Sequence[str], by: Sequence[str]
) -> DataFrame:
    locations, duplicate_pairs = deduplicate_locations(points, coords, by)
    tiling = Tiling(locations, coords)
    schema = f"{MEMBER_SCHEMA}, {double_columns_schema(coords)}"
    members = materialize(
        tiling.per_tile(lambda rows: _split_tile_into_fragments(rows, coords), schema)
    )
    pair_dfs = [
        duplicate_pairs,
        members.filter("sq_dist IS NOT NULL").select(*by, *EDGE_ORDER),
    ]
    if tiling.count:
        local_points = members.filter(col(TILE_COL) != UNSPLIT)
        halo_points = materialize(
            _find_halo_points(local_points, coords, by, tiling.count * MAX_FRAGMENTS)
        )
        halo_points, local_points, keys = salt_hot_keys(
            halo_points,
            local_points.drop("outline", "sq_dist", "reach"),
            [*by, TILE_COL, "piece"],
        )
        combined = local_points.unionByName(halo_points, allowMissingColumns=True)
        repartitioned = repartition_round_robin(
            combined,
            [key for key in keys if key != "piece"],
            task_count(points.sparkSession, locations.rows),
        )
        bridges = apply_per_group(
            repartitioned,
            [TASK_COL, *keys],
            lambda rows: _find_bridge_edges(rows, coords),
            PAIR_SCHEMA,
        )
        pair_dfs.append(bridges.select(*by, *EDGE_ORDER))
    return union_all(pair_dfs)


def _split_tile_into_fragments(rows: pa.Table, coords: Sequence[str]) -> Columns:
    """Split a tile's MST into fragments at wide gaps and return the points with their links.

    A tree spanning a wide gap would otherwise appear close to every tile. Each fragment's root row stores its
    envelope, with hubs chosen from the most tightly linked half of its points.
    """
    rows = rows.sort_by("point_id")
    ids = values(rows, "point_id")
    points = to_coordinate_array(rows, coords)
    tile = rows[TILE_COL][0].as_py()
    edges, _ = minimum_spanning_edges(points)
    if tile != UNSPLIT and len(rows) > MAX_FRAGMENTS:
        edges = edges.take(
            edges.sq_dist <= WIDE_GAP_FACTOR**2 * edges.sq_dist[-MAX_FRAGMENTS]
        )
    root, edge_indices = build_spanning_forest(len(rows), edges.left, edges.right)
    reach = np.append(edges.sq_dist, 0.0)[edge_indices]
    while (root[root] != root).any():
        root, reach = root[root], np.maximum(reach, reach[root])
    roots, fragment = np.unique(root, return_inverse=True)
    envelopes = [None] * len(rows)
    for root_index in roots:
        fragment_points = points[:, root == root_index]
        fragment_reach = reach[root == root_index]
        median_reach = np.sort(fragment_reach)[len(fragment_reach) // 2]
        ball = BoundingBalls.of_points(fragment_points, fragment_reach).joined(
            len(fragment_reach)
        )
        envelopes[root_index] = build_envelope(
            fragment_points,
            fragment_points[:, fragment_reach <= median_reach],
            median_reach,
            fragment_reach.max(),
        )
        envelopes[root_index] |= {"middle": ball.middle[:, 0], "extent": ball.radius[0]}
    member_columns = {
        "piece": tile * MAX_FRAGMENTS + fragment,
        "point_id": ids,
        "reach": reach,
        "outline": envelopes,
    }
    return (
        member_columns
        | dict(zip(coords, points))
        | link_columns(ids, edges, edge_indices)
    )


def _find_halo_points(
    members: DataFrame, coords: Sequence[str], by: Sequence[str], fragment_id_span: int
) -> DataFrame:
    """Replicate each point to every other ``piece`` whose bounding ball and box are within its squared ``radius``."""
    envelopes = materialize(
        members.filter("outline IS NOT NULL").select(*by, "piece", "outline.*")
    )
    directions = [
        struct(
            col(source).alias("home"),
            col(target).alias("piece"),
            lit(source == PAIR_COLUMNS[0]).alias("outward"),
        )
        for source, target in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    ]
    fragment_pairs = find_close_fragments(envelopes, by, fragment_id_span).select(
        *by, "detour", inline(array(*directions))
    )
    # An edge within the detour can be found from either endpoint, so only one side replicates points for it.
    sources = materialize(
        envelopes.select(
            *by, col("piece").alias("home"), col("longest").alias("farthest")
        )
    )
    fragment_pairs = lookup_join(
        fragment_pairs, sources, [*by, "home"], salt=False
    ).filter("outward OR farthest > detour")
    fragment_pairs = lookup_join(
        fragment_pairs, envelopes, [*by, "piece"], salt=False
    ).drop("hubs")
    fragment_pairs = materialize(
        fragment_pairs.withColumn("section", expr(f"piece div {SECTION_PIECES}"))
    )
    keys = [*by, "home"]
    source_points = members.select(
        *by, col("piece").alias("home"), "point_id", *coords, "reach"
    )
    if fragment_id_span > SECTION_PIECES:
        source_points = lookup_join(
            source_points,
            materialize(fragment_pairs.select(*keys, "section").distinct()),
            keys,
            salt=False,
        )
        keys.append("section")

    def replicate_points(rows: pa.Table, fragments: pa.Table) -> Columns:
        row_idx, fragment_idx = _indices_within_radius(rows, fragments, coords)
        reach = values(rows, "reach")[row_idx]
        detour = values(fragments, "detour")[fragment_idx]
        is_needed = values(fragments, "outward")[fragment_idx] | (reach > detour)
        replicas = rows.take(row_idx[is_needed]).append_column(
            "piece", fragments["piece"].take(fragment_idx[is_needed])
        )
        return replicas.append_column(
            "radius", pa.array(np.maximum(reach, detour)[is_needed])
        )

    schema = f"{source_points.select(*by, 'point_id', *coords).schema.toDDL()}, piece int, radius double"
    halo_points = apply_cogrouped(
        source_points, fragment_pairs, keys, replicate_points, schema
    )
    return halo_points.withColumn(TILE_COL, expr(f"int(piece div {MAX_FRAGMENTS})"))


def _indices_within_radius(
    rows: pa.Table, fragments: pa.Table, coords: Sequence[str]
) -> np.ndarray:
    """Return (point, fragment) index pairs within the point's reach or, for outward pairs, within the detour."""
    pairs = [np.empty((2, 0), dtype=np.int64)]
    if len(fragments):
        points = to_coordinate_array(rows, coords)
        fragment_order = values(fragments, "piece").argsort()
        point_order = partition_into_leaves(points, BALL_GROUP_SIZE).T.ravel()
        point_order = point_order[np.sort(np.unique(point_order, return_index=True)[1])]
        center, low, high = (
            np.stack(values(fragments, name), axis=1)
            for name in ("middle", "low", "high")
        )
        detour = np.where(
            values(fragments, "outward"), values(fragments, "detour"), 0.0
        )
        fragment_balls = BoundingBalls(
            center, values(fragments, "extent"), low, high, detour
        ).take(fragment_order)
        point_balls = BoundingBalls.of_points(points, values(rows, "reach")).take(
            point_order
        )
        pairs += [
            (point_order[row_idx], fragment_order[fragment_idx])
            for row_idx, fragment_idx in iter_candidate_pairs(
                point_balls, fragment_balls
            )
        ]
    return np.concatenate(pairs, axis=1)


def _find_bridge_edges(rows: pa.Table, coords: Sequence[str]) -> Columns:
    """Return the edges between a fragment and its halo points in their combined MST, within each halo point's radius."""
    local_points = rows.filter(rows["radius"].is_null())
    halo_points = rows.filter(rows["radius"].is_valid())
    if len(halo_points):
        radius = values(halo_points, "radius")
        exclusion_labels = (np.arange(len(halo_points)), np.full(len(local_points), -1))
        nearest_idx, sq_dist = NeighborIndex(
            to_coordinate_array(local_points, coords)
        ).nearest(to_coordinate_array(halo_points, coords), exclusion_labels, radius)
        halo_points = halo_points.filter((nearest_idx >= 0) & (sq_dist <= radius))
    if not len(halo_points):
        return dict.fromkeys(EDGE_ORDER, [])
    rows = pa.concat_tables([local_points, halo_points]).sort_by("point_id")
    ids = values(rows, "point_id")
    radius = rows["radius"].fill_null(-1.0).to_numpy()
    local_tree = tuple(
        ids.searchsorted(local_points[id_col].drop_null().to_numpy())
        for id_col in ("left_id", "right_id")
    )
    edges = bridging_edges(to_coordinate_array(rows, coords), radius >= 0, local_tree)
    return pair_columns(
        ids,
        edges.take(
            edges.sq_dist <= np.maximum(radius[edges.left], radius[edges.right])
        ),
    )
