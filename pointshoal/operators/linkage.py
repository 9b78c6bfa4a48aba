"""Exact single-linkage clustering by removing the longest edges of the minimum spanning tree."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    when,
)

from pointshoal.functions.geometry import XY
from pointshoal.kernels.forests import find_roots, build_spanning_forest
from pointshoal.kernels.spanning import single_linkage_labels
from pointshoal.operators.candidate_edges import pairs_to_edges
from pointshoal.operators.dendrogram import history_levels, linkage_history
from pointshoal.operators.forests import (
    EDGE_ORDER,
    LINK_SCHEMA,
    follow_links,
    link_to_roots,
    minimum_forest,
    replace_by_parent,
)
from pointshoal.operators.spanning_tree import LinkedTree, build_linked_tree
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import top_rows
from pointshoal.plans.scratch import known_row_count, materialize
from pointshoal.plans.sizing import (
    broadcast_rows,
    collect_model,
    inline_or_materialize,
    task_count,
)
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    inline_rows,
    apply_per_group,
    values,
)
from pointshoal.plans.tiling import (
    TASK_COL,
    TILE_COL,
    Tiling,
    repartition_round_robin,
    default_tile_rows,
)


def single_linkage(
    points: DataFrame,
    k: int | str,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    *,
    keep_coords: bool = False,
) -> DataFrame:
    """Merge the closest clusters until at most ``k`` remain in each group.

    ``k`` is an integer, or the name of a column that is constant within a group. Returns ``point_id``,
    ``first_point_id`` (the lowest id in the cluster) and ``cluster_id`` (numbered from 0 by ``first_point_id``).
    """
    if isinstance(k, int) and k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    k_col = lit(k) if isinstance(k, int) else col(k)
    groups = Groups(points.select(*by, "point_id", *coords, k_col.alias("_k")), by)
    schema = "point_id long, first_point_id long, cluster_id long" + (
        f", {double_columns_schema(coords)}" if keep_coords else ""
    )

    def cluster_local(rows: pa.Table) -> Columns:
        rows = rows.sort_by("point_id")
        ids = values(rows, "point_id")
        point_coords = to_coordinate_array(rows, coords)
        first_indices = single_linkage_labels(point_coords, rows["_k"][0].as_py())
        cluster_ids = np.unique(first_indices, return_inverse=True)[1]
        return {
            "point_id": ids,
            "first_point_id": ids[first_indices],
            "cluster_id": cluster_ids,
        } | dict(zip(coords, point_coords))

    def cluster_distributed(large_groups: Groups) -> DataFrame:
        k_per_group = (
            k
            if isinstance(k, int)
            else inline_or_materialize(
                large_groups.df.groupBy(*by).agg(F.max("_k").alias("k"))
            )
        )
        labels = cut_tree(build_linked_tree(large_groups, coords), k_per_group)
        return (
            labels.join(large_groups.df.drop("_k"), [*by, "point_id"])
            if keep_coords
            else labels
        )

    max_local_rows = default_tile_rows(groups, len(coords))
    return groups.by_size(
        max_local_rows,
        lambda df: apply_per_group(df, by, cluster_local, schema),
        cluster_distributed,
    )


def single_linkage_by_distance(
    points: DataFrame,
    max_step: float,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cluster points into connected components, linking pairs that are at most ``max_step`` apart.

    Returns ``point_id``, ``cluster_id`` (the lowest id in the cluster) and ``cluster_size``. Using the
    spanning tree keeps the work linear regardless of how many pairs are within the threshold.
    """
    return cluster_connected_points(points, sqrt("sq_dist") <= max_step, coords, by)


def cluster_connected_points(
    points: DataFrame,
    within_threshold: Column,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``single_linkage_by_distance``, where ``within_threshold`` is any upper-bound predicate on ``sq_dist``."""
    tree = build_linked_tree(Groups(points, by), coords)
    members = _assign_roots(
        tree, lambda links: links.withColumn("_cut", ~within_threshold)
    )
    return lookup_join(
        members, materialize(_aggregate_clusters(members, by)), [*by, "root_id"]
    ).select(
        *by,
        "point_id",
        col("first_point_id").alias("cluster_id"),
        col("n").alias("cluster_size"),
    )


def single_linkage_levels(
    points: DataFrame, max_k: int, coords: Sequence[str] = XY
) -> DataFrame:
    """Return each cluster's ``first_point_id`` and size ``n``, and the level's ``gap``, for ``k`` from 2 to ``max_k``.

    The tree is cut once into ``max_k`` clusters, and the cut links are restored one at a time to get the coarser
    levels. If the result could be too large to collect, it is derived from the full ``linkage_history`` instead.
    """
    if max_k * (max_k + 1) // 2 > broadcast_rows(points.sparkSession):
        return history_levels(linkage_history(points, coords), max_k)
    tree = build_linked_tree(Groups(points), coords)
    cuts = inline_or_materialize(_longest_links(tree, max_k - 1))
    links = collect_model(cuts).sort_by([("_rank", "descending")]).to_pylist()
    is_endpoint = col("point_id").isin(
        [link[id_col] for link in links for id_col in ("point_id", "parent_id")]
    )
    finest_clusters = _aggregate_clusters(
        _assign_roots(tree, _make_cut_marker(cuts, [])),
        [],
        collect_list(when(is_endpoint, col("point_id"))),
    )
    clusters = [
        (first_id, n, set(endpoints))
        for _, first_id, n, endpoints in finest_clusters.collect()
    ]
    levels = []
    for link in links:
        levels += [
            (len(clusters), first_id, n, link["sq_dist"] ** 0.5)
            for first_id, n, _ in clusters
        ]
        a, b = (
            cluster
            for cluster in clusters
            if cluster[2] & {link["point_id"], link["parent_id"]}
        )
        clusters = [other for other in clusters if other not in (a, b)] + [
            (min(a[0], b[0]), a[1] + b[1], a[2] | b[2])
        ]
    return inline_rows(
        points.sparkSession, levels, "k int, first_point_id long, n long, gap double"
    )


def cut_tree(tree: LinkedTree, k: int | DataFrame) -> DataFrame:
    """Cut each group's tree into at most ``k`` clusters; ``k`` may be a DataFrame of group keys and a ``k`` column."""
    by = tree.by
    max_k = k if isinstance(k, int) else k.agg(F.max("k")).first()[0]
    cuts = _longest_links(tree, max_k - 1)
    if not isinstance(k, int) and by:
        cuts = lookup_join(cuts, k, by).filter("_rank < k - 1")
    return _assign_cluster_ids(
        _assign_roots(tree, _make_cut_marker(inline_or_materialize(cuts), by)),
        by,
        max_k,
    )


def cut_history(
    points: DataFrame,
    history: DataFrame,
    k: int,
    min_size: int = 1,
    coords: Sequence[str] = XY,
) -> DataFrame:
    """Label points like ``single_linkage``, from a stored ``linkage_history`` and with a minimum cluster size.

    Only the last ``k - 1`` merges between clusters of at least ``min_size`` points each are undone. Outliers and
    smaller groups stay with the point they link to, regardless of distance. There are fewer than ``k`` clusters if
    too few merges qualify, and a cluster has fewer than ``min_size`` points only if it is the whole table.

    The labels don't depend on ``coords``. If ``points`` has these columns, it is connected per tile, which is cheaper.
    """
    if min(k, min_size) < 1:
        raise ValueError(
            f"k and the least size must be at least 1, not {k} and {min_size}."
        )
    eligible_merges = history.filter(
        least("kept_size", "absorbed_size") >= min_size
    ).select("step")
    undone_merges = inline_or_materialize(
        top_rows(eligible_merges, [], [desc("step")], k - 1, "_rank")
    )
    pairs = lookup_join(
        history, undone_merges, ["step"], "left_anti", salt=False
    ).withColumn("sq_dist", col("distance") ** 2)
    if set(coords) <= set(points.columns):
        tree = _connect_by_tile(
            points, Groups(pairs, rows=known_row_count(history)), coords
        )
    else:
        tree = LinkedTree.of(points, minimum_forest(pairs_to_edges(pairs)))
    return _assign_cluster_ids(
        _assign_roots(tree, lambda links: links.withColumn("_cut", lit(False))), [], k
    )


def _connect_by_tile(
    points: DataFrame, pairs: Groups, coords: Sequence[str]
) -> LinkedTree:
    """Build a forest with the same connectivity as ``pairs``. Nearby points mostly share a tile, so few pairs cross tiles."""
    groups = Groups(points.select("point_id", *coords))
    num_tasks = task_count(points.sparkSession, max(groups.rows, pairs.rows))
    point_tiles = materialize(
        Tiling(groups, coords).place(groups.df).select("point_id", TILE_COL)
    )
    tiled_pairs = pairs.df.select("left_id", "right_id").join(
        point_tiles.toDF("left_id", TILE_COL), "left_id", "left"
    )
    # A pair may reference points missing from the input. It can still connect other points, so hash it to any task.
    tiled_pairs = tiled_pairs.withColumn(
        TILE_COL, coalesce(TILE_COL, pmod(F.hash("left_id"), lit(num_tasks)))
    )

    def find_tile_roots(rows: pa.Table) -> Columns:
        """Return the root of each point in the tile, and of each external point in its pairs (flagged ``guest``)."""
        local_ids, left_ids, right_ids = (
            rows[name].drop_null().to_numpy()
            for name in ("point_id", "left_id", "right_id")
        )
        ids, nodes = np.unique(
            np.r_[local_ids, left_ids, right_ids], return_inverse=True
        )
        roots = find_roots(
            build_spanning_forest(len(ids), *nodes[len(local_ids) :].reshape(2, -1))[0]
        )
        nodes = np.r_[
            nodes[: len(local_ids)],
            np.setdiff1d(np.arange(len(ids)), nodes[: len(local_ids)]),
        ]
        order = np.lexsort((nodes, roots[nodes]))
        return {
            "point_id": ids[nodes[order]],
            "parent_id": ids[roots[nodes[order]]],
            "guest": order >= len(local_ids),
        }

    tiles = repartition_round_robin(
        point_tiles.unionByName(tiled_pairs, allowMissingColumns=True),
        [TILE_COL],
        num_tasks,
    )
    tile_links = materialize(
        apply_per_group(
            tiles,
            [TASK_COL, TILE_COL],
            find_tile_roots,
            f"{LINK_SCHEMA}, guest boolean",
        ).drop(TASK_COL, TILE_COL)
    )
    local_links, external_links = (
        tile_links.filter(col("guest") == is_external).drop("guest")
        for is_external in (False, True)
    )
    cross_links = replace_by_parent(
        external_links, "point_id", local_links, [], salt=False
    ).filter("point_id != parent_id")
    cross_links = cross_links.select(
        lit(0.0), least(*cross_links.columns), greatest(*cross_links.columns)
    ).toDF(*EDGE_ORDER)
    local_links = local_links.withColumn(
        "point_id", col("point_id").cast(points.schema["point_id"].dataType)
    )
    return LinkedTree(
        local_links,
        materialize(minimum_forest(pairs_to_edges(cross_links.distinct()))),
        (),
    )


def _assign_cluster_ids(members: DataFrame, by: Sequence[str], max_k: int) -> DataFrame:
    clusters = inline_or_materialize(
        top_rows(
            _aggregate_clusters(members, by),
            by,
            ["first_point_id"],
            max_k,
            "cluster_id",
        )
    )
    return lookup_join(members, clusters, [*by, "root_id"]).select(
        *by, "point_id", "first_point_id", "cluster_id"
    )


def _longest_links(tree: LinkedTree, count: int) -> DataFrame:
    return top_rows(
        tree.links(), tree.by, [desc(name) for name in EDGE_ORDER], count, "_rank"
    )


def _make_cut_marker(
    cuts: DataFrame, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    cut_flags = inline_or_materialize(
        cuts.select(*by, "point_id", lit(True).alias("_cut"))
    )
    return lambda links: lookup_join(links, cut_flags, [*by, "point_id"], "left")


def _assign_roots(
    tree: LinkedTree, mark_cuts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve each point's ``root_id``, ignoring links flagged ``_cut``: first within each tile, then across tiles."""
    by = tree.by

    def apply_cuts(links: DataFrame, *extra_cols: str) -> DataFrame:
        parent = when(col("_cut"), col("point_id")).otherwise(col("parent_id"))
        return mark_cuts(links).select(
            *by, *extra_cols, "point_id", parent.alias("parent_id")
        )

    local_links = tree.within
    if tree.tiled_points:
        tiles = repartition_round_robin(
            apply_cuts(local_links, TILE_COL),
            [*by, TILE_COL],
            task_count(local_links.sparkSession, tree.tiled_points),
        )
        local_links = apply_per_group(
            tiles, [TASK_COL, *by, TILE_COL], follow_links, LINK_SCHEMA
        )
    roots = materialize(link_to_roots(apply_cuts(tree.across), by))
    # Points that share a parent are all in one tile, so no parent is a hot key and salting is unnecessary.
    root_links = replace_by_parent(local_links, "parent_id", roots, by, salt=False)
    return materialize(
        root_links.select(*by, "point_id", col("parent_id").alias("root_id"))
    )


def _aggregate_clusters(
    members: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    size = F.count(lit(1)).alias("n")
    return members.groupBy(*by, "root_id").agg(
        F.min("point_id").alias("first_point_id"), size, *extra_aggs
    )
