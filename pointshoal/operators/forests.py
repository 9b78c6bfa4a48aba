"""Compute minimum spanning forests of edge tables and resolve their roots.

An edge table has the endpoints ``point_id`` and ``parent_id``, plus the ``EDGE_ORDER`` columns, which identify
the original point pair that the edge represents. A forest is an edge table with at most one row per
``point_id``. Below any weight threshold, its links form the same clusters as the pairs they represent, so
clusters can be found by following links to their roots.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from pointshoal.kernels.forests import find_roots, build_spanning_forest
from pointshoal.plans.groups import Groups, first_per_group, union_all
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_step, release
from pointshoal.plans.sizing import task_rows
from pointshoal.plans.tasks import Columns, apply_per_group, values

EDGE_ORDER = ("sq_dist", "left_id", "right_id")
EDGE_COLUMNS = ("point_id", "parent_id", *EDGE_ORDER)
LINK_SCHEMA = "point_id long, parent_id long"
PAIR_SCHEMA = "sq_dist double, left_id long, right_id long"
EDGE_SCHEMA = f"{LINK_SCHEMA}, {PAIR_SCHEMA}"
# Edges are much cheaper to process than points, so a task can hold more of them.
EDGES_PER_TASK_ROW = 8


def minimum_forest(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the minimum spanning forest of each group.

    While a group has too many edges for one task, run Boruvka rounds: every node selects its minimum-weight
    edge and the resulting trees are contracted into single nodes, which at least halves the node count.
    """
    max_task_edges = EDGES_PER_TASK_ROW * task_rows(edges.sparkSession)
    edges = materialize(edges.select(*by, *EDGE_COLUMNS))
    forests = []
    while True:
        small_groups, large_groups = Groups(edges, by).split(max_task_edges)
        local_forests = (
            []
            if small_groups is None
            else [apply_per_group(small_groups, by, _build_local_forest, EDGE_SCHEMA)]
        )
        if large_groups is None:
            return union_all(forests + local_forests)
        forests += map(
            materialize, [*local_forests, _min_weight_links(large_groups.df, by)]
        )
        previous_edges = edges
        edges, _ = materialize_step(
            edges.sparkSession,
            partial(_contract_edges, large_groups.df, forests[-1], by),
        )
        release(previous_edges)


def link_to_roots(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace every ``parent_id`` with the root of its tree. Roots have either no row or a self-link."""
    return Groups(links.select(*by, "point_id", "parent_id"), by).by_size(
        EDGES_PER_TASK_ROW * task_rows(links.sparkSession),
        light=lambda df: apply_per_group(df, by, follow_links, LINK_SCHEMA),
        heavy=lambda groups: _compress_paths(groups.df, by),
    )


def follow_links(links: pa.Table) -> Columns:
    """Resolve each link to the farthest ancestor reachable through the links in this task."""
    links = links.sort_by("point_id")
    ids = values(links, "point_id")
    parents = values(links, "parent_id")
    parent_idx = np.minimum(np.searchsorted(ids, parents), len(ids) - 1)
    last_link_idx = find_roots(
        np.where(ids[parent_idx] == parents, parent_idx, np.arange(len(ids)))
    )
    return {"point_id": ids, "parent_id": parents[last_link_idx]}


def replace_by_parent(
    df: DataFrame, column: str, links: DataFrame, by: Sequence[str], salt: bool = True
) -> DataFrame:
    """Replace each id in ``column`` with its parent, leaving ids without a parent unchanged."""
    parents = links.select(
        *by, col("point_id").alias(column), col("parent_id").alias("_parent")
    )
    joined = lookup_join(df, parents, [*by, column], "left", salt=salt)
    return joined.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _build_local_forest(edges: pa.Table) -> Columns:
    edges = edges.sort_by([(name, "ascending") for name in EDGE_ORDER])
    nodes, endpoints = np.unique(
        [values(edges, "point_id"), values(edges, "parent_id")], return_inverse=True
    )
    parent, edge_indices = build_spanning_forest(len(nodes), *endpoints.reshape(2, -1))
    non_roots = np.flatnonzero(edge_indices >= 0)
    pairs = {name: edges[name].take(edge_indices[non_roots]) for name in EDGE_ORDER}
    return {"point_id": nodes[non_roots], "parent_id": nodes[parent[non_roots]]} | pairs


def _min_weight_links(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Link each node along its minimum-weight edge. If two nodes select the same edge, one remains a root."""
    reversed_edges = edges.select(
        *by,
        col("parent_id").alias("point_id"),
        col("point_id").alias("parent_id"),
        *EDGE_ORDER,
    )
    min_edges = first_per_group(
        edges.unionByName(reversed_edges), [*by, "point_id"], EDGE_ORDER
    )
    return first_per_group(min_edges, [*by, "left_id", "right_id"], ["parent_id"])


def _contract_edges(edges: DataFrame, links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace both endpoints of every edge with their roots and keep the minimum-weight edge per pair of roots."""
    roots = materialize(link_to_roots(links, by))
    contracted = materialize(replace_by_parent(edges, "point_id", roots, by))
    contracted = replace_by_parent(contracted, "parent_id", roots, by).filter(
        "point_id != parent_id"
    )
    endpoints = {
        "point_id": least("point_id", "parent_id"),
        "parent_id": greatest("point_id", "parent_id"),
    }
    return first_per_group(
        contracted.withColumns(endpoints), [*by, *endpoints], EDGE_ORDER
    )


def _compress_paths(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace parents with grandparents until convergence (pointer jumping), halving the depth in each round."""

    def link_to_grandparents() -> DataFrame:
        return replace_by_parent(
            links.withColumn("_before", col("parent_id")), "parent_id", links, by
        )

    to_release = []
    while True:
        updated_links, metrics = materialize_step(
            links.sparkSession,
            link_to_grandparents,
            moved=expr("count_if(parent_id != _before)"),
        )
        release(*to_release)
        links, to_release = updated_links.drop("_before"), [updated_links]
        if not metrics["moved"]:
            return links
