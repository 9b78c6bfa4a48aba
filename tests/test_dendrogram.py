"""Test that the single-linkage hierarchy matches sequential merging along minimum spanning tree edges."""

import math

import numpy as np
import pytest

from pointshoal.kernels.spanning import single_linkage_labels, minimum_spanning_edges
from pointshoal.operators import dendrogram
from pointshoal.operators.dendrogram import (
    history_levels,
    history_from_links,
    linkage_history,
)
from pointshoal.operators.forests import EDGE_SCHEMA, minimum_forest
from pointshoal.operators.linkage import cut_history, single_linkage_levels
from pointshoal.queries import linkage
from tests import brute_force
from tests.support import assert_rows, make_df, load, make_points_df

HISTORY_SCHEMA = (
    "step long, kept_id long, absorbed_id long, kept_size long, absorbed_size long, left_id long, right_id long, "
    "distance double"
)
RNG = np.random.default_rng(5)
BLOBS = [
    RNG.normal(size=(size, 2)) + center
    for size, center in ((30, 0), (20, 15), (12, 40))
]
BLOBS_WITH_OUTLIERS = np.vstack(
    [*BLOBS, [(-900, 0), (-901, 0), (500, 500), (0, -2000)]]
)


def build_history_sequentially(ids, edges):
    roots, history = np.arange(len(ids)), []
    for step, (sq_dist, a, b) in enumerate(edges, 1):
        kept_root, absorbed_root = sorted(roots[[a, b]])
        sizes = (int((roots == root).sum()) for root in (kept_root, absorbed_root))
        history.append(
            (
                step,
                ids[kept_root],
                ids[absorbed_root],
                *sizes,
                ids[a],
                ids[b],
                math.sqrt(sq_dist),
            )
        )
        roots[roots == absorbed_root] = kept_root
    return history


def brute_force_cut(points, k, min_size):
    edges = brute_force.spanning_tree(points)
    split_steps = [
        row[0]
        for row in reversed(build_history_sequentially(range(len(points)), edges))
        if min(row[3:5]) >= min_size
    ]
    remaining_edges = [
        edge for step, edge in enumerate(edges, 1) if step not in split_steps[: k - 1]
    ]
    return np.asarray(brute_force.connected_components(len(points), remaining_edges))


def brute_force_levels(points, max_k):
    edges = brute_force.spanning_tree(points)
    return [
        (k, root, size, math.sqrt(edges[1 - k][0]))
        for k in range(2, min(max_k, len(points)) + 1)
        for root, size in zip(
            *np.unique(
                brute_force.connected_components(len(points), edges[: 1 - k]),
                return_counts=True,
            )
        )
    ]


def make_history_df(spark, points):
    return make_df(
        spark,
        build_history_sequentially(
            range(len(points)), brute_force.spanning_tree(points)
        ),
        HISTORY_SCHEMA,
    )


def test_single_linkage_history_matches_brute_force(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    assert_rows(
        linkage.single_linkage_history(spark, data_dir),
        build_history_sequentially(ids, brute_force.spanning_tree(points)),
    )


def test_single_linkage_min_size_matches_brute_force(spark, stored_dir):
    ids, points, _ = load(stored_dir, "points")
    roots = brute_force_cut(points, 5, math.ceil(len(ids) / 100))
    assert_rows(
        linkage.single_linkage_min_size(spark, stored_dir),
        zip(ids, ids[roots], brute_force.renumber_labels(roots)),
    )


@pytest.mark.parametrize("coords", [("x", "y"), ("a", "b", "c")])
def test_history_handles_ties_and_duplicate_points_across_tiles(spark, limits, coords):
    limits(task_rows=90)
    rng = np.random.default_rng(1)
    points = rng.permutation(
        np.vstack(
            [rng.integers(0, 14, (200, len(coords))), np.full((100, len(coords)), 7.0)]
        )
    )
    expected = build_history_sequentially(
        range(len(points)), brute_force.spanning_tree(points)
    )
    assert_rows(
        linkage_history(make_points_df(spark, points, coords), coords), expected
    )


def test_history_handles_chain_and_star_graphs_without_broadcast(spark, limits):
    limits(task_rows=8, broadcast_rows=3)
    # The last edge to merge is at the bottom of a chain of increasing weights and must traverse the entire chain.
    ascending_chain = [(n, n + 1, float(n or 99)) for n in range(7)]
    descending_chain = [(n, n + 1, 40.0 - n) for n in range(8, 14)] + [(14, 7, 0.5)]
    star = [(n, 3, n * 7 % 11 + 0.25) for n in range(15, 60)]
    edges = [
        (a, b, weight, min(a, b), max(a, b))
        for a, b, weight in ascending_chain + descending_chain + star
    ]
    expected = build_history_sequentially(range(60), sorted(edge[2:] for edge in edges))
    assert_rows(history_from_links(make_df(spark, edges, EDGE_SCHEMA)), expected)


@pytest.mark.parametrize(
    ("k", "min_size", "sizes"),
    [(3, 1, [1, 2, 63]), (3, 10, [13, 20, 33]), (9, 20, [33, 33]), (1, 1, [66])],
)
def test_min_size_prevents_outliers_from_forming_clusters(spark, k, min_size, sizes):
    points = BLOBS_WITH_OUTLIERS
    roots = brute_force_cut(BLOBS_WITH_OUTLIERS, k, min_size)
    labels_df = cut_history(
        make_points_df(spark, points), make_history_df(spark, points), k, min_size
    )
    assert_rows(
        labels_df, zip(range(len(points)), roots, brute_force.renumber_labels(roots))
    )
    assert sorted(np.unique(roots, return_counts=True)[1]) == sizes


@pytest.mark.parametrize("max_k", [1, 20, 10**6])
def test_history_levels_match_brute_force(spark, limits, max_k):
    limits(task_rows=50, broadcast_rows=30)
    assert_rows(
        history_levels(make_history_df(spark, BLOBS_WITH_OUTLIERS), max_k),
        brute_force_levels(BLOBS_WITH_OUTLIERS, max_k),
    )


def test_single_linkage_levels_with_max_k_above_collect_limit(spark):
    points = BLOBS[2]
    assert_rows(
        single_linkage_levels(make_points_df(spark, points), max_k=200_000),
        brute_force_levels(points, 200_000),
    )


def build_large_history(points):
    edges, _ = minimum_spanning_edges(points.T)
    return build_history_sequentially(
        range(len(points)), zip(edges.sq_dist, edges.left, edges.right)
    )


def test_most_merges_are_resolved_within_tiles(spark, limits, monkeypatch):
    limits(task_rows=5000)
    points = np.random.default_rng(2).random((20_000, 2)).round(3)
    edge_counts = []
    jump_tables = dendrogram.jump_tables
    monkeypatch.setattr(
        dendrogram,
        "jump_tables",
        lambda df: edge_counts.append(df.count()) or jump_tables(df),
    )
    assert_rows(
        linkage_history(make_points_df(spark, points)), build_large_history(points)
    )
    assert max(edge_counts) < len(points) / 2


def test_cut_connects_most_points_within_tiles(spark, limits, monkeypatch):
    limits(task_rows=1500)
    points = np.random.default_rng(3).random((6000, 2)).round(2)
    edge_counts = []

    def spy_minimum_forest(edges_df):
        edge_counts.append(edges_df.count())
        return minimum_forest(edges_df)

    monkeypatch.setattr(
        "pointshoal.operators.linkage.minimum_forest", spy_minimum_forest
    )
    labels_df = cut_history(
        make_points_df(spark, points),
        make_df(spark, build_large_history(points), HISTORY_SCHEMA),
        40,
    )
    roots = single_linkage_labels(points.T, 40)
    assert_rows(
        labels_df, zip(range(len(points)), roots, brute_force.renumber_labels(roots))
    )
    assert max(edge_counts) < len(points) / 10


@pytest.mark.parametrize("columns", [("point_id", "x", "y"), ("point_id",)])
def test_cut_labels_point_subset_with_or_without_coordinates(spark, limits, columns):
    limits(task_rows=10)
    points_df = (
        make_points_df(spark, BLOBS_WITH_OUTLIERS)
        .filter("point_id % 2 = 1")
        .select(*columns)
    )
    ids = np.arange(1, len(BLOBS_WITH_OUTLIERS), 2)
    roots = brute_force_cut(BLOBS_WITH_OUTLIERS, 3, 10)[1::2]
    min_ids = np.array([ids[roots == root].min() for root in roots])
    labels_df = cut_history(
        points_df, make_history_df(spark, BLOBS_WITH_OUTLIERS), 3, 10
    )
    assert_rows(labels_df, zip(ids, min_ids, brute_force.renumber_labels(min_ids)))
