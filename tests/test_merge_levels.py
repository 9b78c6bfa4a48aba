"""Merge tree tables and their per-level costs match brute-force merging and scoring of each level."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal import cli
from pointshoal.kernels.timelines import CenterTimeline
from pointshoal.operators import merge_levels
from pointshoal.operators.merge_tree import merge_tree
from pointshoal.queries import kmeans, merging
from pointshoal.sources.models import save_model
from pointshoal.sources.tables import read_finite_rows
from tests import brute_force
from tests.support import assert_rows, make_df, load, make_points_df

RNG = np.random.default_rng(5)
MODELS = {
    "a dense clump and ties": np.vstack(
        [RNG.normal(size=(100, 2)) / 1000, RNG.integers(-9, 9, size=(200, 2))]
    ),
    "a chain of falling ids": np.outer(3.0 ** np.arange(20, 0, -1), [1e-9, 0.0]),
    "one spot": np.ones((5, 2)),
    "one center": np.ones((1, 2)),
    "no center": np.ones((0, 2)),
}
POINTS = np.vstack(
    [
        RNG.normal(size=(150, 2)) / 1000,
        RNG.integers(-24, 24, size=(250, 2)) / 2,
        np.ones((200, 2)),
        [[900.0, 5.0]],
    ]
)


def make_merge_tree_df(spark, centers):
    rows = [(i, *center) for i, center in enumerate(centers.tolist())]
    return merge_tree(make_df(spark, rows, "cluster_id long, x double, y double"))


def brute_force_history(centers):
    return brute_force.merge_thousands(range(len(centers)), centers, 1)[2]


def brute_force_tree(centers):
    active = {
        i: {"id": i, "at": center, "born": 0, "distance": None, "leaves": [i]}
        for i, center in enumerate(centers)
    }
    merged_nodes = []
    for step, (survivor_id, absorbed_id, distance, *midpoint) in enumerate(
        brute_force_history(centers), start=1
    ):
        children = active[survivor_id], active.pop(absorbed_id)
        merged_nodes += [(child, step, distance) for child in children]
        leaves = children[0]["leaves"] + children[1]["leaves"]
        active[survivor_id] = {
            "id": survivor_id,
            "at": midpoint,
            "born": step,
            "distance": distance,
            "leaves": leaves,
        }
    for node, end_step, parent_dist in merged_nodes + [
        (root, len(centers), None) for root in active.values()
    ]:
        first_leaf = min(map(active[0]["leaves"].index, node["leaves"]))
        yield node["id"], *node["at"], node["born"], end_step, node[
            "distance"
        ], parent_dist, first_leaf, len(node["leaves"])


def brute_force_levels(points, centers):
    if not len(centers):
        return
    active, (propagated_labels, sq_dist) = dict(
        enumerate(centers)
    ), brute_force.nearest(points, centers)
    yield len(centers), None, float(sq_dist.sum()), 0
    for survivor_id, absorbed_id, distance, *midpoint in brute_force_history(centers):
        del active[absorbed_id]
        active[survivor_id], propagated_labels[propagated_labels == absorbed_id] = (
            midpoint,
            survivor_id,
        )
        nearest_idx, sq_dist = brute_force.nearest(
            points, np.array(list(active.values()))
        )
        yield len(active), distance, float(sq_dist.sum()), (
            np.array(list(active))[nearest_idx] != propagated_labels
        ).sum()


@pytest.mark.parametrize("shape", MODELS)
def test_merge_tree_and_level_costs(spark, shape):
    tree_df = make_merge_tree_df(spark, MODELS[shape])
    assert_rows(tree_df, brute_force_tree(MODELS[shape]))
    assert_rows(
        merge_levels.score_merge_tree(make_points_df(spark, POINTS), tree_df),
        brute_force_levels(POINTS, MODELS[shape]),
        1e-12,
    )


@pytest.mark.parametrize("points", [POINTS, POINTS[:0]], ids=["points", "no points"])
def test_level_costs_when_tree_exceeds_task_limit(spark, limits, monkeypatch, points):
    centers = MODELS["a dense clump and ties"]
    starts = []
    original_in_tiles = merge_levels._in_tiles
    tree_df = make_merge_tree_df(spark, centers)
    limits(task_rows=80, broadcast_rows=60)
    monkeypatch.setattr(
        merge_levels,
        "_in_tiles",
        lambda *args: starts.append(args[2]) or original_in_tiles(*args),
    )
    assert_rows(
        merge_levels.score_merge_tree(make_points_df(spark, points), tree_df),
        brute_force_levels(points, centers),
        1e-12,
    )
    assert 2 <= len(starts) <= 4


def test_codebook_levels(spark, data_dir):
    model_df = (
        kmeans.fit_codebook(read_finite_rows(spark, data_dir, "points"))
        .orderBy("cluster_id")
        .select("x", "y")
    )
    expected = brute_force_levels(
        load(data_dir, "points").at, np.array(model_df.collect())
    )
    assert_rows(merging.codebook_level_costs(spark, data_dir), expected)


def test_cli_saves_tree_and_levels(spark, odd_dir, tmp_path):
    centers_df = read_finite_rows(spark, odd_dir, "centers")
    save_model(centers_df, f"{tmp_path}/model")
    cli.merge_levels(
        spark, f"{tmp_path}/model", f"{odd_dir}/points.parquet", f"{tmp_path}/out"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/tree").count() == 2 * centers_df.count() - 1
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/levels"),
        merging.merge_level_costs(spark, odd_dir),
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.integers(0, 4)] * 2, st.integers(0, 12), *[st.integers(1, 5)] * 2
        ),
        min_size=1,
    )
)
def test_timeline_nearest_handles_ties_and_steps_without_centers(center_rows):
    x, y, starts, durations, merge_dists = np.array(center_rows).T
    centers = np.stack([x, y], axis=1) * 1.0
    points = np.array([[0.0, 0.0], [2.0, 2.0], [1.5, 4.0], [-70.0, 2.0]])
    spans = (
        CenterTimeline(centers.T, starts, starts + durations, merge_dists / 2)
        .nearest(points.T)
        .T
    )
    expected = []
    for step in range((starts + durations).max()):
        if len(
            active := np.flatnonzero((starts <= step) & (step < starts + durations))
        ):
            expected += [
                (i, step, active[idx])
                for i, idx in enumerate(brute_force.nearest(points, centers[active])[0])
            ]
    assert sorted(
        (i, step, center)
        for i, center, start, stop in spans
        for step in range(start, stop)
    ) == sorted(expected)


def test_nearest_by_block_matches_per_point_search():
    def expand_spans(spans):
        return sorted(
            (i, step, center)
            for i, center, start, stop in spans
            for step in range(start, stop)
        )

    rng = np.random.default_rng(2)
    starts = rng.choice([0, 1, 2, 3, 4, 12, 13], 400)
    points = rng.integers(-10, 90, size=(2, 5000)) / 2
    timeline = CenterTimeline(
        rng.integers(0, 40, size=(2, 400)) * 1.0,
        starts,
        starts + rng.integers(1, 5, 400),
        np.ones(400),
    )
    block_spans = [
        (indices[i], *rest)
        for indices, spans in timeline.nearest_by_block(points)
        for i, *rest in spans.T
    ]
    assert expand_spans(block_spans) == expand_spans(timeline.nearest(points).T)


@pytest.mark.parametrize(
    ("task_rows", "reach", "leaves_some"),
    [(1000, None, False), (250, None, True), (1000, 0.6, True)],
    ids=["all at once", "crowded tiles", "short reach"],
)
def test_large_input_is_scored_in_one_pass_or_by_fallback(
    spark, limits, monkeypatch, task_rows, reach, leaves_some
):
    centers = MODELS["a dense clump and ties"]
    fallback_inputs = []
    original_fallback = merge_levels._in_stretches
    points = np.vstack(
        [POINTS, np.random.default_rng(3).integers(-40, 40, size=(1500, 2)) / 4]
    )
    schema = "cluster_id long, x double, y double, born int, died int, distance double, gap double"
    tree_df = make_df(
        spark, brute_force_tree(centers), f"{schema}, first_leaf long, n_leaves long"
    )
    limits(task_rows=task_rows)
    monkeypatch.setattr(
        merge_levels, "MERGES_IN_REACH", reach or merge_levels.MERGES_IN_REACH
    )
    monkeypatch.setattr(
        merge_levels,
        "_in_stretches",
        lambda *args: fallback_inputs.append(args[0]) or original_fallback(*args),
    )
    assert_rows(
        merge_levels.score_merge_tree(make_points_df(spark, points), tree_df),
        brute_force_levels(points, centers),
        1e-12,
    )
    assert bool(fallback_inputs) == leaves_some and all(
        unscored.rows < len(points) for unscored in fallback_inputs
    )
