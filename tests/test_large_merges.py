"""Groups that exceed the per-task center limit produce the same history as sequential pairwise merging."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal.functions.geometry import XY
from pointshoal.kernels import arrays, cascades
from pointshoal.kernels.centers import midpoint_merges
from pointshoal.operators.merge_rounds import TASK_ROWS_PER_CENTER, MergeRounds
from pointshoal.operators.merging import merge_centers
from pointshoal.plans.scratch import materialize
from tests import brute_force
from tests.support import assert_rows, make_df

RNG = np.random.default_rng(11)
DATASETS = {
    "even": RNG.random((5000, 2)),
    "whole numbers": RNG.permutation(
        np.unique(RNG.integers(0, 150, size=(5000, 2)), axis=0)
    )
    * 1.0,
    "clumps": np.vstack(
        [RNG.normal(size=(2000, 2)) * 9, RNG.normal(size=(2000, 2)) + 5, [[1e6, 1e6]]]
    ),
    "heavy tails": np.random.default_rng(3).standard_cauchy((3500, 2)),
    "one chain of ties": np.outer(np.arange(3001), [1.0, 0.0]),
}


def make_centers_df(spark, groups):
    rows = [
        (group, i, *center)
        for group, centers in groups.items()
        for i, center in enumerate(centers.tolist())
    ]
    return make_df(spark, rows, "g string, cluster_id long, x double, y double")


def outcome(at, k, skip_zero=False):
    active, survivors, history = brute_force.merge_thousands(
        range(len(at)), at, k, skip_zero
    )
    absorbed = [
        (b, step, a, dist, survivors[b], *midpoint)
        for step, (a, b, dist, *midpoint) in enumerate(history, 1)
    ]
    return absorbed + [
        (key, None, None, None, key, *center) for key, center in active.items()
    ]


def test_region_round_matches_sequential_merges_until_conflict(spark):
    centers_df = materialize(
        make_centers_df(spark, DATASETS).selectExpr(
            "*", "0 AS _done", "9999L AS _allowed"
        )
    )
    merges = (
        MergeRounds(XY, ["g"], limit=2600, skip_zero=False)
        .by_regions(centers_df)
        .drop("survivor_id")
        .collect()
    )
    counts = {shape: sum(row.g == shape for row in merges) for shape in DATASETS}
    for shape, centers in DATASETS.items():
        history = brute_force.merge_thousands(
            range(len(centers)), centers, len(centers) - counts[shape]
        )[2]
        expected = [
            (shape, b, step, a, *rest) for step, (a, b, *rest) in enumerate(history, 1)
        ]
        assert_rows([row for row in merges if row.g == shape], expected)
    # In the chain, each merge depends on the previous one, so a tile cannot determine its pairs locally.
    assert (
        min(counts["even"], counts["whole numbers"]) > 600
        and min(counts["clumps"], counts["heavy tails"]) > 100
    )
    assert counts["one chain of ties"] == 0


@pytest.mark.parametrize("skip_zero", [False, True])
def test_region_rounds_produce_full_history_without_batch_fallback(
    spark, limits, monkeypatch, skip_zero
):
    limits(task_rows=TASK_ROWS_PER_CENTER * 3200)
    monkeypatch.setattr(
        MergeRounds,
        "by_closest_batch",
        lambda *_: pytest.fail("The regions gained too little."),
    )
    centers = RNG.permutation(
        np.vstack(
            [DATASETS["even"][:3700], DATASETS["even"][:200], DATASETS["even"][:50]]
        )
    )
    merged_df = merge_centers(
        make_centers_df(spark, {"": centers}).drop("g"), 5, skip_zero=skip_zero
    )
    assert_rows(merged_df, outcome(centers, 5, skip_zero))


def test_merging_duplicate_centers_stops_at_k(spark, limits):
    limits(task_rows=TASK_ROWS_PER_CENTER * 50, broadcast_rows=10)
    centers = RNG.permutation(
        np.vstack([np.ones((400, 2)), RNG.integers(0, 6, size=(200, 2))])
    )
    assert_rows(
        merge_centers(make_centers_df(spark, {"": centers}).drop("g"), 100),
        outcome(centers, 100),
    )


def test_batch_merging_with_skip_zero_stops_when_no_pairs_remain(spark, limits):
    limits(task_rows=TASK_ROWS_PER_CENTER * 24)
    groups = {
        "one spot": np.ones((30, 2)),
        "few spots": RNG.integers(0, 3, size=(28, 2)) * 1.0,
    }
    expected = [
        (group, *row)
        for group, centers in groups.items()
        for row in outcome(centers, 2, skip_zero=True)
    ]
    assert_rows(
        merge_centers(make_centers_df(spark, groups), 2, by=["g"], skip_zero=True),
        expected,
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2)), min_size=1, max_size=25),
    st.booleans(),
)
def test_midpoint_merges_with_duplicates_match_brute_force(locations, skip_zero):
    centers = np.array(locations, dtype=float)
    merges = [
        (m.kept, m.absorbed, np.sqrt(m.sq_dist), *m.midpoint)
        for m in midpoint_merges(centers.T, skip_zero)
    ]
    for reference_merge in (brute_force.merge, brute_force.merge_thousands):
        assert merges == reference_merge(range(len(centers)), centers, 1, skip_zero)[2]


STAGED_MERGE_DATASETS = {
    shape: centers[-900:] for shape, centers in DATASETS.items()
} | {
    "a full grid with copies": np.random.default_rng(4).integers(0, 30, size=(900, 2))
    * 1.0,
    "tenths in space": np.random.default_rng(5).integers(0, 11, size=(700, 3)) * 0.1,
    "the last digit": 2.0**52 + np.random.default_rng(6).integers(0, 60, size=(700, 2)),
    "a crowded spot": np.vstack([DATASETS["even"][:600], np.full((200, 2), 0.5)]),
}


@pytest.mark.parametrize("skip_zero", [False, True])
@pytest.mark.parametrize("shape", STAGED_MERGE_DATASETS)
def test_staged_merges_match_sequential_merges(shape, skip_zero):
    staged, sequential = (
        [
            (m.kept, m.absorbed, m.sq_dist, *m.midpoint)
            for m in merge(STAGED_MERGE_DATASETS[shape].T, skip_zero)
        ]
        for merge in (cascades.ordered_merges, midpoint_merges)
    )
    assert staged == sequential


def test_ordered_merges_avoid_full_scan_per_merge(monkeypatch):
    distance_counts = []

    def record_distances(a, b):
        distance_counts.append((sq_dist := arrays.squared_distances(a, b)).size)
        return sq_dist

    for module in ("cascades", "centers"):
        monkeypatch.setattr(
            f"pointshoal.kernels.{module}.squared_distances", record_distances
        )
    merges = list(
        cascades.ordered_merges(np.random.default_rng(7).normal(size=(2, 20_000)))
    )
    assert len(merges) == 19_999 and sum(distance_counts) < 200 * len(merges)


def test_tile_size_scales_with_group_size(spark):
    centers = np.random.default_rng(8).random((40_000, 2))
    centers_df = materialize(
        make_centers_df(spark, {"": centers}).selectExpr(
            "*", "0 AS _done", "99999L AS _allowed"
        )
    )
    rows = (
        MergeRounds(XY, ["g"], limit=1300, skip_zero=False)
        .by_regions(centers_df)
        .drop("survivor_id")
        .collect()
    )
    merges = zip(range(1, len(rows) + 1), cascades.ordered_merges(centers.T))
    assert_rows(
        rows,
        [
            ("", m.absorbed, step, m.kept, np.sqrt(m.sq_dist), *m.midpoint)
            for step, m in merges
        ],
    )
    assert len(rows) > len(centers) / 2
