import itertools
import math
from collections import Counter

import numpy as np

from pointshoal.queries import representatives
from tests import brute_force
from tests.support import assert_rows, load, load_lines, read_table_rows


def sample_unique_points(lines, points, fraction):
    return np.unique(points[brute_force.sample_mask(lines, fraction)] + 0.0, axis=0)


def test_representative_clustering_job_from_files(spark, data_dir):
    lines, points = load_lines(data_dir)
    report = brute_force.report(
        points,
        brute_force.representative_labels(
            points, sample_unique_points(lines, points, 0.002)
        )[0],
    )
    total = sum(row[-1] for row in report)
    assert_rows(
        representatives.representative_clustering_job(spark, data_dir),
        [(*row, total) for row in report],
    )


def test_submitted_runs(spark, data_dir):
    lines, points = load_lines(data_dir)

    def compute_run_result(n_reps, k, fraction):
        if None in (n_reps, k, fraction) or min(n_reps, k) < 1 or not 0 < fraction <= 1:
            return "rejected", None, None, None
        sample = sample_unique_points(lines, points, fraction)
        if len(sample) < k:
            return "sample_too_small", len(sample), None, None
        report = brute_force.report(
            points, brute_force.representative_labels(points, sample, k, n_reps)[0]
        )
        return "done", len(sample), len(report), sum(row[-1] for row in report)

    expected = [
        (row.pop("run_id"), *compute_run_result(**row))
        for row in read_table_rows(data_dir, "run_requests")
    ]
    assert_rows(
        representatives.representative_clustering_runs(spark, data_dir), expected
    )


def test_representative_clustering_labels(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    labels, sq_dist = brute_force.representative_labels(
        points, points[brute_force.sample_mask(ids, 0.002)]
    )
    assert_rows(
        representatives.representative_clustering_labels(spark, data_dir),
        zip(ids, labels, sq_dist),
    )


def test_representative_clustering_by_group(spark, data_dir):
    expected = [
        (set_id, *row)
        for set_id, (_, points, _) in load(
            data_dir, "set_points", required="set_id"
        ).groups("set_id")
        for row in brute_force.report(
            points, brute_force.representative_labels(points, points)[0]
        )
    ]
    assert_rows(
        representatives.representative_clustering_by_group(spark, data_dir), expected
    )


def test_select_representatives(spark, data_dir):
    expected = [
        (cluster_id, rank, ids[idx], *points[idx], distance)
        for cluster_id, (ids, points, _) in load(
            data_dir, "labeled_points", required="cluster_id"
        ).groups("cluster_id")
        for rank, (idx, distance) in enumerate(brute_force.farthest_first(points, 5))
    ]
    assert_rows(representatives.select_representatives(spark, data_dir), expected)


def test_counts_points_assigned_to_shrunk_representatives(spark, data_dir):
    labeled = load(data_dir, "labeled_points", required="cluster_id")
    labels, rep_indices, reps = brute_force.representatives(
        labeled.at, labeled.column("cluster_id")
    )
    ranks = np.arange(len(labels)) - np.searchsorted(labels, labels)
    assigned_counts, _ = brute_force.compute_cluster_costs(
        load(data_dir, "points").at, reps
    )
    expected = zip(labels, ranks, labeled.ids[rep_indices], *reps.T, assigned_counts)
    assert_rows(
        representatives.shrink_representatives_and_score(spark, data_dir), expected
    )


def test_settings_sweep(spark, data_dir):
    labeled = load(data_dir, "labeled_points", required="cluster_id")
    held_out = brute_force.sample_mask(labeled.ids, 0.2)
    true_labels = labeled.column("cluster_id")
    expected = []
    for n_reps, percent in itertools.product([2, 5, 10, 20], [10, 20, 40, 70]):
        labels, _, reps = brute_force.representatives(
            labeled.at[~held_out], true_labels[~held_out], n_reps, percent / 100
        )
        is_correct = (
            labels[brute_force.nearest(labeled.at[held_out], reps)[0]]
            == true_labels[held_out]
        )
        expected.append(
            (n_reps, percent, len(is_correct), is_correct.sum(), is_correct.mean())
        )
    assert_rows(
        representatives.representative_settings_sweep(spark, data_dir), expected
    )


def test_stability_over_seeds(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    samples = {
        seed: points[brute_force.sample_mask(ids, 0.002, seed)]
        for seed in range(42, 47)
    }
    labels = {
        seed: brute_force.representative_labels(points, sample)[0]
        for seed, sample in samples.items()
        if len(sample)
    }

    def count_same_cluster_pairs(*labelings):
        return sum(math.comb(n, 2) for n in Counter(zip(*labelings)).values())

    expected = [(seed, 0, 0, None, None) for seed in samples if seed not in labels]
    for seed, seed_labels in labels.items():
        report = brute_force.report(points, seed_labels)
        discordant_pairs = (
            count_same_cluster_pairs(seed_labels)
            + count_same_cluster_pairs(labels[42])
            - 2 * count_same_cluster_pairs(seed_labels, labels[42])
        )
        total = sum(row[-1] for row in report)
        expected.append(
            (
                seed,
                len(samples[seed]),
                len(report),
                total,
                1 - discordant_pairs / math.comb(len(points), 2),
            )
        )
    assert_rows(representatives.sample_stability(spark, data_dir), expected)


def test_farthest_first_centers(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    indices, distances = map(list, zip(*brute_force.farthest_first(points, 25)))
    expected = zip(
        itertools.count(),
        ids[indices],
        *points[indices].T,
        distances,
        brute_force.compute_cluster_costs(points, points[indices])[0]
    )
    assert_rows(representatives.farthest_first_centers(spark, data_dir), expected)
