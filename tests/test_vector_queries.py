import math

import numpy as np

from pointshoal.queries import vectors
from tests import brute_force
from tests.support import assert_kmeans_quality, assert_rows, load


def load_vectors(data_dir):
    return load(data_dir, "feature_vectors", "vector_id")


def test_single_linkage(spark, data_dir):
    ids, coords, _ = load_vectors(data_dir)
    assert_rows(
        vectors.vector_single_linkage(spark, data_dir),
        zip(ids, brute_force.single_linkage(coords, 5)),
    )


def test_representative_clustering(spark, data_dir):
    ids, coords, _ = load_vectors(data_dir)
    labels, sq_dist = brute_force.representative_labels(
        coords, coords[brute_force.sample_mask(ids, 0.02)]
    )
    assert_rows(
        vectors.vector_representative_clustering(spark, data_dir),
        zip(ids, labels, sq_dist),
    )


def test_overcluster_and_merge(spark, data_dir):
    ids, coords, _ = load_vectors(data_dir)
    fitted_centers = brute_force.lloyd(
        coords, brute_force.init_centers_by_hash(ids, coords, 25), 1000, 1e-4
    )
    merged_centers, _, _ = brute_force.merge(range(25), fitted_centers, 5)
    nearest_idx, sq_dist = brute_force.nearest(
        coords, np.array(list(merged_centers.values()))
    )
    expected = zip(
        ids,
        brute_force.nearest(coords, fitted_centers)[0],
        np.array(list(merged_centers))[nearest_idx],
        sq_dist,
    )
    assert_rows(vectors.vector_overcluster_merge(spark, data_dir), expected)


def test_cost_curve(spark, data_dir):
    coords = load_vectors(data_dir).at
    result = vectors.vector_cost_curve(spark, data_dir).toPandas()
    assert (
        set(result.k) == set(range(2, 11)) and (result.n_vectors == len(coords)).all()
    )
    for k, model in result.groupby("k"):
        assert_kmeans_quality(model, coords, k)


def test_approximate_neighbor_distances_are_within_ten_percent_of_exact(
    spark, data_dir
):
    table = load_vectors(data_dir)
    labels = table.column("hand_label")
    is_labeled = np.array([label is not None for label in labels])
    result = (
        vectors.approx_vector_nearest_labeled(spark, data_dir)
        .toPandas()
        .sort_values("vector_id")
    )
    neighbor_idx = np.searchsorted(table.ids, result.neighbor_id)
    assert result.vector_id.tolist() == table.ids[~is_labeled].tolist()
    assert result.predicted.tolist() == labels[neighbor_idx].tolist()
    assert np.allclose(
        result.distance,
        np.linalg.norm(table.at[~is_labeled] - table.at[neighbor_idx], axis=1),
    )
    assert (
        result.distance
        <= 1.1
        * np.sqrt(brute_force.nearest(table.at[~is_labeled], table.at[is_labeled])[1])
    ).all()


def test_approximate_tree_spans_all_vectors_and_is_nearly_minimal(
    spark, data_dir, limits
):
    limits(task_rows=4096)
    ids, coords, _ = load_vectors(data_dir)
    result = vectors.approx_vector_spanning_tree(spark, data_dir).toPandas()
    left, right = np.searchsorted(ids, [result.left_id, result.right_id])
    assert len(result) == len(ids) - 1 and (left < right).all()
    assert not brute_force.connected_components(
        len(ids), zip(result.distance, left, right)
    ).any()
    assert np.allclose(
        result.distance, np.linalg.norm(coords[left] - coords[right], axis=1)
    )
    assert result.distance.sum() <= 1.05 * sum(
        math.sqrt(edge[0]) for edge in brute_force.spanning_tree(coords)
    )
