"""Test that every query handles empty and single-row input tables."""

import datetime

import pytest

from tests import odd_tables
from tests.support import all_queries

NOON = datetime.datetime(2026, 4, 1, 12)
SINGLE_ROW_TABLES = {
    "point_lines": [("a.txt", 1, "1,2")],
    "points": [(1, None, 1.0, 2.0)],
    "point_feed": [(1, 1, 1.0, 2.0, NOON, NOON)],
    "labeled_points": [(1, 1, 1.0, 2.0)],
    "set_points": [(1, 1, 1.0, 2.0, None)],
    "set_centers": [(1, 1, 1.0, 2.0)],
    "feature_vectors": [(1, [1.0] * 16, 1)],
    "embeddings": [(1, [1.0] * 64, 1)],
    "centers": [(1, 1.0, 2.0)],
    "representatives": [(1, 0, 1.0, 2.0)],
    "cluster_merges": [(1, 1, 1)],
    "run_requests": [(1, 1, 1, 1.0)],
}
# Reports that return one row per setting, regardless of the input.
FIXED_ROW_COUNTS = {
    "labeled_sse": 1,
    "representative_settings_sweep": 16,
    "sample_stability": 5,
}
SINGLE_POINT_ROW_COUNTS = FIXED_ROW_COUNTS | {
    "overcluster_merge_job": 2,
    "kmeans_random_restarts": 5,
    "choose_k_by_silhouette": 9,
    "cost_curve_by_group": 9,
    "vector_cost_curve": 9,
    "cluster_map": 11,
    "kmeans_warm_start_resume": 20,
    "embedding_cluster_report": 64,
}
# These queries need two points, an invalid or unlabeled row, or a non-empty sample (the single point is not sampled).
SINGLE_POINT_EMPTY_QUERIES = """
    approx_vector_nearest_labeled approx_vector_spanning_tree closest_pair cluster_gaps cluster_outliers cost_curve
    cost_curve_job merge_closest_history pairwise_distances quarantine_bad_lines representative_clustering_job
    representative_clustering_labels sample_points single_linkage_levels spanning_tree_edges
    vector_representative_clustering choose_k_and_compare_job median_linkage_history single_linkage_history
""".split()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def one_row_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("one_row"), SINGLE_ROW_TABLES)


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables(spark, empty_dir, name):
    assert len(all_queries()[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", all_queries())
def test_single_row_tables(spark, one_row_dir, name):
    expected = (
        0
        if name in SINGLE_POINT_EMPTY_QUERIES
        else SINGLE_POINT_ROW_COUNTS.get(name, 1)
    )
    assert all_queries()[name](spark, one_row_dir).count() == expected
