import numpy as np
import pytest

from pointshoal.jobs.reduction import run_model_merge, run_projection
from pointshoal.operators.projection import principal_axes
from pointshoal.queries.vectors import project_vector_files_job
from pointshoal.sources.tables import SCHEMAS
from pointshoal.sources.text import read_points
from tests.support import assert_rows, make_df, make_points_df, read_table_rows


def compute_pca_projection(points):
    centered = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    components = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return (
        centered @ np.transpose(components),
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def test_projection_matches_svd(spark, data_dir):
    rows = read_table_rows(data_dir, "feature_vectors")
    vectors = {
        row["vector_id"]: np.array((row["features"] or [])[:16], float) for row in rows
    }
    valid = {
        key: vector
        for key, vector in vectors.items()
        if np.isfinite(vector).sum() == 16
    }
    projected, variance_ratio = compute_pca_projection(np.array(list(valid.values())))
    assert_rows(
        project_vector_files_job(spark, data_dir),
        [(key, *point, variance_ratio) for key, point in zip(valid, projected)],
    )


@pytest.mark.parametrize(
    ("scale", "offset"), [(1.0, 2.0**40), (2.0**900, 0.0), (2.0**-900, 0.0)]
)
def test_principal_axes_are_stable_at_extreme_offsets_and_scales(spark, scale, offset):
    points = np.random.default_rng(0).integers(-9, 9, size=(200, 3)) @ np.array(
        [[3.0, 1, 0], [0, 2, 1], [0, 0, 1]]
    )
    points_df = make_points_df(spark, points * scale + offset, "abc")
    projection, (expected, variance_ratio) = principal_axes(
        points_df, "abc"
    ), compute_pca_projection(points)
    assert projection.kept_share == pytest.approx(variance_ratio)
    assert np.allclose(
        np.array(sorted(projection.apply(points_df).collect()))[:, 1:] / scale,
        expected,
        atol=1e-3,
    )


def test_strict_mode_rejects_malformed_vectors_and_accepts_projected_output(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        "1,0,0,1e-9\n2,4e12,1,0,note\n3,1,5,2\n4,1,2\n"
    )
    with pytest.raises(Exception, match="too_few_fields"):
        run_projection(spark, f"{tmp_path}/in", f"{tmp_path}/failed", 3)
    points_df = run_projection(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", 3, strict=False
    )
    assert_rows(
        read_points(spark, f"{tmp_path}/out/points").select("x", "y"),
        points_df.select("x", "y"),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("centers", "carried", "error"),
    [
        ([], [(1, None), (9, None)], None),
        ([(1, 3.0, 0.0), (2, 3.0, 0.0)], [(1, 3.0), (9, None)], 13.0),
    ],
    ids=["no centers", "centers on one spot"],
)
def test_model_without_mergeable_pairs_is_unchanged(
    spark, tmp_path, centers, carried, error
):
    labeled_df = make_df(
        spark, [(1, 1, 0.0, 0.0), (2, 9, 1.0, 0.0)], SCHEMAS["labeled_points"]
    )
    result_df = run_model_merge(
        make_df(spark, centers, SCHEMAS["centers"]), labeled_df, 1, str(tmp_path)
    )
    assert_rows(
        result_df.select("cluster_id", "center_x", "total_sse"),
        [(*row, error) for row in carried],
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/model"), centers)
    assert_rows(spark.read.parquet(f"{tmp_path}/error"), [(error,)])
