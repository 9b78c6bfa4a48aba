import numpy as np
import pytest

from pointshoal.functions.geometry import XY
from pointshoal.jobs.clustering import run_comparison
from pointshoal.operators import kmeans as fitting
from pointshoal.operators.starts import sample_random_rows
from pointshoal.queries import files, kmeans
from pointshoal.sources.tables import read_finite_rows
from tests import brute_force
from tests.support import assert_kmeans_quality, assert_rows, make_df, load, load_lines

CENTER_COLS = ["center_x", "center_y"]


def test_kmeans_parallel_init(spark, data_dir):
    points = load(data_dir, "points").at
    model = kmeans.kmeans_parallel(spark, data_dir).toPandas()
    assert_kmeans_quality(model, points, k=5)
    assert (model.n_points == len(points)).all()
    assert model.sse.sum() == pytest.approx(model.cost[0])


def test_restarts_match_lloyd_from_sampled_centers_and_select_lowest_cost(
    spark, data_dir
):
    (ids, points, _), result = (
        load(data_dir, "points"),
        kmeans.kmeans_random_restarts(spark, data_dir).toPandas(),
    )
    assert (
        sorted(set(result.attempt)) == [1, 2, 3, 4, 5]
        and len(set(map(tuple, result.start_ids))) == 5
    )
    for _, attempt in result.sort_values("cluster_id").groupby("attempt"):
        centers = attempt[CENTER_COLS].to_numpy()
        sampled_ids = attempt.start_ids.iloc[0]
        initial_centers = np.array(
            list(dict.fromkeys(map(tuple, points[np.searchsorted(ids, sampled_ids)])))
        )
        assert len(set(sampled_ids)) == 5
        assert np.allclose(
            centers,
            sorted(
                brute_force.lloyd(
                    points, initial_centers, attempt.rounds.iloc[0]
                ).tolist()
            ),
        )
        assert np.abs(brute_force.lloyd_step(points, centers) - centers).max() < 0.01
    assert set(result[result.is_best].attempt) == {
        result.sort_values(["cost", "attempt"]).attempt.iloc[0]
    }


def test_best_restart_meets_quality_bound_when_outliers_do_not_dominate_cost(
    spark, stored_dir
):
    result = kmeans.kmeans_random_restarts(spark, stored_dir).toPandas()
    assert_kmeans_quality(
        result[result.is_best], load(stored_dir, "points").at, k=5, factor=3
    )


def test_predicts_with_loaded_model(spark, data_dir):
    ids, points, _ = load(data_dir, "points")
    rows = kmeans.kmeans_predict(spark, data_dir).collect()
    model = dict(
        sorted({(row.cluster_id, (row.center_x, row.center_y)) for row in rows})
    )
    centers = np.array(list(model.values()))
    nearest_idx, sq_dist = brute_force.nearest(points, centers)
    assert_rows(
        rows,
        zip(
            ids,
            *points.T,
            np.array(list(model))[nearest_idx],
            *centers[nearest_idx].T,
            sq_dist,
        ),
    )
    assert set(model) <= set(
        range(25)
    ) and sq_dist.sum() <= 1.5 * brute_force.best_kmeans_cost(points, 25)


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    points, (ids, centers, _) = load(data_dir, "points").at, load(
        data_dir, "centers", "cluster_id"
    )
    expected = []
    for iteration in range(1, 21):
        sizes, sse = brute_force.compute_cluster_costs(points, centers)
        centers = brute_force.lloyd_step(points, centers)
        expected += [(iteration, *row) for row in zip(ids, sizes, sse, *centers.T)]
    assert_rows(kmeans.kmeans_warm_start_resume(spark, data_dir), expected)


def test_fits_one_model_per_group(spark, data_dir):
    expected = []
    for set_id, (ids, points, _) in load(
        data_dir, "set_points", required="set_id"
    ).groups("set_id"):
        centers = brute_force.lloyd(
            points, brute_force.init_centers_by_hash(ids, points, 5), 20
        )
        expected += [
            (set_id, *row)
            for row in zip(
                range(5),
                *centers.T,
                *brute_force.compute_cluster_costs(points, centers),
            )
        ]
    assert_rows(kmeans.kmeans_by_group(spark, data_dir), expected)


def test_computes_one_cost_curve_per_group(spark, data_dir):
    expected = []
    for set_id, (ids, points, _) in load(
        data_dir, "set_points", required="set_id"
    ).groups("set_id"):
        for k in range(2, 11):
            centers = brute_force.lloyd(
                points, brute_force.init_centers_by_hash(ids, points, k), 20
            )
            expected.append(
                (set_id, k, len(centers), brute_force.nearest(points, centers)[1].sum())
            )
    assert_rows(kmeans.cost_curve_by_group(spark, data_dir), expected)


def test_cost_curve_from_files(spark, data_dir):
    lines, points = load_lines(data_dir)
    sample = points[brute_force.sample_mask(lines, 0.01)]
    result = kmeans.cost_curve_job(spark, data_dir).toPandas()
    assert (
        set(result.k) == set(range(2, 11)) and (result.sample_size == len(sample)).all()
    )
    for k, model in result.groupby("k"):
        assert_kmeans_quality(model, sample, k)


def test_cost_curve_from_table(spark, odd_dir):
    ids, points, _ = load(odd_dir, "points")
    is_sampled = brute_force.sample_mask(ids, 0.01)
    sample = points[is_sampled]
    costs = dict(kmeans.cost_curve(spark, odd_dir).collect())
    assert sorted(costs) == list(range(2, 11))
    sample_df = make_df(
        spark,
        zip(ids[is_sampled].tolist(), *sample.T.tolist()),
        "point_id long, x double, y double",
    )
    for k, model in fitting.kmeans(sample_df, range(2, 11)).toPandas().groupby("k"):
        assert costs[k] == pytest.approx(
            brute_force.nearest(sample, model[["x", "y"]].to_numpy())[1].sum()
        )
        assert costs[k] <= 1.5 * brute_force.best_kmeans_cost(sample, k)


def test_random_init_converges_and_reports_correct_costs(spark, data_dir):
    points = load(data_dir, "points").at
    model = kmeans.kmeans_random(spark, data_dir).toPandas().sort_values("cluster_id")
    (sampled_rows,) = sample_random_rows(
        read_finite_rows(spark, data_dir, "points"), [25], XY, seed=42
    )
    centers = model[CENTER_COLS].to_numpy()
    sizes, sse = brute_force.compute_cluster_costs(points, centers)
    assert len(sampled_rows) == 25 and len(centers) == len(
        {(row["x"], row["y"]) for row in sampled_rows.to_pylist()}
    )
    assert np.abs(brute_force.lloyd_step(points, centers) - centers).max() < 0.01
    assert (
        model.n.tolist() == sizes.tolist()
        and np.allclose(model.sse, sse)
        and np.allclose(model.cost, sse.sum())
    )


def test_comparison_selects_lower_sse_method_at_elbow(spark, data_dir, tmp_path):
    (lines, points), input_dir = load_lines(data_dir), files.export_point_files(
        spark, data_dir
    )
    report = (
        run_comparison(spark, input_dir, str(tmp_path), strict=False)
        .toPandas()
        .sort_values("cluster_id")
    )
    sample = points[brute_force.sample_mask(lines, 0.01)]
    total_sse = report.groupby(["stage", "k"]).total_sse.first()
    k = min(
        range(3, 10),
        key=lambda k: total_sse["curve", k]
        + k * (total_sse["curve", 2] - total_sse["curve", 10]) / 8,
    )
    assert set(zip(report.chosen_k, report.sample_size, report.n_points)) == {
        (k, len(sample), len(points))
    }
    for (stage, _), model in report[report.stage != "representative"].groupby(
        ["stage", "k"]
    ):
        sizes, sse = brute_force.compute_cluster_costs(
            sample if stage == "curve" else points, model[CENTER_COLS].to_numpy()
        )
        assert model.n.tolist() == sizes.tolist() and np.allclose(
            model.total_sse, sse.sum()
        )

    best_stage = (
        "merged"
        if total_sse["merged", k] < total_sse.get(("representative", k), np.inf)
        else "representative"
    )
    assert (report.is_best == (report.stage == best_stage)).all() and (
        report.stage == "merged"
    ).sum() == k
    best_clusters = report[report.is_best & (report.n > 0)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/labels").groupBy("cluster_id").count(),
        zip(best_clusters.cluster_id, best_clusters.n),
    )


def test_selects_k_with_highest_silhouette(spark, data_dir):
    points = load(data_dir, "points").at
    result = kmeans.choose_k_by_silhouette(spark, data_dir).toPandas()
    scores = {}
    for k, model in result.sort_values("cluster_id").groupby("k"):
        labels, _ = brute_force.nearest(points, model[CENTER_COLS].to_numpy())
        scores[k] = brute_force.silhouette_scores(points, labels, power=2).mean()
        assert model.n.tolist() == np.bincount(labels, minlength=k).tolist()
        assert model.silhouette.tolist() == pytest.approx([scores[k]] * k)
    assert (
        sorted(scores) == list(range(2, 11)) and (result.n_points == len(points)).all()
    )
    assert set(result[result.chosen].k) == {max(scores, key=scores.get)}
