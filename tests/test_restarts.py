"""Test that jobs produce the same results after restarts, duplicate deliveries and late-arriving data."""

import datetime
import os
import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from pointshoal.jobs import runs
from pointshoal.jobs.refinement import refine_centers
from pointshoal.jobs.scoring import (
    create_labeled_table,
    upsert_positions,
    read_labeled_table,
)
from pointshoal.operators.metrics import cluster_centroids
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.tasks import inline_rows
from pointshoal.queries import streams
from pointshoal.sources.tables import SCHEMAS, read_finite_rows, read_table
from pointshoal.sources.versions import Versions
from pointshoal.streaming import files, kmeans, refit, sampling, scoring
from pointshoal.streaming.feed import read_feed, replay_messages
from tests import brute_force
from tests.support import assert_rows, make_df, load, make_points_df

DAY = datetime.datetime(2026, 4, 1)


def run_out_of_order_with_crash(spark, odd_dir, tmp_path, monkeypatch, start_query):
    """Deliver the later days first, then the full feed, injecting one failure between publish and checkpoint."""
    feed = read_table(spark, odd_dir, "point_feed")
    input_dir = str(tmp_path / "inbox")
    feed.where("day(arrived_at) > 4").write.parquet(input_dir)
    start_query(read_feed(spark, input_dir)).awaitTermination()
    feed.write.mode("append").parquet(input_dir)
    original_save = Versions.save

    def save_and_crash(*args):
        original_save(*args)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Versions, "save", save_and_crash)
        start_query(read_feed(spark, input_dir)).awaitTermination()
    start_query(read_feed(spark, input_dir)).awaitTermination()
    feed.where("message_id < 50").write.mode("append").parquet(input_dir)
    start_query(read_feed(spark, input_dir)).awaitTermination()


def compute_expected_centers(data_dir):
    ids, centers, _ = load(data_dir, "centers", "cluster_id")
    feed = load(data_dir, "point_feed", "message_id")
    unique_idx = np.unique(feed.ids, return_index=True)[1]
    days = np.array([ts.date() for ts in feed.column("arrived_at")[unique_idx]])
    weights = np.ones(len(ids), int)
    for day in np.unique(days):
        coords = feed.at[unique_idx][days == day]
        labels, _ = brute_force.nearest(coords, centers)
        for center_idx in np.unique(labels):
            weighted_sum = weights[center_idx] * centers[center_idx] + coords[
                labels == center_idx
            ].sum(axis=0)
            weights[center_idx] += (labels == center_idx).sum()
            centers[center_idx] = weighted_sum / weights[center_idx]
    return list(zip(ids, *centers.T, weights))


def test_streaming_kmeans_matches_brute_force(spark, stored_dir):
    assert_rows(
        streams.stream_kmeans(spark, stored_dir), compute_expected_centers(stored_dir)
    )


def test_following_centers_after_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    centers = read_finite_rows(spark, odd_dir, "centers")
    output_dir = str(tmp_path)
    run_out_of_order_with_crash(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        lambda feed: kmeans.start_kmeans(feed, centers, output_dir),
    )
    assert_rows(
        kmeans.read_model(spark, centers, output_dir), compute_expected_centers(odd_dir)
    )


def test_streaming_kmeans_recovers_from_crash_above_broadcast_limit(
    spark, odd_dir, tmp_path, monkeypatch, limits
):
    limits(task_rows=250_000, broadcast_rows=3)
    test_following_centers_after_a_crash(spark, odd_dir, tmp_path, monkeypatch)


# With a three-row broadcast limit, single-day batches are processed in memory and multi-day batches in tables.
@pytest.mark.parametrize("broadcast_rows", [100_000, 3])
def test_streaming_kmeans_recomputes_only_days_affected_by_late_data(
    spark, tmp_path, limits, broadcast_rows
):
    limits(task_rows=250_000, broadcast_rows=broadcast_rows)
    rng = random.Random(0)
    input_dir = f"{tmp_path}/inbox"
    for batch_id, day in enumerate([0, 1, 3, 1, 4, 3, 2]):
        arrived_at = DAY + datetime.timedelta(days=day)
        messages = [
            (
                100 * batch_id + n,
                n,
                rng.gauss(day, 3),
                rng.gauss(0, 3),
                None,
                arrived_at,
            )
            for n in range(20)
        ]
        make_df(spark, messages, SCHEMAS["point_feed"], 1).write.mode("append").parquet(
            input_dir
        )
    centers = inline_rows(spark, [(1, -1.0, 0.0), (2, 2.0, 1.0)], SCHEMAS["centers"])
    models = []
    for name, bytes_per_batch in (("file by file", 1), ("at once", 1 << 30)):
        output_dir = f"{tmp_path}/{name}"
        kmeans.start_kmeans(
            read_feed(spark, input_dir, bytes_per_batch), centers, output_dir
        ).awaitTermination()
        models.append(kmeans.read_model(spark, centers, output_dir))
    assert_rows(*models)
    saved_models = Versions(spark, f"{tmp_path}/file by file/models").all()
    assert_rows(
        saved_models.groupBy("batch_id").agg(count_distinct("day")),
        enumerate([1, 1, 1, 2, 1, 2, 4]),
    )


def test_cluster_report_recovers_from_crash(spark, odd_dir, tmp_path, monkeypatch):
    model = read_finite_rows(spark, odd_dir, "representatives")
    output_dir = str(tmp_path)
    run_out_of_order_with_crash(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        lambda feed: scoring.start_cluster_report(feed, model, output_dir),
    )
    expected = cluster_centroids(
        nearest_join(read_finite_rows(spark, odd_dir, "point_feed").distinct(), model)
    )
    assert_rows(scoring.read_cluster_report(spark, output_dir), expected)


def test_sample_recovers_from_crash(spark, odd_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    run_out_of_order_with_crash(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        lambda feed: sampling.start_sample(feed, output_dir, 50),
    )
    expected_ids = sorted(
        set(load(odd_dir, "point_feed", "message_id").ids), key=brute_force.digest
    )[:50]
    assert_rows(
        sampling.read_sample(spark, output_dir).select("sample_rank", "message_id"),
        enumerate(expected_ids, start=1),
    )


def test_refit_updates_only_drifted_cluster_and_preserves_its_id(spark, tmp_path):
    rng, output_dir = random.Random(0), str(tmp_path)
    messages = [
        (
            1000 * day + n,
            cluster_id,
            rng.gauss(x, 1),
            rng.gauss(y, 1),
            None,
            DAY + datetime.timedelta(days=day),
        )
        for day, shift in enumerate([0, 12, 12])
        for n, (cluster_id, x, y) in enumerate(
            [(7, 0, 0), (9, 100, shift)] * 100 + [(9, 1e7, 0)]
        )
    ]
    model = make_df(
        spark, [(7, 0, 0.0, 0.0), (9, 0, 100.0, 0.0)], SCHEMAS["representatives"]
    )
    feed = make_df(spark, messages, SCHEMAS["point_feed"])
    policy = refit.DriftPolicy()
    replay_messages(
        feed,
        f"{output_dir}/inbox",
        lambda stream: refit.start_refitting(stream, model, output_dir, policy),
        deliveries=3,
    )

    labels = refit.read_refit_labels(spark, output_dir).toPandas()
    final_model = refit.read_refit_model(spark, output_dir).toPandas()
    assert len(labels) == len(messages) and (labels.cluster_id == labels.point_id).all()
    assert labels.groupby("batch_id").model_version.max().tolist() == [0, 0, 1]
    _, drifted_sq_dist, refitted_sq_dist = (
        labels[labels.cluster_id == 9].groupby("batch_id").sq_dist.median()
    )
    assert refitted_sq_dist < drifted_sq_dist / 20
    assert final_model[final_model.cluster_id == 7].y.tolist() == [0.0]
    assert (
        final_model[final_model.cluster_id == 9].y.between(8, 16).all()
        and final_model.x.max() < 110
    )


@pytest.mark.parametrize("batch_size", [5, 19, 200])
def test_drift_is_detected_regardless_of_batch_size(spark, tmp_path, batch_size):
    rng = random.Random(0)
    input_dir = f"{tmp_path}/inbox"
    output_dir = str(tmp_path)
    batches_per_check = -(-20 // batch_size)
    for batch_id, x in enumerate(
        [0] * batches_per_check + [50] * (batches_per_check + 1)
    ):
        messages = [
            (1000 * batch_id + n, n, rng.gauss(x, 1), rng.gauss(0, 1), None, DAY)
            for n in range(batch_size)
        ]
        make_df(spark, messages, SCHEMAS["point_feed"], 1).write.mode("append").parquet(
            input_dir
        )
    model = make_df(spark, [(7, 0, 0.0, 0.0)], SCHEMAS["representatives"])
    refit.start_refitting(
        read_feed(spark, input_dir, 1), model, output_dir, refit.DriftPolicy()
    ).awaitTermination()
    batches = refit.read_refit_labels(spark, output_dir).toPandas().groupby("batch_id")
    assert batches.model_version.max().tolist() == [0] * 2 * batches_per_check + [1]
    assert (
        batches.sq_dist.median().iloc[-1] < 5 < 2000 < batches.sq_dist.median().iloc[-2]
    )


def test_stored_feed_is_labeled_exactly_once_across_refits(spark, stored_dir):
    data_dir = os.path.join(os.path.dirname(stored_dir), "sf0.01")
    labels = streams.stream_refit_on_drift(spark, data_dir).toPandas()
    ids, coords, _ = load(data_dir, "representatives", "cluster_id")
    assert sorted(labels.message_id) == sorted(
        set(load(data_dir, "point_feed", "message_id").ids)
    )
    assert labels.model_version.max() > 0 and set(labels.cluster_id) <= set(ids)
    initial_labels = labels[labels.model_version == 0]
    assert (
        initial_labels.cluster_id.tolist()
        == ids[
            brute_force.nearest(initial_labels[["x", "y"]].to_numpy(), coords)[0]
        ].tolist()
    )


def test_stream_scoring_supports_model_above_broadcast_limit(spark, odd_dir, limits):
    feed, model = (
        read_finite_rows(spark, odd_dir, name)
        for name in ("point_feed", "representatives")
    )
    expected = (
        nearest_join(feed.distinct(), model)
        .select("message_id", "point_id", "cluster_id", "sq_dist")
        .collect()
    )
    limits(task_rows=1000, broadcast_rows=3)
    assert_rows(streams.stream_assign_to_representatives(spark, odd_dir), expected)


def test_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for new_files in ({}, {"a b.txt": "1,2\nx,y\n3,4\n"}, {}, {"c.txt": "\n"}):
        for name, content in new_files.items():
            (input_dir / name).write_text(content)
        files.start_file_ingest(spark, str(input_dir), output_dir).awaitTermination()
    assert_rows(
        files.summarize_ingest(spark, output_dir),
        [("a b.txt", 2, 1, 2.0, 3.0), ("c.txt", 0, 1, None, None)],
    )


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upsert_ignores_stale_and_duplicate_loads(spark, tmp_path, compact_every):
    model = make_df(spark, [(1, 0.0, 0.0), (2, 10.0, 0.0)], SCHEMAS["centers"])
    table_path = str(tmp_path)
    later_ts = DAY + datetime.timedelta(hours=1)
    newer_rows = [
        (1, 0, 9.0, 0.0, later_ts, later_ts),
        (2, 5, 1.0, 0.0, None, later_ts),
    ]
    stale_rows = [(3, 0, 2.0, 0.0, DAY, later_ts), (4, 0, 3.0, 0.0, None, later_ts)]
    create_labeled_table(make_points_df(spark, [(1, 0), (8, 0)]), model, table_path)
    for load_id, load_rows in (
        (1, newer_rows),
        (2, stale_rows),
        (2, stale_rows),
        (3, newer_rows),
    ):
        upsert_positions(
            make_df(spark, load_rows, SCHEMAS["point_feed"]),
            model,
            table_path,
            load_id,
            compact_every,
        )
        expected = [
            (0, 9.0, 0.0, 2, 1, "updated"),
            (1, 8.0, 0.0, 2, 2, "kept"),
            (5, 1.0, 0.0, 1, None, "inserted"),
        ]
        assert_rows(read_labeled_table(spark, table_path), expected)


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    model = make_df(spark, [(1, 0.0, 0.0)], SCHEMAS["centers"])
    table_path = str(tmp_path)
    create_labeled_table(
        make_points_df(spark, [(n, 0) for n in range(1000)]), model, table_path
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    messages = [(n, n, 0.0, 1.0, DAY, DAY) for n in range(10)]
    upsert_positions(
        make_df(spark, messages, SCHEMAS["point_feed"]), model, table_path, 1
    )
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 10
    )
    assert_rows(
        read_labeled_table(spark, table_path).groupBy("outcome").count(),
        [("kept", 990), ("updated", 10)],
    )


def test_versioned_store_finds_versions_across_buckets(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    for version in (7, 999, 1000, 52_000):
        store.save(version, spark.range(version, version + 1, numPartitions=1))
    assert (store.last_number(), store.count(after=7), 1000 in store) == (
        52_000,
        3,
        True,
    )
    assert_rows(store.latest(up_to=51_999, count=2), [(999,), (1000,)])


def test_restarted_queue_preserves_completed_runs(spark, tmp_path):
    requests = make_df(
        spark, [(1, 5, 2, 1.0), (2, 5, 0, 1.0), (3, 5, 2, 1.0)], SCHEMAS["run_requests"]
    )
    initial_lines, updated_lines = (
        make_df(
            spark, [("f", n, f"{n},0") for n in range(size)], SCHEMAS["point_lines"]
        )
        for size in (3, 4)
    )
    runs.process_runs(
        requests, initial_lines, str(tmp_path), batch_size=2, max_batches=1
    )
    runs.process_runs(requests, updated_lines, str(tmp_path))
    outcomes = runs.read_run_outcomes(spark, str(tmp_path)).select(
        "run_id", "status", "sample_size"
    )
    assert_rows(outcomes, [(1, "done", 3), (2, "rejected", None), (3, "done", 4)])
    assert_rows(
        runs.read_run_reports(spark, str(tmp_path)).groupBy("run_id").agg(F.sum("n")),
        [(1, 3), (3, 4)],
    )


def test_refinement_resumes_from_saved_state(spark, tmp_path):
    points = make_points_df(spark, [(0, 0), (4, 0)])
    centers = make_df(spark, [(1, 9.0, 0.0)], SCHEMAS["centers"])
    refine_centers(points, centers, str(tmp_path), 1)
    history = refine_centers(points, centers.limit(0), str(tmp_path), 2)
    assert_rows(history, [(1, 1, 2, 106.0, 2.0, 0.0), (2, 1, 2, 8.0, 2.0, 0.0)])


def test_failed_write_is_not_published(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    with pytest.raises(Exception, match="midway"):
        store.save(
            0, spark.range(9).selectExpr("if(id < 8, id, raise_error('midway')) AS id")
        )
    assert store.latest() is None
    store.save(0, spark.range(2))
    store.save(0, spark.range(5))
    assert_rows(store.all(), [(0,), (1,)])
