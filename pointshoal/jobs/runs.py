"""A resumable queue of representative-clustering run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lit, sequence, when

from pointshoal.functions.draws import digest_threshold, sampling_digest
from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.functions.parsing import extract_point_text
from pointshoal.jobs.clustering import sample_lines
from pointshoal.operators.ensembles import with_labels
from pointshoal.operators.metrics import cluster_centroids
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    fit_representatives,
)
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.plans.tasks import inline_rows
from pointshoal.sources.text import parse_points
from pointshoal.sources.versions import Versions

RUN_PARAMETERS = ("n_reps", "k", "fraction")
OUTCOME_COLUMNS = ("run_id", "status", "sample_size", "n_clusters", "total_sse")
RECORD_SCHEMA = (
    "run_id long, status string, sample_size long, n_clusters long, total_sse double, "
    "cluster_id long, n long, center_x double, center_y double, sse double"
)


def process_runs(
    requests: DataFrame,
    lines: DataFrame,
    results_path: str,
    *,
    batch_size: int = 16,
    max_batches: int | None = None,
) -> None:
    """Process requests that have no outcome in ``results_path`` yet, stopping after ``max_batches`` batches if set.

    All runs in a batch share two scans of the lines. Their outcomes and reports are committed
    together, so an interruption loses at most the current batch.
    """
    spark, n_batches = requests.sparkSession, 0
    while max_batches is None or n_batches < max_batches:
        pending_df = requests.join(
            read_run_outcomes(spark, results_path), "run_id", "left_anti"
        )
        batch = (
            pending_df.orderBy("run_id")
            .select("run_id", *RUN_PARAMETERS)
            .head(batch_size)
        )
        if batch:
            Versions(spark, results_path).append(_run_batch(batch, lines))
        if len(batch) < batch_size:
            return
        n_batches += 1


def read_run_outcomes(spark: SparkSession, results_path: str) -> DataFrame:
    """Return one row per processed run, with a ``status`` of ``rejected``, ``sample_too_small`` or ``done``."""
    return _read_records(spark, results_path).select(*OUTCOME_COLUMNS).distinct()


def read_run_reports(spark: SparkSession, results_path: str) -> DataFrame:
    """Return the cluster report of every successful run."""
    return (
        _read_records(spark, results_path)
        .filter("status = 'done'")
        .drop("status", "sample_size", "n_clusters")
    )


def _read_records(spark: SparkSession, results_path: str) -> DataFrame:
    return Versions(spark, results_path).all() or inline_rows(spark, [], RECORD_SCHEMA)


def _is_valid_request(
    n_reps: int | None, k: int | None, fraction: float | None
) -> bool:
    try:
        RepresentativeSettings(k, n_reps, fraction)
    except (TypeError, ValueError):
        return False
    return True


def _run_batch(batch: list, lines: DataFrame) -> DataFrame:
    """Run a batch and return one record per run and cluster. Runs with identical parameters share a model."""
    spark = lines.sparkSession
    valid_runs = {
        run_id: tuple(params) for run_id, *params in batch if _is_valid_request(*params)
    }
    rejected_rows = [
        (request.run_id, "rejected", *[None] * 8)
        for request in batch
        if request.run_id not in valid_runs
    ]
    rejected_df = inline_rows(spark, rejected_rows, RECORD_SCHEMA)
    if not valid_runs:
        return rejected_df
    param_sets = sorted(set(valid_runs.values()))
    run_model_ids = [
        (run_id, param_sets.index(params)) for run_id, params in valid_runs.items()
    ]
    results = lookup_join(
        _evaluate_models(param_sets, lines),
        inline_rows(spark, run_model_ids, "run_id long, model int"),
        ["model"],
    )
    return rejected_df.unionByName(results.select(*rejected_df.columns)).hint(
        "rebalance"
    )


def _evaluate_models(param_sets: list[tuple], lines: DataFrame) -> DataFrame:
    defaults = RepresentativeSettings()
    param_rows = [
        (model_id, n_reps, k, digest_threshold(fraction))
        for model_id, (n_reps, k, fraction) in enumerate(param_sets)
    ]
    params_df = inline_rows(
        lines.sparkSession, param_rows, "model int, n_reps int, k int, bound string"
    )
    largest_sample = sample_lines(
        lines, max(fraction for _, _, fraction in param_sets), defaults.seed
    )
    digest = sampling_digest(extract_point_text(col("line_text")), defaults.seed)
    distinct_points = materialize(
        largest_sample.groupBy(*XY).agg(F.min(digest).alias("digest"))
    )
    candidates = distinct_points.withColumn(
        "model", explode(sequence(lit(0), lit(len(param_sets) - 1)))
    )
    samples = lookup_join(candidates, params_df, ["model"]).filter("digest < bound")

    sample_sizes = samples.groupBy("model").agg(count(lit(1)).alias("sample_size"))
    status = when(col("sample_size") < col("k"), "sample_too_small").otherwise("done")
    status_df = inline_or_materialize(
        params_df.join(sample_sizes, "model", "left")
        .fillna(0)
        .withColumn("status", status)
    )
    eligible_samples = lookup_join(
        samples,
        inline_or_materialize(status_df.filter("status = 'done'")),
        ["model"],
        "left_semi",
    )
    models = fit_representatives(eligible_samples, defaults.shrink, by=["model"])

    labeled_df = with_labels(
        parse_points(lines, strict=False).select(*XY), models
    ).select(*XY, inline("labels"))
    clusters = inline_or_materialize(
        cluster_centroids(labeled_df, by=["model", "cluster_id"]).withColumnsRenamed(
            prefix_coords("center", XY)
        )
    )
    totals = clusters.groupBy("model").agg(
        count(lit(1)).alias("n_clusters"), F.sum("sse").alias("total_sse")
    )
    return status_df.join(totals, "model", "left").join(clusters, "model", "left")
