"""Hyperparameter tuning: the number of clusters, the best restart, representative settings and sample stability."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
)

from pointshoal.functions.draws import is_sampled
from pointshoal.functions.geometry import XY
from pointshoal.operators.agreement import rand_indices
from pointshoal.operators.ensembles import score_models, with_labels
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.metrics import cluster_centroids, combine_centroids
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    fit_representatives,
    with_settings,
)
from pointshoal.operators.representatives import (
    select_representatives,
    shrink_representatives,
)
from pointshoal.operators.silhouette import model_silhouettes
from pointshoal.operators.starts import sample_random_rows
from pointshoal.plans.joins import with_global_aggregates
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.plans.tasks import inline_rows


def best_of_restarts(
    points: DataFrame,
    k: int,
    attempts: int,
    coords: Sequence[str] = XY,
    *,
    seed: int = 42,
    max_iter: int = 1000,
) -> DataFrame:
    """Score k-means models from independent random initializations (``start_ids``) and flag the lowest cost as ``is_best``."""
    initial_centers = sample_random_rows(points, [k] * attempts, coords, seed)
    start_ids = array(
        *(
            lit(centers["point_id"].to_pylist()).cast("array<long>")
            for centers in initial_centers
        )
    )
    models = kmeans(
        points, [k] * attempts, coords, start=initial_centers, max_iter=max_iter
    )
    scored = with_global_aggregates(
        inline_or_materialize(score_models(points, models, coords)),
        _best=min_by("model", struct("cost", "model")),
    )
    extra_cols = {
        "is_best": col("model") == col("_best"),
        "start_ids": start_ids[col("model")],
    }
    return scored.withColumns(extra_cols).drop("_best")


def choose_k(
    points: DataFrame, ks: Sequence[int], coords: Sequence[str] = XY, *, seed: int = 1
) -> DataFrame:
    """Fit k-means for every k, and flag the centers of the k with the highest ``silhouette`` as ``chosen``."""
    scored = inline_or_materialize(
        model_silhouettes(points, kmeans(points, ks, coords, seed=seed), coords)
    )
    scored = with_global_aggregates(
        scored, _best=max_by("k", struct("silhouette", -col("k")))
    )
    return scored.withColumn("chosen", col("k") == col("_best")).drop("_best")


def sweep_representative_settings(
    labeled: DataFrame,
    rep_counts: Sequence[int],
    shrink_percents: Sequence[int],
    coords: Sequence[str] = XY,
    *,
    held_out: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Grid-search the settings, reporting how accurately the training set's representatives predict held-out labels.

    A smaller set of representatives is a prefix of a larger one, so one traversal and one scoring pass cover the grid.
    """
    grid = [
        (model_id, *params)
        for model_id, params in enumerate(
            itertools.product(rep_counts, shrink_percents)
        )
    ]
    settings = inline_rows(
        labeled.sparkSession, grid, "model int, n_reps int, shrink_percent int"
    )
    is_test = is_sampled(col("point_id"), held_out, seed)
    reps = select_representatives(labeled.filter(~is_test), max(rep_counts), coords)
    reps = reps.withColumn("model", explode(sequence(lit(0), lit(len(grid) - 1))))
    reps = reps.join(broadcast(settings), "model").filter("rep_rank < n_reps")
    models = inline_or_materialize(
        shrink_representatives(reps, col("shrink_percent") / 100, coords, ["model"])
    )

    predictions = with_labels(labeled.filter(is_test), models, coords).select(
        "cluster_id", explode_outer("labels")
    )
    counts = predictions.groupBy("col.model").agg(
        count(lit(1)).alias("n"),
        count_if(col("col.cluster_id") == col("cluster_id")).alias("n_correct"),
    )
    counts = inline_or_materialize(counts)
    scores = (
        settings.join(counts, "model", "left")
        .withColumn("n_test", counts.select(F.max("n")).scalar())
        .fillna(0)
    )
    accuracy = try_divide("n_correct", "n_test").alias("accuracy")
    return scores.select("n_reps", "shrink_percent", "n_test", "n_correct", accuracy)


def sample_stability(
    points: DataFrame,
    seeds: Sequence[int],
    settings: RepresentativeSettings,
    coords: Sequence[str] = XY,
) -> DataFrame:
    """Cluster once per seed and compare each result with that of the first seed.

    Returns each ``seed`` with its ``sample_size``, ``n_clusters``, ``total_sse`` and ``rand_index``.
    One pass draws all samples, and a second labels the points with all models.
    """
    points_by_seed = points.withColumn("model", explode(lit(list(seeds))))
    samples = materialize(
        points_by_seed.filter(
            is_sampled(col("point_id"), settings.fraction, col("model"))
        )
    )
    models = fit_representatives(
        with_settings(samples, settings), settings.shrink, coords, ["model"]
    )
    baseline = map_from_entries("labels")[seeds[0]].alias("baseline")
    labeled = with_labels(points.select(*coords), models, coords).select(
        *coords, baseline, "labels"
    )
    contingency = labeled.select(*coords, "baseline", inline("labels"))
    contingency = inline_or_materialize(
        cluster_centroids(contingency, coords, ["model", "cluster_id", "baseline"])
    )

    sample_sizes = samples.groupBy("model").agg(count(lit(1)).alias("sample_size"))
    clusters_by_model = combine_centroids(
        contingency, coords, ["model", "cluster_id"]
    ).groupBy("model")
    model_stats = clusters_by_model.agg(
        count(lit(1)).alias("n_clusters"), F.sum("sse").alias("total_sse")
    )
    agreement = rand_indices(
        contingency.filter("baseline IS NOT NULL"), "baseline", "cluster_id", ["model"]
    )
    report = inline_rows(points.sparkSession, [(seed,) for seed in seeds], "model int")
    for metrics_df in (
        sample_sizes,
        model_stats,
        agreement.select("model", "rand_index"),
    ):
        report = report.join(broadcast(metrics_df), "model", "left")
    return report.fillna(0, ["sample_size", "n_clusters"]).withColumnRenamed(
        "model", "seed"
    )
