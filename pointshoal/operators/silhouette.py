"""Compute silhouette scores without pairwise distances between all points.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the other members of its
cluster and ``b`` is its smallest mean distance to the members of another cluster. Undefined scores are 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.kernels.arrays import squared_distances
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.operators.ensembles import with_labels
from pointshoal.operators.metrics import cluster_centroids, squared_errors
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.summaries import weighted_summary
from pointshoal.plans.groups import union_all
from pointshoal.plans.joins import with_global_aggregates
from pointshoal.plans.pairs import cluster_pairs
from pointshoal.plans.scratch import materialize, materialize_step
from pointshoal.plans.sizing import collect_model, fits_broadcast, inline_or_materialize
from pointshoal.plans.tasks import Columns, to_coordinate_array, apply_per_chunk, values


def silhouette_by_cluster(labeled: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Return each cluster's size ``n`` and exact squared-distance ``silhouette``, plus the ``overall`` score.

    The mean squared distance to a cluster is the squared distance to its centroid plus its variance.
    Adding the standard deviation as an extra coordinate therefore reduces ``b`` to a nearest-neighbor search.
    """
    variance = (col("sse") / col("n")).alias("variance")
    clusters = inline_or_materialize(
        cluster_centroids(labeled, coords).select("cluster_id", *coords, "n", variance)
    )
    augmented_centroids = clusters.select(
        col("cluster_id").alias("_other"), *coords, sqrt("variance").alias("_lift")
    )
    augmented_points = labeled.select("cluster_id", *coords, lit(0.0).alias("_lift"))
    with_b = nearest_join(
        augmented_points,
        augmented_centroids,
        ["_other"],
        coords=[*coords, "_lift"],
        excluding="cluster_id",
        how="left",
    )
    with_errors = squared_errors(
        with_b.withColumnRenamed("sq_dist", "b"), clusters, coords
    )
    a = try_divide((col("sq_dist") + col("variance")) * col("n"), col("n") - 1)
    scores = with_errors.groupBy("cluster_id", "n").agg(
        avg(_silhouette_score(a, col("b"))).alias("silhouette")
    )
    return with_global_aggregates(
        inline_or_materialize(scores),
        overall=F.sum(col("silhouette") * col("n")) / F.sum("n"),
    )


def model_silhouettes(
    points: DataFrame, models: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Add each center's point count ``n`` and each model's exact mean ``silhouette`` to a table of k-means models.

    One pass computes cluster statistics for all models, and a second scores every point against them. Models that
    are too large to broadcast together are scored sequentially using joins.
    """
    if not fits_broadcast(models):
        model_dfs = (
            models.filter(col("model") == model_id)
            for (model_id,) in models.select("model").distinct().collect()
        )
        return union_all(
            materialize_step(
                points.sparkSession, partial(_score_model, points, model_df, coords)
            )[0]
            for model_df in model_dfs
        )
    keys = ["model", "cluster_id"]
    labeled = with_labels(points.select(*coords), models, coords).select(
        *coords, inline("labels")
    )
    clusters = cluster_centroids(labeled, coords, keys).withColumnsRenamed(
        prefix_coords("_mean", coords)
    )
    with_stats = inline_or_materialize(
        models.join(broadcast(clusters), keys, "left").fillna(0, ["n"])
    )
    centers = collect_model(with_stats.filter("n > 0")).sort_by(
        [(key, "ascending") for key in keys]
    )
    model_ids = np.unique(values(centers, "model"))
    model_tables = [
        centers.filter(values(centers, "model") == model_id) for model_id in model_ids
    ]

    def score_chunk(chunk: pa.Table) -> Columns:
        totals = [
            _sum_silhouette_scores(
                to_coordinate_array(chunk, coords), model_table, coords
            )
            for model_table in model_tables
        ]
        return {
            "model": model_ids,
            "total": totals,
            "count": np.full(len(model_ids), len(chunk)),
        }

    partial_sums = apply_per_chunk(
        points.select(*coords), [], score_chunk, "model long, total double, count long"
    )
    mean_score = (F.sum("total") / F.sum("count")).alias("silhouette")
    scores = partial_sums.groupBy("model").agg(
        mean_score, F.sum("count").alias("n_points")
    )
    return with_stats.join(broadcast(scores), "model").select(
        *models.columns, "n", "silhouette", "n_points"
    )


def approximate_silhouette(
    labeled: DataFrame, coords: Sequence[str] = XY, summary_size: int = 384
) -> DataFrame:
    """Return each cluster's size ``n`` and estimated ``silhouette`` using Euclidean (not squared) distances.

    Each cluster is replaced by a weighted summary of ``summary_size`` means, to which all its points
    contribute. In 2D this displaces a point by about 5% of the cluster's radius, and these errors
    largely cancel out. Clusters smaller than ``summary_size`` are represented exactly.
    """
    summary = weighted_summary(labeled, summary_size, coords, ["cluster_id"], power=1)
    cell_list = collect_list(struct(*coords, "weight")).alias("cells")
    clusters = materialize(summary.groupBy("cluster_id").agg(cell_list))
    cluster_struct = struct(*clusters.columns)
    pairs = cluster_pairs(clusters, block_rows=8).union(
        clusters.select(cluster_struct, cluster_struct)
    )
    schema = "cluster_id long, cell int, weight long, own boolean, mean_distance double"
    mean_distances = apply_per_chunk(
        pairs, [], lambda pair: _mean_distances(pair, coords), schema, rows=1
    )
    cells = mean_distances.groupBy("cluster_id", "cell", "weight").agg(
        F.min(when(col("own"), col("mean_distance"))).alias("a"),
        F.min(when(~col("own"), col("mean_distance"))).alias("b"),
    )
    silhouette = F.sum(col("weight") * _silhouette_score(col("a"), col("b"))) / F.sum(
        "weight"
    )
    return cells.groupBy("cluster_id").agg(
        F.sum("weight").alias("n"), silhouette.alias("silhouette")
    )


def _score_model(
    points: DataFrame, model: DataFrame, coords: Sequence[str]
) -> DataFrame:
    clusters = silhouette_by_cluster(
        materialize(nearest_join(points.select(*coords), model, coords=coords)), coords
    )
    silhouette, n_points = clusters.agg(F.max("overall"), F.sum("n")).first()
    with_counts = model.join(
        clusters.select("cluster_id", "n"), "cluster_id", "left"
    ).fillna(0, ["n"])
    metric_cols = lit(silhouette).cast("double").alias("silhouette"), lit(
        n_points
    ).cast("long").alias("n_points")
    return with_counts.select(*model.columns, "n", *metric_cols).filter("n_points > 0")


def _silhouette_score(a: Column, b: Column) -> Column:
    return coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))


def _sum_silhouette_scores(
    points: np.ndarray, model: pa.Table, coords: Sequence[str]
) -> float:
    labels, _ = NeighborIndex(to_coordinate_array(model, coords)).nearest(points)
    sizes = values(model, "n")
    means = to_coordinate_array(model, list(prefix_coords("_mean", coords).values()))
    augmented_means = np.vstack([means, np.sqrt(values(model, "sse") / sizes)])
    augmented_points = np.vstack([points, np.zeros(len(labels))])
    neighbor_labels, b = NeighborIndex(augmented_means).nearest(
        augmented_points, (labels, np.arange(len(sizes)))
    )
    a = (
        squared_distances(augmented_points, augmented_means.take(labels, axis=1))
        * (sizes / np.maximum(sizes - 1, 1))[labels]
    )
    is_defined = (neighbor_labels >= 0) & (sizes[labels] > 1) & (np.maximum(a, b) > 0)
    return ((b - a)[is_defined] / np.maximum(a, b)[is_defined]).sum()


def _mean_distances(pair: pa.Table, coords: Sequence[str]) -> Columns:
    """Return the mean distance from each cell in a cluster pair to the other side's points, excluding self-distances."""
    ids = [pair[side][0]["cluster_id"].as_py() for side in ("left", "right")]
    left, right = (
        pa.Table.from_struct_array(pair[side][0]["cells"].values)
        for side in ("left", "right")
    )
    weights = [values(left, "weight"), values(right, "weight")]
    sizes = [len(left), len(right)]
    is_self_pair = ids[0] == ids[1]
    distances = np.sqrt(
        squared_distances(
            to_coordinate_array(left, coords)[:, :, None],
            to_coordinate_array(right, coords),
        )
    )
    point_counts = np.repeat([weights[1].sum(), weights[0].sum()], sizes) - is_self_pair
    totals = np.r_[distances @ weights[1], weights[0] @ distances]
    return {
        "cluster_id": np.repeat(ids, sizes),
        "cell": np.r_[: sizes[0], : sizes[1]],
        "weight": np.concatenate(weights),
        "own": np.full(sum(sizes), is_self_pair),
        "mean_distance": pa.array(
            totals / np.maximum(point_counts, 1), mask=point_counts == 0
        ),
    }
