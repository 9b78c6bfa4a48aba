"""Cluster sizes, centroids and squared errors for labeled points and fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
)

from pointshoal.functions.geometry import XY, prefix_coords, quoted, squared_distance
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.joins import lookup_join, with_global_aggregates
from pointshoal.plans.sizing import inline_or_materialize

CLUSTER_KEY = ("cluster_id",)


def cluster_centroids(
    labeled_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = CLUSTER_KEY
) -> DataFrame:
    """Compute each cluster's size ``n``, centroid coordinates and sum of squared errors ``sse``.

    Uses a single aggregation, so it also works on streams. Spark's variance is numerically stable far from
    the origin, where a raw sum of squares would suffer catastrophic cancellation.
    """
    means = [_mean(name).alias(name) for name in coords]
    return labeled_df.groupBy(*by).agg(
        count(lit(1)).alias("n"), *means, _squared_error(coords).alias("sse")
    )


def combine_centroids(
    partials_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = CLUSTER_KEY
) -> DataFrame:
    """Merge materialized partial ``cluster_centroids`` results into one row per cluster."""
    pooled_cols = prefix_coords("_pooled", coords)
    means = [
        (F.sum(col("n") * col(name)) / F.sum("n")).alias(pooled)
        for name, pooled in pooled_cols.items()
    ]
    joined_df = lookup_join(
        partials_df, inline_or_materialize(partials_df.groupBy(*by).agg(*means)), by
    )
    sse = F.sum(
        col("sse") + col("n") * squared_distance(coords, pooled_cols.values())
    ).alias("sse")
    centroid_cols = [first(pooled).alias(name) for name, pooled in pooled_cols.items()]
    return joined_df.groupBy(*by).agg(F.sum("n").alias("n"), *centroid_cols, sse)


def cluster_report(labeled_df: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Report each cluster's ``n``, center and ``sse``, along with the overall ``total_sse``."""
    clusters_df = cluster_centroids(labeled_df, coords).withColumnsRenamed(
        prefix_coords("center", coords)
    )
    return with_global_aggregates(
        inline_or_materialize(clusters_df), total_sse=F.sum("sse")
    )


def labeled_sse(
    labeled_df: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``n_clusters``, ``n_points`` and the within-cluster ``total_sse``."""
    grouped = cluster_centroids(labeled_df, coords, [*by, "cluster_id"]).groupBy(*by)
    return grouped.agg(
        count("n").alias("n_clusters"),
        F.sum("n").alias("n_points"),
        F.sum("sse").alias("total_sse"),
    )


def vector_cluster_report(
    vectors_df: DataFrame, label_col: str, vector_col: str
) -> DataFrame:
    """Build the cluster report for arrays of any length, with one row per label and dimension."""
    exploded_df = vectors_df.select(
        label_col,
        posexplode(col(vector_col).cast("array<double>")).alias("dim", "center"),
    )
    dim_stats_df = with_global_aggregates(
        inline_or_materialize(
            cluster_centroids(exploded_df, ["center"], [label_col, "dim"])
        ),
        total_sse=F.sum("sse"),
    )
    sse = F.sum("sse").over(Window.partitionBy(label_col)).alias("sse")
    return dim_stats_df.select(label_col, "dim", "center", "n", sse, "total_sse")


def squared_errors(
    labeled_df: DataFrame, centers_df: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Add each point's ``sq_dist`` to its cluster's center, dropping points whose cluster has no center."""
    center_cols = prefix_coords("_center", coords)
    joined_df = lookup_join(
        labeled_df, centers_df.withColumnsRenamed(center_cols), CLUSTER_KEY
    )
    return joined_df.withColumn(
        "sq_dist", squared_distance(coords, center_cols.values())
    ).drop(*center_cols.values())


def center_costs(
    points_df: DataFrame,
    centers_df: DataFrame,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    ids: Sequence[str] = CLUSTER_KEY,
) -> DataFrame:
    """Add the count ``n`` and ``sse`` of the points nearest to each center. Both are 0 if it has no points."""
    centers_df = inline_or_materialize(centers_df)
    assigned_df = _join_nearest_center(points_df, centers_df, ids, coords, by)
    costs_df = assigned_df.groupBy(*by, *ids).agg(
        count(lit(1)).alias("n"), F.sum("sq_dist").alias("sse")
    )
    return centers_df.join(costs_df, [*by, *ids], "left").fillna(0, ["n", "sse"])


def nearest_center_cost(
    points_df: DataFrame,
    centers_df: DataFrame,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``n_points``, ``n_centers`` and k-means ``cost`` (null if it has no centers)."""
    assigned_df = _join_nearest_center(points_df, centers_df, [], coords, by)
    union_df = assigned_df.select(*by, lit(True), "sq_dist").union(
        centers_df.select(*by, lit(False), lit(None))
    )
    agg_exprs = (
        count_if(col("is_point")).alias("n_points"),
        count_if(~col("is_point")).alias("n_centers"),
        F.sum("sq_dist").alias("cost"),
    )
    return (
        union_df.toDF(*by, "is_point", "sq_dist")
        .groupBy(*by)
        .agg(*agg_exprs)
        .filter("n_points > 0")
    )


def cluster_outliers(
    labeled_df: DataFrame, factor: float = 9.0, coords: Sequence[str] = XY
) -> DataFrame:
    """Return points whose ``sq_dist`` to their centroid exceeds ``factor`` times the cluster's ``mean_sq_dist``."""
    mean_sq_dist = (col("sse") / col("n")).alias("mean_sq_dist")
    centroids_df = inline_or_materialize(
        cluster_centroids(labeled_df, coords)
        .filter("sse > 0")
        .select("cluster_id", *coords, mean_sq_dist)
    )
    return squared_errors(labeled_df, centroids_df, coords).filter(
        col("sq_dist") > factor * col("mean_sq_dist")
    )


def distance_quantiles(
    assigned_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute each cluster's maximum distance and distance percentiles, accurate to ``relative_error`` in rank."""
    distance = sqrt("sq_dist")
    estimates = percentile_approx(
        distance,
        [percentile / 100 for percentile in percentiles],
        round(1 / relative_error),
    )
    return assigned_df.groupBy("cluster_id").agg(
        count(lit(1)).alias("n"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        F.max(distance).alias("max_distance"),
    )


def _join_nearest_center(
    points_df: DataFrame,
    centers_df: DataFrame,
    ids: Sequence[str],
    coords: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    key = ["point_id"] if "point_id" in points_df.columns else []
    return nearest_join(
        points_df.select(*by, *key, *coords),
        centers_df,
        ids,
        coords=coords,
        by=by,
        key=key,
        how="left",
    )


def _mean(name: str) -> Column:
    """Return the mean clamped to the column's range, so that the mean of a constant column is exact."""
    return expr("least(greatest(avg({0}), min({0})), max({0}))".format(quoted(name)))


def _squared_error(coords: Sequence[str]) -> Column:
    variances = (
        "if(min({0}) = max({0}), 0D, var_pop({0}))".format(quoted(name))
        for name in coords
    )
    return expr(f"count(1) * ({' + '.join(variances)})")
