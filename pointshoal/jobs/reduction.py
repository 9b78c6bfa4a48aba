"""Reduction jobs: merge the centers of a saved model, and reduce the dimensionality of vector files with PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from pointshoal.functions.geometry import XY
from pointshoal.operators.merging import agglomerate
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.projection import principal_axes
from pointshoal.plans.scratch import materialize
from pointshoal.plans.tasks import inline_rows
from pointshoal.sources.models import save_model
from pointshoal.sources.tables import save_table
from pointshoal.sources.text import get_coord_cols, read_points


def run_model_merge(
    centers: DataFrame,
    labeled_df: DataFrame,
    k: int,
    output: str,
    coords: Sequence[str] = XY,
    *,
    skip_zero: bool = True,
) -> DataFrame:
    """Merge saved centers down to ``k`` and write the ``model``, id ``mapping``, ``labels`` and ``error``.

    Returns the labels: each point's remapped ``cluster_id`` and center from ``agglomerate``, plus the ``nearest_id``
    and ``sq_dist`` of its nearest merged center, regardless of its label. ``total_sse`` is the sum of ``sq_dist``; all
    three are null if there are no centers. The points are scanned once and are not shuffled if the model is small.
    """
    relabeled_df, merged_centers, id_mapping = agglomerate(
        labeled_df, k, coords, centers=centers, skip_zero=skip_zero
    )
    save_model(merged_centers, f"{output}/model")
    save_table(id_mapping.hint("rebalance"), f"{output}/mapping")
    targets = merged_centers.withColumnRenamed("cluster_id", "nearest_id")
    scored_df = nearest_join(
        relabeled_df,
        targets,
        ["nearest_id"],
        coords=coords,
        key=["point_id"],
        how="left",
    )
    labels = save_table(scored_df, f"{output}/labels")
    total_sse_df = save_table(
        labels.agg(F.sum("sq_dist").alias("total_sse")), f"{output}/error"
    )
    return labels.withColumn("total_sse", total_sse_df.scalar())


def run_projection(
    spark: SparkSession, folder: str, output: str, dims: int, *, strict: bool = True
) -> DataFrame:
    """Project text files with an id and ``dims`` coordinates per line onto their first two principal components.

    Writes ``x,y,vector_id`` lines to the ``points`` folder, which any point-file job can read, and each dimension's
    mean and loadings to the ``axes`` table. Returns the points with the explained variance ratio in ``kept_share``.
    The input is parsed once and never shuffled.
    """
    vectors = materialize(
        read_points(spark, folder, dims, id_column="vector_id", strict=strict).drop(
            "file_name"
        )
    )
    projection = principal_axes(vectors, get_coord_cols(dims))
    points = projection.apply(vectors)
    points.select(concat_ws(",", *XY, "vector_id")).write.text(f"{output}/points")
    axes_rows = list(zip(range(dims), projection.mean, *projection.axes))
    save_table(
        inline_rows(
            spark, axes_rows, "dim int, mean double, x double, y double"
        ).coalesce(1),
        f"{output}/axes",
    )
    return points.withColumn("kept_share", lit(projection.kept_share).cast("double"))
