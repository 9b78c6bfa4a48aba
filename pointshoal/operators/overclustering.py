"""Over-clustering: fit k-means with more than k centers, then merge them down to k."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.operators.ensembles import score_models
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.merging import merge_centers
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.sizing import inline_or_materialize

STAGES = ("fitted", "merged")


@dataclass(frozen=True)
class Overclustering:
    """Over-clustering result: the ``fitted`` centers from ``kmeans`` and the ``merges`` from ``merge_centers``."""

    fitted: DataFrame
    merges: DataFrame
    coords: Sequence[str]

    @property
    def centers(self) -> DataFrame:
        """The centers that remain after merging."""
        return self.merges.filter("step IS NULL").select("cluster_id", *self.coords)

    def label(self, points_df: DataFrame) -> DataFrame:
        """Add the nearest fitted center (``fine_id``), its merged cluster (``merged_id``) and the nearest final center.

        The nearest final center, ``cluster_id`` at ``sq_dist``, can differ from ``merged_id`` near a cluster boundary.
        """
        fine_centers_df = self.fitted.withColumnRenamed("cluster_id", "fine_id")
        mapping_df = self.merges.select(
            col("cluster_id").alias("fine_id"), col("survivor_id").alias("merged_id")
        )
        mapped_df = lookup_join(
            nearest_join(points_df, fine_centers_df, ["fine_id"], coords=self.coords),
            inline_or_materialize(mapping_df),
            ["fine_id"],
            "left",
        )
        return nearest_join(mapped_df, self.centers, coords=self.coords)

    def report(self, points_df: DataFrame) -> DataFrame:
        """Report the centers of both stages with the ``n`` and ``sse`` of their nearest points, in a single pass."""
        stage_dfs = [
            stage_df.select("cluster_id", *self.coords)
            for stage_df in (self.fitted, self.centers)
        ]
        models_df = (
            stage_dfs[0]
            .withColumn("model", lit(0))
            .union(stage_dfs[1].withColumn("model", lit(1)))
        )
        iterations = max((row.iterations for row in self.fitted.head(1)), default=0)
        report_df = score_models(
            points_df, inline_or_materialize(models_df), self.coords
        ).select(
            lit(list(STAGES))[col("model")].alias("stage"),
            "cluster_id",
            *self.coords,
            "n",
            "sse",
            col("cost").alias("total_sse"),
            lit(iterations).alias("rounds"),
            "n_points",
        )
        return report_df.withColumnsRenamed(prefix_coords("center", self.coords))


def overcluster_and_merge(
    points_df: DataFrame,
    k: int = 5,
    coords: Sequence[str] = XY,
    *,
    factor: int = 5,
    start: str = "random",
    seed: int = 42,
    max_iter: int = 1000,
) -> Overclustering:
    """Fit ``factor * k`` centers to reduce sensitivity to initialization, then merge the closest until ``k`` remain."""
    fitted_df = kmeans(
        points_df, [factor * k], coords, start=start, seed=seed, max_iter=max_iter
    )
    return Overclustering(
        fitted_df,
        inline_or_materialize(merge_centers(fitted_df, k, coords), factor * k),
        coords,
    )
