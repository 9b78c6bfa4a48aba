"""Clustering using representatives (CURE; Guha, Rastogi and Shim, 1998), which handles non-spherical clusters.

A sample is clustered with single linkage. A few well-scattered points per cluster, shrunk toward their mean,
form the model, and every point is assigned to the cluster of its nearest representative.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pointshoal.functions.geometry import XY
from pointshoal.kernels.centers import farthest_first_traversal, group_means
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.kernels.spanning import single_linkage_labels
from pointshoal.operators.linkage import single_linkage
from pointshoal.operators.metrics import cluster_centroids
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.points import sample_points
from pointshoal.operators.representatives import (
    select_representatives,
    shrink_representatives,
)
from pointshoal.plans.groups import Groups
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.scratch import materialize, materialize_with_metrics
from pointshoal.plans.sizing import group_rows, inline_or_materialize
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    apply_per_group,
)


@dataclass(frozen=True)
class RepresentativeSettings:
    """CURE parameters: number of clusters, representatives per cluster, sample fraction and shrink factor."""

    k: int = 5
    n_reps: int = 5
    fraction: float = 0.002
    shrink: float = 0.2
    seed: int = 42

    def __post_init__(self):
        if not (
            self.k >= 1
            and self.n_reps >= 1
            and 0 < self.fraction <= 1
            and 0 <= self.shrink <= 1
        ):
            raise ValueError(
                f"k and n_reps must be at least 1, fraction in (0, 1] and shrink in [0, 1]: {self}"
            )


def representative_clustering(
    points: DataFrame, settings: RepresentativeSettings, coords: Sequence[str] = XY
) -> tuple[DataFrame, DataFrame]:
    """Return the points with ``cluster_id`` and ``sq_dist``, and the model. An empty sample yields no rows."""
    sample_df = sample_points(points, settings.fraction, settings.seed)
    model_df = fit_representatives(
        with_settings(sample_df, settings), settings.shrink, coords
    )
    return nearest_join(points, model_df, coords=coords, key=["point_id"]), model_df


def with_settings(sample_df: DataFrame, settings: RepresentativeSettings) -> DataFrame:
    """Add the ``k`` and ``n_reps`` columns required by ``fit_representatives``."""
    return sample_df.withColumns({"k": lit(settings.k), "n_reps": lit(settings.n_reps)})


def fit_representatives(
    sample_df: DataFrame,
    shrink: float = 0.2,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit each group's model (``cluster_id``, ``rep_rank`` and coordinates) using its ``k`` and ``n_reps`` columns.

    Ties are broken by ``point_id``, or by coordinate order if the sample has no such column.
    """
    id_cols = ["point_id"] if "point_id" in sample_df.columns else []
    groups = Groups.materialized(
        sample_df.select(*by, *id_cols, *coords, "k", "n_reps"), by
    )
    schema = f"cluster_id long, rep_rank int, {double_columns_schema(coords)}"
    model_df = groups.by_size(
        group_rows(sample_df.sparkSession, len(coords)),
        light=lambda df: apply_per_group(
            df, by, lambda group: _fit_local(group, shrink, coords), schema
        ),
        heavy=lambda large_groups: _fit_distributed(
            large_groups.df, shrink, coords, by
        ),
    )
    return inline_or_materialize(model_df)


def representative_clustering_by_group(
    points: DataFrame,
    settings: RepresentativeSettings,
    by: Sequence[str],
    coords: Sequence[str] = XY,
) -> DataFrame:
    """Cluster each group without sampling, and report each cluster's ``n``, centroid and ``sse``."""
    groups = Groups(
        with_settings(points.select(*by, "point_id", *coords), settings), by
    )
    shrink = settings.shrink

    def cluster_local(table: pa.Table) -> Columns:
        model = _fit_local(table, shrink, coords)
        coord_array = to_coordinate_array(table, coords)
        nearest_idx, _ = NeighborIndex(
            np.array([model[name] for name in coords])
        ).nearest(coord_array)
        cluster_ids, labels = np.unique(
            model["cluster_id"][nearest_idx], return_inverse=True
        )
        n, means, residuals = group_means(coord_array, labels)
        sse = np.bincount(labels, (residuals**2).sum(axis=0))
        return {"cluster_id": cluster_ids, "n": n, "sse": sse} | dict(
            zip(coords, means)
        )

    def cluster_distributed(large_groups: Groups) -> DataFrame:
        model_df = inline_or_materialize(
            _fit_distributed(large_groups.df, shrink, coords, by)
        )
        labeled_df = nearest_join(
            large_groups.df, model_df, coords=coords, by=by, key=["point_id"]
        )
        return cluster_centroids(labeled_df, coords, [*by, "cluster_id"])

    schema = f"cluster_id long, n long, {double_columns_schema(coords)}, sse double"
    max_group_rows = group_rows(points.sparkSession, len(coords))
    return groups.by_size(
        max_group_rows,
        lambda df: apply_per_group(df, by, cluster_local, schema),
        cluster_distributed,
    )


def _fit_local(
    table: pa.Table, shrink: float, coords: Sequence[str]
) -> dict[str, np.ndarray]:
    sort_cols = ["point_id"] if "point_id" in table.column_names else coords
    points = to_coordinate_array(
        table.sort_by([(name, "ascending") for name in sort_cols]), coords
    )
    labels = single_linkage_labels(points, table["k"][0].as_py())
    label_order = labels.argsort(kind="stable")
    shrunk_reps = []
    for members in np.split(
        points[:, label_order], np.flatnonzero(np.diff(labels[label_order])) + 1, axis=1
    ):
        reps = members[
            :, farthest_first_traversal(members, table["n_reps"][0].as_py())[0]
        ]
        mean = reps.cumsum(axis=1)[:, -1:] / reps.shape[1]
        shrunk_reps.append(mean + (1 - shrink) * (reps - mean))
    rep_counts = [reps.shape[1] for reps in shrunk_reps]
    ranks = np.concatenate([np.arange(count) for count in rep_counts])
    return {
        "cluster_id": np.arange(len(rep_counts)).repeat(rep_counts),
        "rep_rank": ranks,
    } | dict(zip(coords, np.hstack(shrunk_reps)))


def _fit_distributed(
    sample_df: DataFrame, shrink: float, coords: Sequence[str], by: Sequence[str]
) -> DataFrame:
    if "point_id" not in sample_df.columns:
        sample_df = with_row_number(sample_df, [*by, *coords], "point_id")
    group_cols = [*by, "n_reps"]
    clustered_df = single_linkage(
        materialize(sample_df), "k", coords, group_cols, keep_coords=True
    )
    labeled_df, metrics = materialize_with_metrics(clustered_df, most=F.max("n_reps"))
    reps_df = select_representatives(
        labeled_df, metrics["most"], coords, group_cols
    ).filter("rep_rank < n_reps")
    return shrink_representatives(reps_df, shrink, coords, by).select(
        *by, "cluster_id", "rep_rank", *coords
    )
