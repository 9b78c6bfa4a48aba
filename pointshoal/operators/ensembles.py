"""Apply several models to the same points in one pass. The ``model`` column identifies each model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, concat, lit, struct

from pointshoal.functions.geometry import XY
from pointshoal.kernels.centers import nearest_center_sums
from pointshoal.kernels.neighbors import NeighborIndex
from pointshoal.operators.metrics import center_costs
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.groups import union_all
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import collect_if_small, inline_or_materialize
from pointshoal.plans.tasks import Columns, to_coordinate_array, apply_per_chunk, values

LABELS_TYPE = "array<struct<model: long, cluster_id: long>>"


def with_labels(
    points: DataFrame, models: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Add a ``labels`` array with each ``model`` and the ``cluster_id`` of its nearest row, ordered by model."""
    model_rows = collect_if_small(models)
    if model_rows is None:
        return _label_sequentially(points, models, coords)
    broadcast_models = points.sparkSession.sparkContext.broadcast(
        _split_models(model_rows, coords)
    )

    @arrow_udf(LABELS_TYPE)
    def predict_labels(*columns: pa.Array) -> pa.Array:
        point_coords = np.array([column.to_numpy() for column in columns])
        model_ids = np.array(
            [model_id for model_id, _, _ in broadcast_models.value], dtype=np.int64
        )
        nearest_ids = np.array(
            [
                ids[NeighborIndex(model).nearest(point_coords)[0]]
                for _, ids, model in broadcast_models.value
            ],
            np.int64,
        )
        entries = pa.record_batch(
            {
                "model": np.tile(model_ids, point_coords.shape[1]),
                "cluster_id": nearest_ids.T.ravel(),
            }
        )
        return pa.ListArray.from_arrays(
            np.arange(point_coords.shape[1] + 1) * len(model_ids),
            entries.to_struct_array(),
        )

    return points.withColumn("labels", predict_labels(*coords))


def score_models(
    points: DataFrame, models: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Add to each center the count ``n`` and ``sse`` of its assigned points, and its model's ``n_points`` and ``cost``."""
    keys = ["model", "cluster_id"]
    model_rows = collect_if_small(models)
    if model_rows is None:
        scored = union_all(
            center_costs(points, models.filter(col("model") == model_id), coords)
            for model_id in _collect_model_ids(models)
        )
        scored = materialize(scored)
        totals = scored.groupBy("model").agg(
            F.sum("n").alias("n_points"), F.sum("sse").alias("cost")
        )
        return lookup_join(scored, inline_or_materialize(totals), ["model"])
    model_rows = model_rows.sort_by([(key, "ascending") for key in keys])
    broadcast_models = points.sparkSession.sparkContext.broadcast(
        (model_rows.select(keys), _split_models(model_rows, coords))
    )

    def score_chunk(chunk: pa.Table) -> Columns:
        (center_keys, model_arrays), point_coords = (
            broadcast_models.value,
            to_coordinate_array(chunk, coords),
        )
        n, sse = np.hstack(
            [
                np.empty((2, 0)),
                *(
                    nearest_center_sums(point_coords, centers)[:2]
                    for _, _, centers in model_arrays
                ),
            ]
        )
        return {key: center_keys[key] for key in keys} | {
            "n": n.astype(np.int64),
            "sse": sse,
        }

    partial_sums = apply_per_chunk(
        points.select(*coords),
        [],
        score_chunk,
        "model long, cluster_id long, n long, sse double",
    )
    totals = partial_sums.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("sse").alias("sse")
    )
    scored = models.join(broadcast(totals), keys, "left").fillna(0, ["n", "sse"])
    model_window = Window.partitionBy("model")
    return scored.withColumns(
        {
            "n_points": F.sum("n").over(model_window),
            "cost": F.sum("sse").over(model_window),
        }
    )


def _split_models(
    model_rows: pa.Table, coords: Sequence[str]
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each model's id, cluster ids and coordinates, sorted by cluster id so that the lowest id wins ties."""
    model_rows = model_rows.sort_by(
        [("model", "ascending"), ("cluster_id", "ascending")]
    )
    model_ids, starts = np.unique(values(model_rows, "model"), return_index=True)
    model_tables = (
        model_rows[start:stop]
        for start, stop in zip(starts, [*starts[1:], len(model_rows)])
    )
    return [
        (model_id, values(table, "cluster_id"), to_coordinate_array(table, coords))
        for model_id, table in zip(model_ids, model_tables)
    ]


def _collect_model_ids(models: DataFrame) -> list[int]:
    return sorted(row.model for row in models.select("model").distinct().collect())


def _label_sequentially(
    points: DataFrame, models: DataFrame, coords: Sequence[str]
) -> DataFrame:
    labeled = points.withColumn("labels", array().cast(LABELS_TYPE))
    for model_id in _collect_model_ids(models):
        model = models.filter(col("model") == model_id).withColumnRenamed(
            "cluster_id", "_nearest"
        )
        entry = array(struct(lit(model_id), "_nearest")).cast(LABELS_TYPE)
        joined = nearest_join(labeled, model, ["_nearest"], coords=coords)
        labeled = materialize(
            joined.select(*points.columns, concat("labels", entry).alias("labels"))
        )
    return labeled
