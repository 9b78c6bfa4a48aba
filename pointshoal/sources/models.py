"""Model persistence: centers and representatives are stored as Parquet tables of ``cluster_id`` and coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import XY
from pointshoal.operators.points import filter_finite_points


def save_model(model: DataFrame, path: str) -> None:
    """Write a model as Parquet. The path must not already exist."""
    (model.coalesce(1) if model.isLocal() else model.hint("rebalance")).write.parquet(
        path
    )


def load_model(spark: SparkSession, path: str, coords: Sequence[str] = XY) -> DataFrame:
    """Read a model, dropping rows with a null ``cluster_id`` or non-finite coordinates."""
    model = spark.read.parquet(path)
    if missing_cols := [
        name for name in ("cluster_id", *coords) if name not in model.columns
    ]:
        raise ValueError(
            f"The table at {path} is not a model: it lacks {missing_cols}."
        )
    return filter_finite_points(model, coords).dropna(subset=["cluster_id"])
