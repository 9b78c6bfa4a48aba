"""Principal component analysis (PCA): project high-dimensional points onto the directions of greatest variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, double_sql, quoted
from pointshoal.plans.tasks import to_coordinate_array, sum_over_chunks

# Relative tolerance within which the entries of an axis are treated as equal in magnitude.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the ``mean``, the unit ``axes`` (one per row) and their explained variance ratio ``kept_share``."""

    coords: Sequence[str]
    mean: np.ndarray
    axes: np.ndarray
    kept_share: float | None

    def apply(self, points_df: DataFrame, output_cols: Sequence[str] = XY) -> DataFrame:
        """Replace the coordinates with their mean-centered projections onto the axes, without a shuffle."""
        centered_exprs = [
            f"({quoted(name)} - {double_sql(mean)})"
            for name, mean in zip(self.coords, self.mean)
        ]
        projected_exprs = (
            " + ".join(
                f"{term} * {double_sql(weight)}"
                for term, weight in zip(centered_exprs, axis)
            )
            for axis in self.axes
        )
        passthrough_cols = (
            quoted(name) for name in points_df.columns if name not in self.coords
        )
        return points_df.select(
            *passthrough_cols,
            *(
                F.expr(expr).alias(name)
                for expr, name in zip(projected_exprs, output_cols, strict=True)
            ),
        )


def principal_axes(
    points_df: DataFrame, coords: Sequence[str], n_components: int = 2
) -> Projection:
    """Compute the top ``n_components`` principal axes by descending variance, in two passes and without standardizing.

    Each axis is signed so that its largest-magnitude entry (the first, on ties) is positive. Tasks return only sums
    and one square matrix over the dimensions. ``kept_share`` is None if the points have zero variance.
    """
    if not 1 <= n_components <= len(coords):
        raise ValueError(
            f"Points of {len(coords)} dimensions don't have {n_components} axes."
        )
    agg_exprs = (
        f"array({', '.join(f'{agg_func}({quoted(name)})' for name in coords)})"
        for agg_func in ("min", "max", "avg")
    )
    low, high, approx_mean = np.nan_to_num(
        np.array(points_df.selectExpr(*agg_exprs).first(), dtype=np.float64)
    )
    # Centering on the mean keeps the products precise, and a common scale factor prevents overflow.
    origin = approx_mean.clip(low, high)
    scale = (high / 2 - low / 2).max() or 1.0

    def compute_moments(chunk: pa.Table) -> np.ndarray:
        augmented = np.vstack(
            [
                (to_coordinate_array(chunk, coords) / 2 - origin[:, None] / 2) / scale,
                np.ones(len(chunk)),
            ]
        )
        return augmented @ augmented.T

    moments = sum_over_chunks(
        points_df.select(*coords), compute_moments, (len(coords) + 1,) * 2
    )
    mean_offset = moments[-1, :-1] / max(moments[-1, -1], 1)
    scatter = moments[:-1, :-1] - np.outer(mean_offset, moments[-1, :-1])
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    axes = eigenvectors.T[::-1][:n_components]
    max_abs_idx = (
        np.abs(axes)
        >= np.abs(axes).max(axis=1, keepdims=True) * (1 - ROUNDING_TOLERANCE)
    ).argmax(axis=1)
    explained_variance_ratio = (
        min(1.0, float(eigenvalues[-n_components:].sum() / scatter.trace()))
        if scatter.trace() > 0
        else None
    )
    signs = np.sign(axes[range(n_components), max_abs_idx])
    return Projection(
        coords,
        origin + 2 * mean_offset * scale,
        axes * signs[:, None],
        explained_variance_ratio,
    )
