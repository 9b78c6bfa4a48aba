"""Aggregate labeled 2D points into a zoomable grid to visualize clusterings that are too large to plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from pointshoal.functions.geometry import XY

MAX_ZOOM = 30


def cluster_map(
    labeled: DataFrame, max_zoom: int = 10, coords: Sequence[str] = XY
) -> DataFrame:
    """Return the non-empty grid cells for each ``zoom`` from 0 (one square cell covering all points) to ``max_zoom``.

    Each cell has a point count ``n``, a distinct label count ``n_clusters``, its most frequent label ``cluster_id``
    (lowest on ties) and that label's share of the points, ``purity``. Unlabeled points count only toward ``n``. A cell's
    corner is at ``(min_x + cell_x * cell_size, min_y + cell_y * cell_size)``.

    Points are counted once, at the finest zoom and before any shuffle; coarser levels roll up those counts.
    """
    if not 0 <= max_zoom <= MAX_ZOOM:
        raise ValueError(
            f"The highest zoom must be from 0 to {MAX_ZOOM}, not {max_zoom}."
        )
    x, y = coords
    min_x, min_y, max_x, max_y = (
        bound or 0.0
        for bound in labeled.agg(F.min(x), F.min(y), F.max(x), F.max(y)).first()
    )
    extent = max(max_x - min_x, max_y - min_y) or 1.0
    cells_per_axis = 1 << max_zoom

    def to_cell_index(name: str, origin: float) -> Column:
        return least(
            floor(try_divide(col(name) - origin, lit(extent / cells_per_axis))),
            lit(cells_per_axis - 1),
        ).cast("int")

    finest_cells = labeled.groupBy(
        to_cell_index(x, min_x).alias("cell_x"),
        to_cell_index(y, min_y).alias("cell_y"),
        "cluster_id",
    )
    zoom_counts = finest_cells.count().withColumn(
        "zoom", explode(sequence(lit(0), lit(max_zoom)))
    )
    zoom_counts = zoom_counts.withColumns(
        {name: expr(f"{name} >> ({max_zoom} - zoom)") for name in ("cell_x", "cell_y")}
    )
    label_counts = zoom_counts.groupBy("zoom", "cell_x", "cell_y", "cluster_id").agg(
        F.sum("count").alias("count")
    )
    top_label = F.min(
        when(
            isnotnull("cluster_id"),
            struct((-col("count")).alias("rank"), "cluster_id", "count"),
        )
    )
    cell_stats = label_counts.groupBy("zoom", "cell_x", "cell_y").agg(
        F.sum("count").alias("n"),
        count("cluster_id").alias("n_clusters"),
        top_label.alias("leader"),
    )
    derived_cols = {
        "cluster_id": col("leader.cluster_id"),
        "purity": col("leader.count") / col("n"),
        "min_x": lit(min_x),
        "min_y": lit(min_y),
        "cell_size": lit(extent) / expr("1 << zoom"),
    }
    return cell_stats.withColumns(derived_cols).drop("leader")
