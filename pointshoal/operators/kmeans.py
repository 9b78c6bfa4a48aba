"""Whole-table and per-group k-means. Small models share passes over the data; large models are fitted by tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from pointshoal.functions.draws import sampling_digest
from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.kernels.arrays import distinct_points
from pointshoal.kernels.centers import update_centers, nearest_center_sums
from pointshoal.operators.lloyd import lloyd_iterations
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.start_tables import (
    digest_init_table,
    random_init_table,
    kmeans_parallel_init_table,
)
from pointshoal.operators.starts import (
    digest_init,
    sample_random_rows,
    kmeans_parallel_init,
)
from pointshoal.operators.tiled_lloyd import tiled_iterations
from pointshoal.plans.blocks import cached_blocks, unpack_points
from pointshoal.plans.groups import Groups
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import top_rows, with_row_number
from pointshoal.plans.scratch import materialize_step
from pointshoal.plans.sizing import broadcast_rows, inline_or_materialize, task_rows
from pointshoal.plans.tasks import (
    Columns,
    to_coordinate_array,
    double_columns_schema,
    inline_rows,
    apply_per_chunk,
    apply_per_group,
    values,
)

INIT_METHODS = ("spread", "random", "digest")
# Above this k, comparing every point with every center costs more than shuffling the points into tiles.
MAX_SHARED_K = 2048


def kmeans(
    points: DataFrame,
    ks: Sequence[int],
    coords: Sequence[str] = XY,
    *,
    start: str | Sequence[pa.Table] = "spread",
    seed: int = 1,
    max_iter: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit one k-means model for each entry of ``ks``; a repeated entry is a restart.

    ``start`` selects the initialization: ``spread`` (scalable k-means++), ``random`` (k random rows), ``digest``
    (the first distinct locations, ordered by the hash of ``point_id``), or a table of initial centers per model.
    A model has fewer than k centers only if there are fewer distinct locations, or its initial centers contain
    duplicates. Returns ``model`` (the index into ``ks``), ``k``, ``iterations``, ``cluster_id`` and the coordinates.
    Cluster ids are assigned in coordinate order, or in initialization order for ``digest``.

    Models small enough to broadcast share passes over the data and do not shuffle the points. Larger models stay
    in DataFrames throughout and are fitted sequentially, each with one shuffle of the points.
    """
    if (
        isinstance(start, str)
        and start not in INIT_METHODS
        or max_iter < 1
        or min(ks, default=0) < 1
    ):
        raise ValueError(
            f"k-means needs a start out of {INIT_METHODS}, and max_iter and every k of at least 1."
        )
    spark = points.sparkSession
    schema = f"model int, k int, iterations int, cluster_id long, {double_columns_schema(coords)}"
    id_col = "point_id" if start == "spread" and "point_id" in points.columns else None

    def fit_tiled() -> DataFrame:
        model_dfs = [inline_rows(spark, [], schema)]
        for model, initial_centers in enumerate(
            _init_center_tables(points, ks, coords, start, seed, id_col)
        ):
            if iteration_dfs := list(
                tiled_iterations(points, initial_centers, coords, max_iter, tolerance)
            ):
                centers = iteration_dfs[-1].select(
                    *coords, col("cluster_id").alias("_id")
                )
                if start != "digest":
                    centers = with_row_number(centers.drop("_id"), coords, "_id")
                model_dfs.append(
                    centers.select(
                        lit(model),
                        lit(ks[model]),
                        lit(len(iteration_dfs)),
                        "_id",
                        *coords,
                    )
                )
        return reduce(DataFrame.union, model_dfs)

    if max(ks) > MAX_SHARED_K or sum(ks) > broadcast_rows(spark):
        return materialize_step(spark, fit_tiled)[0]
    with cached_blocks(points, coords, ids=id_col) as blocks:
        if start == "spread":
            initial_centers = kmeans_parallel_init(points, blocks, ks, seed)
        elif start == "digest":
            candidates = digest_init(points, max(ks), coords, seed)
            initial_centers = [candidates[:, :k] for k in ks]
        else:
            init_tables = (
                sample_random_rows(points, ks, coords, seed)
                if start == "random"
                else start
            )
            initial_centers = [
                distinct_points(to_coordinate_array(rows, coords))
                for rows in init_tables
            ]
        fits = {
            step.model: step
            for step in lloyd_iterations(blocks, initial_centers, max_iter, tolerance)
        }
    rows = [
        (model, ks[model], fit.number, cluster_id, *center)
        for model, fit in fits.items()
        for cluster_id, center in enumerate(
            (list if start == "digest" else sorted)(fit.centers.T.tolist())
        )
    ]
    return inline_rows(spark, rows, schema)


def kmeans_predict(
    points: DataFrame, centers: DataFrame, coords: Sequence[str] = XY
) -> DataFrame:
    """Assign each point to its nearest center, adding ``cluster_id``, the center's coordinates and ``sq_dist``."""
    centers = inline_or_materialize(centers.select("cluster_id", *coords))
    center_cols = prefix_coords("center", coords)
    labeled = lookup_join(
        nearest_join(points, centers, coords=coords),
        centers.withColumnsRenamed(center_cols),
        ["cluster_id"],
    )
    return labeled.select(
        *points.columns, "cluster_id", *center_cols.values(), "sq_dist"
    )


def kmeans_by_group(
    points: DataFrame,
    ks: Sequence[int],
    by: Sequence[str],
    coords: Sequence[str] = XY,
    *,
    seed: int = 42,
    iterations: int = 20,
) -> DataFrame:
    """Fit one model per group and k, using ``digest`` initialization and a fixed number of iterations.

    Returns ``k``, ``cluster_id``, the coordinates, and the count ``n`` and squared error ``sse`` of the
    points assigned to each final center.
    """
    ks = sorted(set(ks))
    hashed_points = points.select(
        *by, *coords, sampling_digest(col("point_id"), seed).alias("_digest")
    )
    schema = (
        f"k int, cluster_id long, {double_columns_schema(coords)}, n long, sse double"
    )

    def fit_group(rows: pa.Table) -> Columns:
        point_coords = to_coordinate_array(rows.sort_by("_digest"), coords)
        candidates = distinct_points(point_coords)
        fits = [_fit_local(point_coords, candidates[:, :k], iterations) for k in ks]
        center_counts = [centers.shape[1] for centers, _ in fits]
        centers, sums = map(np.hstack, zip(*fits))
        key_columns = {
            "k": np.repeat(ks, center_counts),
            "cluster_id": np.concatenate([np.arange(count) for count in center_counts]),
        }
        return (
            key_columns
            | dict(zip(coords, centers))
            | {"n": sums[0].astype(np.int64), "sse": sums[1]}
        )

    return Groups(hashed_points, by).by_size(
        task_rows(points.sparkSession),
        light=lambda df: apply_per_group(df, by, fit_group, schema),
        heavy=lambda groups: _fit_distributed(
            groups.in_long_runs("_digest"), ks, by, coords, iterations
        ),
    )


def _init_center_tables(
    points: DataFrame,
    ks: Sequence[int],
    coords: Sequence[str],
    start: str | Sequence[pa.Table],
    seed: int,
    id_col: str | None,
) -> Iterator[DataFrame]:
    """Return each model's initial centers as a DataFrame, matching the shared-pass path wherever both apply."""
    if start == "digest":
        return (digest_init_table(points, k, coords, seed) for k in ks)
    if start == "random":
        return (
            random_init_table(points, k, coords, seed, model)
            for model, k in enumerate(ks)
        )
    if start == "spread" and max(ks) > MAX_SHARED_K:
        return (kmeans_parallel_init_table(points, k, coords, seed) for k in ks)
    if start == "spread":
        with cached_blocks(points, coords, ids=id_col) as blocks:
            initial_centers = kmeans_parallel_init(points, blocks, ks, seed)
    else:
        initial_centers = [
            distinct_points(to_coordinate_array(rows, coords)) for rows in start
        ]
    model_rows = (
        [(cluster_id, *center) for cluster_id, center in enumerate(centers.T.tolist())]
        for centers in initial_centers
    )
    return (
        inline_rows(
            points.sparkSession,
            rows,
            f"cluster_id long, {double_columns_schema(coords)}",
        )
        for rows in model_rows
    )


def _fit_local(
    points: np.ndarray, centers: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = nearest_center_sums(points, centers)
    for _ in range(iterations):
        new_centers = update_centers(centers, sums)
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
        sums = nearest_center_sums(points, new_centers)
    return centers, sums


def _fit_distributed(
    points: DataFrame,
    ks: Sequence[int],
    by: Sequence[str],
    coords: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Repeatedly join each group's centers to its blocks, aggregate and update them, keeping models in a DataFrame."""
    locations = points.groupBy(*by, *coords).agg(F.min("_digest").alias("_digest"))
    candidates = top_rows(locations, by, ["_digest"], max(ks), "cluster_id")
    centers = candidates.withColumn("k", explode(lit(ks))).filter("cluster_id < k")
    total_cols = prefix_coords("_total", coords)
    schema = f"k int, cluster_id long, {double_columns_schema([*coords, 'n', 'sse', *total_cols.values()])}"

    def aggregate_block(block: pa.Table) -> Columns:
        models = pa.Table.from_struct_array(block["centers"][0].values)
        point_coords = unpack_points(block, len(coords))
        center_coords = to_coordinate_array(models, coords)
        center_ks = values(models, "k")
        sums = np.hstack(
            [
                nearest_center_sums(point_coords, center_coords[:, center_ks == k])
                for k in ks
            ]
        )
        return dict(zip(models.column_names, models.columns)) | dict(
            zip(["n", "sse", *total_cols.values()], sums)
        )

    center_list = sort_array(collect_list(struct("k", "cluster_id", *coords))).alias(
        "centers"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "sse", *total_cols.values())]
    updated_coords = {
        name: when(col("sse") > 0, col(total_col) / col("n")).otherwise(col(name))
        for name, total_col in total_cols.items()
    }
    with cached_blocks(points, coords, by) as blocks:
        # The last pass only scores the final centers.
        for _ in range(iterations + 1):
            joined = lookup_join(
                blocks.df,
                inline_or_materialize(centers.groupBy(*by).agg(center_list)),
                by,
            )
            partial_sums = apply_per_chunk(joined, by, aggregate_block, schema, rows=1)
            scored = partial_sums.groupBy(*by, "k", "cluster_id", *coords).agg(
                *sum_exprs
            )
            centers = scored.withColumns(updated_coords)
        return inline_or_materialize(
            scored.select(*by, "k", "cluster_id", *coords, col("n").cast("long"), "sse")
        )
