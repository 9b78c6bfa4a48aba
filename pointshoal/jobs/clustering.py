"""End-to-end clustering jobs on a folder of point files with ``dims`` coordinates per line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from pointshoal.functions.geometry import prefix_coords
from pointshoal.functions.parsing import extract_point_text
from pointshoal.operators.ensembles import score_models
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.metrics import cluster_report
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.overclustering import overcluster_and_merge
from pointshoal.operators.points import sample_points
from pointshoal.operators.representative_clustering import (
    RepresentativeSettings,
    fit_representatives,
    with_settings,
)
from pointshoal.plans.groups import union_all
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.plans.tasks import double_columns_schema, inline_rows
from pointshoal.sources.models import save_model
from pointshoal.sources.tables import save_table
from pointshoal.sources.text import (
    get_coord_cols,
    parse_points,
    read_lines,
    read_points,
)

COMPARISON_SCHEMA = (
    "stage string, k int, cluster_id long, {center}, n long, sse double, total_sse double, "
    "is_best boolean, chosen_k int, rounds int, sample_size long, n_points long"
)


def sample_lines(
    lines: DataFrame, fraction: float, seed: int, *, dims: int = 2, strict: bool = False
) -> DataFrame:
    """Sample valid lines by hashing their coordinate text, so the result is independent of file names and line order.

    Strict mode validates every line; otherwise only the sampled lines are parsed.
    """
    sampling_key = extract_point_text(col("line_text"), dims)
    if strict:
        # Make the key depend on a parsed column so the optimizer can't push the sampling filter below validation.
        return sample_points(
            parse_points(lines, dims),
            fraction,
            seed,
            when(isnotnull(get_coord_cols(dims)[0]), sampling_key),
        )
    return parse_points(
        sample_points(lines, fraction, seed, sampling_key), dims, strict=False
    )


def run_representative_clustering(
    spark: SparkSession,
    folder: str,
    output: str,
    n_reps: int = 5,
    k: int = 5,
    fraction: float = 0.002,
    *,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Cluster a sample, label each point by its nearest representative, and write the ``model`` and ``report``.

    The input is scanned twice and never shuffled. Returns the report of centroids and squared errors.
    """
    lines = read_lines(spark, folder)
    coords = get_coord_cols(dims)
    model = _fit_representative_model(
        lines, dims, RepresentativeSettings(k, n_reps, fraction)
    )
    labeled_df = nearest_join(
        parse_points(lines, dims, strict=strict).select(*coords), model, coords=coords
    )
    report = save_table(cluster_report(labeled_df, coords), f"{output}/report")
    save_model(model, f"{output}/model")
    return report


def run_overcluster_merge(
    spark: SparkSession,
    folder: str,
    output: str,
    k: int = 5,
    *,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Fit ``5 * k`` centers, merge them down to ``k``, and write the ``model`` and ``report``."""
    points = materialize(
        read_points(spark, folder, dims, strict=strict).drop("file_name")
    )
    result = overcluster_and_merge(points, k, get_coord_cols(dims))
    save_model(result.centers, f"{output}/model")
    return save_table(result.report(points), f"{output}/report")


def run_cost_curve(
    spark: SparkSession,
    folder: str,
    output: str,
    k_values: Sequence[int] = range(2, 11),
    fraction: float = 0.01,
    *,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Fit and score k-means for each k on the same sample, and write the ``centers`` and ``costs``.

    The elbow of the cost curve suggests a good number of clusters. Returns the centers.
    """
    curve = _compute_cost_curve(
        read_lines(spark, folder), dims, k_values, fraction, strict
    )
    coords = get_coord_cols(dims)
    scored_df = curve.select("k", "cluster_id", *coords, "n", "cost", "n_points")
    centers = scored_df.withColumnsRenamed(
        prefix_coords("center", coords) | {"n_points": "sample_size"}
    )
    centers = save_table(centers, f"{output}/centers")
    save_table(centers.select("k", "cost").distinct(), f"{output}/costs")
    return centers


def run_comparison(
    spark: SparkSession,
    folder: str,
    output: str,
    max_k: int = 10,
    fraction: float = 0.01,
    *,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Choose k with the elbow method, run both clustering methods, and keep the one with the lower total SSE.

    Writes the best ``model`` and the ``labels`` of all points. Returns the saved ``report``, which lists the centers
    of the ``curve``, ``representative``, ``fitted`` and ``merged`` stages. An empty sample writes only an empty report.
    """
    if max_k < 4:
        raise ValueError(f"An elbow needs a curve up to at least k = 4, not {max_k}.")
    lines = read_lines(spark, folder)
    coords = get_coord_cols(dims)
    center_cols = prefix_coords("center", coords)
    points = materialize(parse_points(lines, dims, strict=strict).select(*coords))
    curve = inline_or_materialize(
        _compute_cost_curve(lines, dims, range(2, max_k + 1), fraction, strict=False)
    )
    if curve.isEmpty():
        schema = COMPARISON_SCHEMA.format(
            center=double_columns_schema(center_cols.values())
        )
        return save_table(inline_rows(spark, [], schema), f"{output}/report")
    k = find_elbow(dict(curve.select("k", "cost").collect()))

    representative_model = _fit_representative_model(
        lines, dims, RepresentativeSettings(k)
    )
    overclustering = overcluster_and_merge(points, k, coords)
    models = {"representative": representative_model, "merged": overclustering.centers}
    representative_report = cluster_report(
        nearest_join(points, representative_model, coords=coords), coords
    )
    overcluster_report = inline_or_materialize(overclustering.report(points))
    representative_row = representative_report.first()
    merged_row = overcluster_report.filter("stage = 'merged'").first()
    best_method = (
        "merged"
        if representative_row is None
        or merged_row.total_sse < representative_row.total_sse
        else "representative"
    )
    save_model(models[best_method], f"{output}/model")
    nearest_join(points, models[best_method], coords=coords).write.parquet(
        f"{output}/labels"
    )

    stages = [
        curve.withColumn("stage", lit("curve")).withColumnsRenamed(
            center_cols | {"cost": "total_sse"}
        ),
        representative_report.withColumns(
            {"stage": lit("representative"), "k": lit(k)}
        ),
        overcluster_report.withColumn("k", lit(k)),
    ]
    columns = (
        "stage",
        "k",
        "cluster_id",
        *center_cols.values(),
        "n",
        "sse",
        "total_sse",
    )
    summary_cols = {
        "is_best": col("stage") == best_method,
        "chosen_k": lit(k),
        "rounds": lit(merged_row.rounds),
        "sample_size": lit(curve.first().n_points).cast("long"),
        "n_points": lit(merged_row.n_points).cast("long"),
    }
    return save_table(
        union_all(stage.select(*columns) for stage in stages).withColumns(summary_cols),
        f"{output}/report",
    )


def find_elbow(costs: Mapping[int, float]) -> int:
    """Return the interior k whose cost is farthest below the line joining the endpoints. Ties go to the lowest k."""
    min_k, *interior_ks, max_k = sorted(costs)
    return min(
        interior_ks,
        key=lambda k: costs[k] + k * (costs[min_k] - costs[max_k]) / (max_k - min_k),
    )


def _fit_representative_model(
    lines: DataFrame, dims: int, settings: RepresentativeSettings
) -> DataFrame:
    sample = (
        sample_lines(lines, settings.fraction, settings.seed, dims=dims)
        .select(*get_coord_cols(dims))
        .distinct()
    )
    return fit_representatives(
        with_settings(sample, settings), settings.shrink, sample.columns
    )


def _compute_cost_curve(
    lines: DataFrame, dims: int, k_values: Sequence[int], fraction: float, strict: bool
) -> DataFrame:
    coords = get_coord_cols(dims)
    sample = materialize(
        sample_lines(lines, fraction, seed=42, dims=dims, strict=strict).select(*coords)
    )
    return score_models(sample, kmeans(sample, k_values, coords), coords)
