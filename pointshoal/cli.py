"""Run a clustering job from the command line. Paths may be on any file system that Spark can access."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import prefix_coords
from pointshoal.jobs import clustering, ingest, reduction, runs, scoring
from pointshoal.jobs.refinement import refine_centers
from pointshoal.operators import linkage
from pointshoal.operators.dendrogram import linkage_history
from pointshoal.operators.density import density_clusters
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.maps import cluster_map
from pointshoal.operators.merge_levels import score_merge_tree
from pointshoal.operators.merge_tree import merge_tree
from pointshoal.operators.metrics import center_costs
from pointshoal.operators.points import filter_finite_points
from pointshoal.session import get_session
from pointshoal.sources.models import load_model
from pointshoal.sources.tables import read_point_table, save_table
from pointshoal.sources.text import get_coord_cols, read_lines
from pointshoal.streaming.files import summarize_ingest, start_file_ingest

MAX_DISPLAY_ROWS = 60


def representatives(
    spark: SparkSession,
    folder: str,
    output: str,
    n_reps: int = 5,
    k: int = 5,
    fraction: float = 0.002,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Cluster a folder of point files using representative points, and report centroids and squared error."""
    report = clustering.run_representative_clustering(
        spark, folder, output, n_reps, k, fraction, dims=dims, strict=strict
    )
    return report.orderBy("cluster_id")


def overcluster(
    spark: SparkSession,
    folder: str,
    output: str,
    k: int = 5,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Fit 5 * k centers to a folder of point files, and merge them down to k."""
    report = clustering.run_overcluster_merge(
        spark, folder, output, k, dims=dims, strict=strict
    )
    return report.filter("stage = 'merged'").orderBy("cluster_id")


def cost_curve(
    spark: SparkSession,
    folder: str,
    output: str,
    max_k: int = 10,
    fraction: float = 0.01,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Report the k-means cost on a sample of the points for each k from 2 to max-k."""
    centers = clustering.run_cost_curve(
        spark, folder, output, range(2, max_k + 1), fraction, dims=dims, strict=strict
    )
    return centers.select("k", "cost").distinct().orderBy("k")


def compare(
    spark: SparkSession,
    folder: str,
    output: str,
    max_k: int = 10,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Choose k for a folder of point files, run both clustering methods, and label the points with the better model."""
    report = clustering.run_comparison(
        spark, folder, output, max_k, dims=dims, strict=strict
    )
    return report.filter("is_best").orderBy("cluster_id")


def project(
    spark: SparkSession, folder: str, output: str, dims: int = 16, strict: bool = True
) -> DataFrame:
    """Project vector files (an id and coordinates per line) onto two principal components, and write point files."""
    return reduction.run_projection(spark, folder, output, dims, strict=strict)


def validate(spark: SparkSession, folder: str, output: str, dims: int = 2) -> DataFrame:
    """Report whether each point file would pass a strict read."""
    return save_table(
        ingest.validate_files(read_lines(spark, folder, numbered=True), dims), output
    ).orderBy("passes")


def quarantine(
    spark: SparkSession, folder: str, output: str, dims: int = 2
) -> DataFrame:
    """Split point files into clean files and a quarantine table of invalid lines."""
    lines = read_lines(spark, folder, numbered=True)
    return ingest.quarantine_invalid_lines(
        lines, f"{output}/files", f"{output}/quarantine", dims
    )


def load(
    spark: SparkSession, folder: str, table: str, load_id: int = 0, dims: int = 2
) -> DataFrame:
    """Load point files into a typed table with consecutive point ids."""
    return ingest.load_points(
        read_lines(spark, folder, numbered=True), table, load_id, dims
    )


def watch(
    spark: SparkSession, folder: str, output: str, every: str = "", dims: int = 2
) -> DataFrame:
    """Incrementally ingest new point files, either once or continuously at a trigger interval."""
    start_file_ingest(spark, folder, output, every, dims=dims).awaitTermination()
    return summarize_ingest(spark, output, dims)


def score(
    spark: SparkSession,
    folder: str,
    model: str,
    output: str,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Label point files with a saved model, and write the points grouped by cluster."""
    saved_model = load_model(spark, model, get_coord_cols(dims))
    return scoring.score_files(
        spark, folder, saved_model, output, dims=dims, strict=strict
    )


def run_queue(
    spark: SparkSession, requests: str, folder: str, output: str
) -> DataFrame:
    """Process the pending representative-clustering runs in a Parquet table of requests."""
    runs.process_runs(spark.read.parquet(requests), read_lines(spark, folder), output)
    return runs.read_run_outcomes(spark, output).orderBy("run_id")


def refine(
    spark: SparkSession, table: str, model: str, output: str, iterations: int = 20
) -> DataFrame:
    """Refine saved centers with k-means on a Parquet point table, resuming from the last saved iteration."""
    points, coords = read_point_table(spark, table)
    history = refine_centers(
        points, load_model(spark, model, coords), output, iterations, coords=coords
    )
    return history.filter(history.round_no == iterations)


def codebook(
    spark: SparkSession, table: str, output: str, k: int = 65_536, iterations: int = 10
) -> DataFrame:
    """Fit a large k-means codebook to a Parquet point table, and save the centers with their sizes and errors."""
    points, coords = read_point_table(spark, table)
    centers = kmeans(points, [k], coords, max_iter=iterations).drop("model", "k")
    return save_table(center_costs(points, centers, coords=coords), output)


def merge_model(
    spark: SparkSession,
    model: str,
    table: str,
    output: str,
    k: int = 5,
    skip_zero: bool = True,
) -> DataFrame:
    """Merge a saved model down to k centers, and remap the labels of a Parquet point table to match."""
    points, coords = read_point_table(spark, table)
    labels = reduction.run_model_merge(
        load_model(spark, model, coords), points, k, output, coords, skip_zero=skip_zero
    )
    return (
        labels.groupBy(
            "cluster_id", *prefix_coords("center", coords).values(), "total_sse"
        )
        .count()
        .orderBy("cluster_id")
    )


def merge_levels(spark: SparkSession, model: str, table: str, output: str) -> DataFrame:
    """Save a model's full merge tree and its cost on a Parquet point table at each level, to help choose a cut."""
    points, coords = read_point_table(spark, table)
    tree = save_table(
        merge_tree(load_model(spark, model, coords), coords), f"{output}/tree"
    )
    levels = score_merge_tree(points, tree, coords=coords)
    return save_table(levels, f"{output}/levels").orderBy("n_centers")


def draw_map(
    spark: SparkSession, table: str, output: str, max_zoom: int = 10
) -> DataFrame:
    """Aggregate a labeled Parquet point table into a zoomable grid with size, dominant cluster and purity per cell."""
    cells = cluster_map(filter_finite_points(spark.read.parquet(table)), max_zoom)
    return save_table(cells, output).orderBy("zoom", "cell_x", "cell_y")


def single_linkage(
    spark: SparkSession, table: str, output: str, k: int = 5
) -> DataFrame:
    """Label a Parquet point table using exact single-linkage clustering, and report the cluster sizes."""
    points, coords = read_point_table(spark, table)
    labels = linkage.single_linkage(points, k, coords)
    return (
        save_table(labels, output).groupBy("cluster_id").count().orderBy("cluster_id")
    )


def dendrogram(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Save all single-linkage merges of a Parquet point table with their cluster sizes, and report the final merges."""
    history = linkage_history(*read_point_table(spark, table))
    return save_table(history, output).orderBy("step", ascending=False)


def cut(
    spark: SparkSession,
    table: str,
    history: str,
    output: str,
    k: int = 5,
    min_size: int = 1,
) -> DataFrame:
    """Label a Parquet point table by cutting its saved dendrogram with a minimum cluster size, and report the sizes."""
    points, coords = read_point_table(spark, table)
    labels = linkage.cut_history(
        points, spark.read.parquet(history), k, min_size, coords
    )
    return (
        save_table(labels, output).groupBy("cluster_id").count().orderBy("cluster_id")
    )


def density(
    spark: SparkSession,
    table: str,
    output: str,
    radius: float = 3.0,
    min_points: int = 10,
) -> DataFrame:
    """Cluster a Parquet point table by density, labeling outliers as noise, and report the cluster sizes."""
    labels = density_clusters(
        filter_finite_points(spark.read.parquet(table)), radius, min_points
    )
    return (
        save_table(labels, output)
        .groupBy("cluster_id")
        .count()
        .orderBy("count", ascending=False)
    )


COMMANDS = (
    representatives,
    overcluster,
    cost_curve,
    compare,
    single_linkage,
    dendrogram,
    cut,
    density,
    codebook,
    refine,
    merge_model,
    merge_levels,
    draw_map,
    run_queue,
    project,
    validate,
    quarantine,
    load,
    watch,
    score,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="pointshoal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        type_hints = typing.get_type_hints(command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if type_hints[name] is bool
                    else {"type": type_hints[name]}
                )
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}",
                    default=parameter.default,
                    help="default: %(default)r",
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    command(get_session(), **arguments).show(MAX_DISPLAY_ROWS, truncate=40)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


if __name__ == "__main__":
    main()
