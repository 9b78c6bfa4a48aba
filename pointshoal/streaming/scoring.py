"""Score a feed with a saved model to produce labels, a running cluster report and daily costs.

Each micro-batch is labeled as a static DataFrame, so the model can be any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hypot, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.geometry import XY, prefix_coords
from pointshoal.operators.metrics import cluster_centroids, combine_centroids
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.sources.versions import Versions
from pointshoal.streaming.feed import for_each_batch, deduplicate_messages

CENTER_COLS = prefix_coords("center", XY)
OFFSET_COLS = prefix_coords("offset", XY)


def start_labeling(
    feed: DataFrame, model: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Label each message with the cluster of the nearest model row and append it to ``labels`` exactly once."""
    messages = feed.select("message_id", "point_id", *XY)
    return _start_scoring(
        messages, model, lambda labeled, _: labeled.drop(*XY), output, "labels", every
    )


def read_labels(spark: SparkSession, output: str) -> DataFrame | None:
    """Read the messages committed by ``start_labeling``, or return None before the first batch."""
    return Versions(spark, f"{output}/labels").all()


def start_cluster_report(
    feed: DataFrame, model: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each cluster's size, centroid and squared error."""

    def update_report(labeled: DataFrame, report_store: Versions) -> DataFrame:
        batch_report = cluster_centroids(labeled)
        previous_report = report_store.latest()
        return (
            batch_report
            if previous_report is None
            else combine_centroids(
                inline_or_materialize(previous_report.unionByName(batch_report))
            )
        )

    return _start_scoring(
        feed.select("message_id", *XY), model, update_report, output, "clusters", every
    )


def read_cluster_report(spark: SparkSession, output: str) -> DataFrame | None:
    """Read the latest report written by ``start_cluster_report``, or return None before the first batch."""
    report = Versions(spark, f"{output}/clusters").latest()
    return None if report is None else report.withColumnsRenamed(CENTER_COLS)


def start_daily_cost(
    feed: DataFrame,
    centers: DataFrame,
    output: str,
    every: str | None = None,
    max_delay_hours: int = 24,
) -> StreamingQuery:
    """Aggregate point costs and offsets by observation date and center. Each batch writes only its partial sums.

    Late messages are dropped based on their own timestamps rather than a watermark, so read order doesn't matter.
    """
    on_time_messages = feed.filter(
        col("observed_at")
        >= col("arrived_at") - make_dt_interval(hours=lit(max_delay_hours))
    )
    center_coords = centers.select("cluster_id", *XY).withColumnsRenamed(CENTER_COLS)

    def aggregate_batch(labeled: DataFrame, _: Versions) -> DataFrame:
        offsets = (
            F.sum(col(name) - col(CENTER_COLS[name])).alias(OFFSET_COLS[name])
            for name in XY
        )
        grouped = lookup_join(labeled, center_coords, ["cluster_id"]).groupBy(
            "day", "cluster_id"
        )
        return grouped.agg(
            count(lit(1)).alias("n"), F.sum("sq_dist").alias("cost"), *offsets
        )

    messages = on_time_messages.select(
        "message_id", col("observed_at").cast("date").alias("day"), *XY
    )
    return _start_scoring(
        messages, centers, aggregate_batch, output, "daily_sums", every
    )


def read_daily_cost(spark: SparkSession, output: str) -> DataFrame | None:
    """Return ``n``, ``cost`` and centroid ``drift`` per day and center, or None before the first batch."""
    partial_sums = Versions(spark, f"{output}/daily_sums").all()
    drift = hypot(*(F.sum(offset) / F.sum("n") for offset in OFFSET_COLS.values()))
    aggregations = (
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        drift.alias("drift"),
    )
    return (
        None
        if partial_sums is None
        else partial_sums.groupBy("day", "cluster_id").agg(*aggregations)
    )


def _start_scoring(
    feed: DataFrame,
    model: DataFrame,
    transform: Callable[[DataFrame, Versions], DataFrame],
    output: str,
    table_name: str,
    every: str | None,
) -> StreamingQuery:
    """Commit one version per batch, computed by ``transform`` from the labeled messages and previous versions."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize retried batches too, because the deduplication state only updates when a batch is evaluated.
        messages = materialize(batch)
        store = Versions(batch.sparkSession, f"{output}/{table_name}")
        if batch_id not in store:
            store.save(
                batch_id,
                transform(nearest_join(messages, model, key=["message_id"]), store),
            )

    return for_each_batch(deduplicate_messages(feed), process_batch, output, every)
