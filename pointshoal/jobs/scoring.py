"""Scoring jobs that apply a saved model: label point files and upsert into a labeled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from pointshoal.functions.geometry import XY
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.points import filter_finite_points
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.sources.text import get_coord_cols, read_points, write_labeled_lines
from pointshoal.sources.versions import Versions

# Identifies a position's source message. Nulls sort first, so a message without a timestamp counts as the oldest.
VERSION_TYPE = "struct<observed_at: timestamp_ntz, message_id: long>"
POINT_KEY = ["point_id"]


def score_files(
    spark: SparkSession,
    folder: str,
    model: DataFrame,
    output: str,
    *,
    dims: int = 2,
    strict: bool = True,
) -> DataFrame:
    """Label a folder's points, write them by cluster, and return ``n``, ``share`` and ``cost`` per file and cluster."""
    coords = get_coord_cols(dims)
    labeled_df = materialize(
        nearest_join(
            read_points(spark, folder, dims, strict=strict), model, coords=coords
        )
    )
    write_labeled_lines(labeled_df, output, coords)
    agg_exprs = count(lit(1)).alias("n"), F.sum("sq_dist").alias("cost")
    cluster_stats = materialize(
        labeled_df.groupBy("file_name", "cluster_id").agg(*agg_exprs)
    )
    stats_with_totals = lookup_join(
        cluster_stats,
        inline_or_materialize(
            cluster_stats.groupBy("file_name").agg(F.sum("n").alias("in_file"))
        ),
        ["file_name"],
    )
    return stats_with_totals.select(
        "file_name",
        "cluster_id",
        "n",
        (col("n") / col("in_file")).alias("share"),
        "cost",
    )


def create_labeled_table(points: DataFrame, model: DataFrame, table: str) -> None:
    """Save the points with their ``cluster_id`` as snapshot 0 of the table, unless that snapshot already exists."""
    labeled_df = nearest_join(
        points.select("point_id", *XY), model, key=["point_id"], how="left"
    ).drop("sq_dist")
    initial_snapshot = labeled_df.withColumns(
        {"version": lit(None).cast(VERSION_TYPE), "at_first": struct("cluster_id")}
    )
    _open_snapshots_and_changes(points.sparkSession, table)[0].save(0, initial_snapshot)


def upsert_positions(
    messages: DataFrame,
    model: DataFrame,
    table: str,
    load_id: int,
    compact_every: int = 32,
) -> None:
    """Upsert a batch of position messages into the labeled table as change set ``load_id``.

    A load writes one row per point in the batch without reading the table. Each row is versioned by its source
    message and only a newer version replaces it, so late messages, duplicates and replayed loads have no effect,
    regardless of arrival order. Every ``compact_every`` loads, the changes are compacted into a new snapshot.
    """
    snapshots, changes = _open_snapshots_and_changes(messages.sparkSession, table)
    if load_id in changes:
        return
    last_load_id = changes.last_number() or snapshots.last_number()
    if last_load_id is None or load_id <= last_load_id:
        raise ValueError(
            f"Load {load_id} must follow the last version of {table}, which is {last_load_id}."
        )
    version = struct("observed_at", "message_id").cast(VERSION_TYPE).alias("version")
    valid_df = filter_finite_points(messages).dropna(subset=POINT_KEY)
    latest_df = (
        valid_df.groupBy(*POINT_KEY)
        .agg(F.max(struct(version, *XY)).alias("last"))
        .select(*POINT_KEY, "last.*")
    )
    changes.save(
        load_id,
        nearest_join(latest_df, model, key=POINT_KEY, how="left").drop("sq_dist"),
    )
    if changes.count(after=snapshots.last_number()) >= compact_every:
        snapshots.save(load_id, _read_current_rows(snapshots, changes))


def read_labeled_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the current rows with their ``outcome`` relative to snapshot 0: ``kept``, ``updated`` or ``inserted``."""
    outcome = (
        when(isnull("version"), "kept")
        .when(isnull("at_first"), "inserted")
        .otherwise("updated")
    )
    current_df = _read_current_rows(
        *_open_snapshots_and_changes(spark, table)
    ).withColumn("old_cluster_id", col("at_first.cluster_id"))
    return current_df.select(
        "point_id", *XY, "cluster_id", "old_cluster_id", outcome.alias("outcome")
    )


def _open_snapshots_and_changes(
    spark: SparkSession, table: str
) -> tuple[Versions, Versions]:
    return Versions(spark, f"{table}/snapshots"), Versions(spark, f"{table}/changes")


def _read_current_rows(snapshots: Versions, changes: Versions) -> DataFrame:
    """Merge the latest snapshot with later changes on read. With few changes, unchanged rows are not shuffled."""
    snapshot_id = snapshots.last_number()
    snapshot_df = snapshots.latest(up_to=snapshot_id)
    changes_df = changes.all(after=snapshot_id)
    if changes_df is None:
        return snapshot_df
    unchanged_df, matched_df = (
        lookup_join(
            snapshot_df, changes_df.select(*POINT_KEY), POINT_KEY, how, salt=False
        )
        for how in ("left_anti", "left_semi")
    )
    versions_by_key = matched_df.unionByName(
        changes_df, allowMissingColumns=True
    ).groupBy(*POINT_KEY)
    latest_record = F.max(struct("version", *XY, "cluster_id"))
    latest_df = versions_by_key.agg(
        latest_record.alias("now"), F.max("at_first").alias("at_first")
    )
    return unchanged_df.unionByName(latest_df.select(*POINT_KEY, "now.*", "at_first"))
