"""Label a feed with a representative-point model that is refitted when drift is detected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.geometry import XY
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.representatives import (
    distance_to_representatives,
    select_representatives,
    shrink_representatives,
)
from pointshoal.plans.groups import union_all
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.sizing import inline_or_materialize
from pointshoal.sources.versions import Versions
from pointshoal.streaming.feed import for_each_batch, deduplicate_messages

CLUSTER_KEY_COLS = ["cluster_id"]
MODEL_COLS = ("cluster_id", "rep_rank", *XY)
TABLE_NAMES = ("labels", "waiting", "models")


@dataclass(frozen=True)
class DriftPolicy:
    """Drift detection thresholds and refit parameters.

    A cluster's error is the median squared distance from its points to the model, which is robust to outliers.

    Attributes:
        rise: the factor by which the error must exceed the cluster's baseline to trigger a refit.
        min_points: a cluster is checked for drift each time it accumulates this many points, across batches.
        stray_factor: points whose squared distance exceeds this multiple of the error are outliers and are
            never selected as representatives.
    """

    rise: float = 1.5
    min_points: int = 20
    stray_factor: float = 9.0
    n_reps: int = 5
    shrink: float = 0.2


def start_refitting(
    feed: DataFrame,
    model: DataFrame,
    output: str,
    policy: DriftPolicy,
    every: str | None = None,
) -> StreamingQuery:
    """Label each batch with the current model, then refit the representatives of drifted clusters.

    New representatives are selected from the cluster's own recent points, so cluster IDs stay stable. They
    replace the old ones only if they reduce the error on those points, which increments ``model_version``.
    A cluster's baseline starts as its first measured error and is reset to the new error after each refit.
    """
    initial_model = model.select(
        *MODEL_COLS,
        lit(None).cast("double").alias("baseline"),
        lit(0).alias("model_version"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label_store, pending_store, model_store = (
            Versions(batch.sparkSession, f"{output}/{name}") for name in TABLE_NAMES
        )
        current_model = inline_or_materialize(
            model_store.latest(up_to=batch_id - 1) or initial_model
        )
        labeled = nearest_join(
            batch,
            current_model,
            [*CLUSTER_KEY_COLS, "model_version"],
            key=["message_id"],
            how="left",
        )
        label_store.save_batch(
            batch_id, labeled.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        if batch_id not in model_store:
            recent_points = union_all(
                filter(
                    None,
                    [
                        label_store.latest(up_to=batch_id),
                        pending_store.latest(up_to=batch_id - 1),
                    ],
                )
            )
            recent_points = recent_points.filter("sq_dist IS NOT NULL")
            errors = inline_or_materialize(
                _compute_cluster_errors(recent_points, policy.min_points)
            )
            pending_store.save(
                batch_id,
                lookup_join(recent_points, errors, CLUSTER_KEY_COLS, "left_anti").hint(
                    "rebalance"
                ),
            )
            model_store.save(
                batch_id,
                _update_model_on_drift(
                    current_model, recent_points, errors, policy
                ).hint("rebalance"),
            )

    messages = deduplicate_messages(feed.select("message_id", "point_id", *XY))
    return for_each_batch(messages, process_batch, output, every)


def read_refit_labels(spark: SparkSession, output: str) -> DataFrame | None:
    """Read all messages with their cluster and the ``model_version`` used, or return None before the first batch."""
    return Versions(spark, f"{output}/labels").all()


def read_refit_model(spark: SparkSession, output: str) -> DataFrame | None:
    """Read the representatives that the next batch will use, or return None before the first batch."""
    return Versions(spark, f"{output}/models").latest()


def _compute_cluster_errors(recent_points: DataFrame, min_points: int) -> DataFrame:
    error = percentile_approx("sq_dist", 0.5).alias("error")
    return (
        recent_points.groupBy(*CLUSTER_KEY_COLS)
        .agg(error, count(lit(1)).alias("n"))
        .filter(col("n") >= min_points)
    )


def _update_model_on_drift(
    model: DataFrame, recent_points: DataFrame, errors: DataFrame, policy: DriftPolicy
) -> DataFrame:
    evaluated_model = inline_or_materialize(
        model.join(errors, CLUSTER_KEY_COLS, "left").withColumn(
            "baseline", coalesce("baseline", "error")
        )
    )
    drifted = evaluated_model.filter(
        col("error") > policy.rise * col("baseline")
    ).select(*CLUSTER_KEY_COLS, "error")
    evaluated_model = evaluated_model.select(*model.columns)
    if drifted.isEmpty():
        return evaluated_model
    improved_reps = inline_or_materialize(
        _refit_clusters(
            lookup_join(
                recent_points,
                inline_or_materialize(drifted.distinct()),
                CLUSTER_KEY_COLS,
            ),
            policy,
        )
    )
    if improved_reps.isEmpty():
        return evaluated_model
    updated_model = evaluated_model.join(
        improved_reps, CLUSTER_KEY_COLS, "left_anti"
    ).unionByName(improved_reps, allowMissingColumns=True)
    return updated_model.withColumn(
        "model_version", lit(model.first().model_version + 1)
    )


def _refit_clusters(members: DataFrame, policy: DriftPolicy) -> DataFrame:
    """Return new representatives for clusters where refitting lowers ``error``, with the new error as ``baseline``."""
    members = members.withColumn("point_id", col("message_id"))
    inliers = members.filter(col("sq_dist") <= policy.stray_factor * col("error"))
    reps = inline_or_materialize(
        shrink_representatives(
            select_representatives(inliers, policy.n_reps), policy.shrink
        )
    )
    distances = distance_to_representatives(members.drop("sq_dist"), reps).groupBy(
        *CLUSTER_KEY_COLS, "error"
    )
    errors = distances.agg(
        percentile_approx(col("distance") ** 2, 0.5).alias("baseline")
    )
    return reps.join(errors.filter("baseline < error"), CLUSTER_KEY_COLS).select(
        *MODEL_COLS, "baseline"
    )
