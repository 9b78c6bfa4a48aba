"""Fixed-size uniform sampling of an unbounded stream (bottom-k sampling)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.draws import sampling_digest
from pointshoal.functions.geometry import XY
from pointshoal.operators.points import filter_finite_points
from pointshoal.plans.numbering import top_rows
from pointshoal.sources.versions import Versions
from pointshoal.streaming.feed import for_each_batch


def start_sample(
    feed: DataFrame,
    output: str,
    size: int = 1000,
    seed: int = 42,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a sample of the ``size`` messages with the lowest hash digests.

    Duplicates have the same digest, so the sample itself is the only state needed.
    Once it is full, its maximum digest filters out nearly all new messages before the shuffle.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sample_store = Versions(batch.sparkSession, f"{output}/sample")
        previous_sample = sample_store.latest(up_to=batch_id - 1)
        if previous_sample is not None:
            count, max_digest = previous_sample.agg(
                F.count("digest"), F.max("digest")
            ).first()
            batch = (
                batch.filter(col("digest") <= max_digest) if count >= size else batch
            ).unionByName(previous_sample.drop("place"))
        sample_store.save(
            batch_id,
            top_rows(batch.distinct(), [], ["digest", "message_id"], size, "place"),
        )

    hashed_messages = filter_finite_points(feed).select(
        "message_id", *XY, sampling_digest(col("message_id"), seed).alias("digest")
    )
    return for_each_batch(hashed_messages, process_batch, output, every)


def read_sample(spark: SparkSession, output: str) -> DataFrame | None:
    """Read the current sample with a 1-based ``sample_rank``, or return None before the first batch."""
    sample = Versions(spark, f"{output}/sample").latest()
    rank = (col("place") + 1).cast("int").alias("sample_rank")
    return None if sample is None else sample.select("message_id", rank, *XY)
