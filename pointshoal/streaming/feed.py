"""The position message source and shared helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointshoal.operators.points import filter_finite_points
from pointshoal.plans.scratch import scratch_scope
from pointshoal.plans.tasks import inline_rows
from pointshoal.sources.filesystem import glob_exists
from pointshoal.sources.tables import SCHEMAS

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 16 << 30
# Deduplication state holds every message ID and grows without bound, so store it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, input_path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(SCHEMAS["point_feed"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(input_path)
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Filter to messages with finite coordinates and deduplicate them by ``message_id``.

    The queue may redeliver a message arbitrarily late, so the state cannot be expired with a watermark.
    """
    return filter_finite_points(feed).dropDuplicates(["message_id"])


def append_to_tables(df: DataFrame, output: str, every: str | None) -> StreamingQuery:
    """Start a query that appends rows exactly once to ``<output>/tables``, partitioned by the ``table`` column."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("table")
        .option("path", f"{output}/tables")
    )
    return _start(df.sparkSession, writer, f"{output}/checkpoint", every)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID.

    A batch may be retried after a failure. Its scratch tables are removed when it ends.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    return _start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_in_scratch_scope),
        f"{output}/checkpoint",
        every,
    )


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed to a Parquet sink, or return an empty DataFrame if there are none yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if glob_exists(spark, path)
        else inline_rows(spark, [], schema)
    )


def replay_messages(
    messages: DataFrame,
    input_path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Backfill a streaming job from stored messages, in order of arrival.

    After each delivery is written to ``input_path``, the query restarts from its checkpoint and runs
    until it has caught up.
    """
    for delivery in split_by_arrival(messages, deliveries):
        delivery.write.mode("append").parquet(input_path)
        start_query(read_feed(messages.sparkSession, input_path)).awaitTermination()


def split_by_arrival(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split messages into at most ``num_splits`` consecutive arrival-time ranges with roughly equal row counts."""
    arrival_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', arrived_at)"
    )
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    boundaries = sorted(
        set(
            messages.agg(percentile_approx(arrival_seconds, quantiles, 1000)).first()[0]
            or []
        )
    )[:-1]
    after_boundary = [
        lit(True),
        *(arrival_seconds > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        messages.filter(after_start & ~after_end)
        for after_start, after_end in zip(after_boundary, after_boundary[1:])
    ]


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start the query with default configs. It copies the session config on start, so they are unset afterwards."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    trigger = {"processingTime": every} if every else {"availableNow": True}
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
