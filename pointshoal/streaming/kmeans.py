"""Streaming k-means with one center update per arrival date."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from pointshoal.functions.geometry import XY
from pointshoal.kernels.centers import nearest_center_sums
from pointshoal.operators.nearest import nearest_join
from pointshoal.plans.groups import union_all
from pointshoal.plans.scratch import materialize_step
from pointshoal.plans.sizing import broadcast_rows, collect_if_small
from pointshoal.plans.tasks import (
    to_coordinate_array,
    double_columns_schema,
    inline_rows,
    sum_over_chunks,
    values,
)
from pointshoal.sources.versions import Versions
from pointshoal.streaming.feed import for_each_batch, deduplicate_messages

# A center's start-of-day position, and the count and coordinate sums of the messages assigned to it that day.
START_COLS = ("start_x", "start_y")
ASSIGNED_TOTAL_COLS = ("taken", "taken_x", "taken_y")
DAILY_STATE_SCHEMA = f"day date, cluster_id long, {double_columns_schema(XY)}, weight long, {double_columns_schema(START_COLS + ASSIGNED_TOTAL_COLS)}"


@dataclass
class _DailyState:
    """Start-of-day centers and weights, with running totals of the messages assigned to them that day."""

    date: datetime.date | None
    ids: np.ndarray
    start: np.ndarray
    weights: np.ndarray
    taken: np.ndarray

    def end(self) -> tuple[np.ndarray, np.ndarray]:
        counts, coord_sums = self.taken[0], self.taken[1:]
        weights = self.weights + counts.astype(np.int64)
        return (
            np.where(
                counts > 0,
                (self.weights * self.start + coord_sums) / weights,
                self.start,
            ),
            weights,
        )


def start_kmeans(
    feed: DataFrame, centers: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update each center to the running mean of its initial position and all messages assigned to it.

    Messages are assigned using the start-of-day centers, and each batch saves a model for every day it changes.
    Messages are also logged so that subsequent days can be recomputed when late data arrives, which makes the
    result independent of batching and ordering. The model can be any size: it stays distributed if its rows
    for all changed days are too large to collect to the driver.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        message_log, model_store = (
            Versions(batch.sparkSession, f"{output}/{name}")
            for name in ("messages", "models")
        )
        message_log.save_batch(batch_id, batch.sortWithinPartitions("day"))
        if (
            batch_id not in model_store
            and (
                updated_models := _recompute_changed_days(
                    centers, message_log, model_store, batch_id
                )
            )
            is not None
        ):
            model_store.save(batch_id, updated_models.hint("rebalance"))

    messages = feed.select(
        "message_id", col("arrived_at").cast("date").alias("day"), *XY
    )
    return for_each_batch(deduplicate_messages(messages), process_batch, output, every)


def read_model(spark: SparkSession, centers: DataFrame, output: str) -> DataFrame:
    """Read the centers and their ``weight`` as of the latest processed day."""
    saved_models = Versions(spark, f"{output}/models").latest()
    model = (
        centers.withColumn("weight", lit(1).cast("long"))
        if saved_models is None
        else _filter_latest_day(saved_models)
    )
    return model.select("cluster_id", *XY, "weight")


def _filter_latest_day(daily_models: DataFrame) -> DataFrame:
    return daily_models.filter(col("day") == daily_models.agg(F.max("day")).first()[0])


def _recompute_changed_days(
    centers: DataFrame, message_log: Versions, model_store: Versions, batch_id: int
) -> DataFrame | None:
    """Resume from the last valid model and replay the messages logged since, usually just the current batch."""
    first_day = message_log.latest(up_to=batch_id).agg(F.min("day")).first()[0]
    if first_day is None or centers.isEmpty():
        return None
    base_batch_id = _find_last_valid_batch(model_store, first_day)
    saved_models = model_store.latest(up_to=base_batch_id)
    messages = message_log.all(after=base_batch_id)
    model = (
        _init_daily_state(centers.withColumn("weight", lit(1)), None)
        if saved_models is None
        else _filter_latest_day(saved_models)
    )
    dates = sorted(date for (date,) in messages.select("day").distinct().collect())
    local_model = collect_if_small(
        model, broadcast_rows(messages.sparkSession) // len(dates)
    )
    daily_models = (
        _update_centers_distributed(model, messages, dates)
        if local_model is None
        else _update_centers_in_memory(local_model, messages, dates)
    )
    return daily_models.select(
        lit(batch_id).cast("long").alias("batch_id"),
        lit(first_day).alias("first_day"),
        "*",
    )


def _find_last_valid_batch(model_store: Versions, first_day: datetime.date) -> int:
    """Return the ID of the latest batch whose model was not invalidated by late data, or -1 if there is none.

    A model is invalidated when a later batch contains a message dated before the model's last day. The search
    goes backwards with a doubling stride, so it reads at most twice as many models as were invalidated.
    """
    batch_id = (model_store.last_number() or 0) + 1
    stride = 1
    while (
        saved_models := model_store.latest(up_to=batch_id - 1, count=stride)
    ) is not None:
        date_ranges = (
            saved_models.groupBy("batch_id", "first_day").agg(F.max("day")).collect()
        )
        for batch_id, batch_first_day, batch_last_day in sorted(
            date_ranges, reverse=True
        ):
            if batch_last_day <= first_day:
                return batch_id
            first_day = min(first_day, batch_first_day)
        stride *= 2
    return -1


def _init_daily_state(model: DataFrame, date: datetime.date | None) -> DataFrame:
    """Build ``DAILY_STATE_SCHEMA`` rows for a day with no messages assigned yet."""
    return model.select(
        lit(date).cast("date").alias("day"),
        col("cluster_id").cast("long"),
        *XY,
        col("weight").cast("long"),
        *(col(name).alias(start_col) for name, start_col in zip(XY, START_COLS)),
        *(lit(0.0).alias(name) for name in ASSIGNED_TOTAL_COLS),
    )


def _update_centers_distributed(
    model: DataFrame, messages: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Run one nearest-neighbor join per day and add its per-center sums to the materialized model."""
    resume_date = model.select("day").first()[0]
    daily_models = []
    for date in dates:
        state = (
            model.drop("batch_id", "first_day")
            if date == resume_date
            else _init_daily_state(model, date)
        )
        model, _ = materialize_step(
            messages.sparkSession,
            partial(_apply_messages, state, messages.filter(col("day") == date)),
        )
        daily_models.append(model)
    return union_all(daily_models)


def _apply_messages(model: DataFrame, messages: DataFrame) -> DataFrame:
    labeled = nearest_join(
        messages.select(*XY),
        model.select("cluster_id", *START_COLS).toDF("cluster_id", *XY),
    )
    sums = labeled.groupBy("cluster_id").agg(
        array(count(lit(1)), *map(F.sum, XY)).alias("_sums")
    )
    deltas = [
        coalesce(col("_sums")[i], lit(0.0)) for i in range(len(ASSIGNED_TOTAL_COLS))
    ]
    updated_totals = {
        name: col(name) + delta for name, delta in zip(ASSIGNED_TOTAL_COLS, deltas)
    }
    model = model.join(sums, "cluster_id", "left").withColumns(
        updated_totals | {"weight": deltas[0].cast("long") + model.weight}
    )
    weighted_sums = (
        expr("weight - taken") * col(start_col) + col(sum_col)
        for start_col, sum_col in zip(START_COLS, ASSIGNED_TOTAL_COLS[1:])
    )
    new_coords = (
        when(col("taken") > 0, weighted_sum / col("weight"))
        for weighted_sum in weighted_sums
    )
    return model.withColumns(
        {name: coalesce(coord, name) for name, coord in zip(XY, new_coords)}
    ).drop("_sums")


def _update_centers_in_memory(
    model: pa.Table, messages: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Update the centers on the driver with one shuffle-free pass over each day's messages."""
    model = model.sort_by("cluster_id")
    assigned_totals = to_coordinate_array(model, ASSIGNED_TOTAL_COLS)
    rows = []
    weights = values(model, "weight") - assigned_totals[0].astype(np.int64)
    state = _DailyState(
        model["day"][0].as_py(),
        values(model, "cluster_id"),
        to_coordinate_array(model, START_COLS),
        weights,
        assigned_totals,
    )
    for date in dates:
        if date != state.date:
            state = _DailyState(
                date, state.ids, *state.end(), np.zeros_like(state.taken)
            )
        state.taken += _sum_assigned_points(
            messages.filter(col("day") == date), state.start
        )
        center_coords, weights = state.end()
        rows += [
            (date, *row)
            for row in zip(
                state.ids, *center_coords, weights, *state.start, *state.taken
            )
        ]
    return inline_rows(messages.sparkSession, rows, DAILY_STATE_SCHEMA)


def _sum_assigned_points(messages: DataFrame, center_coords: np.ndarray) -> np.ndarray:
    def aggregate_chunk(chunk: pa.Table) -> np.ndarray:
        counts, _, *coord_sums = nearest_center_sums(
            to_coordinate_array(chunk, XY), center_coords
        )
        return np.array([counts, *coord_sums])

    return sum_over_chunks(
        messages.select(*XY),
        aggregate_chunk,
        (len(ASSIGNED_TOTAL_COLS), center_coords.shape[1]),
    )
