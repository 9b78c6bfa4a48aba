"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018)."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from pointshoal.functions.geometry import quoted
from pointshoal.llm.columns import count_below, long_array
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_row_number, with_running_total
from pointshoal.plans.scratch import known_row_count, materialize

# Small key groups are combined into about this many buckets per shard, which bounds the counts collected to the driver.
BUCKETS_PER_SHARD = 256


@dataclass(frozen=True)
class HashRing:
    """Virtual nodes in clockwise order. A shard's node positions are independent of the number of shards."""

    positions: Sequence[int]
    shards: Sequence[int]

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int) -> HashRing:
        nodes = sorted(
            (_ring_position(shard, node), shard)
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        return cls(*zip(*nodes))


class SlotRange(NamedTuple):
    """A range of consecutive row numbers, starting at ``first_turn``, mapped to consecutive slots of one shard."""

    first_turn: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    key: str | Column,
    n_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
    tie_breaker: str | Column = "doc_id",
) -> DataFrame:
    """Assign every row a ``shard`` and a contiguous ``slot`` index within that shard.

    A row maps to the first virtual node clockwise from the hash of its ``key``. If that shard is full, the row
    overflows clockwise to the first shard with free capacity. Capacity is ``1 + slack`` times the mean row count, so
    without slack shard sizes differ by at most one. Adding a shard moves little more than that shard's share of the rows.

    Rows that share a key are assigned first, largest group first, and are co-located on the first shard that fits the
    whole group. Regardless of its size, a group is split only if no shard fits it, in ``tie_breaker`` order. Null is
    treated as a regular key, and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are replaced,
    all other columns pass through, and empty input returns no rows. The data collected to the driver scales with the
    number of shards, not the number of rows.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs at least one shard and one virtual node, and no negative slack."
        )
    ring = HashRing.of(n_shards, virtual_nodes)
    row_struct = struct(*(quoted(name) for name in df.drop("shard", "slot").columns))
    hashed_df = df.select(
        row_struct, xxhash64(key), tie_breaker, monotonically_increasing_id()
    )
    hashed_df = materialize(hashed_df.toDF("row", "position", "tie", "serial"))
    capacities = shard_capacities(known_row_count(hashed_df), n_shards, slack)
    bucket_size = max(1, capacities[0] // BUCKETS_PER_SHARD)
    offset = col("before")
    groups_df = with_running_total(
        hashed_df.groupBy("position").count().filter("count > 1"),
        ["position"],
        "count",
        "before",
    )
    # A large group gets its own bucket, with an odd id. Shared buckets have even ids.
    bucket_id = when(col("count") >= bucket_size, 2 * offset + 1).otherwise(
        2 * (offset - offset % bucket_size)
    )
    queue_df = lookup_join(
        hashed_df,
        materialize(groups_df.select("position", bucket_id.alias("bundle"))),
        ["position"],
        "left",
    )
    queue_df = queue_df.withColumn("node", count_below(ring.positions, col("position")))
    queue_df = with_row_number(
        queue_df, ["bundle", "position", "tie", "serial"], "turn"
    )

    segments = (
        queue_df.groupBy("bundle", "node")
        .agg(F.min("turn").alias("turn"), F.count(lit(1)).alias("rows"))
        .collect()
    )
    segments.sort(key=lambda segment: segment.turn)
    colocated_indices = {
        i for i, segment in enumerate(segments) if segment.bundle is not None
    }
    slot_ranges = assign_slot_ranges(
        ring,
        [(segment.node, segment.rows) for segment in segments],
        capacities,
        colocated_indices,
    )
    assigned_df = queue_df.withColumn(
        "stretch", count_below([r.first_turn for r in slot_ranges], col("turn") + 1) - 1
    )
    shard = long_array([r.shard for r in slot_ranges])[col("stretch")]
    slot_offset = long_array([r.first_slot - r.first_turn for r in slot_ranges])[
        col("stretch")
    ]
    return assigned_df.select(
        "row.*",
        shard.cast("int").alias("shard"),
        (col("turn") + slot_offset).alias("slot"),
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard. Multiple tasks write each shard, and each file is sorted by slot."""
    sorted_df = df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def assign_slot_ranges(
    ring: HashRing,
    segments: Sequence[tuple[int, int]],
    capacities: Sequence[int],
    colocated_indices: Collection[int] = (),
) -> list[SlotRange]:
    """Assign a queue of ``(virtual node, row count)`` segments to slot ranges.

    Segments at ``colocated_indices`` are assigned first. They stay intact if any shard has enough free capacity and are
    otherwise split clockwise. The remaining segments then fill their primary shards, and their overflow is assigned last.
    """
    loads, slot_ranges = [0] * len(capacities), []

    def free_capacity(node: int) -> int:
        shard = ring.shards[node % len(ring.shards)]
        return capacities[shard] - loads[shard]

    def allocate(node: int, start: int, end: int) -> int:
        shard = ring.shards[node % len(ring.shards)]
        if n_allocated := min(end - start, free_capacity(node)):
            slot_ranges.append(SlotRange(start, shard, loads[shard]))
            loads[shard] += n_allocated
        return start + n_allocated

    def allocate_overflow(pending: list[tuple[int, int, int]]) -> None:
        for node, start, end in pending:
            while (start := allocate(node, start, end)) < end:
                node += 1

    ends = itertools.accumulate(count for _, count in segments)
    queue = [(node, end - count, end) for (node, count), end in zip(segments, ends)]
    oversized = []
    for node, start, end in (
        queue[i] for i in sorted(colocated_indices, key=lambda i: (-segments[i][1], i))
    ):
        if any(
            capacity - load >= end - start for capacity, load in zip(capacities, loads)
        ):
            allocate(
                next(
                    candidate
                    for candidate in itertools.count(node)
                    if free_capacity(candidate) >= end - start
                ),
                start,
                end,
            )
        else:
            oversized.append((node, start, end))
    allocate_overflow(oversized)
    ungrouped = (entry for i, entry in enumerate(queue) if i not in colocated_indices)
    allocate_overflow(
        [(node, allocate(node, start, end), end) for node, start, end in ungrouped]
    )
    return sorted(slot_ranges)


def _ring_position(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest(),
        "big",
        signed=True,
    )
