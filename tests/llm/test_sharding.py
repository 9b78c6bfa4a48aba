import bisect
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, floor, when, xxhash64

from pointshoal.llm import queries
from pointshoal.llm.sharding import (
    HashRing,
    SlotRange,
    assign_shards,
    shard_capacities,
    assign_slot_ranges,
    write_shards,
)
from tests.support import assert_rows, read_table_rows


def get_shard_sizes(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    return list(map(len, slots_by_shard))


def make_doc_ids_df(spark, n_rows, n_partitions=3):
    return spark.range(n_rows, numPartitions=n_partitions).toDF("doc_id")


def test_shard_sizes_differ_by_at_most_one(spark, corpus):
    rows = queries.sharding(spark, corpus).collect()
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_table_rows(corpus, "documents")
    ]
    assert_rows(
        [row[:4] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts],
    )
    assert max(get_shard_sizes(rows, 8)) - min(get_shard_sizes(rows, 8)) <= 1


def test_rows_map_to_successor_node_given_enough_slack(spark):
    ring = HashRing.of(5, 16)
    sharded_df = assign_shards(
        make_doc_ids_df(spark, 500), "doc_id", 5, 16, slack=5
    ).withColumn("at", xxhash64("doc_id"))
    assert all(
        row.shard == ring.shards[bisect.bisect_left(ring.positions, row.at) % 80]
        for row in sharded_df.collect()
    )


def test_overflow_continues_clockwise():
    slot_ranges = assign_slot_ranges(
        HashRing([10, 20, 30], [2, 0, 1]), [(0, 1), (2, 5)], [2, 2, 2]
    )
    assert slot_ranges == [
        SlotRange(0, 2, 0),
        SlotRange(1, 1, 0),
        SlotRange(3, 2, 1),
        SlotRange(4, 0, 0),
    ]


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    baseline, repartitioned, resharded = (
        sorted(
            assign_shards(
                make_doc_ids_df(spark, 9_000, n_partitions), "doc_id", n_shards
            ).collect()
        )
        for n_shards, n_partitions in ((8, 2), (8, 7), (9, 2))
    )
    assert baseline == repartitioned
    assert (
        sum(old.shard != new.shard for old, new in zip(baseline, resharded))
        < 1.35 * 1_000
    )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_splits_hot_key_across_shards(spark, limits, slack):
    limits(task_rows=100, broadcast_rows=1)
    key = when(col("doc_id") >= 1_000, floor(col("doc_id") / 2))
    assert (
        max(
            get_shard_sizes(
                assign_shards(
                    make_doc_ids_df(spark, 3_000), key, 10, slack=slack
                ).collect(),
                10,
            )
        )
        == 300 + 300 * slack
    )


def test_small_groups_are_colocated_in_written_shards(spark, tmp_path):
    keyed_df = make_doc_ids_df(spark, 2_000).withColumn(
        "key", expr("if(doc_id < 600, doc_id % 120, doc_id)")
    )
    write_shards(
        assign_shards(keyed_df, "key", 4), f"{tmp_path}/shards", rows_per_file=200
    )
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert get_shard_sizes(rows, 4) == [500] * 4
    assert set(
        Counter(key for key, _ in {(row.key, row.shard) for row in rows}).values()
    ) == {1}


def assign_shards_sequentially(ring, rows, capacities):
    """Return (doc_id, shard, slot) for each (ring position, doc_id) input row."""
    ids_by_position = defaultdict(list)
    assignments = {}
    shard_sizes = [0] * len(capacities)
    for position, doc_id in sorted(rows):
        ids_by_position[position].append(doc_id)

    def try_assign(position, doc_ids, max_nodes=None):
        start_node = bisect.bisect_left(ring.positions, position)
        for shard in (ring.shards[start_node:] + ring.shards[:start_node])[:max_nodes]:
            if (
                doc_ids[0] not in assignments
                and shard_sizes[shard] + len(doc_ids) <= capacities[shard]
            ):
                assignments.update(
                    {
                        doc_id: (shard, slot)
                        for slot, doc_id in enumerate(doc_ids, shard_sizes[shard])
                    }
                )
                shard_sizes[shard] += len(doc_ids)

    groups = sorted(
        (entry for entry in ids_by_position.items() if len(entry[1]) > 1),
        key=lambda entry: -len(entry[1]),
    )
    for position, doc_ids in groups + [
        (position, [doc_id]) for position, doc_ids in groups for doc_id in doc_ids
    ]:
        try_assign(position, doc_ids)
    for max_nodes in (1, None):
        for position, doc_ids in ids_by_position.items():
            try_assign(position, doc_ids, max_nodes)
    return [(doc_id, *assignment) for doc_id, assignment in assignments.items()]


def test_assignments_match_sequential_reference_and_split_only_oversized_groups(spark):
    key_expr = "CASE WHEN doc_id < 240 THEN doc_id % 4 WHEN doc_id < 490 THEN NULL ELSE doc_id - int(doc_id % 9 = 0) END"
    keyed_df = (
        make_doc_ids_df(spark, 803)
        .withColumn("key", expr(key_expr))
        .withColumn("at", xxhash64("key"))
    )
    rows = assign_shards(keyed_df, "key", 8, 16).collect()
    expected = assign_shards_sequentially(
        HashRing.of(8, 16),
        [(row.at, row.doc_id) for row in rows],
        shard_capacities(803, 8, 0),
    )
    assert_rows([(row.doc_id, row.shard, row.slot) for row in rows], expected)
    assert {
        key
        for key, n in Counter(
            key for key, _ in {(r.key, r.shard) for r in rows}
        ).items()
        if n > 1
    } == {None}


def test_bundling_keeps_many_small_groups_colocated(spark):
    keyed_df = make_doc_ids_df(spark, 40_000).withColumn(
        "key", expr("if(doc_id < 38000, doc_id div 3, doc_id)")
    )
    rows = assign_shards(keyed_df, "key", 4, 2).collect()
    assert get_shard_sizes(rows, 4) == [10_000] * 4 and len(
        {(row.key, row.shard) for row in rows}
    ) == len({r.key for r in rows})
