import random

import pytest

from pointshoal.llm import queries
from pointshoal.llm.simhash import (
    block_masks,
    find_near_duplicate_links,
    drop_near_duplicates,
)
from tests.llm import brute_force
from tests.support import assert_rows, make_df, read_table_rows


def assert_near_duplicate_groups(spark, corpus):
    groups = brute_force.near_duplicate_groups(read_table_rows(corpus, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert_rows(queries.simhash_near_dedup(spark, corpus), expected)


def test_groups_match_brute_force(spark, corpus):
    assert_near_duplicate_groups(spark, corpus)


def test_groups_match_brute_force_without_broadcast_or_single_task_plans(
    spark, odd_corpus, limits
):
    limits(task_rows=1, broadcast_rows=1)
    assert_near_duplicate_groups(spark, odd_corpus)


@pytest.mark.parametrize(
    ("distance", "bucket_size", "count"),
    [(2, 999, 1), (2, 4, 10**11), (3, 4, 1), (1, 1, 1), (0, 9, 1)],
)
def test_links_respect_hamming_distance_and_preserve_connected_components(
    spark, distance, bucket_size, count
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_positions = [*range(8), *range(40, 44), 63]
    clustered = {
        center ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 9)))
        for center in centers * 60
    }
    chained = {(1 << length) - 1 for length in range(0, 64, 2)}
    signed_rows = [(value - (value >> 63 << 64),) for value in clustered | chained]
    link_rows = find_near_duplicate_links(
        make_df(spark, signed_rows, "fingerprint long"), count, distance, bucket_size
    ).collect()
    links = {frozenset(value % 2**64 for value in link) for link in link_rows}
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in links)
    expected = brute_force.connected_components(
        clustered | chained, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert (
        brute_force.connected_components(
            clustered | chained, lambda a, b: frozenset([a, b]) in links
        )
        == expected
    )


def test_block_mask_count_grows_with_corpus_size():
    assert [len(block_masks(count, 2)) for count in (10**6, 10**9, 10**11)] == [
        3,
        6,
        10,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, odd_corpus):
    docs = read_table_rows(odd_corpus, "documents")
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    deduped_rows = [row.asDict() for row in drop_near_duplicates(docs_df).collect()]
    groups = brute_force.near_duplicate_groups(docs)
    components = brute_force.connected_components(
        [fingerprint for _, fingerprint, _ in groups],
        lambda a, b: (a ^ b).bit_count() <= 2,
    )
    canonical_ids = {
        components[fingerprint]: canonical_id for _, fingerprint, canonical_id in groups
    }
    assert len(deduped_rows) == len(canonical_ids) and all(
        row in docs for row in deduped_rows
    )
    assert {
        components[brute_force.simhash(row["text"])]: row["doc_id"]
        for row in deduped_rows
    } == canonical_ids
