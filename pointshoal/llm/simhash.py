"""Near-duplicate detection with SimHash, using pigeonhole blocking to generate candidate pairs.

Based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from pointshoal.llm.columns import (
    document_key,
    long_array,
    temp_column_name,
    utf8_bytes,
)
from pointshoal.llm.tasks import apply_arrow_udf
from pointshoal.operators.forests import link_to_roots, minimum_forest
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_with_metrics

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2
MAX_SUPPORTED_DISTANCE = 6
SHINGLE_BATCH_SIZE = 1 << 15
BUCKET_KEY = ["table", "block"]
BUCKET_SIZE = 128


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a bigint: the bitwise majority vote of its shingles' XXH64 hashes.

    Tied bits are 0. Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null text and text without words have the fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_fingerprint, shingle_words=shingle_words), utf8_bytes(text), "long"
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``, so all texts
    without words form one group. Duplicate rows are preserved. Rows with a null id are grouped like any other row;
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    grouped_df = _with_group_min_key(fingerprints_df, max_distance)
    return grouped_df.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the ``near_duplicate_groups``: one with the smallest ``doc_id``."""
    key = temp_column_name("document")
    grouped_df = _with_group_min_key(
        _compute_fingerprints(docs_df, shingle_words), max_distance
    )
    counts_df = grouped_df.groupBy(
        col("document").alias(key), (col("document") == col("first")).alias("stays")
    ).count()
    duplicates_df, metrics = materialize_with_metrics(
        counts_df.filter("count > 1 OR NOT stays"), repeated=count_if("stays")
    )
    keyed_df = docs_df.withColumn(key, document_key())
    deduped_df = lookup_join(
        keyed_df, duplicates_df.select(key), [key], "left_anti", salt=False
    )
    if metrics["repeated"]:
        exact_duplicates_df = lookup_join(
            keyed_df,
            duplicates_df.filter("stays").select(key),
            [key],
            "left_semi",
            salt=False,
        )
        deduped_df = deduped_df.union(exact_duplicates_df.dropDuplicates([key]))
    return deduped_df.drop(key)


def find_near_duplicate_links(
    fingerprints_df: DataFrame,
    count: int,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``left < right`` that connect all fingerprints within ``max_distance`` bits of each other.

    The input must be materialized and hold ``count`` distinct fingerprints. The bits are split into blocks. A
    near-duplicate pair differs in at most ``max_distance`` blocks, so a self-join on the other blocks finds it, and its
    Hamming distance is then verified. Hot buckets with more than ``bucket_size`` fingerprints, caused by large clusters
    of near-duplicates, skip the self-join and are connected in linear time with the same exact connectivity.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits, not {max_distance}."
        )
    blocks = array(
        *(
            col("fingerprint").bitwiseAND(mask)
            for mask in block_masks(count, max_distance)
        )
    )
    keyed_df = fingerprints_df.select(
        "fingerprint", posexplode(blocks).alias(*BUCKET_KEY)
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets_df = keyed_df.groupBy(*BUCKET_KEY).agg(
        F.count(lit(1)).alias("size"), varying_bits.alias("varying")
    )
    hot_buckets_df, metrics = materialize_with_metrics(
        buckets_df.filter(col("size") > bucket_size).drop("size")
    )
    if not metrics["rows"]:
        return _verified_pairs(keyed_df, max_distance).distinct()
    flagged_df = lookup_join(keyed_df, hot_buckets_df, BUCKET_KEY, "left")
    pairs_df = _verified_pairs(flagged_df.filter("varying IS NULL"), max_distance)
    return pairs_df.union(
        _links_through_midpoints(flagged_df.filter("varying IS NOT NULL"), max_distance)
    ).distinct()


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return each table's join key bitmask. Larger inputs use more tables with longer keys to keep buckets small."""
    key_bits = math.log2(max(count, 2))
    candidates = (
        n_key_blocks
        for n_key_blocks in (1, 2, 3)
        if BITS * n_key_blocks / (n_key_blocks + max_distance) >= key_bits
    )
    n_key_blocks = next(candidates, 4)
    n_blocks = n_key_blocks + max_distance
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        _to_signed(sum(key_blocks))
        for key_blocks in itertools.combinations(blocks, n_key_blocks)
    ]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs_df.select(document_key(), simhash("text", shingle_words)).toDF(
            "document", "fingerprint"
        )
    )


def _with_group_min_key(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add the smallest document key of each row's group. Identical fingerprints are first collapsed into one node."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), F.count(lit(1)).alias("n")
    )
    nodes_df, metrics = materialize_with_metrics(distinct_df)
    roots_df = _roots(
        find_near_duplicate_links(nodes_df, metrics["rows"], max_distance)
    )
    components_df = lookup_join(nodes_df, roots_df, ["fingerprint"], "left", salt=False)
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = (
        components_df.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    members_df = lookup_join(
        components_df.select("fingerprint", "root"),
        materialize(groups_df.drop("n")),
        ["root"],
    )
    grouped_df = lookup_join(
        fingerprints_df, materialize(members_df.drop("root")), ["fingerprint"], "left"
    )
    return grouped_df.withColumn("first", coalesce("first", "document"))


def _verified_pairs(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    left_df, right_df = (
        keyed_df.select(*BUCKET_KEY, col("fingerprint").alias(side))
        for side in ("left", "right")
    )
    is_match = bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    return (
        left_df.join(right_df.hint("merge"), BUCKET_KEY)
        .filter((col("left") < col("right")) & is_match)
        .drop(*BUCKET_KEY)
    )


def _links_through_midpoints(hot_rows_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a Hamming midpoint, generated by flipping the bits that vary within their buckets.

    Every fingerprint within ``ceil(max_distance / 2)`` of a midpoint is a near-duplicate of every fingerprint within
    ``floor(max_distance / 2)`` of it. One edge to the smallest of the latter therefore covers all pairs at that midpoint.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    bit_combinations = (
        bits
        for size in range(outer_radius + 1)
        for bits in itertools.combinations(range(BITS), size)
    )
    flip_masks = long_array(
        [_to_signed(sum(1 << bit for bit in bits)) for bits in bit_combinations]
    )
    members_df = hot_rows_df.groupBy("fingerprint").agg(
        bit_or("varying").alias("varying")
    )
    valid_masks = F.filter(
        flip_masks, lambda mask: mask.bitwiseAND(col("varying")) == mask
    )
    flips_df = members_df.select("fingerprint", explode(valid_masks).alias("flip"))
    # Each flip mask maps at most one fingerprint to a given midpoint, which bounds the size of collect_list.
    midpoints_df = flips_df.groupBy(col("fingerprint").bitwiseXOR(col("flip"))).agg(
        F.min(when(bit_count("flip") <= inner_radius, col("fingerprint"))).alias("hub"),
        collect_list("fingerprint").alias("members"),
    )
    edges_df = midpoints_df.select(
        "hub", explode(array_remove("members", col("hub"))).alias("member")
    )
    return edges_df.select(
        least("hub", "member").alias("left"), greatest("hub", "member").alias("right")
    )


def _roots(links_df: DataFrame) -> DataFrame:
    """Pick one fingerprint per connected component as its ``root`` and map the other fingerprints to it."""
    edges_df = links_df.select("left", "right", lit(0.0), "left", "right")
    forest_df = minimum_forest(
        edges_df.toDF("point_id", "parent_id", "sq_dist", "left_id", "right_id")
    )
    return materialize(
        link_to_roots(materialize(forest_df))
        .select("point_id", "parent_id")
        .toDF("fingerprint", "root")
    )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
