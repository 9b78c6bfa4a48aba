"""Assign trie node ids for a vocabulary that is too large for a single task.

In sorted order, the words under a node are contiguous, so the words are split into blocks and each task assigns the
ids for one block. A node that spans several blocks lies on the path of a block's first word, its fence key. Fence keys
are processed first using the same algorithm, and each block reuses the ids of the two fence keys that bound it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    explode,
    expr,
    length,
    lit,
)

from pointshoal.kernels.forests import find_roots
from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.tasks import Columns, apply_per_group, values

ROOT = -1
BLOCK_WORDS = 1 << 13


def build_prefix_paths(
    words: DataFrame, spelling: Column, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the ``word_id`` of each distinct spelling and the trie ``nodes`` of its prefixes, starting at the root.

    Two prefixes have the same node id if and only if they are equal. A path is truncated where no other word can
    share a longer prefix. The cost is linear in the number of characters, regardless of word length.
    """
    if block_words < 2:
        raise ValueError(f"A block must hold at least two words, not {block_words}.")
    ranked = with_row_number(
        words.select("word_id", spelling.alias("spelling")), ["spelling"], "rank"
    )
    n_words, max_length = ranked.select(
        count(lit(1)), F.max(length("spelling"))
    ).first()
    strides = [1]
    while strides[-1] * block_words < n_words:
        strides.append(strides[-1] * block_words)

    schema = "word_id long, spelling string, rank long, nodes array<long>, shared int"
    paths = None
    for stride in reversed(strides):
        block = expr(f"rank div {stride * block_words}")
        level_df = ranked.filter(col("rank") % stride == 0).withColumn("block", block)
        level_df = level_df.withColumn("nodes", lit(None).cast("array<long>"))
        if paths is not None:
            fence_keys = paths.withColumn(
                "block", explode(array(block, block - 1))
            ).select(*level_df.columns)
            level_df = level_df.filter(col("rank") % (stride * block_words) > 0).union(
                fence_keys
            )
        assigned_df = apply_per_group(
            level_df,
            ["block"],
            lambda group: _assign_block_node_ids(group, max_length),
            schema,
        )
        paths = assigned_df.filter(col("block") == block)
    return paths.select(
        "word_id",
        array_prepend(F.slice("nodes", 1, col("shared")), ROOT).alias("nodes"),
    )


def _assign_block_node_ids(table: pa.Table, max_length: int) -> Columns:
    """Derive each node's id from its depth and the rank of its first word, unless a fence key already provides one."""
    table = table.sort_by("rank")
    spellings = table["spelling"].to_pylist()
    chars = np.frombuffer("".join(spellings).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(spelling) for spelling in spellings])
    bounds = np.r_[0, lengths.cumsum()]
    char_idx = np.arange(len(chars))
    word_idx = np.repeat(np.arange(len(table)), lengths)
    depth = char_idx - bounds[word_idx]
    prev_length = np.r_[0, lengths][word_idx]

    is_mismatch = (depth >= prev_length) | (chars != chars[char_idx - prev_length])
    mismatch_counts = np.r_[0, is_mismatch.cumsum()]
    matches_prev_prefix = mismatch_counts[1:] == mismatch_counts[bounds[word_idx]]
    first_idx = find_roots(
        np.where(matches_prev_prefix, char_idx - prev_length, char_idx)
    )

    node_ids = values(table, "rank")[word_idx] * max_length + depth
    is_shared = np.bincount(first_idx, minlength=len(first_idx)) > 1
    for fence_idx in np.flatnonzero(table["nodes"].is_valid()):
        fence_path = first_idx[bounds[fence_idx] : bounds[fence_idx + 1]]
        node_ids[fence_path], is_shared[fence_path] = (
            table["nodes"][fence_idx].values,
            True,
        )
    return {name: table[name] for name in ("word_id", "spelling", "rank")} | {
        "nodes": pa.ListArray.from_arrays(bounds, node_ids[first_idx]),
        "shared": np.bincount(word_idx[is_shared[first_idx]], minlength=len(table)),
    }
