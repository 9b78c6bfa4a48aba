"""Select rows by rank in a deterministic pseudorandom order, for tables without row ids.

Rows are ordered by a hash of their values, so a rank identifies the same values regardless of partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from pointshoal.plans.numbering import with_row_number
from pointshoal.plans.sizing import broadcast_rows
from pointshoal.plans.tasks import inline_table, values

HASH_BITS = 63
MAX_BITS_PER_PASS = 10


def rows_at_ranks(df: DataFrame, ranks: np.ndarray) -> pa.Table:
    """Return the rows at a small number of zero-based ranks, using radix selection to avoid shuffling the table.

    Each pass counts the rows by a longer hash prefix and keeps only the bins that contain a requested rank. That
    narrows the search a thousandfold, so even a trillion rows take four scans.
    """
    spark = df.sparkSession
    hashed = _with_row_hash(df)
    limit = max(broadcast_rows(spark), 2 * len(ranks))
    bits_per_pass = min(
        MAX_BITS_PER_PASS, (limit // max(1, len(ranks))).bit_length() - 1
    )
    candidates = hashed
    distinct_rows = math.inf
    shift = HASH_BITS
    while distinct_rows > limit and shift:
        shift = max(shift - bits_per_pass, 0)
        hash_prefix = shiftright("_hash", shift)
        has_multiple_hashes = F.min("_hash") < F.max("_hash")
        bins = (
            candidates.groupBy(hash_prefix)
            .agg(count(lit(1)), has_multiple_hashes)
            .toDF("_bin", "size", "mixed")
        )
        bins = bins.toArrow().sort_by("_bin")
        sizes = values(bins, "size")
        bin_indices = sizes.cumsum().searchsorted(ranks, side="right")
        is_selected = np.isin(np.arange(len(bins)), bin_indices)
        ranks = ranks - (sizes * ~is_selected).cumsum()[bin_indices]
        distinct_rows = np.where(values(bins, "mixed"), sizes, 1)[is_selected].sum()
        selected_bins = broadcast(
            inline_table(
                spark, {"_bin": values(bins, "_bin")[is_selected]}, "_bin long"
            )
        )
        candidates = hashed.join(selected_bins, hash_prefix == col("_bin"), "left_semi")
    sort_cols = ["_hash", *df.columns]
    row_counts = candidates.groupBy(*sort_cols).agg(count(lit(1)).alias("_size"))
    row_counts = row_counts.toArrow().sort_by(
        [(name, "ascending") for name in sort_cols]
    )
    return row_counts.take(
        values(row_counts, "_size").cumsum().searchsorted(ranks, side="right")
    ).select(df.columns)


def with_rank(df: DataFrame, output_col: str) -> DataFrame:
    """Add every row's rank using a full sort, for when there are too many ranks to look up individually."""
    return with_row_number(
        _with_row_hash(df), ["_hash", *df.columns, "_origin"], output_col
    ).drop("_hash", "_origin")


def _with_row_hash(df: DataFrame) -> DataFrame:
    """Add the row hash and the source partition id, which spreads duplicate rows across the tasks of a sort."""
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 64 - HASH_BITS)
    return df.withColumn("_hash", row_hash).withColumn("_origin", spark_partition_id())
