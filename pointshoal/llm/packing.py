"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pointshoal.functions.geometry import quoted
from pointshoal.llm.bin_completion import complete_bins
from pointshoal.llm.columns import null_to_empty
from pointshoal.llm.tasks import map_rows, share
from pointshoal.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_path
from pointshoal.plans.scratch import materialize_with_metrics
from pointshoal.plans.sizing import MAX_TASKS
from pointshoal.plans.tasks import Columns, apply_per_group

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = (
    "sequence_id long, offset long, pool long, pool_bound long, pool_optimal boolean"
)
BASE_STEPS = 20_000


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32 values).
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and null ids are processed like
    any other row. Other columns are ignored, and an empty table yields no pieces.
    """
    encoder = share(
        docs.sparkSession, Encoder(tokenizer_path or default_tokenizer_path())
    )

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = np.append(encoder.value.encode(text), np.uint32(end_id)).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            for piece, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(0, stop - capacity)
                yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text"))
    ).toDF("doc_id", "text")
    return map_rows(texts, tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pool_pieces: int = 30_000,
    steps_per_piece: int = 10,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset`` that leaves no gaps.

    Each piece needs a ``doc_id`` and a ``length`` from 1 to ``capacity``. Pieces are hash-partitioned by row id into
    pools of about ``pool_pieces``, so duplicates are distributed evenly, and each pool is packed in one task using bin
    completion. A pool never uses more sequences than best-fit decreasing would, and is optimal unless the search
    exhausts its step budget. Partitioning wastes about half a sequence per pool.

    The output also includes ``pool``, ``pool_bound`` (a lower bound on the pool's sequence count) and ``pool_optimal``
    (whether optimality was proven). Input columns with any of these five names are replaced; all others pass through.
    """
    new_cols = StructType.fromDDL(PLACEMENT_SCHEMA).names
    passthrough_cols = pieces.drop(*new_cols).columns
    aliases = [f"column{i}" for i in range(len(passthrough_cols))]
    df = pieces.select(
        *map(quoted, passthrough_cols),
        "doc_id",
        "length",
        monotonically_increasing_id(),
    )
    is_invalid = ~coalesce(col("length").between(1, capacity), lit(False))
    staged, metrics = materialize_with_metrics(
        df.toDF(*aliases, "id", "length", "serial"), misfits=count_if(is_invalid)
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}."
        )
    n_pools = max(1, math.ceil(metrics["rows"] / pool_pieces))

    def pack_pool(table: pa.Table) -> Columns:
        # Sort so that a retried task produces the same placements regardless of input row order.
        table = table.sort_by([("id", "descending"), ("serial", "descending")])
        lengths = table["length"].to_pylist()
        bins, lower_bound = complete_bins(
            lengths, capacity, BASE_STEPS + steps_per_piece * len(lengths)
        )
        bin_ids, offsets = _assign_bin_offsets(lengths, bins)
        pool_stats = (
            np.full(len(table), value)
            for value in (lower_bound, len(bins) == lower_bound)
        )
        placements = (
            bin_ids * n_pools + table["dealt"][0].as_py(),
            offsets,
            table["dealt"],
            *pool_stats,
        )
        return {name: table[name] for name in aliases} | dict(zip(new_cols, placements))

    pooled = staged.withColumn("dealt", pmod(xxhash64("serial"), lit(n_pools)))
    schema = f"{staged.select(*aliases).schema.toDDL()}, {PLACEMENT_SCHEMA}"
    packed = apply_per_group(
        pooled.repartition(min(n_pools, MAX_TASKS), "dealt"),
        ["dealt"],
        pack_pool,
        schema,
    )
    return packed.drop("dealt").toDF(*passthrough_cols, *new_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_bin_offsets(lengths: list[int], bins: list[tuple[int, ...]]) -> np.ndarray:
    """Return the bin id and offset of each piece, given bins that list only their piece lengths."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    placements = np.zeros((2, len(lengths)), dtype=np.int64)
    for bin_id, piece_lengths in enumerate(bins):
        offset = 0
        for length in piece_lengths:
            placements[:, rows_by_length[length].pop()] = bin_id, offset
            offset += length
    return placements
