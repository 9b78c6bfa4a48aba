"""Incrementally deduplicate lines, such as boilerplate, across batches of documents.

Text is split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased.
Each key of at least ``min_length`` code points is owned by the document with the smallest ``doc_id`` in the first
batch that contains it. The owner keeps every line with that key, and those lines are removed from all other
documents. Keys are compared by 128-bit hash.

Null or empty text counts as one empty line and is left unchanged. Rows with the same id are treated as one document,
as are all rows with a null id, which sort last. A document whose lines are all removed is kept with empty text.
Existing columns that share a name with an added column are overwritten, others pass through, and empty input
returns no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from pointshoal.llm.columns import (
    ascii_lower,
    bind_once,
    count_below,
    document_key,
    null_to_empty,
    temp_column_name,
)
from pointshoal.llm.sorted_runs import SortedRuns
from pointshoal.plans.scratch import materialize, scratch_path

MIN_LENGTH = 10
WHITE_SPACE = " \t\n\v\f\r"


def dedup_batch(
    docs: DataFrame,
    seen_hashes: SortedRuns,
    batch_id: int,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Deduplicate a new batch against all previous batches and add its line hashes to ``seen_hashes``.

    Idempotent. Returns the rows with deduplicated ``text``, the original line count ``n_lines``, and ``n_dropped``.
    """
    return _remove_lines(
        docs,
        _find_duplicate_lines(
            materialize(_hash_lines(docs, min_length)), seen_hashes, batch_id
        ),
    )


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    with_counts: bool = True,
    drop_stubs: bool = False,
) -> DataFrame:
    """Deduplicate a whole table like ``dedup_batch``, split into ``batches`` ascending id ranges.

    The batch count doesn't affect the result. Each batch shuffles only its own line hashes, and the text is read
    twice regardless of the batch count. If ``with_counts`` is false, only ``text`` changes and no columns are added.
    If ``drop_stubs`` is true, documents that had lines removed and have only short lines left, such as duplicates of
    an earlier document, are dropped.
    """
    quantiles = [i / batches for i in range(1, batches)]
    bounds = sorted(
        set(
            docs.select(percentile_approx("doc_id", [*quantiles, 1.0])).first()[0] or []
        )
    )[:-1]
    batch_col = when(col("document.no_id"), len(bounds)).otherwise(
        count_below(bounds, col("document.doc_id"))
    )
    lines_df = materialize(_hash_lines(docs, min_length).withColumn("batch", batch_col))
    seen_hashes = SortedRuns(
        docs.sparkSession, scratch_path(docs.sparkSession, "lines")
    )
    duplicate_dfs = [
        _find_duplicate_lines(
            lines_df.filter(col("batch") == batch_id), seen_hashes, batch_id
        )
        for batch_id in range(len(bounds) + 1)
    ]
    return _remove_lines(
        docs,
        reduce(DataFrame.union, duplicate_dfs),
        with_counts,
        min_length if drop_stubs else None,
    )


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    split_df = docs.select(
        document_key().alias("document"), _split_lines().alias("lines")
    )
    lines_df = split_df.select("document", posexplode("lines").alias("line_no", "line"))
    trimmed_df = lines_df.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    return trimmed_df.select(
        "document", "line_no", unhex(md5(ascii_lower(col("line")))).alias("hash")
    )


def _find_duplicate_lines(
    lines_df: DataFrame, seen_hashes: SortedRuns, batch_id: int
) -> DataFrame:
    """Return lines owned by another document. The join key includes ``doc_id`` to avoid skew on frequent lines."""
    new_hashes_df = seen_hashes.add(
        batch_id, lines_df.groupBy("hash").agg(F.min("document.doc_id").alias("owner"))
    )
    is_owner = (lines_df["hash"] == new_hashes_df["hash"]) & lines_df[
        "document.doc_id"
    ].eqNullSafe(new_hashes_df["owner"])
    return lines_df.join(new_hashes_df, is_owner, "left_anti").select(
        "document", "line_no"
    )


def _remove_lines(
    docs: DataFrame,
    duplicates_df: DataFrame,
    with_counts: bool = True,
    stub_length_threshold: int | None = None,
) -> DataFrame:
    key_col = temp_column_name("document")
    dropped_col = temp_column_name("dropped")
    dropped_lines_df = (
        duplicates_df.groupBy("document")
        .agg(collect_set("line_no"))
        .toDF(key_col, dropped_col)
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), col(dropped_col))
        return array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n")

    output_cols = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            bind_once(_split_lines(), rebuild_text)
        )
    }
    if with_counts:
        output_cols["n_lines"] = size(_split_lines()).cast("long")
        output_cols["n_dropped"] = coalesce(array_size(dropped_col), lit(0)).cast(
            "long"
        )
    joined_df = docs.withColumn(key_col, document_key()).join(
        dropped_lines_df.hint("merge"), key_col, "left"
    )
    if stub_length_threshold is not None:
        eligible_lines = F.filter(
            _split_lines(),
            lambda line: length(btrim(line, lit(WHITE_SPACE))) >= stub_length_threshold,
        )
        joined_df = joined_df.filter(
            isnull(dropped_col) | (array_size(dropped_col) < size(eligible_lines))
        )
    return joined_df.withColumns(output_cols).drop(key_col, dropped_col)
