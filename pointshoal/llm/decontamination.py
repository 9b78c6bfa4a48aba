"""Detect and remove documents that contain benchmark text, using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from pointshoal.llm.columns import document_key, temp_column_name
from pointshoal.llm.postings import PositionalIndex, words
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.scratch import materialize, materialize_step

WINDOW_WORDS = 10


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap of each indexed row with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item; an item without words
    has no windows. Returns each row's ``document`` key, ``doc_id``, ``n_words``, the number ``n_hit`` of its words
    covered by a window match, and the sorted, distinct ``item_ids`` of the matched windows. A nonzero ``slop`` allows
    matches with inserted or transposed words, as in ``PositionalIndex.find``.

    Null text is treated as empty. Duplicate documents each produce an output row, while duplicate items count once.
    An item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    windows = materialize(_build_windows(benchmark, window_words))
    phrases = _distinct_phrases(windows)
    matches = materialize(index.find(phrases, slop))

    hit_positions = matches.select("doc", explode(sequence("first", "last"))).distinct()
    hit_counts = hit_positions.groupBy("doc").agg(count(lit(1)).alias("n_hit"))
    phrase_items = materialize(
        windows.join(phrases, "words").select("phrase_id", "item_id")
    )
    matched_items = lookup_join(
        matches.select("doc", "phrase_id").distinct(), phrase_items, ["phrase_id"]
    )
    items_by_doc = matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(hit_counts.join(items_by_doc, "doc"), "doc", "left")
        .select(
            "document",
            "document.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match a benchmark window, as defined in ``measure_contamination``.

    All other rows are returned unchanged. Rows that share an id are evaluated independently.
    """
    key_col = temp_column_name("document")

    def find_contaminated_keys() -> DataFrame:
        index = PositionalIndex.build(docs)
        matched = (
            index.find(_distinct_phrases(_build_windows(benchmark, window_words)), slop)
            .select("doc")
            .distinct()
        )
        return (
            index.documents()
            .join(matched, "doc")
            .select(col("document").alias(key_col))
            .distinct()
        )

    keys, _ = materialize_step(docs.sparkSession, find_contaminated_keys)
    return lookup_join(
        docs.withColumn(key_col, document_key()),
        keys,
        [key_col],
        "left_anti",
        salt=False,
    ).drop(key_col)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(lit(1), size("words") - window_words + 1))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "item_id", F.slice("words", col("start"), window_words).alias("words")
    ).distinct()


def _distinct_phrases(windows: DataFrame) -> DataFrame:
    return materialize(
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
