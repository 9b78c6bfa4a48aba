"""Identify document languages with a model trained on labelled documents."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pointshoal.llm.subword_model import DIMENSIONS, PASSAGE_CHARS, SubwordModel, train
from pointshoal.llm.tasks import apply_arrow_udf, share
from pointshoal.plans.sizing import collect_model
from pointshoal.plans.tasks import inline_table, values

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
PASSAGE_PATTERN = rf"\S.{{0,{PASSAGE_CHARS}}}(?= )|\S{{1,{PASSAGE_CHARS}}}"
SAMPLING_HASH_RANGE = 1 << 40
MODEL_SCHEMA = (
    "languages array<string>, embeddings array<float>, weights array<float>, log_priors array<double>, "
    "sharpness double, growth double, min_score double"
)


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 4_000,
    max_passages: int = 16_000,
    false_rejection_rate: float = 0.005,
    seed: int = 0,
) -> SubwordModel | None:
    """Fit a model on a bounded sample of ``text`` and ``lang``. Return None if no labelled row contains a letter.

    About ``sample_documents`` documents are sampled, stratified equally by language, and split into passages of
    roughly 120 characters. Random passages are taken round-robin across documents, up to ``max_passages`` distinct
    passages in total, so long or duplicate texts cannot inflate the sample. Priors use all labelled rows, not just
    the sample. ``false_rejection_rate`` is the fraction of clean passages that the model may reject. The result is
    independent of row order and partitioning.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    lang_counts = collect_model(labelled_df.groupBy("lang").count())
    if not len(lang_counts):
        return None
    uniform_hash = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(SAMPLING_HASH_RANGE))
        / SAMPLING_HASH_RANGE
    )
    sampled_df = labelled_df.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    ).filter(uniform_hash * col("count") < sample_documents / len(lang_counts))
    passages = regexp_extract_all(_normalize_text(), lit(PASSAGE_PATTERN), 0)
    shuffled = sort_array(
        transform(
            passages, lambda text: struct(xxhash64(lit(seed), text), text.alias("text"))
        )
    )
    passages_df = sampled_df.select(
        "lang", posexplode(shuffled["text"]).alias("turn", "passage")
    )
    distinct_df = passages_df.groupBy("passage", "lang").agg(
        F.min("turn").alias("turn")
    )
    sample = (
        distinct_df.orderBy("turn", xxhash64("passage"), "lang")
        .limit(max_passages)
        .collect()
    )
    if not sample:
        return None
    doc_counts = dict(zip(*lang_counts.to_pydict().values()))
    return train(
        [(f" {passage} ", language) for passage, language, _ in sample],
        doc_counts,
        false_rejection_rate,
        seed,
    )


def save_language_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Write a fitted model to a new path as a single Parquet row, for reuse on later unlabelled crawls."""
    row = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in asdict(model).items()
    }
    inline_table(spark, row, MODEL_SCHEMA).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a model written by ``save_language_model``."""
    table = spark.read.parquet(path).toArrow()
    fields = {name: values(table, name)[0] for name in table.column_names}
    shapes = {"embeddings": (-1, DIMENSIONS), "weights": (DIMENSIONS, -1)}
    return SubwordModel(
        **fields | {name: fields[name].reshape(shape) for name, shape in shapes.items()}
    )


def identify_languages(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based on each row's full ``text``.

    Rejected rows still report their most likely language. Text that is null or has no letters is labelled ``und``,
    scores 0 and is rejected. If ``model`` is None, every row is ``und`` with score 0, and rows containing a letter
    are not rejected. Ties are broken alphabetically by language. Rows are scored independently, without a shuffle.
    Existing columns with these three names are overwritten, others pass through, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(docs.sparkSession, model)["rejected"])


def _normalize_text() -> Column:
    """Return ``text`` as lowercase words separated and padded by spaces, or null if it has no letters."""
    padded = concat(lit(" "), lower("text"), lit(" "))
    return when(
        col("text").rlike(LETTER_PATTERN),
        regexp_replace(padded, NON_LETTER_PATTERN, " "),
    )


def _predict_language(spark: SparkSession, model: SubwordModel | None) -> Column:
    broadcast_model = share(spark, model)

    def predict(text: str | None) -> tuple[str, float, bool]:
        if text is None or broadcast_model.value is None:
            return UNDETERMINED, 0.0, text is None
        language, score = broadcast_model.value.predict(text)
        return language, score, score < broadcast_model.value.min_score

    return apply_arrow_udf(
        predict,
        _normalize_text(),
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )
