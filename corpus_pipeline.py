"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Nulls and duplicates are handled as documented by the ``pointshoal.llm`` operators,
and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <data folder> <new output folder>``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pointshoal.llm.decontamination import drop_contaminated
from pointshoal.llm.language import drop_unidentified, fit_language_model
from pointshoal.llm.line_dedup import dedup_lines
from pointshoal.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from pointshoal.llm.queries import read_corpus_table
from pointshoal.llm.simhash import drop_near_duplicates
from pointshoal.plans.scratch import materialize_step, release, scratch_scope
from pointshoal.session import get_session
from pointshoal.sources.tables import save_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the document labels, then drop documents with no letters or no matching language."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in a document with a lower id, and drop duplicates left with only short lines.

    These stubs are dropped here because later stages could not match them to their originals. The ``n_chars``
    column, if present, is recomputed from the deduplicated text.
    """
    deduped_df = dedup_lines(docs, with_counts=False, drop_stubs=True)
    length_cols = {
        field.name: length("text").cast(field.dataType)
        for field in docs.schema
        if field.name == "n_chars"
    }
    return deduped_df.withColumns(length_cols)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with a checksum of its token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs, _ = materialize_step(spark, partial(stage, spark, input_df, sf_dir))
        release(input_df)
    return docs


def write_corpus_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Save each cleaning stage's result under ``output``, then write and return ``sequences`` with their token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        with scratch_scope(spark):
            docs = save_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return save_table(
        assemble_sequences(pack_pieces(tokenize_into_pieces(docs))),
        f"{output}/sequences",
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder")
    arguments = parser.parse_args()
    print(
        f"{write_corpus_stages(get_session(), arguments.data, arguments.output).count()} sequences written"
    )
