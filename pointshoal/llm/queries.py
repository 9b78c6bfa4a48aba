"""Predefined queries over a directory containing the ``documents``, ``benchmark`` and ``pages`` tables.

Each query runs one operator on a full table and returns digests instead of large text and token id columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from pointshoal.llm.columns import utf8_bytes
from pointshoal.llm.decontamination import measure_contamination
from pointshoal.llm.html_text import extract_main_text
from pointshoal.llm.language import fit_language_model, identify_languages
from pointshoal.llm.licenses import distinct_labels, scan_licenses
from pointshoal.llm.line_dedup import dedup_lines
from pointshoal.llm.packing import tokenize_into_pieces, pack_pieces
from pointshoal.llm.postings import PositionalIndex
from pointshoal.llm.sharding import assign_shards
from pointshoal.llm.simhash import near_duplicate_groups
from pointshoal.llm.token_files import read_token_files, write_token_files
from pointshoal.llm.warc import read_records, write_archives
from pointshoal.plans.scratch import scratch_path

N_SHARDS = 8
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the placement of each piece."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the rows are ``held_out`` from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {WORDS_SQL} AS words, least(10, len(words)) AS size FROM benchmark),
windows AS (SELECT item_id, size, words[start : start + size - 1] AS phrase
            FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start) WHERE size > 0),
runs AS (SELECT row, start, words[start : start + size - 1] AS phrase
         FROM docs, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS starts(start)),
hits AS (SELECT row, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
         FROM runs JOIN windows USING (phrase), unnest(range(start, start + size)) AS places(place) GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur in a lower-id document, and return line counts and a digest of the remaining text."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(utf8_bytes("text"), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
               FROM documents),
lines AS (SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped
           FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to eight shards whose row counts differ by at most one, colocating identical texts where possible."""
    text_bytes = utf8_bytes("text")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(digests, "text_hash", N_SHARDS)
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. ``BASE_PHRASES`` matches are also counted, and reported even if suppressed."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "detections",
        lambda match: match["pattern"].isin(*BASE_PHRASES) & match["whole_words"],
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(
            sort_array(array_union("licenses", base_matches["label"])), ","
        ).alias("labels"),
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back through the index."""
    output_dir = scratch_path(spark, "warc")
    records = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir),
        output_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Simple-8b files in ``doc_id`` order, then read back each document's offset and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokens = read_token_files(
        write_token_files(read_corpus_table(spark, data_dir, "documents"), output_dir),
        output_dir,
    )
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
