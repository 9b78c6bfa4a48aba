"""Read and write WARC archives with a record index, so that any subset can be fetched with byte-range reads.

A folder contains ``archives/*.warc.gz`` and the Parquet table ``index``. Tasks open the archives with PyArrow, so
the folder must be on a mounted file system, HDFS, S3 or another store that PyArrow supports.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    substring_index,
    when,
)

from pointshoal.llm.columns import utf8_bytes
from pointshoal.llm.tasks import to_arrow_uri, map_rows
from pointshoal.llm.warc_records import (
    Record,
    capture,
    encode,
    encode_warcinfo,
    read_members,
)
from pointshoal.plans.joins import lookup_join, salt_hot_keys
from pointshoal.plans.scratch import materialize
from pointshoal.plans.sizing import MAX_TASKS

METADATA_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
INDEX_SCHEMA = f"{METADATA_SCHEMA}, file string, offset long, length long"
RECORD_SCHEMA = f"{METADATA_SCHEMA}, payload binary"
SPLIT_BYTES = 16 << 20


class RecordSpan(NamedTuple):
    """A record's file, byte range and payload digest, as listed in the index."""

    file: str
    offset: int
    length: int
    payload_digest: str


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response and the others as revisits of it. All rows with that id become responses, and null ids rank lowest. Null
    ``html`` is written as an empty payload, and a null or empty URL is read back as null.

    Each task attempt writes its own files, and only the attempt that Spark commits is indexed. Losing an executor
    may therefore leave an orphaned file, but readers that use the index never see missing or duplicate records.
    """
    location = _archive_location(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)
        records = itertools.starmap(capture, rows)
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                offset = archive.write(encode_warcinfo(name, date))
                for record in itertools.chain([first_record], records):
                    length = archive.write(encode(record, date))
                    yield *record[:-1], name, offset, length
                    offset += length
                    if offset >= max_file_bytes:
                        break

    map_rows(
        _with_revisit_references(pages, min_revisit_bytes),
        write_partition,
        INDEX_SCHEMA,
    ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the index for a folder of crawler-produced archives. Tasks stream one file at a time.

    Responses and revisits are indexed, with their payloads as captured. Records written by other tools have no
    ``page_id``, and their revisits are matched to responses by digest. A corrupt archive fails the job.
    """
    location = _archive_location(spark, folder)

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)
        for (name,) in rows:
            with fs.open_input_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                for offset, length, record in read_members(archive):
                    yield *record[:-1], name, offset, length

    files_df = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    map_rows(
        files_df.select(substring_index("path", "/", -1)), scan_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's metadata, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 8 << 20
) -> DataFrame:
    """Read the record for each row of ``index_df``. Revisits have a null ``payload``; a corrupt record fails the job.

    Each task reads the selected records of a file split in offset order. Records at most ``max_gap`` bytes apart are
    coalesced into a single read of up to ``max_read`` bytes. Only index rows are shuffled.
    """
    spark = index_df.sparkSession
    location = _archive_location(spark, folder)

    def read_partition(rows: Iterator[tuple]) -> Iterator[Record]:
        fs, root = FileSystem.from_uri(location)
        for name, spans in itertools.groupby(
            map(RecordSpan._make, rows), lambda span: span.file
        ):
            with fs.open_input_file(f"{root}/{name}") as archive:
                for batch in coalesce_spans(spans, max_gap, max_read):
                    yield from _fetch_records(archive, batch)

    selected_bytes = index_df.select(F.sum("length")).first()[0] or 0
    n_partitions = min(
        max(spark.sparkContext.defaultParallelism, selected_bytes // SPLIT_BYTES),
        MAX_TASKS,
    )
    partitioned_df = index_df.select(*RecordSpan._fields).repartition(
        n_partitions, "file", floor(col("offset") / SPLIT_BYTES)
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row of ``index_df``, resolving revisits to their responses.

    ``html`` is null if a revisit's response is not archived. Each response is read once regardless of how many
    revisits refer to it, and hot keys are salted to spread their revisits across tasks.
    """
    join_keys = ["original", "payload_digest"]
    # Wrapping the id in an array makes the join null-safe.
    requests = index_df.withColumn("original", array(coalesce("refers_to", "page_id")))
    responses = read_index(index_df.sparkSession, folder).filter(
        "record_type = 'response'"
    )
    matched_responses = responses.withColumn("original", array("page_id")).join(
        requests.select(join_keys).distinct(), join_keys, "left_semi"
    )
    payloads = read_records(
        materialize(matched_responses.dropDuplicates(join_keys)), folder
    ).withColumn("original", array("page_id"))
    requests, payloads, join_keys = salt_hot_keys(
        requests, payloads.select(*join_keys, "payload"), join_keys
    )
    joined = requests.join(payloads.hint("merge"), join_keys, "left")
    return joined.select("page_id", "url", col("payload").cast("string").alias("html"))


def coalesce_spans(
    spans: Iterable[RecordSpan], max_gap: int, max_read: int
) -> Iterator[list[RecordSpan]]:
    """Group one file's offset-sorted spans into batches that can each be fetched with a single read."""
    batch: list[RecordSpan] = []
    for span in spans:
        if batch:
            gap = span.offset - batch[-1].offset - batch[-1].length
            if gap > max_gap or span.offset + span.length - batch[0].offset > max_read:
                yield batch
                batch = []
        batch.append(span)
    if batch:
        yield batch


def _fetch_records(archive: pa.NativeFile, spans: list[RecordSpan]) -> Iterator[Record]:
    start = spans[0].offset
    data = memoryview(
        archive.read_at(spans[-1].offset + spans[-1].length - start, start)
    )
    for span in spans:
        records = [
            record
            for *_, record in read_members(
                io.BytesIO(data[span.offset - start :][: span.length])
            )
        ]
        if [record.payload_digest for record in records] != [span.payload_digest]:
            raise ValueError(
                f"{span.file} has another record at {span.offset} than the index says."
            )
        yield from records


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to`` for duplicates. Only digests are aggregated, so duplicate payloads don't skew one task."""
    payloads = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url"), utf8_bytes("html")
    )
    payloads = payloads.toDF("page_id", "url", "payload").withColumn(
        "content", sha2("payload", 256)
    )
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_digest.agg(
        F.max("page_id").alias("original"), count(lit(1)).alias("copies")
    ).filter("copies > 1")
    joined = lookup_join(payloads, materialize(originals), ["content"], "left")
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _archive_location(spark: SparkSession, folder: str) -> str:
    return to_arrow_uri(spark, f"{folder}/archives")
