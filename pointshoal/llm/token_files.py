"""Store a tokenized corpus as Simple-8b encoded binary files that support random access from training jobs.

A folder contains ``files/*.s8b`` and the Parquet table ``index``, which defines their order. Each file is
little-endian and consists of the encoded blocks, the block boundaries as word offsets, one ``ENTRY_DTYPE`` entry per
document and a ``FOOTER_FORMAT`` footer. Tasks open the files with PyArrow, so it must support the file system.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from pointshoal.llm.columns import null_to_empty
from pointshoal.llm.simple8b import WORD_TYPE, decode_blocks, encode_blocks
from pointshoal.llm.tasks import to_arrow_uri, map_rows, share
from pointshoal.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_path
from pointshoal.plans.joins import lookup_join
from pointshoal.plans.numbering import with_row_number, with_running_total
from pointshoal.plans.scratch import known_row_count, materialize, scratch_scope
from pointshoal.plans.sizing import MAX_TASKS, task_rows
from pointshoal.plans.tasks import inline_table, values

MAGIC = b"TOKS8B01"
# Word count, token count, document count, tokens per block, escape threshold and magic bytes.
FOOTER_FORMAT = "<QQQII8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
# ``stop`` is the document's exclusive end offset within the file, in tokens.
ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("stop", "<i8"), ("crc32", "<u4"), ("has_id", "<u4")]
)
FILE_STATS_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long, first_doc_id long, last_doc_id long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
SEQUENCE_SCHEMA = "sequence_id long, n_tokens long, ids binary"
IDS_PER_BLOCK = 2048
# Token ids below this threshold can be packed four to a word.
ESCAPE_THRESHOLD = (1 << 15) - 1
CHUNK_IDS = 1 << 20
MAX_FILE_DOCS = 1 << 19

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    file_ids: int = 1 << 26,
    block_ids: int = IDS_PER_BLOCK,
    escape_from: int = ESCAPE_THRESHOLD,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the tokens in ``doc_id`` order, and return the index.

    The texts are shuffled once, and each task buffers about a million tokens at a time. A file rolls over after the
    document that brings it to ``file_ids`` tokens. A null or empty text produces only ``end_id``. Null ``doc_id``
    values sort last, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces an empty index.

    Each task attempt writes its own files, and only the attempt that Spark commits is indexed. Losing an executor
    may therefore leave an orphaned file, but never causes missing or duplicate documents.
    """
    if min(file_ids, block_ids) < 1 or not 0 <= escape_from < 1 << 32:
        raise ValueError(
            "Files and blocks need at least one id, and the lowest escaped id must fit in 32 bits."
        )
    spark = docs.sparkSession
    location = to_arrow_uri(spark, f"{folder}/files")
    encoder = share(spark, Encoder(tokenizer_path or default_tokenizer_path()))

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)
        documents = (
            (doc_id, np.append(encoder.value.encode(text), np.uint32(end_id)))
            for doc_id, text in rows
        )
        start = 0
        for first_doc in documents:
            name = f"{uuid.uuid4().hex}.s8b"
            fs.create_dir(root)
            file_docs = _take_documents_for_file(
                itertools.chain([first_doc], documents), file_ids
            )
            with fs.open_output_stream(f"{root}/{name}", compression=None) as sink:
                n_docs, n_tokens, *other_stats = write_file(
                    sink, file_docs, block_ids, escape_from
                )
            yield name, n_docs, n_tokens, *other_stats, start, TaskContext.get().partitionId()
            start += n_tokens

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(null_to_empty("text")),
        spark_partition_id(),
    )
    texts = texts.toDF("doc_id", "text", "origin").withColumn(
        "text_hash", xxhash64("text")
    )
    # The source partition id acts as a salt that spreads duplicate rows across tasks.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with scratch_scope(spark):
        file_stats = materialize(
            map_rows(
                sorted_df, write_partition, f"{FILE_STATS_SCHEMA}, start long, task int"
            )
        )
        _build_file_index(file_stats).write.parquet(f"{folder}/index")
    return read_token_index(spark, folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each file's sizes, first and last ``doc_id``, and global token offset as ``start``."""
    return spark.read.schema(f"{FILE_STATS_SCHEMA}, start long").parquet(
        f"{folder}/index"
    )


def read_token_files(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the documents of the files listed in ``index_df``, one file per task. A corrupt file fails the job.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers.
    """
    location = to_arrow_uri(index_df.sparkSession, f"{folder}/files")

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)
        for name, start in rows:
            with fs.open_input_file(f"{root}/{name}") as source:
                for doc_id, ids in TokenFile(source).documents():
                    yield doc_id, start, len(ids), ids.tobytes()
                    start += len(ids)

    n_partitions = min(max(1, index_df.count()), MAX_TASKS)
    return map_rows(
        index_df.select("file", "start").repartitionByRange(n_partitions, "start"),
        read_partition,
        DOCUMENT_SCHEMA,
    )


def read_documents(doc_ids_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``read_token_files`` rows for the given ``doc_id`` values, decoding only the blocks needed.

    A null id selects the documents without an id, and unknown or duplicate ids add no rows. Other columns are
    ignored. The requested ids are sorted together with the files' id bounds, which avoids a cross join.
    """
    location = to_arrow_uri(doc_ids_df.sparkSession, f"{folder}/files")

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)
        for (name, file_start), requests in itertools.groupby(
            rows, lambda row: row[:2]
        ):
            with fs.open_input_file(f"{root}/{name}") as source:
                file = TokenFile(source)
                for *_, doc_id in requests:
                    for start, ids in file.find(doc_id):
                        yield doc_id, file_start + start, len(ids), ids.tobytes()

    requests = materialize(
        _match_ids_to_files(
            doc_ids_df, read_token_index(doc_ids_df.sparkSession, folder)
        )
    )
    sorted_df = requests.repartitionByRange("start", "doc_id").sortWithinPartitions(
        "start", "doc_id"
    )
    return map_rows(sorted_df, read_partition, DOCUMENT_SCHEMA)


def read_sequences(spark: SparkSession, folder: str, length: int = 2048) -> DataFrame:
    """Read all tokens in order as training sequences of ``length`` tokens. Only the last may be shorter.

    Returns a 0-based ``sequence_id``, ``n_tokens`` and ``ids``, or no rows for an empty index. Each task reads the
    sequences that start in its file and completes the last one from the first blocks of the following files, so no
    tokens are shuffled. Checksums are per document and are not verified here; use ``read_token_files`` for that.
    """
    if length < 1:
        raise ValueError(f"A sequence needs at least one id, not {length}.")
    location = to_arrow_uri(spark, f"{folder}/files")
    stride = max(1, CHUNK_IDS // length) * length

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(location)

        def complete_sequence(ids: np.ndarray, next_files: list[str]) -> np.ndarray:
            for name in next_files:
                with fs.open_input_file(f"{root}/{name}") as source:
                    file = TokenFile(source)
                    ids = np.append(
                        ids, file.ids(0, min(length - len(ids), file.n_ids))
                    )
            return ids

        for name, start, next_files in rows:
            with fs.open_input_file(f"{root}/{name}") as source:
                file = TokenFile(source)
                for chunk_start in range(-start % length, file.n_ids, stride):
                    chunk = file.ids(chunk_start, min(chunk_start + stride, file.n_ids))
                    for offset in range(0, len(chunk), length):
                        ids = chunk[offset : offset + length]
                        ids = (
                            ids
                            if len(ids) == length
                            else complete_sequence(ids, next_files or [])
                        )
                        yield (start + chunk_start + offset) // length, len(
                            ids
                        ), ids.tobytes()

    index = read_token_index(spark, folder)
    continuation_files = index.filter(f"start % {length} > 0").groupBy(
        expr(f"start div {length}").alias("last")
    )
    sorted_files = sort_array(collect_list(F.struct("start", "file")))["file"]
    start_files = index.withColumn(
        "last", expr(f"(start + n_tokens - 1) div {length}")
    ).filter(f"last * {length} >= start")
    start_files = start_files.join(
        continuation_files.agg(sorted_files.alias("next_files")), "last", "left"
    )
    n_partitions = min(max(1, index.count()), MAX_TASKS)
    partitioned_df = start_files.select(
        "file", "start", "next_files"
    ).repartitionByRange(n_partitions, "start")
    return map_rows(partitioned_df, read_partition, SEQUENCE_SCHEMA)


def write_file(
    sink: pa.NativeFile, documents: Iterable[Document], block_ids: int, escape_from: int
) -> tuple:
    """Write one or more documents and return the ``FILE_STATS_SCHEMA`` fields except the file name."""
    entries = []
    offsets = [np.zeros(1, dtype=np.int64)]
    buffer = []

    def flush(count: int) -> None:
        ids = np.concatenate(buffer)
        words, bounds = encode_blocks(ids[:count], block_ids, escape_from)
        offsets.append(bounds[1:] + sink.tell() // WORD_TYPE.itemsize)
        sink.write(words.tobytes())
        buffer[:] = [ids[count:]]

    n_ids = n_flushed = 0
    for doc_id, ids in documents:
        n_ids += len(ids)
        buffer.append(ids.astype(TOKEN_ID_DTYPE, copy=False))
        entries.append((doc_id or 0, n_ids, zlib.crc32(buffer[-1]), doc_id is not None))
        if n_ids - n_flushed >= max(CHUNK_IDS, block_ids):
            flush(n_ids - n_ids % block_ids - n_flushed)
            n_flushed = n_ids - n_ids % block_ids
    flush(n_ids - n_flushed)
    footer = struct.pack(
        FOOTER_FORMAT,
        sink.tell() // WORD_TYPE.itemsize,
        n_ids,
        len(entries),
        block_ids,
        escape_from,
        MAGIC,
    )
    sink.write(
        np.concatenate(offsets).astype(WORD_TYPE).tobytes()
        + np.array(entries, ENTRY_DTYPE).tobytes()
        + footer
    )
    doc_id_bounds = (
        doc_id if has_id else None for doc_id, *_, has_id in (entries[0], entries[-1])
    )
    return len(entries), n_ids, sink.tell(), *doc_id_bounds


class TokenFile:
    """Random-access reader for an open token file. Works without Spark and reads only the blocks needed."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(FOOTER_BYTES, max(0, source.size() - FOOTER_BYTES))
        if len(footer) < FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("This is no token file, or it was cut off.")
        n_words, self.n_ids, n_docs, self.block_ids, self.escape_from, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        self._source, n_bounds = source, -(-self.n_ids // self.block_ids) + 1
        self._offsets = self._read(WORD_TYPE, n_words, n_bounds).astype(np.int64)
        self._entries = self._read(ENTRY_DTYPE, n_words + n_bounds, n_docs)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, with offsets relative to the file."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"A file of {self.n_ids} ids has none from {start} to {stop}."
            )
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        offsets = self._offsets[start_block : stop_block + 1]
        bounds = np.minimum(
            np.arange(start_block, stop_block + 1) * self.block_ids, self.n_ids
        )
        words = self._read(WORD_TYPE, offsets[0], offsets[-1] - offsets[0])
        ids = decode_blocks(
            words, offsets - offsets[0], np.diff(bounds), self.escape_from
        )
        return ids[start - bounds[0] : stop - bounds[0]].astype(
            TOKEN_ID_DTYPE, copy=False
        )

    def documents(self) -> Iterator[Document]:
        """Yield each document's id and token ids, verifying its checksum."""
        start, chunk_start, chunk = 0, 0, self.ids(0, 0)
        for doc_id, stop, crc32, has_id in self._entries.tolist():
            if stop > chunk_start + len(chunk):
                chunk_start = start
                chunk = self.ids(start, min(max(stop, start + CHUNK_IDS), self.n_ids))
            yield doc_id if has_id else None, _checked(
                chunk[start - chunk_start : stop - chunk_start], start, crc32
            )
            start = stop

    def find(self, doc_id: int | None) -> Iterator[tuple[int, np.ndarray]]:
        """Binary search for ``doc_id`` and yield each match's token offset in the file and verified token ids."""
        lo, hi = len(self._doc_ids), len(self._entries)
        if doc_id is not None:
            lo, hi = (
                self._doc_ids.searchsorted(doc_id, side) for side in ("left", "right")
            )
        start = int(self._entries["stop"][lo - 1]) if lo else 0
        for _, stop, crc32, _ in self._entries[lo:hi].tolist():
            yield start, _checked(self.ids(start, stop), start, crc32)
            start = stop

    @cached_property
    def _doc_ids(self) -> np.ndarray:
        return self._entries["doc_id"][self._entries["has_id"] > 0]

    def _read(self, dtype: np.dtype, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(
                count * dtype.itemsize, word_offset * WORD_TYPE.itemsize
            ),
            dtype,
        )


def _checked(ids: np.ndarray, start: int, crc32: int) -> np.ndarray:
    if zlib.crc32(ids) != crc32:
        raise ValueError(
            f"The token file is damaged between its ids {start} and {start + len(ids)}."
        )
    return ids


def _match_ids_to_files(doc_ids_df: DataFrame, index: DataFrame) -> DataFrame:
    """Range join each requested ``doc_id`` to the ``file`` and ``start`` of every file whose id range covers it."""
    bounds = index.selectExpr(
        "stack(2, first_doc_id, 1L, 0L, last_doc_id, 0L, 1L) AS (doc_id, begins, ends)"
    )
    events = materialize(
        bounds.union(
            doc_ids_df.selectExpr(
                "bigint(doc_id)", "0L AS begins", "0L AS ends"
            ).distinct()
        )
    )
    sort_keys = [asc_nulls_last("doc_id"), desc("begins"), "ends"]
    running_totals = with_running_total(
        with_running_total(events, sort_keys, "begins", "begun"),
        sort_keys,
        "ends",
        "ended",
    )
    in_range_df = running_totals.filter("begins + ends = 0 AND ended < begun")
    file_numbers = materialize(
        in_range_df.selectExpr(
            "doc_id", "explode(sequence(ended, begun - 1)) AS number"
        )
    )
    return lookup_join(
        file_numbers, with_row_number(index, ["start"], "number"), ["number"]
    ).select("file", "start", "doc_id")


def _build_file_index(file_stats: DataFrame) -> DataFrame:
    """Convert each file's task-local ``start`` to a global token offset. Collects one total per task to the driver."""
    spark = file_stats.sparkSession
    totals = (
        file_stats.groupBy("task")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("task")
    )
    sizes = values(totals, "n_tokens")
    task_offsets = inline_table(
        spark,
        {"task": totals["task"], "shift": sizes.cumsum() - sizes},
        "task int, shift long",
    )
    index = file_stats.join(broadcast(task_offsets), "task").withColumn(
        "start", col("start") + col("shift")
    )
    return index.drop("task", "shift").coalesce(
        known_row_count(file_stats) // task_rows(spark) + 1
    )


def _take_documents_for_file(
    documents: Iterator[Document], file_ids: int
) -> Iterator[Document]:
    for doc_id, ids in itertools.islice(documents, MAX_FILE_DOCS):
        yield doc_id, ids
        if (file_ids := file_ids - len(ids)) <= 0:
            return
