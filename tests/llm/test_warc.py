import base64
import gzip
import hashlib
import io
import random
import re
import shutil

import pytest

from pointshoal.llm import queries
from pointshoal.llm.warc import (
    RecordSpan,
    coalesce_spans,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from pointshoal.llm.warc_records import capture, digest, encode, read_members
from tests.support import assert_rows, make_df, read_table_rows

SCHEMA = "page_id long, url string, html string"


def assert_warc_round_trip(spark, corpus):
    pages = [
        (page["page_id"], (page["html"] or "").encode())
        for page in read_table_rows(corpus, "pages")
    ]
    expected = []
    for page_id, payload in pages:
        original_id = max(
            (
                other_id
                for other_id, other_payload in pages
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(queries.warc_round_trip(spark, corpus), expected)


def test_records_round_trip(spark, corpus):
    assert_warc_round_trip(spark, corpus)


def test_records_round_trip_with_salted_join(spark, odd_corpus, limits):
    limits(task_rows=2, broadcast_rows=1)
    assert_warc_round_trip(spark, odd_corpus)


@pytest.mark.parametrize("task_rows", [1, 1000])
def test_read_pages_resolves_revisit_payloads(
    spark, odd_corpus, tmp_path, limits, task_rows
):
    limits(task_rows)
    pages_df = spark.read.parquet(f"{odd_corpus}/pages.parquet")
    output_dir = f"{tmp_path}/crawl é 1"
    index_df = write_archives(pages_df, output_dir, max_file_bytes=2_000)
    assert index_df.select("file").distinct().count() > 3
    assert_rows(
        read_pages(index_df, output_dir).drop("url"), pages_df.drop("url").fillna("")
    )
    assert_rows(
        read_pages(index_df.filter("page_id = 3"), output_dir),
        pages_df.filter("page_id = 3"),
    )


def test_writes_standard_warc_and_reads_only_selected_records(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(n, f"http://example.com/{n}", "same") for n in range(4)],
        SCHEMA,
        partitions=1,
    )
    index_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    (archive,) = (tmp_path / "archives").iterdir()
    records = gzip.decompress(archive.read_bytes()).split(b"WARC/1.1\r\n")[1:]
    assert [record.split()[1] for record in records] == [b"warcinfo"] + [
        b"response"
    ] * 4
    assert all(record.endswith(b"\r\n\r\nsame\r\n\r\n") for record in records[1:])

    # Simulate a corrupted record and an orphaned file from a lost executor.
    data = bytearray(archive.read_bytes())
    data[index_df.filter("page_id = 2").first().offset + 40] ^= 0xFF
    archive.write_bytes(data)
    (tmp_path / "archives" / "orphan.warc.gz").write_bytes(data[:100])
    assert_rows(
        read_records(index_df.filter("page_id != 2"), str(tmp_path)).select("page_id"),
        zip([0, 1, 3]),
    )
    with pytest.raises(Exception, match="cannot be decompressed"):
        read_records(index_df, str(tmp_path)).collect()


def test_reindexing_archives_reproduces_index(spark, odd_corpus, tmp_path):
    index_df = write_archives(
        spark.read.parquet(f"{odd_corpus}/pages.parquet"),
        f"{tmp_path}/first",
        max_file_bytes=2_000,
    )
    shutil.copytree(tmp_path / "first" / "archives", tmp_path / "second" / "archives")
    assert_rows(index_archives(spark, f"{tmp_path}/second"), index_df)


def make_external_record(record_type, url_path, body, *extra_headers):
    """Build a synthetic WARC record in the style of a third-party crawler."""
    block = b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n" + body
    headers = [
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <http://example.com/{url_path}>",
        f"Content-Length: {len(block)}",
    ]
    lines = [
        "WARC/1.0",
        "Content-Type: application/http;msgtype=response",
        *headers,
        *extra_headers,
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_indexes_and_reads_external_archives(spark, tmp_path):
    page = random.Random(0).randbytes(100_000).hex()
    records = [
        make_external_record("request", "a", b""),
        make_external_record("response", "a", page.encode()),
        make_external_record(
            "revisit", "b", b"", f"WARC-Payload-Digest: sha1:{digest(page.encode())}"
        ),
        make_external_record(
            "revisit", "c", b"", f"WARC-Payload-Digest: sha1:{digest(b'elsewhere')}"
        ),
    ]
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "day 1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    expected = [
        (None, f"http://example.com/{url_path}", html)
        for url_path, html in zip("abc", [page, page, None])
    ]
    assert_rows(
        read_pages(index_archives(spark, str(tmp_path)), str(tmp_path)), expected
    )


def test_rejects_malformed_archives():
    record = make_external_record("response", "a", b"page")
    bad_digest_record = make_external_record(
        "response", "a", b"page", f"WARC-Payload-Digest: sha1:{digest(b'other')}"
    )
    archives_by_error = {
        "cut off": gzip.compress(record)[:-9],
        "one": gzip.compress(2 * record),
        "digest": gzip.compress(bad_digest_record),
    }
    for error_pattern, archive in archives_by_error.items():
        with pytest.raises(ValueError, match=error_pattern):
            list(read_members(io.BytesIO(archive)))


def test_coalesces_nearby_spans_into_one_read():
    spans = [RecordSpan("file", offset, 10, "") for offset in (0, 10, 25, 35, 100)]
    reads = coalesce_spans(spans, max_gap=5, max_read=40)
    assert [[span.offset for span in read] for read in reads] == [
        [0, 10, 25],
        [35],
        [100],
    ]


def test_unchanged_page_gets_new_record_id_per_crawl():
    def get_header(name, refers_to, page_id, date):
        record = encode(capture(page_id, None, b"same", refers_to), date)
        return re.search(f"{name}: (.*)\r", gzip.decompress(record).decode())[1]

    first_id, second_id = (
        get_header("WARC-Record-ID", None, 2, f"2026-0{month}-01T00:00:00Z")
        for month in (1, 2)
    )
    assert (
        first_id
        != second_id
        == get_header("WARC-Refers-To", 2, 1, "2026-02-01T00:00:00Z")
    )
