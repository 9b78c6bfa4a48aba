"""Encode and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read by offset."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SEPARATOR = b"\r\n\r\n"
GZIP_WBITS = 31
COMPRESSION_LEVEL = 1
READ_BYTES = 32 << 10
PLACEHOLDER_URL = "about:invalid"
URL_SAFE_CHARS = string.punctuation.replace("<", "").replace(">", "")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
SHA1_DIGEST_PATTERN = re.compile("sha1:[A-Z2-7]{32}")


class Record(NamedTuple):
    """A captured page. A revisit has no ``payload``, only the size and digest of the payload it ``refers_to``."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str
    payload: bytes | None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def capture(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> Record:
    """Build a response record, or a revisit if ``refers_to`` is set. Invalid URI characters are percent-encoded."""
    uri = quote(url, safe=URL_SAFE_CHARS) if url else None
    record_type, stored_payload = (
        ("response", payload) if refers_to is None else ("revisit", None)
    )
    return Record(
        page_id,
        uri,
        record_type,
        refers_to,
        len(payload),
        digest(payload),
        stored_payload,
    )


def encode(record: Record, date: str) -> bytes:
    """Serialize a record and its HTTP headers as a gzip member. Page ids are stored in extension fields."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}"
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": record.url or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = _record_id(
            record.refers_to, record.payload_digest, date
        )
        fields["Refers-To-Page-ID"] = record.refers_to
    return _encode_gzip_member(
        fields, http_header.encode() + RECORD_SEPARATOR + (record.payload or b"")
    )


def encode_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        fields, b"software: pointshoal\r\nformat: WARC File Format 1.1\r\n"
    )


def read_members(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each response and revisit in a stream, skipping other record types.

    Raises ``ValueError`` if a record is corrupt, truncated or not in its own gzip member.
    """
    end, pending = 0, b""
    while pending := pending or archive.read(READ_BYTES):
        offset = end
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (data := pending or archive.read(READ_BYTES)):
                raise ValueError("A WARC record cannot be decompressed: it is cut off.")
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error as error:
                raise ValueError(
                    f"A WARC record cannot be decompressed: {error}"
                ) from error
            pending = decompressor.unused_data
            end += len(data) - len(pending)
        if record := _parse_record(b"".join(chunks)):
            yield offset, end - offset, record


def _parse_record(content: bytes) -> Record | None:
    header, _, body = content.partition(RECORD_SEPARATOR)
    fields = _fields(header)
    size = _number(fields.get("content-length"))
    record_type = fields.get("warc-type")
    if size is None or len(body) < size or body[size:].strip():
        raise ValueError("A gzip member must hold exactly one WARC record.")
    if record_type not in ("response", "revisit"):
        return None
    http_header, payload = b"", body[:size]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = [*HEADER_END_PATTERN.split(payload, maxsplit=1), b""][:2]
    url = fields.get("warc-target-uri", PLACEHOLDER_URL).strip("<>")
    declared_digest = fields.get("warc-payload-digest", "")
    common_fields = (
        _number(fields.get("page-id")),
        None if url == PLACEHOLDER_URL else url,
        record_type,
    )
    if record_type == "revisit":
        refers_to = fields.get("refers-to-page-id")
        payload_bytes = _fields(http_header).get("content-length")
        return Record(
            *common_fields,
            _number(refers_to),
            _number(payload_bytes),
            declared_digest.removeprefix("sha1:"),
            None,
        )
    record = Record(*common_fields, None, len(payload), digest(payload), payload)
    if (
        SHA1_DIGEST_PATTERN.fullmatch(declared_digest)
        and declared_digest != f"sha1:{record.payload_digest}"
    ):
        raise ValueError(
            f"The payload of {fields.get('warc-record-id')} does not match its digest."
        )
    return record


def _encode_gzip_member(fields: dict, block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
    return (
        compressor.compress(
            header.encode() + RECORD_SEPARATOR + block + RECORD_SEPARATOR
        )
        + compressor.flush()
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join(map(str, key_parts))).urn}>"


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.decode(errors="replace").partition(":") for line in header.splitlines()[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _number(field: str | None) -> int | None:
    return int(field) if field and field.removeprefix("-").isdecimal() else None
