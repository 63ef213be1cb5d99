"""Byte-level parsing of ARC 1, ARC 2 and WARC 1.1 records, and WARC serialization."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

Record = dict[str, Any]

# ARC header line patterns by version. Old crawlers left spaces in URLs and MIME types.
_COMMON_FIELDS = rb"(?P<url>[\w+.-]+:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<mime>.*?)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(
        _COMMON_FIELDS + rb" (?P<status>\S+) \S+ \S+ (?:\d+|-) \S+" + _LENGTH_FIELD
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\n\r?\n|\Z)", re.DOTALL)
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f]")

# Maps WARC header fields to record columns.
_WARC_FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "date",
    "WARC-Target-URI": "target_uri",
    "WARC-IP-Address": "ip_address",
    "WARC-Refers-To": "refers_to",
    "WARC-Profile": "profile",
    "WARC-Truncated": "truncated",
    "WARC-Payload-Digest": "payload_digest",
    "Content-Type": "content_type",
}
_READ_BYTES = 1 << 24


def digest(content: bytes) -> str:
    """Return the `sha1:`-prefixed base32 digest that web archives use to identify content."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def iter_records(
    content: bytes, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    """Yield records from a plain or gzipped file, reporting and stopping at a decompression error."""
    stream = io.BytesIO(content)
    try:
        yield from parse(
            gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
        )
    except (OSError, EOFError, zlib.error):
        yield {"problem": "damaged compression"}


def iter_arc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield ARC records using their declared lengths and the version given in the first record.

    A malformed header is reported once, and input is skipped until the next valid header.
    """
    version, offset, resyncing = 1, 0, False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        is_file_header = line.startswith(b"filedesc:")
        header = _ARC_HEADERS[1 if is_file_header else version].fullmatch(line)
        if not header:
            if line.strip() and not resyncing:
                resyncing = True
                yield {"offset": start, "problem": "unreadable header"}
            continue
        block = _read_up_to(stream, int(header["length"]))
        offset, resyncing = offset + len(block), False
        if is_file_header:
            version = 2 if block.startswith(b"2 ") else 1
            header = _ARC_HEADERS[version].fullmatch(line) or header
        yield {
            "offset": start,
            "version": version,
            **_parse_capture(header.groupdict(), block),
        }


def iter_warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield WARC records, validating each against its declared length and SHA-1 block digest."""
    resyncing = False
    while line := stream.readline():
        headers = _read_warc_headers(stream) if line.startswith(b"WARC/") else {}
        if not (length := headers.get("content-length", "")).isdecimal():
            if line.strip() and not resyncing:
                resyncing = True
                yield {"problem": "unreadable header"}
            continue
        block = _read_up_to(stream, int(length))
        resyncing = False
        record = {
            column: headers.get(name.lower()) for name, column in _WARC_FIELDS.items()
        }
        expected_digest = headers.get("warc-block-digest", "")
        if len(block) < int(length):
            record["problem"] = "cut off"
        elif expected_digest.startswith("sha1:") and expected_digest != digest(block):
            record["problem"] = "wrong digest"
        yield record | _split(
            block, headers.get("content-type", "").startswith("application/http")
        )


def serialize_warc_record(record: Record) -> bytes:
    """Serialize a record to uncompressed WARC bytes."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    headers = {
        name: record[column] for name, column in _WARC_FIELDS.items() if record[column]
    }
    headers |= {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = [
        f"{name}: {_CONTROL_CHARACTERS.sub(' ', value)}"
        for name, value in headers.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _parse_capture(header: dict[str, bytes], block: bytes) -> Record:
    block_fields = _split(
        block, header["url"].lower().startswith((b"http:", b"https:"))
    )
    return {
        **{name: value.decode("latin-1") for name, value in header.items()},
        **block_fields,
        "url": quote(header["url"], safe="%/:?#[]@!$&'()*+,;="),
        "is_cut_off": len(block) < int(header["length"]),
        "payload_digest": digest(block_fields["payload"]),
    }


def _split(block: bytes, is_http: bool) -> Record:
    head_match = _HTTP_HEAD.match(block) if is_http else None
    payload = block[head_match.end() :] if head_match else block
    return {
        "http_head": head_match and head_match[0],
        "payload": payload,
        "payload_bytes": len(payload),
    }


def _read_warc_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid preallocating an untrusted declared length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
