"""Tests for ARC and WARC processing. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib
from collections import Counter

import pytest

from roadrisk.llm import archives

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that resembles another record and is not valid text.
ADVERSARIAL_PAYLOAD = b"\nhttp://inner.example/ 10.0.0.1 19990101000000 text/html 5\n\r\n\r\n\xff\x00WARC/1.1"


def make_arc_record(version, url, block, date="19961104142103", mime="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {mime}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file_header(version):
    return make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Tests\nURL ...\n" % version
    )


def create_files_df(spark, *contents):
    rows = [(f"{n}.arc", content, "extra") for n, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary, archive string")


def members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.mark.parametrize("version, pack", [(1, bytes), (2, gzip.compress)])
def test_maps_arc_headers_to_warc_fields(spark, version, pack):
    arc_records = [
        make_arc_file_header(version),
        make_arc_record(
            version,
            "http://a.example/x y",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            mime="text/html; charset=x",
        ),
        make_arc_record(
            version, "dns:a.example", b"a.example. 60 IN A", "199611041421", "text/dns"
        ),
        make_arc_record(version, "ftp://a.example/f", b"", "19960231000000", "no-type"),
    ]
    captures_df = archives.parse_arc(
        create_files_df(spark, b"".join(map(pack, arc_records)))
    )
    assert {row.version for row in captures_df.collect()} == {version}
    info_record, http_record, dns_record, ftp_record = archives.to_warc_records(
        captures_df
    ).collect()
    assert http_record.asDict() == {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'0.arc#{len(arc_records[0])}').urn}>",
        "record_type": "response",
        "date": "1996-11-04T14:21:03Z",
        "target_uri": "http://a.example/x%20y",
        "ip_address": "192.0.2.7",
        "content_type": "application/http;msgtype=response",
        "refers_to": None,
        "profile": None,
        "truncated": None,
        "payload_digest": "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode(),
        "payload_bytes": len(ADVERSARIAL_PAYLOAD),
        "http_head": HTTP_HEADER,
        "payload": ADVERSARIAL_PAYLOAD,
    }
    assert [
        (row.record_type, row.date, row.content_type)
        for row in (info_record, dns_record, ftp_record)
    ] == [
        ("warcinfo", "1996-11-04T14:21:03Z", "text/html"),
        ("response", "1996-11-04T14:21:00Z", "text/dns"),
        ("resource", "1970-01-01T00:00:00Z", "application/octet-stream"),
    ]


def test_reports_and_skips_corrupt_records(spark):
    valid_record = make_arc_record(1, "http://a.example/", HTTP_HEADER + b"body")
    truncated_record = (
        b"http://b.example/ 0.0.0.0 19990101000000 text/html 99999999999999\nshort"
    )
    corrupt_df = create_files_df(
        spark,
        valid_record + b"junk\nmore\n" + valid_record + truncated_record,
        gzip.compress(valid_record)[:20],
    )
    captures_df = archives.parse_arc(
        corrupt_df.union(create_files_df(spark, None, b""))
    )
    assert [(row.problem, row.is_cut_off) for row in captures_df.collect()] == [
        (None, False),
        ("unreadable header", None),
        (None, False),
        (None, True),
        ("damaged compression", None),
    ]
    records = archives.to_warc_records(captures_df).collect()
    assert [row.truncated for row in records] == [None, None, "unspecified"]


def test_directory_round_trip_with_revisit_records(spark, tmp_path):
    payloads = [
        ADVERSARIAL_PAYLOAD,
        b"",
        random.Random(1).randbytes(5000),
        b"large" * 3_500_000,
    ]
    pages = {f"http://a.example/{n}": payloads[n % 3] for n in range(30)}
    pages["http://a.example/30"] = payloads[3]
    (arc_dir := tmp_path / "arc").mkdir()
    for version in (1, 2):
        records = [
            make_arc_record(
                version, url, HTTP_HEADER + payload, f"200001010000{59 - n}"
            )
            for n, (url, payload) in list(enumerate(pages.items()))[version - 1 :: 2]
        ]
        (arc_dir / f"{version}.arc").write_bytes(
            make_arc_file_header(version) + b"".join(records)
        )

    records = archives.convert_archives(
        spark, str(arc_dir), str(tmp_path / "warc")
    ).collect()
    type_counts = Counter(row.problem or row.record_type for row in records)
    assert type_counts == {"warcinfo": 2, "response": 4, "revisit": 27}
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert {row.target_uri[-2:] for row in responses.values()} == {
        "27",
        "28",
        "29",
        "30",
    }
    assert pages == {
        row.target_uri: responses[row.refers_to or row.record_id].payload
        for row in records
        if row.target_uri
    }
    gzip_members = [
        m
        for path in tmp_path.glob("warc/*.warc.gz")
        for m in members(path.read_bytes())
    ]
    assert [member[:10] for member in gzip_members if member] == [
        b"WARC/1.1\r\n"
    ] * len(records)


def test_payloads_below_min_bytes_are_not_deduplicated(spark):
    pages = (
        make_arc_record(1, "http://a.example/", HTTP_HEADER + body)
        for body in (b"a", b"a", b"bb", b"bb")
    )
    records_df = archives.to_warc_records(
        archives.parse_arc(create_files_df(spark, b"".join(pages)))
    )
    duplicates_df = archives.find_duplicate_payloads(records_df, min_bytes=2)
    marked_records = archives.mark_revisits(records_df, duplicates_df).collect()
    assert sorted(row.payload for row in marked_records) == [b"", b"a", b"a", b"bb"]


def test_parse_warc_validates_lengths_and_digests(spark):
    header = b"WARC/1.0\r\nWARC-Block-Digest: sha1:A\r\ncontent-length: 3\r\n\r\n"
    parsed_df = archives.parse_warc(
        create_files_df(spark, header + b"abc\r\n\r\njunk\r\n" + header + b"a")
    )
    assert [r.problem for r in parsed_df.collect()] == [
        "wrong digest",
        "unreadable header",
        "cut off",
    ]


def test_empty_input_directory(spark, tmp_path):
    assert archives.convert_archives(
        spark, str(tmp_path), str(tmp_path / "warc")
    ).isEmpty()
