"""Convert legacy ARC web archives to WARC and read WARC files."""

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.corpus import CHUNK_BYTES, split_batch
from roadrisk.llm.kernels import archive_formats
from roadrisk.llm.kernels.archive_formats import (
    Record,
    iter_records,
    serialize_warc_record,
)
from roadrisk.llm.kernels.arrays import Batches
from roadrisk.operators.joins import skewed_join
from roadrisk.sources.folders import Folder
from roadrisk.sources.scratch import materialize_to_parquet

CAPTURE_SCHEMA = """archive string, offset bigint, version int, url string, ip string, date string,
    mime string, status string, is_cut_off boolean, payload_digest string, payload_bytes bigint,
    http_head binary, payload binary, problem string"""

RECORD_SCHEMA = """record_id string, record_type string, date string, target_uri string,
    ip_address string, content_type string, refers_to string, profile string, truncated string,
    payload_digest string, payload_bytes bigint, http_head binary, payload binary"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_WBITS = 31


def convert_archives(spark: SparkSession, arc_dir: str, warc_dir: str) -> DataFrame:
    """Convert a directory of ARC files to a new directory of WARC files and return their records."""
    convert_files(read_files(spark, arc_dir), warc_dir)
    return parse_warc(read_files(spark, warc_dir))


def convert_files(
    files: DataFrame,
    warc_dir: str,
    order_by: Sequence[Column | str] = ("date",),
    min_bytes: int = 0,
) -> None:
    """Write ARC files as WARC, replacing duplicate payloads of at least `min_bytes` with revisits.

    The files are parsed twice, the first time for digests only, which is cheaper than
    materializing or shuffling their payloads.
    """
    metadata = to_warc_records(parse_arc(files, payloads=False))
    originals = find_duplicate_payloads(metadata, order_by, min_bytes)
    write_warc(mark_revisits(to_warc_records(parse_arc(files)), originals), warc_dir)


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file's `path` and `content`. Tasks load whole files without decompressing them."""
    return spark.read.format("binaryFile").load(input_dir)


def parse_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped ARC files (version 1 or 2) into `CAPTURE_SCHEMA` rows.

    Corrupt data never fails the job: it produces a row with `problem` set, and parsing resumes at
    the next header. Records shorter than their declared length are flagged with `is_cut_off`. Null
    or empty files have no records. With `payloads=False`, `payload` is null and all other columns
    are unaffected.
    """

    def iter_metadata(stream: BinaryIO) -> Iterator[Record]:
        return (
            record | {"payload": None}
            for record in archive_formats.iter_arc_records(stream)
        )

    return _parse_archives(
        files,
        archive_formats.iter_arc_records if payloads else iter_metadata,
        CAPTURE_SCHEMA,
    )


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files into `RECORD_SCHEMA` rows plus `archive` and `problem`."""
    schema = f"archive string, {RECORD_SCHEMA}, problem string"
    return _parse_archives(files, archive_formats.iter_warc_records, schema)


def to_warc_records(captures: DataFrame) -> DataFrame:
    """Convert ARC captures to `RECORD_SCHEMA` rows, dropping those with `problem` set.

    The record id is a name-based UUID of the archive and offset, so it is stable across reruns.
    File descriptions become `warcinfo`, HTTP and DNS responses `response`, and everything else
    `resource`. Short dates are right-padded with zeros, and invalid ones default to 1970-01-01.
    """
    url = F.col("url")
    is_http = F.col("http_head").isNotNull()
    is_capture = ~url.startswith("filedesc:")
    record_type = F.when(is_http | url.startswith("dns:"), "response").when(
        is_capture, "resource"
    )
    mime = F.when(F.col("mime").contains("/"), F.col("mime")).otherwise(
        "application/octet-stream"
    )
    has_ip_address = is_capture & ~F.col("ip").isin("0.0.0.0", "-")
    return captures.filter(F.col("problem").isNull()).select(
        _record_id(F.concat_ws("#", "archive", "offset")).alias("record_id"),
        record_type.otherwise("warcinfo").alias("record_type"),
        _warc_date(F.col("date")).alias("date"),
        F.when(is_capture, url).alias("target_uri"),
        F.when(has_ip_address, F.col("ip")).alias("ip_address"),
        F.when(is_http, "application/http;msgtype=response")
        .otherwise(mime)
        .alias("content_type"),
        F.lit(None).cast("string").alias("refers_to"),
        F.lit(None).cast("string").alias("profile"),
        F.when(F.col("is_cut_off"), "unspecified").alias("truncated"),
        F.when(is_capture, F.col("payload_digest")).alias("payload_digest"),
        "payload_bytes",
        "http_head",
        "payload",
    )


def find_duplicate_payloads(
    records: DataFrame, order_by: Sequence[Column | str] = ("date",), min_bytes: int = 0
) -> DataFrame:
    """Return each `payload_digest` shared by multiple responses, with the `first` response's id.

    Responses are ranked by `order_by`, then by record id. The result is materialized so that Spark
    knows whether it is small enough to broadcast, which avoids shuffling the payloads.
    """
    responses = records.filter(_is_response() & (F.col("payload_bytes") >= min_bytes))
    first_id = F.min_by("record_id", F.struct(*order_by, "record_id")).alias("first")
    digest_counts = responses.groupBy("payload_digest").agg(
        first_id, F.count("*").alias("copies")
    )
    return materialize_to_parquet(digest_counts.filter("copies > 1").drop("copies"))


def mark_revisits(records: DataFrame, duplicate_payloads: DataFrame) -> DataFrame:
    """Convert all but the first response for each duplicate payload to revisit records.

    `duplicate_payloads` is the output of `find_duplicate_payloads`. A revisit keeps its HTTP headers
    and payload digest, has an empty payload, and references the first response in `refers_to`.
    """
    join_key = F.when(_is_response(), F.col("payload_digest")).otherwise(
        F.col("record_id")
    )
    keyed = _select_record_columns(records).withColumn("same", join_key)
    is_revisit = F.col("first") != F.col("record_id")
    revisit_values = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col("first"),
        "profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "payload_bytes": F.lit(0),
        "payload": F.lit(b""),
    }
    updates = {
        name: F.when(is_revisit, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    joined = skewed_join(
        keyed, duplicate_payloads.toDF("same", "first"), ["same"], "left"
    )
    return _select_record_columns(joined.withColumns(updates))


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write each partition of `RECORD_SCHEMA` rows as a `.warc.gz` file, one gzip member per record.

    `output_dir` must not exist yet. The bytes go through Spark's text writer, so any file system
    Spark supports can be used, and a task that runs twice commits only one file.
    """

    def compress(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(batch, "payload"):
                members = [
                    _compress_gzip_member(
                        serialize_warc_record(record), compression_level
                    )
                    for record in chunk.to_pylist()
                ]
                yield pa.record_batch({"member": members})

    members = _select_record_columns(records).mapInArrow(compress, "member binary")
    members.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    output_folder = Folder(records.sparkSession, output_dir)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.take_in(
                output_folder.child(name), name.removesuffix(".txt") + ".warc.gz"
            )


def _is_response() -> Column:
    return F.col("record_type") == "response"


def _select_record_columns(records: DataFrame) -> DataFrame:
    return records.select(*StructType.fromDDL(RECORD_SCHEMA).names)


def _compress_gzip_member(content: bytes, compression_level: int) -> bytes:
    """Gzip `content` and strip the final zero byte, which the writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended so that the output still ends in zero.
    """
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    member = compressor.compress(content) + compressor.flush()
    return (
        member[:-1]
        if member[-1] == 0
        else member + _compress_gzip_member(b"", compression_level)
    )


def _parse_archives(
    files: DataFrame, parse: Callable[[BinaryIO], Iterator[Record]], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def parse_files(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in iter_records(content.as_py() or b"", parse):
                    buffer.append(record | {"archive": path})
                    buffered_bytes += len(record.get("payload") or b"") + 512
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.select("path", "content").mapInArrow(parse_files, ddl)


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace, formatted as a WARC record id."""
    namespace = F.lit(uuid.NAMESPACE_URL.bytes)
    hex_digest = F.sha1(F.concat(namespace, name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    pattern = "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(hex_digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _warc_date(arc_date: Column) -> Column:
    pattern = "^(....)(..)(..)(..)(..)(..)$"
    iso_date = F.regexp_replace(
        F.rpad(arc_date, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        _UNKNOWN_DATE
    )
