"""Write pages to WARC 1.1 archives, deduplicating large payloads, and read the records back.

Each record is a separate gzip member, so it can be fetched by offset. Archives can be stored on any file system
that PyArrow supports. Each task attempt writes to unique file names, which are added to the folder's manifest only
when Spark commits, so partial files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    expr,
    isnull,
    left,
    lit,
    octet_length,
    sha2,
    struct,
    translate,
)

from coppice.llm.frames import Batches, join_lookup, materialize
from coppice.session import output_folder
from coppice.sources.files import Folder

MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:invalid"
DEFAULT_DATE = "1970-01-01T00:00:00Z"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A WARC record with the ``offset`` and ``length`` of its gzip member. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _make_record_id(page: dict, digest: str) -> str:
    record_key = repr((page["page_id"], page["url"], page["date"], digest))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>"


def _format_target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding whitespace and control characters so that it cannot break a header."""
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"] or DEFAULT_URL
    )


def _encode_record(row: dict) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["html"].encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, row["digest"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        level=3,
        wbits=_GZIP_WBITS,
    )


def _write_partition(
    folder: str, archive_bytes: int, archive_records: int, batches: Batches
) -> Batches:
    chunks = (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    )
    members = (_encode_record(row) for chunk in chunks for row in chunk.to_pylist())
    for first_member in members:
        archive_uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        filesystem, path = _resolve_uri(archive_uri)
        filesystem.create_dir(path.rpartition("/")[0])
        n_records = n_bytes = 0
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for member in chain([first_member], islice(members, archive_records - 1)):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [archive_uri], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _format_warc_date(timestamp: Column) -> Column:
    utc_string = convert_timezone(None, lit("UTC"), timestamp.cast("timestamp")).cast(
        "string"
    )
    return coalesce(
        concat(translate(left(utc_string, lit(19)), " ", "T"), lit("Z")),
        lit(DEFAULT_DATE),
    )


def write_archives(
    pages_df: DataFrame,
    folder: str | None = None,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    archive_records: int = 50_000,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as
    a response and the others as revisit records. Null ids sort last, and rows tied for the lowest id are all responses.

    A null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``DEFAULT_URL``, and a missing
    ``fetched_at`` timestamp becomes ``DEFAULT_DATE``. Archives roll over at ``archive_bytes`` or ``archive_records``,
    but only between records, so a page of any length is written whole. Other columns are ignored, and empty input
    returns an empty manifest. ``folder`` defaults to a subfolder of the shared folder.
    """
    spark = pages_df.sparkSession
    root_uri = Folder(spark, output_folder(spark, folder)).uri
    date = _format_warc_date(lit(None) if fetched_at is None else fetched_at).alias(
        "date"
    )
    page = struct(isnull("page_id").alias("unnamed"), "page_id", date, "url").alias(
        "page"
    )
    html = coalesce(col("html").cast("string"), lit(""))
    captures_df = pages_df.select(
        page, html.alias("html"), sha2(html, 256).alias("digest")
    )

    large_pages_df = captures_df.filter(
        octet_length("html") >= min_revisit_bytes
    ).select("digest", "page")
    duplicate_digests_df = (
        large_pages_df.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    joined_df = join_lookup(
        captures_df, duplicate_digests_df.drop("n"), ["digest"], "left"
    )
    records_df = joined_df.withColumn(
        "original", expr("if(page.page_id <=> original.page_id, NULL, original)")
    )
    write_partition = partial(
        _write_partition, f"{root_uri}/archives", archive_bytes, archive_records
    )
    return materialize(
        records_df.mapInArrow(write_partition, MANIFEST_SCHEMA),
        f"{root_uri}/manifest.parquet",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the archives that :func:`write_archives` committed to ``folder``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{folder.rstrip('/')}/manifest.parquet"
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(1 << 14):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(1 << 16)):
                raise ValueError("the archive ends inside a record")
            length += len(buffer)
            parts.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        yield length - len(buffer), b"".join(parts)


def read_records(archive_uri: str, offset: int = 0) -> Iterator[WarcRecord]:
    """Stream an archive's records starting at ``offset``. A corrupt record raises rather than being skipped."""
    filesystem, path = _resolve_uri(archive_uri)
    with filesystem.open_input_file(path) as file:
        file.seek(offset)
        for length, member in _iter_gzip_members(
            pa.input_stream(file, compression=None, buffer_size=1 << 18)
        ):
            headers, body = _split_headers(member)
            size = int(headers.get("content-length", 0))
            if not member.startswith(b"WARC/") or body[size:] != _BLANK_LINE:
                raise ValueError(
                    f"{archive_uri} has no valid record at offset {offset}"
                )
            is_http = headers.get("content-type", "").startswith("application/http")
            yield WarcRecord(
                offset,
                length,
                headers,
                *(_split_headers(body[:size]) if is_http else ({}, body[:size])),
            )
            offset += length
