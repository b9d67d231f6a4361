"""Build a globally sorted index of the captures in WARC archives using an external merge sort.

Each archive is read once and materialised as a run sorted by URL key and timestamp. Spark range-partitions the
runs into partitions of bounded size, and each task merges its run slices with a loser tree. The sort key ends
with the record's location, so even the captures of a single URL can be split across many tasks.
"""

from __future__ import annotations

import hashlib
import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.llm.frames import Batches, skew_join, materialize, with_range_offsets
from coppice.llm.loser_tree import merge_runs
from coppice.llm.warc import WarcRecord, read_records

CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RUN_SCHEMA = CAPTURE_SCHEMA.append(pa.field("rank", pa.int64()))
SORT_KEYS = ("url_key", "timestamp", "page_id", "archive", "offset")

_URL_PATTERN = re.compile(
    r"(https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Return a SURT-style sort key, such as ``org,example)/a?x=1`` for ``http://www.Example.org/a/?x=1#top``.

    Ignores case, scheme, user info, ``www``, default port, trailing slash, query parameter order and fragment.
    Anything other than an HTTP(S) URL is only lowercased.
    """
    if not (url_match := _URL_PATTERN.match(url.lower())):
        return url.lower()
    scheme, host, port, path, query = url_match.groups()
    if not re.fullmatch(r"[0-9.]+|\[.*\]", host):
        host = ",".join(
            reversed(re.sub(r"^www[0-9]*\.", "", host).strip(".").split("."))
        )
    port = f":{port}" if port and port != _DEFAULT_PORTS[scheme] else ""
    return f"{host}{port}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def _parse_capture(archive: str, record: WarcRecord) -> dict:
    headers = record.headers
    url = record.headers.get("warc-target-uri", "")

    def get_int_header(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    header_digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "revisit":
        size = get_int_header(record.http_headers, "content-length")
        digest = header_digest.removeprefix("sha256:")
    else:
        size = len(record.payload)
        digest = hashlib.sha256(record.payload).hexdigest()
        if re.fullmatch(
            "sha256:[0-9a-f]{64}", header_digest
        ) and not header_digest.endswith(digest):
            raise ValueError(
                f"the payload at offset {record.offset} of {archive} does not match its digest"
            )
    return {
        "url_key": url_key(url),
        "timestamp": re.sub("[^0-9]", "", headers.get("warc-date", ""))[:14],
        "page_id": get_int_header(headers, "page-id"),
        "url": url,
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": get_int_header(headers, "refers-to-page-id"),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }


def _to_ranked_batches(captures: pa.Table) -> list[pa.RecordBatch]:
    return captures.append_column(
        "rank", pa.array(np.arange(len(captures)))
    ).to_batches(10_000)


def _build_sorted_runs(batches: Batches) -> Batches:
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        records = (
            record
            for record in read_records(archive)
            if record.headers["warc-type"] in ("response", "revisit")
        )
        run = pa.Table.from_pylist(
            [_parse_capture(archive, record) for record in records], CAPTURE_SCHEMA
        )
        yield from _to_ranked_batches(
            run.sort_by(
                [(name, "ascending") for name in SORT_KEYS], null_placement="at_start"
            )
        )


def _merge_range(batches: Batches) -> Batches:
    """Merge the sorted run slices in one range partition. Each slice must be contiguous in the input."""
    if not (input_batches := list(batches)):
        return
    slices = pa.Table.from_batches(input_batches).drop_columns("rank")
    page_ids = slices["page_id"].fill_null(np.iinfo(np.int64).min)

    def iter_sort_keys(start: int, end: int):
        for offset in range(start, end, 1024):
            indices = range(offset, min(offset + 1024, end))
            keys = (
                column.slice(offset, len(indices))
                for column in (slices["url_key"], slices["timestamp"], page_ids)
            )
            yield from zip(*(key.to_pylist() for key in keys), indices)

    run_ids = slices["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    run_bounds = np.flatnonzero(np.diff(run_ids, prepend=-1, append=-1)).tolist()
    merged = merge_runs(
        iter_sort_keys(start, end) for start, end in pairwise(run_bounds)
    )
    yield from _to_ranked_batches(
        slices.take(np.fromiter((key[-1] for key in merged), np.int64, len(slices)))
    )


def build_capture_index(
    manifest: DataFrame, path: str | None = None, range_captures: int = 100_000
) -> DataFrame:
    """Write the index of a manifest's archives and return it with each capture's 0-based ``position``.

    The index and its files are sorted by ``url_key``, ``timestamp``, ``page_id`` (nulls first) and location. Each
    task merges up to roughly ``range_captures`` captures. Size and digest are computed from the payload for
    responses and read from the headers for revisits. An empty manifest produces an empty index.
    """
    n_archives, n_captures = manifest.selectExpr(
        "count(*)", "coalesce(sum(n_records), 0)"
    ).first()
    archives = manifest.select("archive").repartitionByRange(
        max(n_archives, 1), "archive"
    )
    runs = materialize(
        archives.mapInArrow(_build_sorted_runs, from_arrow_schema(RUN_SCHEMA))
    )
    n_ranges = max(
        math.ceil(n_captures / range_captures),
        manifest.sparkSession.sparkContext.defaultParallelism,
    )
    slices = runs.repartitionByRange(n_ranges, *SORT_KEYS).sortWithinPartitions(
        "archive", "rank"
    )
    index = materialize(
        slices.mapInArrow(_merge_range, runs.schema).withColumn(
            "range", spark_partition_id()
        ),
        path,
    )
    return with_range_offsets(index, count("*")).select(
        *CAPTURE_SCHEMA.names, expr("range_offset + rank AS position")
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add the 1-based ``capture_no``, the total ``n_captures`` and a ``changed`` flag within each URL key.

    ``changed`` is true for a key's first capture and whenever the payload differs from the previous capture's.
    """
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    previous = index.selectExpr(
        "position + 1 AS position", "payload_digest AS previous_digest"
    )
    joined_df = skew_join(
        index.join(previous, "position", "left"), url_stats, ["url_key"]
    )
    changed = expr("position = first OR payload_digest != previous_digest AS changed")
    return joined_df.select(
        *index.columns,
        expr("position - first + 1 AS capture_no"),
        "n_captures",
        changed,
    )
