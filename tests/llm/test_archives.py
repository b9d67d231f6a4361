"""Tests for WARC round trips and for the merged capture index, which is compared with an in-memory sort."""

import gzip
from datetime import UTC, datetime, timedelta
from itertools import chain
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from coppice.llm import warc
from coppice.llm.capture_index import (
    SORT_KEYS,
    with_capture_history,
    build_capture_index,
    url_key,
)
from coppice.llm.loser_tree import merge_runs
from coppice.llm.queries import archived_captures
from coppice.session import create_literal_table
from tests.llm.corpus import assert_same_rows, generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp"


def test_record_types_match_reference_sql(result, restated, table):
    assert_same_rows(
        result(archived_captures), restated("record_types", pages=table("pages"))
    )


@given(st.lists(st.lists(st.integers(-5, 5)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTP://user@www.Example.org:80/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("https://blog.example.org:8443", "org,example,blog:8443)/"),
        ("http://192.0.2.1/x", "192.0.2.1)/x"),
        ("about:Invalid", "about:invalid"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_payloads_round_trip_via_index_offsets(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 5
    payloads = [fake_boundary, fake_boundary, "", None, generate_text(0, 400_000)]
    rows = [
        (n, f"http://a.example/{n} x\r\n", html, None)
        for n, html in enumerate(payloads)
    ]
    pages_df = create_literal_table(spark, rows, PAGES_SCHEMA)
    warc.write_archives(
        add_conflicting_columns(pages_df).coalesce(1), str(tmp_path / "my crawl")
    )
    (archive,) = (tmp_path / "my crawl" / "archives").iterdir()
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    archive.with_name("left-by-a-lost-task.warc.gz").write_bytes(
        archive.read_bytes()[:-9]
    )

    index = (
        build_capture_index(warc.read_manifest(spark, str(tmp_path / "my crawl")))
        .orderBy("position")
        .collect()
    )
    warc_records = [next(warc.read_records(row.archive, row.offset)) for row in index]
    assert [record.payload.decode() for record in warc_records] == [
        fake_boundary,
        "",
        "",
        "",
        payloads[4],
    ]
    assert (
        warc_records[1].headers["warc-refers-to"]
        == warc_records[0].headers["warc-record-id"]
    )
    assert (
        index[0].url == "http://a.example/0%20x%0D%0A"
        and sum(row.length for row in index) == archive.stat().st_size
    )
    with pytest.raises(ValueError, match="ends inside a record"):
        list(
            warc.read_records(
                f"file:{archive.with_name('left-by-a-lost-task.warc.gz')}"
            )
        )


def test_capture_history_is_globally_ordered_when_url_spans_partitions(spark, tmp_path):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    rows = [
        (
            n,
            f"http://é{n % 40 if n % 2 else 0}.example/",
            f"{n % 3}" * 100,
            start + timedelta(hours=n * 37 % 101),
        )
        for n in range(600)
    ]
    manifest_df = warc.write_archives(
        create_literal_table(spark, rows, PAGES_SCHEMA),
        fetched_at=col("fetched"),
        archive_records=50,
    )
    index_df = build_capture_index(
        manifest_df, str(tmp_path / "index"), range_captures=60
    )
    actual = (
        with_capture_history(index_df)
        .toArrow()
        .to_pandas()
        .sort_values("position", ignore_index=True)
    )
    assert manifest_df.count() >= 12 and list(actual.position) == list(range(600))
    assert list(actual.page_id) == [
        row[0]
        for row in sorted(rows, key=lambda row: (url_key(row[1]), row[3], row[0]))
    ]
    assert actual.timestamp[0] == "20200101000000"
    by_url = actual.groupby("url_key")
    assert list(actual.capture_no) == list(by_url.cumcount() + 1)
    assert list(actual.n_captures) == list(by_url.url.transform("size"))
    assert list(actual.changed) == list(
        actual.payload_digest != by_url.payload_digest.shift()
    )
    part_dfs = [
        pd.read_parquet(path)
        for path in sorted(Path(tmp_path, "index").glob("*.parquet"))
    ]
    assert (
        max(map(len, part_dfs)) < 120
        and pd.concat(part_dfs).set_index(list(SORT_KEYS)).index.is_monotonic_increasing
    )
