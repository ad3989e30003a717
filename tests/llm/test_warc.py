"""WARC archive and capture index tests. All pages and URLs are synthetic."""

import gzip
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col

from starsift.llm import queries, warc
from starsift.llm.capture_index import build_capture_index, url_key
from starsift.llm.loser_tree import merge_runs
from starsift.llm.tables import PAGE_SCHEMA
from starsift.llm.warc import read_archives, write_archives
from starsift.llm.warc_records import (
    PageFetch,
    compressed_record,
    iter_gzip_members,
    parse_record,
)
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.llm.by_hand import sha256


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(
        line for run in runs for line in run
    )


def test_round_trip_with_revisits(spark, tmp_path, without_broadcasts):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    responses = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(200_000)], 100),
        (2, at_threshold),
        (2, at_threshold),
        (0, embedded_headers),
    ]
    responses += [(20, below_threshold), (21, below_threshold), (None, "no id " * 20)]
    revisits = [(page_id, at_threshold, 2) for page_id in (3, 10, 11, 12, 12, None)] + [
        (1, embedded_headers, 0)
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "https://example.org/é",
    ]
    rows = [
        (page[0], urls[i % 4], page[1]) for i, page in enumerate(revisits + responses)
    ]
    archive_dir = tmp_path / "crawl 1"
    write_archives(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows), "digest", "date"),
        str(archive_dir),
        archive_bytes=1000,
    )
    # Simulate a partial file left behind by a failed task.
    (archive_dir / "orphan.warc.gz").write_bytes(b"half a record")

    captures = read_archives(spark, str(archive_dir), payloads=True).collect()
    expected = [(page_id, html or "", "response", None) for page_id, html in responses]
    expected += [
        (page_id, html, "revisit", refers_to) for page_id, html, refers_to in revisits
    ]
    assert_same_rows(
        [
            (
                c.page_id,
                c.payload_bytes,
                c.payload_digest,
                c.record_type,
                c.refers_to,
                c.payload,
            )
            for c in captures
        ],
        [
            (
                page_id,
                len(html.encode()),
                sha256(html),
                record_type,
                refers_to,
                html.encode() if record_type == "response" else None,
            )
            for page_id, html, record_type, refers_to in expected
        ],
    )
    headers = []
    for capture in captures:
        record = gzip.decompress(
            (archive_dir / capture.archive).read_bytes()[capture.offset :][
                : capture.length
            ]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        headers.append(
            dict(
                line.split(b": ", 1)
                for line in record.split(b"\r\n\r\n")[0].split(b"\r\n")[1:]
            )
        )
    response_ids = {
        header[b"WARC-Record-ID"]
        for header in headers
        if header[b"WARC-Type"] == b"response"
    }
    assert {header.get(b"WARC-Refers-To") for header in headers} - response_ids == {
        None
    }


def test_retried_write_task_does_not_duplicate_captures(spark, tmp_path, monkeypatch):
    original_write = warc._write

    def fail_first_attempt(*args):
        for archive in original_write(*args):
            yield archive
            if TaskContext.get().attemptNumber() == 0:
                raise MemoryError

    monkeypatch.setattr(warc, "_write", fail_first_attempt)
    write_archives(
        table(
            spark,
            PAGE_SCHEMA,
            [(page_id, "", f"page {page_id}") for page_id in range(40)],
        ),
        str(tmp_path),
    )
    captures = read_archives(spark, str(tmp_path)).collect()
    assert sorted(capture.page_id for capture in captures) == list(range(40))
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * len(
        {capture.archive for capture in captures}
    )


def test_corrupt_records_raise_value_error():
    # Deliberately corrupted for the test.
    record = compressed_record(
        PageFetch(1, "http://example.org/", "2024-01-01T00:00:00Z"),
        b"soup",
        sha256("soap"),
        None,
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(record + record[:-5])))
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(record))


def test_url_keys(spark):
    expected_keys = {
        "https://www.Example.org/a/?y&x#top": "org,example)/a?x&y",
        "http://user@example.org:80": "org,example)/",
        "http://m.example.org:8080/a b": "org,example,m:8080)/a%20b",
        None: ")/",
    }
    urls_df = table(spark, "url string", [[url] for url in expected_keys])
    assert_same_rows(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_capture_index_is_globally_sorted_with_skewed_urls(spark, out):
    rng = random.Random(5)
    urls = ["https://www.busy.example/", "http://busy.example#top"] * 30
    urls += [f"http://example.org/{n}" for n in range(40)]
    rows = [
        (
            page_id,
            rng.choice(urls),
            f"page {page_id}",
            datetime(2024, 4, rng.randint(1, 9), 2, 50),
        )
        for page_id in range(900)
    ]
    write_archives(
        table(spark, PAGE_SCHEMA + ", seen timestamp", rows).repartition(5),
        out,
        fetched_at="seen",
    )
    index = (
        build_capture_index(read_archives(spark, out), range_lines=100, block_lines=4)
        .orderBy("position")
        .collect()
    )

    assert [entry.position for entry in index] == list(range(1, 901))
    assert index == sorted(
        index, key=lambda entry: (entry.url_key, entry.timestamp, f"{entry.page_id},")
    )
    assert {entry.page_id: entry.timestamp for entry in index} == {
        row[0]: f"{row[3]:%Y%m%d%H%M%S}" for row in rows
    }
    capture_counts = Counter()
    for entry in index:
        capture_counts[entry.url_key] += 1
        assert entry.capture_no == capture_counts[entry.url_key]
    assert capture_counts["example,busy)/"] > 400


def test_duplicate_and_null_captures_are_all_indexed(spark):
    rows = (
        [("http://example.org", "2024")] * 50
        + [(None, None)] * 3
        + [("http://example.org/z", "2023")] * 7
    )
    captures_df = with_conflicting_columns(
        table(spark, "url string, date string", rows), "line", "position"
    ).repartition(3)
    index = (
        build_capture_index(captures_df, block_lines=2).orderBy("position").collect()
    )
    assert [entry.capture_no for entry in index] == [
        *range(1, 4),
        *range(1, 51),
        *range(1, 8),
    ]


def test_empty_input_produces_empty_index(spark, out):
    write_archives(table(spark, PAGE_SCHEMA, []), out)
    assert build_capture_index(read_archives(spark, out)).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    captures_df = queries.archived_captures(spark, data_dir)
    assert_matches_sql(
        captures_df.select(captures_df.columns[:5]), queries.RECORD_TYPES_SQL, data_dir
    )
