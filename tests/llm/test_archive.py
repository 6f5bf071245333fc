"""Tests for web archives: lossless round trips, WARC compatibility and URL lookups. All pages are synthetic."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pandas as pd
import pytest

from tests.llm.texts import make_prose, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql
from tradegrain.llm import archive, jobs, warc
from tradegrain.sources.literals import literal_table

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    (n, f"https://site{n % 7}.example.org/{n}", make_prose(n, 30)) for n in range(100)
]
ROWS += [(n, "http://www.hot.example.org/", LARGE) for n in range(100, 160)] + [
    (None, "http://no-id.example", LARGE)
]
ROWS += [
    (200, None, None),
    (201, "", ""),
    (202, "odd\r\nurl ü", "\r\n\r\nWARC/1.1\r\n\0"),
    (203, "a", SMALL),
]
ROWS += [
    (204, "b", SMALL),
    *[(205, "twice", make_prose("twice", 300))] * 2,
    (206, "long", make_prose("long", 500_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "an archive"
    settings = archive.ArchiveSettings(
        file_bytes=3000, block_lines=4, index_file_lines=40
    )
    archive.write_archive(
        with_conflicting_columns(literal_table(spark, ROWS, PAGES_SCHEMA)),
        str(path),
        settings=settings,
    )
    return path


def fetch_captures(spark, folder, urls):
    captures = archive.find_captures(
        literal_table(spark, zip(urls), "url string"), str(folder)
    )
    return archive.read_captures(captures, str(folder)).collect()


def test_round_trip_preserves_pages_and_large_duplicates_reference_last_capture(
    spark, folder
):
    expected = []
    for page_id, url, html in ROWS:
        type_and_reference = (
            ("revisit", 159) if html == LARGE and page_id != 159 else ("response", None)
        )
        expected.append((page_id, url, *type_and_reference, (html or "").encode()))
    assert_same_rows(
        fetch_captures(spark, folder, [url for _, url, _ in ROWS]), expected
    )


def test_writes_standard_warc_with_deduplicated_payloads(folder):
    type_counts = Counter()
    record_ids = set()
    referenced_ids = set()
    payload_count = 0
    for path in (folder / "records").glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                payload_count += LARGE.encode() in file.read(
                    int(headers["Content-Length"])
                )
                assert version == b"WARC/1.1\r\n" and file.read(4) == b"\r\n\r\n"
                type_counts[headers["WARC-Type"]] += 1
                record_ids.add(headers["WARC-Record-ID"])
                referenced_ids.add(
                    headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
                )
    assert (type_counts["revisit"], type_counts["response"], payload_count) == (
        60,
        len(ROWS) - 60,
        1,
    ) and referenced_ids <= record_ids


def test_lookup_returns_exactly_the_matching_captures(spark, folder):
    urls = [
        "HTTPS://hot.example.org:443#top",
        "https://site3.example.org/10",
        "site3.example.org/1",
        "zzz",
        "!",
    ]
    assert sorted(page.page_id for page in fetch_captures(spark, folder, urls)) == [
        10,
        *range(100, 160),
    ]
    indexes = [
        gzip.decompress(path.read_bytes())
        for path in (folder / "index").glob("*.cdx.gz")
    ]
    assert sum(b"org,example,hot)/ " in index for index in indexes) > 1
    assert all(
        (keys := re.findall(rb"^(\S+) \{", index, re.MULTILINE)) == sorted(keys)
        for index in indexes
    )


def test_lookup_reads_directory_and_at_most_two_blocks(folder, monkeypatch):
    manifest = pd.read_parquet(folder / "manifest")
    reads = []
    original_read = warc.GzipMemberStore.read
    key = "org,example,site3)/10"
    (directory,) = manifest[
        (manifest["first_key"] <= key) & (key <= manifest["last_key"])
    ]["directory"]
    monkeypatch.setattr(
        warc.GzipMemberStore,
        "read",
        lambda *args, **kwargs: reads.append(1) or original_read(*args, **kwargs),
    )
    assert (
        len(
            list(
                archive._search_index(
                    folder.as_uri(), [directory], [{"key": key, "file": 0}]
                )
            )
        )
        == 1
    )
    assert len(reads) <= 3


def test_full_scan_makes_one_request_per_file(spark, folder, monkeypatch):
    requests = []
    original_fetch = warc.GzipMemberStore._fetch
    monkeypatch.setattr(
        warc.GzipMemberStore,
        "_fetch",
        lambda *args: requests.append(args[1]) or original_fetch(*args),
    )
    captures = archive.find_captures(
        literal_table(spark, ROWS, PAGES_SCHEMA), str(folder)
    ).collect()
    members = list(
        warc.GzipMemberStore(folder.as_uri()).read_all(
            sorted(capture.record for capture in captures)
        )
    )
    assert (
        len(members) == len(ROWS)
        and len(requests) == len(set(requests)) < len(ROWS) / 3
    )


def test_archive_supports_hadoop_only_filesystem(spark, mounted):
    archive.write_archive(
        literal_table(spark, ROWS[:3], PAGES_SCHEMA), f"{mounted}/archive"
    )
    assert [
        page.page_id
        for page in fetch_captures(spark, f"{mounted}/archive", [ROWS[1][1]])
    ] == [1]


def test_url_key_normalizes_urls(spark):
    keys = {
        "https://www.Example.org/a?z=1&b#c": "org,example)/a?b&z=1",
        "ftp://u@a.b:21": "b,a:21)/",
        None: ")/",
    }
    assert (
        dict(
            literal_table(spark, zip(keys), "url string")
            .select("url", archive.url_key("url"))
            .collect()
        )
        == keys
    )


def test_write_fails_if_archive_exists(spark, folder):
    with pytest.raises(FileExistsError):
        archive.write_archive(literal_table(spark, [], PAGES_SCHEMA), str(folder))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive.write_archive(
        literal_table(spark, [], PAGES_SCHEMA), str(tmp_path / "empty")
    )
    assert fetch_captures(spark, tmp_path / "empty", ["https://example.org/"]) == []


def test_corpus_round_trip_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        jobs.archived_pages(spark, medium_dir),
        run_sql(medium_dir, jobs.ARCHIVED_PAGES_SQL, ["pages"]),
    )
