"""WARC archives read back, revisits and merged capture order, on small invented pages."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.llm import archive

SCHEMA = "page_id long, url string, html string, captured timestamp, digest string"
LONG = "<p>é page\r\n\r\nWARC/1.1\r\n</p>" * 50


def make_pages() -> list[tuple]:
    html = [None, "", "short", "short", LONG, LONG, LONG, "x" * 1000, "x" * 1000, "y" * 999, "y" * 999, "z" * 300_000]
    urls = [None, "", "http://www.example.org/a", "https://example.org:8080/b?q=1#top", "odd url\r\nWARC-Type: revisit", "ftp://u@b.a/"]
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(3 * k, urls[k % 6], html[k % 12], day - dt.timedelta(days=k % 5), "clash") for k in range(60)] + [(None, None, LONG, day, None)]


@pytest.fixture(scope="module")
def captures(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('warc')}/archives"
    archive.write_archives(spark.createDataFrame(make_pages(), SCHEMA).repartition(7), path, F.col("captured"))
    return path, archive.capture_index(spark, path).collect()


def test_pages_come_back_with_revisits_to_the_largest_id(captures):
    want = {}
    pages = make_pages()
    for page_id, _, html, _, _ in pages:
        payload = (html or "").encode()
        top = max((p[0] for p in pages if (p[2] or "").encode() == payload and p[0] is not None), default=None)
        again = len(payload) >= 1000 and page_id != top
        want[page_id] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", top if again else None)
    got = {c.page_id: (c.payload_bytes, c.payload_digest, c.record_type, c.refers_to) for c in captures[1]}
    assert got == want and len(captures[1]) == len(pages)


def test_captures_are_in_order_as_a_whole(captures):
    keys = [archive._order((c.url_key, c.captured_at, c.page_id)) for c in captures[1]]
    assert keys == sorted(keys)
    assert len({c.captured_at for c in captures[1]}) == 5


def test_payloads_are_stored_whole_and_once(captures):
    records = [r for file in Path(captures[0]).glob("*.gz") for r in archive.read_records(gzip.open(file))]
    bodies = [block.partition(b"\r\n\r\n")[2] for fields, block in records if fields["warc-type"] == "response"]
    assert bodies.count(LONG.encode()) == 1 and bodies.count(b"z" * 300_000) == 1 and bodies.count(b"short") == 10


def test_damaged_archive_is_an_error():
    import io

    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [block for _, block in archive.read_records(io.BytesIO(record * 2))] == [b"abc", b"abc"]
    for damaged in (record[:-1], record.replace(b"3", b"2"), b"x" + record):
        with pytest.raises(ValueError):
            list(archive.read_records(io.BytesIO(damaged)))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_runs(k):
    draw = random.Random(k)
    runs = [sorted(draw.randrange(50) for _ in range(draw.randrange(30))) for _ in range(k)]
    assert list(archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys_order_by_site():
    assert archive.url_key("http://www.Example.org/A?b=1#c") == "org,example,www)/A?b=1"
    assert archive.url_key("https://example.org:8080") == "org,example:8080)/"
    assert archive.url_key("example.org?x") == "org,example)?x"
    assert archive.url_key(None) == archive.url_key("") == ""


def test_no_pages(spark, tmp_path):
    archive.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none", F.col("captured"))
    assert archive.capture_index(spark, f"{tmp_path}/none").count() == 0
