"""WARC archives of web pages, and one capture index over all of them.

Each archive is read into a run of captures sorted by URL key and time.  The
runs are then merged: Spark deals them by ranges of that order, and a task
merges the pieces of its range with a loser tree, which finds the next capture
of k runs in log2(k) comparisons.  The result is in order as a whole, so the
captures of a page over time, its history, stand together.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import read_documents
from tessera.workspace import cut_lineage, fresh_path, ship_package

#: Uncompressed bytes of an archive, about; it is read by one task.
ARCHIVE_BYTES = 64 << 20
#: Captures that one task merges, about.
MERGE_ROWS = 1 << 18
#: Payloads below this size are stored each time.
REVISIT_BYTES = 1000

_CAPTURE = (
    "url_key string, captured_at timestamp, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record int"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _first_copies(pages: DataFrame, salts: int) -> tuple[DataFrame, int]:
    """For payloads that repeat, by digest and salt, the page that keeps them; and the number of pages an archive holds.

    Copies are counted by digest and salt first, so a payload that fills a
    third of the table never lies in one task.
    """
    counted = cut_lineage(pages.groupBy("digest", "salt", "size").agg(F.max("page_id").alias("top"), F.count("*").alias("copies")))
    same = Window.partitionBy("digest")
    groups = counted.where(F.col("size") >= REVISIT_BYTES).select("digest", "salt", F.max("top").over(same).alias("first_id"), F.sum("copies").over(same).alias("n"))
    total = counted.agg(F.sum("copies").alias("n"), F.sum(F.col("copies") * (F.col("size") + 500)).alias("size")).first()
    per_archive = max(1, int(ARCHIVE_BYTES * total.n / total.size)) if total.n else 1
    return cut_lineage(groups.where("n > 1 and first_id is not null").select("digest", "salt", "first_id")), per_archive


def write_archives(pages: DataFrame, path: str, captured_at: F.Column, salts: int = 128) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to compressed WARC files under ``path``.

    A null ``html`` is an empty payload.  Where payloads of ``REVISIT_BYTES`` or
    more are equal, the page with the largest ``page_id`` holds them as a
    ``response``; the others are ``revisit`` records that refer to it.  Rows
    that repeat the largest ``page_id`` are all responses, and so are copies of
    which none has a ``page_id``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("size"),
        F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int").alias("salt"),
        F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
    )
    firsts, per_archive = _first_copies(rows, salts)
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "html"))

    def field(name: str, value: F.Column | str) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        field("WARC-Target-URI", "url"),
        field("WARC-Date", "time"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first_id", F.lit(">"))), field("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    records = rows.join(firsts, ["digest", "salt"], "left").select(record.alias("value"))
    # A record ends with two line breaks, which the text writer puts between rows.
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_archive)
    writer.text(path)


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and content block of each record of a WARC file."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a WARC record")
        fields = {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError("WARC record without an end")
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) < size or archive.read(4) != b"\r\n\r\n":
            raise ValueError("WARC record of another length than stated")
        yield fields, block


def url_key(url: str | None) -> str:
    """A URL ordered by site: ``http://www.example.org/a`` is ``org,example,www)/a``; empty without a URL."""
    if not url:
        return ""
    host, rest = re.match(r"(?:[A-Za-z][\w+.-]*:)?(?://)?([^/?#]*)([^#]*)", url).groups()
    name, _, port = host.rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if port not in ("", "80", "443") else "") + ")" + (rest or "/")


def _page(reference: str | None) -> int | None:
    value = (reference or "none>").rpartition(":")[2].rstrip(">")
    return None if value == "none" else int(value)


def _capture(fields: dict[str, str], block: bytes, archive: str, record: int) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {record} of {archive}")
    time = dt.datetime.strptime(fields["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    url = fields.get("warc-target-uri")
    refers_to = _page(fields["warc-refers-to"]) if kind == "revisit" else None
    return url_key(url), time, _page(fields["warc-record-id"]), url, kind, refers_to, size, digest, archive, record


def _order(capture: Sequence) -> tuple:
    """URL key, time and page of a capture; captures without a page come first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: list[list]) -> Iterator:
    """Items of sorted runs in one order, found with a loser tree; equal ones in the order of their runs.

    Inner node ``i`` remembers which run lost there; the winner of all stands in
    ``tree[0]``.  After it gives an item away, only its way to the top is played
    again.
    """
    k = len(runs)
    places = [0] * k

    def beats(a: int, b: int) -> bool:
        if places[b] == len(runs[b]):
            return True
        if places[a] == len(runs[a]):
            return False
        one, other = runs[a][places[a]], runs[b][places[b]]
        return one < other or (one == other and a < b)

    tree = [0] * max(1, k)
    winners = [0] * k + list(range(k))
    for i in range(k - 1, 0, -1):
        a, b = winners[2 * i], winners[2 * i + 1]
        winners[i], tree[i] = (a, b) if beats(a, b) else (b, a)
    if k:
        tree[0] = winners[1]
    for _ in range(sum(map(len, runs))):
        best = tree[0]
        yield runs[best][places[best]]
        places[best] += 1
        node = (best + k) // 2
        while node:
            if not beats(best, tree[node]):
                best, tree[node] = tree[node], best
            node //= 2
        tree[0] = best


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted pieces of runs that make up a task's rows."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    runs, last = [], None
    for place, capture in enumerate(zip(*(rows.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")))):
        item = _order(capture)
        if last is None or item < last:
            runs.append([])
        runs[-1].append((*item, place))
        last = item
    yield from rows.take(pa.array([item[-1] for item in merge_runs(runs)], pa.int64())).to_batches(10_000)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives under ``path``, ordered by URL key, time and page.

    Payloads are checked against their digests.  ``payload_bytes`` and
    ``payload_digest`` of a revisit are those of the payload it refers to.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                archive = io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())), 1 << 20)
                captures = sorted((_capture(*record, name, k) for k, record in enumerate(read_records(archive))), key=_order)
                yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in captures], t) for i, t in enumerate(types)], names)

    names = [part.split()[0] for part in _CAPTURE.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}
    types = [kinds[part.split()[1]] for part in _CAPTURE.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    runs = cut_lineage(files.select("path", "content").mapInArrow(run, _CAPTURE))
    ranges = max(1, -(-runs.count() // MERGE_ROWS))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(_merge, _CAPTURE)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, captured now, and describe each page as read back."""
    path = fresh_path(spark, "archives")
    write_archives(read_documents(spark, data_dir, "pages"), path, F.current_timestamp())
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "record"
    )
