"""Helpers shared by the text operators: reading documents and running Arrow tasks over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.workspace import ship_package

#: Text bytes that a task handles at once; bounds its memory whatever the batch size.
SLICE_BYTES = 2 << 20
#: Stretches that stand for a text too long to learn from whole.
STRETCHES = 8


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column``; no row is cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    docs: DataFrame,
    columns: list[str],
    score: Callable[[pa.RecordBatch], dict],
    schema: str,
    text_column: str = "text",
) -> DataFrame:
    """Run ``score`` over slices of ``docs`` on the executors.

    ``score`` gets a record batch with ``columns`` and returns one array for
    each field of ``schema``, in order.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in bounded_slices(batches, text_column):
            yield pa.RecordBatch.from_pydict(score(piece))

    return docs.select(*columns).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` passes ``keep``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in bounded_slices(batches, "text"):
            yield piece.filter(pa.array(keep(piece.column("text")), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def strings(column: pa.Array) -> list[str]:
    """Python strings of an Arrow column, with nulls as empty texts."""
    return pc.fill_null(column, "").to_pylist()


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in one array, and the n + 1 offsets of its rows; nulls are empty."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers whose output bits look independent."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of each run of marked bytes; runs end where a text ends."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(size, _STEP)), np.cumprod(np.full(size, _STEP_INVERSE))


class RangeHasher:
    """64-bit hashes of any byte range of a buffer, from one pass of prefix sums.

    ``codes`` gives each byte value a random 64-bit code; bytes that share a
    code, such as upper and lower case, hash alike.
    """

    def __init__(self, raw: np.ndarray, codes: np.ndarray) -> None:
        with np.errstate(over="ignore"):
            powers, self._inverse = _powers(1 << int(len(raw)).bit_length())
            self._sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(codes[raw] * powers[: len(raw)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges from ``starts`` up to, not including, ``ends``."""
        with np.errstate(over="ignore"):
            return mix64((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def byte_codes(seed: int, fold_case: bool = True) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def remainder(column: str, divisor: int) -> F.Column:
    """``crc32`` of an id written as text, modulo ``divisor``: a stable way to split rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def spread_stretches(text: str, size: Column, seed: str) -> Column:
    """The text if it has at most ``size`` characters, else stretches from all over it that have so many together.

    Each stretch lies in its own part of the text, at a place that a hash of ``seed`` names.
    """
    part, width = F.floor(F.length(text) / STRETCHES), F.floor(size / STRETCHES) - 1
    starts = [k * part + F.pmod(F.xxhash64(seed, F.lit(k)), part - width + 1) + 1 for k in range(STRETCHES)]
    return F.when(F.length(text) <= size, F.col(text)).otherwise(
        F.concat_ws("\n", *(F.col(text).substr(start.cast("int"), width.cast("int")) for start in starts))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 10_000) -> tuple[pa.Array, list]:
    """Texts and labels to fit a classifier on: at most ``per_label`` rows of each label, whatever their length.

    ``labels`` has ``doc_id`` and ``label``.  Rows are drawn by a hash of
    ``doc_id``.  The texts of a label share ``per_label * max_chars``
    characters, which bounds what reaches the driver; a text longer than its
    share is learned from stretches spread over it.
    """
    fit = docs.where(F.length("text") > 0).select("doc_id", "text")
    ids = fit.select("doc_id").join(labels.where("label is not null"), "doc_id")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = None
    for row in ids.select("label").distinct().collect():
        part = ids.where(F.col("label") == row.label).orderBy(*order).limit(per_label)
        drawn = part if drawn is None else drawn.union(part)
    if drawn is None:
        return pa.array([], pa.string()), []
    share = F.floor(F.lit(per_label * max_chars) / F.count("*").over(Window.partitionBy("label")))
    # The drawn ids are bounded by per_label, so they may be sent to every task.
    rows = fit.join(F.broadcast(drawn.withColumn("share", share)), "doc_id").withColumn("mark", F.xxhash64("text"))
    rows = rows.select("doc_id", "label", "mark", spread_stretches("text", F.col("share"), "mark").alias("text"))
    rows = rows.dropDuplicates(["mark"]).orderBy(*order).select("text", "label").toArrow()
    return rows.column("text").combine_chunks(), rows.column("label").to_pylist()
