"""Removal of passages that already occurred earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.  Positions that can
start equal strings are first brought together: every such string contains
the least hash of its short substrings, its anchor, at the same offset in all
copies.  Anchors with equal surroundings are settled by hash alone; for the
others, the hashes of all strings through the anchor are compared, and the one
with the smallest position is the earliest copy.  Where a phrase is so
common that one task could not hold all its anchors, Spark aggregates the
earliest position of each string instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import RangeHasher, bounded_slices, byte_codes, joined_bytes, mix64, read_documents
from tessera.workspace import cut_lineage, ship_package

LENGTH = 100
#: Length of the substrings that anchors are drawn from.
GRAM = 32
#: Largest offset of an anchor in a string of LENGTH bytes.
BEFORE = LENGTH - GRAM
#: Open anchors of one hash that a task may hold; their strings take some 7 KB an anchor.
MOST_HELD = 10_000

_CODES = byte_codes(20240405, fold_case=False)
_ROW = "key long, wide long, doc_id long, place int, reach int"


def _slide(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """``best`` of each value and the BEFORE values after it; the array is shorter by BEFORE."""
    size = 1
    while size * 2 <= BEFORE + 1:
        values = best(values[: len(values) - size], values[size:])
        size *= 2
    rest = BEFORE + 1 - size
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts laid end to end: text number, place in it, hash, hash of the surroundings, and bytes from the anchor to their end."""
    empty = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return empty, empty, empty, empty, empty
    hashed = RangeHasher(raw, _CODES)
    starts = np.arange(len(raw) - GRAM + 1)
    level = np.maximum(hashed(starts, starts + GRAM) >> np.uint64(32), 1).astype(np.uint32)  # 0 marks what cannot be used
    least = _slide(level, np.minimum)
    usable = np.zeros(len(raw) + 1, np.int8)  # string starts whose string stays within its text
    whole = np.diff(offsets) >= LENGTH
    np.add.at(usable, offsets[:-1][whole], 1)
    np.add.at(usable, offsets[1:][whole] - LENGTH + 1, -1)
    least[np.cumsum(usable, dtype=np.int8)[: len(least)] == 0] = 0
    padded = np.concatenate([np.zeros(BEFORE, np.uint32), least, np.zeros(BEFORE, np.uint32)])
    at = np.flatnonzero((_slide(padded, np.maximum)[: len(level)] == level) & (level > 0))
    text = np.searchsorted(offsets, at, side="right") - 1
    low, high = np.maximum(offsets[text], at - BEFORE), np.minimum(offsets[text + 1], at + LENGTH)
    with np.errstate(over="ignore"):
        extent = ((at - low) << 8 | high - at).astype(np.uint64)
        wide = mix64(hashed(low, high) + mix64(extent))
    return text, at - offsets[text], hashed(at, at + GRAM).view(np.int64), wide.view(np.int64), high - at


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one owner that touch or overlap."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    base = np.append(0, np.cumsum(owner[1:] != owner[:-1])) << 40
    furthest = np.maximum.accumulate(base + end)
    fresh = np.flatnonzero(np.append(True, (base + start)[1:] > furthest[:-1]))
    return owner[fresh], start[fresh], (furthest - base)[np.append(fresh[1:], len(owner)) - 1]


def _batch(key, wide, doc_id, place, reach, known: bool) -> pa.RecordBatch:
    """Rows of one kind: anchors, or repeated spans if ``known`` (then without ``wide``)."""
    n = len(doc_id)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key, pa.int64()), pa.nulls(n, pa.int64()) if known else pa.array(wide, pa.int64()),
            pa.array(doc_id, pa.int64()), pa.array(place, pa.int32()), pa.array(reach, pa.int32()),
        ],
        names=["key", "wide", "doc_id", "place", "reach"],
    )


def _settle(key, wide, doc_id, place, reach) -> tuple[pa.RecordBatch, np.ndarray]:
    """Spans of anchors whose surroundings occur earlier, and the row numbers of the earliest ones."""
    order = np.lexsort((place, doc_id, wide, key))
    same = np.append(False, (wide[order][1:] == wide[order][:-1]) & (key[order][1:] == key[order][:-1]))[: len(order)]
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
    later = same & ((doc_id[order] != doc_id[head]) | (place[order] != place[head]))
    rows = order[later]
    owner, start, end = merge_spans(doc_id[rows], np.maximum(place[rows] - BEFORE, 0), place[rows] + reach[rows])
    return _batch(mix64(owner.view(np.uint64)).view(np.int64), None, owner, start, end - start, True), order[~same]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of a task's texts; what repeats within the task is settled here and not sent on."""
    parts = []
    for batch in bounded_slices(batches, "text"):
        text, place, key, wide, reach = find_anchors(*joined_bytes(batch.column("text")))
        parts.append((key, wide, batch.column("doc_id").to_numpy(zero_copy_only=False)[text], place.astype(np.int32), reach.astype(np.int16)))
    if parts:
        columns = [np.concatenate(c) for c in zip(*parts)]
        known, first = _settle(*columns)
        yield known
        for k in range(0, len(first), 100_000):
            yield _batch(*(c[first[k : k + 100_000]] for c in columns), False)


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle anchors across tasks; those left with the same hash but other surroundings stay open.

    Open rows have their number for that hash in place of ``wide``.
    """
    parts = []
    for batch in batches:
        known = batch.column("wide").is_null()
        yield batch.filter(known)
        parts.append([c.to_numpy(zero_copy_only=False) for c in batch.filter(pc.invert(known)).columns])
    if parts:
        columns = [np.concatenate(c) for c in zip(*parts)]
        known, first = _settle(*columns)
        yield known
        alike = columns[0][first] if len(first) else np.zeros(0, np.int64)
        _, group, sizes = np.unique(alike, return_inverse=True, return_counts=True)
        alike_rows = sizes[group]
        open_rows = first[alike_rows > 1]
        yield _batch(columns[0][open_rows], alike_rows[alike_rows > 1], *(c[open_rows] for c in columns[2:]), False)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each open anchor, from BEFORE before it to LENGTH after it; zeros outside the text."""
    for batch in bounded_slices(batches, "text"):
        raw, offsets = joined_bytes(batch.column("text"))
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), raw, np.zeros(LENGTH, np.uint8)])
        anchors = batch.column("anchors")
        row = np.repeat(np.arange(batch.num_rows), anchors.value_lengths().to_numpy(zero_copy_only=False))
        place = anchors.flatten().field("place").to_numpy(zero_copy_only=False)
        key = anchors.flatten().field("key")
        for k in range(0, len(row), 50_000):
            part, own = row[k : k + 50_000], place[k : k + 50_000]
            around = padded[(offsets[part] + own)[:, None] + np.arange(BEFORE + LENGTH)]
            low, high = np.maximum(BEFORE - own, 0), np.minimum(BEFORE, offsets[part + 1] - offsets[part] - own - GRAM)
            bytes_ = pa.Array.from_buffers(pa.binary(BEFORE + LENGTH), len(part), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(
                {
                    "key": key[k : k + 50_000], "doc_id": batch.column("doc_id").take(pa.array(part)), "place": pa.array(own, pa.int32()),
                    "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32()), "around": bytes_,
                }
            )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of LENGTH bytes through each given anchor, with its hash and where it starts."""
    for batch in bounded_slices(batches, "text"):
        raw, offsets = joined_bytes(batch.column("text"))
        hashed = RangeHasher(raw, _CODES)
        anchors = batch.column("anchors")
        row = np.repeat(np.arange(batch.num_rows), anchors.value_lengths().to_numpy(zero_copy_only=False))
        place = anchors.flatten().field("place").to_numpy(zero_copy_only=False)
        key = anchors.flatten().field("key").to_numpy(zero_copy_only=False)
        for k in range(0, len(row), 5_000):
            part, own = row[k : k + 5_000], place[k : k + 5_000]
            starts = own[:, None] - np.arange(BEFORE + 1)
            inside = (starts >= 0) & (starts + LENGTH <= (offsets[part + 1] - offsets[part])[:, None])
            at, start = np.nonzero(inside)[0], starts[inside]
            begin = offsets[part[at]] + start
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(key[k : k + 5_000][at]), "factor": pa.array(hashed(begin, begin + LENGTH).view(np.int64)),
                    "doc_id": batch.column("doc_id").take(pa.array(part[at])), "place": pa.array(own[at], pa.int32()), "start": pa.array(start, pa.int32()),
                }
            )


def _common_spans(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Repeated spans around anchors of common phrases, from the earliest position of each string."""
    strings = texts.join(anchors, "doc_id").mapInArrow(_strings, "key long, factor long, doc_id long, place int, start int")
    position = F.struct("doc_id", "start")
    earliest = strings.groupBy("key", "factor").agg(F.min(position).alias("first"), F.max(position).alias("last")).where("first < last")
    later = strings.join(earliest.select("key", "factor", "first"), ["key", "factor"]).where(position > F.col("first"))
    # All strings through one anchor overlap, so they make one span.
    spans = later.groupBy("doc_id", "place").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end"))
    return spans.select("doc_id", "start", "end")


def previous_factors(around: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last offset at which each row's string of LENGTH bytes also occurs, at that offset, in an earlier row.

    Rows are surroundings of anchors in order of position; strings at offsets
    outside ``low`` to ``high`` leave the text.  Rows without an earlier
    occurrence get a last offset of -1.
    """
    hashed = RangeHasher(around.ravel(), _CODES)
    starts = np.arange(len(around)) * around.shape[1]
    first, last = np.full(len(around), BEFORE + 1), np.full(len(around), -1)
    for offset in range(BEFORE + 1):
        rows = np.flatnonzero((low <= offset) & (offset <= high))
        factors = hashed(starts[rows] + offset, starts[rows] + offset + LENGTH)
        order = np.argsort(factors, kind="stable")  # equal strings side by side, the earliest first
        repeated = rows[order[1:][factors[order[1:]] == factors[order[:-1]]]]
        first[repeated] = np.minimum(first[repeated], offset)
        last[repeated] = offset
    return first, last


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among the anchors of a task; groups of one hash arrive whole and in order of position."""
    held: list[pa.RecordBatch] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        doc_id, place, low, high = (table.column(c).to_numpy() for c in ("doc_id", "place", "low", "high"))
        around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(-1, BEFORE + LENGTH)
        first, last = previous_factors(around, low, high)
        hit = np.flatnonzero(last >= 0)
        owner, start, end = merge_spans(doc_id[hit], place[hit] - BEFORE + first[hit], place[hit] - BEFORE + last[hit] + LENGTH)
        return pa.RecordBatch.from_pydict({"doc_id": owner, "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})

    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
        if sum(b.num_rows for b in held) + cut >= 20_000 and (cut or held[-1].column("key")[-1].as_py() != key[0]):
            yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield spans(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "spans": [], "kept_sha256": []}
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, end, removed = (text or "").encode(), [], 0, []
            for s in sorted((s["start"], min(s["end"], len(data))) for s in spans or []):
                if removed and s[0] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], s[1])
                elif s[0] < s[1]:
                    removed.append([*s])
            for a, b in removed:
                kept.append(data[end:a])
                end = b
            rest = b"".join([*kept, data[end:]])
            out["n_bytes"].append(len(data))
            out["n_removed"].append(len(data) - len(rest))
            out["spans"].append([{"start": a, "end": b} for a, b in removed])
            out["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(out["n_bytes"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
                pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(out["kept_sha256"], pa.string()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept_sha256"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The byte spans of each text that repeat earlier ones, and what is left without them.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``spans`` (start and end, in bytes of the UTF-8 text) and ``kept_sha256``
    of the remaining bytes.  Null texts count as empty; texts under ``LENGTH``
    bytes repeat nothing.  Rows that share a ``doc_id`` count as one document
    and share their spans; a row without ``doc_id`` has no position in the
    corpus and stays whole.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    found = cut_lineage(
        texts.mapInArrow(_anchor_rows, _ROW).repartition("key").mapInArrow(_shared_anchors, _ROW)
    )
    by_document = lambda rows: rows.groupBy("doc_id").agg(F.collect_set(F.struct("key", "place")).alias("anchors"))
    around = texts.join(by_document(found.where(F.col("wide") <= MOST_HELD)), "doc_id").mapInArrow(
        _surroundings, "key long, doc_id long, place int, low int, high int, around binary"
    )
    compared = (
        around.repartition("key").sortWithinPartitions("key", "doc_id", "place").mapInArrow(_compare, "doc_id long, start int, end int")
    )
    common = found.where(F.col("wide") > MOST_HELD)
    if not common.isEmpty():
        compared = compared.union(_common_spans(texts, by_document(common)))
    known = found.where("wide is null").select("doc_id", F.col("place").alias("start"), (F.col("place") + F.col("reach")).alias("end"))
    spans = known.union(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    without_id = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").union(without_id).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans"
    )
