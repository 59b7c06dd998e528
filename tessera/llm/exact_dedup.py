"""Exact duplicate removal with a cuckoo-filter index over content digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import read_documents
from tessera.workspace import cut_lineage, ship_package

_SLOTS = 4
_MAX_KICKS = 200


class CuckooIndex:
    """Live content digests with a value each.

    A 16-bit tag per slot forms the cuckoo filter: most absent digests are
    turned away on tags alone.  A tag hit is verified against the full digest
    stored in that bucket, so answers are exact.  When an insertion finds no
    room, the table doubles and is refilled from the stored digests.  Keys are
    cryptographic digests of at least 16 bytes, whose bits serve as hashes.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = array("H", bytes(2 * _SLOTS * buckets))
        self._keys: list[bytes | None] = [None] * (_SLOTS * buckets)
        self._values: list = [None] * (_SLOTS * buckets)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x5BD1E995)) & self._mask

    def _find(self, key: bytes) -> int:
        tag = int.from_bytes(key[:2], "little") or 1
        bucket = int.from_bytes(key[8:16], "little") & self._mask
        for place in (bucket, self._other(bucket, tag)):
            for slot in range(place * _SLOTS, place * _SLOTS + _SLOTS):
                if self._tags[slot] == tag and self._keys[slot] == key:
                    return slot
        return -1

    def get(self, key: bytes):
        slot = self._find(key)
        return None if slot < 0 else self._values[slot]

    def put(self, key: bytes, value) -> None:
        """Insert a digest, or replace the value of a live one."""
        slot = self._find(key)
        if slot >= 0:
            self._values[slot] = value
        else:
            self._insert(key, value)

    def delete(self, key: bytes) -> bool:
        """Remove a live digest; False if it was not there."""
        slot = self._find(key)
        if slot < 0:
            return False
        self._tags[slot], self._keys[slot], self._values[slot] = 0, None, None
        self._size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return ((k, v) for k, v in zip(self._keys, self._values) if k is not None)

    def _insert(self, key: bytes, value) -> None:
        tag = int.from_bytes(key[:2], "little") or 1
        bucket = int.from_bytes(key[8:16], "little") & self._mask
        for kick in range(_MAX_KICKS):
            for place in (bucket, self._other(bucket, tag)):
                for slot in range(place * _SLOTS, place * _SLOTS + _SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._keys[slot], self._values[slot] = tag, key, value
                        self._size += 1
                        return
            slot = bucket * _SLOTS + kick % _SLOTS
            moved = self._tags[slot], self._keys[slot], self._values[slot]
            self._tags[slot], self._keys[slot], self._values[slot] = tag, key, value
            tag, key, value = moved
            bucket = self._other(bucket, tag)
        entries = [*self.items(), (key, value)]
        self._clear(2 * (self._mask + 1))
        for k, v in entries:
            self._insert(k, v)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial groups of one digest range and answer each with the whole group's result."""
    index, seen = CuckooIndex(), []
    for batch in batches:
        seen.append(batch.select(["digest", "salt"]))
        for digest, top, copies in zip(*(batch.column(c).to_pylist() for c in ("digest", "top", "copies"))):
            live = index.get(digest)
            if live is not None:
                top = live[0] if top is None or (live[0] is not None and live[0] > top) else top
                copies += live[1]
            index.put(digest, (top, copies))
    for batch in seen:
        found = [index.get(d) for d in batch.column("digest").to_pylist()]
        yield pa.RecordBatch.from_pydict(
            {
                "digest": batch.column("digest"),
                "salt": batch.column("salt"),
                "keep_id": pa.array([f[0] for f in found], pa.int64()),
                "group_size": pa.array([f[1] for f in found], pa.int64()),
            }
        )


def exact_duplicates(docs: DataFrame, salts: int = 128) -> DataFrame:
    """Group documents of identical text; the largest ``doc_id`` of a group stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty.  Rows that
    repeat both text and ``doc_id`` count as copies and share one answer.  A
    row without ``doc_id`` is kept only if its whole group has none.

    Copies are pre-aggregated by digest and a salt drawn from ``doc_id``, so a
    text that fills a third of the table reaches the index as at most
    ``salts`` rows and is spread over as many keys when results are joined.
    """
    ship_package(docs.sparkSession)
    digests = docs.select(
        "doc_id",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    partial = digests.groupBy("digest", "salt").agg(F.max("doc_id").alias("top"), F.count("*").alias("copies"))
    groups = partial.repartition("digest").mapInArrow(
        _resolve, "digest binary, salt int, keep_id long, group_size long"
    )
    return digests.join(groups, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row, with all its columns, for each distinct text: the one with the largest ``doc_id``.

    Null counts as empty.  Where rows repeat both text and ``doc_id``, or a
    text has no ``doc_id`` at all, any one of them stays.
    """
    groups = cut_lineage(exact_duplicates(docs))
    free = "_" * (1 + max(map(len, docs.columns)))  # names that no column of the table has
    id_, no_id, text = (f"{free}{name}" for name in ("id", "no_id", "text"))
    numbered = F.coalesce("doc_id", F.lit(0)).alias(id_), F.col("doc_id").isNull().alias(no_id)
    gone = groups.where("not kept").select(*numbered, F.col("text_sha256").alias(text))
    twice = groups.where("kept").groupBy(F.col("text_sha256").alias(text)).count().where("count > 1").select(text)
    marked = docs.select("*", *numbered, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias(text))
    marked = marked.join(gone.distinct(), [id_, no_id, text], "left_anti")
    if not twice.isEmpty():
        marked = marked.join(twice, text, "left_anti").unionByName(marked.join(twice, text, "left_semi").dropDuplicates([text]))
    return marked.select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the ``documents`` table."""
    return exact_duplicates(read_documents(spark, data_dir))


#: The same groups stated as SQL over the ``documents`` table.
COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
