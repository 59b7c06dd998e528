"""Near-duplicate documents by SetSketch registers, banding and exact verification.

A document's set holds its distinct word shingles.  Its sketch has one register
per hash function: the smallest exponential hash value over the set, stored as
an exponentially spaced level.  Sketches of unions are register-wise maxima,
and two registers agree about as often as the sets overlap.  Documents that
agree on a whole band of registers become candidates, a likelihood estimate
over all registers drops the hopeless ones, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import RangeHasher, bounded_slices, byte_codes, joined_bytes, map_texts, mix64, read_documents, word_bounds
from tessera.workspace import cut_lineage, ship_package

BANDS, ROWS = 20, 4
#: Ratio between neighbouring register levels.
BASE = 1.01
#: Candidates whose best estimate is this many times (in nats) likelier than the threshold are dropped.
HOPELESS = 16.0

#: Members of a bucket that are compared in one go; larger buckets are cut into blocks of this size.
BLOCK_MEMBERS = 4000

_draw = np.random.default_rng(20240229)
_MULTIPLIERS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BYTE_CODES = byte_codes(20240301)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles of ``words`` words, end to end, and the sets' bounds.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    raw, offsets = joined_bytes(column)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(~_IS_SPACE[raw], offsets)
    codes = RangeHasher(raw, _BYTE_CODES)(starts, ends + 1)
    with np.errstate(over="ignore"):
        of_doc = np.searchsorted(starts, offsets)
        counts = np.diff(of_doc)
        stop = np.repeat(of_doc[1:], counts)
        place = np.arange(len(starts))
        lead = np.repeat(of_doc[:-1], counts) == place
        at = np.flatnonzero((place + words <= stop) | (lead & (stop - place < words)))
        padded = np.append(codes, np.zeros(words, np.uint64))
        hashes = np.zeros(len(at), np.uint64)
        for k in range(words):
            hashes = hashes * _FOLD + np.where(at + k < stop[at], padded[at + k], np.uint64(0))
        hashes = mix64(hashes)
    bounds = np.searchsorted(at, of_doc)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    fresh[bounds[bounds < len(hashes)]] = True
    return hashes[fresh], np.append(0, np.cumsum(fresh))[bounds]


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint32).max, np.uint32)
    with np.errstate(over="ignore"):
        for k in range(0, len(low), 2048):
            np.minimum(least, (low[k : k + 2048, None] * _MULTIPLIERS + _SHIFTS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.maximum(np.floor(1 - np.log(exponential) / np.log(BASE)) + 32, 0).astype(np.uint16)


def _band_keys(levels: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch (a row of ``levels``)."""
    with np.errstate(over="ignore"):
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _FOLD, (len(levels), BANDS))
        for k in range(ROWS):
            keys = mix64(keys * _FOLD + levels[:, k::ROWS])
    return keys.view(np.int64)


def similarity_evidence(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """How much likelier (in nats) the best similarity below ``least`` is than ``least`` itself, given both sketches.

    ``a`` and ``b`` hold one sketch per row.  The likelihood is that of the
    counts of larger, smaller and equal registers under a similarity J and the
    two known set sizes.  Zero where the best estimate is ``least`` or more.
    """
    up, down = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - up - down
    u = size_a / (size_a + size_b)
    most = np.minimum(u / (1 - u), (1 - u) / u)
    differ = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def fit(j):
        over, under = differ(u - (1 - u) * j), differ(1 - u - u * j)
        return up * np.log(over) + down * np.log(under) + same * np.log(np.clip(1 - over - under, 1e-9, 1))

    at_least = fit(np.minimum(least, most))
    best = np.max([fit(np.minimum(j, most)) for j in np.linspace(0.02, least, 40)], axis=0)
    return np.where(most < least - 1e-9, np.inf, best - at_least)


def _sketch(batch: pa.RecordBatch, words: int) -> dict:
    hashes, bounds = shingle_sets(batch.column("text"), words)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    levels = np.array([registers(hashes[bounds[k] : bounds[k + 1]]) for k in full], np.uint16).reshape(len(full), BANDS * ROWS)
    marks = np.zeros((len(full), 2), np.uint64)
    if len(full):
        marks[:, 0] = np.add.reduceat(hashes, bounds[full])
        marks[:, 1] = np.bitwise_xor.reduceat(mix64(hashes), bounds[full])
    row = np.full(len(sizes), -1)
    row[full] = np.arange(len(full))
    at = pa.array(row, mask=row < 0)
    fixed = lambda x: pa.array([r.tobytes() for r in x], pa.binary()).take(at)
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(_band_keys(levels).ravel()))
    return {
        "doc_id": batch.column("doc_id"),
        "n_shingles": pa.array(sizes, pa.int64()),
        "set_mark": fixed(marks),
        "bands": bands.take(at),
        "levels": fixed(levels),
    }


def _hopeful(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("levels_a", "levels_b"))
            sizes = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("size_a", "size_b"))
            yield batch.select(["a", "b"]).filter(pa.array(similarity_evidence(a, b, *sizes, least) < HOPELESS))


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each text with the first one of its group; groups arrive whole and in order."""
    group, head = None, None
    for batch in bounded_slices(batches, "text"):
        found_a, found_b = [], []
        hashes, bounds = shingle_sets(batch.column("text"), words)
        sets = [hashes[x:y] for x, y in zip(bounds[:-1], bounds[1:])]
        for a, salt, b, own in zip(*(batch.column(c).to_pylist() for c in ("a", "salt", "b")), sets):
            if (a, salt) != group:
                group, head = (a, salt), own
            if a != b:
                common = len(np.intersect1d(head, own, assume_unique=True))
                if 100 * common >= percent * (len(head) + len(own) - common):
                    found_a.append(a)
                    found_b.append(b)
        yield pa.RecordBatch.from_pydict({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate pairs (a < b) whose full sets are similar enough; ``texts`` has ``id`` and ``text``."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("levels").alias(f"levels_{x}"), F.col("n_shingles").alias(f"size_{x}"))
    hopeful = cut_lineage(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_hopeful, least=percent / 100), "a long, b long")
    )
    salted = hopeful.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(64)).cast("int"))
    needed = salted.union(salted.select("a", F.col("a").alias("b"), "salt").distinct())
    return cut_lineage(
        needed.join(texts.withColumnRenamed("id", "b"), "b")
        .select("a", "salt", "b", "text")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", "b")
        .mapInArrow(partial(_confirm, words=words, percent=percent), "a long, b long")
    )


def group_links(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar sets of different components, by position: one pair for each set and component it reaches.

    An index from shingle to sets counts what a set shares with all others at
    once.  Members of the largest component only answer.
    """
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(code))
    starts, bounds = ends - np.bincount(code), np.cumsum(sizes)
    names, counts = np.unique(components, return_counts=True)
    found = []
    for k in np.flatnonzero(components != names[counts.argmax()]).tolist():
        own = code[bounds[k] - sizes[k] : bounds[k]]
        width = ends[own] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(width) + width, width) + np.arange(width.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[k] - common)) & (components != components[k]))
        found += [(k, int(near[j])) for j in np.unique(components[near], return_index=True)[1]]
    return found


def _compare_members(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the components of each bucket; buckets arrive whole, one after another."""
    group, ids, components, sets = None, [], [], []

    def links() -> pa.RecordBatch:
        pairs = group_links(sets, np.array(components), percent) if len(set(components)) > 1 else []
        return pa.RecordBatch.from_pydict({"a": pa.array([ids[x] for x, _ in pairs], pa.int64()), "b": pa.array([ids[y] for _, y in pairs], pa.int64())})

    for batch in bounded_slices(batches, "text"):
        hashes, bounds = shingle_sets(batch.column("text"), words)
        rows = zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "id", "component")), bounds[:-1], bounds[1:])
        for bucket, part, own, component, start, end in rows:
            if (bucket, part) != group:
                if ids:
                    yield links()
                group, ids, components, sets = (bucket, part), [], [], []
            ids.append(own)
            components.append(component)
            sets.append(hashes[start:end].copy())
    if ids:
        yield links()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (true for that smallest one).  Texts that are null or hold no
    word have an empty set and are linked with nothing.  A row without
    ``doc_id`` is linked with nothing, has a null ``component_id`` and is kept.
    Rows that repeat a ``doc_id`` with the same text share one answer.

    Texts of equal sets are merged first, so thousands of copies are one
    candidate.  Every bucket of agreeing sketches then compares its members
    with one drawn from them rather than with each other.  Where that leaves
    several components, an index over the bucket's shingles finds the links
    between them, so none is lost and no list of pairs is written.
    """
    ship_package(docs.sparkSession)
    sketches = cut_lineage(
        map_texts(
            docs,
            ["doc_id", "text"],
            partial(_sketch, words=words),
            "doc_id long, n_shingles long, set_mark binary, bands array<long>, levels binary",
        )
    )
    sets = cut_lineage(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_mark")
        .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "levels")))
    )
    members = sets.select("id", F.explode("bands").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min_by("id", F.xxhash64("id", "bucket")).alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
    )
    shared = cut_lineage(members.join(hubs, "bucket"))
    ordered = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    tried = shared.where("id != hub").select(*ordered("id", "hub")).distinct()
    # Most documents share no bucket; the texts of those that do are picked out once and serve both comparisons.
    candidates = cut_lineage(shared.select("id").distinct())
    texts = cut_lineage(docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id", "left_semi"))
    links = _links(tried, sets, texts, words, percent)
    labels = connected_components(links)
    # Every member has met its bucket's hub; what is left are pairs of other members in different components.
    others = shared.where("id != hub").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    # Stored before it meets the texts: Spark then knows its size and need not shuffle them all for a few members.
    apart = cut_lineage(
        others.join(split.select("bucket"), "bucket").select(
            "bucket", "id", "component",
            F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.least(x, own) * blocks + F.greatest(x, own))).alias("part"),
        )
    )
    more = cut_lineage(
        apart.join(texts, "id")
        .select("bucket", "part", "id", "component", "text")
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part")
        .mapInArrow(partial(_compare_members, words=words, percent=percent), "a long, b long")
    )
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    of_set = sets.select("set_mark", "id").join(labels, "id", "left").select("set_mark", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_mark")
        .join(of_set, "set_mark", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document, with all its columns, of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` count as one document and go or stay
    together; those without one stay.
    """
    gone = near_duplicates(docs.select("doc_id", "text"), words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicates(read_documents(spark, data_dir), words=4)
