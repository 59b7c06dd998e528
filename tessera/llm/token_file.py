"""Token ids in a compact binary form: adaptive context mixing with a range coder.

Ids are coded in blocks that start from an empty model and carry a checksum, so
each can be read on its own.  Within a block, many lanes (equal stretches of
the ids) are coded side by side and share the model.  For each id the orders 2
and 1 name the id that last followed the same context; their mixed confidence
codes whether the first is right, then whether the second is.  What both miss
is coded by the order-0 frequencies so far.  All arithmetic is on integers, so
files read the same everywhere.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.pieces import vocabulary_file
from tessera.llm.texts import bounded_slices, read_documents, strings
from tessera.workspace import fresh_path, ship_package

#: Ids per block; a document is never split, so a block may be longer.
BLOCK_IDS = 1 << 20
LANES = 4096
#: The id that ends each document.
END = 0

_HEADER = struct.Struct("<4sIII")
_U = np.uint64
_TOP, _BOTTOM, _WORD = _U(1 << 48), _U(1 << 32), _U(16)
_FLAG_BITS, _ID_BITS = 16, 24
_HASHED = 1 << 18


class _Lanes:
    """Range-coder intervals of all lanes; ``code`` is set when reading."""

    def __init__(self, lanes: int) -> None:
        self.low, self.range = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)

    def narrow(self, rows: np.ndarray, start: np.ndarray, width: np.ndarray, bits: int) -> None:
        """Shrink the intervals of ``rows`` to a share of 2**bits, then move settled words out."""
        with np.errstate(over="ignore"):
            unit = self.range[rows] >> _U(bits)
            low, size = self.low[rows] + unit * start.astype(_U), unit * width.astype(_U)
            self.low[rows], self.range[rows] = low, size
            while True:
                settled = (low ^ (low + size)) < _TOP
                moving = np.flatnonzero(settled | (size < _BOTTOM))
                if not len(moving):
                    return
                rows, low, size = rows[moving], low[moving], size[moving]
                size = np.where(settled[moving], size, (~low + _U(1)) & (_BOTTOM - _U(1)))
                self.shift(rows, low)
                low, size = low << _WORD, size << _WORD
                self.low[rows], self.range[rows] = low, size


class _Writer(_Lanes):
    def __init__(self, lanes: int) -> None:
        super().__init__(lanes)
        self._rows: list[np.ndarray] = []
        self._words: list[np.ndarray] = []

    def shift(self, rows: np.ndarray, low: np.ndarray) -> None:
        self._rows.append(rows.astype(np.uint16))
        self._words.append((low >> _U(48)).astype(np.uint16))

    def flag(self, rows, chance, truth):
        self.narrow(rows, np.where(truth, 0, chance), np.where(truth, chance, (1 << _FLAG_BITS) - chance), _FLAG_BITS)
        return truth

    def id(self, rows, ends, truth):
        start = np.where(truth > 0, ends[truth - 1], 0)
        self.narrow(rows, start, ends[truth] - start, _ID_BITS)
        return truth

    def finish(self, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of each lane end to end, and their numbers."""
        every = np.arange(lanes)
        for k in (48, 32, 16, 0):
            self.shift(every, self.low << _U(48 - k))
        rows, words = np.concatenate(self._rows), np.concatenate(self._words)
        return words[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=lanes)


class _Reader(_Lanes):
    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        super().__init__(len(counts))
        self._words, self._next = words.astype(_U), np.cumsum(counts) - counts
        self.code = np.zeros(len(counts), _U)
        for _ in range(4):
            self.shift(np.arange(len(counts)), None)

    def shift(self, rows: np.ndarray, low) -> None:
        self.code[rows] = self.code[rows] << _WORD | self._words[self._next[rows]]
        self._next[rows] += 1

    def _share(self, rows: np.ndarray, bits: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.minimum((self.code[rows] - self.low[rows]) // (self.range[rows] >> _U(bits)), _U((1 << bits) - 1)).astype(np.int64)

    def flag(self, rows, chance, truth):
        truth = self._share(rows, _FLAG_BITS) < chance
        self.narrow(rows, np.where(truth, 0, chance), np.where(truth, chance, (1 << _FLAG_BITS) - chance), _FLAG_BITS)
        return truth

    def id(self, rows, ends, truth):
        truth = np.searchsorted(ends, self._share(rows, _ID_BITS), side="right")
        start = np.where(truth > 0, ends[truth - 1], 0)
        self.narrow(rows, start, ends[truth] - start, _ID_BITS)
        return truth


def _run(coder: _Lanes, ids: np.ndarray, size: int, vocabulary: int) -> None:
    """Code ``ids`` (lanes by steps) with a fresh model; a reader fills them in, a writer only looks at them."""
    lanes, steps = ids.shape
    guesses = [np.zeros(_HASHED, np.int64), np.zeros(vocabulary, np.int64)]  # orders 2 and 1
    trust = [np.zeros(_HASHED, np.int64), np.zeros(vocabulary, np.int64)]  # runs of right guesses, 0 to 7
    hits = np.full((2, 8, 8), 1 << 14)  # chance that a guess is right, by the trust in both orders
    alone = np.full((2, 8), 1 << 14)  # and by the trust in its own order
    counts = np.ones(vocabulary, np.int64)
    before, last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    for t in range(steps):
        active = np.arange(min(lanes, -(-(size - t) // steps)) if size > t else 0)
        if t & (t - 1) == 0 or t % 16 == 0:  # frequencies change fast at first
            ends = np.cumsum(1 + counts * ((1 << _ID_BITS) - vocabulary) // counts.sum())
        one = last[active]
        places = [(before[active] * 40503 + one * 30011) % _HASHED, one]
        guess = [g[p] for g, p in zip(guesses, places)]
        sure = [c[p] for c, p in zip(trust, places)]
        truth, value = ids[active, t], np.full(len(active), -1)
        left = active
        for k in (0, 1):
            if k:
                left = left[(value[left] < 0) & (guess[0][left] != guess[1][left])]
            chance = (hits[k, sure[0][left], sure[1][left]] + alone[k, sure[k][left]]) >> 1
            right = coder.flag(left, chance, truth[left] == guess[k][left])
            value[left[right]] = guess[k][left[right]]
            step = np.where(right, 65000, 500)
            for table, at in ((hits[k], (sure[0][left], sure[1][left])), (alone[k], (sure[k][left],))):
                total, number = np.zeros(table.shape, np.int64), np.zeros(table.shape, np.int64)
                np.add.at(total, at, step)
                np.add.at(number, at, 1)
                table += np.where(number > 0, (total // np.maximum(number, 1) - table) * np.minimum(number, 32) // 64, 0)
        missed = np.flatnonzero(value < 0)
        value[missed] = coder.id(missed, ends, truth[missed])
        ids[active, t] = value
        for k in (0, 1):
            trust[k][places[k]] = np.where(guess[k] == value, np.minimum(sure[k] + 1, 7), 0)
            guesses[k][places[k]] = value
        counts += np.bincount(value, minlength=vocabulary) * 32
        before[active], last[active] = one, value


def pack_ids(ids: np.ndarray) -> bytes:
    """One block: header, words per lane, coded words and a checksum of all before it."""
    vocabulary, size = int(ids.max(initial=0)) + 1, len(ids)
    lanes = max(1, min(LANES, size // 64))
    steps = -(-size // lanes)
    lanes = -(-size // steps) if steps else 1
    grid = np.zeros(lanes * steps, np.int64)
    grid[:size] = ids
    writer = _Writer(lanes)
    _run(writer, grid.reshape(lanes, steps), size, vocabulary)
    words, counts = writer.finish(lanes)
    body = _HEADER.pack(b"TIDS", size, vocabulary, lanes) + counts.astype("<u4").tobytes() + words.astype("<u2").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_ids(block: bytes) -> np.ndarray:
    """The ids of one block; raises ValueError if it is damaged."""
    body = block[:-4]
    if len(block) < _HEADER.size + 4 or zlib.crc32(body) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged block of token ids")
    mark, size, vocabulary, lanes = _HEADER.unpack_from(body)
    if mark != b"TIDS":
        raise ValueError("not a block of token ids")
    steps = -(-size // lanes)
    counts = np.frombuffer(body, "<u4", lanes, _HEADER.size).astype(np.int64)
    grid = np.zeros((lanes, steps), np.int64)
    _run(_Reader(np.frombuffer(body, "<u2", offset=_HEADER.size + 4 * lanes), counts), grid, size, vocabulary)
    return grid.ravel()[:size]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text and store the ids, in ascending order of ``doc_id``, under ``path``.

    Each stored row is one block: its place in the order, the ids and lengths
    of its documents, and the packed ids.  Every document ends with the id
    ``END``; a null text counts as empty and has only that.  Rows without
    ``doc_id`` come first; rows that repeat one are stored one after another.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, part, start = Tokenizer.from_str(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, ids = [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([list(map(len, ids))], pa.list_(pa.int32())),
                    "packed": pa.array([pack_ids(np.concatenate(ids))], pa.binary()),
                }
            )

        held = 0
        for batch in bounded_slices(batches, "text"):
            encoded = tokenizer.encode_batch_fast(strings(batch.column("text")), add_special_tokens=False)
            for doc_id, e in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                ids.append(np.array([*e.ids, END], np.uint32))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    start, held, doc_ids, ids = start + held, 0, [], []
        if ids:
            yield block()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "part int, start long, doc_ids array<long>, lengths array<int>, packed binary"
    ).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a stored file: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before, total = {}, 0
    for row in sizes.orderBy("part").collect():  # one number per written partition
        before[row.part], total = total, total + row["size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                data = unpack_ids(row["packed"]).astype("<u4").tobytes()
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + row["start"] + before[row["part"]], pa.int64()),
                        "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    }
                )

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of the ``documents`` table and describe each document as read back."""
    path = fresh_path(spark, "token_files")
    write_token_file(read_documents(spark, data_dir), path, vocabulary_file("byte_bpe_50k.json"))
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
