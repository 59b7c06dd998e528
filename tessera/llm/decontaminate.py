"""Benchmark items quoted in documents, found within an edit distance.

With a budget of k edits, an item is cut into k + 1 pieces; any quotation with
at most k edits holds one piece unchanged.  An automaton finds the pieces in
one pass over each text, and Myers' bit-parallel algorithm checks the text
around every hit.  The same argument holds for every half of an item with half
the budget, so a hit is first checked against short stretches and only grows to
the whole item while those agree.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import filter_texts, map_texts, read_documents, strings

#: Edits allowed, as a share of an item's length.
ERROR_SHARE = 0.1
#: Items shorter than this say too little inside other text; they count where they make up a whole text or line.
LEAST_CHARS = 20
#: Items searched for at once; more are searched for one block after another, so memory stays bounded.
BLOCK_ITEMS = 5000


def best_distance(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any substring of ``text``."""
    size = len(pattern)
    places: dict[str, int] = {}
    for k, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << (size - 1)
    rise, fall, distance = full, 0, size
    best = size
    for letter in text:
        equal = places.get(letter, 0)
        vertical = equal | fall
        diagonal = (((equal & rise) + rise) ^ rise) | equal
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            best = min(best, distance)
        up = up << 1 & full
        rise = down << 1 & full | (full & ~(vertical | up))
        fall = up & vertical
    return best


def error_pieces(start: int, end: int, budget: int, around: tuple = ()) -> list[tuple[int, int, tuple]]:
    """Cut a stretch into ``budget`` + 1 pieces, each with the stretches around it and their budgets, smallest first.

    The two halves of a stretch share its budget less one, so if the stretch
    occurs within its budget, one half does within its own.
    """
    if budget == 0:
        return [(start, end, around)]
    left = (budget - 1) // 2
    middle = start + (end - start) * (left + 1) // (budget + 1)
    around = ((start, end, budget), *around)
    return error_pieces(start, middle, left, around) + error_pieces(middle, end, budget - 1 - left, around)


class PieceSearch:
    """Finds the items of one block in texts.

    The automaton is built where and when it is first needed, once a task, and
    not sent along.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self._items = items
        self._pieces = None

    def __getstate__(self) -> dict:
        return {"_items": self._items, "_pieces": None}

    def release(self) -> None:
        self._pieces = None

    def _build(self) -> None:
        self._short: dict[str, list[int]] = {}
        places: dict[str, list[tuple[int, int, tuple]]] = {}
        for k, (key, text) in enumerate(self._items):
            if len(text) < LEAST_CHARS:
                self._short.setdefault(text, []).append(key)
                continue
            for a, b, around in error_pieces(0, len(text), int(len(text) * ERROR_SHARE)):
                places.setdefault(text[a:b], []).append((k, a, around))
        self._pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self._pieces.add_word(piece, (len(piece), where))
        self._pieces.make_automaton()

    def __call__(self, text: str) -> dict[int, int]:
        """The items quoted in a text, with their smallest number of edits."""
        if self._pieces is None:
            self._build()
        found: dict[int, int] = {}
        if self._short:
            for line in {text.strip(), *map(str.strip, text.splitlines())}:
                found.update((key, 0) for key in self._short.get(line, ()))
        if not len(self._pieces):
            return found
        for last, (size, where) in self._pieces.iter(text):
            for k, offset, around in where:
                key, item = self._items[k]
                if found.get(key) == 0:
                    continue
                start, edits = last + 1 - size - offset, 0
                if start < 0 or not text.startswith(item, start):
                    for a, b, budget in around:
                        edits = best_distance(item[a:b], text[max(0, start + a - budget) : max(0, start + b + budget)])
                        if edits > budget:
                            break
                    else:
                        found[key] = min(edits, found.get(key, edits))
                else:
                    found[key] = 0
        return found


def _search(batch: pa.RecordBatch, blocks: list[PieceSearch]) -> dict:
    texts = [text.lower() for text in strings(batch.column("text"))]
    found: list[dict[int, int]] = [{} for _ in texts]
    for search in blocks:
        for own, text in zip(found, texts):
            for key, edits in search(text).items():
                own[key] = min(edits, own.get(key, edits))
        if len(blocks) > 1:  # one block's automaton at a time
            search.release()
    return {
        "doc_id": batch.column("doc_id"),
        "item_ids": pa.array([sorted(f) for f in found], pa.list_(pa.int64())),
        "edits": pa.array([[f[k] for k in sorted(f)] for f in found], pa.list_(pa.int32())),
    }


def _blocks(benchmark: DataFrame) -> list[PieceSearch]:
    """Searches for the benchmark's items in lower case, in blocks of bounded size; at least one block."""
    rows = benchmark.where("item_id is not null").select("item_id", "text").where("text is not null")
    items = sorted({(r.item_id, r.text.strip().lower()) for r in rows.toLocalIterator() if r.text.strip()})
    return [PieceSearch(items[k : k + BLOCK_ITEMS]) for k in range(0, max(1, len(items)), BLOCK_ITEMS)]


def _quotes_nothing(texts: pa.Array, search: PieceSearch) -> list[bool]:
    return [not search(text.lower()) for text in strings(texts)]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text quotes no benchmark item; null and empty texts stay."""
    for block in _blocks(benchmark):
        docs = filter_texts(docs, partial(_quotes_nothing, search=block))
    return docs


def benchmark_quotations(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items quoted in each whole text, give or take a tenth of their letters.

    ``benchmark`` has ``item_id`` and ``text`` and is searched for block by
    block.  Returns one row per document: ``doc_id``, ``item_ids`` and
    ``edits``, the smallest edit distance of each item; both lists are empty
    for a clean document.  Case is ignored.  Null or empty texts quote
    nothing; items that are null, empty or lack an id are
    not searched for, and those of under 20 characters are found only as a
    whole text or line, unchanged.  Rows are searched one by one, so repeated and null ids
    need no care; equal items are reported under each of their ids.
    """
    return map_texts(
        docs, ["doc_id", "text"], partial(_search, blocks=_blocks(benchmark)), "doc_id long, item_ids array<long>, edits array<int>"
    )


def document_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items quoted in the ``documents`` table."""
    found = benchmark_quotations(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    return found.withColumn("contaminated", F.size("item_ids") > 0)
