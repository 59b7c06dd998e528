"""SentencePiece encoding and decoding, with the segmentation that the vocabulary was trained for.

The scores of a BPE vocabulary are merge ranks: neighbouring symbols are joined
in that order, as in training.  The scores of a unigram vocabulary are
log-probabilities, whose sum is to be highest: an Aho-Corasick automaton over
the vocabulary reports every piece that ends at each position; following its
output links, one pass relaxes the best score of each position and so finds
the Viterbi segmentation.  Either way distinct words are segmented side by
side.  Characters outside the vocabulary become byte pieces, which makes
decoding exact for every text.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.texts import map_texts, read_documents, strings

_SPACE = "▁"
#: Stands for a literal U+2581 of a text, so that it is not taken for a space; no valid text holds a surrogate.
_LITERAL = "\ud800"
#: Distinct words whose segmentation a task remembers.
_REMEMBERED = 300_000
#: Characters of words that are segmented side by side.
_BLOCK = 1 << 18
#: Longer stretches are joined with a heap, as looking for the best pair anew each time takes the square of their length.
_LONG = 200
#: Rank of a pair that is never joined.
_NEVER = np.iinfo(np.int32).max


def _spaced(text: str) -> str:
    """Write spaces as vocabularies do."""
    return text.replace(_SPACE, _LITERAL).replace(" ", _SPACE)


class PieceAutomaton:
    """Aho-Corasick automaton over vocabulary pieces, in arrays so that many words advance at once."""

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        children: list[dict[str, int]] = [{}]
        ends: dict[int, str] = {}
        for piece in pieces:
            node = 0
            for letter in piece:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = piece
        size = len(children)
        self._fail = np.zeros(size, np.int64)
        self.longest = np.zeros(size, np.int64)  # the node of the longest piece that ends here, 0 if none
        self.shorter = np.zeros(size, np.int64)  # output link: the next shorter piece that ends here too
        self.length, self.id, self.score = np.zeros(size, np.int64), np.zeros(size, np.int32), np.zeros(size)
        for node, piece in ends.items():
            self.length[node] = len(piece)
            self.id[node], self.score[node] = pieces[piece]
        queue = [0]
        for node in queue:
            self.shorter[node] = self.longest[self._fail[node]] if node else 0
            self.longest[node] = node if node in ends else self.shorter[node]
            for letter, child in children[node].items():
                back = self._fail[node]
                while back and letter not in children[back]:
                    back = self._fail[back]
                self._fail[child] = children[back].get(letter, 0) if node else 0
                queue.append(child)
        edges = sorted((node << 21 | ord(letter), child) for node, own in enumerate(children) for letter, child in own.items())
        self._edges, self._targets = np.array(edges, np.int64).T.copy()

    def advance(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The nodes reached from ``nodes`` by one letter each."""
        reached, todo = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        while len(todo):
            keys = nodes << 21 | letters
            at = np.minimum(np.searchsorted(self._edges, keys), len(self._edges) - 1)
            found = self._edges[at] == keys
            reached[todo[found]] = self._targets[at[found]]
            left = ~found & (nodes > 0)
            todo, nodes, letters = todo[left], self._fail[nodes[left]], letters[left]
        return reached


class PieceMerger:
    """Joins neighbouring symbols in the order of a BPE vocabulary: the best-ranked pair first, the leftmost of equals."""

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        symbols = {name: k for k, name in enumerate(sorted({*pieces, *"".join(pieces)}), 1)}  # 0 is any other character
        ranks = {score: k for k, score in enumerate(sorted({score for _, score in pieces.values()}, reverse=True))}
        joins = {
            symbols[piece[:k]] << 32 | symbols[piece[k:]]: (ranks[score], symbols[piece])
            for piece, (_, score) in pieces.items()
            for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        }
        self._pairs = np.array([*sorted(joins), np.iinfo(np.int64).max])
        self._ranks, self._joined = np.array([*(joins[k] for k in sorted(joins)), (_NEVER, 0)], np.int32).T.copy()
        self._letters, self._symbols = np.array(sorted((ord(s), k) for s, k in symbols.items() if len(s) == 1), np.int64).T.copy()
        #: Characters that stand side by side in a piece; no join ever crosses a place between others.
        self._inner = np.array(sorted({ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])} | {-1}))
        #: Id of each symbol, -1 for characters that are no piece of their own.
        self._ids = np.array([-1, *(pieces.get(s, (-1,))[0] for s in symbols)], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the symbol it becomes."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, keys)
        at[self._pairs[at] != keys] = -1
        return self._ranks[at], self._joined[at]

    def __call__(self, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment words that are laid end to end.

        Returns the ids of all words, with characters that are no piece as
        negative numbers, and the offsets of the words in them.
        """
        at = np.minimum(np.searchsorted(self._letters, letters), len(self._letters) - 1)
        symbols = np.where(self._letters[at] == letters, self._symbols[at], 0)
        pairs = letters[:-1] << 32 | letters[1:]
        apart = np.append(True, self._inner[np.minimum(np.searchsorted(self._inner, pairs), len(self._inner) - 1)] != pairs)
        apart[offsets[:-1]] = True
        starts = np.flatnonzero(apart)
        sizes = np.diff(np.append(starts, len(letters)))
        for k in np.flatnonzero(sizes > _LONG):
            symbols[starts[k] : starts[k] + sizes[k]] = self._join_long(symbols[starts[k] : starts[k] + sizes[k]].tolist())
        order = np.argsort(sizes, kind="stable")
        order = order[(sizes[order] > 1) & (sizes[order] <= _LONG)]
        while len(order):
            width = sizes[order[-1]]
            first = max(len(order) - _BLOCK // width, np.searchsorted(sizes[order], width * 3 // 4))
            self._join_short(symbols, starts[order[first:]], sizes[order[first:]])
            order = order[:first]
        left = symbols >= 0
        ids = self._ids[symbols[left]].astype(np.int64)
        return np.where(ids < 0, -letters[left] - 1, ids), np.append(0, np.cumsum(left))[offsets]

    def _join_short(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Join the symbols of stretches in place, one pair of each stretch at a time; each join leaves a -1."""
        places = np.arange(sizes.max() + 2)
        inside = (places > 0) & (places <= sizes[:, None])
        source = (starts[:, None] + places - 1)[inside]
        own = np.zeros(inside.shape, np.int32)
        own[inside] = symbols[source]
        before, after = np.tile(places - 1, (len(own), 1)), np.tile(places + 1, (len(own), 1))
        rank, joined = np.full(own.shape, _NEVER, np.int32), np.zeros(own.shape, np.int32)
        rank[:, :-1], joined[:, :-1] = self._rank(own[:, :-1], own[:, 1:])
        rows = np.arange(len(own))
        while len(rows):
            at = rank[rows].argmin(axis=1)
            going = rank[rows, at] < _NEVER
            rows, at = rows[going], at[going]
            gone = after[rows, at]
            behind, ahead = after[rows, gone], before[rows, at]
            own[rows, at], own[rows, gone], rank[rows, gone] = joined[rows, at], -1, _NEVER
            after[rows, at], before[rows, behind] = behind, at
            rank[rows, at], joined[rows, at] = self._rank(own[rows, at], own[rows, behind])
            rank[rows, ahead], joined[rows, ahead] = self._rank(own[rows, ahead], own[rows, at])
        symbols[source] = own[inside]

    def _join_long(self, own: list[int]) -> list[int]:
        """The same for one stretch, in time that hardly grows faster than its length."""
        size = len(own)
        own.append(0)
        before, after = list(range(-1, size)), list(range(1, size + 2))
        ranks, joined = (a.tolist() for a in self._rank(np.array(own[:-1]), np.array(own[1:])))
        heap = [(rank, k, own[k], own[k + 1], into) for k, (rank, into) in enumerate(zip(ranks, joined)) if rank < _NEVER]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, at, left, right, into = heapq.heappop(heap)
            gone = after[at]
            if own[at] != left or own[gone] != right:
                continue
            behind = after[gone]
            own[at], own[gone], after[at], before[behind] = into, -1, behind, at
            for a, b in ((before[at], at), (at, behind)):
                if a >= 0:
                    pair = own[a], own[b]
                    if pair not in known:
                        known[pair] = tuple(int(x[0]) for x in self._rank(np.array([pair[0]]), np.array([pair[1]])))
                    if known[pair][0] < _NEVER:
                        heapq.heappush(heap, (known[pair][0], a, *pair, known[pair][1]))
        return own[:size]


class PieceCoder:
    """Encodes and decodes texts with the pieces and scores of one vocabulary file."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._bytes = [0] * 256
        decoded: list[bytes] = []
        self.scores: dict[str, tuple[int, float]] = {}
        for k in range(len(model)):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self._bytes[int(piece[1:-1], 16)] = k
                decoded.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                decoded.append(b"")
            else:
                self.scores[piece] = (k, model.get_score(k))
                decoded.append(piece.replace(_SPACE, " ").encode())
        self._letters = np.frombuffer(b"".join(decoded), np.uint8)
        self._widths = np.array([len(d) for d in decoded])
        self._starts = np.cumsum(self._widths) - self._widths
        merged = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type == TrainerSpec.BPE
        self._merger = PieceMerger(self.scores) if merged else None
        self._automaton = None if merged else PieceAutomaton(self.scores)
        #: Score of a character that is written as bytes, for each byte.
        self.byte_score = min(score for _, score in self.scores.values()) - 10
        # Where no piece crosses the start of a word or a line end, words can be segmented on their own.
        crossing = any(_SPACE in p.lstrip(_SPACE) or ("\n" in p and len(p) > 1) for p in self.scores)
        self._unit = re.compile(r"(?s).+" if crossing else r"\n| *[^ \n]+| +")
        self._known: dict[str, bytes] = {}

    def segment(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers end to end."""
        if self._merger:
            return self._merge(words)
        found: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order:
            take = max(1, min(len(order), _BLOCK // (len(words[order[-1]]) + 1)))
            block, order = order[-take:], order[:-take]
            for k, ids in zip(block, self._segment_block([words[k] for k in block])):
                found[k] = ids
        return found

    def _merge(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        letters = np.frombuffer(_spaced("".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ids, ends = self._merger(letters, np.cumsum([0, *map(len, words)]))
        spelled = np.append(0, np.cumsum(ids < 0))[ends]
        data, ends = ids.astype(np.int32).tobytes(), ends.tolist()
        return [self._spell(ids[a:b]) if odd else data[4 * a : 4 * b] for a, b, odd in zip(ends, ends[1:], np.diff(spelled).tolist())]

    def _segment_block(self, words: list[str]) -> list[bytes]:
        """Segment words that are sorted by length, one position of all of them at a time."""
        sizes, width, tree = np.array([len(w) for w in words]), len(words[-1]), self._automaton
        padded = _spaced("".join([w.ljust(width, "\0") for w in words]))
        letters = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64).reshape(len(words), width)
        n_bytes = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        best = np.zeros((len(words), width + 1))
        used = np.zeros((len(words), width + 1), np.int64)  # node of the piece that ends here, 0 for bytes
        nodes = np.zeros(len(words), np.int64)
        for t in range(width):
            first = int(np.searchsorted(sizes, t, side="right"))
            best[first:, t + 1] = best[first:, t] + self.byte_score * n_bytes[first:, t]
            nodes[first:] = tree.advance(nodes[first:], letters[first:, t])
            ending = tree.longest[nodes[first:]]
            rows = np.flatnonzero(ending) + first
            ending = ending[rows - first]
            while len(rows):
                score = best[rows, t + 1 - tree.length[ending]] + tree.score[ending]
                better = score > best[rows, t + 1]
                best[rows[better], t + 1] = score[better]
                used[rows[better], t + 1] = ending[better]
                ending = tree.shorter[ending]
                rows, ending = rows[ending > 0], ending[ending > 0]
        ids = np.zeros((len(words), width), np.int32)
        filled, end, rows = np.full(len(words), width), sizes.copy(), np.flatnonzero(sizes)
        while len(rows):
            node, stop = used[rows, end[rows]], end[rows]
            filled[rows] -= 1
            ids[rows, filled[rows]] = np.where(node > 0, tree.id[node], -letters[rows, stop - 1] - 1)
            end[rows] = stop - np.where(node > 0, tree.length[node], 1)
            rows = rows[end[rows] > 0]
        spelled = np.minimum.reduce(ids, axis=1) < 0
        return [self._spell(row[start:]) if odd else row[start:].tobytes() for row, start, odd in zip(ids, filled.tolist(), spelled)]

    def _spell(self, ids: np.ndarray) -> bytes:
        """Replace characters without a piece, given as negative numbers, by the ids of their bytes."""
        out: list[int] = []
        for k in ids.tolist():
            letter = chr(-k - 1) if k < 0 else ""
            out += [self._bytes[b] for b in {_LITERAL: _SPACE, _SPACE: " "}.get(letter, letter).encode()] if k < 0 else [k]
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; like the library, it puts one space before the first word."""
        units = [self._unit.findall(" " + t) if t else [] for t in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        fresh = list(set().union(*units).difference(self._known))
        self._known.update(zip(fresh, self.segment(fresh)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, u)), np.int32) for u in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        widths = self._widths[ids]
        ends = np.cumsum(widths)
        at = np.repeat(self._starts[ids] - ends + widths, widths) + np.arange(ends[-1] if len(ids) else 0)
        return self._letters[at].tobytes().decode(errors="replace")[1:]


def _encode(batch: pa.RecordBatch, coder: PieceCoder) -> dict:
    texts = strings(batch.column("text"))
    ids = coder.encode(texts)
    ends = np.cumsum([0, *map(len, ids)])
    return {
        "doc_id": batch.column("doc_id"),
        "piece_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32())),
        "n_pieces": pa.array(np.diff(ends), pa.int64()),
        "restored": pa.array([coder.decode(i) == t for i, t in zip(ids, texts)]),
    }


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per document: ``doc_id``, ``piece_ids``, ``n_pieces`` and
    ``restored``, true where decoding gives the text back exactly.  Null and
    empty texts have no pieces.  Rows are encoded one by one, so repeated and
    null ids need no care.  ``model_file`` is read on the driver only.
    """
    return map_texts(
        docs, ["doc_id", "text"], partial(_encode, coder=PieceCoder(model_file)), "doc_id long, piece_ids array<int>, n_pieces long, restored boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of stored ``piece_ids``: ``doc_id`` and ``text``; null lists give null texts."""
    coder = PieceCoder(model_file)

    def run(batches):
        for batch in batches:
            texts = [None if ids is None else coder.decode(np.array(ids, np.int32)) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of the ``documents`` table."""
    return encode_pieces(read_documents(spark, data_dir), vocabulary_file())
