"""Secret scanning with a trigram inverted index.

Each rule's regular expression is reduced to a Boolean query over trigrams that
every match must contain.  The documents of a task are indexed by those
trigrams, the postings are intersected and united as the query says, and only
the remaining candidates are searched with the expression.  A rule that no
trigram is mandatory for searches every document.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import partial
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import joined_bytes, map_texts, read_documents, strings


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the group that holds the secret."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs under 24 digits would be dropped, so the pattern skips them itself.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Formats that providers publish for keys and tokens.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + PROVIDER_RULES

#: Most literal strings that one part of a pattern is spelled out into.
_MOST = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that every match of ``pattern`` contains, in lower case.

    The query is a conjunction; each member is a list of alternatives, and each
    alternative a set of trigrams that occur together.  An empty query means
    that no trigram is mandatory.
    """
    clauses: list[set[str]] = []

    def close(run: set[str]) -> set[str]:
        clauses.append(run)
        return {""}

    def spelled(items) -> set[str] | None:
        """All strings that a part can match, or None if they are too many; notes clauses found inside."""
        run, whole = {""}, True
        for kind, value in items:
            options: set[str] | None = None
            if kind is kinds.LITERAL:
                options = {chr(value).lower()}
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif kind is kinds.SUBPATTERN:
                options = spelled(value[-1])
            elif kind is kinds.BRANCH:
                noted = len(clauses)
                parts = [spelled(p) for p in value[1]]
                del clauses[noted:]  # what one alternative needs is not mandatory
                options = set().union(*parts) if None not in parts else None
            elif kind is kinds.MAX_REPEAT:
                low, high, inner = value
                noted = len(clauses)
                inner = spelled(inner)
                if low == 0:
                    del clauses[noted:]
                if (low, high) == (0, 1) and inner is not None:
                    options = inner | {""}
            if options is not None and len(run) * len(options) <= _MOST:
                run = {a + b for a in run for b in options}
            else:
                run, whole = close(run), False
                if options is not None:
                    run = options
        if whole:
            return run
        close(run)
        return None

    rest = spelled(parser.parse(pattern))
    if rest is not None:
        close(rest)
    return [[frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in run] for run in clauses if min(map(len, run)) >= 3]


class TrigramIndex:
    """Postings of chosen trigrams over a batch of texts, ignoring ASCII case."""

    def __init__(self, column: pa.Array, trigrams: list[str]) -> None:
        raw, offsets = joined_bytes(column)
        lower = np.arange(256, dtype=np.uint32)
        lower[65:91] += 32
        folded = lower[raw]
        codes = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:] if len(raw) > 2 else np.zeros(0, np.uint32)
        slots = np.zeros(1 << 24, np.uint16)
        ascii_only = [t for t in trigrams if t.isascii()]
        for k, t in enumerate(ascii_only, 1):
            slots[int.from_bytes(t.encode(), "big")] = k
        hits = slots[codes]
        at = np.flatnonzero(hits)
        pairs = np.unique(hits[at].astype(np.int64) << 32 | np.searchsorted(offsets, at, side="right") - 1)
        cuts = np.searchsorted(pairs, np.arange(1, len(ascii_only) + 2) << 32)
        self._postings = {t: pairs[a:b] & 0xFFFFFFFF for t, a, b in zip(ascii_only, cuts[:-1], cuts[1:])}
        self._all = np.arange(len(offsets) - 1)

    def candidates(self, query: list[list[frozenset[str]]]) -> np.ndarray:
        """Positions of the texts that satisfy a Boolean trigram query."""
        left = self._all
        for clause in query:
            either = np.zeros(0, np.int64)
            for together in clause:
                own = self._all
                for t in together:
                    own = np.intersect1d(own, self._postings.get(t, self._all), assume_unique=True)
                either = np.union1d(either, own)
            left = np.intersect1d(left, either, assume_unique=True)
        return left


def _scan(batch: pa.RecordBatch, rules: tuple[Rule, ...]) -> dict:
    texts = strings(batch.column("text"))
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex(batch.column("text"), sorted({t for q in queries for c in q for s in c for t in s}))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern)
        for row in index.candidates(query).tolist():
            for m in pattern.finditer(texts[row]):
                if len(m[rule.group]) >= rule.least:
                    found[row].append((m.start(), k, m.end()))
    spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
    return {
        "doc_id": batch.column("doc_id"),
        "secrets": pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
    }


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in each whole text: ``doc_id`` and ``secrets``, a list of kind, start and end.

    Offsets count code points, ``end`` excluded; spans are ordered by start,
    then by the order of ``rules``.  Matches of one rule do not overlap, those
    of different rules may.  Null and empty texts hold none.  Rows are scanned
    one by one, so repeated and null ids need no care.
    """
    return map_texts(docs, ["doc_id", "text"], partial(_scan, rules=rules), "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts by base kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_documents(spark, data_dir))
    base = [r.kind for r in BASE_RULES]
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in base),
        F.sha2(spelled(F.filter("secrets", lambda s: s.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
        spelled(F.col("secrets")).alias("spans"),
    )
