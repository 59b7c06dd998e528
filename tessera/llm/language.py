"""Language identification with interpolated Kneser-Ney character models.

One model per language, all stored together: for every order, a sorted array
of hashed character n-grams and beside each the log-probabilities of its last
character in all languages.  A text goes to the language with the lowest
cross-entropy per character; the gap to the others gives a calibrated
probability, and texts that no model explains are marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import labelled_sample, map_texts, mix64, read_documents, remainder, strings

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Share of learned texts whose best cross-entropy the rejection bound lets pass.
ACCEPTED = 0.999

_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text))


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, each with ORDER - 1 blanks before it, and the texts' offsets."""
    lead = " " * (ORDER - 1)
    lowered = [lead + t.lower() for t in texts]
    return np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32).astype(np.uint64), np.cumsum([0, *map(len, lowered)])


def _hashes(letters: np.ndarray) -> list[np.ndarray]:
    """For n = 0 to ORDER, the hash of the n characters up to each position."""
    with np.errstate(over="ignore"):
        own = mix64(letters + np.uint64(1))
        found, weight = [np.zeros(len(letters), np.uint64)], np.uint64(1)
        for n in range(ORDER):
            moved = np.concatenate([np.zeros(n, np.uint64), own])[: len(own)]
            found.append(found[-1] + moved * weight)
            weight *= _FOLD
        return found


class SortedHashes:
    """A sorted array of hashes; the leading bits of a key say where to start looking."""

    def __init__(self, keys: np.ndarray) -> None:
        self._size = len(keys)
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        self._shift = np.uint64(61 - max(1, self._size).bit_length())
        leads = np.arange(1 << (64 - int(self._shift)), dtype=np.uint64) << self._shift
        self._starts = np.searchsorted(keys, leads).astype(np.int32)

    def __len__(self) -> int:
        return self._size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ``keys``, -1 where absent."""
        at = self._starts[keys >> self._shift]
        stored = self._keys[at]
        behind = np.flatnonzero(stored < keys)
        while len(behind):
            at[behind] += 1
            stored[behind] = self._keys[at[behind]]
            behind = behind[stored[behind] < keys[behind]]
        at[(stored != keys) | (at == self._size)] = -1
        return at


@dataclass
class LanguageModel:
    languages: list[str]
    #: For orders 1 to ORDER: sorted n-gram hashes, and log-probabilities by language.
    grams: list[SortedHashes]
    chances: list[np.ndarray]
    #: For context lengths 1 to ORDER - 1: sorted context hashes, and log back-off weights by language.
    contexts: list[SortedHashes]
    backoffs: list[np.ndarray]
    unseen: float
    sharpness: float = 1.0
    bound: float = np.inf


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn one interpolated Kneser-Ney model per language, and the calibration of their scores."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], [], [], [], [], 0.0)
    letters, offsets = _letters(texts)
    hashed = _hashes(letters)
    inside = np.ones(len(letters), bool)
    for k in range(ORDER - 1):
        inside[offsets[:-1] + k] = False
    speaker = np.repeat([names.index(x) for x in languages], np.diff(offsets))
    grams, counts, parents = [], [], []
    for n in range(1, ORDER + 1):
        before = np.concatenate([np.zeros(1, np.uint64), hashed[n - 1][:-1]])
        keys, first, own = np.unique(hashed[n][inside], return_index=True, return_inverse=True)
        if n == ORDER:  # plain counts at the highest order, distinct left neighbours below it
            table = np.bincount(own * len(names) + speaker[inside], minlength=len(keys) * len(names))
        else:
            with np.errstate(over="ignore"):
                longer = hashed[n + 1][inside] + speaker[inside].astype(np.uint64) * _SPREAD
            once = np.unique(longer, return_index=True)[1]
            table = np.bincount(own[once] * len(names) + speaker[inside][once], minlength=len(keys) * len(names))
        at = np.flatnonzero(inside)[first]
        grams.append(SortedHashes(keys))
        counts.append(table.reshape(-1, len(names)).astype(float))
        parents.append((before[at], hashed[n - 1][at]))
    unseen = 1.0 / (len(grams[0]) + 1)
    chances: list[np.ndarray] = []
    contexts: list[SortedHashes] = []
    backoffs: list[np.ndarray] = []
    for n, (table, (context, shorter)) in enumerate(zip(counts, parents), 1):
        keys, own = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((len(keys), len(names))), np.zeros((len(keys), len(names)))
        np.add.at(total, own, table)
        np.add.at(kinds, own, table > 0)
        left_over = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = chances[-1][grams[n - 2].find(shorter)] if n > 1 else np.full((len(table), len(names)), unseen)
        chances.append(np.maximum(table - DISCOUNT, 0) / np.maximum(total[own], 1) + left_over[own] * lower)
        contexts.append(SortedHashes(keys))
        backoffs.append(left_over)
    logs = lambda tables: [np.vstack([np.log(t), np.zeros(len(names))]).astype(np.float32) for t in tables]  # the last row is for absent keys
    model = LanguageModel(names, grams, logs(chances), contexts, logs(backoffs), float(np.log(unseen)))
    entropies = cross_entropies(texts, model)
    best = entropies.min(axis=1)
    model.bound = float(np.quantile(best, ACCEPTED) * 1.25)
    gaps = np.sort(entropies, axis=1)
    # A gap as small as one in a hundred learned texts has is worth a probability of about 0.9.
    model.sharpness = float(2.2 / max(0.01, np.quantile(gaps[:, 1] - gaps[:, 0], 0.01))) if len(names) > 1 else 1.0
    return model


def cross_entropies(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Nats per character of each text under each language; a row per text."""
    letters, offsets = _letters(texts)
    hashed = _hashes(letters)
    at = model.grams[-1].find(hashed[ORDER])
    score = model.chances[-1][at]
    todo = np.flatnonzero(at < 0)
    for n in range(ORDER - 1, -1, -1):
        # The longer n-gram is unseen: pay for backing off from its context, then try the next shorter one.
        score[todo] += model.backoffs[n][model.contexts[n].find(hashed[n][np.maximum(todo - 1, 0)])]
        if n:
            at = model.grams[n - 1].find(hashed[n][todo])
            score[todo] += model.chances[n - 1][at]
            todo = todo[at < 0]
    score[todo] += model.unseen
    for k in range(ORDER - 1):
        score[offsets[:-1] + k] = 0
    return -np.add.reduceat(score, offsets[:-1], axis=0) / np.maximum(np.diff(offsets) - ORDER + 1, 1)[:, None]


def _identify(batch: pa.RecordBatch, model: LanguageModel) -> dict:
    texts = strings(batch.column("text"))
    spoken = np.array([has_letter(t) for t in texts]) & bool(model.languages)
    names, score, rejected = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
    rows = np.flatnonzero(spoken)
    if len(rows):
        entropies = cross_entropies([texts[k] for k in rows], model)
        best = entropies.argmin(axis=1)
        names[rows] = np.array(model.languages, object)[best]
        score[rows] = 1 / np.exp(np.clip(model.sharpness * (entropies.min(axis=1)[:, None] - entropies), -50, 0)).sum(axis=1)
        rejected[rows] = entropies.min(axis=1) > model.bound
    return {"doc_id": batch.column("doc_id"), "language": pa.array(names, pa.string()), "score": score, "rejected": rejected}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``language``, ``score`` and ``rejected``.

    ``score`` is the probability of the named language among the learned ones.
    ``rejected`` marks texts that even the best model explains badly.  Texts
    that are null or hold no letter get the language ``und``, score 0 and
    ``rejected``.  Rows are scored one by one, so repeated and null ids need no
    care.
    """
    return map_texts(docs, ["doc_id", "text"], partial(_identify, model=model), "doc_id long, language string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str, per_language: int = 200) -> DataFrame:
    """Languages of the ``documents`` table, learned from at most ``per_language`` labelled texts each."""
    docs = read_documents(spark, data_dir)
    labels = docs.where(remainder("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    texts, languages = labelled_sample(docs, labels, per_language, max_chars=5000)
    return identify_languages(docs, fit_languages(texts.to_pylist(), languages)).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected"
    )
