"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words and their stems (first letters).  Each gets the log-odds of
toxic against clean texts under a Dirichlet prior; only what stays positive at
the lower confidence bound counts in favour, every other word costs a little.
All maximal segments of a text are found in one scan, their scores are put on
an extreme-value scale that allows for the text's length, and a logistic fit
turns that into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import RangeHasher, bounded_slices, byte_codes, filter_texts, joined_bytes, labelled_sample, map_texts, read_documents, remainder, word_bounds

STEMS = (4, 5, 6)
#: Weight of the Dirichlet prior, in texts.
PRIOR = 50.0
CONFIDENCE = 1.645
#: Log-odds that a token must reach at that bound; keeps out what merely leans one way, such as a language.
LEAST_ODDS = 1.1
#: Cost of a word that speaks for nothing.
DRIFT = 0.05

_CODES = byte_codes(20240317)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class ToxicityModel:
    tokens: np.ndarray  # sorted hashes of the tokens that speak for toxicity
    scores: np.ndarray
    scale: float  # lambda of the extreme-value distribution
    weight: float
    bias: float


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row for each word with the hashes of the word and its stems, and the word bounds and word offsets of texts."""
    raw, offsets = joined_bytes(column)
    if not len(raw):
        return np.zeros((0, 1 + len(STEMS)), np.uint64), np.zeros((0, 2), np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(_IN_WORD[raw], offsets)
    hashed = RangeHasher(raw, _CODES)
    forms = [hashed(starts, ends + 1)]
    for k, size in enumerate(STEMS, 1):
        cut = np.minimum(starts + size, ends + 1)
        forms.append(hashed(starts, cut) + np.uint64(k))
    return np.stack(forms, axis=1), np.stack([starts, ends + 1], axis=1), np.searchsorted(starts, offsets)


def maximal_segments(places: list[int], scores: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in linear time.

    Only the positive items are given, by place; every other place scores
    ``-drift``.  Segments come as (first place, last place, score), are
    disjoint and cannot be extended or joined to score more.  Each one remembers
    the last segment before it that began at a lower total: those in between can
    be joined to neither it nor a later one that begins lower still.
    """
    found: list[list[float]] = []  # first, last, total before, total after, last one that began lower
    total, previous = 0.0, None
    for place, score in zip(places, scores):
        if previous is not None:
            total -= drift * (place - previous - 1)
        previous = place
        own = [place, place, total, total + score]
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= own[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= own[3]:
                found.append([*own, k])
                break
            own = [found[k][0], own[1], found[k][2], own[3]]
            del found[k:]
    return [(int(a), int(b), high - low) for a, b, low, high, _ in found]


def _passages(column: pa.Array, model: ToxicityModel) -> tuple[list[list[tuple[int, int, float]]], np.ndarray]:
    """The maximal segments of each text, in words, and each text's number of words."""
    forms, bounds, of_doc = _tokens(column)
    at = np.clip(np.searchsorted(model.tokens, forms), 0, max(len(model.tokens) - 1, 0))
    gain = np.where(model.tokens[at] == forms, model.scores[at], 0.0).max(axis=1) if len(model.tokens) else np.zeros(len(forms))
    hits = np.flatnonzero(gain > 0)
    cuts = np.searchsorted(hits, of_doc)
    found = [
        maximal_segments((hits[a:b] - start).tolist(), gain[hits[a:b]].tolist(), DRIFT) if a < b else []
        for a, b, start in zip(cuts[:-1], cuts[1:], of_doc[:-1])
    ]
    return found, np.diff(of_doc)


def _evidence(segments: list[tuple[int, int, float]], words: int, scale: float) -> float:
    """Sum of what each significant segment exceeds the best chance segment of so long a text by; 0 without any."""
    chance = np.log(words + 1.0)
    return float(sum(max(0.0, scale * s - chance) for *_, s in segments))


def fit_toxicity(texts: pa.Array, toxic: list[int]) -> ToxicityModel:
    """Learn token scores and calibration from labelled texts."""
    y = np.asarray(toxic, bool)
    if not len(y):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, -4.0)
    seen: set[int] = set()
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}
    pieces = list(bounded_slices([pa.RecordBatch.from_arrays([texts, pa.array(y)], ["text", "toxic"])], "text"))
    for piece in pieces:
        forms, _, of_doc = _tokens(piece.column("text"))
        for a, b, label in zip(of_doc[:-1], of_doc[1:], piece.column("toxic").to_pylist()):
            words = forms[a:b, 0]
            pairs = words[:-1] ^ (words[1:] >> np.uint64(1))
            mark = int(pairs.min()) if len(pairs) else -len(seen) - 1
            if mark not in seen:  # near copies mostly share their least word pair and count once
                held[label].append(np.unique(forms[a:b]))
            seen.add(mark)
    per_class = [
        (len(held[label]), *np.unique(np.concatenate([*held[label], np.zeros(0, np.uint64)]), return_counts=True)) for label in (True, False)
    ]
    (n_toxic, tokens, in_toxic), (n_clean, others, other_counts) = per_class
    at = np.clip(np.searchsorted(others, tokens), 0, max(len(others) - 1, 0))
    in_clean = np.where(others[at] == tokens, other_counts[at], 0) if len(others) else np.zeros(len(tokens))
    prior = PRIOR * (in_toxic + in_clean) / max(1, n_toxic + n_clean)
    odds = lambda count, n: np.log((count + prior) / (n + PRIOR - count - prior + 1e-9))
    bound = odds(in_toxic, n_toxic) - odds(in_clean, n_clean) - CONFIDENCE * np.sqrt(1 / (in_toxic + prior) + 1 / (in_clean + prior))
    good = bound > LEAST_ODDS
    model = ToxicityModel(tokens[good], bound[good], 1.0, 1.0, 0.0)
    parts = [_passages(piece.column("text"), model) for piece in pieces]
    segments, words = [own for found, _ in parts for own in found], np.concatenate([n for _, n in parts])
    clean_scores = [s for own, bad in zip(segments, y) if not bad for *_, s in own]
    # Chance segments have exponential tails; with one pseudo-segment, their mean excess gives the scale.
    rate = (len(clean_scores) + 1) / max(1, words[~y].sum())
    model.scale = max(1.0, np.log(1 / rate) / max(1.0, float(np.median([s for own, bad in zip(segments, y) if bad for *_, s in own] or [1.0]))))
    x = np.log1p([_evidence(own, n, model.scale) for own, n in zip(segments, words)])
    weight, bias = 1.0, -1.0
    for _ in range(50):  # ridge-regularised logistic fit by Newton steps
        p = 1 / (1 + np.exp(-np.clip(weight * x + bias, -30, 30)))
        v = p * (1 - p) + 1e-9
        gradient = np.array([((p - y) * x).sum() + 0.1 * weight, (p - y).sum() + 0.1 * bias])
        curve = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
        step = np.linalg.solve(curve, gradient)
        weight, bias = weight - np.clip(step[0], -1, 1), bias - np.clip(step[1], -1, 1)
    model.weight, model.bias = float(max(weight, 0)), float(bias)
    return model


def _chances(segments: list, words: np.ndarray, model: ToxicityModel) -> np.ndarray:
    x = np.log1p([_evidence(own, n, model.scale) for own, n in zip(segments, words)])
    return 1 / (1 + np.exp(-np.clip(model.weight * x + model.bias, -30, 30)))


def _score(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    segments, words = _passages(batch.column("text"), model)
    passages = [[{"first_word": a, "last_word": b, "log_odds": s} for a, b, s in own if model.scale * s > np.log(n + 1.0)] for own, n in zip(segments, words)]
    return {
        "doc_id": batch.column("doc_id"),
        "score": _chances(segments, words, model),
        "passages": pa.array(passages, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("log_odds", pa.float64())]))),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``passages``.

    ``passages`` lists the significant toxic segments by their first and last
    word, counted from 0.  Null, empty and wordless texts get the score of a
    text without any evidence.  Rows are scored one by one, so repeated and
    null ids need no care.
    """
    return map_texts(
        docs,
        ["doc_id", "text"],
        partial(_score, model=model),
        "doc_id long, score double, passages array<struct<first_word:int,last_word:int,log_odds:double>>",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose text is more likely clean than toxic; null and empty texts stay."""
    return filter_texts(docs, partial(_clean, model=model))


def _clean(texts: pa.Array, model: ToxicityModel) -> list[bool]:
    return (_chances(*_passages(texts, model), model) < 0.5).tolist()


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame, per_label: int = 2000) -> ToxicityModel:
    """Fit on at most ``per_label`` texts per label of the ``labels`` table, leaving out every fifth id."""
    labels = read_documents(spark, data_dir, "labels").where(remainder("doc_id", 5) != 0)
    return fit_toxicity(*labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), per_label))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, toxicity_model(spark, data_dir, docs)).select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
        "passages",
    )
