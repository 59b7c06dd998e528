"""Text quality by a small convolutional network over raw bytes.

Learned filters slide over every byte of a text.  Their responses are
max-pooled over overlapping chunks, a hidden layer reads each chunk, and the
mean and the maximum over all chunks decide the probability.  The network is
plain NumPy: a filter over one-hot bytes is a sum of table rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import joined_bytes, labelled_sample, map_texts, read_documents, remainder

FILTERS, WIDTH, HIDDEN = 16, 4, 16
#: Chunks are two of these long and overlap by one.
HALF_CHUNK = 128


class ByteNetwork:
    """Parameters and both passes of the network."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.normal(size=shape) * scale).astype(np.float32)
        self.parameters = {
            "filters": normal(WIDTH, 256, FILTERS, scale=0.3),
            "mix": normal(FILTERS, HIDDEN, scale=0.3),
            "mix_bias": np.zeros(HIDDEN, np.float32),
            "out": normal(2 * HIDDEN, scale=0.2),
            "out_bias": np.zeros(1, np.float32),
        }

    def _responses(self, raw: np.ndarray) -> np.ndarray:
        """Filter responses at each byte; what reaches past the end counts as zero bytes."""
        padded = np.append(raw, np.zeros(WIDTH - 1, np.uint8))
        tables = self.parameters["filters"]
        total = tables[0].take(padded[: len(raw)], axis=0)
        for k in range(1, WIDTH):
            total += tables[k].take(padded[k : k + len(raw)], axis=0)
        return total

    def _pooled(self, raw: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each overlapping chunk of one text."""
        halves = np.maximum.reduceat(self._responses(raw), np.arange(0, len(raw), HALF_CHUNK), axis=0)
        return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves

    def _decide(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = self.parameters
        hidden = np.tanh(pooled @ p["mix"] + p["mix_bias"])
        counts = np.diff(np.append(starts, len(pooled)))[:, None]
        summary = np.hstack([np.add.reduceat(hidden, starts, axis=0) / counts, np.maximum.reduceat(hidden, starts, axis=0)])
        return 1 / (1 + np.exp(-np.clip(summary @ p["out"] + p["out_bias"], -30, 30))), summary, hidden

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability that each text (its bytes) is good; an empty text counts as one zero byte."""
        pooled = [self._pooled(t if len(t) else np.zeros(1, np.uint8)) for t in texts]
        if not pooled:
            return np.zeros(0)
        starts = np.cumsum([0, *map(len, pooled[:-1])])
        return self._decide(np.concatenate(pooled), starts)[0]

    def fit(self, texts: list[np.ndarray], good: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.01, seed: int = 11) -> None:
        """Adam on random texts, half of each class; each step sees up to four random chunks of a text."""
        draw, p = np.random.default_rng(seed), self.parameters
        classes = [np.flatnonzero(good == c) for c in (0, 1)]
        if not all(map(len, classes)):
            return
        first = {k: np.zeros_like(v) for k, v in p.items()}
        second = {k: np.zeros_like(v) for k, v in p.items()}
        size = 2 * HALF_CHUNK
        for step in range(1, steps + 1):
            rows = np.concatenate([draw.choice(c, batch // 2) for c in classes])
            chunks, starts = [], []
            for r in rows:
                starts.append(len(chunks))
                text, last = texts[r], max(0, (len(texts[r]) - 1) // HALF_CHUNK - 1)
                for k in draw.integers(0, last + 1, min(4, last + 1)):
                    piece = text[k * HALF_CHUNK : k * HALF_CHUNK + size + WIDTH - 1]
                    chunks.append(np.pad(piece, (0, size + WIDTH - 1 - len(piece))))
            block, starts = np.array(chunks), np.array(starts)
            response = sum(p["filters"][k][block[:, k : k + size]] for k in range(WIDTH))
            where = response.argmax(axis=1)
            pooled = np.take_along_axis(response, where[:, None], axis=1)[:, 0]
            chance, summary, hidden = self._decide(pooled, starts)
            wrong = ((chance - good[rows]) / len(rows)).astype(np.float32)
            owner = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(chunks))))
            counts = np.bincount(owner)[owner][:, None]
            to_summary = wrong[:, None] * p["out"]
            to_hidden = to_summary[owner, :HIDDEN] / counts + to_summary[owner, HIDDEN:] * (hidden == summary[owner, HIDDEN:])
            to_hidden *= 1 - hidden**2
            to_pooled = to_hidden @ p["mix"].T
            to_filters = np.zeros_like(p["filters"])
            column = np.arange(FILTERS)[None]
            for k in range(WIDTH):
                np.add.at(to_filters[k], (np.take_along_axis(block, where + k, axis=1), np.broadcast_to(column, where.shape)), to_pooled)
            gradient = {
                "filters": to_filters, "mix": pooled.T @ to_hidden, "mix_bias": to_hidden.sum(axis=0),
                "out": summary.T @ wrong, "out_bias": wrong.sum(keepdims=True),
            }
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _cut(column: pa.Array) -> list[np.ndarray]:
    raw, offsets = joined_bytes(column)
    return [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Quality of every whole text: ``doc_id`` and ``score`` (0 to 1).

    Null texts count as empty, and empty ones as a single zero byte.  Rows are
    scored one by one, so repeated and null ids need no care.
    """
    run = lambda batch, network: {"doc_id": batch.column("doc_id"), "score": network.score(_cut(batch.column("text"))).astype(float)}
    return map_texts(docs, ["doc_id", "text"], partial(run, network=network), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str, per_label: int = 2000) -> DataFrame:
    """Quality of the ``documents`` table, learned from at most ``per_label`` texts per label, leaving out every third id."""
    docs = read_documents(spark, data_dir)
    labels = read_documents(spark, data_dir, "labels").where(remainder("doc_id", 3) != 1)
    texts, good = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label)
    network = ByteNetwork()
    network.fit(_cut(texts), np.array(good))
    return score_quality(docs, network).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
