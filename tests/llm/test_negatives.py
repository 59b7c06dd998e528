"""Hard negatives against a full comparison, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from tessera.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def clustered(n: int, width: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    x = centres[draw.integers(0, 12, n)] + draw.normal(size=(n, width)) * draw.choice([0, 0.05, 0.6], n)[:, None]
    return (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)


def expected(rows: list[tuple], step: int) -> list[tuple]:
    q = {i: ((label), [int(np.floor(256 * float(v))) for v in x]) for i, label, x in rows}
    out = []
    for a, (label, x) in q.items():
        if a % step:
            continue
        scores = sorted((-sum(u * v for u, v in zip(x, y)), i, other) for i, (other, y) in q.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(n, j) for n, j, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows, block_bytes", [(2048, 16 << 20), (20, 4000)])
def test_equal_to_a_full_comparison(spark, monkeypatch, leaf_rows, block_bytes):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "BLOCK_BYTES", block_bytes)
    x = clustered(900, 8, 3)
    x[:250] = x[0]  # a hot vector with many ties
    rows = [(3 * k, k % 4, x[k].tolist()) for k in range(900)]
    rows += [(2701, 9, [0.1] * 5), (2704, 9, [0.2] * 8)]  # a short vector, and one with a single other row of its label
    odd = [(None, 1, [0.1] * 8), (5, None, [0.1] * 8), (7, 1, None), (8, 1, [None] + [0.1] * 7), (10, 1, [float("nan")] * 8), (11, 1, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA).repartition(6)
    got = negatives.hard_negatives(table, F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == expected([(i, label, v) for i, label, v in rows], 4)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.0], 1)], SCHEMA)
    for rows in (table, table.limit(0), table.union(table)):
        assert negatives.hard_negatives(rows, F.lit(True)).count() == 0


def test_score_ranges_hold_and_rule_leaves_out():
    x = np.floor(256 * clustered(4000, 6, 5).astype(float))
    tree = negatives.HyperplaneTree(x[:500], 2)
    leaf = tree.place(x, measure=True)
    least, most = tree.score_ranges(x[:200])
    scores = x[:200] @ x.T
    assert (scores >= least[:, leaf]).all() and (scores <= most[:, leaf]).all()
    assert np.mean(most[:, tree.sizes > 0] < 40_000) > 0.3  # most leaves cannot hold close rows


def test_best_takes_ties_by_id():
    draw = np.random.default_rng(1)
    for size in (3, 40, 700, 5000):
        scores, ids = draw.integers(0, 30, (4, size)).astype(float), draw.permutation(size)
        scores[:, ::3] = -np.inf
        row, column = negatives._best(scores, ids, 7)
        for k in range(4):
            order = [c for c in np.lexsort((ids, -scores[k])) if scores[k, c] > -np.inf][:7]
            assert column[row == k].tolist() == order
