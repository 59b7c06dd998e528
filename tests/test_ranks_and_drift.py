"""Exact quantiles, ranks, drift and constant columns against NumPy and cases worked out by hand."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import explore, ranks, regression


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(2)
    return {"few": np.array([3.0]), "ties": draw.integers(0, 4, 500).astype(float), "spread": draw.normal(size=3000), "pair": np.array([2.0, 1.0])}


@pytest.fixture(scope="module")
def values(spark, groups):
    return spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double").repartition(7)


def test_quantiles_equal_numpy(values, groups):
    got = {r["g"]: tuple(r)[1:] for r in ranks.interpolated_quantiles(values, ["g"], "v", [0.25, 0.5, 0.9]).collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        assert got[g] == pytest.approx(np.quantile(vs, [0.25, 0.5, 0.9]))


def test_average_ranks_count_smaller_and_equal_values(values, groups):
    rows = ranks.average_ranks(values, ["g"], "v").collect()
    assert len(rows) == sum(len(np.unique(vs)) for vs in groups.values())
    for r in rows[:: max(1, len(rows) // 200)]:
        vs = groups[r["g"]]
        assert r["rank"] == (vs < r["v"]).sum() + ((vs == r["v"]).sum() + 1) / 2


def test_drift_of_a_small_column(spark):
    rows = [("train", v) for v in (1.0, 2.0, 3.0, 4.0)] + [("valid", v) for v in (3.0, 4.0, None)]
    table = spark.createDataFrame([(s, v, 5) for s, v in rows], "split string, a double, b int")
    got = {(r["feature"], r["split"]): tuple(r)[2:] for r in explore.drift(table, ["a", "b"], "split", "train", ["valid", "future"]).collect()}
    assert got[("a", "valid")] == pytest.approx((4, 2, 100 / 3, 1 / np.std([1, 2, 3, 4], ddof=1), 0.5))
    assert got[("a", "future")] == (4, 0, None, None, None)
    assert got[("b", "valid")] == (4, 3, 0.0, None, 0.0)


@pytest.fixture(scope="module")
def with_constant(spark):
    """A column of 1.13 over many partitions of uneven sizes, one constant within regions, and two that vary."""
    draw = np.random.default_rng(8)
    rows = [(f"r{k % 6}", 1.13, 0.1 * (k % 6) + 0.03, float(draw.normal()), float(draw.normal())) for k in range(700)]
    return spark.createDataFrame(rows, "region string, same double, level double, x double, y double").repartition(13, "x")


def test_constant_columns_have_no_correlation(with_constant):
    cols = ["same", "x", "y"]
    for matrix in (explore.pearson_matrix(with_constant, cols), explore.spearman_matrix(with_constant, cols, ["region"])):
        for r in matrix.collect():
            assert (r["corr"] is None) == ("same" in (r["col_a"], r["col_b"]))
    local = with_constant.select(*cols).toPandas()
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in explore.pearson_matrix(with_constant, cols).collect()}
    assert got[("x", "y")] == pytest.approx(np.corrcoef(local["x"], local["y"])[0, 1])


def test_constant_regressors_are_left_out(with_constant):
    local = with_constant.toPandas()
    want = np.linalg.lstsq(np.column_stack([np.ones(len(local)), local["x"]]), local["y"], rcond=None)[0]
    got = {r["term"]: r["coef"] for r in regression.coefficient_table(with_constant, "y", ["same", "x"]).collect()}
    assert got["same"] is None and (got["const"], got["x"]) == pytest.approx(tuple(want))
    fixed = {r["term"]: r["coef"] for r in regression.fixed_effects_table(with_constant, "y", ["level", "x"], "region").collect()}
    dummies = np.column_stack([local["region"] == g for g in sorted(set(local["region"]))] + [local["x"]]).astype(float)
    assert fixed["level"] is None and fixed["x"] == pytest.approx(np.linalg.lstsq(dummies, local["y"], rcond=None)[0][-1])


def test_density_keeps_its_precision_with_a_long_tail(spark):
    draw = np.random.default_rng(5)
    v = np.append(draw.normal(size=4000), 60_000.0)
    table = spark.createDataFrame([(float(x),) for x in v], "v double")
    curve = explore.density_curve(table, ["v"], points=200).orderBy("point").toPandas()
    h = v.std(ddof=1) * len(v) ** -0.2
    exact = np.exp(-(((curve["x"].to_numpy()[:, None] - v) / h) ** 2) / 2).sum(axis=1) / np.sqrt(2 * np.pi) / len(v) / h
    assert np.abs(curve["density"] - exact).max() <= 0.01 * exact.max()


def test_pairs_share_ranks_of_columns_known_together(spark, monkeypatch):
    ranked = []

    def counted(values, groups, value):
        ranked.append(values.count())
        return ranks.average_ranks(values, groups, value)

    monkeypatch.setattr(explore, "average_ranks", counted)
    data = [(float(i * 7 % 10), float(i * 3 % 10), float(i // 2) if i < 8 else None) for i in range(10)]
    got = {(r["col_a"], r["col_b"]): (r["corr"], r["n"]) for r in explore.spearman_matrix(spark.createDataFrame(data, "a double, b double, c double"), ["a", "b", "c"], []).collect()}
    # Each column over its own rows, and the first two once more over those where the third is known.
    assert sum(ranked) == 10 + 10 + 8 + 8 + 8
    frame = pd.DataFrame(data, columns=["a", "b", "c"])
    for (a, b), (corr, n) in got.items():
        both = frame[list({a, b})].dropna()
        x, y = both[a].rank(), both[b].rank()
        assert n == len(both) and corr == pytest.approx(x.corr(y))
