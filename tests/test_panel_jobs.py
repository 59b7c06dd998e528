"""Jobs on the clean and feature tables against pandas and NumPy over the same landed feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest

import panel_reference as reference
from tessera.plans import feeds, models, panel, reports
from tessera.sources.feeds import read_feed

KEYS = ["region", "month"]
TARGET = "log_nights_spent"
DRIVERS = ["log_gdp_mom", "turnover_index_mom", "log_gdp_lag1", "unemployment_rate_lag1", "weighted_stringency_index_lag1"]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def cleaned(spark, data_dir) -> pd.DataFrame:
    return reference.clean(feeds.merged_panel(spark, data_dir).toPandas())


@pytest.fixture(scope="module")
def feats(cleaned) -> pd.DataFrame:
    return reference.features(cleaned)


@pytest.fixture(scope="module")
def linear(feats) -> tuple[float, np.ndarray, pd.Series]:
    """Intercept, slopes and driver means of the least-squares model of the rows before 2024."""
    train = feats[feats["month"] < dt.date(2024, 1, 1)].dropna(subset=[TARGET, *DRIVERS])
    found = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[DRIVERS]]), train[TARGET], rcond=None)[0]
    return found[0], found[1:], train[DRIVERS].mean()


def of_year(feats: pd.DataFrame, year: int) -> pd.DataFrame:
    return feats[feats["year"] == year]


def with_naive(feats: pd.DataFrame) -> pd.DataFrame:
    return feats.assign(yhat_naive=feats.groupby("region")[TARGET].shift(1))


def scores(rows: pd.DataFrame, column: str) -> pd.DataFrame:
    rows = rows.dropna(subset=[TARGET, column])
    error = (rows[TARGET] - rows[column]).abs()
    parts = pd.DataFrame({"region": rows["region"], "rmse": error**2, "mae": error, "mape": 100 * error / (rows[TARGET].abs() + 1e-9)})
    out = parts.groupby("region").mean()
    return out.assign(rmse=np.sqrt(out["rmse"]), n=parts.groupby("region").size())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_and_feature_tables(spark, data_root, folder):
    landed = os.path.join(data_root, folder)
    want = reference.clean(feeds.merged_panel(spark, landed).toPandas())
    reference.assert_same(panel.clean_panel(spark, landed).toPandas(), want, KEYS)
    reference.assert_same(panel.build_features(spark, landed).toPandas(), reference.features(want), KEYS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_turnover_policy_and_exposure_fills(spark, data_root, folder):
    landed = os.path.join(data_root, folder)
    base = feeds.deduplicated_base(spark, landed).toPandas().sort_values(KEYS, ignore_index=True)
    turnover = reference.interpolated(base, "turnover_index")
    want = base[KEYS].assign(turnover_index=turnover.fillna(turnover.median()))
    reference.assert_same(panel.fill_with_global_median(spark, landed).toPandas(), want, KEYS)

    merged = feeds.merged_panel(spark, landed).toPandas().sort_values(KEYS, ignore_index=True)
    before = pd.Series([m.year < 2020 for m in merged["month"]])
    want = merged[KEYS].copy()
    for column in ("covid_cases", "policy_stringency"):
        merged[column] = merged[column].astype(float).mask(before, 0.0)
        want[column] = reference.interpolated(merged, column).fillna(0.0)
    reference.assert_same(panel.fill_from_onset(spark, landed).toPandas(), want, KEYS)


def test_split_of_the_feature_rows(spark, data_dir, feats):
    got = panel.time_split(spark, data_dir).toPandas()
    split = ["train" if m.year < 2024 else "valid" if m.year == 2024 else "future" for m in feats["month"]]
    reference.assert_same(got, feats[KEYS].assign(split=split, target_present=feats[TARGET].notna()), KEYS)


def test_correlations(spark, data_dir, cleaned):
    columns = [TARGET, *reference.DRIVERS]
    centred = cleaned[columns] - cleaned.groupby("region")[columns].transform("mean")
    got = {
        name: {(r["col_a"], r["col_b"]): (r["corr"], r["n"]) for r in job(spark, data_dir).collect()}
        for name, job in (("plain", reports.pearson_matrix), ("ranks", reports.spearman_matrix), ("within", reports.within_region_correlation))
    }
    within = {}
    for a, b in itertools.product(columns, columns):
        known = cleaned[a].notna() & cleaned[b].notna()
        assert {found[(a, b)][1] for found in got.values()} == {known.sum()}
        x, y = cleaned.loc[known, a], cleaned.loc[known, b]
        assert got["plain"][(a, b)][0] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        assert got["ranks"][(a, b)][0] == pytest.approx(np.corrcoef(x.rank(), y.rank())[0, 1], abs=1e-9)
        regions = cleaned.loc[known, "region"]
        vary = all((v.groupby(regions).max() > v.groupby(regions).min()).any() for v in (x, y))
        want = np.corrcoef(centred.loc[known, a], centred.loc[known, b])[0, 1] if vary else None
        assert got["within"][(a, b)][0] == (pytest.approx(want, abs=1e-9) if vary else None)
        if a == TARGET:
            within[b] = want
    order = sorted(within, key=lambda c: (within[c] is None, -(within[c] or 0), c))
    assert [r["variable"] for r in reports.rank_correlates(spark, data_dir).orderBy("rank").collect()] == order


def test_previous_month_forecast_and_scores(spark, data_dir, feats):
    naive = with_naive(feats)
    reference.assert_same(models.naive_forecast(spark, data_dir).toPandas(), naive[[*KEYS, TARGET, "yhat_naive"]], KEYS)
    want = scores(of_year(naive, 2024), "yhat_naive").reset_index().assign(model="naive")
    got = models.naive_forecast_metrics(spark, data_dir).toPandas()
    reference.assert_same(got, want[["region", "model", "n", "rmse", "mae", "mape"]], ["region"])

    largest = naive.groupby("region")[TARGET].mean().sort_values(ascending=False).index[:5]
    rows = naive[naive["region"].isin(largest)].rename(columns={TARGET: "actual", "yhat_naive": "naive"})
    want = rows.melt(KEYS, ["actual", "naive"], "series", "value").dropna(subset="value")
    reference.assert_same(models.actual_vs_predicted(spark, data_dir).toPandas(), want, [*KEYS, "series"])


def test_leaderboard_and_replaced_predictions(spark, data_dir, feats, linear):
    intercept, slopes, _ = linear
    scored = with_naive(feats).assign(yhat_linear=intercept + feats[DRIVERS] @ slopes)
    rows = of_year(scored, 2024).dropna(subset=[TARGET, "yhat_naive", "yhat_linear"])
    board = {r["model"]: r for r in models.model_leaderboard(spark, data_dir).collect()}
    for model in ("naive", "linear"):
        by_region = scores(rows, f"yhat_{model}")
        assert board[model]["n_regions"] == len(by_region)
        for metric in ("rmse", "mae", "mape"):
            assert board[model][metric] == pytest.approx(by_region[metric].mean(), abs=0.000501)
    best = min(board, key=lambda m: (board[m]["rmse"], m))
    assert {m: r["best"] for m, r in board.items()} == {m: m == best for m in board}

    region = scored["yhat_naive"].where(scored["year"] == 2024)
    want = feats[KEYS].assign(yhat_global=scored["yhat_linear"], yhat_region=region, yhat_best=region.fillna(scored["yhat_linear"]))
    reference.assert_same(models.prediction_upsert(spark, data_dir).toPandas(), want, KEYS)


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Coefficients, classical standard errors and degrees of freedom."""
    inverse = np.linalg.pinv(x.T @ x)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    df = len(y) - np.linalg.matrix_rank(x)
    return beta, np.sqrt(((y - x @ beta) ** 2).sum() / df * np.diag(inverse)), df


def test_regressions(spark, data_dir, feats):
    rows = feats.dropna(subset=[TARGET, *DRIVERS])
    beta, err, df = least_squares(np.column_stack([np.ones(len(rows)), rows[DRIVERS]]), rows[TARGET].to_numpy())
    got = {r["term"]: r for r in models.pooled_ols(spark, data_dir).collect()}
    assert list(got) == ["const", *DRIVERS]
    for term, b, e in zip(got, beta, err):
        assert (got[term]["coef"], got[term]["std_err"], got[term]["df"], got[term]["n"]) == pytest.approx((b, e, df, len(rows)), rel=1e-5)

    regions = sorted(rows["region"].unique())
    steady = "weighted_stringency_index_lag1"  # one value a region, so the dummies explain it
    varying = [d for d in DRIVERS if d != steady]
    dummies = np.column_stack([rows["region"] == r for r in regions[1:]]).astype(float)
    beta, err, df = least_squares(np.column_stack([np.ones(len(rows)), rows[varying], dummies]), rows[TARGET].to_numpy())
    got = {r["term"]: r for r in models.fixed_effects_ols(spark, data_dir).collect()}
    assert got.keys() == {"const", *DRIVERS, *(f"region_{r}" for r in regions[1:])} and got[steady]["coef"] is None
    for term, b, e in zip(["const", *varying, *(f"region_{r}" for r in regions[1:])], beta, err):
        assert (got[term]["coef"], got[term]["std_err"], got[term]["df"]) == pytest.approx((b, e, df), rel=1e-4, abs=1e-7), term

    rows = of_year(with_naive(feats), 2024).dropna(subset=["yhat_naive", *DRIVERS])
    beta, _, _ = least_squares(np.column_stack([np.ones(len(rows)), rows[DRIVERS]]), rows["yhat_naive"].to_numpy())
    got = {r["variable"]: r["coef"] for r in models.driver_regressions(spark, data_dir).where("model = 'naive'").collect()}
    assert [got[t] for t in ("const", *DRIVERS)] == pytest.approx(beta, rel=1e-5)


def test_linear_attributions_and_their_reports(spark, data_dir, feats, linear):
    intercept, slopes, means = linear
    rows = of_year(feats, 2024).dropna(subset=DRIVERS)
    shap = (rows[DRIVERS] - means) * slopes
    values = rows.melt(KEYS, DRIVERS, "feature", "value")
    want = values.assign(shap=shap.melt(value_vars=DRIVERS)["value"], base_value=intercept + means @ slopes)
    reference.assert_same(models.linear_attributions(spark, data_dir).toPandas(), want, [*KEYS, "feature"])

    size = want["shap"].abs().groupby(want["feature"]).mean()
    order = sorted(DRIVERS, key=lambda f: (-size[f], f))
    importance = models.shap_importance(spark, data_dir).orderBy("rank").collect()
    assert [r["feature"] for r in importance] == order
    assert [r["mean_abs_shap"] for r in importance] == pytest.approx([size[f] for f in order])

    for r in models.shap_summary(spark, data_dir).collect():
        own = want[want["feature"] == r["feature"]]
        quartiles = [*own["shap"].quantile([0.25, 0.5, 0.75]), *own["value"].quantile([0.25, 0.5, 0.75])]
        assert r["n"] == len(own) and order[r["rank"] - 1] == r["feature"] and list(r)[3:9] == pytest.approx(quartiles)
        assert r["corr"] == pytest.approx(np.sign(slopes[DRIVERS.index(r["feature"])]))

    own = want[want["feature"] == "log_gdp_lag1"]
    low, high = own["value"].min(), own["value"].max()
    bins = np.minimum(np.floor((own["value"] - low) / ((high - low) / 10)) + 1, 10).astype(int)
    table = own.groupby(bins)[["value", "shap"]].mean()
    got = models.shap_dependence(spark, data_dir).orderBy("bin").toPandas()
    assert got["bin"].tolist() == table.index.tolist() and got["n"].tolist() == own.groupby(bins).size().tolist()
    np.testing.assert_allclose(got[["mean_value", "mean_shap"]], table, rtol=1e-8)


def test_sample_is_repeatable_under_any_partitioning(spark, data_dir, feats):
    valid = {tuple(k) for k in of_year(feats, 2024)[KEYS].values}
    drawn = [tuple(r) for r in models.sample_rows(spark, data_dir).collect()]
    assert len(drawn) == len(set(drawn)) == min(500, len(valid)) and set(drawn) <= valid
    rows = spark.createDataFrame(sorted(valid), "region string, month date")
    few = [sorted(map(tuple, models.sample_keys(rows.repartition(n), 20, 42).collect())) for n in (1, 7)]
    assert few[0] == few[1] and len(few[0]) == 20


def test_scenarios(spark, data_dir, feats, linear):
    intercept, slopes, _ = linear
    future = feats[feats["month"] >= dt.date(2025, 1, 1)]
    presets = read_feed(spark, data_dir, "scenario_set").where("preset = 'central'").select("scenario", "shock_type", "shock").toPandas()
    wide = future.merge(presets, how="cross")
    reference.assert_same(models.expand_scenarios(spark, data_dir).toPandas(), wide[[*KEYS, *presets.columns]], [*KEYS, "scenario"])

    for kind, name in (("gdp", "log_gdp"), ("turnover", "turnover_index"), ("policy", "stringency")):
        hit = wide["shock_type"] == kind
        columns = [c for c in feats.columns if name in c]
        wide.loc[hit, columns] = wide.loc[hit, columns].mul(1 + wide.loc[hit, "shock"], axis=0)
    shocked = models.apply_shock(spark, data_dir).toPandas()
    reference.assert_same(shocked, wide[shocked.columns], [*KEYS, "scenario"])

    wide["yhat"] = intercept + wide[DRIVERS] @ slopes
    reference.assert_same(models.scenario_scoring_linear(spark, data_dir).toPandas(), wide[[*KEYS, "scenario", "yhat"]], [*KEYS, "scenario"])

    side = wide.pivot(index=KEYS, columns="scenario", values="yhat")[["baseline", "optimistic_gdp", "pessimistic_gdp"]].add_prefix("yhat_")
    reference.assert_same(models.compare_scenarios(spark, data_dir).toPandas(), side.reset_index(), KEYS)

    change = pd.DataFrame({f"{n}_gdp_pct_diff": 100 * (side[f"yhat_{n}_gdp"] / side["yhat_baseline"] - 1) for n in ("optimistic", "pessimistic")})
    impact = change.groupby("region").mean().reset_index()
    reference.assert_same(models.scenario_impact(spark, data_dir).toPandas(), impact, ["region"])

    shock = presets.set_index("scenario")["shock"]
    impact["gdp_elasticity"] = (impact["optimistic_gdp_pct_diff"] - impact["pessimistic_gdp_pct_diff"]) / 100 / (shock["optimistic_gdp"] - shock["pessimistic_gdp"])
    impact["band"] = ["high" if e >= 1 else "moderate" if e >= 0.5 else "low" for e in impact["gdp_elasticity"]]
    ranked = impact.sort_values(["gdp_elasticity", "region"], ascending=[False, True], na_position="last")
    reference.assert_same(models.gdp_elasticity(spark, data_dir).toPandas(), ranked.assign(rank=range(1, len(ranked) + 1)), ["region"])
