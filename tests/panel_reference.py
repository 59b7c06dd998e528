"""The clean and feature tables of a merged panel computed again with pandas, for comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd

DRIVERS = ["log_gdp", "unemployment_rate", "turnover_index", "weighted_stringency_index", "eurusd", "eurgbp"]


def interpolated(panel: pd.DataFrame, column: str) -> pd.Series:
    """Straight lines between known values of a region, by row; the ends repeat the nearest known value."""
    return panel.groupby("region")[column].transform(lambda v: v.interpolate(limit_direction="both"))


def clean(merged: pd.DataFrame) -> pd.DataFrame:
    panel = merged.sort_values(["region", "month"], ignore_index=True)
    panel["year"] = [m.year for m in panel["month"]]
    panel["month_of_year"] = [m.month for m in panel["month"]]
    for column in ("gdp", "turnover_index", "nights_spent"):
        panel[column] = interpolated(panel, column)
    panel["turnover_index"] = panel["turnover_index"].fillna(panel["turnover_index"].median())
    panel.loc[panel["year"] < 2020, "policy_stringency"] = 0.0
    panel["policy_stringency"] = interpolated(panel, "policy_stringency").fillna(0.0)
    for column in ("nights_spent", "gdp"):
        positive = panel[column].where(panel[column] > 0)
        panel[column] = positive.fillna(positive.groupby([panel["region"], panel["year"]]).transform("median"))
        panel[f"log_{column}"] = np.log(panel[column])
    exposure = {}
    for region, rows in panel.groupby("region"):
        season = rows[rows["year"] == 2019].set_index("month_of_year")["nights_spent"].fillna(0.0)
        event = rows[rows["year"] == 2020]
        if len(event):
            share = event["month_of_year"].map(season / season.sum()).fillna(0.0)
            exposure[region] = float((event["policy_stringency"] * share).sum())
    panel["weighted_stringency_index"] = panel["region"].map(exposure).astype(float)
    return panel[["region", "month", "year", "log_nights_spent", *DRIVERS]]


def features(cleaned: pd.DataFrame) -> pd.DataFrame:
    out = cleaned[["region", "month", "year", "log_nights_spent"]].copy()
    of_region = cleaned.groupby("region")
    for column in DRIVERS:
        for k in (1, 2, 3):
            out[f"{column}_lag{k}"] = of_region[column].shift(k)
    for column in ("log_gdp", "turnover_index"):
        known = of_region[column].ffill()
        out[f"{column}_mom"] = 100 * (known / known.groupby(cleaned["region"]).shift(1) - 1)
    out[DRIVERS] = cleaned[DRIVERS]
    return out.replace([np.inf, -np.inf], np.nan)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    """Equal columns in order and equal rows by key; numbers to nine digits, nulls in the same places."""
    assert len(want) and list(got.columns) == list(want.columns)
    got, want = (t.sort_values(keys, ignore_index=True) for t in (got, want))
    assert got[keys].values.tolist() == want[keys].values.tolist()
    for column in want.columns.difference(keys):
        if want[column].dtype.kind == "f":
            np.testing.assert_allclose(got[column].astype(float), want[column], rtol=1e-8, atol=1e-9, err_msg=column)
        else:
            assert got[column].tolist() == want[column].tolist(), column
