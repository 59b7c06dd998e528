"""Feature derivation on a panel: lags, changes, logs, calendar parts, demeaning,
seasonal weights, the exposure index and the time split.

Series features are window expressions over the entity; all of them in one
``select`` share a single exchange on the entity keys.  Entity-level values
(weights, the exposure index) are grouped aggregates joined back on the keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.maths import finite_or_null, safe_div, safe_log
from tessera.spec import PANEL, PanelSpec


def add_lags(df: DataFrame, cols: Sequence[str], lags: Sequence[int] = (1, 2, 3), spec: PanelSpec = PANEL) -> DataFrame:
    """``<col>_lag<k>``: the value ``k`` rows earlier in the entity, null if none."""
    w = spec.ordered()
    return df.withColumns({f"{c}_lag{k}": F.lag(c, k).over(w) for c in cols for k in lags})


def add_pct_change(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL, suffix: str = "_mom") -> DataFrame:
    """``<col>_mom = 100 * (f / previous f - 1)`` with ``f`` the column carried forward over gaps.

    Null on an entity's first row, where either side is null, and where the
    previous value is 0.
    """
    fwd = spec.ordered().rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumns({f"_f_{c}": F.last(c, ignorenulls=True).over(fwd) for c in cols})
    w = spec.ordered()
    out = staged.withColumns(
        {
            f"{c}{suffix}": F.lit(100.0) * (safe_div(F.col(f"_f_{c}"), F.lag(f"_f_{c}").over(w)) - F.lit(1.0))
            for c in cols
        }
    )
    return out.drop(*[f"_f_{c}" for c in cols])


def demean(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL, suffix: str = "_dm") -> DataFrame:
    """``value - mean of the entity's non-null values``; null stays null."""
    w = spec.entity()
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.avg(c).over(w) for c in cols})


def log_transform(df: DataFrame, cols: Sequence[str], prefix: str = "log_") -> DataFrame:
    """Drops rows where any listed column is zero or negative (nulls stay) and adds natural logs."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & (F.col(c).isNull() | (F.col(c) > 0))
    return df.where(keep).withColumns({f"{prefix}{c}": safe_log(c) for c in cols})


def calendar_features(df: DataFrame, period: str = "month") -> DataFrame:
    """Year, month number, quarter and a label such as ``2024Q1``."""
    return df.withColumns(
        {
            "year": F.year(period).cast("int"),
            "month_num": F.month(period).cast("int"),
            "quarter": F.quarter(period).cast("int"),
            "quarter_label": F.concat(F.year(period).cast("string"), F.lit("Q"), F.quarter(period).cast("string")),
        }
    )


def sanitize_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Infinite and NaN values become null."""
    return df.withColumns({c: finite_or_null(c) for c in cols})


def seasonal_weights(df: DataFrame, col: str, base_year: int, spec: PanelSpec = PANEL) -> DataFrame:
    """Each calendar month's share of the entity's base-year total (nulls count 0).

    One row per entity and month number present in its base-year rows; a zero
    or null total gives null weights.
    """
    base = df.where(F.year(spec.period) == base_year).select(
        *spec.keys, F.month(spec.period).cast("int").alias("month_num"), F.coalesce(F.col(col), F.lit(0.0)).alias("_v")
    )
    per_month = base.groupBy(*spec.keys, "month_num").agg(F.sum("_v").alias("_m"))
    total = F.sum("_m").over(spec.entity())
    return per_month.select(
        *spec.keys,
        "month_num",
        F.when(total != 0, F.col("_m") / total).alias("weight"),
    )


def exposure_index(
    df: DataFrame, col: str, weights: DataFrame, event_year: int, spec: PanelSpec = PANEL, out: str = "weighted_stringency_index"
) -> DataFrame:
    """Per entity with event-year rows: the sum of ``col * weight`` of each row's month number.

    A null value or a missing weight makes the term 0; weights are not rescaled.
    """
    event = df.where(F.year(spec.period) == event_year).select(
        *spec.keys, F.month(spec.period).cast("int").alias("month_num"), F.col(col).alias("_v")
    )
    joined = event.join(weights, [*spec.keys, "month_num"], "left")
    term = F.coalesce(F.col("_v") * F.col("weight"), F.lit(0.0))
    return joined.groupBy(*spec.keys).agg(F.sum(term).alias(out))


def time_split(
    df: DataFrame, valid_from: dt.date, future_from: dt.date, period: str = "month", out: str = "split"
) -> DataFrame:
    """Labels rows ``train`` (before ``valid_from``), ``valid`` or ``future`` (from ``future_from``)."""
    p = F.col(period)
    label = F.when(p < F.lit(valid_from), "train").when(p < F.lit(future_from), "valid").otherwise("future")
    return df.withColumn(out, label)
