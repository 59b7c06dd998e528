"""Gap filling within each entity's series.

Positions count rows, not calendar months.  Every filler is a set of running
window expressions over ``PanelSpec.ordered()`` and ``PanelSpec.reversed()``:
both windows partition by the entity keys, so a whole chain of fills plans as
one exchange on the keys plus a sort per ordering.  Look-ahead is done with a
running frame over the reversed order, never with an ``unboundedFollowing``
frame (which Spark re-scans per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranks import interpolated_quantiles
from tessera.spec import PANEL, PanelSpec

_POS = "_pos"


def _with_position(df: DataFrame, spec: PanelSpec) -> DataFrame:
    if _POS in df.columns:
        return df
    return df.withColumn(_POS, F.row_number().over(spec.ordered()))


def interpolation(col: str, spec: PanelSpec = PANEL) -> Column:
    """Expression for a linearly interpolated ``col``; the frame needs ``_pos``.

    Inner gaps: ``v0 + (v1 - v0) * (i - i0) / (i1 - i0)`` between the nearest
    known rows ``i0 < i < i1``.  Leading gaps copy the first known value and
    trailing gaps the last; a series with no known value stays null.
    """
    known = F.when(F.col(col).isNotNull(), F.struct(F.col(_POS).alias("i"), F.col(col).alias("v")))
    prev = F.last(known, ignorenulls=True).over(spec.ordered().rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.last(known, ignorenulls=True).over(spec.reversed().rowsBetween(Window.unboundedPreceding, 0))
    inner = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(_POS) - prev["i"]) / (nxt["i"] - prev["i"])
    return (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(prev.isNull(), nxt["v"])
        .when(nxt.isNull(), prev["v"])
        .otherwise(inner)
    )


def interpolate_linear(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Fills each column by straight-line interpolation within its entity; edges copy outward."""
    staged = _with_position(df, spec)
    return staged.withColumns({c: interpolation(c, spec) for c in cols}).drop(_POS)


def fill_from_onset(
    df: DataFrame, cols: Sequence[str], onset_year: int, spec: PanelSpec = PANEL, tail: str = "carry"
) -> DataFrame:
    """Zero before the onset year, interpolation inside, then zero for what is left.

    ``tail="carry"`` repeats the last value after a feed stops (edge copy of
    the interpolation); ``tail="zero"`` writes 0 there instead.
    """
    before = F.year(spec.period) < F.lit(onset_year)
    zeroed = df.withColumns({c: F.when(before, F.lit(0.0)).otherwise(F.col(c)) for c in cols})
    staged = _with_position(zeroed, spec)
    if tail == "zero":
        last_known = {
            c: F.max(F.when(F.col(c).isNotNull(), F.col(_POS))).over(spec.entity()) for c in cols
        }
        filled = staged.withColumns(
            {c: F.when(F.col(_POS) > last_known[c], F.lit(0.0)).otherwise(interpolation(c, spec)) for c in cols}
        )
    elif tail == "carry":
        filled = staged.withColumns({c: interpolation(c, spec) for c in cols})
    else:
        raise ValueError(f"unknown tail rule {tail!r}; use 'carry' or 'zero'")
    return filled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}).drop(_POS)


def fill_forward_backward(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Carries the last known value forward, then the first known value backward.

    The backward fill is a running ``last`` over the reversed order, which on
    leading rows is exactly the entity's first known value.
    """
    fwd = spec.ordered().rowsBetween(Window.unboundedPreceding, 0)
    back = spec.reversed().rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(back)) for c in cols}
    )


def global_median(df: DataFrame, col: str) -> float | None:
    """Exact median of a column over all rows (mean of the two middle values).

    No task holds the whole column; only the single number reaches the driver.
    """
    values = df.select(F.lit(1).alias("_g"), F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rows = interpolated_quantiles(values, ["_g"], "v", [0.5]).collect()
    return rows[0]["q50"] if rows else None


def fill_with_global_median(df: DataFrame, col: str, spec: PanelSpec = PANEL) -> DataFrame:
    """Interpolates within entities, then gives still-empty rows the median of the interpolated column."""
    interpolated = interpolate_linear(df, [col], spec)
    median = global_median(interpolated, col)
    if median is None:
        return interpolated
    return interpolated.withColumn(col, F.coalesce(F.col(col), F.lit(float(median))))


def fill_nonpositive(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Null, zero and negative values take the entity-year median of positive values (null if none)."""
    w = Window.partitionBy(*spec.keys, F.year(spec.period))
    return df.withColumns(
        {
            c: F.when(F.col(c) > 0, F.col(c)).otherwise(F.median(F.when(F.col(c) > 0, F.col(c))).over(w))
            for c in cols
        }
    )
