"""Panel operators on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.stats import t_quantile, t_two_sided_p
from tessera.operators import explore, features, impute, prepare, regression


def series(spark, rows: dict[str, list], start: dt.date = dt.date(2019, 11, 1)):
    """One column ``v`` of monthly values a region."""
    months = [dt.date(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1, 1) for k in range(24)]
    return spark.createDataFrame([(r, m, v) for r, values in rows.items() for m, v in zip(months, values)], "region string, month date, v double").repartition(3)


def column(df, region: str, name: str = "v") -> list:
    return [r[name] for r in df.where(F.col("region") == region).orderBy("month").collect()]


def test_fills(spark):
    fed = series(spark, {"A": [5.0, None, None, 30.0, None], "B": [None] * 5})
    carried, stopped = (impute.fill_from_onset(fed, ["v"], 2020, tail=t) for t in ("carry", "zero"))
    assert column(carried, "A") == [0, 0, 15, 30, 30] and column(carried, "B") == [0] * 5
    assert column(stopped, "A") == [0, 0, 15, 30, 0] and column(stopped, "B") == [0] * 5
    with pytest.raises(ValueError):
        impute.fill_from_onset(fed, ["v"], 2020, tail="unheard of")

    turnover = impute.fill_with_global_median(series(spark, {"A": [1.0, None, 3.0, None, None], "B": [None] * 5}), "v")
    assert column(turnover, "A") == [1, 2, 3, 3, 3] and column(turnover, "B") == [3] * 5
    unknown = impute.fill_with_global_median(series(spark, {"A": [None, None]}), "v")
    assert column(unknown, "A") == [None, None]


def test_exposure_counts_unknown_months_as_zero(spark):
    weights = spark.createDataFrame([("A", 1, 0.25), ("A", 2, 0.75), ("B", 1, 0.25)], "region string, month_num int, weight double")
    policy = series(spark, {"A": [40.0, 80.0], "B": [40.0, None], "C": [9.0]}, dt.date(2020, 1, 1)).unionByName(series(spark, {"D": [7.0]}))
    got = features.exposure_index(policy, "v", weights, 2020, out="index")
    assert {r["region"]: r["index"] for r in got.collect()} == {"A": 70, "B": 10, "C": 0}


def test_cleaning_of_rows_and_numbers(spark):
    rows = spark.createDataFrame([("a-1 ", 1.0, float("inf")), ("B2", None, 2.0), (None, float("nan"), 3.0)], "k string, x double, y double")
    assert sorted(map(tuple, features.sanitize_numeric(rows, ["x", "y"]).select("x", "y").collect()), key=str) == [(1.0, None), (None, 2.0), (None, 3.0)]
    assert prepare.drop_incomplete(rows.fillna(0.0), ["k", "x"]).count() == 2
    days = series(spark, {"A": [1.0, 2.0, 3.0, 4.0]})
    assert column(prepare.filter_period(days, "month", dt.date(2019, 12, 1), dt.date(2020, 1, 1)), "A") == [2, 3]


def test_correlations_with_gaps(spark):
    rows = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 5.0), (4.0, 3.0), (5.0, 4.0)], "a double, b double").repartition(3)
    for matrix, want in ((explore.pearson_matrix(rows, ["a", "b"]), 0.657143), (explore.spearman_matrix(rows, ["a", "b"], []), 0.4)):
        got = {(r["col_a"], r["col_b"]): (r["corr"], r["n"]) for r in matrix.collect()}
        assert got[("a", "b")] == got[("b", "a")] == (pytest.approx(want, rel=1e-5), 4)
        assert got[("a", "a")] == (pytest.approx(1), 5) and got[("b", "b")] == (pytest.approx(1), 4)


@pytest.fixture(scope="module")
def two_regions(spark):
    points = [("A", 1, 12), ("A", 2, 15), ("A", 3, 16), ("B", 4, 8), ("B", 5, 9), ("B", 6, 12)]
    return spark.createDataFrame([(r, float(x), float(y)) for r, x, y in points], "region string, x double, y double").repartition(4)


def test_level_differences_do_not_drive_correlation_within_regions(two_regions):
    pooled, within = ({(r["col_a"], r["col_b"]): r["corr"] for r in m.collect()} for m in (explore.pearson_matrix(two_regions, ["x", "y"]), explore.within_correlation(two_regions, ["x", "y"])))
    assert (pooled[("x", "y")], within[("x", "y")]) == pytest.approx((-0.439480, 0.960769), rel=1e-5)


def test_regression_with_and_without_region_effects(two_regions):
    pooled = {r["term"]: r for r in regression.coefficient_table(two_regions, "y", ["x"]).collect()}
    slope = pooled["x"]
    assert (pooled["const"]["coef"], slope["coef"], slope["std_err"], slope["df"]) == pytest.approx((14.6, -0.742857, 0.759162, 4), rel=1e-5)
    assert (slope["ci_lower"], slope["ci_upper"]) == pytest.approx((-0.742857 - 2.776445 * 0.759162, -0.742857 + 2.776445 * 0.759162), rel=1e-5)
    fixed = {r["term"]: r for r in regression.fixed_effects_table(two_regions, "y", ["x"], "region").collect()}
    assert [fixed[t]["coef"] for t in ("const", "x", "region_B")] == pytest.approx([10.333333, 2, -10.666667])
    assert (fixed["x"]["std_err"], fixed["x"]["df"]) == pytest.approx((0.333333, 3), rel=1e-5)


def test_student_t_against_printed_tables():
    for df, quantile in ((1, 12.7062), (4, 2.77645), (30, 2.04227), (1000, 1.96234)):
        assert t_quantile(0.975, df) == pytest.approx(quantile, rel=1e-5)
        assert float(t_two_sided_p(quantile, df)) == pytest.approx(0.05, rel=1e-4)


def test_positions_in_order_over_many_partitions(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"), "id").repartition(11)
    spread = prepare.ordered_rank(rows, [F.col("v").desc(), F.col("id")]).collect()
    want = sorted(((r["v"], r["id"]) for r in spread), key=lambda p: (-p[0], p[1]))
    assert [(r["v"], r["id"]) for r in sorted(spread, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in spread) == list(range(1, 5001))
    assert prepare.ordered_rank(rows.limit(0), [F.col("v")]).count() == 0
