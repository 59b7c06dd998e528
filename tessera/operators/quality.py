"""Data-quality checks and profiles of a panel.

Every check is one or two grouped aggregates: duplicates, coverage and
month order are grouped by entity, completeness by year, and the column
profiles are a single global aggregate whose result is sized by the number
of columns, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.maths import safe_div
from tessera.operators.ranks import interpolated_quantiles


def duplicate_keys(df: DataFrame, keys: Sequence[str], release_col: str | None = None) -> DataFrame:
    """Keys held by more than one row: ``n_rows``, ``extra_rows`` and distinct releases."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if release_col:
        aggs.append(F.count_distinct(release_col).alias("n_releases"))
    counted = df.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)
    return counted.withColumn("extra_rows", F.col("n_rows") - 1)


def coverage_check(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Per entity: distinct periods, first and last, calendar span, gaps and evenness.

    ``even`` compares the global minimum and maximum period count, two numbers
    read back from one aggregate (no global window).
    """
    per = df.groupBy(*keys).agg(
        F.count_distinct(period).alias("n_months"),
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
    )
    bounds = per.agg(F.min("n_months").alias("lo"), F.max("n_months").alias("hi")).first()
    span = (F.months_between(F.trunc("last_month", "month"), F.trunc("first_month", "month")).cast("int") + 1)
    return (
        per.withColumn("span_months", span)
        .withColumn("gaps", (F.col("span_months") - F.col("n_months")).cast("int"))
        .withColumn("even", F.lit(bounds["lo"] == bounds["hi"]))
        .select(*keys, "n_months", "first_month", "last_month", "span_months", "gaps", "even")
    )


def monotonic_check(df: DataFrame, keys: Sequence[str], period: str, arrival: str) -> DataFrame:
    """Per entity: rows, and how often a period is earlier than the previous row's in arrival order."""
    w = Window.partitionBy(*keys).orderBy(arrival)
    flagged = df.select(*keys, (F.col(period) < F.lag(period).over(w)).alias("_dec"))
    return (
        flagged.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_dec")).alias("n_decreases"))
        .withColumn("monotonic", F.col("n_decreases") == 0)
    )


def completeness_by_year(df: DataFrame, cols: Sequence[str], period: str = "month", digits: int = 2) -> DataFrame:
    """Non-null share of each column per calendar year, rounded half to even."""
    per_year = df.groupBy(F.year(period).alias("year")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in cols]
    )
    long = per_year.unpivot(["year", "_rows"], list(cols), "column_name", "_filled")
    return long.select(
        F.col("year").cast("int").alias("year"),
        "column_name",
        F.bround(F.col("_filled") / F.col("_rows"), digits).alias("share"),
    )


def missing_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count and percentage per column, ranked from most to least missing.

    One global aggregate gives a row of counts; ``unpivot`` turns it into one
    row per column, so the ranking window sees only as many rows as columns.
    """
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "null_count")
    rank = F.row_number().over(Window.orderBy(F.col("null_count").desc(), F.col("column_name")))
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"),
        rank.cast("int").alias("rank"),
    )


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table ``(measure, count, mean, std, min, max)`` from one global aggregate."""
    aggs = []
    for c in cols:
        aggs.append(
            F.struct(
                F.lit(c).alias("measure"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
        )
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("m")).select("m.*")


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each column.

    ``exact=True`` interpolates quartiles between order statistics at
    ``p * (count - 1)`` (the usual linear rule), found from running counts over
    range-partitioned values, so no task ever holds a whole column.  ``exact=False`` returns sketch quartiles (each an observed value
    within ``count / accuracy`` ranks of its target), one pass for huge panels.
    """
    base = _moments(df, cols)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])).alias("r")).select("r.*")
    long = long.where(F.col("v").isNotNull())
    if exact:
        q = interpolated_quantiles(long, ["measure"], "v", [0.25, 0.5, 0.75])
    else:
        q = long.groupBy("measure").agg(F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
            "measure", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
        )
    out = base.join(q, "measure", "left")
    return out.select(
        "measure",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def panel_summary(df: DataFrame, keys: Sequence[str], period: str, target: str, others: dict[str, str]) -> DataFrame:
    """One row: size, entities, period and year range, target null share and mean, other null shares."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("n_rows"),
        F.count_distinct(*keys).alias("n_regions"),
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
        F.min(F.year(period)).cast("int").alias("first_year"),
        F.max(F.year(period)).cast("int").alias("last_year"),
        safe_div(F.count_if(F.col(target).isNull()).cast("double"), n).alias(f"{target.split('_')[0]}_null_share"),
        F.avg(target).alias(f"mean_{target.split('_')[0]}"),
        *[safe_div(F.count_if(F.col(c).isNull()).cast("double"), n).alias(name) for c, name in others.items()],
    )
