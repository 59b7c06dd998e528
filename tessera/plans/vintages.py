"""Jobs on the releases of the base extract: how far figures move after their
first release, what could have been forecast from the figures known at the time,
and how each region came out of the event years.

All are grouped aggregates or windows over one region's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import models
from tessera.plans.feeds import BASE_MEASURES, base_rows, deduplicated_base
from tessera.sources.feeds import read_feed


def revisions(base: DataFrame) -> DataFrame:
    """Per region and measure, how the latest figures of a month differ from the first, in percent of the first."""
    released = F.struct("released_at", "record_id")
    ends = []
    for c in BASE_MEASURES:
        order = F.when(F.col(c).isNotNull(), released)
        ends.append(F.struct(F.lit(c).alias("measure"), F.min_by(c, order).alias("first"), F.max_by(c, order).alias("latest")).alias(f"_{c}"))
    months = base_rows(base).groupBy("region", "month").agg(*ends)
    figures = months.select("region", F.explode(F.array(*[f"_{c}" for c in BASE_MEASURES])).alias("f")).select("region", "f.*").where("first is not null")
    revised = F.col("first") != F.col("latest")
    change = F.when(revised & (F.col("first") != 0), 100 * (F.col("latest") - F.col("first")) / F.abs("first"))
    return figures.groupBy("region", "measure").agg(
        F.count("*").alias("n_months"),
        F.count_if(revised).alias("n_revised"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
    )


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions(read_feed(spark, data_dir, "base_panel"))


def _midnight(day: Column) -> Column:
    """Microseconds from the epoch to the start of a day in UTC."""
    return F.unix_date(day).cast("long") * 86_400_000_000


def known_at_the_time(base: DataFrame, year: int) -> DataFrame:
    """For each region and month of ``year``, the latest earlier month with a positive figure released before it.

    A release holds from its own time until the next one of the same month.
    Each (region, month) to forecast meets the region's releases that hold at
    its start, an as-of join within a region's rows.
    """
    rows = base_rows(base).select("region", "month", "record_id", "nights_spent", F.unix_micros("released_at").alias("released"))
    order = Window.partitionBy("region", "month").orderBy("released", "record_id")
    held = rows.withColumn("until", F.lead("released").over(order))
    latest = held.where("until is null").select("region", "month", F.col("nights_spent").alias("actual"))
    targets = latest.where(F.year("month") == year)
    source = held.where((F.col("nights_spent") > 0)).select("region", F.col("month").alias("from_month"), "released", "until", "nights_spent")
    start = _midnight(F.col("month"))
    holds = (F.col("from_month") < F.col("month")) & (F.col("released") < start) & (F.col("until").isNull() | (F.col("until") >= start))
    known = targets.select("region", "month").join(source, "region").where(holds).groupBy("region", "month")
    return targets.join(known.agg(F.max(F.struct("from_month", "nights_spent")).alias("known")), ["region", "month"], "left")


def realtime_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation year forecast by the last figure that was published at the time, against what became known since."""
    found = known_at_the_time(read_feed(spark, data_dir, "base_panel"), models.VALID_YEAR)
    index = lambda day: F.year(day) * 12 + F.month(day)
    return found.select(
        "region",
        "month",
        "actual",
        F.col("known.from_month").alias("known_month"),
        F.col("known.nights_spent").alias("forecast"),
        (index("month") - index("known.from_month")).cast("int").alias("months_behind"),
        F.when(F.col("actual") > 0, F.ln("actual") - F.ln("known.nights_spent")).alias("log_error"),
    )


def recovery(base: DataFrame, base_year: int = 2019) -> DataFrame:
    """Per region, the lowest 12-month level of demand after ``base_year``, when it was back at 1, and what was lost until then.

    Months compare with the same month of the base year where both figures are
    positive.  A level is the ratio of sums over the comparable months among the
    12 calendar months up to its own; the first one closes the year after the base year.
    """
    months = base.where(F.day("month") == 1).select("region", "month", "nights_spent")
    before = months.where(F.year("month") == base_year).select("region", F.month("month").alias("number"), F.col("nights_spent").alias("base"))
    index = F.year("month") * 12 + F.month("month")
    rows = months.where(F.year("month") > base_year).withColumn("number", F.month("month")).join(before, ["region", "number"])
    region = Window.partitionBy("region")
    year = region.orderBy(index).rangeBetween(-11, 0)
    level = F.when(F.col("month") >= F.lit(dt.date(base_year + 1, 12, 1)), F.sum("nights_spent").over(year) / F.sum("base").over(year))
    levels = rows.where("nights_spent > 0 and base > 0").withColumn("level", level)
    low = F.min(F.when(F.col("level").isNotNull(), F.struct("level", "month"))).over(region)
    after = (F.col("month") > F.col("low.month")) & (F.col("level") >= 1) & (F.col("low.level") < 1)
    marked = levels.withColumn("low", low).withColumn("back", F.min(F.when(after, F.col("month"))).over(region))
    lost = F.when(F.col("back").isNull() | (F.col("month") < F.col("back")), F.col("base") - F.col("nights_spent"))
    return (
        marked.where("low is not null")
        .groupBy("region")
        .agg(
            F.max("low.month").alias("low_month"),
            F.max("low.level").alias("low_level"),
            F.max("back").alias("recovered_month"),
            F.sum(lost).alias("nights_lost"),
            F.max_by("level", F.when(F.col("level").isNotNull(), F.col("month"))).alias("latest_level"),
        )
    )


def pandemic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery(deduplicated_base(spark, data_dir))
