"""Row-level checks of a delivered panel extract.

Each row gets the first rule it breaks as its ``reason`` (null when it passes),
so good rows can be passed on and bad ones quarantined with an explanation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.codes import normalize_code
from tessera.functions.dates import parse_iso_date

REASONS = ["bad_month", "unknown_region", "superseded", "bad_target"]


def is_superseded(key: list[str], order: list[str], spread: Column) -> Column:
    """True where another row of the same key orders after this one.

    The window is partitioned by the key plus ``spread``; ``spread`` is null on
    ordinary rows and unique on rows whose key is null, so rows without a key
    never pile up in one task.
    """
    latest = F.max(F.struct(*order)).over(Window.partitionBy(*key, spread))
    return latest > F.struct(*order)


def check_base_rows(base: DataFrame, area_codes: DataFrame, target: str = "nights_spent") -> DataFrame:
    """``record_id, region_norm, month_date, reason`` for every delivered base row."""
    known = area_codes.select(F.col("code2").alias("region_norm")).distinct().withColumn("_known", F.lit(True))
    rows = base.select(
        "record_id",
        normalize_code("region").alias("region_norm"),
        parse_iso_date("month").alias("month_date"),
        "released_at",
        F.col(target).alias("_target"),
    ).join(known, "region_norm", "left")
    spread = F.when(F.col("month_date").isNull(), F.col("record_id"))
    superseded = is_superseded(["region_norm", "month_date"], ["released_at", "record_id"], spread)
    reason = (
        F.when(F.col("month_date").isNull() | (F.dayofmonth("month_date") != 1), F.lit("bad_month"))
        .when(F.col("_known").isNull(), F.lit("unknown_region"))
        .when(superseded, F.lit("superseded"))
        .when(F.col("_target").isNull() | (F.col("_target") <= 0), F.lit("bad_target"))
    )
    return rows.select("record_id", "region_norm", "month_date", reason.alias("reason"))
