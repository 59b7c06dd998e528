"""The feature table kept up to date as deliveries of base figures arrive.

A region's features depend on its own figures and on the finished monthly
feeds, with one exception: regions without any turnover figure take the median
of all regions' interpolated turnover.  A delivery therefore affects the
regions it has rows for and, if it moves that median, those without turnover.
Only they are recomputed and rewritten.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import impute
from tessera.plans import feeds, panel
from tessera.plans.delivery import DEFAULT_BATCHES, RELEASE_SCHEMA, batch_bounds, merge_release
from tessera.sources.feeds import FEED_SCHEMAS, input_version, read_feed
from tessera.sources.segments import SegmentTable
from tessera.spec import PANEL
from tessera.streaming.versions import VersionLog
from tessera.workspace import cut_lineage, data_key, table_path

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField(c, {"region": T.StringType(), "month": T.DateType(), "year": T.IntegerType()}.get(c, T.DoubleType()))
        for c in panel.FEATURE_COLUMNS
    ]
)
# Current releases with the turnover figures as interpolated, from which the median is taken.
_BASE_SCHEMA = T.StructType([*RELEASE_SCHEMA.fields, T.StructField("turnover_filled", T.DoubleType())])


def _apply(number: int, delivery: DataFrame, state: dict | None, base: SegmentTable, features: SegmentTable, monthly: tuple) -> float | None:
    """Write what one delivery changes; returns the turnover median that the features now rest on."""
    before = None if state is None else number - 1
    delivery = cut_lineage(delivery)
    touched = cut_lineage(feeds.base_rows(delivery).select("region").distinct())
    stored = base.current(before).join(touched, "region", "left_semi").drop("turnover_filled")
    merged = merge_release(stored, delivery).withColumn("turnover_filled", F.col("turnover_index"))
    base.replace(number, touched, impute.interpolate_linear(merged, ["turnover_filled"], PANEL))

    now = base.current(number)
    without = cut_lineage(now.groupBy("region").agg(F.count("turnover_filled").alias("n")).where("n = 0").select("region"))
    median = None if without.isEmpty() else impute.global_median(now, "turnover_filled")
    affected = touched if state is None or median == state["median"] else touched.union(without).distinct()
    rows = feeds.merge_frames(now.join(affected, "region", "left_semi"), *monthly)
    features.replace(number, affected, panel.feature_frame(panel.clean_frame(rows, lambda _: median)))
    return median


def apply_deliveries(spark: SparkSession, base: DataFrame, monthly: tuple, root: str, n_batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Brings the feature table under ``root`` up to date with ``base``; returns it.

    Deliveries arrive in ``record_id`` order.  Rows up to the last applied
    record are skipped and newer ones applied in up to ``n_batches`` batches, so
    applying a delivery again changes nothing and a stopped run resumes with the
    first batch it had not logged.  ``monthly`` holds the case, policy and
    exchange-rate tables.
    """
    log = VersionLog(spark, root)
    stores = SegmentTable(spark, f"{root}/base", "region", _BASE_SCHEMA), SegmentTable(spark, f"{root}/features", "region", FEATURE_SCHEMA)
    done = log.entries()
    number = done[-1]["batch"] if done else None
    state = json.loads(done[-1]["version"]) if done else None
    pending = base if state is None else base.where(F.col("record_id") > state["last_record"])
    for first, last in batch_bounds(pending, n_batches):
        delivery = pending.where(F.col("record_id").between(first, last))
        number = 0 if number is None else number + 1
        state = {"last_record": last, "median": _apply(number, delivery, state, *stores, monthly)}
        log.record(number, json.dumps(state))
    return stores[1].current(number)


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the feature table after every delivery of base figures, starting anew only if another feed changes."""
    version = input_version(spark, data_dir, [name for name in FEED_SCHEMAS if name not in ("base_panel", "scenario_set")])
    root = table_path(spark, data_key(data_dir), f"features_kept/{version}")
    monthly = tuple(None if feed is None else cut_lineage(feed) for feed in feeds.monthly_feeds(spark, data_dir))
    return apply_deliveries(spark, read_feed(spark, data_dir, "base_panel"), monthly, root)
